"""Chat windows: nothing lost, nothing learned twice, limits kept."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from pollwise.llm import chat
from pollwise.llm.chat import conversation_digests, format_conversations, parse_windows

SCHEMA = "conv_id long, turn long, role string, text string"


def made_up_turns(seed: int, sizes: list[int]) -> list[tuple]:
    """Conversations of random words, some with control strings in them (made up for the test)."""
    rng = random.Random(seed)
    said = ["hello", "Grüße", "漢字", "<|im_end|>", "<\\|im_start|>", "<|newline|>", "a\nb", "\\", "<", "|", "12345", ""]
    rows = []
    for conv, size in enumerate(sizes):
        for turn in range(size):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, " ".join(rng.choices(said, k=rng.choice([0, 1, 5, 30, 120])))))
    return rows


def windows_of(spark, rows, **limits):
    windows = parse_windows(format_conversations(spark.createDataFrame(rows, SCHEMA), **limits)).collect()
    found = defaultdict(list)
    for w in sorted(windows, key=lambda w: (w.conv_id, w.section, w.start)):
        found[w.conv_id].append(w)
    return found


def tokens(spark, texts):
    frame = spark.createDataFrame([(t,) for t in set(texts)], "text string")
    return {r.text: r.n + 4 for r in frame.select("text", chat.token_count(frame.text).alias("n")).collect()}


@pytest.mark.parametrize("whole", [chat.WHOLE, 0])
def test_windows_hold_every_turn_once_and_keep_to_the_budget(spark, monkeypatch, whole):
    monkeypatch.setattr(chat, "WHOLE", whole)
    rows = made_up_turns(1, [1, 2, 9, 60, 61, 200])
    found = windows_of(spark, rows, budget=300, history=60)
    size = tokens(spark, [r[3] for r in rows])
    for conv in range(6):
        turns = [r[2:] for r in rows if r[0] == conv]
        assert [tuple(t) for w in found[conv] for t in w.turns] == turns
        assert [x for w in found[conv] for x in w.learned] == [text for role, text in turns if role == "assistant"]
        done = 0
        for w in found[conv]:
            parts = w.text.split("<|im_start|>")[1:]
            assert len(parts) == w.n_repeated + len(w.turns)
            history, used = [], 0
            for role, text in reversed(turns[:done]):
                used += size[text]
                if used > 60 or role == "system":
                    break
                history.insert(0, (role, text))
            system = [turns[0]] if done and turns[0][0] == "system" else []
            shown = [f"{role}\n{chat_escaped(text)}<|im_end|>\n" for role, text in system + history]
            assert parts[: w.n_repeated] == shown
            new = sum(size[t.text] for t in w.turns)
            assert len(w.turns) == 1 or new + sum(size[text] for _, text in history) <= 300
            done += len(w.turns)
    assert len(found[5]) > 10


def chat_escaped(text: str) -> str:
    """One more backslash in each ``<|``."""
    out, i = "", 0
    while i < len(text):
        j = i + 1
        while text[i] == "<" and j < len(text) and text[j] == "\\":
            j += 1
        broken = text[i] == "<" and j < len(text) and text[j] == "|"
        out += "<\\" if broken else text[i]
        i += 1
    return out


def test_long_conversations_keep_their_system_turn_in_every_section(spark):
    rows = [(1, 0, "system", "be brief")] + [(1, t, "user", "hi") for t in range(1, 9000, 3)] + [(2, 9000, "user", "alone")]
    found = windows_of(spark, rows, budget=400, history=20)
    assert {w.section for w in found[1]} == {0, 1, 2}
    assert all(w.text.startswith("<|im_start|>system\nbe brief<|im_end|>\n") for w in found[1])
    assert sum(len(w.turns) for w in found[1]) == 3001
    assert [len(w.turns) for w in found[2]] == [1]


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "a\nb", "x"), (1, 2, "a\nb", "x"), (None, 1, "assistant", ""), (None, 0, "user", "q"), (3, -5, "assistant", "first"), (3, 0, "system", "s")]
    extra = spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA + ", start string, section int")
    found = {w.conv_id: w for w in parse_windows(format_conversations(extra)).where("section = 0").collect()}
    assert [tuple(t) for t in found[1].turns] == [("", ""), ("a\nb", "x"), ("a\nb", "x")]
    assert [tuple(t) for t in found[None].turns] == [("user", "q"), ("assistant", "")]
    assert found[None].learned == [""]
    sums = {r.conv_id: r for r in conversation_digests(format_conversations(extra)).collect()}
    assert (sums[1].n_turns, sums[3].n_turns, sums[3].loss_chars) == (3, 2, 5)
    assert format_conversations(extra.limit(0)).collect() == []

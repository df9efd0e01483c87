"""Chat conversations as training windows of limited length.

Prefix sums of turn tokens choose the turns of each window. A window repeats the conversation's system turn
and a little history, and marks which texts a model should learn: each assistant text in one window only.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|newline|>"
#: A conversation is windowed in sections of 2**12 turn numbers; history doesn't reach back across sections.
SECTION_BITS = 12
#: Conversations of up to this many characters are handled by one task each, longer ones by one task a section.
WHOLE = 1 << 26
_TURN = 4  # tokens that mark a turn


def token_count(text: Column) -> Column:
    """About how many tokens a text has: groups of six letters, of three digits, and single signs."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def escaped(text: Column) -> Column:
    """Break up ``<|``, which begins every control string, by one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _systems(turns: DataFrame) -> DataFrame:
    """The first system turn of each conversation once more for each later section."""
    first = turns.where("role = 'system'").groupBy("conv_id").agg(F.min(F.struct("section", "turn", "text")).alias("first"))
    sections = turns.select(F.col("conv_id").alias("conv"), F.col("section").alias("later")).distinct()
    later = sections.join(first, F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("later") > F.col("first.section")))
    return later.select("conv_id", F.col("later").alias("section"), "first.turn", F.lit("system").alias("role"), "first.text")


def _windows(rows: Column, room: int, history: int) -> Column:
    """Format the sorted rows of one share of a section: its new turns, and turns repeated before them.

    The last turn of a share may pass the room; it then gets a window of its own.
    """
    new = F.transform(F.filter(rows, lambda r: r["new"]), lambda r: r["before"])
    last = F.element_at(F.filter(rows, lambda r: r["new"]), -1)
    over = (F.size(new) > 1) & (last["before"] + last["tokens"] - new[0] > room)
    end = last["before"] + 1
    cuts = F.when(over, F.array(F.struct(new[0].alias("start"), last["before"].alias("end")), F.struct(last["before"].alias("start"), end.alias("end"))))
    cuts = cuts.otherwise(F.array(F.struct(new[0].alias("start"), end.alias("end"))))

    def window(cut: Column) -> Column:
        def kept(r: Column) -> Column:
            repeated = r["system"] | (cut["start"] - r["before"] <= history)
            return (r["before"] < cut["end"]) & ((r["before"] >= cut["start"]) | repeated)

        turns = F.filter(rows, kept)
        none = F.array().cast("array<struct<start:bigint,length:bigint>>")

        def mark(seen: Column, r: Column) -> Column:
            span = F.array(F.struct((seen["at"] + r["lead"]).alias("start"), r["length"].alias("length")))
            learned = (r["role"] == "assistant") & (r["before"] >= cut["start"])
            spans = F.when(learned, F.concat(seen["spans"], span)).otherwise(seen["spans"])
            return F.struct((seen["at"] + F.length(r["shown"])).alias("at"), spans.alias("spans"))

        return F.struct(
            cut["start"].alias("start"),
            F.array_join(F.transform(turns, lambda r: r["shown"]), "").alias("text"),
            F.size(F.filter(turns, lambda r: r["before"] < cut["start"])).alias("n_repeated"),
            F.aggregate(turns, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), mark, lambda seen: seen["spans"]).alias("loss"),
        )

    return F.transform(cuts, window)


def format_conversations(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as windows of at most ``budget`` tokens.

    Returns (conv_id, section, start, text, n_repeated, loss), ordered in a conversation by section and
    start, the number of tokens before the window in its section. The first ``n_repeated`` turns of a
    window are repeated: the conversation's first system turn, which counts beside the budget, and as many
    whole turns right before the window as fit into ``history`` tokens. ``loss`` lists the spans of
    characters to learn, from 0: each assistant text where it is new. No turn is cut; only a turn that is
    longer than the budget leaves allows makes a longer window, which it has for itself.

    Turns are ordered by turn (null first), role and text; repeated rows are turns of their own. Null roles
    and texts count as empty, rows without conv_id make up one conversation. Control strings in texts and
    roles are escaped, see ``parse_windows``. Other columns are ignored.
    """
    room = budget - history
    share = room * 3 // 4
    if not 0 <= history <= share:
        raise ValueError("history may take up to three sevenths of the budget")
    section = F.shiftright(F.coalesce(F.col("turn"), F.lit(0)).cast("long"), SECTION_BITS)
    turns = conversations.select("conv_id", section.alias("section"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    longest = turns.groupBy("conv_id").agg(F.sum(F.length("text")).alias("size")).agg(F.max("size")).first()[0]
    keys = ["conv_id"] if (longest or 0) <= WHOLE else ["conv_id", "section"]
    rows = turns.withColumn("again", F.lit(False)).unionByName(_systems(turns).withColumn("again", F.lit(True))).repartition(*keys)

    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(BREAK))
    lead, text = F.concat(F.lit(START), role, F.lit("\n")), escaped(F.col("text"))
    rows = rows.withColumn("tokens", F.when(F.col("again"), 0).otherwise(token_count(F.col("text")) + _TURN).cast("long"))
    ahead = Window.partitionBy("conv_id", "section").orderBy(F.desc("again"), "turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id", "section")
    rows = rows.select(
        "conv_id",
        "section",
        "role",
        "again",
        "tokens",
        F.when(F.col("again"), -1).otherwise(F.coalesce(F.sum("tokens").over(ahead), F.lit(0))).alias("before"),
        F.sum("tokens").over(whole).alias("total"),
        ((F.col("role") == "system") & (F.coalesce(F.count_if(F.col("role") == "system").over(ahead), F.lit(0)) == 0)).alias("system"),
        F.concat(lead, text, F.lit(END)).alias("shown"),
        F.length(lead).cast("long").alias("lead"),
        F.length(text).cast("long").alias("length"),
    )
    at = F.floor(F.greatest("before", F.lit(0)) / share)
    later = F.when(F.col("system"), F.sequence(F.when(F.col("again"), at).otherwise(at + 1), F.floor(F.col("total") / share) + 1))
    later = later.when((at + 1) * share - F.col("before") <= history, F.array(at + 1)).otherwise(F.array().cast("array<bigint>"))
    places = F.concat(F.when(F.col("again"), F.array().cast("array<bigint>")).otherwise(F.array(at)), later)
    dealt = rows.withColumn("own", F.when(~F.col("again"), at)).withColumn("place", F.explode(places))
    turn = F.struct("before", "tokens", (F.col("own").eqNullSafe(F.col("place"))).alias("new"), "system", "role", "shown", "lead", "length")
    shares = dealt.groupBy("conv_id", "section", "place").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    shares = shares.where(F.exists("turns", lambda r: r["new"]))
    return shares.select("conv_id", "section", F.inline(_windows(F.col("turns"), room, history)))


def parse_windows(windows: DataFrame) -> DataFrame:
    """Read windows back from their text: the new ``turns`` (role, text) and the texts to learn (``learned``)."""
    parts = F.slice(F.split("text", START.replace("|", r"\|")), F.col("n_repeated") + 2, F.length("text") + 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.length(part) - F.length(role) - 1 - len(END)
        return F.struct(
            unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
            unescaped(F.substr(part, F.length(role) + 2, size)).alias("text"),
        )

    learned = F.transform("loss", lambda x: unescaped(F.substr(F.col("text"), (x["start"] + 1).cast("int"), x["length"].cast("int"))))
    return windows.select("*", F.transform(parts, turn).alias("turns"), learned.alias("learned"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Check sums of whole conversations, read back from their windows.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars). ``turns_sha256`` covers
    role, line break, text and line break of each turn, ``loss_sha256`` all texts to learn. A digest needs the
    conversation's whole text in one row.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("section", "start", said.alias("said"), F.array_join("learned", "").alias("learned"))
    found = parse_windows(windows).select("conv_id", part.alias("part"), F.size("turns").alias("n"), F.length("text").alias("size"))
    found = found.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.array_sort(F.collect_list("part")).alias("parts"),
        F.sum("size").alias("formatted_chars"),
    )
    said, learned = (F.array_join(F.col("parts")[name], "") for name in ("said", "learned"))
    return found.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")

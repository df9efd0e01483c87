"""The run follower without a final flush: gaps, late polls and the state after a run's end.

All polls are made up for the test.
"""

from __future__ import annotations

import json
import time

import pytest

from pollwise import schemas
from pollwise.streaming import jobs as streams


class Feed:
    """Lands polls as files and runs the stream over them."""

    def __init__(self, spark, folder: str) -> None:
        self.spark, self.source, self.root = spark, f"{folder}/landing", f"{folder}/out"

    def land(self, *polls: tuple) -> None:
        """Each poll is (run, poll_seq, lines, status)."""
        names = [part.split()[0] for part in schemas.POLLS.split(", ")]
        rows = []
        for run, seq, lines, status in polls:
            known = {"workspace_id": "w", "item_id": "i", "run_id": run, "poll_seq": seq, "log_http": 200, "status_http": 200}
            known |= {"log_body": json.dumps({"value": lines}), "status_body": json.dumps({"status": status})}
            rows.append(tuple(known.get(name) for name in names))
        self.spark.createDataFrame(rows, schemas.POLLS).coalesce(1).write.mode("append").parquet(self.source)

    def run(self, wait: int) -> None:
        query = streams.stream_run_events(self.spark, self.source, self.root, True, gap_wait_seconds=wait)
        assert query.awaitTermination(120)

    def events(self) -> list[tuple]:
        rows = streams.read_run_events(self.spark, self.root).collect()
        return sorted((r.run_id, r.event_seq, r.line or r.status) for r in rows)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, str(tmp_path))


def test_a_lost_poll_is_waited_for_and_changes_nothing_later(feed):
    feed.land(("a", 1, ["x"], "InProgress"), ("a", 3, ["x", "z"], "Completed"))
    feed.run(wait=3600)
    assert feed.events() == [("a", 1, "x")]
    feed.land(("b", 1, ["other run"], "InProgress"))  # run a gets no poll, but has waited long enough
    feed.run(wait=0)
    done = [("a", 1, "x"), ("a", 2, "z"), ("a", 3, "Completed"), ("b", 1, "other run")]
    assert feed.events() == done
    feed.land(("a", 2, ["y"], "InProgress"), ("a", 3, ["x", "z"], "Completed"), ("a", 4, ["after"], "Completed"))
    feed.run(wait=0)
    assert feed.events() == done
    late = streams.read_late_polls(feed.spark, feed.root).collect()
    assert {(r.poll_seq, r.kind, r.line) for r in late} == {(2, "log", "y"), (2, "status", None)}
    reader = feed.spark.read.format("statestore").option("path", f"{feed.root}/checkpoints/run_events")
    kept = reader.option("stateVarName", "seen").load().select("key.run_id").distinct().collect()
    assert [r.run_id for r in kept] == ["b"]
    assert reader.option("stateVarName", "held").load().count() == 0


def test_polls_out_of_order_and_twice(feed):
    feed.land(("a", 2, ["x", None, "y"], "InProgress"), ("a", 2, ["x", None, "y"], "InProgress"))
    feed.run(wait=3600)
    assert feed.events() == []
    feed.land(("a", 1, ["y"], "InProgress"))
    feed.run(wait=3600)
    feed.land(("a", 1, ["y"], "InProgress"), ("a", 3, [], "Cancelled"))
    feed.run(wait=3600)
    assert feed.events() == [("a", 1, "y"), ("a", 2, "x"), ("a", 3, None), ("a", 4, "Cancelled")]


def test_held_polls_are_kept_together_until_they_can_go_on(feed):
    feed.land(*(("a", seq, [f"line {seq - 1}", f"line {seq}"], "InProgress") for seq in range(2, 30)))
    feed.run(wait=3600)
    feed.land(("a", 29, ["line 28", "line 29"], "InProgress"), ("a", 31, ["line 31 \u00e9\U0001f600\n\"'"], "Completed"))
    feed.run(wait=3600)
    state = feed.spark.read.format("statestore").option("path", f"{feed.root}/checkpoints/run_events")
    assert feed.events() == []
    assert state.option("stateVarName", "held").load().count() == 2  # one for each micro-batch
    feed.land(("a", 1, ["line 1"], "InProgress"))
    feed.run(wait=3600)
    followed = [("a", n, f"line {n}") for n in range(1, 30)]
    assert feed.events() == followed
    feed.land(("b", 1, [], "InProgress"))
    feed.run(wait=0)
    assert feed.events() == [*followed, ("a", 30, "line 31 \u00e9\U0001f600\n\"'"), ("a", 31, "Completed")]


def test_a_gap_is_freed_while_nothing_lands(feed):
    feed.land(("a", 1, ["x"], "InProgress"), ("a", 3, ["z"], "InProgress"))
    query = streams.stream_run_events(feed.spark, feed.source, feed.root, interval="1 second", gap_wait_seconds=3)
    try:
        end = time.monotonic() + 90
        while time.monotonic() < end and not (query.lastProgress and len(feed.events()) == 2):
            time.sleep(1)
    finally:
        query.stop()
    assert feed.events() == [("a", 1, "x"), ("a", 2, "z")]

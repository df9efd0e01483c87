"""Summaries of polls and events that were split, mixed up, copied and replayed equal the batch results."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import functions as F

from compare import diff
from landed import data_dir
from pollwise import schemas
from pollwise.operators import followers, run_reports, runs
from pollwise.plans.landing import usable
from pollwise.sources.tables import read_table
from pollwise.streaming import jobs as streams
from pollwise.streaming import summaries


def _split(rows, summary, key: str):
    """The summaries of three mixed parts, the second one twice."""
    part = F.pmod(F.xxhash64(key), F.lit(3))
    return reduce(lambda a, b: a.unionByName(b), [summary(rows.where(part == i)) for i in (2, 1, 0, 1)])


def test_any_split_merges_to_the_batch_results(spark):
    polls = read_table(spark, data_dir("sf0.001"), "polls")
    blocks = _split(polls, summaries.poll_blocks, "request_id").persist()
    plan = runs.RunPlan(polls)
    assert diff(summaries.run_outcomes(blocks).collect(), plan.outcomes().collect()) == ""
    lines = _split(polls, summaries.first_lines, "request_id")
    assert diff(summaries.line_templates(lines, blocks).collect(), run_reports.line_templates(plan).collect()) == ""
    events = read_table(spark, data_dir("sf0.001"), "trigger_events")
    kept = _split(events, summaries.handled_events, "body").distinct()
    assert diff(followers.decide_runs(kept).collect(), followers.trigger_event_handling(events).collect()) == ""


def test_repeated_lines_are_dropped_before_their_templates_are_made(spark, capsys):
    summaries.first_lines(read_table(spark, data_dir("sf0.001"), "polls")).explain()
    plan = capsys.readouterr().out
    keys = re.findall(r"keys=\[(.*?)\]", plan)
    assert keys and not any("template" in key for key in keys)


def test_runs_that_stop_at_the_edge_of_a_block(spark):
    def poll(run: str, seq: int, status: str):  # made-up polls
        return ("w", "i", run, seq, None, None, None, 200, '{"value":[]}', 200, f'{{"status":"{status}"}}')

    rows = [poll(f"r{stop}", seq, "Completed" if seq == stop else "InProgress") for stop in (1, 63, 64, 127, 128, 500) for seq in range(1, 200)]
    polls = spark.createDataFrame(rows, schemas.POLLS)
    found = {r.run_id: (r.outcome, r.n_polls) for r in summaries.run_outcomes(summaries.poll_blocks(polls)).collect()}
    assert found == {f"r{stop}": ("success", stop) for stop in (1, 63, 64, 127, 128)} | {"r500": ("running", 199)}
    assert summaries.hourly_errors(summaries.poll_blocks(polls)).collect() == []


def test_merging_a_batch_again_changes_nothing(spark, tmp_path):
    polls = read_table(spark, data_dir("sf0.001"), "polls")
    late = F.col("poll_seq") % 2 == 0
    for number, part in [(0, polls.where(~late)), (1, polls.where(late)), (1, polls.where(late)), (2, polls.where(late))]:
        merged = streams.merge_run_outcomes(spark, part, str(tmp_path), number)
    assert diff(merged.collect(), runs.run_outcomes(polls).collect()) == ""


def test_landing_goes_on_after_a_stop(spark, tmp_path):
    polls = read_table(spark, data_dir("odd"), "polls")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    for _ in range(2):  # every row lands again after the stop
        polls.write.mode("append").parquet(landing)
        streams.stream_polls_bronze(spark, landing, root, available_now=True).awaitTermination()
    landed = streams.publish_polls_bronze(spark, root)
    assert diff(landed.select(*runs.POLL_KEY).collect(), polls.where(usable()).select(*runs.POLL_KEY).distinct().collect()) == ""
    bad = polls.where(~usable() | usable().isNull()).count()
    assert streams.read_quarantined_polls(spark, root).count() == 2 * bad

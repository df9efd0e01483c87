"""Small summaries of polls and events that merge in any order.

Every micro-batch is summed up by itself and its summary appended, so no batch reads what earlier ones stored.
A row about polls covers 64 consecutive poll numbers of one run, with one bit for each poll. Rows about the same
polls merge by union, minimum and maximum. Copies, late polls and replayed batches therefore change nothing.
Lines are kept as 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise import RUN
from pollwise.functions.times import utc_hour
from pollwise.operators import followers, run_reports, runs

_RUN = "workspace_id string, item_id string, run_id string"
BLOCKS = (
    f"{_RUN}, block bigint, window_start timestamp, polls bigint, log_errors bigint, status_errors bigint, "
    "stop struct<poll_seq:bigint,log_error:boolean,status_error:boolean,status:string>, "
    "last struct<poll_seq:bigint,status:string>, last_polled_at timestamp"
)
LINES = f"{_RUN}, template string, line binary, poll_seq bigint"
EVENTS = f"event_id bigint, {_RUN}, emitted_at timestamp, label string, line binary"


class Summary(NamedTuple):
    """A table of summaries: its schema, the summary of a micro-batch, and how summaries merge."""

    schema: str
    of: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


def merged_blocks(rows: DataFrame) -> DataFrame:
    """One row per run, 64 poll numbers and hour."""
    return rows.groupBy(*RUN, "block", "window_start").agg(
        *(F.bit_or(bits).alias(bits) for bits in ("polls", "log_errors", "status_errors")),
        F.min("stop").alias("stop"),
        F.max("last").alias("last"),
        F.max("last_polled_at").alias("last_polled_at"),
    )


def poll_blocks(polls: DataFrame) -> DataFrame:
    """Per run, 64 poll numbers and UTC hour: which polls landed or failed, the first that stops the run, and the last."""
    bit = F.expr("shiftleft(1L, cast(poll_seq % 64 as int))")

    def bit_if(condition: str) -> Column:
        return F.when(F.col(condition), bit).otherwise(F.lit(0).cast("bigint"))

    return merged_blocks(
        runs.flag_polls(polls).select(
            *RUN,
            F.expr("poll_seq div 64").alias("block"),
            utc_hour("polled_at").alias("window_start"),
            bit.alias("polls"),
            bit_if("log_error").alias("log_errors"),
            bit_if("status_error").alias("status_errors"),
            F.when(F.col("stops"), F.struct("poll_seq", "log_error", "status_error", "status")).alias("stop"),
            F.struct("poll_seq", "status").alias("last"),
            F.col("polled_at").alias("last_polled_at"),
        )
    )


def run_stops(blocks: DataFrame) -> DataFrame:
    """Per run, its stop poll (null for a run that goes on) and its last poll."""
    ends = blocks.groupBy(*RUN).agg(F.min("stop").alias("stop"), F.max("last").alias("last"), F.max("last_polled_at").alias("last_polled_at"))
    return ends.select(
        *RUN,
        *(F.col(f"stop.{name}").alias(f"stop_{name}") for name in ("poll_seq", "log_error", "status_error", "status")),
        F.col("last.poll_seq").alias("last_poll_seq"),
        "last_polled_at",
        F.col("last.status").alias("last_status"),
    )


def run_outcomes(blocks: DataFrame) -> DataFrame:
    """The outcome of every run, as ``runs.run_outcomes`` finds it from the polls themselves."""
    upto = F.expr("polls & shiftrightunsigned(-1L, 63 - cast(stop_poll_seq % 64 as int))")
    place = F.expr("block - stop_poll_seq div 64")
    kept = F.when(place > 0, F.lit(0).cast("bigint")).when(place == 0, upto).otherwise(F.col("polls"))
    counted = merged_blocks(blocks).select(*RUN, "block", "polls").join(run_stops(blocks), RUN)
    stop = [name for name in counted.columns if name.startswith("stop_")]
    return runs.outcome_rows(counted.groupBy(*RUN, *stop).agg(F.sum(F.bit_count(kept)).alias("n_polls")))


def hourly_errors(blocks: DataFrame) -> DataFrame:
    """Distinct polls and failed fetches per UTC hour."""
    counts = {"n_polls": "polls", "n_log_errors": "log_errors", "n_status_errors": "status_errors"}
    timed = merged_blocks(blocks.where("window_start is not null"))
    return timed.groupBy("window_start").agg(*(F.sum(F.bit_count(bits)).alias(name) for name, bits in counts.items()))


def _hashed(line: str) -> Column:
    return F.unhex(F.md5(F.col(line))).alias(line)


def merged_lines(rows: DataFrame) -> DataFrame:
    """One row per run and line."""
    return rows.groupBy(*RUN, "template", "line").agg(F.min("poll_seq").alias("poll_seq"))


def first_lines(polls: DataFrame) -> DataFrame:
    """Per run and distinct line, its template and the first poll that shows it.

    Neighbouring polls repeat most lines, so templates and hashes are made once the repeats are gone.
    """
    lines = runs.snapshot_lines(runs.flag_polls(polls)).where("line is not null")
    first = lines.groupBy(*RUN, "line").agg(F.min("poll_seq").alias("poll_seq"))
    return first.select(*RUN, run_reports.line_template("line").alias("template"), _hashed("line"), "poll_seq")


def line_templates(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Lines, runs and items per template, without lines first seen after their run's stop."""
    return run_reports.count_templates(runs.with_stop(merged_lines(lines), run_stops(blocks)).where(runs.at_or_before_stop()))


def handled_events(events: DataFrame) -> DataFrame:
    """Each distinct event's place and label, without its body."""
    return followers.label_events(followers.distinct_events(events)).select("event_id", *RUN, "emitted_at", "label", _hashed("line"))


POLLS = Summary(BLOCKS, poll_blocks, merged_blocks)
FIRST_LINES = Summary(LINES, first_lines, merged_lines)
HANDLED = Summary(EVENTS, handled_events, DataFrame.distinct)

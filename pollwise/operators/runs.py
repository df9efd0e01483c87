"""Core run operators: from landed polls to ordered events and outcomes.

A run is keyed by ``workspace_id, item_id, run_id``.  Each poll fetched the
run's log (a window of recent lines) and then its status.  Copies of a
``(run, poll_seq)`` are identical and count once.  A run stops at its first
poll that is in error or reports a terminal status; later polls are ignored,
so lines that only appear after the stop are never emitted.  Every line is
emitted once per run, at its first ``(poll_seq, pos)``, followed by one
terminal event when the stop poll was error-free.

How the plan stays cheap at scale:

* Flags are per-row expressions, computed before any shuffle.  Only narrow
  key and flag columns are de-duplicated; log bodies are never shuffled.
* The stop of a run is a partial aggregate (one small row per run).
* "First occurrence" commutes with the stop filter: the smallest
  ``(poll_seq, pos)`` of a line over all polls is at or before the stop
  exactly when the line occurs in a kept poll, and then it is the same
  position.  Lines are therefore exploded map-side, reduced by a partial
  ``min`` per ``(run, line)`` (which also folds overlapping snapshots and
  landed copies), and only the reduced rows meet the stop table.  The
  position is packed into one long so the reduction is a hash aggregate.
* The stop table is derived from the de-duplicated facts, so every result
  shares one facts exchange and one line reduction.
* Kept lines meet the kept polls on ``(run, poll_seq)``, so the line rows
  are spread over a run's polls rather than gathered per run: one busy run
  never lands in a single task.  Event numbers are a row number within each
  poll (bounded by one snapshot) plus the poll's offset, the running count of
  new lines in earlier polls, taken over small per-poll counts with a blocked
  scan (``scans``), so no window sorts all polls or lines of a run either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise import RUN
from pollwise.functions import bodies
from pollwise.operators import scans

POLL_KEY = [*RUN, "poll_seq"]

# Narrow per-poll columns kept after de-duplication.
FACT_COLUMNS = [
    *POLL_KEY,
    "polled_at",
    "ingested_at",
    "log_error",
    "status_error",
    "status",
    "is_terminal",
    "stops",
    "n_values",
]


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per ``(run, poll_seq)`` with every column; landed copies are identical."""
    return polls.dropDuplicates(POLL_KEY)


def flag_polls(polls: DataFrame) -> DataFrame:
    """Add ``log_error``, ``status_error``, ``status``, ``is_terminal``,
    ``stops`` (error or terminal) and ``n_values`` (snapshot size) per row.
    Rows whose poll number is missing or out of range have no place in a run and are left out."""
    placed = polls.where((F.col("poll_seq") >= 1) & (F.col("poll_seq") < MAX_PACKED_POLL_SEQ))
    return (
        placed.withColumn("log_error", bodies.log_error("log_http", "log_body"))
        .withColumn("status_error", bodies.status_error("log_error", "status_http", "status_body"))
        .withColumn("status", bodies.reported_status(F.col("log_error") | F.col("status_error")))
        .withColumn("is_terminal", bodies.is_terminal("status"))
        .withColumn("stops", F.col("log_error") | F.col("status_error") | F.col("is_terminal"))
        .withColumn(
            "n_values",
            F.when(~F.col("log_error"), F.coalesce(F.size(bodies.log_values("log_body")), F.lit(0)))
            .otherwise(F.lit(0))
            .cast("bigint"),
        )
    )


def poll_facts(flagged: DataFrame) -> DataFrame:
    """Distinct polls with narrow columns only (no bodies).

    Landed copies of a poll are exact copies, so their narrow rows are equal
    and ``distinct`` keeps one; grouping on all columns stays a hash aggregate.
    Poll keys are always filled; stating it here keeps every use of the facts
    the same plan, so one exchange (and one scan of the bodies) serves them all.
    """
    keyed = F.lit(True)
    for c in POLL_KEY:
        keyed = keyed & F.col(c).isNotNull()
    return flagged.where(keyed).select(*FACT_COLUMNS).distinct()


def flag_poll_errors(polls: DataFrame) -> DataFrame:
    """Per distinct poll, whether its log or status fetch failed."""
    return poll_facts(flag_polls(polls)).select(*POLL_KEY, "log_error", "status_error")


def poll_statuses(polls: DataFrame) -> DataFrame:
    """Per distinct poll, the reported status and whether it is terminal."""
    return poll_facts(flag_polls(polls)).select(*POLL_KEY, "status", "is_terminal")


def stop_polls(flagged: DataFrame) -> DataFrame:
    """Per run that stopped, its stop poll: the lowest ``poll_seq`` in error
    or terminal, with that poll's error flags, status and poll time."""
    # The stop is the min_by over stopping polls only (a NULL order value is
    # skipped); no filter goes below the aggregate, so this reads the same
    # de-duplicated facts exchange as every other result instead of its own scan.
    s = F.struct("poll_seq", "log_error", "status_error", "status", "polled_at")
    return (
        flagged.groupBy(*RUN)
        .agg(F.min_by(s, F.when(F.col("stops"), F.col("poll_seq"))).alias("s"))
        .where(F.col("s").isNotNull())
        .select(
            *RUN,
            F.col("s.poll_seq").alias("stop_poll_seq"),
            F.col("s.log_error").alias("stop_log_error"),
            F.col("s.status_error").alias("stop_status_error"),
            F.col("s.status").alias("stop_status"),
            F.col("s.polled_at").alias("stop_polled_at"),
        )
    )


def with_stop(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Attach each row's run stop columns (NULL for runs that never stopped)."""
    return df.join(stops, RUN, "left")


def at_or_before_stop(poll_seq: str = "poll_seq") -> F.Column:
    return F.col("stop_poll_seq").isNull() | (F.col(poll_seq) <= F.col("stop_poll_seq"))


def usable_snapshots(flagged: DataFrame) -> DataFrame:
    """The log bodies of distinct polls without a log error. Copies are equal, so ``distinct`` keeps one."""
    return flagged.where(~F.col("log_error") & (F.col("n_values") > 0)).select(*POLL_KEY, "log_error", "log_body").distinct()


def snapshot_lines(flagged: DataFrame) -> DataFrame:
    """One row per element of each usable log snapshot, with ``pos`` from 0."""
    return flagged.where(~F.col("log_error")).select(
        *POLL_KEY, F.posexplode(bodies.log_values("log_body")).alias("pos", "line")
    )


def explode_log_lines(polls: DataFrame) -> DataFrame:
    """Every line of every distinct poll without a log error, before de-duplication.

    Copies of a poll are dropped while its lines are still one text, so lines are not shuffled one by one.
    """
    return snapshot_lines(usable_snapshots(flag_polls(polls))).select(*POLL_KEY, F.col("pos").cast("int"), "line")


# Positions are packed as poll_seq * 2^31 + pos (pos is an INT index), which
# orders exactly like (poll_seq, pos) for poll numbers below 2^32.
POS_BITS = 31
MAX_PACKED_POLL_SEQ = 1 << 32


def packed_position(poll_seq: str = "poll_seq", pos: str = "pos") -> F.Column:
    """``(poll_seq, pos)`` as one long in the same order; fails loudly outside its range."""
    seq = F.col(poll_seq)
    packed = seq * F.lit(1 << POS_BITS) + F.col(pos).cast("bigint")
    in_range = (seq >= 0) & (seq < MAX_PACKED_POLL_SEQ)
    return F.when(in_range, packed).otherwise(F.raise_error(F.lit("poll_seq outside 0 .. 2^32")).cast("bigint"))


def first_occurrences(lines: DataFrame) -> DataFrame:
    """Per ``(run, line)``, the smallest ``(poll_seq, pos)``; NULL lines form one group."""
    first = lines.groupBy(*RUN, "line").agg(F.min(packed_position()).alias("_p"))
    return first.select(
        *RUN,
        "line",
        F.shiftright(F.col("_p"), POS_BITS).alias("poll_seq"),
        (F.col("_p") % F.lit(1 << POS_BITS)).cast("int").alias("pos"),
    )


def outcome_label() -> F.Column:
    """success, failed, error or running from a run's stop columns."""
    return (
        F.when(F.col("stop_poll_seq").isNull(), "running")
        .when(F.col("stop_log_error") | F.col("stop_status_error"), "error")
        .when(F.col("stop_status") == "Completed", "success")
        .otherwise("failed")
    )


def outcome_rows(counted: DataFrame) -> DataFrame:
    """The outcome of each run from its stop columns and ``n_polls``."""
    errored = F.col("stop_log_error") | F.col("stop_status_error")
    return counted.select(
        *RUN,
        outcome_label().alias("outcome"),
        F.when(F.col("stop_poll_seq").isNotNull() & ~errored, F.col("stop_status")).alias("terminal_status"),
        "stop_poll_seq",
        "n_polls",
    )


class RunPlan:
    """The shared plan of one polls table: flags, stops, facts and lines.

    Every run result is derived from these frames, which keeps the queries
    consistent and lets Spark reuse identical exchanges within one job.
    Polls known to be ``distinct`` and keyed, as in the bronze layer, need no shuffle to drop copies.
    """

    def __init__(self, polls: DataFrame, distinct: bool = False):
        self.flagged = flag_polls(polls)
        self.facts = self.flagged.select(*FACT_COLUMNS) if distinct else poll_facts(self.flagged)
        self.stops = stop_polls(self.facts)
        # First position of each (run, line) over all usable polls.
        first = first_occurrences(snapshot_lines(self.flagged))
        self.first_all = with_stop(first, self.stops)
        self.first_seen = first.join(self.kept_polls(), POLL_KEY).select(*RUN, "line", "poll_seq", "pos")

    def facts_with_stop(self) -> DataFrame:
        return with_stop(self.facts, self.stops)

    def kept_facts(self) -> DataFrame:
        """Distinct polls up to and including their run's stop, with stop columns."""
        return self.facts_with_stop().where(at_or_before_stop())

    def until_terminal(self) -> DataFrame:
        return self.kept_facts().select(
            *POLL_KEY, F.coalesce(F.col("poll_seq") == F.col("stop_poll_seq"), F.lit(False)).alias("is_stop")
        )

    def kept_polls(self) -> DataFrame:
        """Distinct ``(run, poll_seq)`` up to and including each run's stop."""
        return self.kept_facts().select(*POLL_KEY).distinct()

    def poll_line_counts(self) -> DataFrame:
        """Per kept poll that brought new lines, how many (``n_new``)."""
        return self.first_seen.groupBy(*POLL_KEY).agg(F.count(F.lit(1)).alias("n_new"))

    def poll_offsets(self) -> DataFrame:
        """Per kept poll with new lines: ``offset``, the number of the run's
        lines first seen in earlier polls, and the run's ``n_lines``."""
        offsets = scans.running_sum(
            self.poll_line_counts(), RUN, "poll_seq", "n_new", "offset", inclusive=False, total="n_lines"
        )
        return offsets.select(*POLL_KEY, F.col("offset").cast("bigint"), F.col("n_lines").cast("bigint"))

    def numbered(self) -> DataFrame:
        """First-seen lines with ``event_seq`` and the run's ``n_lines``."""
        in_poll = Window.partitionBy(*POLL_KEY).orderBy("pos", "line")
        return (
            self.first_seen.withColumn("_r", F.row_number().over(in_poll))
            .join(self.poll_offsets(), POLL_KEY)
            .select(
                *RUN,
                "line",
                "poll_seq",
                "pos",
                (F.col("offset") + F.col("_r")).cast("bigint").alias("event_seq"),
                "n_lines",
            )
        )

    def log_events(self) -> DataFrame:
        """Numbered log events (kind ``log``)."""
        return self.numbered().select(
            *RUN,
            "event_seq",
            "poll_seq",
            F.col("pos").cast("int").alias("pos"),
            F.lit("log").alias("kind"),
            "line",
            F.lit(None).cast("string").alias("status"),
        )

    def line_counts(self) -> DataFrame:
        """Per run with lines, the number of its log events."""
        return self.poll_line_counts().groupBy(*RUN).agg(F.sum("n_new").cast("bigint").alias("n_lines"))

    def terminal_events(self) -> DataFrame:
        """One status event per run whose stop poll is error-free (so terminal),
        numbered after the run's log events."""
        ended = self.stops.where(~F.col("stop_log_error") & ~F.col("stop_status_error"))
        return ended.join(self.line_counts(), RUN, "left").select(
            *RUN,
            (F.coalesce(F.col("n_lines"), F.lit(0)) + 1).cast("bigint").alias("event_seq"),
            F.col("stop_poll_seq").alias("poll_seq"),
            F.lit(None).cast("int").alias("pos"),
            F.lit("status").alias("kind"),
            F.lit(None).cast("string").alias("line"),
            F.col("stop_status").alias("status"),
        )

    def events(self) -> DataFrame:
        return self.log_events().unionByName(self.terminal_events())

    def outcomes(self) -> DataFrame:
        """One row per run: outcome, terminal status, stop poll and kept poll count."""
        counted = (
            self.kept_facts()
            .groupBy(*RUN)
            .agg(
                F.count(F.lit(1)).alias("n_polls"),
                F.first("stop_poll_seq").alias("stop_poll_seq"),
                F.first("stop_log_error").alias("stop_log_error"),
                F.first("stop_status_error").alias("stop_status_error"),
                F.first("stop_status").alias("stop_status"),
            )
        )
        return outcome_rows(counted)


def until_terminal(polls: DataFrame) -> DataFrame:
    """Each run's distinct polls up to its stop; ``is_stop`` marks the stop."""
    return RunPlan(polls).until_terminal()


def first_seen_lines(polls: DataFrame) -> DataFrame:
    """First occurrence of each distinct line of each run, among kept polls."""
    return RunPlan(polls).first_seen


def run_log_events(polls: DataFrame) -> DataFrame:
    """Per run, its distinct lines in first-polled order, then its terminal event."""
    return RunPlan(polls).events()


def run_outcomes(polls: DataFrame) -> DataFrame:
    """One outcome per run: success, failed, error or running."""
    return RunPlan(polls).outcomes()


def anti_join_lines(pairs: DataFrame, emitted: DataFrame) -> DataFrame:
    """Rows of ``pairs`` with no equal ``(run, line)`` in ``emitted``; NULL lines match."""
    e = emitted.select(*[F.col(c).alias(f"_e_{c}") for c in [*RUN, "line"]])
    cond = [pairs[c] == e[f"_e_{c}"] for c in RUN] + [pairs["line"].eqNullSafe(e["_e_line"])]
    return pairs.join(e, cond, "left_anti")


def unseen_lines(polls: DataFrame, emitted: DataFrame) -> DataFrame:
    """Distinct ``(run, line)`` pairs of any usable snapshot not yet emitted."""
    pairs = snapshot_lines(flag_polls(polls)).select(*RUN, "line").distinct()
    return anti_join_lines(pairs, emitted)


def sequence_events(events: DataFrame) -> DataFrame:
    """Add ``event_seq``: the emission order within each run, by ``poll_seq``
    then ``pos`` (a status event, with NULL ``pos``, comes last in its poll)."""
    in_poll = Window.partitionBy(*POLL_KEY).orderBy(F.col("pos").asc_nulls_last(), F.col("line"))
    per_poll = events.groupBy(*POLL_KEY).agg(F.count(F.lit(1)).alias("_n"))
    offsets = scans.running_sum(per_poll, RUN, "poll_seq", "_n", "_offset", inclusive=False).drop("_n")
    numbered = events.withColumn("_r", F.row_number().over(in_poll)).join(offsets, POLL_KEY)
    return numbered.withColumn("event_seq", (F.col("_offset") + F.col("_r")).cast("bigint")).drop("_r", "_offset")


def run_events(polls: DataFrame) -> DataFrame:
    """Each run's log events merged with its terminal event, numbered in order."""
    return run_log_events(polls)


def extract_status(polls: DataFrame) -> DataFrame:
    """The polls with ``status``: the string under ``status`` of a usable
    status body, NULL when absent, not a string or when a fetch failed."""
    return flag_polls(polls).drop("is_terminal", "stops", "n_values")

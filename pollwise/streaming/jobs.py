"""Structured Streaming jobs over landed poll, event and log-record files.

Every job reads a folder of landed Parquet files as a stream with the
declared schema, picks up new files at a fixed interval (10 seconds by
default, or everything available now and then stop), and keeps its
progress in a checkpoint under ``root``.  Results are kept in stores under
``root``; the ``read_*`` functions return a job's current result.

No micro-batch reads what earlier ones stored. Results per run come from
summaries that merge in any order (see ``summaries``); jobs that pass rows on
drop copies with checkpointed state. Neither is bounded in time: copies may land
in any later micro-batch or after a restart, and late polls are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollwise import RUN, schemas
from pollwise.operators import followers, sessions
from pollwise.operators.runs import POLL_KEY
from pollwise.plans.landing import usable
from pollwise.sources import lakehouse
from pollwise.sources.store import CompactedStore
from pollwise.streaming import summaries
from pollwise.streaming.follower import FOLLOWED, follow_runs
from pollwise.streaming.summaries import Summary

DEFAULT_INTERVAL = "10 seconds"
# A missing poll number is taken as lost once the poll that follows it has
# waited this long (processing time); polls land at most a few hours late.
DEFAULT_GAP_WAIT_SECONDS = 6 * 3600
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A file stream of ``path`` with the declared ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_polls(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landed poll files under ``path`` as a stream with the declared schema."""
    return read_stream(spark, path, schemas.POLLS, max_files)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _summaries(spark: SparkSession, path: str, table: Summary) -> CompactedStore:
    return CompactedStore(spark, path, table.schema, table.merge)


def _start_summary(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    job: str,
    tables: dict[str, Summary],
    available_now: bool,
    interval: str,
) -> StreamingQuery:
    """Append summaries of each micro-batch to the job's tables.

    A batch replayed after a failure appends its summaries again, which merging undoes.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        for name, table in tables.items():
            _summaries(spark, f"{root}/{job}/{name}", table).add(table.of(batch))

    return _start(rows, handle, f"{root}/checkpoints/{job}", available_now, interval)


# --- landing -------------------------------------------------------------------


def stream_polls_bronze(
    spark: SparkSession,
    source: str,
    root: str,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each distinct poll to the bronze layer once; rows that cannot be keyed go to quarantine.

    The keys of landed polls are checkpointed state, which holds for copies in any later micro-batch.
    """
    polls = stream_polls(spark, source, max_files)
    good = polls.where(usable()).dropDuplicates(POLL_KEY).withColumn("usable", F.lit(True))
    bad = stream_polls(spark, source, max_files).where(~usable() | usable().isNull()).withColumn("usable", F.lit(False))
    return start_stateful(spark, good.unionByName(bad), f"{root}/bronze/polls", f"{root}/checkpoints/polls_bronze", available_now, interval, by=("usable",))


def read_quarantined_polls(spark: SparkSession, root: str) -> DataFrame:
    """The landed rows that cannot be keyed."""
    return spark.read.schema(schemas.POLLS + ", usable boolean").parquet(f"{root}/bronze/polls").where("not usable").drop("usable")


def publish_polls_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Expose the landed polls as the view ``telemetry_bronze.polls_stream``; the files stay in place."""
    lakehouse.create_layers(spark)
    name = f"{lakehouse.BRONZE}.polls_stream"
    columns = ", ".join(part.split()[0] for part in schemas.POLLS.split(", "))
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{root}/bronze/polls` WHERE usable = 'true'")
    return spark.table(name)


# --- follower events -------------------------------------------------------------


def stream_event_classes(
    spark: SparkSession,
    source: str,
    root: str,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    max_files: int | None = None,
) -> StreamingQuery:
    """Classify each follower event once, when it first lands. The ids of landed events are checkpointed state."""
    classified = followers.classify_events(read_stream(spark, source, schemas.TRIGGER_EVENTS, max_files))
    return start_stateful(spark, classified, f"{root}/event_classes", f"{root}/checkpoints/event_classes", available_now, interval, by=())


CLASSIFIED = "event_id bigint, workspace_id string, item_id string, run_id string, label string, line string, status string"


def read_event_classes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CLASSIFIED).parquet(f"{root}/event_classes")


def stream_trigger_event_handling(
    spark: SparkSession,
    source: str,
    root: str,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep each followed run's result current as its events land."""
    stream = read_stream(spark, source, schemas.TRIGGER_EVENTS, max_files)
    return _start_summary(spark, stream, root, "event_handling", {"events": summaries.HANDLED}, available_now, interval)


def read_trigger_event_handling(spark: SparkSession, root: str) -> DataFrame:
    """Each run's result from all events landed so far."""
    return followers.decide_runs(_summaries(spark, f"{root}/event_handling/events", summaries.HANDLED).read().distinct())


# --- run results ---------------------------------------------------------------

POLL_TABLES = {"polls": summaries.POLLS}
LINE_TABLES = POLL_TABLES | {"lines": summaries.FIRST_LINES}


def _start_poll_summary(spark, source, root, job, tables, available_now, interval, max_files) -> StreamingQuery:
    polls = stream_polls(spark, source, max_files).where(usable())
    return _start_summary(spark, polls, root, job, tables, available_now, interval)


def _poll_blocks(spark: SparkSession, root: str, job: str) -> DataFrame:
    return _summaries(spark, f"{root}/{job}/polls", summaries.POLLS).read()


def stream_run_outcomes(spark, source, root, available_now=False, interval=DEFAULT_INTERVAL, max_files=None):
    """Keep every run's outcome current as its polls land."""
    return _start_poll_summary(spark, source, root, "run_outcomes", POLL_TABLES, available_now, interval, max_files)


def read_run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return summaries.run_outcomes(_poll_blocks(spark, root, "run_outcomes"))


def stream_stalled_runs(spark, source, root, available_now=False, interval=DEFAULT_INTERVAL, max_files=None):
    """Keep each run's stop and last poll current; ``read_stalled_runs`` picks the stalled ones."""
    return _start_poll_summary(spark, source, root, "stalled_runs", POLL_TABLES, available_now, interval, max_files)


def read_stalled_runs(spark: SparkSession, root: str, idle_seconds: int = 3600) -> DataFrame:
    """Runs that never stopped and have been quiet for ``idle_seconds`` before
    the latest poll time seen so far."""
    last = summaries.run_stops(_poll_blocks(spark, root, "stalled_runs"))
    end = last.select(F.max("last_polled_at")).scalar()
    cutoff = F.timestamp_micros(F.unix_micros(F.lit(end)) - F.lit(idle_seconds * 1_000_000))
    quiet = F.col("last_polled_at").isNull() | (F.col("last_polled_at") <= cutoff)
    return last.where(F.col("stop_poll_seq").isNull() & quiet).select(*RUN, "last_poll_seq", "last_polled_at", "last_status")


def stream_line_templates(spark, source, root, available_now=False, interval=DEFAULT_INTERVAL, max_files=None):
    """Keep the first poll of each run's lines current; ``read_line_templates`` counts them."""
    return _start_poll_summary(spark, source, root, "line_templates", LINE_TABLES, available_now, interval, max_files)


def read_line_templates(spark: SparkSession, root: str) -> DataFrame:
    lines = _summaries(spark, f"{root}/line_templates/lines", summaries.FIRST_LINES).read()
    return summaries.line_templates(lines, _poll_blocks(spark, root, "line_templates"))


def stream_poll_error_counts(spark, source, root, available_now=False, interval=DEFAULT_INTERVAL, max_files=None):
    """Count each distinct poll once, in its UTC hour."""
    return _start_poll_summary(spark, source, root, "hourly_counts", POLL_TABLES, available_now, interval, max_files)


def read_poll_error_counts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.hourly_errors(_poll_blocks(spark, root, "hourly_counts"))


# --- session logs ----------------------------------------------------------------


def stream_session_logs(
    spark: SparkSession,
    source: str,
    invocations: DataFrame,
    root: str,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each distinct record to its session's folder once, tagged with what ``invocations`` says when it lands.

    The ids of landed records are checkpointed state. A session's records are brought together before they are
    written, so each micro-batch adds one file to a session's folder. Give the stream a ``root`` of its own: Spark's
    readers only see what the stream wrote there, not sessions that ``lakehouse.save_session_logs`` adds.
    """
    records = read_stream(spark, source, schemas.LOG_RECORDS, max_files)
    tagged = sessions.filter_log_level(sessions.tag_session_logs(records, sessions.resolve_invocation_params(invocations)))
    folders = [lakehouse.partition_value(column).alias(name) for column, name in lakehouse.PARTITIONS.items()]
    by = tuple(lakehouse.PARTITIONS.values())
    saved = tagged.select("*", F.lit(0).cast("bigint").alias("saved_at"), *folders).repartition(*by)
    return start_stateful(spark, saved, f"{root}/logs", f"{root}/checkpoints/session_logs", available_now, interval, by=by)


# --- run events --------------------------------------------------------------------


def stream_run_events(
    spark: SparkSession,
    source: str,
    root: str,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
    max_files: int | None = None,
    gap_wait_seconds: int = DEFAULT_GAP_WAIT_SECONDS,
) -> StreamingQuery:
    """Append each run's events once, in order, to a table under ``root``.

    Progress is kept as checkpointed state per run (see ``follower``), so a restart goes on where the
    stream stopped. After a restart, and with ``available_now``, runs held back by a missing poll are
    looked at when a poll file lands; otherwise also while nothing lands.
    """
    polls = stream_polls(spark, source, max_files).where(usable())
    events = follow_runs(polls, gap_wait_seconds)
    return start_stateful(spark, events, f"{root}/run_events", f"{root}/checkpoints/run_events", available_now, interval, idle_batches=not available_now)


def start_stateful(spark: SparkSession, rows: DataFrame, path: str, checkpoint: str, available_now: bool, interval: str, idle_batches: bool = True, by: tuple[str, ...] = ("late",)) -> StreamingQuery:
    """Append rows with state per run to a table, partitioned by the columns ``by``.

    The state needs RocksDB. ``idle_batches`` also runs batches without new files, to wake timers; with timers
    by the clock on the wall they would keep a finite run going for ever.
    """
    writer = rows.writeStream.format("parquet").partitionBy(*by).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.noDataMicroBatches.enabled": str(idle_batches).lower(),
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start(path)  # a started stream keeps the settings it began with
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def finish_run_events(spark: SparkSession, source: str, root: str) -> None:
    """Declare the input complete: count every missing poll as lost and emit what waited behind it.

    Call it when ``stream_run_events`` has stopped. It adds a file without rows to ``source``, because
    a restarted stream only wakes held runs when there is a new file.
    """
    spark.createDataFrame([], schemas.POLLS).write.mode("append").parquet(source)
    query = stream_run_events(spark, source, root, available_now=True, gap_wait_seconds=0)
    query.awaitTermination()


def _followed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(FOLLOWED).parquet(f"{root}/run_events")


def read_run_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event written so far."""
    return _followed(spark, root).where("not late").drop("late")


def read_late_polls(spark: SparkSession, root: str) -> DataFrame:
    """Lines and end statuses of polls that landed after they had been counted as lost."""
    return _followed(spark, root).where("late").drop("late", "event_seq").distinct()


def read_new_lines(spark: SparkSession, root: str) -> DataFrame:
    """The (run, line) pairs emitted so far: the key columns of the log events."""
    return read_run_events(spark, root).where("kind = 'log'").select(*RUN, "line")


# --- batch merges of run outcomes -------------------------------------------------


def merge_run_outcomes(spark: SparkSession, polls: DataFrame, root: str, batch_no: int) -> DataFrame:
    """Merge one batch of polls into the run outcomes kept under ``root`` and
    publish the current outcomes to ``telemetry_gold.run_outcomes_merged``.

    Only the batch's polls are read. Merging a batch again changes nothing.
    """
    store = _summaries(spark, f"{root}/merged_outcomes", summaries.POLLS)
    store.add(summaries.poll_blocks(polls.where(usable())), str(batch_no))
    return lakehouse.publish(spark, summaries.run_outcomes(store.read()), lakehouse.GOLD, "run_outcomes_merged", f"{root}/gold")

"""Run log lines as log records with time, level and message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise import RUN
from pollwise.operators.runs import RunPlan
from pollwise.operators.sessions import INFO

LEVELS = {"DEBUG": 10, "INFO": 20, "WARN": 30, "WARNING": 30, "ERROR": 40, "CRITICAL": 50, "FATAL": 50}
#: A time such as ``2026-03-01 08:15:00,250``, then a level name that ends with the line or before a space.
HEADER = r"^((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) +(" + "|".join(LEVELS) + r")(?= |\z)"


def run_log_records(plan: RunPlan) -> DataFrame:
    """One record per log event of a run.

    A line that begins with a valid time (taken as UTC) and a level name gives both, and the rest of it is the
    message. Any other line is the message of an INFO record without a time. A line may hold line breaks.
    """
    stamp = F.translate(F.regexp_extract("line", HEADER, 1), ",", ".")
    events = plan.numbered().withColumn("logged_at", F.concat(stamp, F.lit("+00:00")).try_cast("timestamp"))
    headed = F.col("logged_at").isNotNull()
    level = F.regexp_extract("line", HEADER, 2)
    number = F.lit(None).cast("int")
    for name, value in LEVELS.items():
        number = F.when(level == name, value).otherwise(number)
    rest = F.substring("line", F.length(F.regexp_extract("line", HEADER, 0)) + 1, F.length("line"))
    return events.select(
        *RUN,
        "event_seq",
        "logged_at",
        F.when(headed, number).otherwise(INFO).alias("level_no"),
        F.when(headed, F.ltrim(rest)).otherwise(F.col("line")).alias("message"),
    )

"""Predict failures from a run's first log lines, and test the prediction on the past.

The first lines of a run describe the conditions it starts under. They are turned into signs: the kind of line,
and for each number in it how large it is. A logistic regression learns from runs that ended before a cut in
time which signs go with failure, and scores the runs that started after it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise import RUN
from pollwise.operators.run_reports import run_starts
from pollwise.operators.runs import RunPlan

#: Hashed signs; a few hundred are usual.
SIGNS = 1 << 14
#: Numbers are told apart in steps of about 26 percent.
STEPS = 3


def line_signs(line: Column) -> Column:
    """The signs of a log line: its first row without time, names and numbers, and each number's size.

    A number gives one sign for each step up to its size, so that near sizes share most signs.
    """
    said = F.regexp_replace(F.substring_index(line, "\n", 1), r"^\d{4}-\d\d-\d\d[ T][\d:.,]+\s*", "")
    said = F.regexp_replace(said, r"[\w.]*[A-Za-z]_[\w.]*|'[^']*'", "*")

    def of_kind(kind: Column, numbers: Column) -> Column:
        def sizes(number: Column, place: Column) -> Column:
            steps = F.floor(F.log2(number.cast("double") + 1) * STEPS).cast("int")
            return F.transform(F.sequence(F.lit(0), steps), lambda step: F.concat_ws("|", kind, place, step))

        return F.concat(F.array(kind), F.flatten(F.transform(numbers, sizes)))

    # Spark works out an expression inside a lambda for each element anew, so the texts come in as an element themselves.
    texts = F.transform(F.array(said), lambda text: F.struct(F.regexp_replace(text, "[0-9]+", "#").alias("kind"), F.regexp_extract_all(text, F.lit("([0-9]{1,300})")).alias("numbers")))
    return F.flatten(F.transform(texts, lambda text: of_kind(text["kind"], text["numbers"])))


def early_signs(plan: RunPlan, k: int) -> DataFrame:
    """Per run, the hashed signs among its first ``k`` log events; runs without lines are left out."""
    early = plan.log_events().where((F.col("event_seq") <= k) & F.col("line").isNotNull())
    signs = early.groupBy(*RUN).agg(F.array_distinct(F.flatten(F.collect_list(line_signs(F.col("line"))))).alias("signs"))
    return HashingTF(numFeatures=SIGNS, binary=True, inputCol="signs", outputCol="features").transform(signs).drop("signs")


def failure_risk_backtest(polls: DataFrame, cut: datetime, k: int = 10) -> DataFrame:
    """Score the runs that started at or after ``cut`` and ended, by their first ``k`` log events alone.

    Only polls made before ``cut`` are learned from; runs that had not ended by then are not. ``failed`` tells how a
    scored run ended. With no failed or no successful run to learn from, every risk is 0.5, as is that of runs without lines.
    """
    past = RunPlan(polls.where(F.col("polled_at") < F.lit(cut)))
    known = past.outcomes().where("outcome in ('success', 'failed')")
    learned = early_signs(past, k).join(known.select(*RUN, (F.col("outcome") == "failed").cast("double").alias("label")), RUN)

    # A run that started at or after the cut has no earlier polls, so each poll is parsed for one of the two plans only.
    plan = RunPlan(polls.where(F.col("polled_at").isNull() | (F.col("polled_at") >= F.lit(cut))))
    starts = run_starts(plan).where(F.col("first_polled_at").isNotNull()).join(past.facts.select(*RUN).distinct(), RUN, "left_anti")
    ended = plan.outcomes().where("outcome in ('success', 'failed')").join(starts, RUN)
    runs = ended.select(*RUN, F.col("first_polled_at").alias("started_at"), (F.col("outcome") == "failed").alias("failed"))
    learned = learned.persist()  # a row of hashed signs for each run; lost parts are made again
    if learned.select("label").distinct().count() < 2:
        return runs.withColumn("risk", F.lit(0.5))
    model = LogisticRegression(maxIter=25, regParam=0.02, standardization=False).fit(learned)
    learned.unpersist()
    scored = model.transform(early_signs(plan, k)).select(*RUN, vector_to_array("probability")[1].alias("risk"))
    return runs.join(scored, RUN, "left").withColumn("risk", F.coalesce("risk", F.lit(0.5)))

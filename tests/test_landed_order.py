"""Landed polls lie next to their neighbours, and later steps drop no copies again."""

from __future__ import annotations

from pyspark.sql import functions as F

from landed import made_up_polls
from pollwise import RUN
from pollwise.operators.runs import RunPlan
from pollwise.plans.landing import split_landed


def test_neighbouring_polls_land_in_one_task(spark):
    good = split_landed(made_up_polls(spark))[0]
    tasks = good.select(*RUN, F.expr("poll_seq div 64").alias("near"), F.spark_partition_id().alias("task"))
    assert tasks.groupBy(*RUN, "near").agg(F.countDistinct("task").alias("n")).where("n > 1").count() == 0


def test_distinct_polls_need_no_shuffle_for_their_facts(spark):
    good = split_landed(made_up_polls(spark))[0].localCheckpoint()
    facts = RunPlan(good, distinct=True).facts
    assert "Exchange" not in facts._jdf.queryExecution().executedPlan().toString()
    assert facts.exceptAll(RunPlan(good).facts).count() == 0 == RunPlan(good).facts.exceptAll(facts).count()

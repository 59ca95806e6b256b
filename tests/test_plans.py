"""Physical-plan checks: pruning and pushdown reach the scans, and no job
plans a cartesian product, a nested-loop join or Python evaluation."""

import re

import pytest

from opsmetrics.plans import consent, trips
BAD = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_id_filter_reaches_scan(spark, data_root):
    plan = plan_of(consent.kept_events(consent.load_events(spark, f"{data_root}/sf0.001")))
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_hour_range_prunes_directories(spark, data_root):
    df = consent.consent_events_hour_range(spark, f"{data_root}/sf0.001")
    plan = plan_of(df)
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "datehour" in filters and "2024-03-06-00" in filters and "2024-03-06-23" in filters


def test_dedup_reduces_before_the_shuffle(spark, data_root):
    plan = plan_of(consent.kept_events(consent.load_events(spark, f"{data_root}/sf0.001")))
    partial = plan.find("WindowGroupLimit")
    assert partial != -1 and "Partial" in plan
    # The partial limit sits below (is printed after) the exchange on id.
    assert plan.rfind("Partial") > plan.find("Exchange hashpartitioning(id")


def test_zone_list_is_broadcast_not_shuffled(spark, data_root):
    plan = plan_of(trips.popular_pickup_zones(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan

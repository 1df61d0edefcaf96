"""Physical plan checks: filters reach the scans, only needed columns are read, no Python runs
in the core jobs, and the top-k report never sorts everything."""

from __future__ import annotations

import contextlib
import io

from tripflow.operators import reports
from tripflow.operators.gold import daily_revenue_by_zone
from tripflow.plans.inputs import silver_plan


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_silver_filters_and_columns_reach_the_scans(spark, sf_small):
    plan = _plan(daily_revenue_by_zone(silver_plan(spark, sf_small)))
    assert plan.count("PushedFilters: [IsNotNull(") == 3
    assert "GreaterThanOrEqual(trip_distance,0.0)" in plan
    assert "LessThanOrEqual(trip_miles,200.0)" in plan
    # The yellow scan reads five of its twenty columns.
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    yellow = [line for line in schemas if "tpep_pickup_datetime" in line][0]
    assert "passenger_count" not in yellow and "Airport_fee" not in yellow


def test_no_python_evaluation_in_core_jobs(spark, sf_small):
    plan = _plan(daily_revenue_by_zone(silver_plan(spark, sf_small)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_aggregation_is_partial_before_the_shuffle(spark, sf_small):
    plan = _plan(daily_revenue_by_zone(silver_plan(spark, sf_small)))
    assert "partial_count" in plan and "partial_sum" in plan


def test_top_zones_is_a_top_k(spark, sf_small):
    daily = daily_revenue_by_zone(silver_plan(spark, sf_small))
    plan = _plan(reports.top_zones_by_revenue(daily))
    assert "TakeOrderedAndProject" in plan

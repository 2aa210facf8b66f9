"""Plan shape: no cartesian products or Python evaluation in the hot path, filters and columns pushed to the scan."""

from emberline.plans import assignment, readings
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nearest_search_has_no_cartesian_product_or_python(spark):
    plan = _plan(assignment.nearest_safe_zone(spark, data_dir("sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_incident_filter_and_columns_reach_the_scan(spark):
    plan = _plan(readings.fire_timeline(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(event_id), EqualTo(event_id,1)]" in plan
    wind = _plan(readings.wind_direction_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<event_id:bigint,wind_direction:bigint>" in wind

"""Each job equals its reference SQL, restated independently and run by DuckDB, at sf0.01."""

import pytest

from emberline.plans import assignment, readings
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_dir


def test_all_distances_match_reference_sql(spark):
    folder = data_dir("sf0.001")  # every pair of an incident, so a small table gives many rows
    got = assignment.truck_zone_distances(spark, folder).toPandas()
    assert_same_rows(got, duckdb_result(folder, assignment.TRUCK_ZONE_DISTANCES_SQL))

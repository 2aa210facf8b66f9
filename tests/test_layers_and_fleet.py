"""Supply levels, routes, footprints, heat, labels and scene centre on hand-derived cases."""

import pytest
from pyspark.sql import functions as F

from emberline.functions import text
from emberline.operators import fires as fire_ops
from tests.builders import fires


def test_heat_scale_spans_the_incident(spark):
    f = fires(spark, [(1, 1, 0.0, 0.0, 1, None, 1.0, 300), (2, 1, 0.0, 0.0, 1, None, 1.0, 650),
                      (3, 1, 0.0, 0.0, 1, None, 1.0, 1000), (4, 2, 0.0, 0.0, 1, None, 1.0, 500),
                      (5, 2, 0.0, 0.0, 1, None, 1.0, 500), (6, 2, 0.0, 0.0, 1, None, 1.0, None)])
    got = {r.fire_location_id: r.heat for r in fire_ops.heat_scale(f).collect()}
    assert got == {1: 0.0, 2: 0.5, 3: 1.0, 4: 0.5, 5: 0.5, 6: None}

"""Nearest vehicles at a first alarm: last known positions, ties and empty tables."""

import datetime as dt

from emberline.operators.first_alarm import first_alarm_dispatch
from emberline.operators.tiles import fire_map_tiles
from emberline.operators.timeline import after_action_timeline
from tests.builders import T0, fires, trucks


def _minutes(n):
    return T0 + dt.timedelta(minutes=n)


def _report(key, lat, minute, name, event=9, valid=True):
    return (key, event, lat, 0.0, valid, 3000, 2000, name, _minutes(minute))


def test_last_known_positions_decide(spark):
    alarms = fires(spark, [(1, 1, 0.0, 0.0, 1, _minutes(0)), (2, 1, 5.0, 0.0, 1, _minutes(-5), 5.0, 900),
                           (3, 2, 0.0, 0.0, 1, _minutes(30))])
    reports = trucks(spark, [
        _report(1, 5.0, -9, "Engine 1"), _report(2, 0.0, -5, " engine  1"),   # the later one counts, at the very second
        _report(3, 5.1, -60, "Engine 2", event=None), _report(4, 5.0, 10, "Engine 2"),
        _report(5, 0.0, -6, "Engine 3", valid=False),
        _report(6, 4.9, -7, "Engine 4"), _report(7, 5.1, -6, "Engine 5"),     # as far as each other: the later report first
    ])
    got = [(r.event_id, r.alarm_id, r.rank, r.fire_truck_id) for r in first_alarm_dispatch(alarms, reports, k=3).collect()]
    assert sorted(got) == [(1, 2, 1, 7), (1, 2, 2, 6), (1, 2, 3, 3), (2, 3, 1, 2), (2, 3, 2, 6), (2, 3, 3, 4)]


def test_empty_tables_give_no_vehicles_tiles_or_hours(spark):
    one_fire, one_truck = fires(spark, [(1, 1, 0.0, 0.0, 1)]), trucks(spark, [(1, 1, 0.0, 0.0)])
    no_fire, no_truck = one_fire.where("false"), one_truck.where("false")
    assert first_alarm_dispatch(no_fire, one_truck).count() == 0
    assert first_alarm_dispatch(one_fire, no_truck).count() == 0
    assert fire_map_tiles(no_fire, one_truck).count() == 0
    assert after_action_timeline(no_fire, one_truck).count() == 0
    hour = after_action_timeline(one_fire, no_truck).first()
    assert (hour.vehicles, hour.litres_of_water, hour.litres_of_fuel) == (0, 0, 0)

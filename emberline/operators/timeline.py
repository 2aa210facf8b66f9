"""The state of each incident's fleet beside its fire, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.fires import hour_start, hourly_incident_stats
from emberline.operators.fleet import identified_reports

_FLEET = ["vehicles", "litres_of_water", "litres_of_fuel"]


def _fleet_changes(trucks: DataFrame) -> DataFrame:
    """How vehicles, water and fuel of an incident change in each hour that has reports.

    Of a vehicle's reports within an hour only the latest counts, so the windows
    hold one row for each hour of a vehicle, however often it reports.
    """
    latest = F.max(F.struct("event_time", "fire_truck_id", "litres_of_water", "litres_of_fuel"))
    hourly = (identified_reports(trucks)
              .groupBy("event_id", "vehicle_key", hour_start("event_time").alias("hour_start"))
              .agg(latest.alias("_r")))
    before = Window.partitionBy("event_id", "vehicle_key").orderBy("hour_start")
    zero = F.lit(0).cast("long")

    def change(litres: str):
        now = F.coalesce(F.col(f"_r.{litres}"), zero)
        return now - F.coalesce(F.lag(now).over(before), zero)

    first = F.when(F.lag("hour_start").over(before).isNull(), 1).otherwise(0)
    changes = hourly.select("event_id", "hour_start", first.alias("vehicles"),
                            *[change(c).alias(c) for c in _FLEET[1:]])
    return changes.groupBy("event_id", "hour_start").agg(*[F.sum(c).alias(c) for c in _FLEET])


def after_action_timeline(fires: DataFrame, trucks: DataFrame) -> DataFrame:
    """Per incident and hour with readings: the fire, and the fleet as last reported by the end of that hour.

    A vehicle counts from its first report on. The fleet columns are running sums
    of hourly changes, and are 0 before the first report.
    """
    fire = hourly_incident_stats(fires).select("event_id", "hour_start", "readings", "max_temperature")
    both = fire.unionByName(_fleet_changes(trucks), allowMissingColumns=True)
    upto = Window.partitionBy("event_id").orderBy("hour_start").rangeBetween(Window.unboundedPreceding, 0)
    summed = {c: F.coalesce(F.sum(c).over(upto), F.lit(0).cast("long")) for c in _FLEET}
    return both.withColumns(summed).where(F.col("readings").isNotNull())

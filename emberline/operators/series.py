"""Neighbouring rows in time order within a group, without putting a whole group on one task.

A plain ``lag``/``lead`` window partitioned by the group key sends every row of
a key to one task, so a sensor or vehicle with a large share of the rows would
become one huge task. Here time is cut into blocks of ``block_seconds``:

* inside a (key, block) the neighbours come from a window, bounded by what one
  key records in one block;
* for the first and last row of a block the neighbour lies in an earlier or a
  later block. Each (key, block) is summarised by its first and last row (a
  min/max aggregate, combined map-side), and a window over that summary, one
  row per non-empty block, carries the last row of the previous block and the
  first row of the next one.

Order is (time, tie-breaker), as in the single window it replaces. Key columns
must not be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def with_neighbours(df: DataFrame, key: list[str], time_col: str, tie_col: str, carry: list[str],
                    block_seconds: int = 3600, previous: bool = True, following: bool = True) -> DataFrame:
    """``df`` with struct columns ``previous`` and/or ``following`` holding ``time_col``,
    ``tie_col`` and ``carry`` of the row before and after each row of its key (null at the ends)."""
    if block_seconds <= 0:
        raise ValueError("block_seconds must be positive")
    fields = [time_col, tie_col] + [c for c in carry if c not in (time_col, tie_col)]
    row = F.struct(*fields)
    epoch = ("TIMESTAMP_NTZ'1970-01-01 00:00:00'" if isinstance(df.schema[time_col].dataType, TimestampNTZType)
             else "TIMESTAMP'1970-01-01 00:00:00+00:00'")
    seconds = F.expr(f"timestampdiff(SECOND, {epoch}, `{time_col}`)")
    base = df.withColumn("_blk", F.floor(seconds / F.lit(block_seconds)))
    blocked = base
    inside = Window.partitionBy(*key, "_blk").orderBy(time_col, tie_col)
    if previous:
        blocked = blocked.withColumn("_prev_in", F.lag(row).over(inside))
    if following:
        blocked = blocked.withColumn("_next_in", F.lead(row).over(inside))
    summary = base.groupBy(*key, "_blk").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    across = Window.partitionBy(*key).orderBy("_blk")
    carried = [*key, "_blk"]
    if previous:
        carried.append(F.lag("_last").over(across).alias("_prev_out"))
    if following:
        carried.append(F.lead("_first").over(across).alias("_next_out"))
    joined = blocked.join(summary.select(*carried), [*key, "_blk"], "inner")
    if previous:
        joined = joined.withColumn("previous", F.coalesce("_prev_in", "_prev_out"))
    if following:
        joined = joined.withColumn("following", F.coalesce("_next_in", "_next_out"))
    return joined.drop("_blk", "_prev_in", "_prev_out", "_next_in", "_next_out")

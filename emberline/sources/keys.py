"""Gap-free row keys in (file path, line number) order, computed without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.session import shared_dir


def running_offsets(df: DataFrame, order_col: str, count_col: str) -> DataFrame:
    """Adds ``_offset``: the total of ``count_col`` over all rows with a smaller ``order_col``.

    The rows are range-partitioned by ``order_col`` and the partition assignment is
    fixed by a checkpoint in the shared folder. Each partition sums its own rows
    (a window per partition), and the partition totals, one row per partition,
    give each partition its starting offset.
    """
    shared_dir(df.sparkSession)
    ordered = df.repartitionByRange(F.col(order_col)).withColumn("_part", F.spark_partition_id())
    ordered = ordered.checkpoint(eager=True)
    totals = ordered.groupBy("_part").agg(F.sum(count_col).alias("_part_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_part_start"))
    inside = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (ordered.join(F.broadcast(starts), "_part")
            .withColumn("_offset", F.col("_part_start") + F.coalesce(F.sum(count_col).over(inside), F.lit(0)))
            .drop("_part", "_part_start"))


def number_rows(rows: DataFrame, key: str, start: int = 1, path_col: str = "file_path",
                line_col: str = "line_number", block_lines: int = 1_000_000) -> DataFrame:
    """Numbers rows ``start, start + 1, ...`` without gaps in path order, then line order.

    Lines are cut into blocks of ``block_lines`` per file. Files get their starting
    numbers from ``running_offsets`` over the per-file row counts, blocks theirs
    from the counts of the file's earlier blocks (one row per block), and rows are
    numbered inside their block, so no window holds more than one block.
    """
    blocked = rows.withColumn("_lb", F.floor(F.col(line_col) / F.lit(block_lines)))
    per_block = blocked.groupBy(path_col, "_lb").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_block.groupBy(path_col).agg(F.sum("_n").alias("_n"))
    offsets = running_offsets(per_file, path_col, "_n").select(path_col, "_offset")
    earlier = Window.partitionBy(path_col).orderBy("_lb").rowsBetween(Window.unboundedPreceding, -1)
    bases = (per_block.select(path_col, "_lb", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_in_file"))
             .join(offsets, path_col)
             .select(path_col, "_lb", (F.col("_offset") + F.col("_in_file")).alias("_base")))
    within = Window.partitionBy(path_col, "_lb").orderBy(line_col)
    return (blocked.join(bases, [path_col, "_lb"])
            .withColumn(key, (F.lit(start) + F.col("_base") + F.row_number().over(within) - 1).cast("long"))
            .drop("_lb", "_base"))

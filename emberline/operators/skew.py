"""Hot-key salting for equi-joins whose key can hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_key_salts(df: DataFrame, other: DataFrame, key: str, pairs_per_task: int) -> DataFrame:
    """Keys whose join makes more than ``pairs_per_task`` pairs, each with as many salts as it takes.

    A key never gets more salts than it has rows in ``df``. Counts are summed
    before they are shuffled.
    """
    rows = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    matches = other.groupBy(key).agg(F.count(F.lit(1)).alias("_m"))
    pairs = F.col("_n") * F.col("_m")
    return (rows.join(matches, key).where(pairs > pairs_per_task)
            .select(key, F.least("_n", F.ceil(pairs / pairs_per_task)).cast("int").alias("_salts")))


def salted_equi_join(big: DataFrame, other: DataFrame, key: str, salts: DataFrame, spread_col: str) -> DataFrame:
    """Inner join on ``key`` where rows of hot keys on ``big`` are spread over their salts
    (by a hash of ``spread_col``) and the matching ``other`` rows are copied to each salt.
    Keys that are not hot keep one salt, so they cost nothing extra."""
    n = F.coalesce(F.col("_salts"), F.lit(1))
    b = (big.join(salts, key, "left")
         .withColumn("_salt", F.pmod(F.xxhash64(spread_col), n).cast("int")).drop("_salts"))
    o = (other.join(salts, key, "left")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0), n - 1))).drop("_salts"))
    return b.join(o, [key, "_salt"], "inner").drop("_salt")


def blockwise_equi_join(left: DataFrame, right: DataFrame, key: str, pairs_per_task: int, left_spread: str,
                        right_spread: str) -> DataFrame:
    """Inner join on ``key`` that cuts the pairs of a hot key into nearly square blocks of ``pairs_per_task``.

    Rows are dealt to the parts of their side by a hash of the spread columns and
    copied to each part of the other side. Both sides are cut, so a key with many
    rows on both copies far fewer of them than one that is cut on one side only.
    """
    n, m = F.col("_n"), F.col("_m")
    block_rows = F.greatest(F.sqrt(F.lit(float(pairs_per_task))), F.lit(float(pairs_per_task)) / m)
    hot = (left.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .join(right.groupBy(key).agg(F.count(F.lit(1)).alias("_m")), key).where(n * m > pairs_per_task)
           .withColumn("_rows", F.ceil(n / block_rows).cast("int"))
           .withColumn("_columns", F.ceil(n * m / pairs_per_task / F.col("_rows")).cast("int"))
           .select(key, "_rows", "_columns"))

    def dealt(df: DataFrame, spread: str, own: tuple, other: tuple) -> DataFrame:
        own_parts, other_parts = (F.coalesce(parts, F.lit(1)) for parts, _ in (own, other))
        return (df.join(hot, key, "left").withColumn(own[1], F.pmod(F.xxhash64(spread), own_parts).cast("int"))
                .withColumn(other[1], F.explode(F.sequence(F.lit(0), other_parts - 1))).drop("_rows", "_columns"))

    rows, columns = ("_rows", "_row"), ("_columns", "_column")
    return (dealt(left, left_spread, rows, columns).join(dealt(right, right_spread, columns, rows), [key, "_row", "_column"])
            .drop("_row", "_column"))

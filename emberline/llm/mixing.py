"""Mixes sources to target token budgets by thresholds on a hash of the document.

Every document has a fixed place on a 60-bit hash line. A source takes all its
documents a whole number of times, plus once more those below a threshold. The
threshold comes from a histogram of words by hash bucket; only the bucket that
straddles the budget is split again, by the next ten bits. So nothing is sorted
or drawn at random, reruns agree, and a larger budget keeps all that a smaller
one took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.session import new_run_dir, written

WEIGHTS = (3, 1, 2)
HASH_BITS, STEP_BITS = 60, 10


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Adds ``target`` to (source, source_size): ``share`` of all words, split by weight.

    Sources take the weights in turn, in code point order with null last. No
    target exceeds ``most`` times its source; the excess goes to the others by
    weight. In the order in which sources fill up, the common level is found
    from running sums. The windows span the table of sources, not of documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighted = totals.withColumn("_weight", F.element_at(F.lit(list(weights)), turn).cast("double"))
    weighted = weighted.withColumn("_cap", F.lit(float(most)) * F.col("source_size"))
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    levels = weighted.withColumns({
        "_turn": F.row_number().over(filling),
        "_level": left / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))})
    open_level = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))
    levels = levels.withColumn("_open", F.min_by(open_level, F.when(open_level.isNotNull(), F.col("_turn"))).over(everything))
    return levels.select("source", "source_size", F.least("_cap", F.coalesce(F.col("_open") * F.col("_weight"), "_cap"))
                         .alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    ``documents`` has doc_id, source and size in words (null counts as 0); other
    columns are ignored. Rows with the same doc_id share a hash and are taken
    together. A source without words has target 0 and is taken 0 times.
    ``copies`` never exceeds ``most`` rounded up. Each source ends within half a
    document of its target, as far as single documents allow.
    """
    folder = new_run_dir(documents.sparkSession, "mix")
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS)
    docs = written(documents.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                                    place.alias("place")), folder, "sizes")
    totals = written(docs.groupBy("source").agg(F.sum("size").alias("source_size")), folder, "totals")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    cuts = (source_targets(totals, weights, share, most).withColumn("whole", F.floor(ratio).cast("long"))
            .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
            .select(F.col("source").alias("of"), "source_size", "target", "whole", "missing", F.lit(0).cast("long").alias("cut"),
                    F.lit(0).cast("long").alias("below"), (F.col("missing") > 0).alias("open")))
    cuts, level = written(cuts, folder, "cuts-0"), 0
    while cuts.where("open").limit(1).count():
        level += 1
        cuts = written(_refine(docs, cuts, HASH_BITS - level * STEP_BITS), folder, f"cuts-{level}")
    once_more = (F.col("place") < F.col("cut")).cast("long")
    return docs.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + once_more).alias("copies"))


def _refine(docs: DataFrame, cuts: DataFrame, rest: int) -> DataFrame:
    """Moves each open cut to the start of the bucket of 2^rest places that straddles its budget.

    Only documents of the bucket found before are read again. A bucket with a
    single place is final, and is taken if that ends nearer to the budget.
    """
    same_bucket = F.shiftright("place", rest + STEP_BITS) == F.shiftright("cut", rest + STEP_BITS)
    buckets = (docs.join(cuts.where("open"), F.col("source").eqNullSafe(F.col("of")) & same_bucket)
               .groupBy(F.col("of").alias("filled"), F.shiftright("place", rest).alias("bucket"))
               .agg(F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last"),
                    F.first("missing").alias("budget"), F.first("below").alias("taken")))
    along = Window.partitionBy("filled").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.col("taken") + F.sum("words").over(along)
    straddling = (buckets.withColumn("after", after).where("after > budget and after - words <= budget")
                  .withColumn("before", F.col("after") - F.col("words"))
                  .withColumn("single", F.col("first") == F.col("last"))
                  .withColumn("take", F.expr("single and after - budget < budget - before")))
    moved = straddling.select("filled", "single", F.when(F.col("take"), F.col("last") + 1).when(F.col("single"), F.col("last"))
                              .otherwise(F.shiftleft("bucket", rest)).alias("start"),
                              F.when(F.col("take"), F.col("after")).otherwise(F.col("before")).alias("sum"))
    return cuts.join(moved, F.col("of").eqNullSafe(F.col("filled")), "left").select(
        "of", "source_size", "target", "whole", "missing", F.coalesce("start", "cut").alias("cut"),
        F.coalesce("sum", "below").alias("below"), (F.col("open") & ~F.coalesce("single", F.lit(True))).alias("open"))

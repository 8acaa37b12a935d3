"""Approximate summaries in bounded memory.

* Distinct counts use the Apache DataSketches HyperLogLog sketch built into
  Spark (``hll_sketch_agg``): a compact binary sketch per partition, merged
  in a second step, and mergeable across runs with ``hll_union_agg``.
* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``).
* Frequent items use Spark's frequent items sketch (``approx_top_k_accumulate``),
  which holds a fixed number of counters whatever the number of distinct items.
  Every partition fills one sketch; sketches are merged in groups first, so no
  task receives those of all partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches are merged in this many groups before the last merge.
MERGE_GROUPS = 1000
#: The most counters that Spark's sketch can hold.
MAX_TRACKED = 1_000_000


def frequent_items(items: DataFrame, column: str, phi: float, eps: float) -> DataFrame:
    """Items whose share of all ``N`` rows is at least ``phi``, with estimates.

    Every item with count >= ``phi * N`` is returned, none with count below
    ``(phi - eps) * N``, and each estimate exceeds the true count by at most
    ``eps * N`` (it never falls short of it). Null and the empty text are items
    like any other. Returns ``item, estimate``.
    """
    if not 0 < eps <= phi <= 1:
        raise ValueError("need 0 < eps <= phi <= 1")
    # A sketch of m counters is off by at most 3.5 * N / m. Half of eps keeps frequent items apart from the error itself.
    tracked = math.ceil(7 / eps)
    if tracked > MAX_TRACKED:
        raise ValueError(f"eps must be at least {7 / MAX_TRACKED}")
    # No more items than this can have an estimate of phi * N.
    most = math.ceil(1 / (phi - eps / 2))
    col = items.select(F.col(column).cast("string").alias("item"))
    grouped = col.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))).groupBy("part")
    sketches = grouped.agg(F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("sketch"))
    # One group, rather than none, leaves out the last merge when there are no rows.
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    found = merged.select(F.expr(f"inline(approx_top_k_estimate(sketch, {most}))")).toDF("item", "estimate")
    n = col.agg(F.count(F.lit(1))).scalar()
    return found.where(F.col("estimate") >= F.lit(phi) * n)


def approx_distinct(df: DataFrame, column: str, lg_config_k: int = 16) -> DataFrame:
    """One row: an estimate of the number of distinct values of ``column``.

    With ``2**lg_config_k`` buckets the relative standard error is about
    ``1.04 / sqrt(2**lg_config_k)``: 0.4% at the default of 16, which keeps a
    2% error bound about five standard errors away. Small counts are exact
    (the sketch keeps a list of hashes until it fills).
    """
    # The sketch skips empty strings, so it is given hashes; nulls are not counted.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    sketch = F.hll_sketch_agg(hashed, lg_config_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per probability ``p``: a value of ``column`` whose rank is within
    ``N / accuracy`` of ``ceil(p * N)``."""
    q = df.agg(F.percentile_approx(column, [float(p) for p in probabilities], accuracy).alias("q"))
    rows = [F.struct(F.lit(float(p)).alias("p"), F.col("q")[i].alias(column)) for i, p in enumerate(probabilities)]
    return q.select(F.inline(F.array(*rows)))

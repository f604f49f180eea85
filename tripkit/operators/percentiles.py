"""Exact percentiles per group, without sorting or collecting any group.

A histogram locates the bin containing each target rank. Each further pass builds a finer histogram over only
that bin's rows, until the bin holds a single value. Histograms support partial aggregation, so even a group with
a third of all rows causes no skew. Three passes handle hundreds of billions of rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.operators.joins import join_null_safe, prepare_lookup_with_metrics

# The first histogram is logarithmic, with LOG_BINS bins per factor of e; later ones use equal-width bins.
LOG_BINS = 256
EVEN_BINS = 65_536


def exact_summary(
    rows: DataFrame, key: str, value: str, percents: Sequence[int]
) -> DataFrame:
    """Return ``count``, ``mean``, ``max`` and one ``p<percent>`` column per percent for each ``key``, including null.

    A percentile is the value at rank ``ceil(percent * count / 100)``. Values must be finite and non-null.
    """
    values = rows.select(F.col(key).alias("key"), F.col(value).alias("value"))
    value_col = F.col("value")
    key_window = Window.partitionBy("key")
    bins = (
        values.groupBy(
            "key",
            F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * LOG_BINS).alias(
                "bin"
            ),
        )
        .agg(*_bin_aggregates(), F.sum(value_col).alias("sum"))
        .withColumns(
            {
                "count": F.sum("size").over(key_window),
                "max": F.max("high").over(key_window),
            }
        )
        .withColumn("mean", F.sum("sum").over(key_window) / F.col("count"))
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("rank", F.expr("greatest((count * percent + 99) DIV 100, 1)"))
    )
    targets = _find_rank_bins(bins)
    needs_refinement = F.col("low") < F.col("high")
    while True:
        targets, metrics = prepare_lookup_with_metrics(
            targets, open=F.count_if(needs_refinement)
        )
        if not metrics["open"]:
            break
        refined_bins = _refine_bins(values, targets.filter(needs_refinement))
        targets = targets.filter(~needs_refinement).unionByName(
            _find_rank_bins(refined_bins)
        )

    percentiles = (
        F.max(F.when(F.col("percent") == percent, F.col("low"))).alias(f"p{percent}")
        for percent in percents
    )
    stats = (F.max(name).alias(name) for name in ("count", "mean", "max"))
    return targets.groupBy(F.col("key").alias(key)).agg(*stats, *percentiles)


def _bin_aggregates() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _find_rank_bins(bins: DataFrame) -> DataFrame:
    """Return the bin containing ``rank`` for each key and percent, with ``rank`` made relative to that bin."""
    rank_offset = F.sum("size").over(
        Window.partitionBy("key", "percent").orderBy("low")
    ) - F.col("size")
    bins = bins.withColumn("rank", F.col("rank") - rank_offset).filter(
        "rank BETWEEN 1 AND size"
    )
    return bins.select(
        "key", "percent", "count", "mean", "max", "rank", "size", "low", "high"
    )


def _refine_bins(values: DataFrame, targets: DataFrame) -> DataFrame:
    """Build a histogram of the values in each target bin. Small targets get one bin per distinct value."""
    equal_width_bin = F.expr(f"floor((value - low) / (high - low) * {EVEN_BINS})")
    refined_bin = (
        F.when(F.col("size") <= EVEN_BINS, F.col("value"))
        .otherwise(equal_width_bin)
        .alias("bin")
    )
    in_range = join_null_safe(values, targets, ["key"]).filter(
        "value BETWEEN low AND high"
    )
    return in_range.groupBy(
        "key", "percent", "count", "mean", "max", "rank", refined_bin
    ).agg(*_bin_aggregates())

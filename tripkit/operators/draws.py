"""Seeded weighted random sampling from domains of any size.

Each value is assigned a contiguous range of slots whose length is its weight, and a sample selects a slot by
hashing. The slot order depends only on the values, and each sample only on its row id and the seed, so the
result is deterministic regardless of input order or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.operators.joins import prepare_lookup, with_join_hint, estimate_row_bytes
from tripkit.workspace import checkpoint

# Values are sorted within buckets. Using many buckets per task balances the load.
BUCKETS_PER_TASK = 64

# Maximum array length when exploding the pages covered by a single high-weight value.
PAGES_PER_ROW = 65_536


def random_below(bound: int, seed: int, stream_name: str, id_col: str) -> Column:
    """Return a uniform random integer in ``[0, bound)``, determined by ``seed``, ``stream_name`` and ``id_col``."""
    return F.pmod(
        F.xxhash64(F.lit(seed).cast("long"), F.lit(stream_name), id_col), F.lit(bound)
    )


class WeightedSampler:
    """Samples from a DataFrame with one row per ``field`` and distinct ``value``, each with an integer ``weight``."""

    def __init__(self, values: DataFrame, fields: Sequence[str]):
        self._fields = fields
        # Assign slots with a two-level prefix sum. Values are ordered by hash and each bucket is a hash range,
        # so the slot assignment does not depend on the number of buckets.
        num_partitions = int(
            values.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        bucket = F.shiftright(
            F.xxhash64("value"), 64 - (num_partitions * BUCKETS_PER_TASK).bit_length()
        )
        values = values.filter(F.col("field").isin(list(fields))).withColumn(
            "bucket", bucket
        )
        bucket_window = Window.partitionBy("bucket", "field").orderBy(
            F.xxhash64("value"), "value"
        )
        values = checkpoint(
            values.withColumn("end", F.sum("weight").over(bucket_window))
        )

        buckets = values.groupBy("field", "bucket").agg(
            F.sum("weight").alias("slots"),
            F.count("*").alias("values"),
            F.sum(estimate_row_bytes(values.schema)).alias("bytes"),
        )
        bucket_offset = F.sum("slots").over(
            Window.partitionBy("field").orderBy("bucket")
        ) - F.col("slots")
        buckets = prepare_lookup(buckets.withColumn("offset", bucket_offset))
        self._slots = values.join(buckets, ["field", "bucket"]).selectExpr(
            "field",
            "value",
            "offset + end - weight AS first",
            "offset + end - 1 AS last",
        )

        field_stats = buckets.groupBy("field").agg(
            *(F.sum(name).alias(name) for name in ("slots", "values", "bytes"))
        )
        self._sizes = {stats.field: stats for stats in field_stats.collect()}

    def draw(self, rows: DataFrame, id_col: str, seed: int) -> DataFrame:
        """Add an independently sampled column per field to ``rows``, using ``id_col`` as the unique row id.

        A field with no values is filled with nulls.
        """
        for field in self._fields:
            stats = self._sizes.get(field)
            if stats is None:
                rows = rows.withColumn(
                    field, F.lit(None).cast(self._slots.schema["value"].dataType)
                )
                continue
            # Pages sized to the mean weight turn the range lookup into an equi-join with about two matches per row.
            page_size = math.ceil(stats.slots / stats.values)
            pages = _paginate_slots(
                self._slots.filter(F.col("field") == field), page_size
            )
            rows = (
                rows.withColumn("slot", random_below(stats.slots, seed, field, id_col))
                .withColumn("page", F.expr(f"slot DIV {page_size}"))
                .join(with_join_hint(pages, stats.bytes * min(page_size, 2)), "page")
                .filter("slot BETWEEN first AND last")
                .select(*rows.columns, F.col("value").alias(field))
            )
        return rows


def _paginate_slots(slots: DataFrame, page_size: int) -> DataFrame:
    first_page = f"first DIV {page_size}"
    last_page = f"last DIV {page_size}"
    runs = slots.withColumn(
        "run", F.expr(f"explode(sequence({first_page}, {last_page}, {PAGES_PER_ROW}))")
    )
    page_expr = (
        f"explode(sequence(run, least(run + {PAGES_PER_ROW - 1}, {last_page}))) AS page"
    )
    return runs.selectExpr(page_expr, "first", "last", "value")

"""DataFrame helpers for the corpus operators: materialization, skew joins and prefix sums."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.operators.joins import join_null_safe, estimate_row_bytes
from tripkit.session import session_settings
from tripkit.workspace import new_folder, scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are no longer needed once a result is materialized in the shared directory.
STORE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Target number of rows per salt bucket when spreading a skewed join key across tasks.
ROWS_PER_SALT = 50_000

# Only the N most frequent keys need salting: any other key accounts for less than 1/N of the rows.
HEAVIEST_KEYS = 50_000


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a table in the shared directory so that the result survives executor loss."""
    return _written(rows, new_folder(rows.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` whose tables are deleted when the ``with`` block exits."""
    table_ids = itertools.count()
    with scratch_folder(spark, label) as scratch_dir:
        yield lambda rows: _written(rows, f"{scratch_dir}/{next(table_ids)}")


def _written(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, STORE_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that a join side that grows with the corpus is never broadcast.

    Spark would otherwise decide by size on disk, and id columns compress to a small fraction of their in-memory size.
    """
    return rows.hint("merge")


def join_with_frequencies(
    rows: DataFrame, key_counts: DataFrame, key: str, salt: Column, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to the materialized table ``key_counts``, which has one row per ``key`` with its ``frequency``.

    Broadcasts ``key_counts`` if its estimated size is within the session's threshold. Otherwise, salts any hot keys.
    """
    size_bytes, max_frequency = key_counts.agg(
        F.sum(estimate_row_bytes(key_counts.schema)), F.max("frequency")
    ).first()
    if (size_bytes or 0) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold():
        return rows.join(F.broadcast(key_counts), key, how)
    if (max_frequency or 0) <= ROWS_PER_SALT:
        return rows.join(key_counts.hint("merge"), key, how)
    return join_salted(rows, key_counts, key, salt, key_counts, how)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt: Column,
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on a salted ``key``. ``key_counts`` gives each key's ``frequency`` in ``rows``.

    Rows with a hot key are bucketed by the hash of ``salt``, and the matching ``lookup`` row is replicated to every
    bucket. Only the hashes of hot keys are broadcast, so the broadcast size is bounded regardless of key length.
    """
    key_hash = F.xxhash64(key)
    required_salts = F.ceil(F.col("frequency") / ROWS_PER_SALT).cast("int")
    skewed_keys = key_counts.select(
        key_hash.alias("hot_hash"), required_salts.alias("salts")
    ).filter("salts > 1")
    top_keys = skewed_keys.orderBy(F.desc("salts"), "hot_hash").limit(HEAVIEST_KEYS)
    hot_keys = F.broadcast(
        top_keys.groupBy("hot_hash").agg(F.max("salts").alias("salts"))
    )

    is_hot = key_hash == F.col("hot_hash")
    num_salts = F.coalesce("salts", F.lit(1))
    salted = rows.join(hot_keys, is_hot, "left").select(
        *rows.columns, F.pmod(F.hash(salt), num_salts).alias("salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
    replicated_lookup = lookup.join(hot_keys, is_hot, "left").select(
        *lookup.columns, all_salts
    )
    return salted.join(replicated_lookup.hint("merge"), [key, "salt"], how).drop("salt")


def with_prefix_sum(
    rows: DataFrame,
    amount: Column,
    order_by: Sequence[str],
    store: Materializer,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``total_before``, the exclusive prefix sum of ``amount`` for each group of the ``within`` columns.

    Rows are range-partitioned into evenly sized blocks. Each block is summed locally and then offset by the totals
    of the preceding blocks, so even a very large group is never collected in one task. ``rows`` is scanned twice.
    """
    partitioned = rows.withColumn("amount", amount).repartitionByRange(
        *within, *order_by
    )
    blocks = store(partitioned.withColumn("block", F.spark_partition_id()))

    def sum_preceding(group_cols: Sequence[str], sort_cols: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("amount").over(window) - F.col("amount")

    keys = [*within, "block"]
    block_totals = blocks.groupBy(*keys).agg(F.sum("amount").alias("amount"))
    block_offsets = block_totals.select(
        *keys, sum_preceding(within, ["block"]).alias("lift")
    )
    joined = join_null_safe(
        blocks.withColumn("total_before", sum_preceding(keys, order_by)),
        block_offsets,
        keys,
    )
    return joined.select(
        *rows.columns, (F.col("total_before") + F.col("lift")).alias("total_before")
    )

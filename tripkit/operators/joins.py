"""Lookup joins that choose a join strategy from the measured size of the lookup table."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructType,
)

from tripkit.functions.text import quoted
from tripkit.workspace import checkpoint, checkpoint_with_metrics

BROADCAST_SETTING = "spark.tripkit.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Target rows per salt value. A key with more rows than this is hot and is salted across multiple tasks.
ROWS_PER_SALT = 100_000

# Sampling fraction for hot key detection, and the maximum number of keys to salt, most frequent first.
# Any remaining hot keys each hold less than 0.1% of the rows and are joined without salting.
HOT_KEY_PROBE = 0.01
MAX_HOT_KEYS = 1000

# Approximate block size for both sides of a many-to-many join. Each pair of blocks is joined in one task.
ROWS_PER_BLOCK = 2000


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes is within the broadcast threshold."""
    return size <= int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(schema: StructType) -> Column:
    """Return an expression that estimates the in-memory size of a row of ``schema``, in bytes."""

    def build_size_sql(expr: str, data_type: DataType) -> str:
        if isinstance(data_type, StringType | BinaryType):
            return f"16L + coalesce(octet_length({expr}), 0)"
        if isinstance(data_type, StructType):
            return " + ".join(
                build_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                for field in data_type
            )
        if isinstance(data_type, ArrayType):
            item_size = build_size_sql("item", data_type.elementType)
            return f"16L + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0)"
        return "8L"

    return F.expr(
        " + ".join(
            [
                "8L",
                *(
                    build_size_sql(quoted(field.name), field.dataType)
                    for field in schema
                ),
            ]
        )
    )


def with_join_hint(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if ``size`` bytes is within the threshold, otherwise a sort-merge hint."""
    return (
        F.broadcast(rows)
        if fits_broadcast(rows.sparkSession, size)
        else rows.hint("merge")
    )


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare ``rows`` to be the smaller side of a join.

    The rows are checkpointed and measured in one pass. If they fit, they are broadcast to avoid shuffling the
    larger side. Otherwise, the checkpoint makes both sides of the join plain shuffles, which adaptive query
    execution (AQE) needs to split a hot key across tasks; it cannot do so directly after an aggregation.
    """
    return prepare_lookup_with_metrics(rows)[0]


def prepare_lookup_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`prepare_lookup`, but also return the ``bytes`` metric and ``aggregates`` from the same pass."""
    size = F.coalesce(F.sum(estimate_row_bytes(rows.schema)), F.lit(0))
    checkpointed, metrics = checkpoint_with_metrics(rows, bytes=size, **aggregates)
    return with_join_hint(checkpointed, metrics["bytes"]), metrics


def prepare_lookup_with_ids(rows: DataFrame, name: str) -> DataFrame:
    """Like :func:`prepare_lookup`, but add a unique row ID. Checkpointing keeps the IDs stable across retries."""
    return prepare_lookup(rows.withColumn(name, F.monotonically_increasing_id()))


def find_hot_keys(
    rows: DataFrame, hash_keys: Callable[[DataFrame], DataFrame]
) -> list[int]:
    """Return the hashes of keys with too many rows for one task. ``hash_keys`` maps rows to a single hash column."""
    counts = (
        hash_keys(rows.sample(HOT_KEY_PROBE, seed=0)).toDF("key").groupBy("key").count()
    )
    hot = (
        counts.filter(F.col("count") > HOT_KEY_PROBE * ROWS_PER_SALT)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.key for row in hot.collect()]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``, which have the same names on both sides."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Like :func:`join_null_safe`, but handle arbitrarily skewed join keys in ``rows``.

    The lookup is broadcast if it fits. Otherwise, hot keys are salted: their rows are distributed across tasks,
    and the matching lookup rows are replicated to each. AQE alone often misses this skew, because it uses
    compressed sizes and duplicate rows compress to almost nothing.

    Pass ``size`` if the lookup is already checkpointed and measured. Key types must match on both sides.
    """
    if size is None:
        lookup, metrics = prepare_lookup_with_metrics(lookup)
        size = metrics["bytes"]
    if fits_broadcast(rows.sparkSession, size):
        return join_null_safe(rows, lookup, keys, how)

    key_hash = F.xxhash64(*keys)
    num_salts = F.ceil(F.count("*") / (HOT_KEY_PROBE * ROWS_PER_SALT)).alias("_salts")
    sampled = (
        rows.select(key_hash.alias("_key_hash"))
        .sample(HOT_KEY_PROBE, seed=0)
        .groupBy("_key_hash")
        .agg(num_salts)
    )
    hot_keys = F.broadcast(
        checkpoint(
            sampled.filter("_salts > 1").orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS)
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return with_salt_counts.select(*df.columns, F.expr(salt_expr).alias("_salt"))

    # Derive the salt from the row's IDs and input partition so it is deterministic across task retries.
    # The IDs spread a key confined to one partition, and the partition ID spreads rows that have no ID.
    ids = [
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, LongType)
    ]
    salted = add_salt(
        rows,
        f"pmod(xxhash64({', '.join([*ids, '0'])}) DIV 2 + spark_partition_id(), coalesce(_salts, 1))",
    )
    replicated = add_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return join_null_safe(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Perform a many-to-many inner join, distributing the row pairs of large keys across tasks.

    Each side of a large key is split into blocks by ID hash, and each block is replicated once per block on the
    other side. Join keys must be non-null. Both inputs are read twice.
    """
    left_blocks, right_blocks = (
        df.groupBy(*keys).agg(F.ceil(F.count("*") / ROWS_PER_BLOCK).alias(name))
        for df, name in ((left, "_lefts"), (right, "_rights"))
    )
    large_keys, metrics = prepare_lookup_with_metrics(
        left_blocks.join(right_blocks, list(keys)).filter("_lefts * _rights > 1")
    )
    # The join is far more expensive than its input size suggests, so the partitions must not be coalesced.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_keys = [*keys, "_left", "_right"]

    def assign_blocks(
        df: DataFrame, id_col: str, side: str, other_side: str
    ) -> DataFrame:
        block_expr = f"pmod(xxhash64({id_col}), coalesce({side}s, 1)) AS {side}"
        replica_expr = (
            f"explode(sequence(0, coalesce({other_side}s, 1) - 1)) AS {other_side}"
        )
        joined = join_lookup(df, large_keys, keys, "left", metrics["bytes"])
        return joined.selectExpr(
            *map(quoted, df.columns), block_expr, replica_expr
        ).repartition(num_partitions, *block_keys)

    left_df = assign_blocks(left, left_id, "_left", "_right")
    right_df = assign_blocks(right, right_id, "_right", "_left")
    return left_df.join(right_df.hint("merge"), block_keys).drop("_left", "_right")

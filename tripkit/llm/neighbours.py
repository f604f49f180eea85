"""Approximate nearest neighbour search by inner product, using a permutation index.

Similar vectors have the same nearest pivots in nearly the same order. Each vector is indexed by this permutation
and hash-partitioned into a shard of bounded size. Each (shard, query block) pair is processed independently: build
an inverted file for the shard, rank it by footrule distance, then rerank the top candidates on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm.permutations import InvertedFile, choose_pivots, nearest_pivots
from tripkit.llm.tables import stored

SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024

# A vector is indexed under its nearest 1/PIVOTS_PER_POSTING of the pivots; a query probes 1/PIVOTS_PER_PROBE.
PIVOTS_PER_POSTING = 32
PIVOTS_PER_PROBE = 8

VECTORS_PER_PRODUCT = 1024

FOUND = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


class PermutationIndex:
    """An index of the valid rows of ``vectors(vec_id, embedding)``, materialized in the shared directory.

    Pivots are chosen from a sample of ``2 * num_pivots`` rows, the only vectors collected to the driver.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored, and empty input produces an index that returns no results.
    """

    def __init__(self, vectors: DataFrame, num_pivots: int = 2048, seed: int = 0):
        if not 0 < num_pivots < 1 << 15:
            raise ValueError("there must be from 1 to 32,767 pivots")
        valid_df = _filter_valid_vectors(vectors)
        count, width = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        self._shards = max(math.ceil(count / SHARD_VECTORS), 1)
        self._width = width or 1

        # Filter before the limit so that each task of a large table does not return a full-size sample.
        sample_key = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(max(count, 1)))
        sample = (
            valid_df.filter(sample_key < 4 * num_pivots)
            .orderBy(sample_key, "vec_id")
            .limit(2 * num_pivots)
            .toArrow()["embedding"]
        )
        self._pivots = choose_pivots(
            _to_matrix(sample, self._width) if len(sample) else np.eye(self._width),
            num_pivots,
        )
        self._rows = stored(
            self._with_permutations(valid_df, PIVOTS_PER_POSTING), "permutation-index"
        )

    def search(
        self,
        queries: DataFrame,
        count: int,
        rerank_batch_size: int | None = None,
        exclude_self: bool = True,
    ) -> DataFrame:
        """Find ``count`` approximate nearest neighbours for each row of ``queries(vec_id, embedding)``.

        Queries are filtered and deduplicated like the indexed vectors. Returns ``query_id``, ``rank`` (1-based),
        ``vec_id`` and ``score`` (the double-precision inner product), with ties broken by the smaller id.
        ``exclude_self`` skips the indexed row with the query's id. A larger ``rerank_batch_size`` improves recall,
        and setting it to the shard size makes the search exact.
        """
        rerank_batch_size, width, num_pivots = (
            rerank_batch_size or max(16 * count, 128),
            self._width,
            len(self._pivots),
        )

        def search_shard(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
            if not (len(index_rows) and len(query_rows)):
                return FOUND.empty_table()
            index_rows = index_rows.sort_by("vec_id")
            vectors = _to_matrix(index_rows["embedding"], width)
            shard = InvertedFile(
                index_rows["vec_id"].to_numpy(),
                vectors,
                _decode_permutations(index_rows),
                num_pivots,
            )
            query_ids = query_rows["vec_id"].to_numpy()
            query_vectors = _to_matrix(query_rows["embedding"], width)
            results = [
                shard.search(
                    query,
                    permutation,
                    count,
                    rerank_batch_size,
                    query_id if exclude_self else None,
                )
                for query_id, query, permutation in zip(
                    query_ids, query_vectors, _decode_permutations(query_rows)
                )
            ]
            ids, scores = zip(*results)
            return pa.table(
                [
                    query_ids.repeat(list(map(len, ids))),
                    np.concatenate(ids),
                    np.concatenate(scores),
                ],
                FOUND,
            )

        query_rows = stored(
            self._with_permutations(
                _filter_valid_vectors(queries, width), PIVOTS_PER_PROBE
            ),
            "permutation-queries",
        )
        num_blocks = max(math.ceil(query_rows.count() / BLOCK_QUERIES), 1)
        index_rows = _partition_and_replicate(
            self._rows, "shard", self._shards, "block", num_blocks
        ).groupBy("shard", "block")
        query_rows = _partition_and_replicate(
            query_rows, "block", num_blocks, "shard", self._shards
        ).groupBy("shard", "block")
        candidates = index_rows.cogroup(query_rows).applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )

        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= count)

    def _with_permutations(self, valid_df: DataFrame, depth_divisor: int) -> DataFrame:
        pivots = self._pivots
        width = self._width
        depth = math.ceil(len(self._pivots) / depth_divisor)

        def append_permutations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), VECTORS_PER_PRODUCT):
                    chunk = batch.slice(start, VECTORS_PER_PRODUCT)
                    nearest = nearest_pivots(
                        _to_matrix(chunk["embedding"], width), pivots, depth
                    )
                    yield chunk.append_column(
                        "permutation", pa.array(map(bytes, nearest), pa.binary())
                    )

        deduplicated = valid_df.groupBy("vec_id").agg(
            F.max("embedding").alias("embedding")
        )
        return deduplicated.mapInArrow(
            append_permutations, f"{deduplicated.schema.toDDL()}, permutation binary"
        )


def _filter_valid_vectors(vectors: DataFrame, width: int | None = None) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding.

    Embeddings are truncated to the index ``width``, since extra components would only be multiplied by zero.
    """
    embedding = F.slice("embedding", 1, width) if width else F.col("embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    return valid_df.select(F.col("vec_id").cast("long"), embedding.alias("embedding"))


def _partition_and_replicate(
    rows: DataFrame, part: str, num_partitions: int, replica_col: str, num_replicas: int
) -> DataFrame:
    """Add a hash partition id as column ``part``, then replicate each row once per ``replica_col`` value."""
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    return rows.withColumn(
        part, F.pmod(F.hash("vec_id"), F.lit(num_partitions))
    ).withColumn(replica_col, replica_id)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _decode_permutations(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["permutation"].to_pylist()), np.int16).reshape(
        len(rows), -1
    )

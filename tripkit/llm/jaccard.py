"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (WWW 2008). With every
set sorted by ascending shingle frequency, two similar sets must share a shingle in their short prefixes. Sets are
joined on their prefix shingles, candidates are pruned by the length, positional and suffix filters, and each
remaining pair is verified once.

Three optimisations keep the cost near linear without losing recall:

* Identical sets are deduplicated to one representative before the join.
* A set whose prefix contains only shingles unique to it cannot match any other. For most documents the lowest hash
  range is enough to prove this, so frequencies in the other ranges are only computed for the remaining documents.
* Grouping only requires connectivity, not all pairs. Every set is first compared with the hubs of its prefix
  shingles, and sets that end up in the same component are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.llm.shingles import overlaps_enough, build_shingle_sets
from tripkit.llm.tables import (
    Materializer,
    join_with_frequencies,
    join_salted,
    disable_broadcast,
    scratch_tables,
    stored,
)
from tripkit.llm.texts import (
    select_doc_texts,
    to_list_array,
    to_numpy_arrays,
    slice_batches,
)
from tripkit.operators.components import EDGES_PER_CHUNK, connected_components

# Expected number of a set's shingles in the low hash range, as a multiple of its prefix length.
PREFIXES_IN_LOW_RANGE = 1.75

# Approximate number of sets per block when comparing sets that share a prefix shingle.
BLOCK_SETS = 1000

# Shingle sort key: log frequency in the high bits, followed by the shingle hash.
TOKEN = (
    "shiftleft(bigint(log2(frequency - 1)) - 32, 58) | shiftrightunsigned(shingle, 6)"
)


def similarity_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Cluster ``docs(doc_id, text)`` into connected components of similar documents.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component). Two documents are
    similar if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` per cent.

    A text that is null or has no words has no shingles and forms a singleton group. Texts are never truncated. Rows
    with a null id are dropped. Rows with the same id are treated as one document and each get its result; if their
    texts differ, the lexicographically greatest is used. Other columns are ignored. Empty input gives an empty result.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as materialize:
        join = _PrefixJoin(docs, words, percent, materialize)
        hub_pairs = materialize(join.hub_candidates())
        hub_edges = materialize(join.verified(hub_pairs))
        components = _find_connected_components(hub_edges, materialize)
        remaining_pairs = materialize(
            join.candidates_across(components).join(hub_pairs, ["a", "b"], "anti")
        )
        if not remaining_pairs.isEmpty():
            components = _find_connected_components(
                materialize(join.verified(remaining_pairs)).union(hub_edges),
                materialize,
            )

        classes = join.classes.join(
            components.withColumnRenamed("doc_id", "class_id"), "class_id", "left"
        )
        members = join.members(
            materialize(
                classes.withColumn("class_id", F.coalesce("component_id", "class_id"))
            )
        )
        return stored(
            members.withColumnRenamed("class_id", "component_id"), "similarity-groups"
        )


def similar_pairs(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs, with the same similarity definition and edge cases as :func:`similarity_groups`.

    Returns the class members ``(doc_id, n_shingles, class_id)``, where ``class_id`` is the smallest id among
    documents with identical shingle sets, and the pairs ``(a, b)`` of similar classes, with ``a < b``. The number of
    pairs can be quadratic in the group size.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as materialize:
        join = _PrefixJoin(docs, words, percent, materialize)
        empty_components = docs.sparkSession.range(0).selectExpr(
            "id AS doc_id", "id AS component_id"
        )
        pairs = join.verified(materialize(join.candidates_across(empty_components)))
        return stored(join.members(join.classes), "similarity-classes"), stored(
            pairs, "similar-pairs"
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each of the :func:`similarity_groups`.

    All columns are preserved. For duplicate ids, one row with the lexicographically greatest text is kept. Rows with
    a null id are dropped.
    """
    representative_ids = (
        similarity_groups(docs, words, percent)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        disable_broadcast(representative_ids), "doc_id", "semi"
    )
    max_text_row = F.max_by("row", F.coalesce("row.text", F.lit("")))
    return rows.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


class _PrefixJoin:
    """A prefix-filtered similarity join and the materialized tables shared by its steps."""

    def __init__(
        self, docs: DataFrame, words: int, percent: int, materialize: Materializer
    ):
        if words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 per cent"
            )
        self._words = words
        self._percent = percent
        self._store = materialize
        texts = select_doc_texts(docs)
        low_range_fraction = PREFIXES_IN_LOW_RANGE * (101 - percent) / 100

        self._low = materialize(self._shingled(texts, low_range_fraction))
        conflict_flags = self._low.groupBy("doc_id").agg(
            (F.min("digest") != F.max("digest")).alias("differ")
        )
        conflicting_ids = materialize(conflict_flags.filter("differ").select("doc_id"))
        if not conflicting_ids.isEmpty():
            texts = _with_max_text_per_id(texts, conflicting_ids)
            self._low = materialize(self._shingled(texts, low_range_fraction))

        # Empty sets are identical but do not count as similar, so their class_id is null.
        class_id = F.min(F.when(F.col("size") > 0, F.col("doc_id"))).alias("class_id")
        self.classes = materialize(
            self._low.groupBy("digest", "size").agg(
                class_id, F.count("*").alias("frequency")
            )
        )

        candidate_ids = materialize(
            self._with_shared_prefix(
                self.classes.selectExpr("class_id AS doc_id", "size").dropna()
            )
        )
        sets = materialize(
            self._shingled(
                texts.join(disable_broadcast(candidate_ids), "doc_id", "semi")
            )
        )
        self._ordered = materialize(self._rare_first(sets))
        self._postings = materialize(self._prefix_postings())

    def members(self, classes: DataFrame) -> DataFrame:
        """Look up each document's ``class_id`` in the materialized ``classes`` by its shingle set digest."""
        members = join_with_frequencies(
            self._low.select("doc_id", "digest"), classes, "digest", F.col("doc_id")
        )
        return members.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(class_id, doc_id) AS class_id"
        )

    def _prefix_length(self) -> Column:
        return F.expr(f"size - (size * {self._percent} + 99) DIV 100 + 1")

    def _shingled(self, texts: DataFrame, fraction: float = 1.0) -> DataFrame:
        """Return each set's ``size`` and ``digest``, and its ``shingles`` in the lowest ``fraction`` of the hash range."""
        words = self._words
        max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                sets = build_shingle_sets(batch["text"], words)
                sizes = pa.array(map(len, sets), pa.int64())
                digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
                shingles = to_list_array(
                    [hashes[hashes <= max_hash] for hashes in sets]
                )
                yield pa.record_batch(
                    [batch["doc_id"], sizes, digests, shingles],
                    ["doc_id", "size", "digest", "shingles"],
                )

        return texts.mapInArrow(
            shingle_batches,
            "doc_id long, size long, digest binary, shingles array<long>",
        )

    def _with_shared_prefix(self, representatives: DataFrame) -> DataFrame:
        """Return the ids of sets with too few unshared shingles in the low hash range to fill a prefix."""
        distinct_sets = self._low.join(
            disable_broadcast(representatives), "doc_id", "semi"
        )
        doc_shingles = distinct_sets.select(
            "doc_id", F.explode("shingles").alias("shingle")
        )
        shingle_counts = doc_shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("frequency")
        )
        unshared_counts = (
            shingle_counts.filter("frequency = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("own"))
        )
        with_counts = representatives.join(unshared_counts, "doc_id", "left")
        return with_counts.filter(
            F.coalesce("own", F.lit(0)) < self._prefix_length()
        ).select("doc_id")

    def _rare_first(self, sets: DataFrame) -> DataFrame:
        """Return each set's shared shingles as ``tokens``, rarest first; the first ``in_prefix`` are in its prefix.

        Unshared shingles sort before all of these, and are counted but not stored.
        """
        doc_shingles = sets.select(
            "doc_id", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = self._store(
            doc_shingles.groupBy("shingle")
            .agg(F.count("*").alias("frequency"))
            .filter("frequency > 1")
        )
        tokens = join_with_frequencies(
            doc_shingles, shared_shingles, "shingle", F.col("doc_id")
        ).withColumn("token", F.expr(TOKEN))
        token_lists = (
            tokens.repartition("doc_id")
            .groupBy("doc_id", "size")
            .agg(F.collect_list("token").alias("tokens"))
        )
        ordered = token_lists.withColumn(
            "tokens", F.sort_array(F.array_distinct("tokens"))
        )
        in_prefix = self._prefix_length() - F.col("size") + F.size("tokens")
        return ordered.withColumn("in_prefix", in_prefix.cast("int")).filter(
            "in_prefix > 0"
        )

    def _prefix_postings(self) -> DataFrame:
        """Build an inverted index with one row per set and prefix ``token``.

        ``reach`` is the maximum size of a set that can meet the threshold if this is the first token the two share.
        A pair therefore passes both the length and positional filters when neither size exceeds the other's ``reach``.
        """
        prefix = F.posexplode(F.slice("tokens", 1, F.col("in_prefix"))).alias(
            "position", "token"
        )
        postings = self._ordered.select(
            "doc_id", "size", F.size("tokens").alias("shared"), prefix
        )
        reach_expr = f"bigint(shared - position) * {100 + self._percent} DIV {self._percent} - size AS reach"
        return postings.selectExpr(
            "token", "doc_id", "size", "size - shared AS own", reach_expr
        )

    def hub_candidates(self) -> DataFrame:
        """Pair each set with the hubs of its prefix tokens. A token's hub is its set with the fewest unshared shingles."""
        hub = F.min(F.struct("own", "doc_id", "size", "reach")).alias("hub")
        hubs = (
            self._postings.groupBy("token")
            .agg(hub, F.count("*").alias("frequency"))
            .filter("frequency > 1")
        )
        matches = join_with_frequencies(
            self._postings, self._store(hubs), "token", F.col("doc_id")
        )
        return _distinct_pairs(
            matches.filter("size <= hub.reach AND hub.size <= reach"),
            "doc_id",
            "hub.doc_id",
        )

    def candidates_across(self, components: DataFrame) -> DataFrame:
        """Return pairs from different ``components`` that pass the prefix, length and positional filters.

        At least one set in each pair is outside the shared token's largest component, so that component, which may
        be very large, is never self-joined.
        """
        postings = self._postings.join(components, "doc_id", "left")
        postings = postings.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
        component_stats = postings.groupBy("token", "component_id").agg(
            F.count("*").alias("sets"), F.min("size").alias("size")
        )
        token_stats = component_stats.groupBy("token").agg(
            F.max_by("component_id", "sets").alias("largest"),
            F.min("size").alias("smallest"),
            F.ceil(F.sum("sets") / BLOCK_SETS).alias("blocks"),
            F.sum("sets").alias("frequency"),
            F.count("*").alias("components"),
        )
        cross_component_tokens = self._store(token_stats.filter("components > 1"))
        candidates = self._store(
            join_with_frequencies(
                postings, cross_component_tokens, "token", F.col("doc_id")
            ).filter("reach >= smallest")
        )

        all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        replicated = candidates.filter("component_id != largest").withColumn(
            "block", all_blocks
        )
        salted = candidates.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
        )
        join_condition = F.expr(
            """x.token = y.token AND x.block = y.block AND x.size <= y.reach AND y.size <= x.reach
            AND (y.component_id = y.largest OR x.component_id < y.component_id)"""
        )
        matches = replicated.alias("x").join(
            salted.alias("y").hint("merge"), join_condition
        )
        return _distinct_pairs(matches, "x.doc_id", "y.doc_id")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Filter the materialized ``pairs`` to those that pass the suffix filter and meet the similarity threshold."""
        enriched = pairs
        sets = self._ordered.selectExpr(
            "doc_id", "size", "tokens", "tokens[in_prefix - 1]"
        )
        for side, other_side in ("ab", "ba"):
            side_sets = sets.toDF(
                side, f"size_{side}", f"tokens_{side}", f"last_{side}"
            )
            enriched = join_salted(
                enriched,
                side_sets,
                side,
                F.col(other_side),
                pairs.groupBy(side).count().toDF(side, "frequency"),
            )
        min_overlap_expr = f"((size_a + size_b) * {self._percent} + {99 + self._percent}) DIV {100 + self._percent} AS needed"
        enriched = enriched.selectExpr(
            "a",
            "b",
            "tokens_a",
            "tokens_b",
            "least(last_a, last_b) AS prefix_end",
            min_overlap_expr,
        )
        return enriched.mapInArrow(_verify_candidate_pairs, "a long, b long")


def _with_max_text_per_id(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Replace the text of each row whose id is in ``ids`` with the lexicographically greatest text for that id."""
    max_texts = (
        texts.join(disable_broadcast(ids), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("greatest"))
    )
    return texts.join(disable_broadcast(max_texts), "doc_id", "left").selectExpr(
        "doc_id", "coalesce(greatest, text) AS text"
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = to_numpy_arrays(batch["tokens_a"]), to_numpy_arrays(batch["tokens_b"])
        is_similar = map(
            overlaps_enough,
            *sets,
            batch["prefix_end"].to_pylist(),
            batch["needed"].to_pylist(),
        )
        yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))


def _distinct_pairs(matches: DataFrame, one: str, other: str) -> DataFrame:
    pairs = matches.select(
        F.least(one, other).alias("a"), F.greatest(one, other).alias("b")
    )
    return pairs.filter("a < b").distinct()


def _find_connected_components(
    edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Label each ``doc_id`` in the materialized ``edges`` with the smallest id in its connected component."""
    num_partitions = edges.count() // EDGES_PER_CHUNK + 1
    components = materialize(connected_components(edges.coalesce(num_partitions)))
    labels = materialize(
        components.groupBy("component").agg(
            F.min("node").alias("component_id"), F.count("*").alias("frequency")
        )
    )
    return materialize(
        join_with_frequencies(
            components, labels, "component", F.col("node")
        ).selectExpr("node AS doc_id", "component_id")
    )

"""Score documents by their marginal probability under a unigram subword model.

Pieces never span whitespace, so a document's lattice is the concatenation of its word lattices and its log
probability is the sum of theirs. Each distinct word in the corpus is therefore scored once. The most frequent words,
which would be hot keys in a join, are broadcast and looked up map-side. All others are joined, with salting for
those that are frequent but too long to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.llm.lattice import Segmenter, Vocabulary
from tripkit.llm.tables import join_salted, disable_broadcast, scratch_tables, stored
from tripkit.llm.texts import lengths_to_offsets, slice_batches, split_words

# Limits for the broadcast lookup table: maximum number of words and maximum bytes per word.
COMMON_WORDS = 500_000
LONGEST_COMMON_WORD = 64

# Weight of the vocabulary's prior when fitting piece probabilities, as a total pseudo-count of pieces.
PRIOR_PIECES = 10_000

TEXT_BYTES = 8 << 20
LATTICE_BYTES = 256 << 10

SUMS = ["n_known", "word_score", "score"]


def score_documents(
    docs: DataFrame, vocabulary: Vocabulary, held_out: Column, rounds: int = 1
) -> DataFrame:
    """Score each row of ``docs(doc_id, text)`` with a model trained on the rows where ``held_out`` is not true.

    A text's tokens are its words, with A-Z lower-cased, plus an end token. The pieces are fixed by ``vocabulary``.
    Their probabilities are initialised from its scores and fitted on all training words with ``rounds`` iterations
    of expectation maximisation (EM).

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``word_score`` (baseline log10 probability under add-one smoothed word counts) and ``score`` (log10 of the
    probability summed over all segmentations).

    A null or empty text contains only the end token. Texts and words are never truncated, and every word has a
    finite score. Duplicate rows are counted and scored separately; rows with a null id are dropped. With no training
    rows, the vocabulary's own scores are used. Other columns are ignored. Empty input gives an empty result.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    with scratch_tables(docs.sparkSession, "language-model") as materialize:
        partial_counts = texts.mapInArrow(
            _count_words, "word binary, trained long, frequency long"
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(*_sum_columns("trained", "frequency"))
        )
        num_train_docs, num_tokens, num_types, min_common_frequency = (
            _compute_corpus_stats(counts)
        )
        words = counts.filter("word IS NOT NULL")

        prior = vocabulary
        end_log_prob = math.log((num_train_docs + 1) / (num_tokens + PRIOR_PIECES + 1))
        fitted = Vocabulary(
            prior.pieces, prior.log_probabilities + math.log1p(-math.exp(end_log_prob))
        )
        for _ in range(rounds):
            fitted, end_log_prob = _run_em_step(words, fitted, prior, num_train_docs)

        smoothed_total = num_tokens + num_types + 1
        scored = materialize(_score_words(words, fitted, smoothed_total))
        is_common = (F.col("frequency") >= min_common_frequency) & (
            F.length("word") <= LONGEST_COMMON_WORD
        )
        partial_sums = _sum_common_words(
            texts, scored.filter(is_common).select("word", *SUMS).toArrow()
        )
        partial_sums = materialize(
            partial_sums.withColumn("row", F.monotonically_increasing_id())
        )

        rare_words, rare_scores = partial_sums.select(
            "row", F.explode("rare").alias("word")
        ), scored.filter(~is_common)
        rare_words = join_salted(
            rare_words,
            rare_scores.select("word", *SUMS),
            "word",
            F.col("row"),
            rare_scores,
        )
        sums = (
            rare_words.select("row", *SUMS)
            .union(partial_sums.select("row", *SUMS))
            .groupBy("row")
            .agg(*_sum_columns(*SUMS))
        )
        result = (
            partial_sums.drop(*SUMS)
            .join(disable_broadcast(sums), "row")
            .select(
                "doc_id",
                "held_out",
                (F.col("n_words") + 1).alias("n_tokens"),
                (F.col("n_known") + int(num_train_docs > 0)).alias("n_known"),
                F.lit(num_tokens).cast("long").alias("train_tokens"),
                (
                    F.col("word_score")
                    + math.log10((num_train_docs + 1) / smoothed_total)
                ).alias("word_score"),
                (F.col("score") + end_log_prob / math.log(10)).alias("score"),
            )
        )
        return stored(result, "document-scores")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word's occurrences in training texts and in all texts. A null word represents the end token."""
    for batch in slice_batches(batches, "text", TEXT_BYTES):
        words = split_words(pc.ascii_lower(batch["text"]))
        is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
        train_counts = np.bincount(
            words.codes[np.repeat(is_training, np.diff(words.bounds))],
            minlength=len(words.distinct),
        )
        columns = {
            "word": pa.concat_arrays(
                [words.distinct.cast(pa.binary()), pa.nulls(1, pa.binary())]
            ),
            "trained": np.append(train_counts, is_training.sum()),
            "frequency": np.append(np.bincount(words.codes), len(batch)),
        }
        yield pa.record_batch(columns)


def _compute_corpus_stats(counts: DataFrame) -> tuple[int, int, int, int]:
    """Return the counts of training documents, tokens and distinct tokens, and the minimum frequency of a common word."""
    buckets = counts.groupBy(F.floor(4 * F.log2("frequency"))).agg(
        F.max("frequency").alias("highest"),
        F.count("*").alias("words"),
        F.sum(F.expr("if(word IS NULL, trained, 0)")).alias("ends"),
        F.sum("trained").alias("tokens"),
        F.count_if(F.col("trained") > 0).alias("types"),
    )
    buckets = sorted(buckets.collect(), key=lambda bucket: -bucket.highest)
    cumulative_words = np.cumsum([bucket.words for bucket in buckets])
    min_common_frequency = next(
        (
            bucket.highest + 1
            for bucket, words in zip(buckets, cumulative_words)
            if words > COMMON_WORDS
        ),
        0,
    )
    return (
        *(
            sum(bucket[name] for bucket in buckets)
            for name in ("ends", "tokens", "types")
        ),
        min_common_frequency,
    )


def _run_em_step(
    words: DataFrame, current: Vocabulary, prior: Vocabulary, num_train_docs: int
) -> tuple[Vocabulary, float]:
    """Run one EM iteration and return the updated vocabulary and the log probability of the end token."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(current)
        counts = np.zeros(len(current.pieces))
        for batch in slice_batches(batches, "word", LATTICE_BYTES):
            counts += segmenter.expected_counts(
                _get_word_bytes(batch), batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts = (
        words.filter("trained > 0")
        .select("word", "trained")
        .mapInArrow(compute_expected_counts, "piece long, uses double")
    )
    expected_counts = (
        partial_counts.groupBy("piece").agg(*_sum_columns("uses")).toArrow()
    )
    counts = PRIOR_PIECES * np.exp(prior.log_probabilities)
    counts[expected_counts["piece"].to_numpy()] += expected_counts["uses"].to_numpy()
    total = counts.sum() + num_train_docs + 1
    return Vocabulary(prior.pieces, np.log(counts / total)), math.log(
        (num_train_docs + 1) / total
    )


def _score_words(
    words: DataFrame, vocabulary: Vocabulary, smoothed_total: int
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary)
        for batch in slice_batches(batches, "word", LATTICE_BYTES):
            yield batch.append_column(
                "score",
                pa.array(
                    segmenter.log_probabilities(_get_word_bytes(batch)) / math.log(10)
                ),
            )

    scored = words.mapInArrow(
        score_batches, "word binary, trained long, frequency long, score double"
    )
    is_known = (F.col("trained") > 0).cast("long")
    word_score = F.log10((F.col("trained") + 1) / float(smoothed_total))
    return scored.select(
        "word",
        "frequency",
        is_known.alias("n_known"),
        word_score.alias("word_score"),
        "score",
    )


def _get_word_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["word"].to_numpy(zero_copy_only=False).tolist()


def _sum_common_words(texts: DataFrame, common_scores: pa.Table) -> DataFrame:
    """Sum each text's word metrics by broadcast lookup in ``common_scores``, and list unmatched words in ``rare``."""
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        common_scores.combine_chunks()
    )

    def look_up_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = broadcast_scores.value
        for batch in slice_batches(batches, "text", TEXT_BYTES):
            words = split_words(pc.ascii_lower(batch["text"]))
            distinct_words = words.distinct.cast(pa.binary())
            row_indices = words.rows()
            codes = pc.index_in(lookup["word"], distinct_words).fill_null(-1).to_numpy()
            matched = np.flatnonzero(codes >= 0)

            columns = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_words": np.diff(words.bounds),
            }
            for name in SUMS:
                lookup_values = lookup[name].to_numpy()
                values = np.zeros(len(distinct_words))
                values[codes[matched]] = lookup_values[matched]
                columns[name] = np.bincount(
                    row_indices, values[words.codes], len(batch)
                ).astype(lookup_values.dtype)
            is_rare = np.isin(words.codes, codes[matched], invert=True, kind="table")
            offsets = lengths_to_offsets(is_rare)[words.bounds].astype(np.int32)
            columns["rare"] = pa.ListArray.from_arrays(
                offsets, distinct_words.take(words.codes[is_rare])
            )
            yield pa.record_batch(columns)

    sums_schema = "n_words long, n_known long, word_score double, score double"
    return texts.mapInArrow(
        look_up_scores,
        f"doc_id long, held_out boolean, {sums_schema}, rare array<binary>",
    )

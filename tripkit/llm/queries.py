"""Corpus queries that run each operator with production parameters on a full table from a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.html_text import extract_text
from tripkit.llm.jaccard import similarity_groups
from tripkit.llm.language_model import score_documents
from tripkit.llm.lattice import read_vocabulary
from tripkit.llm.licenses import scan_licenses
from tripkit.llm.mixing import plan_mix
from tripkit.llm.neighbours import PermutationIndex
from tripkit.llm.packing import pack_documents
from tripkit.llm.pii import find_pii
from tripkit.llm.quality import evaluate_document_quality
from tripkit.llm.repeats import remove_repeats
from tripkit.llm.tokenizing import resolve_tokenizer_path
from tripkit.operators.parallelism import ensure_parallelism

PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
SUBWORD_VOCABULARY = "piece_bpe_32k.model"

# Source weights (assigned round-robin), mix size relative to the corpus, and maximum number of epochs.
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

# License notices and PII types that the reports count separately.
BASE_NOTICES = ["under the mit license", "apache license version 2", "cc by nc"]
BASE_KINDS = ["email", "ip", "card", "phone"]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``embeddings`` with enough partitions to use all cores."""
    return ensure_parallelism(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 90% Jaccard similarity of three-word shingles."""
    return similarity_groups(
        read_corpus_table(spark, data_dir, "documents"), words=3, percent=90
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what substring deduplication with a 100-byte window removes from each document."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), window=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        F.expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def curve_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_LENGTH
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        BUDGET_SHARE,
        MAX_EPOCHS,
    )


def lattice_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a subword model trained on 6/7 of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(
        docs, read_vocabulary(resolve_tokenizer_path(SUBWORD_VOCABULARY)), is_held_out
    )
    return scores.withColumnRenamed("word_score", "base_score")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and verdict, using ``source`` as the host."""
    return evaluate_document_quality(
        read_corpus_table(spark, data_dir, "documents"), host="source"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_corpus_table(spark, data_dir, "pages"))


def permutation_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return PermutationIndex(vectors).search(vectors.filter("vec_id % 20 = 0"), count=20)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document declares and the positions of its ``BASE_NOTICES`` matches."""

    def format_labels(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.flatten(findings["labels"]))), ","
        )

    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(BASE_NOTICES)
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("long").alias("n_base"),
        F.array_min(base_findings["word"]).alias("first_word"),
        F.array_max(base_findings["word"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(F.col("findings")).alias("labels"),
        "score",
        "terms",
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest of those in ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )

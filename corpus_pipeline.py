"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mask PII, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the shared directory and read back
as the next stage's input. Every stage except the last preserves its input columns.

Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT``, or through ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm import queries
from tripkit.llm.jaccard import drop_near_duplicates
from tripkit.llm.mixing import mix_sources, plan_mix
from tripkit.llm.packing import pack_documents
from tripkit.llm.pii import mask_pii
from tripkit.llm.quality import filter_quality_documents
from tripkit.llm.tables import stored
from tripkit.llm.tokenizing import resolve_tokenizer_path
from tripkit.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from low-quality sources."""
    return filter_quality_documents(docs, host="source")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Keep all texts with no words; drop null ids."""
    return drop_near_duplicates(docs, words=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source (including null) meets its target. Drop null ids."""
    return mix_sources(
        docs,
        plan_mix(
            docs, queries.SOURCE_WEIGHTS, queries.BUDGET_SHARE, queries.MAX_EPOCHS
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split rows with a non-null id, duplicates included, into sequence chunks. Null text yields only the end token."""
    chunks_df = pack_documents(
        docs,
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        queries.END_ID,
        queries.SEQUENCE_LENGTH,
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("pii", mask_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces empty output."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the pieces of packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the Parquet folder to write")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

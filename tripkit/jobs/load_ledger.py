"""Track which landed rows a table has ingested, including loads that arrive in multiple parts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.joins import join_lookup
from tripkit.schemas import LONG, schema
from tripkit.sources.tables import IngestLedger
from tripkit.workspace import checkpoint_with_metrics

LOAD_PART_SCHEMA = schema(last_row_id=LONG, rows=LONG, fingerprint=LONG)


class PendingLoad(NamedTuple):
    """New landed ``rows``, the ledger ``parts`` to commit after writing them, and the row and load counts."""

    rows: DataFrame
    parts: DataFrame
    row_count: int
    load_count: int


class LoadLedger(IngestLedger):
    """Records the maximum ``row_id``, row count and row ID fingerprint of each part of a load."""

    def __init__(self, spark: SparkSession, table_path: str):
        super().__init__(
            spark, table_path, "loads", schema(LOAD_PART_SCHEMA, load_id=LONG)
        )

    def pending(self, landed: DataFrame) -> PendingLoad:
        """Return the rows of ``landed`` above their load's committed ``row_id`` high-water mark.

        A committed part may be replayed or omitted. Different rows within its ID range cannot be distinguished
        from those already ingested, so this raises ``ValueError`` instead of silently dropping them.
        """
        part_struct = F.struct(*LOAD_PART_SCHEMA.names)
        if self.entry_count():
            committed_parts = (
                self.read()
                .groupBy("load_id")
                .agg(F.sort_array(F.collect_list(part_struct)).alias("recorded"))
            )
            matching_part = F.expr(
                "get(filter(recorded, part -> coalesce(row_id <= part.last_row_id, true)), 0)"
            )
            rows_with_part = join_lookup(
                landed, committed_parts, ["load_id"], "left"
            ).withColumn("recorded", matching_part)
        else:
            rows_with_part = landed.withColumn(
                "recorded", F.lit(None).cast(LOAD_PART_SCHEMA)
            )

        is_new = F.isnull("recorded")
        parts = rows_with_part.groupBy("load_id", "recorded").agg(
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("rows"),
            F.bit_xor(F.xxhash64("row_id")).alias("fingerprint"),
        )
        parts, metrics = checkpoint_with_metrics(
            parts,
            rows=F.sum(F.when(is_new, F.col("rows"))),
            loads=F.count_if(is_new),
            altered=F.min(F.when(F.col("recorded") != part_struct, F.col("load_id"))),
        )
        if metrics["altered"] is not None:
            raise ValueError(
                f"load {metrics['altered']} has other rows than were recorded; later parts need higher ids"
            )
        return PendingLoad(
            rows_with_part.filter(is_new).drop("recorded"),
            parts.filter(is_new),
            metrics["rows"] or 0,
            metrics["loads"],
        )

"""Mix data sources according to target weights, using only built-in Spark functions.

Each source is allocated a word budget, which is first filled with as many full epochs as fit. The remainder is
filled by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential
random key divided by its quality weight, and documents are selected in key order until the budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.evaluation import evaluate_once
from tripkit.llm.arrays import let, split_on_whitespace
from tripkit.llm.quality import SYMBOL
from tripkit.llm.tables import (
    Materializer,
    join_with_frequencies,
    disable_broadcast,
    scratch_tables,
    stored,
    with_prefix_sum,
)

Weights = Mapping[str | None, float] | Sequence[float]

# Null, zero and negative quality weights are clamped to this value, so those documents are sampled last.
MIN_QUALITY = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs(doc_id, text, source)`` to include in the mix.

    The budget is ``budget_share`` times the total word count, split across sources by ``weights``: either a mapping
    (missing sources get zero weight) or a sequence assigned round-robin to sources in code point order, nulls last.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    ``quality`` is an expression over ``docs`` and defaults to :func:`text_quality`.

    Returns ``doc_id``, ``size`` (words), ``source_size``, the source's ``target``, ``taken`` (words over all copies),
    ``copies`` and ``source``. Documents are never split, so a source misses its target by at most half a document.
    The result is deterministic for a given ``seed``, regardless of partitioning.

    Null is treated as its own source. Null or empty texts have size zero, and long texts are not truncated.
    Duplicate rows count as separate documents with the same sampling key; ties are broken by the smaller id. Rows
    with a null id are dropped, other columns are ignored, and empty input returns an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    quality = F.greatest(
        text_quality(text) if quality is None else quality.cast("double"),
        F.lit(MIN_QUALITY),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / float(1 << 52)
    # Non-null join key that preserves the sort order of the sources, with nulls last.
    source_key = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("~")).alias("name")
    sampling_cols = evaluate_once(
        size=F.size(split_on_whitespace(text)).cast("long"),
        key=-F.log(uniform) / quality,
    )

    with scratch_tables(docs.sparkSession, "mixing") as materialize:
        keyed = materialize(
            docs.filter("doc_id IS NOT NULL").select(
                "doc_id", "source", source_key, sampling_cols
            )
        )
        sources = materialize(
            keyed.groupBy("name").agg(
                F.sum("size").alias("source_size"), F.count("*").alias("frequency")
            )
        )
        targets = _with_targets(
            _with_weights(sources, weights, materialize), budget_share, max_epochs
        )
        cumulative = with_prefix_sum(
            keyed,
            F.col("size"),
            ["key", "doc_id", "size"],
            materialize,
            within=["name"],
        )

        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        remaining_budget = F.col("target") - epochs * F.col("source_size")
        copies = epochs + (
            F.col("total_before") + F.col("size") / 2 < remaining_budget
        ).cast("long")
        sampled_words = (copies * F.col("size")).alias("taken")
        joined = join_with_frequencies(cumulative, targets, "name", F.col("doc_id"))
        plan = joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            copies.alias("copies"),
            "source",
        )
        return stored(plan, "mix-plan")


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, according to the ``plan`` from :func:`plan_mix`.

    Rows are deduplicated by id, and an arbitrary one is used for all the copies planned for that id.
    """
    copy_counts = (
        plan.groupBy("doc_id").agg(F.sum("copies").alias("copies")).filter("copies > 0")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        disable_broadcast(copy_counts), "doc_id"
    )
    return (
        rows.dropDuplicates(["doc_id"])
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def text_quality(text: Column) -> Column:
    """Return a quality weight from 0 to 1 that penalizes duplicate lines and high symbol density."""
    distinct_ratio = let(
        F.split(text, "\n+"),
        lambda lines: F.size(F.array_distinct(lines)) / F.size(lines),
    )
    return distinct_ratio / (
        1
        + 100
        * F.regexp_count(text, F.lit(SYMBOL)).cast("long")
        / (F.octet_length(text) + 1)
    )


def _with_weights(
    sources: DataFrame, weights: Weights, materialize: Materializer
) -> DataFrame:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        source_keys = ["~" if source is None else f"+{source}" for source in weights]
        weight = F.try_element_at(
            F.map_from_arrays(F.lit(source_keys), F.lit(values)), "name"
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    numbered = with_prefix_sum(sources, F.lit(1), ["name"], materialize)
    weight = F.lit(values)[(F.col("total_before") % len(values)).cast("int")]
    return materialize(numbered.withColumn("weight", weight).drop("total_before"))


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling until the budget is allocated or every source is capped."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        )
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped), *sums
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = (budget_share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped

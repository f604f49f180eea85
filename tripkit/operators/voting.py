"""Majority-vote classification: predict the most frequent label among training rows with matching features.

Contexts are lists of feature columns, ordered from most to least specific. Each row gets the prediction of the
first context with enough matching votes, falling back to the most frequent label overall.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.operators.joins import join_lookup, prepare_lookup_with_metrics


class VotingContext(NamedTuple):
    """Feature columns to match on, and the minimum vote count required to accept the top label."""

    columns: Sequence[str]
    min_votes: int = 1


def predict_by_vote(
    training_df: DataFrame,
    df: DataFrame,
    label_col: str,
    contexts: Sequence[VotingContext],
    output_col: str,
) -> DataFrame:
    """Add predictions to ``df`` as ``output_col``. Ties go to the smallest label; empty training data gives nulls."""
    features = list(
        dict.fromkeys(name for context in contexts for name in context.columns)
    )
    votes = training_df.groupBy(*features, label_col).agg(F.count("*").alias("votes"))
    # Reuse the aggregation above for all contexts. Each context is identified by its grouping ID.
    context_votes = votes.groupingSets(
        [[*context.columns, label_col] for context in contexts] + [[label_col]],
        *features,
        label_col,
    )
    context_votes = context_votes.agg(
        F.grouping_id().alias("context"), F.sum("votes").alias("votes")
    )
    top_vote = F.min(F.struct((-F.col("votes")).alias("rank"), label_col))
    top_labels = context_votes.groupBy("context", *features).agg(
        top_vote[label_col].alias("winner"), F.max("votes").alias("votes")
    )

    def matches_context(columns: Sequence[str]) -> Column:
        excluded_bits = (
            2 << i for i, name in enumerate(reversed(features)) if name not in columns
        )
        return F.col("context") == sum(excluded_bits)

    fallback_label = F.min(F.when(matches_context([]), F.col("winner")))
    top_labels, metrics = prepare_lookup_with_metrics(
        top_labels, overall=fallback_label
    )
    prediction_cols = [f"verdict_{i}" for i in range(len(contexts))]
    predictions = df
    for prediction_col, (columns, min_votes) in zip(prediction_cols, contexts):
        accepted_labels = top_labels.filter(
            matches_context(columns) & (F.col("votes") >= min_votes)
        )
        lookup = accepted_labels.select(*columns, F.col("winner").alias(prediction_col))
        predictions = join_lookup(
            predictions, lookup, columns, "left", metrics["bytes"]
        )
    return predictions.select(
        *df.columns,
        F.coalesce(*prediction_cols, F.lit(metrics["overall"])).alias(output_col),
    )

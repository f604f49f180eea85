"""Prevent repeated evaluation of expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Wrap ``columns`` for a ``select`` so that each is evaluated exactly once per row.

    The optimizer inlines a projected expression into every downstream filter that references it, so a regex
    would be re-evaluated for each reference. A generator, even a single-row one, acts as an optimization barrier.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )

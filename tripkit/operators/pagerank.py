"""Weighted PageRank implemented with joins and aggregations.

Let ``M`` be the damped transition matrix. The scores are the solution of ``y = 1 + M y``, normalised to sum
to one; normalisation alone accounts for dangling nodes (Langville and Meyer, "Deeper inside PageRank", 2004).
A bound on every node's residual ``1 + M y - y`` also bounds every node's relative error, which gives an exact
stopping criterion.

Each multiplication by ``M`` costs a shuffle. Every few steps, the solver takes the linear combination of results
that minimises the residual (restarted GMRES), which needs fewer than half as many steps as fixed-point iteration.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.operators.joins import prepare_lookup
from tripkit.workspace import checkpoint_with_metrics

STEPS_PER_CYCLE = 8

# Extrapolation can stall on pathological graphs. After this many cycles, fall back to fixed-point iteration,
# which always converges.
EXTRAPOLATED_CYCLES = 20

_POWERS = [f"power_{step}" for step in range(STEPS_PER_CYCLE + 1)]


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the ``score`` of every ``node`` in ``edges(source, target, weight)`` to a relative ``tolerance``."""
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    out_weights = prepare_lookup(
        edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    )
    transitions = edges.join(out_weights, "source").selectExpr(
        "source AS node",
        "target",
        f"{damping!r}D * weight / leaving AS share",
        "0D AS stays",
    )
    # A self-loop on each node carries its earlier results forward, so the state is read only once per step.
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    links = prepare_lookup(
        transitions.unionByName(
            nodes.selectExpr("node", "node AS target", "0D AS share", "1D AS stays")
        )
    )

    state = links.filter("stays = 1").selectExpr("node", "0D AS value", "1D AS power_0")
    residual_norm, cycles = math.inf, 0
    while residual_norm > tolerance:
        powers, products = _compute_residual_powers(state, links)
        cycles += 1
        update, residual = _compute_update_weights(
            products, extrapolate=cycles <= EXTRAPOLATED_CYCLES
        )
        state = powers.selectExpr(
            "node",
            f"value + {_weighted_sum_sql(update)} AS value",
            f"{_weighted_sum_sql(residual)} AS power_0",
        )
        residual_norm = _norm_upper_bound(residual, products)
    total = state.agg(F.sum("value")).first()[0]
    return state.select("node", (F.col("value") / F.lit(total)).alias("score"))


def _compute_residual_powers(
    state: DataFrame, links: DataFrame
) -> tuple[DataFrame, np.ndarray]:
    """Repeatedly apply ``M`` to the residual ``power_0``. Return the Krylov vectors and their Gram matrix."""
    for step in range(1, len(_POWERS)):
        contributions = [
            *(f"{name} * stays" for name in ("value", *_POWERS[:step])),
            f"{_POWERS[step - 1]} * share",
        ]
        aggregated = (
            state.join(links, "node")
            .groupBy("target")
            .agg(*(F.expr(f"sum({expr})") for expr in contributions))
        )
        state = aggregated.toDF("node", "value", *_POWERS[: step + 1])
    upper = np.triu_indices(len(_POWERS))
    products_sql = ", ".join(
        f"coalesce(sum({_POWERS[i]} * {_POWERS[j]}), 0D)" for i, j in zip(*upper)
    )
    state, metrics = checkpoint_with_metrics(
        state, products=F.expr(f"array({products_sql})")
    )
    products = np.empty((len(_POWERS), len(_POWERS)))
    products[upper] = products.T[upper] = list(metrics["products"])
    return state, products


def _compute_update_weights(
    products: np.ndarray, extrapolate: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights of the Krylov vectors in the solution update and in the resulting residual."""
    identity = np.eye(len(_POWERS))
    differences = identity[:-1] - identity[1:]
    update = np.ones(STEPS_PER_CYCLE)
    if extrapolate:
        update = np.linalg.lstsq(
            differences @ products @ differences.T,
            differences @ products[0],
            rcond=1e-14,
        )[0]
    return update, identity[0] - update @ differences


def _norm_upper_bound(weights: np.ndarray, products: np.ndarray) -> float:
    """Return the L2 norm of a weighted sum of the Krylov vectors, with a margin for floating-point cancellation."""
    margin = 1e-14 * np.abs(weights) @ np.abs(products) @ np.abs(weights)
    return math.sqrt(abs(weights @ products @ weights) + margin)


def _weighted_sum_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{float(weight)!r}D * {name}" for weight, name in zip(weights, _POWERS)
    )

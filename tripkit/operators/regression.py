"""Ordinary least squares regression in a single aggregation pass."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.schemas import DOUBLE, LONG, schema
from tripkit.workspace import create_literal_df

# Relative tolerance for treating the feature covariance matrix as singular, in which case there is no unique fit.
SINGULAR_TOLERANCE = 1e-12


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Return one row with ``intercept``, a coefficient named after each feature, ``r_squared`` and the row ``count``.

    Only summary statistics are collected to the driver. If there is no unique fit, all columns except ``count``
    are null; ``r_squared`` is also null for a constant target.
    """
    names = [*features, target]
    moments = df.agg(
        F.count("*").alias("rows"),
        (F.min(target) < F.max(target)).alias("varies"),
        F.array(*map(F.avg, names)).alias("means"),
        F.array(
            *(F.covar_pop(col_a, col_b) for col_a in names for col_b in names)
        ).alias("covariances"),
    ).first()

    fit = dict.fromkeys(["intercept", *features, "r_squared"])
    if moments.rows > len(features):
        covariances = np.reshape(moments.covariances, (len(names), len(names)))
        feature_cov = covariances[:-1, :-1]
        target_cov = covariances[:-1, -1]
        if np.linalg.eigvalsh(feature_cov)[0] > SINGULAR_TOLERANCE * np.trace(
            feature_cov
        ):
            coefficients = np.linalg.solve(feature_cov, target_cov)
            fit |= dict(zip(features, coefficients.tolist()))
            fit["intercept"] = float(
                moments.means[-1] - coefficients @ moments.means[:-1]
            )
            fit["r_squared"] = (
                float(coefficients @ target_cov / covariances[-1, -1])
                if moments.varies
                else None
            )
    output_schema = schema(**dict.fromkeys(fit, DOUBLE), count=LONG)
    return create_literal_df(
        df.sparkSession, [(*fit.values(), moments.rows)], output_schema
    )

"""Linear regression of a node's memory cost per pooled transaction and per discard."""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop

from nodelens.operators.literals import create_literal_df

FEATURE_COLUMNS = ("mean_pending", "mean_queued", "mean_type4", "pool_events")
TARGET_COLUMN = "mean_alloc_bytes"

# Features are considered collinear if their correlation matrix has a singular value below this.
_RANK_TOLERANCE = 1e-11


def fit_memory_cost(timeline: DataFrame) -> DataFrame:
    """Regress allocated memory on pool load by ordinary least squares, skipping minutes with missing values.

    Returns one row per ``term`` with its ``coefficient`` in bytes. The coefficients and ``r_squared`` are
    null if the solution is not unique or the target is constant. The fit needs only the means and
    covariances, which are computed in a single aggregation.
    """
    columns = [*FEATURE_COLUMNS, TARGET_COLUMN]
    moments = (
        timeline.dropna(subset=columns)
        .agg(
            count("*").alias("train_rows"),
            array(*(F.min(name) < F.max(name) for name in columns)).alias("varies"),
            array(*(avg(name) for name in columns)).alias("means"),
            array(*(array(*(covar_pop(a, b) for b in columns)) for a in columns)).alias(
                "covariances"
            ),
        )
        .first()
    )
    coefficients, r_squared = _solve_normal_equations(moments) or (
        [None] * len(columns),
        None,
    )
    return create_literal_df(
        timeline.sparkSession,
        [
            (term, value, moments.train_rows, r_squared)
            for term, value in zip(("intercept", *FEATURE_COLUMNS), coefficients)
        ],
        "term string, coefficient double, train_rows bigint, r_squared double",
    )


def _solve_normal_equations(moments: Row) -> tuple[list[float], float] | None:
    """Solve the normal equations in standardised form, since bytes and counts have very different scales."""
    if not all(moments.varies):
        return None
    means = np.array(moments.means)
    covariances = np.array(moments.covariances)
    stddevs = np.sqrt(np.diag(covariances))
    correlations = covariances / np.outer(stddevs, stddevs)
    feature_corr = correlations[:-1, :-1]
    target_corr = correlations[:-1, -1]
    if np.linalg.matrix_rank(feature_corr, tol=_RANK_TOLERANCE) < len(FEATURE_COLUMNS):
        return None
    standardised_slopes = np.linalg.solve(feature_corr, target_corr)
    slopes = standardised_slopes * stddevs[-1] / stddevs[:-1]
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], float(
        standardised_slopes @ target_corr
    )

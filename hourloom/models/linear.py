"""Linear model fitting, either globally with MLlib or per group from aggregated covariances."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    lit,
    when,
)

from hourloom.session import cached

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-3
# Singular values below this relative cutoff are treated as floating-point noise.
_COLLINEARITY_TOLERANCE = 1e-12


def finite_or_null(column: Column | str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    column = col(column) if isinstance(column, str) else column
    return when(F.abs(column) < float("inf"), column.cast("double"))


def _fill_missing_with_zero(features: Sequence[Column]) -> list[Column]:
    return [coalesce(finite_or_null(feature), lit(0.0)) for feature in features]


def _build_training_set(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    feature_vector = array_to_vector(array(*features))
    return df.select(feature_vector.alias("features"), label.alias("label")).where(
        "label IS NOT NULL"
    )


def _build_linear_predictor(model, features: Sequence[Column]) -> Column:
    # Round off floating-point noise from task completion order to keep predictions deterministic.
    intercept, *weights = (
        float(f"{weight:.6g}") for weight in (model.intercept, *model.coefficients)
    )
    return sum(
        (weight * feature for weight, feature in zip(weights, features)), lit(intercept)
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear regression on the labelled rows and return the prediction as an expression.

    Missing features are filled with 0, so features should be deviations from a baseline. If the
    training set is empty, the prediction is 0.
    """
    features = _fill_missing_with_zero(features)
    with cached(
        _build_training_set(df, features, finite_or_null(label))
    ) as training_df:
        if training_df.isEmpty():
            return lit(0.0)
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
            training_df
        )
    return _build_linear_predictor(model, features)


def _solve_normal_equations(moments: np.ndarray, n_features: int) -> np.ndarray:
    """Compute slopes and R squared from each row of covariances (features first, label last)."""
    cov_matrices = np.zeros((len(moments), n_features + 1, n_features + 1))
    row_idx, col_idx = np.triu_indices(n_features + 1)
    cov_matrices[:, row_idx, col_idx] = cov_matrices[:, col_idx, row_idx] = moments
    stddevs = np.sqrt(cov_matrices.diagonal(axis1=1, axis2=2))
    scales = np.where(stddevs > 0, stddevs, np.inf)
    correlations = cov_matrices / scales[:, :, None] / scales[:, None, :]
    label_corr = correlations[:, :-1, -1]
    inverses = np.linalg.pinv(
        correlations[:, :-1, :-1], _COLLINEARITY_TOLERANCE, hermitian=True
    )
    weights = np.einsum("gij,gj->gi", inverses, label_corr)
    r_squared = np.where(
        stddevs[:, -1] > 0, (weights * label_corr).sum(axis=1).clip(0, 1), np.nan
    )
    return np.column_stack([weights * stddevs[:, -1:] / scales[:, :-1], r_squared])


def fit_per_group(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str], label: Column
) -> DataFrame:
    """Fit a least-squares regression with an intercept per group. All inputs must be finite.

    The result has `n`, `r_squared` (null if the label is constant), and each feature's `_mean` and
    `_slope`. Constant and collinear features are supported. Only aggregate statistics are
    shuffled, so groups can be arbitrarily large.
    """
    output_fields = [*(f"{name}_slope" for name in features), "r_squared"]

    @arrow_udf(f"struct<{', '.join(f'{name}: double' for name in output_fields)}>")
    def solve(moments: pa.Array) -> pa.Array:
        solutions = _solve_normal_equations(
            moments.flatten().to_numpy().reshape(len(moments), -1), len(features)
        )
        columns = [pa.array(column, from_pandas=True) for column in solutions.T]
        return pa.StructArray.from_arrays(columns, output_fields)

    def covariance(a: Column, b: Column) -> Column:
        # Merging partial aggregates can give a constant column a tiny variance, so force it to 0.
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return when(both_vary, covar_pop(a, b)).otherwise(0.0)

    column_pairs = combinations_with_replacement([*map(col, features), label], 2)
    stats_df = df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        *(avg(name).alias(f"{name}_mean") for name in features),
        array(*(covariance(*pair) for pair in column_pairs)).alias("moments"),
    )
    return (
        stats_df.withColumn("fit", solve("moments"))
        .select("*", "fit.*")
        .drop("moments", "fit")
    )


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on a boolean `label` and return the probability as an expression.

    Falls back to the Laplace-smoothed positive rate unless both classes are present.
    """
    features = _fill_missing_with_zero(features)
    with cached(_build_training_set(df, features, label.cast("double"))) as training_df:
        n_samples, n_positive = training_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if n_positive in (0, n_samples):
            return lit((n_positive + 1) / (n_samples + 2))
        model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(training_df)
    return 1 / (1 + exp(-_build_linear_predictor(model, features)))

"""Single-pass fitting of multiple small linear models, and the error report shared by all models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, get, lit

from stationlake.functions.common import rounded, total

RIDGE_PENALTY = 1e-3
ERROR_REPORT_SCHEMA = "n_tested bigint, model_error double, baseline_error double"


@dataclass(frozen=True)
class EvaluationResult:
    """A model's ``predictions`` and a single-row ``errors`` report comparing it with a naive baseline."""

    predictions: DataFrame
    errors: DataFrame


def compute_gram_matrices(
    df: DataFrame,
    features: Sequence[Column],
    target: Column,
    model_index: Column,
    n_models: int,
) -> np.ndarray:
    """Compute the Gram matrix of ``[1, *features, target]`` for each ``model_index`` from 0 to ``n_models - 1``.

    The matrices are additive across partitions and are sufficient statistics for :func:`solve_normal_equations`.
    """
    terms = [lit(1.0), *features, target]
    upper = np.triu_indices(len(terms))
    product_sums = expr(
        f"array({', '.join(f'sum(x{i} * x{j})' for i, j in zip(*upper))})"
    )
    terms_df = df.select(
        model_index.alias("model"),
        *(term.cast("double").alias(f"x{i}") for i, term in enumerate(terms)),
    )
    grams = np.zeros((n_models, len(terms), len(terms)))
    for index, values in terms_df.dropna().groupBy("model").agg(product_sums).collect():
        grams[index][upper] = grams[index].T[upper] = values
    return grams


def solve_normal_equations(gram: np.ndarray) -> list[float]:
    """Return the least-squares intercept and coefficients.

    A small ridge penalty keeps them finite when there are few or no rows.
    """
    penalty = np.diag([0.0] + [RIDGE_PENALTY] * (len(gram) - 2))
    return np.linalg.lstsq(gram[:-1, :-1] + penalty, gram[:-1, -1], rcond=None)[
        0
    ].tolist()


def predict(
    coefficients: Sequence[Sequence[float]],
    features: Sequence[Column],
    model_index: Column,
) -> Column:
    """Evaluate the model at each row's ``model_index``, using coefficients from :func:`solve_normal_equations`."""
    by_term = (
        expr(f"array({', '.join(f'{value!r}D' for value in term)})")
        for term in zip(*coefficients)
    )
    return total(
        get(values, model_index) * term
        for values, term in zip(by_term, [lit(1.0), *features])
    )


def error_report(held_out: DataFrame, baseline: Column) -> DataFrame:
    """Compute the mean absolute error of ``predicted`` and ``baseline`` over rows with an ``observed`` value."""
    observed = col("observed")
    return held_out.agg(
        count(observed).alias("n_tested"),
        rounded(avg(F.abs(col("predicted") - observed))).alias("model_error"),
        rounded(avg(F.abs(baseline - observed))).alias("baseline_error"),
    )

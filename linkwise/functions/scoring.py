"""Column expressions for the logistic link score and for rounding scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_term(features: Sequence[Column | str], weights: Sequence[float], intercept: float) -> Column:
    """``intercept + sum(w_i * x_i)``; null when any feature is null."""
    if len(features) != len(weights):
        raise ValueError("one weight per feature is required")
    total = F.lit(float(intercept))
    for x, w in zip(features, weights):
        col = F.col(x) if isinstance(x, str) else x
        total = total + F.lit(float(w)) * col.cast("double")
    return total


def logistic(z: Column) -> Column:
    """The logistic function ``1 / (1 + exp(-z))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def prediction(z: Column) -> Column:
    """1.0 when the linear term is positive (score above 0.5), else 0.0; null stays null."""
    return F.when(z.isNull(), F.lit(None).cast("double")).when(z > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def rounded_score(score: Column | str, places: int = 6) -> Column:
    """Round a score half away from zero, the key by which curves group scores."""
    col = F.col(score) if isinstance(score, str) else score
    return F.round(col, places)


def positive_score(probability: Column | str) -> Column:
    """The probability of class 1 from an MLlib ``probability`` vector column."""
    from pyspark.ml.functions import vector_to_array

    col = F.col(probability) if isinstance(probability, str) else probability
    return vector_to_array(col)[1]

"""The link model: elastic-net logistic regression on the three pair features.

Training runs in MLlib (a distributed quasi-Newton solver that tree-aggregates
gradients; no rows reach the driver). Scoring needs only the four numbers of a
fitted model, so it is a plain Column expression: it stays inside generated
code and needs no vector type.
"""

from __future__ import annotations

import json
import logging
import math
import warnings
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.functions.scoring import linear_term, logistic, prediction

FEATURES = ("abstract_dist", "title_dist", "year_diff")

log = logging.getLogger(__name__)


class NullLabelError(ValueError):
    """Raised when training rows carry a null label."""


class AllZeroCoefficientsWarning(UserWarning):
    """The penalty zeroed every coefficient: the model predicts one constant score."""


@dataclass
class LinkModel:
    """The coefficients of a fitted model on the original feature scale."""

    intercept: float
    coefficients: tuple[float, ...]
    features: tuple[str, ...] = FEATURES
    info: dict = field(default_factory=dict)

    @property
    def all_zero(self) -> bool:
        return all(c == 0.0 for c in self.coefficients)

    def linear(self) -> "F.Column":
        return linear_term(list(self.features), list(self.coefficients), self.intercept)

    def score(self, df: DataFrame, score_col: str = "score", prediction_col: str = "prediction",
              threshold: float = 0.5) -> DataFrame:
        """Add the link probability and a 0/1 prediction (1.0 when the score exceeds ``threshold``).

        The comparison is made on the linear term against ``logit(threshold)``,
        so at 0.5 a prediction is 1.0 exactly when the linear term is positive.
        """
        if not 0.0 < threshold < 1.0:
            raise ValueError("threshold must lie strictly between 0 and 1")
        z = self.linear()
        cut = math.log(threshold / (1.0 - threshold))
        return df.withColumns({score_col: logistic(z), prediction_col: prediction(z - F.lit(cut))})

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "LinkModel":
        d = json.loads(text)
        return cls(d["intercept"], tuple(d["coefficients"]), tuple(d["features"]), d.get("info", {}))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as a one-line JSON text folder (fails if the path exists)."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinkModel":
        return cls.from_json(spark.read.text(path).first()["value"])

    def summary_row(self, spark: SparkSession, n_train: int) -> DataFrame:
        row = (float(self.intercept), *[float(c) for c in self.coefficients], int(n_train), self.all_zero)
        schema = ("intercept double, coef_abstract double, coef_title double, coef_year double, "
                  "n_train bigint, all_zero boolean")
        return spark.createDataFrame([row], schema)


def warn_if_all_zero(model: LinkModel) -> None:
    """Warn the caller of the function that fitted ``model`` if its penalty left no feature."""
    if model.all_zero:
        msg = ("the elastic-net penalty set every coefficient to zero; the model gives every pair the "
               f"same score {1 / (1 + math.exp(-model.intercept)):.6f}")
        warnings.warn(msg, AllZeroCoefficientsWarning, stacklevel=3)
        log.warning(msg)


def _usable(label_col: str, feature_cols) -> "F.Column":
    cond = F.col(label_col).isNotNull()
    for c in feature_cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _checked_rows(features: DataFrame, label_col: str, feature_cols, null_labels: str) -> tuple[DataFrame, int]:
    """Usable rows and their count; null labels are counted in the same pass and rejected."""
    if null_labels not in ("drop", "error"):
        raise ValueError("null_labels must be 'drop' or 'error'")
    usable = _usable(label_col, feature_cols)
    counts = features.agg(F.sum(F.col(label_col).isNull().cast("long")).alias("nulls"),
                          F.sum(usable.cast("long")).alias("usable")).collect()[0]
    nulls, n_usable = int(counts["nulls"] or 0), int(counts["usable"] or 0)
    if nulls and null_labels == "error":
        raise NullLabelError(f"{nulls} training pairs carry a null label")
    if nulls:
        log.warning("left %d training pairs with a null label out of training", nulls)
    return features.where(usable), n_usable


def training_rows(features: DataFrame, label_col: str = "label", feature_cols=FEATURES,
                  null_labels: str = "drop") -> DataFrame:
    """Rows usable for training: a non-null label and all features non-null.

    Rows with a null label are rejected: left out with ``null_labels="drop"``
    (logged), or an error with ``"error"``.
    """
    return _checked_rows(features, label_col, feature_cols, null_labels)[0]


def fit_link_model(features: DataFrame, label_col: str = "label", feature_cols=FEATURES,
                   max_iter: int = 100, reg_param: float = 0.3, elastic_net: float = 0.8,
                   tol: float = 1e-6, save_path: str | None = None,
                   null_labels: str = "drop") -> tuple[LinkModel, int]:
    """Fit the elastic-net logistic regression; returns the model and the training row count.

    The objective is mean log-loss plus ``reg_param * (elastic_net * |b|_1 +
    (1 - elastic_net) / 2 * |b|_2^2)`` over features scaled to unit sample
    standard deviation, with an unpenalised intercept. ``max_iter=10`` gives the
    early-stopped fit of the per-side mode; the default runs to convergence. Warns
    when the penalty zeroes every coefficient. ``save_path`` stores the MLlib
    model and the coefficients there.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    rows, n_train = _checked_rows(features, label_col, feature_cols, null_labels)
    data = rows.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in feature_cols])).alias("features"),
                       F.col(label_col).cast("double").alias("label"))
    lr = LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net, tol=tol,
                            standardization=True, fitIntercept=True)
    # The solver passes over the rows once per iteration; keep them in executor
    # storage (recomputed from lineage if an executor is lost) for the fit.
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = lr.fit(data)
    finally:
        data.unpersist()
    summary = fitted.summary
    model = LinkModel(float(fitted.intercept), tuple(float(c) for c in fitted.coefficients.toArray()),
                      tuple(feature_cols), {"iterations": int(summary.totalIterations),
                                            "objective": [float(x) for x in summary.objectiveHistory]})
    warn_if_all_zero(model)
    if save_path:
        fitted.write().save(f"{save_path}/mllib")
        model.save(features.sparkSession, f"{save_path}/coefficients")
    return model, n_train

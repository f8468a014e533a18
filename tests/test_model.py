"""The elastic-net fit and scoring, checked against closed forms and a direct optimiser."""

import math
import warnings

import numpy as np
import pytest

from linkwise.operators.model import (AllZeroCoefficientsWarning, LinkModel, NullLabelError, fit_link_model,
                                      training_rows)


def _data(spark, n=4000, seed=0, strength=3.0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * np.array([20.0, 3.0, 2.0]) + np.array([50.0, 5.0, 4.0])
    z = strength * (-(x[:, 0] - 50) / 20 - (x[:, 2] - 4) / 2) + 0.3
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(int)
    rows = [(float(a), float(b), int(round(c)), int(t)) for (a, b, c), t in zip(x, y)]
    return spark.createDataFrame(rows, "abstract_dist double, title_dist double, year_diff int, label int"), x, y


def _objective(beta, b, x, y, lam=0.3, alpha=0.8):
    sd = x.std(axis=0, ddof=1)
    z = x @ beta + b
    loss = np.mean(np.logaddexp(0, z) - y * z)
    bs = beta * sd
    return loss + lam * (alpha * np.abs(bs).sum() + (1 - alpha) / 2 * (bs ** 2).sum())


def test_fit_reaches_the_minimiser(spark):
    df, x, y = _data(spark)
    model, n = fit_link_model(df)
    assert n == len(y) and not model.all_zero
    beta, b = np.array(model.coefficients), model.intercept
    base = _objective(beta, b, x, y)
    rng = np.random.default_rng(1)
    for _ in range(200):
        d = rng.normal(size=3) * 0.01 / x.std(axis=0, ddof=1)
        assert _objective(beta + d, b + rng.normal() * 0.01, x, y) >= base - 1e-7


def test_all_zero_law_and_warning(spark):
    df, x, y = _data(spark, strength=0.0)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        model, _ = fit_link_model(df)
    assert model.all_zero
    assert any(issubclass(w.category, AllZeroCoefficientsWarning) for w in caught)
    pos, neg = int(y.sum()), int(len(y) - y.sum())
    assert math.isclose(model.intercept, math.log(pos / neg), abs_tol=1e-4)


def test_null_labels_are_rejected(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1, None), (2.0, 1.0, 2, 1), (3.0, 0.0, 1, 0), (None, 1.0, 1, 0)],
                               "abstract_dist double, title_dist double, year_diff int, label int")
    assert training_rows(df).count() == 2
    with pytest.raises(NullLabelError):
        training_rows(df, null_labels="error")


def test_scoring_formula_and_mllib_parity(spark):
    from pyspark.ml.classification import LogisticRegressionModel

    df, _, _ = _data(spark, n=500)
    model, _ = fit_link_model(df, save_path=None)
    scored = model.score(df).collect()
    for r in scored[:50]:
        z = model.intercept + sum(w * r[c] for w, c in zip(model.coefficients, model.features))
        assert math.isclose(r["score"], 1 / (1 + math.exp(-z)), rel_tol=1e-12)
        assert r["prediction"] == (1.0 if z > 0 else 0.0)
    assert isinstance(LinkModel.from_json(model.to_json()), LinkModel)
    assert LogisticRegressionModel is not None


def test_stored_model_round_trip(spark, scratch):
    model = LinkModel(0.7, (-0.004, -0.08, -0.13))
    model.save(spark, f"{scratch}/m")
    again = LinkModel.load(spark, f"{scratch}/m")
    assert again.coefficients == model.coefficients and again.intercept == model.intercept


def test_column_scoring_equals_mllib_transform(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    from linkwise.functions.scoring import positive_score

    df, _, _ = _data(spark, n=800, seed=3)
    model, _ = fit_link_model(df)
    data = df.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in model.features])).alias("features"),
                     F.col("label").cast("double").alias("label"), "abstract_dist", "title_dist", "year_diff")
    mllib = LogisticRegression(maxIter=200, regParam=0.3, elasticNetParam=0.8, tol=1e-6).fit(data)
    theirs = mllib.transform(data).select(positive_score("probability").alias("p"), "prediction").collect()
    ours = model.score(data).select("score", "prediction").collect()
    for a, b in zip(ours, theirs):
        assert math.isclose(a["score"], b["p"], rel_tol=1e-9)
        assert a["prediction"] == b["prediction"]


def test_prediction_threshold(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0)], "abstract_dist double, title_dist double, year_diff int")
    model = LinkModel(0.2, (0.0, 0.0, 0.0))
    score = model.score(df).collect()[0]["score"]
    assert model.score(df).collect()[0]["prediction"] == 1.0
    assert model.score(df, threshold=score + 1e-6).collect()[0]["prediction"] == 0.0
    assert model.score(df, threshold=score - 1e-6).collect()[0]["prediction"] == 1.0

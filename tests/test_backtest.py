"""Backtests by year, against a plain solver on the same rows."""

import numpy as np
import pytest

from linkwise.plans.backtest import BACKTEST_FEATURES, backtest, backtest_link_model


def test_years_without_a_model_are_left_out(spark):
    columns = "year int, label int, " + ", ".join(f"{f} double" for f in BACKTEST_FEATURES)
    rows = [(year, label, *[float(label + i)] * 6) for year, labels in ((2000, [1, 1]), (2001, [0]), (2002, [1, 0, 0])) for i, label in enumerate(labels)]
    found = backtest(spark.createDataFrame(rows, columns)).collect()
    assert [(r.year, r.n_train, r.n_test, r.positives) for r in found] == [(2002, 3, 3, 1)] * 2
    assert backtest(spark.createDataFrame(rows[:3], columns)).count() == 0

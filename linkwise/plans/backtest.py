"""How well a model fitted on earlier papers predicts the links of each later year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.operators.fits import Fit, fit_link_models
from linkwise.operators.history import AS_OF, evidence_as_of
from linkwise.operators.model import FEATURES
from linkwise.operators.topk import collect_bounded
from linkwise.plans.features import shared_features
from linkwise.plans.selection import log_loss
from linkwise.plans.training import ELASTIC_NET, REG_PARAM
from linkwise.session import materialize
from linkwise.sources.tables import read_table

BACKTEST_FEATURES = (*FEATURES, *AS_OF)
#: The usual penalty, and one that lets weaker features count.
BACKTEST_PENALTIES = (REG_PARAM, 0.01)
MOST_YEARS = 1000


def dated_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled pairs with the ``year`` of their source, text features, and the network's evidence as of that year."""
    papers, labelled = (read_table(spark, tables_dir, t) for t in ("papers", "train_pairs"))
    feats = materialize(shared_features(papers, labelled, packed=True), "text-features")
    found = evidence_as_of(feats, labelled, papers).where(F.col("label").isin(0, 1))
    return materialize(found.dropna(subset=["year", *BACKTEST_FEATURES]).select("year", "label", *BACKTEST_FEATURES), "dated-features")


def backtest(rows: DataFrame, penalties: tuple[float, ...] = BACKTEST_PENALTIES) -> DataFrame:
    """Mean log-loss of every year's ``rows`` under models fitted on the rows of earlier years, one for each penalty.

    Returns ``year``, ``reg_param``, ``n_train``, ``n_test``, ``positives`` and ``log_loss``. Years whose earlier rows don't hold
    both labels have no model and are left out. Later rows never change a year's result.
    """
    counts = collect_bounded(rows.groupBy("year").agg(F.count("*").alias("n"), F.sum("label").alias("positives")), MOST_YEARS, "years of pairs")
    tested, before, positive = [], 0, 0
    for r in sorted(counts, key=lambda r: r["year"]):
        if 0 < positive < before:
            tested.append((r["year"], before, r["n"], r["positives"]))
        before, positive = before + r["n"], positive + r["positives"]

    years = [r["year"] for r in counts]
    fits = [(year, Fit(frozenset(y for y in years if y < year), BACKTEST_FEATURES, p)) for year, *_ in tested for p in penalties]
    models = fit_link_models(rows, "year", [fit for _, fit in fits], ELASTIC_NET)
    losses = [F.avg(F.when(F.col("year") == year, log_loss(m))) for (year, _), m in zip(fits, models)]
    # All years and penalties are scored in one pass.
    found = iter(rows.agg(*(loss.alias(f"loss{i}") for i, loss in enumerate(losses))).first()) if losses else iter(())
    out = [(year, p, n_train, n, positives, next(found)) for year, n_train, n, positives in tested for p in penalties]
    return rows.sparkSession.createDataFrame(out, "year int, reg_param double, n_train bigint, n_test bigint, positives bigint, log_loss double")


def backtest_link_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`backtest` on the labelled pairs, with text features and the network's evidence as of each source's year."""
    return backtest(dated_features(spark, tables_dir))

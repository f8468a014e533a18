"""Properties of the physical plans: native expressions, pruned scans, bounded broadcasts and windows."""

import re

from linkwise.plans import features, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_run_without_python(spark, sf001):
    plan = _plan(features.pair_features(spark, sf001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(features.pair_features(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    pair_scans = [s for s in schemas if "source_id" in s]
    assert pair_scans and all(s == "struct<source_id:bigint,target_id:bigint,label:int>" for s in pair_scans)
    plan = _plan(scoring.label_candidates(spark, sf001))
    for s in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "title" not in s and "abstract" not in s


def test_salted_joins_read_each_table_once(spark, sf001):
    plan = _plan(features.pair_features(spark, sf001))
    assert "__slice" in plan
    schemas = re.findall(r"ReadSchema: (struct<.*)", plan)
    assert len([s for s in schemas if "source_id" in s]) == 1
    assert len([s for s in schemas if "abstract_vec" in s]) == 2  # once for each end of a pair


def test_curve_windows_are_partitioned_by_bucket(spark, sf001):
    plan = _final_plan(scoring.f1_by_threshold(spark, sf001))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows
    partitioned = [w for w in windows if w.strip()]
    assert any("bucket" in w for w in partitioned)

"""Tokenizer, cleaning and blank-text rules, including odd whitespace and accents."""

from pyspark.sql import functions as F

from linkwise.functions.text import is_blank, normalize_text, tokenize

CASES = [
    ("A b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    ("", [""]),
    (" ", []),
    ("a\tb\nc", ["a", "b", "c"]),
    ("a b", ["a b"]),
    ("Über CAFÉ\r\n", ["über", "café"]),
    ("x,y. (z)", ["x,y.", "(z)"]),
    ("a \x0b\x0c b", ["a", "", "", "", "b"]),
    (None, []),
]


def test_tokenize_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r["i"]: r["tok"] for r in df.select("i", tokenize("t").alias("tok")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, (CASES[i][0], got[i])


def test_tokenize_matches_mllib_tokenizer(spark):
    from pyspark.ml.feature import Tokenizer

    texts = [t for t, _ in CASES if t is not None] + ["Mixed  Case\tWords ", "tail\n\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ours = [r[0] for r in df.select(tokenize("t")).collect()]
    theirs = [r[0] for r in Tokenizer(inputCol="t", outputCol="o").transform(df).select("o").collect()]
    assert ours == theirs


def test_normalize_text_laws(spark):
    stop = ["the", "of", "and"]
    texts = ["The Theory  of Strings, and -branes- ($x$)", "  ", None, "über-dual -- Ärger", "the of and"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(normalize_text("t", stop).alias("c"))
    twice = once.select(normalize_text("c", stop).alias("c2"), "c")
    rows = twice.collect()
    assert [r["c"] for r in rows] == ["theory strings branes x", "", None, "über-dual ärger", ""]
    for r in rows:
        assert r["c"] == r["c2"]
        if r["c"]:
            assert r["c"] == r["c"].lower() and "  " not in r["c"]
            assert not set(r["c"].split(" ")) & set(stop)


def test_is_blank(spark):
    texts = [None, "", " ", "\t\n", "  ", "x", " x "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(is_blank("t")).collect()] == [True, True, True, True, True, False, False]


def test_tokenize_keeps_plan_native(spark):
    df = spark.createDataFrame([("a b",)], "t string").select(F.size(tokenize("t")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_default_stopwords_clean(spark):
    from linkwise.functions.text import default_stopwords

    stop = default_stopwords()
    assert "the" in stop and len(stop) > 100
    df = spark.createDataFrame([("The theory of the Strings",)], "t string")
    assert df.select(normalize_text("t", stop)).collect()[0][0] == "theory strings"

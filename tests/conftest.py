import os
import tempfile
from pathlib import Path

import pytest

from linkwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linkwise-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="linkwise-test-")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in ("papers", "train_pairs", "test_pairs", "citations", "stopwords", "node_lines", "pair_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def same_rows(actual, expected, tol: float = 1e-9) -> None:
    """Compare two pandas frames as multisets of rows, doubles within ``tol``."""
    import pandas as pd

    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    keys = list(actual.columns)

    def plain(v):
        return str(list(v)) if hasattr(v, "__len__") and not isinstance(v, str) else v

    actual = actual.apply(lambda col: col.map(plain) if col.dtype == object else col)
    expected = expected.apply(lambda col: col.map(plain) if col.dtype == object else col)
    a = actual.sort_values(keys, na_position="first").reset_index(drop=True)
    b = expected.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in keys:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            x, y = x.astype(float), y.astype(float)
            assert ((x - y).abs().fillna(0) <= tol).all() and (x.isna() == y.isna()).all(), c
        else:
            assert (x.astype(str) == y.astype(str)).all(), c

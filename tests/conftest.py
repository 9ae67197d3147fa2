import math
import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from churnwise.session import build_session
    session = build_session("local[4]", app_name="churnwise-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def duck(data_root):
    import duckdb
    cons = {}

    def connect(folder):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for name in ["subscribers", "score_requests", "support_tickets", "ticket_embeddings",
                         "offer_trials", "model_runs", "holdout_scores"]:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
            cons[folder] = con
        return cons[folder]
    return connect


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df):
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def sql_rows(con, sql):
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, [tuple(normalise(v) for v in row) for row in result.fetchall()]


def _sort_key(row):
    return repr(tuple(round(v, 6) if isinstance(v, float) else v for v in row))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected):
    """Equal as multisets, floats within 1e-9."""
    assert len(actual) == len(expected)
    for a, b in zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)):
        assert _close(a, b), (a, b)

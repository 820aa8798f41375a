import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from barlake.session import local_session

    lake = tempfile.mkdtemp(prefix="barlake-test-", dir="/tmp")
    s = local_session("barlake-tests", 8, {"spark.barlake.lake.dir": lake, "spark.sql.shuffle.partitions": "8"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_ROOT, "sf0.001")


def _norm(v):
    import datetime as dt

    import numpy as np
    import pandas as pd

    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(got, want, rel=1e-7, abs_=1e-9):
    """Order-insensitive comparison with float tolerance."""
    got = sorted([tuple(_norm(v) for v in r) for r in got], key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in want], key=_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), (g, w)
            else:
                assert a == b, (g, w)


def duckdb_rows(base, sql, tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con.execute(sql).fetchall()

import math
import os
import sys
from decimal import Decimal
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from shoplake.session import build_session  # noqa: E402

SOURCE_TABLES = ["customers", "products", "shop_orders", "order_items", "payments", "shipments",
                 "support_tickets", "web_events", "order_changes", "score_requests",
                 "metric_samples", "embeddings"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shoplake-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duckdb_rows(data_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "tuple", str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, expected_cols, expected_rows, ordered=False, rel=1e-9):
    got_cols = df.columns
    assert got_cols == list(expected_cols), (got_cols, expected_cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)


def assert_matches_sql(df, data_dir, sql, ordered=False, rel=1e-9):
    cols, rows = duckdb_rows(data_dir, sql)
    assert_same_rows(df, cols, rows, ordered=ordered, rel=rel)

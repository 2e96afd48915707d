"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from ratingsmith.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        app_name="ratingsmith-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
               "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


TABLES = ["catalogue_lines", "rating_lines", "ratings", "log_records", "history_lists",
          "product_neighbours", "item_vectors", "user_vectors"]


def duck_for(data_dir: str):
    """A DuckDB connection with one view per stored table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(rows, digits: int = 6):
    """Order-free, rounding-tolerant form of result rows for comparison."""
    def norm(v):
        if isinstance(v, float):
            return round(v, digits) + 0.0
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        if isinstance(v, dict):
            return tuple(norm(x) for x in v.values())
        if hasattr(v, "asDict"):
            return norm(tuple(v))
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_coarse(x) for x in v)
    return v


def assert_same_rows(got, want, tol: float = 1e-7):
    """Equal multisets of rows, floats compared with an absolute tolerance."""
    import math

    a = sorted((_coarse(r) for r in normalise(got, 12)), key=repr)
    b = sorted((_coarse(r) for r in normalise(want, 12)), key=repr)
    assert len(a) == len(b), (len(a), len(b))
    full_a = sorted(normalise(got, 12), key=lambda r: repr(_coarse(r)))
    full_b = sorted(normalise(want, 12), key=lambda r: repr(_coarse(r)))

    def close(x, y):
        if isinstance(x, float) and isinstance(y, float):
            return math.isclose(x, y, rel_tol=tol, abs_tol=tol) or (math.isnan(x) and math.isnan(y))
        if isinstance(x, tuple) and isinstance(y, tuple):
            return len(x) == len(y) and all(close(p, q) for p, q in zip(x, y))
        return x == y

    for x, y in zip(full_a, full_b):
        assert close(x, y), (x, y)

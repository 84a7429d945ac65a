"""Shared fixtures: one local Spark session and the folder of landed test tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from airtide.session import CHECKPOINT_CONF, build_session, use_checkpoint_root

TABLES = ["stations", "readings_export", "aq_payloads", "weather_payloads", "forecast_log", "model_runs",
          "model_catalog", "shap_rankings"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get(CHECKPOINT_CONF, None):
        # Without a configured shared folder the tests name their own.
        use_checkpoint_root(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    """Run DuckDB SQL over the landed tables, registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.sql(sql).df()


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-6) -> None:
    """Equal row sets by key; numbers within a relative tolerance, NULL equal to NULL."""
    assert len(actual) == len(expected)
    expected = expected[list(actual.columns)].copy()
    for frame in (actual, expected):
        for c in frame.columns:
            if str(frame[c].dtype).startswith("datetime64") and getattr(frame[c].dt, "tz", None) is not None:
                frame[c] = frame[c].dt.tz_localize(None)
    actual = actual.sort_values(key).reset_index(drop=True)
    expected = expected.sort_values(key).reset_index(drop=True)
    for c in actual.columns:
        a, b = actual[c], expected[c]
        if a.dtype.kind in "fciu" or b.dtype.kind in "fciu":
            a = pd.to_numeric(a, errors="coerce").astype(float)
            b = pd.to_numeric(b, errors="coerce").astype(float)
            same = ((a - b).abs() <= tol * (1 + b.abs())) | (a.isna() & b.isna())
        else:
            same = (a == b) | (a.isna() & b.isna())
        assert bool(same.all()), f"column {c} differs in {int((~same).sum())} rows"

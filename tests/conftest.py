"""Shared fixtures, including the Spark session and dataset used by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from swipelink import build_session
from swipelink.operators import joins, matching, similar_pairs
from swipelink.queries.catalog import all_queries
from swipelink.queries.sql import sql_steps
from tests import odd_rows


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that the queries run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler, which costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, test_data, tmp_path_factory) -> str:
    """Return a directory with the standard tables plus the edge-case rows from ``odd_rows``."""
    tables_dir = tmp_path_factory.mktemp("tables")
    odd_rows.write_tables(test_data / request.config.getoption("--scale"), tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def larger_data_dir(test_data) -> str:
    """Return a directory of tables with enough labels to evaluate the models trained on them."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def query(spark, data_dir) -> Callable[..., pa.Table]:
    """Return a function that runs a catalog query by name and caches the result."""
    return cache(
        lambda name, folder=data_dir: all_queries()[name](spark, folder).toArrow()
    )


@pytest.fixture(scope="session")
def sql(data_dir) -> Callable[[str], pa.Table]:
    """Return a function that runs a SQL file by name in DuckDB. Steps shared between files run only once."""
    conn, created_tables = duckdb.connect(), set()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)

    def run_sql(name: str) -> pa.Table:
        steps = sql_steps(name)
        for table in [table for table in steps if table not in created_tables]:
            conn.execute(f"CREATE TABLE {table} AS {steps[table]}")
            created_tables.add(table)
        return pa.table(conn.table(list(steps)[-1]))

    return run_sql


@pytest.fixture
def stored_rows(spark, monkeypatch) -> list[int]:
    """Record the row count of each DataFrame checkpointed during the test."""
    df_class, row_counts = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_count)
    return row_counts


@pytest.fixture
def crowded(monkeypatch):
    """Lower the skew, tiling and chunking thresholds so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr(joins, "TILE_ROWS", 1)
    monkeypatch.setattr(joins, "TILES_PER_TASK", 1_000_000)
    monkeypatch.setattr(joins, "CROWDED_PAIRS_PER_ROW", 0)
    monkeypatch.setattr(joins, "CROWDED_ALLOWANCE", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(matching, "COMMON_NAME_VISITS", 1)
    monkeypatch.setattr(similar_pairs, "_BATCH_ROWS", 50)
    monkeypatch.setattr(similar_pairs, "_CHUNK_PAIRS", 200)


@pytest.fixture
def busy(monkeypatch):
    """Lower the join thresholds so that 100 people in one band count as moderate, but not extreme, skew."""
    monkeypatch.setattr(joins, "CROWDED_PAIRS_PER_ROW", 5)
    monkeypatch.setattr(joins, "CROWDED_ALLOWANCE", 0)

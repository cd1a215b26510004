"""Helpers for building small logs and comparing results. All names and card numbers in the tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DEFAULT_ENTRY = {
    "entry_date": "2025-03-10",
    "entry_time": "10:00:00",
    "name": "Anna Smith",
    "lounge": "North Lounge",
    "card": "Priority Pass",
    "type": "Main Passenger",
}
DEFAULT_VISIT = {
    "time": "2025-03-10 10:00:00",
    "name": "SMITH/ANNA",
    "airport_code": "LOUNGE NORTH",
    "priority_pass_number": "P1",
}


def make_entry_log(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build an entry log with one row per dict of overrides to ``DEFAULT_ENTRY``. Ids start at 1."""
    return _make_log(spark, "entry_id", DEFAULT_ENTRY, overrides)


def make_visit_log(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a visit log with one row per dict of overrides to ``DEFAULT_VISIT``. Ids start at 1."""
    return _make_log(spark, "visit_id", DEFAULT_VISIT, overrides)


def make_dense_logs(
    spark: SparkSession, num_people: int
) -> tuple[DataFrame, DataFrame]:
    """Build both logs for ``num_people`` people arriving within ten minutes. Every other visit name lacks a letter."""
    rng = random.Random(num_people)
    names = [
        " ".join("".join(rng.choices("ABDEILNORS", k=6)) for _ in "12")
        for _ in range(num_people)
    ]
    times = [
        f"10:{rng.randrange(10):02}:{rng.randrange(60):02}"
        for _ in range(2 * num_people)
    ]
    entries = [{"name": name, "entry_time": times.pop()} for name in names]
    visits = [
        {"name": name[i % 2 :], "time": f"2025-03-10 {times.pop()}"}
        for i, name in enumerate(names)
    ]
    return make_entry_log(spark, *entries), make_visit_log(spark, *visits)


def _make_log(
    spark: SparkSession, id_col: str, defaults: dict, overrides: tuple[dict, ...]
) -> DataFrame:
    schema = pa.schema(
        [(id_col, pa.int64()), *((name, pa.string()) for name in defaults)]
    )
    records = [
        {id_col: row_id, **defaults, **override}
        for row_id, override in enumerate(overrides, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def rows(table: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    if columns:
        table = table.select(list(columns))
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def collect_as_map(table: DataFrame | pa.Table, key_col: str, *value_cols: str) -> dict:
    """Collect a dict mapping each key to its value or tuple of values. Fail on duplicate keys."""
    records = list(rows(table, key_col, *value_cols).elements())
    result = {row[0]: row[1:] if len(value_cols) > 1 else row[1] for row in records}
    assert len(result) == len(records), f"{key_col} is not unique"
    return result


def groups(
    table: DataFrame | pa.Table, member_col: str, label_col: str
) -> set[frozenset]:
    """Group members by label and return the set of groups."""
    labels = collect_as_map(table, member_col, label_col)
    return {
        frozenset(member for member in labels if labels[member] == label)
        for label in set(labels.values())
    }


def files_under(folder: Path) -> dict[str, int]:
    """Map each Parquet file under ``folder`` to its modification time."""
    return {str(path): path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}

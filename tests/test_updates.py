"""Test that resumed runs and incremental updates write only the affected outputs."""

from datetime import date, datetime

import pytest

from swipelink import Outputs, publish
from swipelink.plans.corrections import EntryLog
from swipelink.plans.incremental import relink_corrections, relink_late_rows
from swipelink.plans.resumable import ResumableRun
from tests.helpers import (
    make_entry_log,
    files_under,
    collect_as_map,
    rows,
    make_visit_log,
)

DAYS = [date(2025, 3, day) for day in (1, 2, 3)]
ONE_MATCH_A_DAY = {(str(day),): 1 for day in DAYS}
CORRECTION_SCHEMA = "correction_id long, entry_id long, changed_at timestamp_ntz, voided boolean, entry_date string"


@pytest.fixture(scope="module")
def logs(spark):
    entries = make_entry_log(spark, *({"entry_date": str(day)} for day in DAYS))
    return entries, make_visit_log(
        spark,
        *(
            {"time": f"{day} 10:00", "priority_pass_number": f"P{day.day}"}
            for day in DAYS
        ),
    )


def test_interrupted_run_resumes_without_reprocessing_completed_days(
    spark, logs, tmp_path
):
    interrupted_run = ResumableRun(*logs, str(tmp_path))
    interrupted_run.link_days(DAYS[:1])
    first_day_files = files_under(tmp_path / "daily")
    # Simulate a failed second batch: its matches are written, its progress record is lost, and a truncated file remains.
    interrupted_run._days_path = str(tmp_path / "astray")
    interrupted_run.link_days(DAYS[1:2])
    (tmp_path / f"daily/entry_day={DAYS[1]}/part-torn.parquet").write_bytes(
        b"PAR1 cut off"
    )

    resumed_run = ResumableRun(*logs, str(tmp_path))
    assert resumed_run.pending_days() == DAYS[1:]
    outputs = resumed_run.finish()

    assert collect_as_map(outputs.read_daily(), "entry_id", "card_no") == {
        1: "P1",
        2: "P2",
        3: "P3",
    }
    assert rows(outputs.read_audit(), "entry_day") == ONE_MATCH_A_DAY
    all_files = files_under(tmp_path)
    assert first_day_files and first_day_files.items() <= all_files.items()
    ResumableRun(*logs, str(tmp_path)).finish()
    assert files_under(tmp_path) == all_files


def test_relink_late_rows_is_idempotent_and_rewrites_only_affected_partitions(
    spark, logs, tmp_path
):
    entries, visits = logs
    publish(
        entries.filter("entry_id != 3"), visits.filter("visit_id != 2"), str(tmp_path)
    )
    unaffected_files = {
        path: mtime
        for path, mtime in files_under(tmp_path).items()
        if f"_day={DAYS[0]}" in path
    }
    assert len(unaffected_files) == 2  # one file each for the daily and audit tables
    for _ in range(2):
        outputs = Outputs(spark, str(tmp_path))
        assert (
            relink_late_rows(
                *logs,
                entries.filter("entry_id = 3"),
                visits.filter("visit_id = 2"),
                outputs,
            )
            == DAYS[1:]
        )
        assert collect_as_map(outputs.read_daily(), "entry_id", "card_no") == {
            1: "P1",
            2: "P2",
            3: "P3",
        }
        assert rows(outputs.read_audit(), "entry_day") == ONE_MATCH_A_DAY
    assert (
        unaffected_files and unaffected_files.items() <= files_under(tmp_path).items()
    )


def test_date_correction_removes_entry_from_old_partition(spark, logs, tmp_path):
    outputs = publish(*logs, str(tmp_path))
    entry_log = EntryLog(spark, f"{tmp_path}/log")
    entry_log.store(logs[0])
    unaffected_files = files_under(tmp_path / f"daily/entry_day={DAYS[0]}")
    correction_df = spark.createDataFrame(
        [(1, 2, datetime(2025, 4, 1), False, str(DAYS[2]))], CORRECTION_SCHEMA
    )

    assert relink_corrections(entry_log, correction_df, logs[1], outputs) == DAYS[1:]

    daily_df = Outputs(spark, str(tmp_path)).read_daily()
    assert collect_as_map(daily_df, "entry_id", "entry_day", "card_no") == {
        1: (DAYS[0], "P1"),
        2: (DAYS[2], "P3"),
        3: (DAYS[2], "P3"),
    }
    assert rows(outputs.read_audit(), "card_no") == {("P1",): 1, ("P3",): 2}
    assert (
        unaffected_files and unaffected_files.items() <= files_under(tmp_path).items()
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_correction_merge_is_order_independent_and_idempotent(
    order, spark, logs, tmp_path
):
    early = datetime(2025, 4, 1)
    late = datetime(2025, 4, 2)
    batches = [
        [
            (1, 1, early, True, None),
            (2, 2, early, False, "outdated"),
            (3, 9, late, False, "loses the tie"),
        ],
        [
            (4, 1, late, False, "restored"),
            (5, 2, late, True, None),
            (6, 9, late, False, None),
        ],
    ]
    EntryLog(spark, f"{tmp_path}/log").store(logs[0])
    entry_log = EntryLog(spark, f"{tmp_path}/log")
    for batch_index in order:
        entry_log.merge(spark.createDataFrame(batches[batch_index], CORRECTION_SCHEMA))
    assert collect_as_map(
        entry_log.read(), "entry_id", "entry_date", "name", "origin"
    ) == {
        1: ("restored", "Anna Smith", "corrected"),
        3: (str(DAYS[2]), "Anna Smith", "kept"),
        9: (None, None, "added"),
    }
    files_after_merge = files_under(tmp_path)
    entry_log.merge(spark.createDataFrame(batches[0] + batches[1], CORRECTION_SCHEMA))
    assert files_under(tmp_path) == files_after_merge

"""Test restart and recovery of streaming jobs. Results over full logs are compared with SQL elsewhere."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from swipelink.operators.filters import prefilter_days
from swipelink.streaming import tables
from swipelink.streaming.activity import CardSessions, SiteTraffic
from swipelink.streaming.feeds import read_parquet_stream, run_available_now
from swipelink.streaming.ingest import VisitDeduplicator, VisitIngest
from swipelink.streaming.linking import (
    EntryLinker,
    BestMatchTracker,
    OverdueEntryMonitor,
)
from tests.helpers import (
    make_entry_log,
    files_under,
    collect_as_map,
    rows,
    make_visit_log,
)


class Feed:
    """A test stream source that appends selected log rows to a landing directory."""

    def __init__(self, log_df, landing_dir):
        landing_dir.mkdir()
        self.log, self.folder = log_df, str(landing_dir)
        self.stream = read_parquet_stream(
            log_df.sparkSession, self.folder, log_df.schema, files_per_batch=10
        )

    def deliver(self, *ids: int) -> None:
        self.log.filter(self.log[0].isin(*ids)).coalesce(1).write.parquet(
            self.folder, mode="append"
        )


def crash_and_restart(make_job):
    """Fail the job after a micro-batch is fully written but before Spark commits it, then restart the job."""
    job = make_job()
    process_batch = job.take_batch

    def process_batch_and_crash(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.take_batch = process_batch_and_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_available_now(job.writer())
    restarted_job = make_job()
    run_available_now(restarted_job.writer())
    return restarted_job


def at(time_str: str) -> datetime:
    return datetime.fromisoformat(f"2025-03-10 {time_str}")


def test_ingest_resumes_from_checkpoint(spark, tmp_path):
    feed = Feed(
        make_visit_log(spark, {}, {"time": "junk"}, {"time": "1970-01-01"}, {}),
        tmp_path / "in",
    )
    for ids in ((1, 2), (3, 4)):
        feed.deliver(*ids)
        job = VisitIngest(feed.stream, str(tmp_path))
        run_available_now(*job.writers())
    assert rows(job.read(), "visit_id") == {(1,): 1, (3,): 1, (4,): 1}
    assert rows(job.read_quarantine()) == rows(feed.log.filter("visit_id = 2"))
    assert {path.name for path in tmp_path.glob("visits/visit_day=*")} == {
        "visit_day=2025-03-10",
        "visit_day=1970-01-01",
    }


def test_deduplicates_visits_across_restarts(spark, tmp_path):
    feed = Feed(make_visit_log(spark, {}, {"time": "2052-01-01"}, {}), tmp_path / "in")
    for ids in ((1, 2), (1, 3)):
        feed.deliver(*ids)
        job = VisitDeduplicator(feed.stream, str(tmp_path))
        run_available_now(job.writer())
    assert rows(job.read(), "visit_id") == {(1,): 1, (2,): 1, (3,): 1}


def test_traffic_counts_late_row_exactly_once(spark, tmp_path):
    log_df = make_entry_log(
        spark, {}, {"entry_date": "2052-03-10"}, {"entry_time": "10:14:59", "name": "-"}
    )
    feed = Feed(log_df, tmp_path / "in")
    for ids in ((1, 2), (3,)):
        feed.deliver(*ids)
        job = crash_and_restart(lambda: SiteTraffic(feed.stream, str(tmp_path)))
    counts = collect_as_map(job.read(), "window_start", "entries", "nameless_entries")
    assert counts == {at("10:00"): (2, 1), datetime(2052, 3, 10, 10): (1, 0)}


def test_late_swipe_merges_stored_sessions_across_month_boundary(spark, tmp_path):
    times = [
        "2025-03-31 23:50",
        "2025-04-01 00:20",
        "2025-04-01 00:35:00.000001",
        "2025-04-01 00:05",
    ]
    feed = Feed(
        make_visit_log(spark, *({"time": time} for time in times)), tmp_path / "in"
    )
    for ids in ((1, 2, 3), (4,)):
        feed.deliver(*ids)
        job = crash_and_restart(lambda: CardSessions(feed.stream, str(tmp_path)))
    merged_start, merged_end, next_start, _ = map(datetime.fromisoformat, times)
    assert rows(job.read()) == {
        ("P1", merged_start, merged_end, 3, 1): 1,
        ("P1", next_start, next_start, 1, 3): 1,
    }


def test_day_partition_is_compacted_and_recovers_from_interrupted_swap(
    spark, tmp_path, monkeypatch
):
    def upsert_batch(batch_id: int, *keys: int) -> dict:
        previous_state = collect_as_map(
            table.open_days([day], batch_id), "key", "value"
        )
        table.add(
            spark.createDataFrame(
                [(key, batch_id, day) for key in keys], table.schema
            ).coalesce(1),
            batch_id,
        )
        return previous_state

    monkeypatch.setattr(tables, "WRITES_PER_DAY", 3)
    day = date(2025, 3, 10)
    schema = StructType.fromDDL("key long, value long, day date")
    table = tables.DayPartitionedTable(spark, f"{tmp_path}/table", schema, ["key"])
    for batch_id in range(4):
        upsert_batch(batch_id, batch_id, 9)
    assert len(files_under(tmp_path / "table")) == 2
    spark.createDataFrame([], "key long").write.parquet(
        f"{table.path}/day={day}", mode="overwrite"
    )
    assert upsert_batch(3, 3, 9) == {0: 0, 1: 1, 2: 2, 9: 2}
    assert collect_as_map(table.read(), "key", "value") == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        9: 3,
    }


@pytest.mark.parametrize(
    "make_job",
    [
        BestMatchTracker,
        lambda entries, visits, output_dir: SiteTraffic(entries, output_dir),
        lambda entries, visits, output_dir: CardSessions(visits, output_dir),
    ],
)
def test_single_day_batch_does_not_read_or_write_other_partitions(
    make_job, spark, tmp_path
):
    def run_batch(batch_id: int, day: str) -> dict:
        entries = make_entry_log(spark, {"entry_id": batch_id, "entry_date": day})
        job = make_job(
            entries,
            make_visit_log(spark, {"visit_id": batch_id, "time": f"{day} 10:00"}),
            str(tmp_path),
        )
        job.take_batch(job.stream, batch_id)
        return files_under(tmp_path)

    # Corrupt the first day's files so that any attempt to read them fails.
    for path in run_batch(0, "2025-03-09"):
        Path(path).write_bytes(b"PAR1 cut off")
    before = run_batch(1, "2025-03-10")
    after = run_batch(2, "2025-03-10")
    assert before.items() < after.items() and all(
        "day=2025-03-10" in path for path in after.keys() - before.keys()
    )


def test_prefilter_keeps_only_visits_near_batch_days(spark):
    visits = make_visit_log(
        spark, *({"time": f"2025-{month:02}-10 10:00"} for month in range(1, 13))
    )
    assert rows(
        prefilter_days(visits, "time", [date(2025, 2, 11), date(2025, 11, 9)]),
        "visit_id",
    ) == {(2,): 1, (11,): 1}


def test_same_day_linked_entries_accumulate_across_batches(spark, tmp_path):
    feed = Feed(make_entry_log(spark, {}, {"name": "Boris Okafor"}), tmp_path / "in")
    feed.deliver(1)
    run_available_now(
        EntryLinker(feed.stream, make_visit_log(spark, {}), str(tmp_path)).writer()
    )
    feed.deliver(2)
    job = crash_and_restart(
        lambda: EntryLinker(feed.stream, make_visit_log(spark, {}), str(tmp_path))
    )
    assert collect_as_map(job.read(), "entry_id", "card_no") == {1: "P1", 2: None}


def test_match_is_updated_only_by_higher_ranked_visit(spark, tmp_path):
    entries = Feed(
        make_entry_log(spark, {}, {"name": "Anna Smyth"}), tmp_path / "entries"
    )
    visits = Feed(
        make_visit_log(spark, {}, {}, {"name": "Anna Smyth"}), tmp_path / "visits"
    )

    def make_job():
        return BestMatchTracker(entries.stream, visits.stream, str(tmp_path))

    entries.deliver(1)
    for visit_id in (3, 2):
        visits.deliver(visit_id)
        run_available_now(make_job().writer())
        assert collect_as_map(make_job().read(), "entry_id", "visit_id") == {
            1: visit_id
        }
    entries.deliver(2)
    visits.deliver(1)
    assert collect_as_map(
        crash_and_restart(make_job).read(), "entry_id", "visit_id"
    ) == {1: 1, 2: 3}


def test_alerts_are_raised_after_deadline_and_stored_once(spark, tmp_path, crowded):
    log_df = make_entry_log(
        spark, {}, {"name": "Boris Okafor"}, {"entry_date": "2025-03-20"}
    )
    loaded_at = expr(
        "cast(if(visit_id = 2, '2025-03-11 10:00:00', '2025-03-11 10:00:01') AS timestamp_ntz)"
    )
    entries = Feed(log_df, tmp_path / "entries")
    visits = Feed(
        make_visit_log(spark, {}, {}, {"name": "Boris Okafor"}).withColumn(
            "loaded_at", loaded_at
        ),
        tmp_path / "visits",
    )
    entries.deliver(1, 2, 3)
    run_available_now(
        OverdueEntryMonitor(entries.stream, visits.stream, str(tmp_path)).writer()
    )
    visits.deliver(1, 2, 3)
    job = crash_and_restart(
        lambda: OverdueEntryMonitor(entries.stream, visits.stream, str(tmp_path))
    )

    job.raise_alerts(loaded_through=datetime(2025, 3, 12))
    assert rows(job.read(), "entry_id") == {(2,): 1}
    job.raise_alerts()
    assert rows(job.read(), "entry_id") == {(2,): 1, (3,): 1}

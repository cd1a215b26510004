"""Test that replay avoids shuffles and each micro-batch reloads only the earlier rows it could match."""

import pytest

from swipelink import best_match_join
from swipelink.operators.prepare import prepare_entries, prepare_visits
from swipelink.streaming import linking
from swipelink.streaming.feeds import run_available_now, replay
from tests.helpers import make_entry_log, collect_as_map, rows, make_visit_log


def replayed_ids(log_df, base_dir) -> list[list[int]]:
    batches = []

    def collect_ids(batch_df, batch_id):
        batches.append(sorted(row.id for row in batch_df.collect()))

    writer = replay(log_df, f"{base_dir}/landing").writeStream.foreachBatch(collect_ids)
    run_available_now(writer.option("checkpointLocation", f"{base_dir}/checkpoint"))
    return batches


def test_replay_emits_all_rows_in_load_order_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    loaded_at_expr = "TIMESTAMP_NTZ '2025-03-09 03:00:00' - nullif(id, 89) * INTERVAL 1 MINUTE AS loaded_at"
    log_df = spark.range(90, numPartitions=1).selectExpr("id", loaded_at_expr)
    write = type(log_df).write.fget
    monkeypatch.setattr(
        type(log_df), "write", property(lambda df: df.explain() or write(df))
    )
    assert replayed_ids(log_df, tmp_path) == [
        list(range(start, start + 30)) for start in (60, 30, 0)
    ]
    plans = capsys.readouterr().out
    assert "Range" in plans and "Exchange" not in plans


@pytest.mark.parametrize(
    ("count", "order"),
    [
        (0, "id AS loaded_at"),
        (9, "timestamp(NULL) AS loaded_at"),
        (9, "1 AS loaded_at"),
        (9, "string(id) AS code"),
    ],
)
def test_replay_preserves_all_rows_for_any_sort_key(spark, tmp_path, count, order):
    assert sorted(
        sum(replayed_ids(spark.range(count).selectExpr(order, "id"), tmp_path), [])
    ) == list(range(count))


def test_late_rows_are_compared_only_with_earlier_rows_in_time_band(
    spark, tmp_path, monkeypatch
):
    hours = [f"{hour:02}:00" for hour in range(24)]
    # Of each log's last two rows, one is exactly on a candidate's time band boundary and the other is outside all bands.
    entries = make_entry_log(
        spark, *({"entry_time": time_str} for time_str in [*hours, "05:15", "08:40"])
    )
    swipes = [
        {"time": f"2025-03-10 {time_str}", "name": "Anna Smyth"} for time_str in hours
    ]
    visits = make_visit_log(
        spark, *swipes, {"time": "2025-03-10 11:45"}, {"time": "2025-03-10 20:40"}
    )
    join_input_counts = []

    def join_spy(entries, visits, *options):
        join_input_counts.append((entries.count(), visits.count()))
        return best_match_join(entries, visits, *options)

    monkeypatch.setattr(linking, "best_match_join", join_spy)
    for batch_id, id_filter in enumerate(("<= 24", "> 24")):
        job = linking.BestMatchTracker(
            entries.filter(f"entry_id {id_filter}"),
            visits.filter(f"visit_id {id_filter}"),
            str(tmp_path),
        )
        job.take_batch(job.stream, batch_id)
    matches = collect_as_map(job.read(), "entry_id", "visit_id")
    assert matches == collect_as_map(
        best_match_join(prepare_entries(entries), prepare_visits(visits)),
        "entry_id",
        "visit_id",
    )
    assert (matches[25], matches[13]) == (6, 25)
    assert join_input_counts == [(24, 24), (3, 4)]

"""Check searches that return multiple candidates per entry against brute force. All names are synthetic."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache

import pytest

from swipelink.config import Band, MatchRule
from swipelink.operators import joins
from swipelink.operators.matching import find_top_matches
from swipelink.reports.quality import threshold_band_sweep
from tests import brute_force
from tests.helpers import rows

ENTRY_SCHEMA = (
    "entry_id long, entry_datetime timestamp_ntz, entry_key string, entry_name string"
)
VISIT_SCHEMA = (
    "visit_id long, visit_datetime timestamp_ntz, visit_key string, card_no string"
)
NAMES = [
    "ANNA SMITH",
    "ANA SMITH",
    "SMITH ANNA",
    "ANNA ANNA",
    "BORIS SMITH",
    "BORIS KING",
    "KING",
    "XU",
    "",
    None,
]
BANDS, THRESHOLDS = (15, 2, 30), (40, 62, 100)
CANDIDATE_COLUMNS = ("entry_id", "place", "visit_id", "score", "card_no", "accepted")

name_score = cache(brute_force.name_score)


def make_edge_case_logs() -> tuple[list, list]:
    """Generate rows around midnight and on band boundaries, including nulls, duplicates and ID collisions."""
    rng = random.Random(11)

    def generate_rows(last_column_values: list) -> list:
        offsets = (
            timedelta(minutes=rng.randint(-90, 90), microseconds=rng.choice([0, 0, 1]))
            for _ in range(70)
        )
        records = [
            (
                row_id,
                datetime(2025, 3, 10) + offset,
                rng.choice(NAMES),
                rng.choice(last_column_values),
            )
            for row_id, offset in enumerate(offsets)
        ]
        return [*records, *records[:5], (100, None, NAMES[0], last_column_values[0])]

    entries = generate_rows(["typed"] * 8 + ["", None])
    return entries + [(row[0] + 1, *row[1:]) for row in entries[10:15]], generate_rows(
        ["P1", "P2", None]
    )


def to_dataframes(spark, entries: list, visits: list) -> tuple:
    return spark.createDataFrame(entries, ENTRY_SCHEMA), spark.createDataFrame(
        visits, VISIT_SCHEMA
    )


def ranked_candidates(entries: list, visits: list, band: Band) -> dict:
    """Map each entry ID to its (score, visit_id, visit_key, card_no) candidates, highest score first."""
    candidates = defaultdict(list)
    for entry_id, entry_ts, entry_key, entry_name in entries:
        for visit_id, visit_ts, visit_key, card in visits:
            in_band = (
                entry_ts
                and visit_ts
                and abs(visit_ts - entry_ts) <= timedelta(minutes=band.minutes)
            )
            if (
                entry_name
                and in_band
                and (visit_ts.date() == entry_ts.date() or not band.same_day)
            ):
                candidates[entry_id].append(
                    (
                        name_score(entry_key or "", visit_key or ""),
                        visit_id,
                        visit_key,
                        card,
                    )
                )
    return {
        entry_id: sorted(pairs, key=lambda pair: (-pair[0], pair[1]))
        for entry_id, pairs in candidates.items()
    }


def expected_sweep(entries: list, visits: list, same_day: bool = True) -> Counter:
    expected = Counter()
    for minutes in BANDS:
        best_matches = [
            pairs[0]
            for pairs in ranked_candidates(
                entries, visits, Band(minutes, same_day)
            ).values()
        ]
        for threshold in THRESHOLDS:
            accepted = [
                (visit_id, card)
                for score, visit_id, key, card in best_matches
                if score >= threshold and key
            ]
            expected[
                minutes,
                threshold,
                len(accepted),
                len(dict(accepted)),
                sum(card is not None for _, card in accepted),
            ] = 1
    return expected


def test_sweep_shuffles_and_searches_logs_once(spark, capsys):
    threshold_band_sweep(*to_dataframes(spark, *make_edge_case_logs())).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1
    assert re.findall(r"hashpartitioning\((\w+)", plan) == [
        "band_minutes",
        "band_minutes",
        "entry_id",
        "_slot",
    ]


def test_ranking_partition_count_scales_with_rows_and_bands(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    entries, visits = make_edge_case_logs()
    threshold_band_sweep(*to_dataframes(spark, entries, visits), BANDS).explain()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(entry_id\S+ (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert int(num_partitions) >= len(BANDS) * len(visits)


@pytest.mark.parametrize("same_day", [True, False])
def test_sweep_matches_brute_force_on_edge_cases(spark, same_day):
    actual = threshold_band_sweep(
        *to_dataframes(spark, *make_edge_case_logs()),
        BANDS,
        THRESHOLDS,
        MatchRule(Band(same_day=same_day))
    )
    assert rows(actual) == expected_sweep(*make_edge_case_logs(), same_day)


def test_sweep_matches_brute_force_with_tiled_slots(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 2)
    assert rows(
        threshold_band_sweep(
            *to_dataframes(spark, *make_edge_case_logs()), BANDS, THRESHOLDS
        )
    ) == expected_sweep(*make_edge_case_logs())


def test_sweep_without_visits_reports_every_band_and_threshold(spark):
    assert rows(
        threshold_band_sweep(
            *to_dataframes(spark, make_edge_case_logs()[0], []), BANDS, THRESHOLDS
        )
    ) == expected_sweep([], [])


def test_rejects_additional_band_wider_than_search_band(spark):
    with pytest.raises(ValueError, match="narrower"):
        find_top_matches(
            *to_dataframes(spark, [], []), MatchRule(Band(15)), narrower_minutes=[30]
        )

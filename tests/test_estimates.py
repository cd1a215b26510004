"""Check that approximate and sampled queries stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest

from swipelink import prepare_entries, prepare_visits
from swipelink.operators.word_matching import approx_best_match
from swipelink.queries.tables import prepared_logs
from swipelink.reports.names import frequent_names
from swipelink.reports.quality import estimate_match_rate
from tests import brute_force
from tests.helpers import make_entry_log, collect_as_map, rows, make_visit_log


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_matches_are_valid_with_high_recall(scale, test_data, query):
    data_dir = str(test_data / scale)
    actual = query("approx_best_match", data_dir)
    assert rows(actual, "entry_id") == rows(
        query("filter_matchable", data_dir), "entry_id"
    )
    assert {row for row in rows(actual) if row[1]} <= set(
        rows(query("filter_score", data_dir))
    )
    approx_scores, exact_scores = (
        collect_as_map(result, "entry_id", "score")
        for result in (actual, query("best_match_join", data_dir))
    )
    for min_score, max_miss_rate in ((62, 0.10), (80, 0.02)):
        missed = [
            approx_scores[entry_id] != score
            for entry_id, score in exact_scores.items()
            if score >= min_score
        ]
        assert sum(missed) <= max_miss_rate * len(missed)


def test_unrelated_visits_do_not_affect_approx_matches(spark):
    names = ["Anna Smith", "Annasmith", "Hanna Smyth", "Ana Zmith", "Boris Okafor"]
    entries = prepare_entries(
        make_entry_log(spark, *({"name": name} for name in names))
    )
    base_visits, noisy_visits = (
        prepare_visits(make_visit_log(spark, {}, *[{"name": "Ugo Wu"}] * count))
        for count in (0, 1000)
    )
    baseline = rows(approx_best_match(entries, base_visits))
    assert len(baseline) > 1 and baseline == rows(
        approx_best_match(entries, noisy_visits)
    )


def test_similar_names_have_no_false_positives_and_high_recall(query, sql):
    keys = (
        set(sql(table)["person_key"].to_pylist())
        for table in ("all_entries", "all_visits")
    )
    true_pairs = {
        pair for pair in brute_force.similar_pairs(*keys, 90) if pair[0] != pair[1]
    }
    actual = rows(query("approx_similar_names"))
    assert actual <= Counter(true_pairs)
    assert len(actual) >= 0.9 * len(true_pairs)


def test_distinct_travellers(query, sql):
    keys_by_group = defaultdict(list)
    for site, day, key in rows(
        sql("entries"), "site_key", "entry_day", "person_key"
    ).elements():
        for group in (
            [(site, f"{day:%Y-%m}"), (site, "ALL"), ("ALL", "ALL")] if key else []
        ):
            keys_by_group[group].append(key)
    actual = {row[:2]: row[2:] for row in rows(query("approx_distinct_travellers"))}
    assert actual == {
        group: (len(keys), pytest.approx(len(set(keys)), rel=0.05, abs=2))
        for group, keys in keys_by_group.items()
    }


def test_frequent_names(query, sql):
    expected = Counter()
    for side in ("entries", "visits"):
        counts = Counter(sql(f"all_{side}")["person_key"].to_pylist())
        expected.update(
            (side, key, n, counts.total())
            for key, n in counts.items()
            if key and n * 1000 >= counts.total()
        )
    assert rows(query("approx_frequent_names")) == expected


def test_name_at_frequency_threshold_is_found_despite_long_tail(spark):
    keys = spark.range(100_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id < 150 THEN 'EDGE' ELSE string(id) END AS key"
    )
    assert collect_as_map(
        frequent_names(keys, "key"), "person_key", "estimated_rows"
    ) == {"HOT": 33_334, "EDGE": 100}


def test_score_quantiles(query, sql):
    best_scores = defaultdict(dict)
    for entry_id, day, score in rows(
        sql("candidates"), "entry_id", "entry_day", "score"
    ):
        best_scores[f"{day:%Y-%m}"][entry_id] = max(
            score, best_scores[f"{day:%Y-%m}"].get(entry_id, 0)
        )
    actual = rows(query("approx_score_quantiles"))
    assert {row[:3] for row in actual} == {
        (month, percentile, len(best_scores[month]))
        for month in best_scores
        for percentile in (5, 25, 50, 75, 95)
    }
    for month, percentile, count, score in actual:
        ranks = [
            rank
            for rank, value in enumerate(sorted(best_scores[month].values()), 1)
            if value == score
        ]
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.01 * count + 1
        )


def monthly_outcomes(entries, matches) -> dict[str, list[bool]]:
    outcomes = defaultdict(list)
    matched_ids = set(matches["entry_id"].to_pylist())
    for entry_id, day in rows(entries, "entry_id", "entry_day"):
        outcomes[f"{day:%Y-%m}"].append(entry_id in matched_ids)
    return outcomes


def test_match_rate_is_exact_when_sample_covers_whole_month(query, sql):
    outcomes = monthly_outcomes(sql("entries"), sql("matches"))
    expected = {
        (month, len(flags), len(flags), sum(flags) / len(flags)): 1
        for month, flags in outcomes.items()
    }
    assert rows(query("estimate_match_rate")) == expected


def test_sampled_match_rate_is_within_tolerance(spark, larger_data_dir, query):
    outcomes = monthly_outcomes(
        query("prepare_entries", larger_data_dir),
        query("best_match_join", larger_data_dir),
    )
    actual = estimate_match_rate(*prepared_logs(spark, larger_data_dir), per_month=120)
    assert collect_as_map(
        actual, "entry_month", "entries", "sampled", "match_rate"
    ) == {
        month: (len(flags), 120, pytest.approx(sum(flags) / len(flags), abs=0.1))
        for month, flags in outcomes.items()
    }


def test_review_sample_is_stratified_and_weighted_by_score_band(query, sql):
    banded_matches = {
        (max(band for band in (62, 70, 80, 90, 100) if band <= match[2]), *match)
        for match in rows(sql("matches"), "entry_id", "visit_id", "score")
    }
    sample = query("review_sample")
    assert rows(sample, "score_band", "entry_id", "visit_id", "score") <= Counter(
        banded_matches
    )
    assert rows(sample, "score_band", "draw_number", "band_matches", "weight") == {
        (band, i + 1, size, size / min(size, 100)): 1
        for band, size in Counter(match[0] for match in banded_matches).items()
        for i in range(min(size, 100))
    }

"""Check the matching rules against hand-computed results, with each case on a separate date."""

from collections import Counter
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from swipelink import (
    Band,
    MatchRule,
    Weights,
    best_match_join,
    link_records,
    prepare_entries,
    prepare_visits,
)
from swipelink.operators.matching import select_best_candidate
from tests import brute_force
from tests.helpers import make_entry_log, collect_as_map, rows, make_visit_log


class Case(NamedTuple):
    """Overrides for the default entry and visit, with expected cards and audit scores. Visit n defaults to card Pn."""

    entries: list[dict]
    visits: list[dict]
    cards: list
    scores: list[float]
    lounge: str = "lounge north"


CASES = {
    "a slash reverses the name": Case([{}], [{}], ["P1"], [100.0]),
    "the band's start counts": Case([{}], [{"time": "{day} 09:45"}], ["P1"], [100.0]),
    "the band's end counts": Case([{}], [{"time": "{day} 10:15"}], ["P1"], [100.0]),
    "just off the band": Case(
        [{}],
        [{"time": "{day} 09:44:59.999999"}, {"time": "{day} 10:15:00.000001"}],
        [None],
        [],
    ),
    "sites do not restrict": Case(
        [{}], [{"airport_code": "GDN"}], ["P1"], [100.0], lounge=""
    ),
    "the band stops at midnight": Case(
        [{"entry_time": "23:55"}], [{"time": "{next_day} 00:02"}], [None], [], lounge=""
    ),
    "the score beats the time": Case(
        [{}], [{"name": "Anna Smyth"}, {"time": "{day} 10:14"}], ["P2"], [100.0]
    ),
    "a tie goes to the lowest id": Case(
        [{}], [{"time": "{day} 10:14"}, {"name": "Anna Smith"}], ["P1"], [100.0]
    ),
    "a visit is never used up": Case(
        [{}, {"name": "Boris Smith"}], [{}], ["P1", "P1"], [65.5, 100.0]
    ),
    "exactly on the threshold": Case(
        [{"name": "Ines Rossi"}], [{"name": "Ines Arcia"}], ["P1"], [62.0]
    ),
    "61.97 is not 62": Case(
        [{"name": "Elena Al-Amin"}], [{"name": "Elena Ossi"}], [None], []
    ),
    "repeated entries do not multiply": Case(
        [{}, {}], [{}], ["P1", "P1"], [100.0, 100.0]
    ),
    "a winner needs no card": Case(
        [{}], [{"priority_pass_number": None}, {"name": "Anna Smyth"}], [None], [100.0]
    ),
    "unmatchable entries stay": Case(
        [{"name": None}, {"name": ""}, {"entry_time": "junk"}], [{}], [None] * 3, []
    ),
    "ineligible entries go": Case(
        [{"entry_date": "n/a"}, {"entry_date": "2024-03-10"}, {"type": "Guest"}],
        [{}],
        [],
        [],
    ),
    "a day without visits stays": Case([{}], [], [None], [], lounge=""),
    "names without Latin letters never match": Case(
        [{"name": "王伟"}], [{"name": "王伟"}], [None], []
    ),
    "a site on its threshold": Case(
        [{"lounge": "abcdefghijklmnopqrst"}],
        [{"airport_code": "ABCDEFGHIJKLMNOPQXYZ"}],
        ["P1"],
        [100.0],
        "abcdefghijklmnopqxyz",
    ),
    "the site seen first wins a tie": Case(
        [{}], [{}, {"airport_code": "North Lounge"}], ["P1"], [100.0]
    ),
}
DAYS = {
    name: date(2025, 3, 1) + timedelta(2 * index) for index, name in enumerate(CASES)
}


@pytest.fixture(scope="module")
def linked(spark):
    entries, visits = [], []
    for name, case in CASES.items():
        day = DAYS[name]
        entries += [{"entry_date": str(day), **entry} for entry in case.entries]
        for index, visit in enumerate(case.visits, 1):
            visit_ts = visit.get("time", "{day} 10:00").format(
                day=day, next_day=day + timedelta(1)
            )
            visits.append(
                {"priority_pass_number": f"P{index}", **visit, "time": visit_ts}
            )
    result = link_records(
        make_entry_log(spark, *entries), make_visit_log(spark, *visits)
    )
    return result.daily.orderBy("entry_id").collect(), result.audit.collect()


@pytest.mark.parametrize("name", CASES)
def test_matching_rule(name, linked):
    daily, audit = (
        [row for row in table if str(row.entry_day) == str(DAYS[name])]
        for table in linked
    )
    case = CASES[name]
    assert [(row.card_no, row.matched_lounge) for row in daily] == [
        (card, case.lounge) for card in case.cards
    ]
    assert sorted(row.match_score for row in audit) == case.scores


def test_custom_weights_allow_fuzzy_match_to_tie_with_exact_match(spark, crowded):
    visits = make_visit_log(spark, {"name": "Smith", "time": "2025-03-10 10:40"}, {})
    rule = MatchRule(Band(40), threshold=100, weights=Weights(1, 0, 0))
    matches = best_match_join(
        prepare_entries(make_entry_log(spark, {})), prepare_visits(visits), rule
    )
    assert collect_as_map(matches, "entry_id", "visit_id", "score") == {1: (1, 100.0)}


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="minute"):
        Band(0)
    with pytest.raises(ValueError, match="negative"):
        MatchRule(weights=Weights(1, 1, -1))


def test_unicode_matching_agrees_with_brute_force(query, sql):
    candidates_by_entry, score_cache = {}, {}
    for entry_id, visit_id, *names, card in rows(
        sql("candidates"), "entry_id", "visit_id", "entry_name", "visit_name", "card_no"
    ):
        keys = tuple(brute_force.person_key(name, any_script=True) for name in names)
        if keys not in score_cache:
            score_cache[keys] = brute_force.name_score(*keys)
        candidates_by_entry.setdefault(entry_id, []).append(
            (-score_cache[keys], visit_id, keys[0], card)
        )
    best_matches = (
        (entry_id, *min(candidates))
        for entry_id, candidates in candidates_by_entry.items()
    )
    expected = Counter(
        (entry_id, key, visit_id, -neg_score, card)
        for entry_id, neg_score, visit_id, key, card in best_matches
        if -neg_score >= 62
    )
    assert rows(query("match_unicode_names")) == expected
    assert any(key == "王伟" for _, key, *_ in expected)


def test_zero_score_candidate_is_never_selected(spark):
    pairs = spark.createDataFrame(
        [(1, 7, 0.0), (2, 9, 1.0), (2, 8, 1.0)],
        "entry_id long, visit_id long, score double",
    )
    assert collect_as_map(select_best_candidate(pairs), "entry_id", "visit_id") == {
        2: 8
    }

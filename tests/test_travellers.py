from collections import Counter
from statistics import mean

import pytest
from swipelink.operators.prepare import parse_entries, parse_visits
from tests.helpers import groups, rows
from tests.odd_rows import FIRST_ID

# Synthetic (month, name, card) records. Anna replaces her card and lends it once; two people are named Ines Rossi.
SWIPES = {
    1: (2, "SMITH/ANNA", "A2"),
    2: (3, "Dr Anna Smith", "A2"),
    3: (3, "WALK IN", "A2"),
    4: (6, "SMITH/ANNA", "A1"),
    5: (6, "Boris Okafor", "A1"),
    6: (1, "Ines Rossi", "R1"),
    7: (5, "Ines Rossi", "R1"),
    8: (4, "Ines Rossi", "R2"),
}
ENTRIES = {
    11: (2, "Anna Smyth"),
    12: (9, "Smith, Ánna"),
    13: (9, "Annna Smith"),
    14: (4, "Ines Rossi"),
}
ENTRIES |= {
    15: (9, "Ines Rossi"),
    16: (9, "Okafor Boris"),
    17: (9, None),
    18: (9, "Walk in"),
}


def test_traveller_ids_change_between_extracts_only_on_merge_or_split(query):
    id_transitions = {
        (old, new)
        for old, new in rows(query("resolve_travellers"), "previous_id", "traveller_id")
        if old
    }
    successor_counts, predecessor_counts = (
        Counter(ids) for ids in zip(*id_transitions)
    )
    assert all(
        old == new or successor_counts[old] > 1 or predecessor_counts[new] > 1
        for old, new in id_transitions
    )
    assert mean(old == new for old, new in id_transitions) > 0.9


def test_resolved_travellers_agree_with_clerical_review_labels(query, sql):
    traveller_ids = {row[:2]: row[2] for row in rows(query("resolve_travellers"))}
    total_rows = (
        len(sql("desk_rows"))
        + len(rows(sql("kiosk_rows"), "entry_id"))
        + len(sql("feed_rows"))
    )
    assert len(traveller_ids) == len(query("resolve_travellers")) == total_rows and all(
        traveller_ids.values()
    )
    labelled_predictions = [
        (
            same_person,
            traveller_ids["lounge_entries", entry_id]
            == traveller_ids["pass_visits", visit_id],
        )
        for entry_id, visit_id, same_person in rows(
            sql("labelled"), "entry_id", "visit_id", "same_person"
        )
        if entry_id < FIRST_ID  # the injected edge-case rows have random labels
    ]
    assert (
        mean(
            is_linked for same_person, is_linked in labelled_predictions if same_person
        )
        > 0.8
    )
    assert (
        mean(
            is_linked
            for same_person, is_linked in labelled_predictions
            if not same_person
        )
        < 0.1
    )

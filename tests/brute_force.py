"""Brute-force reference implementations of name keys, similarity scores and matching, written for clarity over speed."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable
from functools import cache


def person_key(name: str | None, any_script: bool = False) -> str:
    text = unicodedata.normalize("NFKD", name or "") if any_script else name or ""
    is_letter = str.isalpha if any_script else lambda char: "A" <= char <= "Z"
    cleaned = "".join(
        char
        for char in text.strip().upper()
        if is_letter(char) or char.isspace() or char == "/"
    )
    return " ".join(reversed(re.sub(r"\s+", " ", cleaned).split("/"))).strip()


def ratio(a: str, b: str) -> float:
    lcs_row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, lcs_row = lcs_row, [0]
        for j, char_b in enumerate(b):
            lcs_row.append(
                prev_row[j] + 1
                if char_a == char_b
                else max(prev_row[j + 1], lcs_row[j])
            )
    return 200.0 * lcs_row[-1] / (len(a) + len(b)) if a or b else 100.0


def token_sort(a: str, b: str) -> float:
    return ratio(" ".join(sorted(a.split())), " ".join(sorted(b.split())))


def token_set(a: str, b: str) -> float:
    tokens_a = set(a.split())
    tokens_b = set(b.split())
    common_tokens = sorted(tokens_a & tokens_b)
    common, text_a, text_b = (
        " ".join(common_tokens + sorted(diff))
        for diff in ((), tokens_a - tokens_b, tokens_b - tokens_a)
    )
    return (
        max(ratio(text_a, text_b), ratio(common, text_a), ratio(common, text_b))
        if tokens_a and tokens_b
        else 0.0
    )


def partial(a: str, b: str) -> float:
    window_scores = (
        ratio(shorter, longer[max(start, 0) : start + len(shorter)])
        for shorter, longer in ((a, b), (b, a))
        if 0 < len(shorter) <= len(longer)
        for start in range(1 - len(shorter), len(longer))
    )
    return max(window_scores, default=ratio(a, b))


def name_score(a: str, b: str, weights: tuple = (0.5, 0.3, 0.2)) -> float:
    return (token_set(a, b) * weights[0] + token_sort(a, b) * weights[1]) + partial(
        a, b
    ) * weights[2]


def similar_pairs(
    left: Iterable[str], right: Iterable[str], threshold: float
) -> set[tuple[str, str, float]]:
    """Return all pairs whose token-sort score meets ``threshold``, pruning by character overlap before scoring."""
    left, right = (
        {text: Counter(" ".join(text.split())) for text in side}
        for side in (left, right)
    )
    candidates = (
        (a, b)
        for a, counts_a in left.items()
        for b, counts_b in right.items()
        if 200 * (counts_a & counts_b).total()
        >= threshold * (counts_a.total() + counts_b.total())
    )
    return {
        (a, b, score) for a, b in candidates if (score := token_sort(a, b)) >= threshold
    }


def greedy_matching(pairs: Iterable[tuple]) -> set[tuple]:
    """Return the greedy one-to-one matching over (entry id, visit id, score, ...) tuples."""
    matching = set()
    matched_entries = set()
    matched_visits = set()
    for pair in sorted(pairs, key=lambda pair: (-pair[2], pair[0], pair[1])):
        if pair[0] not in matched_entries and pair[1] not in matched_visits:
            matching.add(pair)
            matched_entries.add(pair[0])
            matched_visits.add(pair[1])
    return matching


def max_total_score(pairs: Iterable[tuple]) -> float:
    """Return the total score of a maximum-weight matching over (entry id, visit id, score) tuples."""
    pairs = sorted(pairs)

    @cache
    def solve(remaining_pairs: tuple) -> float:
        if not remaining_pairs:
            return 0.0
        (entry, visit, score), rest = remaining_pairs[0], remaining_pairs[1:]
        return max(
            solve(rest),
            score
            + solve(
                tuple(pair for pair in rest if pair[0] != entry and pair[1] != visit)
            ),
        )

    return solve(tuple(pairs))


def can_improve(pairs: list[tuple], matching: set[tuple]) -> bool:
    """Return whether a higher-scoring matching exists, for graphs too large for ``max_total_score``.

    Uses Bellman-Ford: an improvement is a positive cycle in the residual graph, which keeps the gains from converging.
    """
    matched_nodes = {
        node
        for pair in pairs
        if pair in matching
        for node in (("entry", pair[0]), ("visit", pair[1]))
    }
    edges = set()
    for pair in pairs:
        entry = ("entry", pair[0])
        visit = ("visit", pair[1])
        edges.add(
            (visit, entry, -pair[2]) if pair in matching else (entry, visit, pair[2])
        )
        edges.add((entry, "free", 0) if entry in matched_nodes else ("free", entry, 0))
        edges.add(("free", visit, 0) if visit in matched_nodes else (visit, "free", 0))
    gains = Counter()
    for _ in range(len(edges) + 1):
        updates = [
            (dst, gains[src] + gain)
            for src, dst, gain in edges
            if gains[src] + gain > gains[dst] + 1e-9
        ]
        if not updates:
            return False
        for dst, gain in updates:
            gains[dst] = max(gains[dst], gain)
    return True

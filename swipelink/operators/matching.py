"""Match prepared entries to prepared visits by name similarity within a time band. No result is approximated."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from swipelink.config import DEFAULT_RULE, Band, MatchRule
from swipelink.functions.name_batch import weighted_score
from swipelink.functions.times import seconds, time_bucket_index
from swipelink.operators.filters import filter_matchable, filter_score
from swipelink.operators.joins import BlockJoin, broadcast_if_small, lookup_join
from swipelink.operators.ranking import top_n_per_group
from swipelink.operators.similar_pairs import (
    TILE_SCALE,
    SimilarityCondition,
    similar_pairs,
)
from swipelink.operators.time_band import (
    BAND_COLUMNS,
    BAND_RANGE_COLUMNS,
    band_blocks,
    join_first_in_band,
    in_narrower_band,
    join_top_candidates_in_band,
    join_nearest_in_band,
    pairs_in_band,
    abs_time_gap,
    time_band_join,
)
from swipelink.workspace import materialize, materialize_all

# Entries with equal values in these columns have the same candidates and scores, as do visits.
ENTRY_MATCH_COLUMNS = ("entry_datetime", "entry_key")
VISIT_MATCH_COLUMNS = ("visit_datetime", "visit_key")
# In a dense band, names with more visits than this in one span use a lookup instead of pairwise comparison.
COMMON_NAME_VISITS = 100


def find_scored_pairs(
    entries: DataFrame,
    visits: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the pairs within the rule's band whose ``score`` meets its threshold.

    Args:
        by: Additional equi-join keys, present on both sides.
    """
    return _join_similar_names(
        band_blocks(entries, visits, rule.band, by, TILE_SCALE), rule
    )


def select_best_candidate(
    pairs: DataFrame,
    key: Sequence[str] = ("entry_id",),
    score: str = "score",
    tie_break: Sequence[str] = ("visit_id",),
) -> DataFrame:
    """Return the highest-scoring pair per ``key``, excluding scores of 0. Ties go to the lowest ``tie_break``."""
    return top_n_per_group(pairs.filter(col(score) > 0), key, [desc(score), *tie_break])


def limit_duplicate_visits(
    visits: DataFrame,
    count: int = 1,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = ("visit_id",),
) -> DataFrame:
    """Keep the first ``count`` visits per timestamp and name by ``tie_break``; the rest cannot rank that high."""
    return top_n_per_group(visits, [*VISIT_MATCH_COLUMNS, *by], tie_break, count)


def find_candidate_names(
    entries: DataFrame, visits: DataFrame, rule: MatchRule, by: Sequence[str] = ()
) -> DataFrame:
    """Pair each entry with every distinct ``visit_key`` in or near its band whose ``score`` meets the threshold.

    Each pair of names yields one row per entry, however frequent the names are. The ``time_band`` lookups can then
    use ``visit_key`` to find that name's first or nearest visit, or count its visits. Both inputs are scanned
    more than once.
    """
    endpoints = get_span_endpoints(entries, "entry", rule.band, by), get_span_endpoints(
        visits, "visit", rule.band, by
    )
    return with_candidate_names(
        entries,
        find_scored_pairs(*materialize_all(*endpoints), rule, by),
        rule.band,
        by,
    )


def get_span_endpoints(
    df: DataFrame, side: str, band: Band, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first and last timestamp per name and span.

    A span is a time bucket within one day, no longer than ``band.seconds``. If an entry in one span has a visit
    from another span in its band, the same is true of at least one pair of those spans' endpoints.
    """
    time, key = f"{side}_datetime", f"{side}_key"
    spans = df.groupBy(*by, key, _span(time, band)).agg(
        array(F.min(time), F.max(time)).alias("ends")
    )
    return spans.select(*by, key, explode(array_distinct("ends")).alias(time))


def with_candidate_names(
    entries: DataFrame,
    endpoint_pairs: DataFrame,
    band: Band,
    by: Sequence[str] = (),
    score: str = "score",
) -> DataFrame:
    """Join each entry to every ``visit_key`` and score paired with its span's endpoints (:func:`get_span_endpoints`)."""
    join_keys = [*by, "entry_key", "_span"]
    span = _span("entry_datetime", band)
    candidate_names = (
        endpoint_pairs.withColumn("_span", span)
        .select(*join_keys, "visit_key", score)
        .distinct()
    )
    return lookup_join(
        entries.withColumn("_span", span), candidate_names, join_keys
    ).drop("_span")


def find_top_matches(
    entries: DataFrame,
    visits: DataFrame,
    rule: MatchRule,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = ("visit_id",),
    places: int = 1,
    narrower_minutes: Sequence[int] | None = None,
) -> DataFrame:
    """Return each entry's top in-band visits that meet the rule's threshold, ranked by name similarity in ``place``.

    With a threshold of 0, every entry that has a candidate gets a row. If duplicates make the band dense, rows are
    deduplicated and common names are resolved by lookup. This costs several extra shuffles, so it is skipped for
    sparse bands and for dense bands with mostly distinct names.

    Args:
        narrower_minutes: Optional widths of additional bands, within the rule's, to evaluate in the same search.
            Matches are then ranked separately for each band, including the rule's, and labelled with ``band_minutes``.
    """

    def rank_pairs(pairs: DataFrame, key: Sequence[str]) -> DataFrame:
        return top_n_per_group(
            pairs, key, [desc("score"), *tie_break], places, place="place"
        )

    narrower = [
        replace(rule.band, minutes=minutes) for minutes in narrower_minutes or ()
    ]
    if any(band.minutes >= rule.band.minutes for band in narrower):
        raise ValueError(f"not all of {narrower_minutes} are narrower than {rule.band}")
    # Each time bucket emits an entry's top pairs, so keep the entry in one bucket when it needs several matches.
    blocks = band_blocks(
        entries,
        visits,
        rule.band,
        by,
        TILE_SCALE,
        narrower,
        copy_visits=places > 1 or bool(narrower),
    )
    if not blocks.worth_folding(ENTRY_MATCH_COLUMNS, ["visit_key"]):
        pairs, group_keys = _join_similar_names(
            blocks, rule, places, tie_break, narrower
        ), ["entry_id", *by]
        if narrower_minutes is None:
            return rank_pairs(pairs, group_keys)
        return rank_pairs(
            _explode_by_band(
                pairs, group_keys, rule.band, narrower, blocks.row_tasks()
            ),
            [*group_keys, "band_minutes"],
        )

    dedup_keys = [*ENTRY_MATCH_COLUMNS, *by]
    distinct_entries, deduped_visits = materialize_all(
        entries.distinct(), limit_duplicate_visits(visits, places, by, tie_break)
    )
    deduped_entries = distinct_entries.select(dedup_keys).distinct()
    max_score = weighted_score(rule.weights, 100.0, 100.0, 100.0)
    # When both weights are nonzero, only identical keys reach the maximum score. Entries with an exact name match
    # in their band can then skip fuzzy matching.
    if (
        places == 1
        and rule.weights.token_sort
        and rule.weights.partial
        and max_score >= rule.threshold
    ):
        probes = deduped_entries.withColumn("visit_key", col("entry_key"))
        named_visits = deduped_visits.filter(col("visit_key") != "")
        exact_lookup = materialize(
            join_first_in_band(
                probes, named_visits, tie_break, rule.band, ["visit_key", *by]
            )
        )
        exact_matches = exact_lookup.dropna(subset="visit_datetime").withColumn(
            "score", lit(max_score)
        )
        unmatched_entries = exact_lookup.filter(isnull("visit_datetime")).select(
            dedup_keys
        )
        pairs = exact_matches.unionByName(
            _generate_top_candidates(
                unmatched_entries, deduped_visits, rule, by, tie_break, places
            )
        )
    else:
        pairs = _generate_top_candidates(
            materialize(deduped_entries), deduped_visits, rule, by, tie_break, places
        )
    top_matches = lookup_join(
        distinct_entries, rank_pairs(pairs, dedup_keys), dedup_keys
    )
    if (
        narrower_minutes is not None
    ):  # Lookups depend on the band width, so match each band separately.
        top_matches = top_matches.withColumn("band_minutes", lit(rule.band.minutes))
        for band in narrower:
            band_matches = find_top_matches(
                entries, visits, rule.with_band(band), by, tie_break, places
            )
            top_matches = top_matches.unionByName(
                band_matches.withColumn("band_minutes", lit(band.minutes))
            )
    return top_matches


def best_match_join(
    entries: DataFrame,
    visits: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = ("visit_id",),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per matched entry, with the columns of the entry and its best visit, and ``score``.

    Multiple entries may match the same visit, a visit without a card can be the best match, and sites are ignored.
    All input columns are carried through the search, so drop unneeded ones first or specify ``columns``.

    Args:
        entries: Prepared entries. Exact duplicates, including the ID, produce one match. If ``entry_name`` is
            absent, :func:`filter_matchable` must already have been applied.
        by: Additional equi-join keys, present on both sides. An entry that appears with several
            values of these keys is matched once for each.
        tie_break: Visit columns used to break score ties, in ascending order.
        columns: If given, the only columns to return. Others are pruned unless the search needs them.
    """
    if "entry_name" in entries.columns:
        entries = filter_matchable(entries)
    if columns:
        unused = {*entries.columns, *visits.columns} - {
            "entry_id",
            *ENTRY_MATCH_COLUMNS,
            *VISIT_MATCH_COLUMNS,
            *by,
            *tie_break,
            *columns,
        }
        entries = entries.drop(*unused)
        visits = visits.drop(*unused)
    matches = filter_score(
        find_top_matches(entries, visits, rule, by, tie_break), rule.threshold
    )
    return matches.select(*columns) if columns else matches.drop("place")


def find_nearest_pairs_per_group(
    entries: DataFrame, visits: DataFrame, band: Band, group_keys: Sequence[str]
) -> DataFrame:
    """Return in-band pairs that include each entry's nearest visit per ``group_keys`` group, with ties to the lowest ID.

    In a dense band, that is the only pair returned per entry for a high-frequency group. Entries must be distinct.
    """
    blocks = band_blocks(entries, visits, band)
    if not blocks.crowded:
        return pairs_in_band(blocks)
    rare_visits, common_visits = _split_by_frequency(
        visits.withColumn("_kind", struct(*group_keys)), band, ["_kind"]
    )
    if common_visits is None:
        return pairs_in_band(blocks)
    endpoints = materialize(get_span_endpoints(common_visits, "visit", band, ["_kind"]))
    probes = (
        time_band_join(entries, endpoints, band).drop(*VISIT_MATCH_COLUMNS).distinct()
    )
    nearest_pairs = join_nearest_in_band(
        probes, limit_duplicate_visits(common_visits, by=["_kind"]), band, ["_kind"]
    )
    return (
        time_band_join(entries, rare_visits, band)
        .unionByName(nearest_pairs)
        .drop("_kind")
    )


def _join_similar_names(
    blocks: BlockJoin,
    rule: MatchRule,
    best: int | None = None,
    tie_break: Sequence[str] = (),
    narrower: Sequence[Band] = (),
) -> DataFrame:
    weights = tuple(rule.weights)
    ranges = tuple(map(in_narrower_band, narrower))
    condition = SimilarityCondition(
        "entry_key",
        "visit_key",
        weights,
        rule.threshold,
        best,
        tuple(tie_break),
        BAND_RANGE_COLUMNS,
        ranges,
    )
    return similar_pairs(blocks, condition).drop(*BAND_COLUMNS)


def _explode_by_band(
    pairs: DataFrame,
    entry: Sequence[str],
    widest_band: Band,
    narrower: Sequence[Band],
    tasks_per_band: int,
) -> DataFrame:
    """Emit each pair once per band that contains it, labelled with ``band_minutes`` and partitioned by ``entry``.

    Most pairs fall in several bands, so they are shuffled before the explode. The partition count is explicit because
    Spark would size tasks by shuffle bytes, which exclude the exploded rows.
    """
    widths = sorted({band.minutes for band in narrower})
    matching_widths = (
        when(abs_time_gap() <= seconds(minutes * 60), minutes) for minutes in widths
    )
    pairs = pairs.withColumn(
        "_narrowest", coalesce(*matching_widths, lit(widest_band.minutes))
    )
    pairs = pairs.repartition(tasks_per_band * (len(widths) + 1), *entry)
    exploded = pairs.withColumn(
        "band_minutes", explode(lit([*widths, widest_band.minutes]))
    )
    return exploded.filter("band_minutes >= _narrowest").drop("_narrowest")


def _generate_top_candidates(
    entries: DataFrame,
    visits: DataFrame,
    rule: MatchRule,
    by: Sequence[str],
    tie_break: Sequence[str],
    places: int,
) -> DataFrame:
    """Return a small superset of each entry's top ``places`` pairs, searching rare names and looking up common ones."""
    name_keys = ["visit_key", *by]
    rare_visits, common_visits = _split_by_frequency(visits, rule.band, name_keys)
    rare_pairs = _join_similar_names(
        band_blocks(entries, rare_visits, rule.band, by, TILE_SCALE),
        rule,
        places,
        tie_break,
    )
    if common_visits is None:
        return rare_pairs
    probes = find_candidate_names(entries, common_visits, rule, by)
    return rare_pairs.unionByName(
        join_top_candidates_in_band(
            probes, common_visits, tie_break, rule.band, name_keys, places
        )
    )


def _split_by_frequency(
    visits: DataFrame, band: Band, kind: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split visits into (rare, common) by row count per ``kind`` and span. The second is None if none are common."""
    bucketed_visits = visits.withColumn("_span", _span("visit_datetime", band))
    keys = [*kind, "_span"]
    hot_keys = broadcast_if_small(
        bucketed_visits.groupBy(keys).count().filter(col("count") > COMMON_NAME_VISITS)
    )
    if hot_keys.isEmpty():
        return visits, None
    rare_visits, common_visits = (
        bucketed_visits.join(hot_keys, keys, how).drop("_span")
        for how in ("left_anti", "left_semi")
    )
    return rare_visits, common_visits


def _span(time: str, band: Band) -> Column:
    return struct(
        col(time).cast("date").alias("day"),
        time_bucket_index(col(time), band.seconds).alias("slot"),
    )

"""Map the desk's site names to the programme's site names, per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc_nulls_last, lit

from swipelink.config import DEFAULT_CONFIG
from swipelink.operators.joins import broadcast_if_small
from swipelink.operators.ranking import top_n_per_group
from swipelink.operators.text_join import similar_texts
from swipelink.workspace import materialize


def site_vocabulary(entries: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each side's distinct site keys per ``log_day``, with their ``row_count`` and lowest id as ``first_id``."""
    rows = entries.selectExpr(
        "'entries' AS side",
        "entry_day AS log_day",
        "entry_site AS site_key",
        "entry_id AS id",
    )
    rows = rows.union(
        visits.selectExpr("'visits'", "visit_day", "visit_site", "visit_id")
    )
    return rows.groupBy("side", "log_day", "site_key").agg(
        F.min("id").alias("first_id"), count("*").alias("row_count")
    )


def fuzzy_lookup(
    sites: DataFrame,
    labels: DataFrame,
    by: Sequence[str] = ("log_day",),
    threshold: float = DEFAULT_CONFIG.site_threshold,
) -> DataFrame:
    """Return the most similar key in ``labels`` for each ``site_key``, as ``matched_lounge`` and ``score``.

    Ties go to the lowest ``first_id``. Both columns are null if the best token-sort score is below the threshold.
    """
    sites = sites.select(*by, "site_key")
    labels = labels.select(*by, col("site_key").alias("matched_lounge"), "first_id")
    matches = similar_texts(
        sites,
        labels,
        "site_key",
        "matched_lounge",
        threshold,
        by,
        best=1,
        tie_break=["first_id"],
    )
    with_fallback = matches.unionByName(sites, allowMissingColumns=True)
    return top_n_per_group(
        with_fallback, sites.columns, [desc_nulls_last("score"), "first_id"]
    ).drop("first_id")


def site_crosswalk(
    entries: DataFrame,
    visits: DataFrame,
    threshold: float = DEFAULT_CONFIG.site_threshold,
) -> DataFrame:
    """Return ``matched_lounge`` and ``site_score`` for every ``entry_day`` and ``entry_site``; null if unmatched."""
    vocabulary = materialize(site_vocabulary(entries, visits))
    sites, labels = (
        vocabulary.filter(col("side") == side) for side in ("entries", "visits")
    )
    crosswalk = fuzzy_lookup(sites, labels, threshold=threshold)
    return crosswalk.withColumnsRenamed(
        {"log_day": "entry_day", "site_key": "entry_site", "score": "site_score"}
    )


def apply_lookup(
    entries: DataFrame, crosswalk: DataFrame, default: str = ""
) -> DataFrame:
    """Left-join the entries to the crosswalk, filling null ``matched_lounge`` values with ``default``."""
    joined = entries.join(
        broadcast_if_small(crosswalk), ["entry_day", "entry_site"], "left"
    )
    return joined.withColumn("matched_lounge", coalesce("matched_lounge", lit(default)))


def with_matched_lounge(
    entries: DataFrame,
    visits: DataFrame,
    threshold: float = DEFAULT_CONFIG.site_threshold,
) -> DataFrame:
    """Add ``matched_lounge``: the label for the entry's site in that day's visits, or '' if unmatched."""
    return apply_lookup(
        entries, site_crosswalk(entries, visits, threshold).drop("site_score").dropna()
    )


def is_at_matched_lounge() -> Column:
    """Return a predicate that checks whether a pair's ``visit_site`` is non-empty and equals ``matched_lounge``."""
    return (col("visit_site") != "") & (col("visit_site") == col("matched_lounge"))

"""Temperature mixing: drawing from each source in proportion to a power of its share of the tokens.

An exponent of 1 leaves the corpus as it is, and one of 0 gives all sources the same weight. Everything here is
DataFrame operations, and not even the list of sources is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    ln,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from swipelink.llm.frames import pack_row, unpack_row
from swipelink.llm.texts import WORD_PATTERN
from swipelink.operators.joins import broadcast_if_small
from swipelink.operators.ranking import running_total
from swipelink.workspace import materialize, materialize_to_parquet

# One job evaluates every midpoint that this many halvings could ask for.
_HALVINGS_PER_JOB = 7
_BISECTION_JOBS = 4


@dataclass(frozen=True)
class MixTarget:
    """The exponent is lowered from 1 until the weights have the target ``entropy`` or a source meets ``max_epochs``.

    Attributes:
        entropy: As a share of that of equal weights. With 1, only the repetition limit holds the exponent up.
        max_epochs: How often any source may be gone through. With infinity, only the entropy counts.
        tokens: The size of the mix, by default that of the corpus. It is cut to what ``max_epochs`` allows.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    tokens: int | None = None


def count_words(text: Column | str) -> Column:
    """The words of a text, for corpora that carry no token counts. A null text has none."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def compute_source_weights(
    totals: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """To one row per source with its ``available`` tokens, above 0, add ``exponent``, ``weight`` and ``budget``."""
    totals = materialize(totals)
    corpus = totals.select(F.sum("available")).first()[0] or 1
    size = float(
        min(
            corpus if target.tokens is None else target.tokens,
            target.max_epochs * corpus,
        )
    )
    power = F.pow(col("available") / corpus, "exponent")

    entropy = ln(F.sum(power)) - F.sum(power * ln(power)) / F.sum(power)
    epochs = size * F.max(power / col("available")) / F.sum(power)
    high_enough = (entropy <= target.entropy * ln(count("*")) + 1e-12) & (
        epochs <= target.max_epochs
    )
    raised = totals.withColumn("exponent", lit(_find_min_exponent(totals, high_enough)))
    weight = power / lit(raised.select(F.sum(power)).first()[0] or 1.0)
    return raised.withColumns(
        {"weight": weight, "budget": F.round(weight * size).cast("long")}
    )


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    doc_id: str = "doc_id",
    source: str = "source",
    tokens: str = "n_tokens",
    block_tokens: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """One row for each draw of a document, with ``exponent``, ``weight``, ``epoch``, ``block`` and ``position``.

    A source's documents are hashed into blocks of about ``block_tokens``. Each epoch goes through the blocks in a
    fresh order, until the source's budget is met to within half a document. So two documents of a source are drawn
    equally often, give or take one. ``position`` runs from 0 to 1 within every source: sorted by it, any stretch of
    the mix has the target weights. The rows are shuffled once, by block, so a dominant source makes no hot key.

    Null is a source like any other. Documents whose token count is null or 0 are never drawn. Repeated rows, and rows
    with a null id, are documents of their own.
    """
    origin = struct(col(source).alias("name"))
    size = col(tokens).cast("long")
    rows = pack_row(
        documents, origin=origin, size=size, ticket=xxhash64(doc_id, size, lit(seed))
    ).filter("size > 0")
    sizes = materialize_to_parquet(rows.drop("row"))
    sources = broadcast_if_small(
        compute_source_weights(
            sizes.groupBy("origin").agg(F.sum("size").alias("available")), target
        )
    )
    block = pmod("ticket", ceil(col("available") / block_tokens))
    rows, sizes = (
        frame.join(sources, "origin").withColumn("block", block)
        for frame in (rows, sizes)
    )

    so_far = (
        Window.partitionBy("origin", "block")
        .orderBy("ticket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = rows.withColumn("middle", F.sum("size").over(so_far) - col("size") / 2)
    drawn = placed.join(
        _build_block_schedule(sizes, seed).hint("merge"), ["origin", "block"]
    )
    timed = drawn.withColumn(
        "position", try_divide(col("start") + col("middle"), "budget")
    )
    return unpack_row(
        timed.filter("position <= 1"),
        "exponent",
        "weight",
        "epoch",
        "block",
        "position",
    )


def _find_min_exponent(totals: DataFrame, high_enough: Column) -> float:
    """Bisect for the lowest exponent at which the aggregate ``high_enough`` holds, or 1 if it holds at none."""
    low, high, steps = 0.0, 1.0, 2**_HALVINGS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        width = (high - low) / steps
        midpoints = transform(
            sequence(lit(0), lit(steps)), lambda step: low + step * width
        )
        tried = (
            totals.withColumn("exponent", explode(midpoints))
            .groupBy("exponent")
            .agg(high_enough.alias("holds"))
        )
        (lowest,) = tried.filter("holds").select(F.min("exponent")).first()
        if lowest is None or lowest == low:
            return high if lowest is None else low
        low, high = lowest - width, lowest
    return high


def _build_block_schedule(sizes: DataFrame, seed: int) -> DataFrame:
    """Each ``block``'s ``start`` in its source's stream of tokens, for every ``epoch`` that gets to it."""
    blocks = sizes.groupBy("origin", "block", "available", "budget").agg(
        F.sum("size").alias("size")
    )
    epochs = sequence(lit(0), ceil(col("budget") / col("available")) - 1)
    repeated = blocks.filter("budget > 0").withColumn("epoch", explode(epochs))
    permuted = repeated.withColumn(
        "turn", xxhash64("origin", "block", "epoch", lit(seed))
    )
    summed = running_total(
        permuted, ["origin", "epoch"], "turn", "size", "end", stretch=1 << 54
    )
    start = col("epoch") * col("available") + col("end") - col("size")
    return summed.filter(start < col("budget")).select(
        "origin", "block", "epoch", start.alias("start")
    )

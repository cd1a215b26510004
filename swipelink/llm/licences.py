"""License detection by sentence matching (German, Manabe and Inoue, "A sentence-matching method for automatic
license identification of source code files", 2010).

The scan is a single projection of built-in functions and requires no shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from swipelink.llm import licence_catalog
from swipelink.llm.frames import pack_row, unpack_row

UNKNOWN = "unknown"
# License texts are line-wrapped and embedded in comments, so a newline alone is not a sentence boundary. Split on
# terminal punctuation (except the dot in "v. 2"), a trailing colon, a line with no words, or the start of a notice.
_SENTENCE_BREAK = (
    r"[.!?](?<!\b[vV][.])\s"
    r"|:[ \t\r]*+\n"
    r"|\n[^\p{L}\p{N}\n]*+(?:\n|(?=SPDX-|Copyright [(©0-9]|Licen[sc]ed under|Released under|All [Rr]ights))"
)


def scan_licences(
    documents: DataFrame,
    text_col: str = "text",
    cues: Sequence[str] = licence_catalog.CUE_KEYWORDS,
    sentences: Mapping[str, str] = licence_catalog.SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = licence_catalog.RULES,
) -> DataFrame:
    """Detect licenses in each document, adding ``sentence_ids``, ``licences`` and ``n_unexplained``.

    Each sentence containing a keyword from ``cues`` is normalised and mapped to an ID from ``sentences``, or to
    ``unknown``. ``rules`` are applied to the ID sequence in order, and each consumes the sentences it matches. As a
    result, licenses with reordered or inserted clauses do not match, and neither do passing mentions. ``licences``
    lists the distinct matches in text order, and ``n_unexplained`` counts the candidate sentences that no rule
    matched. Both arrays are empty if the text is null or has no candidate sentences.
    """

    def contains_cue(passage: Column) -> Column:
        return exists(
            array(lower(passage)),
            lambda lowered: reduce(operator.or_, map(lowered.contains, cues)),
        )

    def classify_sentence(sentence: Column) -> Column:
        matches = (
            when(sentence.rlike(f" (?:{pattern}) "), name)
            for name, pattern in sentences.items()
        )
        return coalesce(*matches, lit(UNKNOWN))

    candidates = when(
        contains_cue(col(text_col)),
        F.filter(split(text_col, _SENTENCE_BREAK), contains_cue),
    ).otherwise(array())
    packed_df = pack_row(
        documents,
        sentence_ids=transform(
            transform(candidates, _normalise_sentence), classify_sentence
        ),
    )

    patterns = array(
        *(
            array(lit(_rule_pattern(rule_spec)), lit(f"[{licence}]"))
            for licence, rule_spec in rules
        )
    )
    id_sequence = concat(lit("<"), array_join("sentence_ids", "><"), lit(">"))
    rewritten = aggregate(
        patterns, id_sequence, lambda acc, rule: regexp_replace(acc, rule[0], rule[1])
    )
    matched_df = packed_df.withColumn(
        "matched", when(size("sentence_ids") > 0, rewritten).otherwise("")
    )
    output_cols = {
        "licences": array_distinct(regexp_extract_all("matched", lit(r"\[([^\]]+)\]"))),
        "n_unexplained": regexp_count("matched", lit("<")),
    }
    return unpack_row(matched_df.withColumns(output_cols), "sentence_ids", *output_cols)


def _normalise_sentence(sentence: Column) -> Column:
    padded = concat(lit(" "), lower(sentence), lit(" "))
    return reduce(
        lambda acc, step: regexp_replace(acc, *step),
        licence_catalog.NORMALISATION_STEPS,
        padded,
    )


def _rule_pattern(rule_spec: str) -> str:
    return "".join(
        rf"(?:<\Q{term.removesuffix('?')}\E>){'?' * term.endswith('?')}"
        for term in rule_spec.split()
    )

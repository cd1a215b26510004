"""Small synthetic test corpora, generated from randomly sampled syllables."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": ["th", "er", "ing", "an", "wh", "ou", "ly", "st", "ea", "nd", "on", "he"],
    "de": ["sch", "ung", "ein", "ü", "keit", "ver", "ß", "ach", "ge", "pf", "zu", "ie"],
    "ru": ["ст", "но", "ов", "ка", "ли", "жи", "пр", "ет", "ый", "да", "ме", "ру"],
}
SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two\xa0words\u2028 É",
    "12 ...",
    "🙂 a\x00b\n\n\nA\x00B",
    "x" * 3000,
]
# Names that collide with the operators' internal temporary columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "count",
    "size",
    "bits",
    "member",
    "number",
    "ticket",
    "own",
    "a.b",
    "_" * 12,
]


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate random text with 12 words per sentence and three sentences per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text by inserting symbols between words."""
    return prose(seed, words).replace(" ", "$$$ ")


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build one document per text or dict of columns, defaulting to ids from 0, English and a single source."""
    overrides = (row if isinstance(row, dict) else {"text": row} for row in rows)
    records = [
        {"doc_id": doc_id, "lang": "en", "source": "web", **row}
        for doc_id, row in enumerate(overrides)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols))
    )


def clashes_survive(row: dict) -> bool:
    return all(row[name] == "mine" for name in CONFLICTING_COLUMNS)


def as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in as_dicts(df)}


def words_of(text: str | None, lower: bool = False) -> list[str]:
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))

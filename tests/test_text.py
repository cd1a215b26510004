import random

import pytest
from pyspark.sql.functions import col

from swipelink.functions import text
from tests import brute_force
from tests.helpers import collect_as_map

WHITE_SPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()]
# Synthetic noise: letters whose length changes on case conversion, non-Latin scripts, and whitespace look-alikes.
OTHER_CHARS = [
    *"abAB//..-1",
    "ß",
    "\N{LATIN SMALL LIGATURE FI}",
    "İ",
    "ı",
    "Σ",
    "é",
    "王",
    "😀",
    "\N{ZERO WIDTH SPACE}",
    "\0",
]


def apply_to_values(spark, column_fn, values) -> dict:
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return collect_as_map(
        df.withColumn("result", column_fn(col("value"))), "value", "result"
    )


@pytest.fixture(scope="module")
def noise() -> set:
    rng = random.Random(1)
    return {
        None,
        *(
            "".join(rng.choices(WHITE_SPACE + OTHER_CHARS * 3, k=rng.randrange(9)))
            for _ in range(3000)
        ),
    }


def test_person_key_examples(spark):
    expected = {
        "SMITH/ANNA": "ANNA SMITH",
        "smith / anna": "ANNA SMITH",
        " Smith/Anna ": "ANNA SMITH",
        "SMITH/ANNA Dr.": "ANNA DR SMITH",
        "A/B/C": "C B A",
        "A//B": "B  A",
        "José Müller": "JOS MLLER",
        "Karim Al-Amin": "KARIM ALAMIN",
        "Straße": "STRASSE",
        "王伟": "",
        "123": "",
        None: "",
    }
    assert apply_to_values(spark, text.person_key, expected) == expected


def test_keys_match_reference_implementations(spark, noise):
    assert apply_to_values(spark, text.person_key, noise) == {
        value: brute_force.person_key(value) for value in noise
    }
    assert apply_to_values(spark, text.unicode_person_key, noise) == {
        value: brute_force.person_key(value, True) for value in noise
    }
    assert apply_to_values(spark, text.site_key, noise) == {
        value: (value or "").strip().lower() for value in noise
    }


def test_keys_do_not_truncate_long_strings(spark):
    many_words = "ab " * 50_000 + "z"
    many_spaces = "a" + " " * 100_000 + "b "
    assert apply_to_values(spark, text.person_key, [many_words, many_spaces]) == {
        many_words: many_words.upper(),
        many_spaces: "A B",
    }
    assert apply_to_values(spark, text.site_key, [many_words, many_spaces]) == {
        many_words: many_words,
        many_spaces: many_spaces.strip(),
    }


def test_plain_name_removes_titles_and_placeholders(spark):
    expected = {
        "MÜLLER-RUIZ/ANNA DR": "ANNA MULLER RUIZ",
        "Mr Иван": "ИВАН",
        "NAME/NO": "",
        "Walk in": "",
        None: "",
    }
    assert apply_to_values(spark, text.plain_name, expected) == expected


def test_usable_cards(spark):
    expected = {"0010": True, "0 0": True, "000": False, "": False, None: False}
    assert apply_to_values(spark, text.is_usable_card, expected) == expected

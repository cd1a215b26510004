import math
import random

import pytest

from swipelink.llm.boosting import BoostingParams, fit_boosted_trees
from swipelink.llm.url_filter import fit_url_model, classify_urls
from tests.helpers import rows
from tests.llm.made_up import as_dicts, clashes_survive, with_conflicting_columns

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/es/ok": "allow",
    "a.b/c": "allow",
    "b/cde": "block",
}


def make_synthetic_urls(spark, seed, count):
    """Generate labelled synthetic URLs. Blocked URLs have a random hex host, many query parameters, or an ``.invalid`` TLD."""
    rng = random.Random(seed)

    def make_url(kind):
        domain = (
            "".join(rng.choices(["ta", "ri", "mon", "le"], k=3))
            if kind
            else f"{rng.getrandbits(64):x}"
        )
        query = "&".join(
            f"p={rng.randrange(9)}" for _ in range(6 if kind == 1 else rng.randrange(2))
        )
        return f"https://{domain}.{'invalid' if kind == 2 else 'example'}/{'news/' * rng.randrange(3)}?{query}"

    return spark.createDataFrame(
        [(make_url(i % 8), i % 8 < 3) for i in range(count)],
        "url string, blocked boolean",
    )


@pytest.fixture(scope="module")
def model(spark):
    incomplete_examples = spark.createDataFrame(
        [(None, True), ("http://a.example", None)], "url string, blocked boolean"
    )
    return fit_url_model(
        make_synthetic_urls(spark, 1, 900).union(incomplete_examples),
        max_examples=600,
        boosting=BoostingParams(trees=3),
    )


def test_single_split_matches_newton_step(spark):
    examples = spark.range(100).selectExpr(
        "double(id % 10) AS x", "double(id % 7) AS noise", "x > 6 AS label"
    )
    trees = fit_boosted_trees(
        examples,
        ["noise", "x"],
        "label",
        BoostingParams(trees=1, depth=1, learning_rate=1),
    )
    prior = 31 / 102
    for label, prob in rows(examples.select("label", trees.probability())):
        leaf_size = 30 if label else 70
        log_odds = math.log(31 / 71) + leaf_size * (label - prior) / (
            leaf_size * prior * (1 - prior) + 1
        )
        assert prob == pytest.approx(1 / (1 + math.exp(-log_odds)), rel=1e-5)


def test_classifies_held_out_urls_without_python_udfs_or_shuffle(spark, model):
    classified_df = classify_urls(make_synthetic_urls(spark, 2, 400), model)
    assert (
        sum(
            (row["verdict"] == "block") == row["blocked"]
            for row in as_dicts(classified_df)
        )
        >= 392
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "Exchange hashpartitioning" not in plan


def test_parses_edge_case_urls_and_applies_rules(spark, model):
    long_path = "/" + "é/" * 100_000
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "example.org/es/": ("", "", None),
        "HTTP://WWW.Example.ORG/es/x?a=/b#c": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
        ),
        "http://example.org/es/okay": ("example.org", "/es/okay", "example.org/es/ok"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "http://example.org?u=http://b.org/": ("example.org", "", None),
        "http://É.org:80/a\nb": ("É.org:80", "/a\nb", None),
        "x://a.b/cde": ("a.b", "/cde", "b/cde"),
        f"://org{long_path}": ("org", long_path, "org/"),
    }
    pages = spark.createDataFrame([(url,) for url in expected] * 2, "url string")
    result = as_dicts(
        classify_urls(with_conflicting_columns(pages, "Host", "entropy"), model, RULES)
    )
    assert len(result) == 2 * len(expected)
    for row in result:
        assert (row["host"], row["path"], row["rule"]) == expected[row["url"]]
        assert row["verdict"] == RULES.get(
            row["rule"], "block" if row["block_probability"] > 0.5 else "allow"
        )
        assert clashes_survive(row) and row["entropy"] == "mine"
    assert classify_urls(pages.limit(0), model, RULES).isEmpty()


def test_allows_all_urls_when_training_set_is_empty(spark):
    urls = make_synthetic_urls(spark, 3, 8)
    assert rows(
        classify_urls(urls, fit_url_model(urls.limit(0))),
        "verdict",
        "block_probability",
    ) == {("allow", 0.5): 8}

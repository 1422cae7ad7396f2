"""Tests for URL filtering. All hostnames are synthetic test data."""

from collections import Counter
from math import log2
from random import Random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from settlebook.llm import queries
from settlebook.llm.page_labels import label_pages
from settlebook.llm.urls import (
    MAX_LISTED_RULES,
    classify_urls,
    lexical_features,
    train_url_model,
)
from tests.comparing import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    generate_prose,
    uses_python_udf,
    table,
    with_conflicting_columns,
    words,
)

PAGES_SCHEMA = "page_id long, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = "host string, path string, verdict string"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. Blocked URLs have a random alphanumeric host, many query parameters or the .invalid TLD."""
    rng = Random(seed)

    def generate_url(category: int) -> str:
        domain = "".join(
            rng.choices("0123456789xqz", k=12) if category == 0 else words(rng, 1)
        )
        num_params = rng.randint(5, 8) if category == 1 else rng.randint(0, 2)
        query = "&".join(f"{key}=1" for key in words(rng, num_params))
        tld = "invalid" if category == 2 else rng.choice(["example", "test"])
        return (
            f"https://{domain}.{tld}/{'/'.join(words(rng, rng.randint(0, 3)))}?{query}"
        )

    return [
        (generate_url(category), category < 3)
        for category in rng.choices(range(9), k=count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        table(
            spark,
            [*generate_labelled_urls(0, 1500), (None, True), ("https://a.test/", None)],
            LABELLED_URLS_SCHEMA,
        )
    )


def test_extracts_lexical_features(spark):
    url = "https://a-1.test/x/y/?p=1&q=22#z&w"
    parsed = table(
        spark, [(url, "a-1.test", "/x/y/")], "url string, host string, path string"
    )
    features = parsed.select(
        *[column.alias(name) for name, column in lexical_features().items()]
    ).first()
    assert (
        features.url_length,
        features.host_depth,
        features.path_depth,
        features.parameters,
    ) == (34, 2, 2, 2)
    assert features.host_hyphens == 1
    assert features.url_digit_ratio == 4 / 34
    assert features.url_entropy == pytest.approx(
        -sum(n / 34 * log2(n / 34) for n in Counter(url).values())
    )


def test_classifies_unseen_urls_without_python_udf(spark, model):
    held_out = generate_labelled_urls(1, 500)
    pages = table(
        spark,
        [(page_id, url) for page_id, (url, _) in enumerate(held_out)],
        PAGES_SCHEMA,
    )
    classified = classify_urls(pages, table(spark, [], RULES_SCHEMA), model)
    correct = [
        (verdict == "block") == held_out[page_id][1]
        for page_id, verdict in rows(classified, "page_id", "verdict")
    ]
    assert sum(correct) >= 0.98 * len(held_out) and not uses_python_udf(classified)


def test_sql_expression_matches_fitted_gbt_probabilities(spark, monkeypatch):
    captured, original_fit = [], GBTClassifier.fit

    def fit_and_capture(estimator, examples):
        captured.extend([original_fit(estimator, examples), examples])
        return captured[0]

    monkeypatch.setattr(GBTClassifier, "fit", fit_and_capture)
    model = train_url_model(
        table(spark, generate_labelled_urls(2, 300), LABELLED_URLS_SCHEMA), trees=4
    )
    predictions = (
        captured[0]
        .transform(captured[1])
        .withColumn("features", vector_to_array("features"))
    )
    difference = vector_to_array("probability")[1] - 1 / (1 + F.exp(-model.log_odds))
    assert predictions.agg(F.max(F.abs(difference))).first()[0] < 1e-12


def test_page_labels_depend_only_on_main_content(spark):
    rng = Random(3)
    article = generate_prose(rng, 200)
    boilerplate = f"<nav>{generate_prose(rng, 200)}</nav><script>'</p>' {generate_prose(rng, 200)}</script>"
    expected = {
        f"<P>{article}<footer>casino": False,
        f"{boilerplate}<p>{article * 3}</p>" + "<" * 100_000 + ">": True,
        f"{boilerplate}<p>{generate_prose(rng, 50_000)}</p>": False,
        f"{boilerplate}<p>Coming soon.</p><!-- {article}": True,
        "<p>" + "buy cheap now " * 100: True,
        "<p>" + " ".join(map(str, range(300))): True,
        "": True,
        None: None,
    }
    pages = table(
        spark,
        [(str(i), html) for i, html in enumerate(expected)],
        "url string, html string",
    )
    labelled = label_pages(with_conflicting_columns(pages, "blocked", "words"))
    assert [blocked for _, blocked in rows(labelled)] == list(
        expected.values()
    ) and not uses_python_udf(labelled)


def test_url_queries_block_unseen_thin_content_hosts_and_allow_hyphenated_hosts(
    spark, tmp_path
):
    rng = Random(4)
    hyphenated_urls = [
        (f"https://{'-'.join(words(rng, 2))}.example/{words(rng, 1)[0]}", False)
        for _ in range(300)
    ]
    labelled_urls = [*generate_labelled_urls(5, 1500), *hyphenated_urls]
    pages = [
        (page_id, url, f"<p>{generate_prose(rng, 5 if is_thin else 150)}")
        for page_id, (url, is_thin) in enumerate(labelled_urls)
    ]
    pages += [
        (-1, "https://red-cross.example/help", None),
        (-2, "https://kids-books.test/", None),
    ]
    table(spark, pages, f"{PAGES_SCHEMA}, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert (
        rows(
            queries.url_verdicts(spark, str(tmp_path)).filter("page_id < 0"), "verdict"
        )
        == [("allow",)] * 2
    )
    metrics = queries.url_filter_assessment(spark, str(tmp_path)).first()
    assert metrics.hosts > 100 and min(metrics.precision, metrics.recall) >= 0.97


def test_url_verdicts_query_agrees_with_naive_rule_matcher(spark, corpus_folder):
    classified = queries.url_verdicts(spark, corpus_folder)
    for host, path, matched_rule, verdict in rows(
        classified, "host", "path", "rule", "verdict"
    ):
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules, key=lambda rule: len(rule[0] + rule[1]), default=None
        )
        assert (
            (matched_rule, verdict) == (best_match[0] + best_match[1], best_match[2])
            if best_match
            else matched_rule is None
        )


def test_url_parsing_and_rule_precedence_handle_edge_cases(spark):
    rules = [
        ("test", "/", "block"),
        ("Site.test", "/en/", "allow"),
        ("Site.test", "/en/", "allow"),
        ("site.test", "/tie", "allow"),
        ("site.test", "/tie", "block"),
        ("a.site.test", "/", "block"),
        (None, "/", "block"),
    ]
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "site.test/en/": ("", "", None, "allow"),
        "https://WWW.Site.TEST/en/A?x#y": (
            "www.site.test",
            "/en/A",
            "site.test/en/",
            "allow",
        ),
        "https://a.site.test/en/": ("a.site.test", "/en/", "site.test/en/", "allow"),
        "https://a.site.test/EN/": ("a.site.test", "/EN/", "a.site.test/", "block"),
        "https://mysite.test/en/": ("mysite.test", "/en/", "test/", "block"),
        "https://site.test/tied": ("site.test", "/tied", "site.test/tie", "block"),
        "https://site.test?u=http://b.test/": ("site.test", "", None, "allow"),
        "https://Édith.latest/#/": ("Édith.latest", "/", None, "allow"),
        "https://b.test/"
        + "x/" * 50_000: ("b.test", "/" + "x/" * 50_000, "test/", "block"),
    }
    input_rows = [
        *enumerate(expected),
        (3, "https://WWW.Site.TEST/en/A?x#y"),
        (None, None),
    ]
    pages = with_conflicting_columns(
        table(spark, input_rows, PAGES_SCHEMA), "verdict", "host"
    )
    classified = classify_urls(
        pages,
        table(spark, rules, RULES_SCHEMA),
        train_url_model(table(spark, [], LABELLED_URLS_SCHEMA)),
    )
    actual = rows(classified, "page_id", "url", "host", "path", "rule", "verdict")
    assert Counter(actual) == Counter(
        (page_id, url, *expected[url]) for page_id, url in input_rows
    )
    passthrough_columns = [name for name in CONFLICTING_COLUMN_NAMES if name != "path"]
    assert set(rows(classified, *passthrough_columns)) == {
        ("mine",) * len(passthrough_columns)
    }


def test_applies_small_rule_set_to_many_hosts_without_shuffle(spark, model):
    pages = spark.range(3000).selectExpr(
        "id AS page_id", "concat('https://h', id, '.site.test/', id % 3) AS url"
    )
    rules = [
        ("test", "/", "block"),
        ("site.test", "/1", "allow"),
        ("h2.site.test", "/", "allow"),
    ]
    classified = classify_urls(pages, table(spark, rules, RULES_SCHEMA), model)
    assert Counter(rows(classified, "rule")) == {
        ("test/",): 1999,
        ("site.test/1",): 1000,
        ("h2.site.test/",): 1,
    }
    plan = classified._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and plan.count("Range (0, 3000") == 1


def test_hosts_with_many_rules_agree_with_naive_rule_matcher(spark, either_path):
    rng = Random(6)
    hosts = [
        "test",
        "site.test",
        "a.site.test",
        "b.a.site.test",
        "mysite.test",
        "example",
    ]

    def generate_path(max_length: int) -> str:
        return "/" + "".join(rng.choices("abé/", k=rng.randint(0, max_length)))

    rule_counts = {
        "test": MAX_LISTED_RULES * 5,
        "site.test": MAX_LISTED_RULES * 20,
        "a.site.test": 10,
    }
    rules = [
        (host, generate_path(6), rng.choice(["allow", "block"]))
        for host in rule_counts
        for _ in range(rule_counts[host])
    ]
    rules += [("site.test", "", "block")]
    urls = [f"https://{rng.choice(hosts)}{generate_path(8)}" for _ in range(400)]
    urls += ["https://site.test/ab"] * 200 + [
        "https://site.test",
        f"https://{'a.' * 20_000}test/a",
        "",
        None,
    ]
    pages = with_conflicting_columns(
        table(spark, list(enumerate(urls)), PAGES_SCHEMA), "address", "best"
    )
    classified = classify_urls(
        pages,
        table(spark, rules, RULES_SCHEMA),
        train_url_model(table(spark, [], LABELLED_URLS_SCHEMA)),
    )
    result_rows = rows(classified, "host", "path", "rule", "verdict", "address")
    assert len(result_rows) == len(urls) and not uses_python_udf(classified)
    for host, path, *actual in result_rows:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        assert actual == (
            [best_match[0] + best_match[1], best_match[2], "mine"]
            if best_match
            else [None, "allow", "mine"]
        )


def test_handles_empty_input_and_single_class_labels(spark, model):
    empty_rules = table(spark, [], RULES_SCHEMA)
    assert classify_urls(table(spark, [], PAGES_SCHEMA), empty_rules, model).isEmpty()
    block_all_model = train_url_model(
        table(spark, [("https://a.test/", True)], LABELLED_URLS_SCHEMA)
    )
    classified = classify_urls(
        table(spark, [(1, "https://b.example/")], PAGES_SCHEMA),
        empty_rules,
        block_all_model,
    )
    assert rows(classified, "verdict") == [("block",)]

import math
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import avg, col, lit

from cinelake.llm import queries
from cinelake.llm.url_model import fit_url_model
from cinelake.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns
from tests.support import assert_rows_equal, create_df

MATCHED_URL_CASES = [
    (
        "https://WWW.Example.com/en/a?x=/y#z",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/en/a", "example.com", "/en/a", "example.com/en/", "block"),
    ("http://example.com/EN/a", "example.com", "/EN/a", "com/", "allow"),
    ("http://myexample.com/en/a", "myexample.com", "/en/a", "com/", "allow"),
    ("ftp://É.net/fr/http://a.com/", "É.net", "/fr/http://a.com/", "net/fr/", "block"),
]
UNMATCHED_URL_CASES = [
    ("http://a.com?x", "a.com", ""),
    ("http://a.com:80/", "a.com:80", "/"),
    ("http://a.net/es", "a.net", "/es"),
    ("example.com/en/", "", ""),
    ("x" * 2_000_000, "", ""),
    ("", "", ""),
    (None, "", ""),
    (None, "", ""),
]


def generate_urls(seeds: range, tld: str, lang: str) -> list[str]:
    return [
        f"http://{generate_text(seed, 2, lang).replace(' ', '-')}.{tld}/{generate_text(seed + 1, 1, lang)}"
        for seed in seeds
    ]


def test_parses_edge_case_urls_and_matches_rules(spark):
    pages = with_conflicting_columns(
        create_df(spark, MATCHED_URL_CASES + UNMATCHED_URL_CASES, "url string")
    )
    rows = (
        classify_urls(pages, queries.URL_RULES)
        .select("url", "host", "path", "rule", "verdict")
        .collect()
    )
    assert_rows_equal([row for row in rows if row.rule], MATCHED_URL_CASES)
    assert_rows_equal(
        [row[:3] for row in rows if not row.rule and row.verdict in (ALLOW, BLOCK)],
        UNMATCHED_URL_CASES,
    )


def test_unmatched_urls_are_classified_by_ngram_model(spark):
    allowed_urls = generate_urls(range(500, 550), "org", "en")
    blocked_urls = generate_urls(range(500, 550), "org", "fr")
    urls = (
        generate_urls(range(300), "good", "en")
        + generate_urls(range(300), "bad", "fr")
        + allowed_urls
        + blocked_urls
    )
    classified_df = classify_urls(
        create_df(spark, zip(urls), "url string"),
        [Rule(ALLOW, "good"), Rule(BLOCK, "bad")],
    )
    verdicts = dict(classified_df.select("url", "verdict").collect())
    assert (
        sum(verdicts[url] == ALLOW for url in allowed_urls)
        + sum(verdicts[url] == BLOCK for url in blocked_urls)
        >= 95
    )


def test_ratio_matches_witten_bell_reference_and_pruning_limits_model_size(spark):
    rows = [
        (url, lang == "fr")
        for lang in ("en", "fr")
        for url in generate_urls(range(40), "org", lang)
    ]
    training_df = create_df(spark, rows, "url string, is_rejected boolean")
    distinct_rows = set(rows)

    def extract_ngrams(url: str) -> list[bytes]:
        padded = b"\xfe" * 5 + url.encode() + b"\xff"
        return [padded[i : i + 6] for i in range(len(padded) - 5)]

    def log_prob(ngram: bytes, training_ngrams: list[bytes]) -> float:
        prob = 1 / 256
        for start in range(5, -1, -1):
            if next_byte_counts := Counter(
                other[5]
                for other in training_ngrams
                if other[start:5] == ngram[start:5]
            ):
                prob = (next_byte_counts[ngram[5]] + len(next_byte_counts) * prob) / (
                    next_byte_counts.total() + len(next_byte_counts)
                )
        return math.log(prob)

    accepted, rejected = (
        [
            ngram
            for url, label in distinct_rows
            if label == target
            for ngram in extract_ngrams(url)
        ]
        for target in (0, 1)
    )
    test_url = "http://theéou.org/zz"
    expected = sum(
        log_prob(ngram, rejected) - log_prob(ngram, accepted)
        for ngram in extract_ngrams(test_url)
    ) / len(extract_ngrams(test_url))
    assert spark.range(1).select(
        fit_url_model(training_df).ratio(lit(test_url))
    ).first()[0] == pytest.approx(expected)
    assert 0 < len(fit_url_model(training_df, max_grams=300).grams) <= 300


@pytest.mark.parametrize("max_grams", [0, 300])
def test_scores_are_independent_of_per_task_ngram_limit(spark, monkeypatch, max_grams):
    urls = generate_urls(range(200), "good", "en") + generate_urls(
        range(30), "bad", "fr"
    )
    urls += (
        generate_urls(range(500, 520), "org", "en")
        + generate_urls(range(500, 520), "org", "fr") * 2
        + [None, ""]
    )
    pages = create_df(spark, enumerate(urls), "id int, url string")
    rules = [Rule(ALLOW, "good"), Rule(BLOCK, "bad")]

    def compute_scores() -> list[float]:
        return [row.rejection for row in sorted(classify_urls(pages, rules).collect())]

    baseline_scores = compute_scores()
    monkeypatch.setattr(
        "cinelake.llm.urls.fit_url_model", partial(fit_url_model, max_grams=max_grams)
    )
    assert compute_scores() == pytest.approx(baseline_scores)


def test_memorized_hosts_do_not_cause_overconfidence_on_unseen_hosts(spark):
    def make_labeled_pages(host_seeds: range):
        urls = [
            (f"http://{generate_text(seed, 3).replace(' ', '')}.test/", seed % 2 == 0)
            for seed in host_seeds
        ]
        rows = [
            (f"{url}{page}", is_rejected)
            for url, is_rejected in urls
            for page in range(8)
        ]
        return create_df(spark, rows, "url string, is_rejected boolean")

    error = fit_url_model(make_labeled_pages(range(300))).rejection("url") - col(
        "is_rejected"
    ).cast("int")
    # Baseline: always predicting 0.5 gives a mean squared error of 0.25.
    assert (
        make_labeled_pages(range(1000, 1200)).agg(avg(error * error)).first()[0] < 0.28
    )


def test_url_verdicts_scores_every_page(spark, small_catalogue):
    page_ids = [
        (page["page_id"],) for page in read_table_rows(small_catalogue, "pages")
    ]
    assert_rows_equal(
        queries.url_verdicts(spark, small_catalogue)
        .filter("rejection BETWEEN 0 AND 1")
        .select("page_id"),
        page_ids,
    )


def test_unmatched_urls_are_allowed_when_a_training_class_is_missing(spark):
    pages = create_df(
        spark,
        zip(generate_urls(range(20), "bad", "en") + ["http://a.org/"]),
        "url string",
    )
    assert_rows_equal(
        classify_urls(pages, [Rule(BLOCK, "bad")])
        .filter("rule IS NULL")
        .select("verdict"),
        [(ALLOW,)],
    )
    assert classify_urls(pages.limit(0), []).isEmpty()

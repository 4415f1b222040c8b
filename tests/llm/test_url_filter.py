"""Tests for URL filtering against pure-Python reference logic. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from pricemill.llm.blocked_bloom import BlockedBloomFilter
from pricemill.llm.url_filter import ALLOW, BLOCK, SiteRule, UrlFilter
from pricemill.llm.url_parts import canonical_url, host_of, path_of
from tests.llm import corpus
from tests.support import evaluate, get_physical_plan, values

RULES = [
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
]


def create_pages_df(spark, urls):
    return corpus.table(spark, list(enumerate(urls)), "page_id long, url string")


def test_extracts_host_and_path_without_url_validation(spark):
    cases = {
        "HTTP://WWW.Example.COM/En/a?q=/x#f": ("www.example.com", "/En/a"),
        "https://ÄB.example?q=http://other/": ("Äb.example", ""),
        "a://b://c/d": ("b:", "//c/d"),
        "://h#/p": ("h", ""),
        "file:///etc\n/x": ("", "/etc\n/x"),
        "example.com/en/": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    parts = zip(
        evaluate(spark, host_of, cases), evaluate(spark, path_of, cases), strict=True
    )
    assert list(parts) == list(cases.values())


def test_normalizes_url_variants_to_canonical_form(spark):
    cases = {
        # The username and password are dummy values.
        "HTTPS://user:pw@WWW.A.example.:443/x/?b=2&utm_source=f&a=1#top": "a.example/x?a=1&b=2",
        "http://a.example:80//y/../x/./": "a.example/x",
        "http://a.example:8080/../..": "a.example:8080",
        "http://a.example/%7e%41%2f%zz%?k=%c3%a4&gclid": "a.example/~A%2F%zz%?k=%C3%A4",
        "http://a.example/%2e%2E/X?gclids=1": "a.example/X?gclids=1",
        "http://awww.example/?": "awww.example",
        "http:///x": None,
        "no address": None,
        None: None,
    }
    assert evaluate(spark, canonical_url, cases) == list(cases.values())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000))
    candidates_df = spark.range(220_000).where(bloom.might_contain(col("id")))
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000
    assert 0 < false_positives < 200_000 / 150
    assert (
        BlockedBloomFilter.of(spark.range(20_000), max_bytes=640).words.value.nbytes
        == 640
    )


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_verdicts_match_reference_even_with_saturated_bloom_filter(
    spark, max_filter_bytes
):
    rng = random.Random(1)
    hosts = "com a.com example.com www.example.com m.example.com badexample.com a.net a.org".split()
    url_parts = [
        (rng.choice(hosts), f"/{rng.choice(['en', 'es', 'de'])}/{rng.randrange(60)}")
        for _ in range(2000)
    ]
    blocklist = {
        (host.removeprefix("www."), path) for host, path in rng.sample(url_parts, 600)
    }
    blocklist_df = create_pages_df(
        spark, [f"http://{host.upper()}{path}/#top" for host, path in blocklist]
    )
    url_filter = UrlFilter.of(blocklist_df, RULES, max_filter_bytes=max_filter_bytes)

    def get_expected_result(host, path):
        host_rules = [rule for rule in RULES if f".{host}".endswith(f".{rule.host}")]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        is_blocklisted = (host.removeprefix("www."), path) in blocklist
        if not matching_rules:
            return is_blocklisted, None, BLOCK if is_blocklisted else ALLOW
        longest_match = max(matching_rules, key=lambda rule: len(rule.text))
        return is_blocklisted, longest_match.text, longest_match.verdict

    verdicts_df = url_filter.judge(
        create_pages_df(spark, [f"https://{host}{path}" for host, path in url_parts])
    )
    assert values(verdicts_df, "page_id", "listed", "rule", "verdict") == [
        (page_id, *get_expected_result(*parts))
        for page_id, parts in enumerate(url_parts)
    ]


def test_bloom_filter_is_applied_before_shuffled_hash_join(spark):
    plan = get_physical_plan(
        UrlFilter.of(create_pages_df(spark, ["http://a.org/"])).judge(
            create_pages_df(spark, ["x"])
        )
    )
    join_subplan = plan.partition("ShuffledHashJoin")[2]
    assert join_subplan.index("Exchange") < join_subplan.index("Filter pythonUDF")
    assert plan.count("Exchange") == 2


def test_block_rule_wins_length_tie_and_unknown_verdict_raises(spark):
    rules = [SiteRule(ALLOW, "a.org", "/"), SiteRule(BLOCK, "org", "/x/")]
    verdicts_df = UrlFilter.of(create_pages_df(spark, []), rules).judge(
        create_pages_df(spark, ["http://a.org/x/"])
    )
    assert values(verdicts_df, "rule", "verdict") == [("org/x/", BLOCK)]
    with pytest.raises(ValueError, match="deny"):
        UrlFilter.of(create_pages_df(spark, []), [SiteRule("deny", "org")])


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_url = "http://a.org" + "/segment%20" * 50_000
    url_filter = UrlFilter.of(
        corpus.with_clashing_columns(
            create_pages_df(spark, [None, "", long_url, long_url])
        )
    )
    rows = [(1, None), (2, ""), (3, long_url), (3, long_url), (None, "http://a.org/")]
    pages_df = corpus.with_clashing_columns(
        corpus.table(spark, rows, "page_id long, url string")
    )
    pages_df = pages_df.withColumns(
        {name: lit("extra") for name in ("host", "listed", "deciding")}
    )
    assert values(
        url_filter.judge(pages_df), "page_id", "host", "verdict", "deciding"
    ) == [
        (None, "a.org", ALLOW, "extra"),
        (1, "", ALLOW, "extra"),
        (2, "", ALLOW, "extra"),
        *[(3, "a.org", BLOCK, "extra")] * 2,
    ]
    assert values(url_filter.drop_blocked(pages_df)) == values(
        pages_df.where("NOT page_id <=> 3")
    )
    assert values(url_filter.judge(create_pages_df(spark, []))) == []

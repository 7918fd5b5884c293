"""Tests for URL rule matching, alias link extraction and block propagation across aliases. All sites are fictional."""

from urllib.parse import urljoin

from pyspark.sql import functions as F

from lanewright import tuning
from lanewright.llm import queries
from lanewright.llm.components import EDGES_PER_TASK
from lanewright.llm.url_filter import Rule, judge_urls, create_rule_table
from lanewright.llm.urls import address_of, alias_links, resolve_url
from tests.llm.support import assert_matches_sql_file, with_conflicting_columns
from tests.support import by_key, make_df, collect_sorted_rows, settings

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_canonical_html(url):
    return f'<html><head><link rel="canonical" href="{url}"></head></html>'


def evaluate_expression(spark, expression, texts):
    df = make_df(spark, "text string", ((text,) for text in texts))
    return by_key(df.withColumn("result", expression(F.col("text"))), "text", "result")


def test_resolve_url_matches_urljoin(spark):
    base_url = "https://a.test/x/y/page?q=1"
    links = [
        "http://b.test/z",
        "//b.test/z",
        "/z",
        "z",
        "./z",
        "../z",
        "../../../z",
        "?p=2",
        "",
    ]
    resolved = evaluate_expression(
        spark, lambda link: resolve_url(F.lit(base_url), link), links
    )
    assert resolved == {link: urljoin(base_url, link) for link in links}


def test_only_equivalent_urls_normalize_to_same_address(spark):
    equivalent_urls = [
        "http://a.test/x?a=1&b=2",
        "https://me@A.TEST.:443/x/?b=2&utm_source=feed&a=1#top",
    ]
    normalized = evaluate_expression(
        spark,
        address_of,
        [
            *equivalent_urls,
            "http://a.test/X?a=1&b=2",
            "http://a.test/x?a=1",
            "a.test/x",
        ],
    )
    assert normalized[equivalent_urls[0]] == normalized[equivalent_urls[1]]
    assert len(set(normalized.values())) == 4 and normalized["a.test/x"] is None


def test_extracts_only_canonical_and_meta_refresh_links(spark):
    expected = {
        "<LINK HREF='/a?x=1&amp;y=2'\nREL=canonical>": ["/a?x=1&y=2"],
        '<meta content="0; URL=\'/b\'" http-equiv="Refresh"><link rel=canonical href=/c>': [
            "/b",
            "/c",
        ],
        '<link rel="stylesheet" href="/s"><meta http-equiv="refresh" content="30"><a rel="canonical" href="/d">': [],
        f"<!-- {make_canonical_html('/old')} --><script>{make_canonical_html('/code')}</script>": [],
    }
    assert evaluate_expression(spark, alias_links, expected) == expected


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    cases = [
        (
            "HTTP://WWW.Example.com/en/A?x#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net/EN/?u=http://a.net/es/", "a.net", "/EN/", None, "allow"),
        ("http://É.com", "É.com", "", None, "allow"),
        ("http://tie.test/", "tie.test", "/", "tie.test", "allow"),
        (
            "x://" + "a." * 50_000 + "net/fr/",
            "a." * 50_000 + "net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    extra_rules = [
        Rule("block", "TIE.test"),
        Rule("allow", "tie.test", None),
        Rule("block", None),
        Rule(None, "a.net"),
    ]
    rules = create_rule_table(spark, [*queries.URL_RULES, *extra_rules])
    pages = with_conflicting_columns(
        make_df(
            spark,
            PAGES_SCHEMA,
            [(n or None, row[0], None) for n, row in enumerate(cases)] * 2,
        )
    )
    verdicts_df = judge_urls(pages, rules).drop("blocked_alias").fillna({"page_id": 0})
    assert collect_sorted_rows(verdicts_df) == sorted(
        [(n, *row[1:]) for n, row in enumerate(cases)] * 2
    )
    assert judge_urls(pages.limit(0), rules.limit(0)).isEmpty()


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (
            "http://mirror.test/copy",
            "filler " * 200_000 + make_canonical_html("https://bad.test/item/"),
        ),
        (
            "http://mirror.test/deep/old",
            '<meta http-equiv="refresh" content="0;url=../copy#top">',
        ),
        ("http://short.test/0", None),
        ("http://trusted.test/review", make_canonical_html("http://bad.test/item")),
        ("http://fan.test/", make_canonical_html("http://trusted.test/review")),
        ("http://bad.test/moved", make_canonical_html("http://new.test/")),
        ("http://new.test/", ""),
        ("http://mirror.test/other", make_canonical_html("http://trusted.test/other")),
    ]
    hops = [(f"http://short.test/{n}", f"/{n + 1}") for n in range(40)] + [
        ("http://short.test/40", pages[0][0])
    ]
    redirects = make_df(spark, "source string, target string", [*hops, (None, "/")])
    rules = create_rule_table(
        spark, [Rule("block", "bad.test"), Rule("allow", "trusted.test")]
    )
    with settings(spark, {EDGES_PER_TASK.key: "30", tuning.BROADCAST_BYTES.key: "0"}):
        verdicts_df = judge_urls(
            make_df(spark, PAGES_SCHEMA, ((n, *page) for n, page in enumerate(pages))),
            rules,
            redirects,
        )
    item_block = ("block", "http://bad.test/item")
    moved_block = ("block", "http://bad.test/moved")
    expected = [
        item_block,
        item_block,
        item_block,
        ("allow", None),
        item_block,
        ("block", None),
        moved_block,
        ("allow", None),
    ]
    assert by_key(verdicts_df, "page_id", "verdict", "blocked_alias") == dict(
        enumerate(expected)
    )


def test_rule_verdicts_match_reference_sql(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    ).drop("blocked_alias")
    assert_matches_sql_file(rule_verdicts_df, medium_dir, "pages", "fitting_url_rules")

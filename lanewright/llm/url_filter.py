"""URL filtering with allow and block rules, propagating blocks to every alias of a blocked URL.

Redirects and canonical links form an undirected graph in which each connected component is one resource. A page that
matches no rule is blocked if a rule blocks any URL of its resource, crawled or not. An explicitly allowed page stays
allowed. Allow verdicts do not propagate, since a site could then bypass a block by declaring a trusted canonical URL.
"""

from collections.abc import Iterable
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewright.llm.batches import column
from lanewright.llm.components import connected_components
from lanewright.llm.urls import (
    address_of,
    alias_links,
    extract_host,
    extract_path,
    resolve_url,
)
from lanewright.operators.joins import Lookup, salted_join
from lanewright.sources.filesystem import ScratchDir
from lanewright.tuning import ROWS_PER_TASK

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build a small rules DataFrame for ``judge_urls``. Prefer reading large blocklists from files."""
    schema = pa.schema(dict.fromkeys(Rule._fields, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
    )


def _apply_rules(urls: DataFrame, rules: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each distinct ``url`` that matches a rule.

    Each URL is joined on its parent domains, then on its path truncated to each prefix length in that domain's rules.
    This avoids comparing a URL with every rule for a site.
    """
    valid_rules = rules.where(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).fillna({"path": ""})
    domain = extract_host(F.concat(F.lit("://"), "host"))
    rule_table = scratch.keep(
        valid_rules.select(
            domain.alias("domain"), F.col("path").alias("prefix"), "verdict"
        ).distinct()
    )
    prefix_lengths = rule_table.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_depth = rule_table.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1

    parsed = urls.select(
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    domain_matches = Lookup(prefix_lengths, "domain").join(
        parsed.withColumn("domain", F.explode(domains)), "inner", spread_by="url"
    )
    prefixes = domain_matches.selectExpr(
        "url",
        "domain",
        "explode(transform(lengths, length -> left(path, length))) AS prefix",
    )
    rule_matches = Lookup(rule_table, ["domain", "prefix"]).join(
        prefixes, "inner", spread_by="url"
    )

    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = rule_matches.groupBy("url").agg(F.max(precedence).alias("winner"))
    return scratch.keep(best_matches.select("url", "winner.rule", "winner.verdict"))


def _left_join_skewed(
    left_df: DataFrame, right_df: DataFrame, join_key: str, salt_column: str
) -> DataFrame:
    """Left-join using a sort-merge join with skewed keys salted, since the right side grows with the crawl."""
    return salted_join(
        left_df,
        right_df.hint("merge"),
        [join_key],
        "left",
        salt_column,
        ROWS_PER_TASK.of(left_df),
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str | None = "html",
) -> DataFrame:
    """Apply the rules and return each page's id, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    ``rules`` has the columns of ``Rule``. The longest matching rule takes precedence, and allow rules win ties.
    ``redirects`` holds a crawler's HTTP redirects as ``source`` and ``target``. Additional edges are extracted from
    the pages' HTML unless ``html_column`` is None. For a page blocked through an alias, ``blocked_alias`` is the
    lexicographically smallest blocked URL of its resource.

    A URL that is null or has no ``://`` has an empty host and path, no aliases, and is allowed. HTML is never
    truncated, and null HTML has no links. Rules without a host or verdict and edges with a null endpoint are ignored.
    Every row is evaluated, including duplicates. Other columns are ignored, and empty ``pages`` gives an empty result.
    """
    scratch = ScratchDir(pages.sparkSession)
    html = column(html_column) if html_column else F.lit("")
    parsed_pages = pages.select(
        column(id_column), column(url_column), alias_links(html)
    )
    pages = scratch.keep(parsed_pages.toDF("id", "url", "links"))
    links = pages.select(
        F.col("url").alias("source"), F.explode("links").alias("target")
    )
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    edges = scratch.keep(
        links.withColumn("target", resolve_url(F.col("source"), F.col("target")))
    )

    urls = (
        pages.select("url").union(edges.select("source")).union(edges.select("target"))
    )
    rule_matches = _apply_rules(urls.distinct(), rules, scratch)
    normalized_edges = edges.select(
        address_of(F.col("source")).alias("a"), address_of(F.col("target")).alias("b")
    )
    components = connected_components(normalized_edges, scratch)

    def with_resource(df: DataFrame, salt_column: str) -> DataFrame:
        joined = _left_join_skewed(
            df.withColumn("node", address_of(F.col("url"))),
            components,
            "node",
            salt_column,
        )
        return joined.select(
            *df.columns, F.coalesce("component", "node").alias("resource")
        )

    blocked_urls = with_resource(rule_matches.where(F.col("verdict") == BLOCK), "url")
    blocked_resources = blocked_urls.groupBy("resource").agg(
        F.min("url").alias("cause")
    )
    pages_with_rules = scratch.keep(
        _left_join_skewed(
            with_resource(pages.drop("links"), "id"), rule_matches, "url", "id"
        )
    )
    pages_with_blocks = _left_join_skewed(
        pages_with_rules, blocked_resources, "resource", "id"
    )
    return pages_with_blocks.select(
        F.col("id").alias(id_column),
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce(
            "verdict", F.when(F.col("cause").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("cause")).alias("blocked_alias"),
    )

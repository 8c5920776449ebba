"""Rule-based URL filtering that propagates blocks to URL aliases.

Rules match URLs by host and path. Redirects and canonical links group URLs into equivalence
classes. If one URL is blocked, so is its whole class, except URLs that a rule explicitly allows.
Everything here runs as DataFrame operations.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.components import connected_components
from stargauge.llm.text import let_bind
from stargauge.operators.joins import lookup
from stargauge.session import create_local_df
from stargauge.sources.scratch import materialize, eager_shuffle_cleanup

ALLOW, BLOCK = "allow", "block"
# Query parameters that identify the traffic source and do not affect page content.
TRACKING_PARAMETERS = r"utm_[a-z]+|gclid|fbclid|msclkid"

_HOST_AND_PATH_REGEX = r"://([^/?#]*)([^?#]*)"
_COMMENT_OR_TAG_REGEX = r"(?is)<!--.*?(?:-->|\z)|<(?:link|meta)\s[^<>]*>"
_CANONICAL_TAG_REGEX = r"""(?is)^<link.*\srel\s*=\s*["']?canonical\b"""
_REFRESH_TAG_REGEX = r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_CANONICAL_TARGET_REGEX = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)"""
_REFRESH_TARGET_REGEX = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]*)"""
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a small rule table for :func:`apply_url_rules`.

    ``verdicts`` maps each rule to its verdict, e.g. ``{"example.org/ads/": "block"}``.
    """
    if unknown := set(verdicts.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(unknown)}")
    return create_local_df(spark, verdicts.items(), "rule string, verdict string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, blocked_by, url`` for every row of ``pages``.

    ``rules`` has a ``rule`` (a host followed by a path prefix) and its ``verdict``. A rule matches
    its host and all subdomains. The longest match takes precedence, and allow rules win ties. A URL
    with no matching rule is blocked if one of its aliases is, and ``blocked_by`` holds that alias.
    URLs are aliases if they are equal after :func:`normalize_url`, or are transitively connected by
    canonical links and meta refreshes in ``html`` or by ``redirects`` (``url, target``). Aliases
    need not appear in ``pages``.

    A URL that is null or has no ``://`` has an empty host and path and no aliases, and is allowed.
    A page without HTML has no links, and URLs and pages are never truncated. Duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    url = F.col("url").cast("string")
    with eager_shuffle_cleanup(pages.sparkSession):
        targets = extract_link_targets(F.col("html").cast("string"), url).alias(
            "targets"
        )
        pages = materialize(pages.select("page_id", url.alias("url"), targets))
        links = pages.select("url", F.explode("targets").alias("target"))
        if redirects is not None:
            links = links.unionByName(redirects.select("url", "target"))
        roots = connected_components(
            links.select(_url_digest("url"), _url_digest("target")).toDF("a", "b")
        )
        all_urls = pages.select("url").union(
            links.select(F.explode(F.array("url", "target")))
        )
        rule_matches = materialize(_match_rules(all_urls, rules))
        blocked_classes = materialize(
            _with_equivalence_class(rule_matches.where(~F.col("allows")), roots)
            .groupBy("class")
            .agg(F.min("url").alias("blocked_by"))
        )
    joined = lookup(_with_equivalence_class(pages, roots), blocked_classes, "class")
    joined = lookup(joined, rule_matches, "url", origin=pages)
    is_allowed = F.coalesce("allows", F.col("blocked_by").isNull())
    return joined.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "rule",
        F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("blocked_by")).alias("blocked_by"),
        "url",
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_REGEX, 1), F.lit(""))
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_REGEX, 2), F.lit(""))


def normalize_url(url: Column) -> Column:
    """Strip the URL parts that servers routinely normalize by redirect; return null if hostless.

    Removes the scheme, ``www.``, default port, trailing slash, tracking parameters and fragment.
    """
    host = F.regexp_replace(url_host(url), r"^www\.|:(?:80|443)\z", "")
    parameters = F.filter(
        F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&"),
        lambda parameter: ~parameter.rlike(f"^(?:{TRACKING_PARAMETERS})="),
    )
    path = F.regexp_replace(url_path(url), r"/\z", "")
    return F.concat(
        F.nullif(host, F.lit("")), path, F.lit("?"), F.array_join(parameters, "&")
    )


def extract_link_targets(html: Column, url: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets as absolute URLs."""

    def extract_target(tag: Column) -> Column:
        canonical = F.when(
            tag.rlike(_CANONICAL_TAG_REGEX),
            F.regexp_extract(tag, _CANONICAL_TARGET_REGEX, 1),
        )
        target = canonical.when(
            tag.rlike(_REFRESH_TAG_REGEX),
            F.regexp_extract(tag, _REFRESH_TARGET_REGEX, 1),
        )
        return F.replace(target, F.lit("&amp;"), F.lit("&"))

    targets = F.transform(
        F.regexp_extract_all(html, F.lit(_COMMENT_OR_TAG_REGEX), 0), extract_target
    )
    return F.transform(
        F.filter(targets, lambda link: link != ""), lambda link: _resolve_url(link, url)
    )


def _resolve_url(link: Column, base_url: Column) -> Column:
    """Resolve a possibly relative link against ``base_url`` to get an absolute URL."""

    def extract_prefix(pattern: str) -> Column:
        return F.regexp_extract(base_url, pattern, 0)

    def resolve_segment(segments: Column, segment: Column) -> Column:
        # The first three segments are the scheme, an empty string and the host.
        parent = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(3)))
        dot_cases = F.when(segment == "..", parent).when(segment == ".", segments)
        return dot_cases.otherwise(F.array_append(segments, segment))

    origin = extract_prefix(r"^[^/?#]*//[^/?#]*")
    directory = F.regexp_extract(url_path(base_url), r"(?s)^(.*)/", 1)
    prefix = (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(link.startswith("//"), extract_prefix("^[^/?#]*"))
        .when(link.startswith("/"), origin)
        .when(link.startswith("?"), extract_prefix("^[^?#]*"))
        .when(link.startswith("#"), extract_prefix("^[^#]*"))
        .otherwise(F.concat(origin, directory, F.lit("/")))
    )
    segments = F.split(F.concat(prefix, link), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), resolve_segment), "/"
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url, rule, allows`` for URLs that match a rule, joining on host suffixes."""
    domain = F.substring_index("rule", "/", 1)
    rules = rules.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "rule",
        F.translate(domain, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("domain"),
        F.substr("rule", F.length(domain) + 1).alias("start"),
        (F.col("verdict") == ALLOW).alias("allows"),
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = let_bind(
        url_host(F.col("url")),
        lambda host: F.array(
            *(F.substring_index(host, ".", -n) for n in range(1, max_depth + 1))
        ),
    )
    host_suffixes = urls.select(
        "url", F.explode(F.array_distinct(domains)).alias("domain")
    )
    return (
        lookup(host_suffixes, rules, "domain", "inner")
        .where(url_path(F.col("url")).startswith(F.col("start")))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule"), "allows", "rule")).alias("best"))
        .select("url", "best.rule", "best.allows")
    )


def _url_digest(column_name: str) -> Column:
    return F.unhex(F.md5(normalize_url(F.col(column_name))))


def _with_equivalence_class(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup(df.withColumn("node", _url_digest("url")), roots, "node")
    return joined.select(*df.columns, F.coalesce("root", "node").alias("class"))

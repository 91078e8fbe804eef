"""Apply URL allow/block rules to pages and propagate blocks to URL aliases."""

import html
import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.components import connected_components, with_root
from tabfit.tables.lookup import lookup_join, salted_join
from tabfit.tables.workspace import ScratchDirectory, materialize

ALLOW, BLOCK = "allow", "block"
# Captures the host, path and query after the first "://" in a URL.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments, scripts and styles are matched only to skip the tags inside them.
_TAG_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1|\Z)|<(link|meta|base)\b([^<>]*)>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)
_REFRESH_PATTERN = re.compile(
    r"""[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict`` for each page.

    ``pages`` must have ``page_id``, ``url`` and ``html`` columns. Each row of ``rules``
    (``action``, ``host``, ``path``) matches URLs on its host or any subdomain by path prefix. The
    longest matching ``rule`` (host plus path) takes precedence, and ties resolve to allow. Rules
    with no host or with an action other than allow or block are ignored.

    URLs are aliases if they are connected by canonical links, meta refresh tags or ``redirects``
    (``url``, ``target``). Links are undirected and transitive, and may include uncrawled URLs.
    Alias matching ignores scheme, fragment and host case. A page with no matching rule is blocked
    if any alias is blocked, and allowed otherwise. Explicitly allowed pages stay allowed.

    A URL that is null or has no ``://`` has an empty host and path, no rule and no aliases.
    """
    targets_udf = F.arrow_udf(_extract_redirect_targets, "array<string>")
    candidate_html = F.when(F.col("html").rlike("(?i)canonical|refresh"), F.col("html"))
    with ScratchDirectory(pages.sparkSession) as scratch:
        targets = targets_udf(
            F.col("url").cast("binary"), candidate_html.cast("binary")
        )
        pages = scratch.store(
            pages.select("page_id", "url", targets.alias("targets")), "pages"
        )
        links = pages.select("url", F.explode("targets").alias("target"))
        if redirects is not None:
            links = links.union(redirects.select("url", "target"))
        edges = links.select(
            _normalize_url("url").alias("one"), _normalize_url("target").alias("other")
        )
        roots = connected_components(edges, scratch)

        urls = pages.select("page_id", "url", F.lit(True).alias("is_page")).unionByName(
            links.select(F.explode(F.array("url", "target")).alias("url")).distinct(),
            allowMissingColumns=True,
        )
        evaluated = _with_matching_rule(
            urls, _normalize_rules(rules), scratch
        ).withColumn("node", _normalize_url("url"))
        evaluated = materialize(with_root(evaluated, roots, "page_id"), "judged-urls")
    blocked_roots = evaluated.filter(F.col("action") == BLOCK).select(
        "root", F.lit(BLOCK).alias("inherited")
    )
    blocked_roots = materialize(blocked_roots.distinct(), "blocked-aliases")
    joined = salted_join(
        evaluated.filter("is_page"), blocked_roots, ["root"], "page_id", "left"
    )
    verdict = F.coalesce("action", "inherited", F.lit(ALLOW))
    return joined.select(
        "page_id", "url", "host", "path", "rule", verdict.alias("verdict")
    )


def _extract_url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), _URL_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _normalize_url(url_col: str) -> Column:
    """Return the normalized URL used to match aliases, or null if there is no host."""
    host = _lower_ascii(_extract_url_part(url_col, 1))
    path = _extract_url_part(url_col, 2)
    query = _extract_url_part(url_col, 3)
    return F.when(
        host != "", F.concat(host, F.when(path == "", "/").otherwise(path), query)
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    return valid_rules.select(
        _lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "action",
    )


def _with_matching_rule(
    urls: DataFrame, rules: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Add ``host``, ``path`` and the best matching ``rule`` and ``action``, joining on domain."""
    url_parts = {
        "host": _lower_ascii(_extract_url_part("url", 1)),
        "path": _extract_url_part("url", 2),
    }
    urls = scratch.store(
        urls.withColumns(url_parts | {"row": F.monotonically_increasing_id()}), "urls"
    )
    max_labels = rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    n_labels = F.explode(
        F.sequence(F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels)))
    )
    domains = urls.select("row", "host", "path", n_labels.alias("n_labels")).select(
        "row", "path", F.expr("substring_index(host, '.', -n_labels)").alias("domain")
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action"
    )
    best_matches = (
        lookup_join(domains, rules, ["domain"], "row")
        .filter(F.startswith("path", "prefix"))
        .groupBy("row")
        .agg(F.max(precedence).alias("best"))
    )
    return urls.join(
        best_matches.select("row", "best.rule", "best.action"), "row", "left"
    ).drop("row")


def _count_host_labels(host_col: str) -> Column:
    return F.size(F.split(host_col, r"\."))


def _extract_redirect_targets(urls: pa.Array, pages: pa.Array) -> pa.Array:
    def decode_utf8(values: pa.Array) -> Iterator[str]:
        return ((value.as_py() or b"").decode(errors="replace") for value in values)

    targets = [
        list(_iter_page_targets(url, page))
        for url, page in zip(decode_utf8(urls), decode_utf8(pages))
    ]
    return pa.array(targets, pa.list_(pa.string()))


def _iter_page_targets(base_url: str, page_html: str) -> Iterator[str]:
    """Yield a page's absolute canonical and meta refresh URLs, skipping malformed ones."""
    for _, tag, attribute_text in _TAG_PATTERN.findall(page_html):
        matches = _ATTRIBUTE_PATTERN.findall(attribute_text)
        attributes = {
            name.lower(): html.unescape("".join(value)) for name, *value in matches
        }
        try:
            if tag.lower() == "base":
                base_url = urljoin(base_url, attributes.get("href", "").strip())
            elif target := _get_tag_target(tag.lower(), attributes).strip():
                yield urljoin(base_url, target)
        except ValueError:
            continue


def _get_tag_target(tag: str, attributes: dict[str, str]) -> str:
    if tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
        return attributes.get("href", "")
    if tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
        refresh_match = _REFRESH_PATTERN.match(attributes.get("content", ""))
        return refresh_match[1] if refresh_match else ""
    return ""

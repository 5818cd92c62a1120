"""Filter URLs with allow and block rules, propagating blocks to a page's aliases.

Alias groups are the connected components of the graph of redirects and canonical links. A URL that matches a rule
gets that rule's verdict, so an explicit allow is never overridden by an alias. Any other URL is blocked if a rule
blocks one of its aliases, crawled or not, and is allowed otherwise.
"""

import re
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.llm.batches import map_slices
from duskwatt.llm.columns import null_to_empty
from duskwatt.llm.markup import OPEN, attributes, decoded, tokenize_html
from duskwatt.operators.graph import connected_components
from duskwatt.operators.joins import SALTS, salted_join, collect_salts, splittable_join
from duskwatt.operators.ordering import max_row_per_key
from duskwatt.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)
_TERMINATED_CHAR_REFERENCE = re.compile(r"&#?\w+;")

# Query parameters used only for tracking.
_TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|gclid|fbclid|msclkid)="


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`. Empty without `://`."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def normalize_url(url: Column) -> Column:
    """Normalize a URL to the form that sites conventionally redirect to, or return null if it has no host.

    The result uses https and omits user info, default port, `www.` or `m.`, index file, tracking parameters and
    fragment.
    """
    host = F.regexp_replace(
        url_host(url), r"^(?:.*@)?(?:(?:www|m)\.(?=.*\..))?|\.?(?::80|:443)?\z", ""
    )
    path = F.regexp_replace(url_path(url), r"^\z|/index\.(?:html?|php)\z", "/")
    parameters = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN)
        ),
        "&",
    )
    return F.when(
        host != "",
        F.concat_ws(
            "?", F.concat(F.lit("https://"), host, path), F.nullif(query, F.lit(""))
        ),
    )


def _extract_alias_targets(url: str | None, html: str) -> list[str]:
    """Return the resolved target URLs of a page's first canonical link and first meta refresh redirect."""
    links: dict[str, str] = {}
    for kind, tag, source in tokenize_html(html):
        attrs = (
            attributes(source)
            if kind == OPEN and tag in ("base", "link", "meta")
            else {}
        )
        if "href" in attrs and (
            tag == "base" or "canonical" in attrs.get("rel", "").lower().split()
        ):
            links.setdefault(tag, attrs["href"])
        elif attrs.get("http-equiv", "").lower() == "refresh" and (
            refresh_match := _META_REFRESH_PATTERN.match(attrs.get("content", ""))
        ):
            links.setdefault(tag, refresh_match[1])
    links = {
        tag: _TERMINATED_CHAR_REFERENCE.sub(
            lambda match: decoded(match[0]), link
        ).strip()
        for tag, link in links.items()
    }
    base, targets = links.pop("base", ""), []
    for link in filter(None, links.values()):
        with suppress(ValueError):
            targets.append(urljoin(urljoin(url or "", base), link))
    return targets


def _with_alias_targets(pages: DataFrame) -> DataFrame:
    def extract_targets(rows: pa.RecordBatch) -> dict:
        return {
            "targets": list(
                map(
                    _extract_alias_targets,
                    rows["url"].to_pylist(),
                    rows["html"].to_pylist(),
                )
            )
        }

    html = null_to_empty(
        F.when(F.col("html").rlike("(?i)canonical|refresh"), F.col("html"))
    )
    sources = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html")
    )
    return map_slices(
        sources,
        "html",
        extract_targets,
        "page_id long, url string, targets array<string>",
    )


def _build_alias_edges(
    parsed_pages: DataFrame, redirects: DataFrame | None
) -> DataFrame:
    edges = parsed_pages.select(
        F.col("url").alias("a"), F.explode("targets").alias("b")
    )
    if redirects is not None:
        edges = edges.union(redirects.select("url", "location"))
    edges = edges.filter((url_host(F.col("a")) != "") & (url_host(F.col("b")) != ""))
    all_urls = parsed_pages.select("url").union(
        edges.select(F.explode(F.array("a", "b")))
    )
    return edges.union(all_urls.select("url", normalize_url(F.col("url")))).filter(
        F.col("a") != F.col("b")
    )


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching `rule` and its `verdict` for each `url` that matches at least one rule.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest `host + path`
    takes precedence, and allow rules win ties. Rules are joined on host suffixes, so there may be any number of them.
    """
    rules = rules.select(
        F.lower("host").alias("domain"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    url_parts = urls.select(
        "url",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    domains = F.array_distinct(
        F.array(
            [
                F.substring_index("host", ".", -count)
                for count in range(1, max_labels + 1)
            ]
        )
    )
    candidates = splittable_join(
        url_parts.withColumn("domain", F.explode(domains)), rules, ["domain"]
    )
    matches = candidates.filter(F.startswith("path", "prefix")).withColumn(
        "rule", F.concat("domain", "prefix")
    )
    ranked = matches.withColumns(
        {"length": F.length("rule"), "allows": F.col("verdict") == ALLOW}
    )
    return max_row_per_key(
        ranked, ["url"], ["length", "allows", "rule"], ["verdict"]
    ).select("url", "rule", "verdict")


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule`, `verdict`, `url`, `alias_group` and `blocked_by`.

    `alias_group` is the lexicographically smallest URL in the group. `blocked_by` is the smallest blocked alias, set
    only when it determined the verdict. A URL that is null or has no `://` has an empty host and path, no rule and no
    alias, and is allowed.

    Args:
        pages: Crawled pages. Canonical links and meta refresh redirects are parsed from `html`.
        rules: Allow and block rules with schema `RULE_SCHEMA`.
        redirects: The crawl's HTTP redirects, from `url` to an absolute `location`. Chains and loops are supported.
    """
    parsed_pages = materialize(
        _with_alias_targets(pages).withColumn("row", F.monotonically_increasing_id())
    )
    components = connected_components(
        _build_alias_edges(parsed_pages, redirects)
    ).withColumnRenamed("node", "url")
    all_urls = components.unionByName(
        parsed_pages.select(null_to_empty("url").alias("url"), "row"),
        allowMissingColumns=True,
    )
    component = F.coalesce(F.max("component"), "url").alias("component")
    urls = materialize(
        all_urls.groupBy("url").agg(component, collect_salts("row").alias("rows"))
    )
    urls_with_rules = materialize(
        urls.join(match_url_rules(urls, rules), "url", "left")
    )
    alias_groups = urls_with_rules.groupBy("component").agg(
        F.min("url").alias("alias_group"),
        F.min(F.when(F.col("verdict") == BLOCK, F.col("url"))).alias("blocked_by"),
        collect_salts("url"),
    )
    verdicts = salted_join(
        urls_with_rules, alias_groups, ["component"], "url"
    ).withColumnsRenamed({"rows": SALTS, "url": "address"})
    return salted_join(
        parsed_pages.withColumn("address", null_to_empty("url")),
        verdicts,
        ["address"],
        "row",
    ).select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce(
            "verdict", F.when(F.isnull("blocked_by"), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        "url",
        "alias_group",
        F.when(F.isnull("rule"), F.col("blocked_by")).alias("blocked_by"),
    )

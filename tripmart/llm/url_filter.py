"""Block and allow lists for web pages, carried over to the pages' other addresses.

Redirects and canonical links say that two addresses lead to the same page.
Addresses linked so, directly or over others, form a component; a page that no
rule names is blocked if a rule blocks an address in its component, unless a rule
allows one there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import components, written

#: Address parameters that only say where a visit came from.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"


def host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    found = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """The address without scheme, fragment, tracking parameters and trailing slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^({TRACKING})=")))
    return F.concat(F.lit("//"), host(url), F.regexp_replace(path(url), "/+$", ""), F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def resolve(target: Column, base: Column) -> Column:
    """The full address that a link's target stands for on a page with the address ``base``; null for an empty one or one without a host, as in mailto:."""
    root = F.regexp_extract(base, "(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(path(base), "(?s)^.*/", 0)
    place, rest = F.regexp_extract(target, "(?s)^[^?#]*", 0), F.regexp_extract(target, "(?s)[?#].*$", 0)
    full = F.when(place.startswith("/"), place).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), place))
    # The first part is the empty one before the leading slash, which .. can't remove.
    up = lambda parts: F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(1)))
    step = lambda parts, x: F.when(x == ".", parts).when(x == "..", up(parts)).otherwise(F.concat(parts, F.array(x)))
    plain = F.array_join(F.aggregate(F.split(full, "/"), F.array().cast("array<string>"), step), "/")
    return (
        F.when(target == "", None)
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, "(?s)^(.*?:)//", 1), target))
        .when(target.startswith("#"), base)
        .when(target.startswith("?"), F.concat(root, path(base), target))
        .otherwise(F.concat(root, plain, rest))
    )


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Pairs of addresses of the same page: canonical links and refreshes in the pages, and each address with its canonical form.

    Relative targets count from the page's ``<base>`` if it has one, else from its own address.
    """
    url, html = F.col(url_column), F.col(html_column)
    link = F.regexp_extract(html, r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    stated = F.regexp_extract(html, r"""(?i)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    base = F.coalesce(resolve(stated, url), url)
    targets = F.array(canonical(url), *(F.when(x.isNotNull(), canonical(x)) for x in (resolve(link, base), resolve(refresh, base))))
    links = pages.where(url.contains("://")).select(url.alias("a"), F.explode(targets).alias("b"))
    return links.where("b is not null")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """A verdict for each page: ``id, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict`` (allow or block); a rule fits its host
    and all subdomains where the address's path starts with the rule's, and the
    longest fitting rule decides; of several verdicts for one rule allow wins.
    ``links`` has two columns with addresses of the same page.  A page without
    a fitting rule is blocked only if its component has a blocked address and no
    allowed one, crawled or not.  Rules can be many: they are joined by host, and only a table
    that the planner knows to be small is broadcast.
    """
    url = F.col(url_column)
    rows = pages.select(F.col(id_column).alias("id"), url.alias("url"), host(url).alias("host"), path(url).alias("path"))
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    # Rules also decide about addresses that are only known from links; canonical ones have no scheme.
    groups = components(links).withColumnRenamed("node", "url")
    full = F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))
    groups = written(groups.select("url", "component", host(full).alias("host"), path(full).alias("path")), "address-groups")
    places = rows.select("host", "path").union(groups.select("host", "path")).where("host <> ''").distinct()
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("rule_verdict") == "allow").alias("allowed"), rule.alias("rule")))
    judged = places.select("host", "path", F.explode(above).alias("rule_host")).join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    judged = judged.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.allowed")
    judged = written(judged, "judged-places")
    rows = written(rows.join(judged, ["host", "path"], "left"), "judged-pages")

    blocked = groups.join(judged, ["host", "path"]).groupBy("component").agg(F.max("allowed").alias("any_allowed")).where("not any_allowed")
    blocked = groups.join(written(blocked, "blocked-groups"), "component", "left_semi").select("url", F.lit(True).alias("alias_blocked"))
    open_rows = rows.where("rule is null").join(blocked, "url", "left")
    columns = ["id", "host", "path", "rule"]
    return (
        rows.where("rule is not null")
        .select(*columns, F.when(F.col("allowed"), "allow").otherwise("block").alias("verdict"))
        .union(open_rows.select(*columns, F.when(F.col("alias_blocked"), "block").otherwise("allow").alias("verdict")))
    )

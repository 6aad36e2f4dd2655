"""URL filters: listed host and path rules first, learnt path templates for all other URLs.

The paths of each host form a tree.  Segments that vary from URL to URL (numbers, long codes, and words
that are rare among the host's URLs) become wildcards, so a few templates cover a host.  Each template
has a purity: the share of its labelled URLs that are to be blocked, smoothed towards the template above
it.  Branches whose purity doesn't differ significantly from their siblings' are merged with them.  URLs
of templates with a purity of at least ``BLOCK`` are blocked.  Labels come from the listed rules and, for all
other URLs, from the text of their pages, so every host has some.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.sources.shared import keep

LEAST_SHARE, LEAST_URLS = 0.05, 3  # a word is constant if so many of the host's URLs have it there
SMOOTHING, PRIOR = 4.0, 0.2
SIGNIFICANT = 1.96
BLOCK = 0.8
SYMBOLS = "#*$%|<>"
JUNK_SHARE = 0.05  # of a page's visible characters

Rule = tuple[str, str, str]  # verdict, host, path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def is_junk(html: Column) -> Column:
    """Whether a page's visible text is full of symbols; null for a page without text."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|\s+", "")
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.try_divide(symbols, F.length(text)) > JUNK_SHARE


def _listed(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def _templates(urls: DataFrame) -> DataFrame:
    """Add ``template``, the list of constant segments and wildcards, to rows with host and path."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    fixed = F.transform(segments, lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > 40), "*").otherwise(s))
    urls = urls.withColumn("segments", fixed)
    places = urls.select("host", F.posexplode("segments").alias("place", "segment"))
    counts = places.groupBy("host", "place", "segment").agg(F.count("*").alias("n"))
    totals = counts.groupBy("host", "place").agg(F.sum("n").alias("total"))
    # At most 1 / LEAST_SHARE words per host and place.
    constant = counts.join(totals, ["host", "place"]).where((F.col("n") >= LEAST_URLS) & (F.col("n") >= LEAST_SHARE * F.col("total")))
    constant = constant.groupBy("host").agg(F.collect_list(F.concat_ws("/", "place", "segment")).alias("constant"))
    known = F.coalesce("constant", F.array().cast("array<string>"))
    template = F.transform("segments", lambda s, i: F.when(F.array_contains(known, F.concat_ws("/", i.cast("string"), s)), s).otherwise("*"))
    return urls.join(constant, "host", "left").withColumn("template", template).drop("segments", "constant")


def _purities(urls: DataFrame) -> DataFrame:
    """The purity of every template of every host, from rows with host, template and ``label`` (1: block)."""
    leaves = urls.groupBy("host", "template").agg(F.count("label").alias("labelled"), F.coalesce(F.sum("label"), F.lit(0)).alias("blocked"))
    branches = keep(leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("template")))).withColumn("branch", F.slice("template", F.lit(1), F.col("depth"))))
    totals = branches.groupBy("host", "branch").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    path = branches.select("host", "template", "branch", "depth").join(totals, ["host", "branch"])
    path = path.groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct("depth", "labelled", "blocked"))).alias("path"))

    def smoothed(node: Column, above: Column) -> Column:
        return (node["blocked"] + SMOOTHING * above) / (node["labelled"] + SMOOTHING)

    def step(above: Column, node: Column) -> Column:
        """From a branch's purity to that of the next branch on the path to a template."""
        # Two-proportion test of a branch against its siblings together.
        siblings, pooled = above["labelled"] - node["labelled"], F.try_divide(above["blocked"], above["labelled"])
        gap = F.abs(F.try_divide(node["blocked"], node["labelled"]) - F.try_divide(above["blocked"] - node["blocked"], siblings))
        error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), node["labelled"]) + F.try_divide(F.lit(1), siblings)))
        differs = F.coalesce(gap > SIGNIFICANT * error, F.lit(False))
        # A branch of its own, or one without labelled URLs, isn't judged by its siblings alone.
        alone = smoothed(node, (above["purity"] + PRIOR) / 2)
        purity = F.when(differs | (node["labelled"] == 0), alone).otherwise(above["purity"])
        return F.struct(purity.alias("purity"), node["labelled"].alias("labelled"), node["blocked"].alias("blocked"))

    root = F.element_at("path", 1)
    root = F.struct(smoothed(root, F.lit(PRIOR)).alias("purity"), root["labelled"].alias("labelled"), root["blocked"].alias("blocked"))
    purity = F.aggregate(F.slice("path", F.lit(2), F.size("path")), root, step, lambda last: last["purity"])
    return path.select("host", "template", purity.alias("purity"))


def judge(pages: DataFrame, rules: Sequence[Rule], bad: Column | None = None) -> DataFrame:
    """Judge every row's ``url``: page_id, host, path, rule, verdict, template and purity.

    The longest rule that fits decides; templates decide all other URLs.  The labelled examples for the
    templates are the URLs that rules decide and those where ``bad`` (is this page to be blocked?) is not
    null.  A null URL, or one without ``://``, has an empty host and path.  Repeated rows are judged one by one.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    bad = F.lit(None).cast("boolean") if bad is None else bad
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), bad.alias("bad"))
    rule, verdict = _listed(rules)
    urls = urls.withColumns({"rule": rule, "listed": verdict})
    urls = urls.withColumn("label", F.coalesce(F.col("listed") == "block", "bad").cast("int")).drop("bad")
    urls = keep(_templates(urls))
    learnt = F.when(F.col("purity") >= BLOCK, "block").otherwise("allow")
    return urls.join(_purities(urls), ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", learnt).alias("verdict"), F.concat_ws("/", "template").alias("template"), "purity"
    )

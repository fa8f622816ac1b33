"""URL filtering by rules first and by the labelled quality of path templates otherwise.

The paths of each host form a tree of segments. Segments that vary from page to page become
wildcards, and at every node, branches whose labels do not differ beyond chance share their labels.
A page is blocked when the good share of its template, smoothed towards that of all pages,
is too low.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.arrow_text import stored
from quarry.llm.phrase_index import LOWER, UPPER

#: A node's segments vary if it has so many and each has less than REPEATS distinct paths on average.
VARIETY, REPEATS = 10, 5
#: Weight of all pages' good share against a template's own labels, in labels.
SMOOTHING = 10.0
#: Standard errors that a branch's good labels may lie from what its siblings' share predicts and still join them.
SIMILAR = 2.0
ALLOW, BLOCK = "allow", "block"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none fits.

    A rule such as ``example.org/blog/`` fits the host and its subdomains if the path
    starts like the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules.items(), key=lambda r: (len(r[0]), r[0].index("/"))):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _join_nodes(rows: DataFrame, nodes: DataFrame, n_paths: int) -> DataFrame:
    """Rows with their nodes' columns. Nodes with over a thousandth of all paths, fewer than a thousand, are broadcast."""
    node = ["host", "steps"]
    large = F.broadcast(nodes.where(F.col("paths") > n_paths / 1000))
    small = nodes.where(F.col("paths") <= n_paths / 1000)
    return rows.join(large, node).unionByName(rows.join(large.select(*node), node, "left_anti").join(small, node))


def path_templates(paths: DataFrame) -> DataFrame:
    """Each distinct (host, segments) with its ``steps`` down the tree, built level by level.

    Pages are not counted, so copies of a page change no template. The last step is empty for a path
    that ends at a node, and holds all further segments where a node has a single path. Segments
    that all paths of a node share make one step, so a long common path is one level.
    """
    rows = stored(paths.select("host", "segments", F.array().cast("array<string>").alias("steps"), F.lit(0).alias("at")), "path-templates")
    n_paths, placed = rows.count(), []
    rest = F.slice("segments", F.col("at") + 1, F.greatest(F.size("segments") - F.col("at"), F.lit(0)))
    while True:
        rows = rows.withColumn("rest", rest)
        # Segments are counted before they meet at their node, so a large host is small here.
        seen = (rows.groupBy("host", "steps", F.get("rest", F.lit(0)).alias("segment"))
                .agg(F.count("*").alias("n"), F.min("rest").alias("low"), F.max("rest").alias("high")))
        nodes = seen.groupBy("host", "steps").agg(
            F.count("segment").alias("kinds"), F.sum(F.when(F.col("segment").isNotNull(), F.col("n"))).alias("further"), F.sum("n").alias("paths"),
            F.min("low").alias("low"), F.max("high").alias("high"))
        # All paths of a node share what its first and last one share.
        apart = F.array_position(F.zip_with("low", "high", lambda a, b: ~a.eqNullSafe(b)), True)
        shared = F.when(apart > 0, apart - 1).otherwise(F.least(F.size("low"), F.size("high"))).cast("int")
        nodes = nodes.select("host", "steps", "paths", ((F.col("kinds") >= VARIETY) & (F.col("further") < REPEATS * F.col("kinds"))).alias("varied"), shared.alias("shared"))
        ended, single = F.size("rest") == 0, F.col("paths") == 1
        taken = F.when(single, F.size("rest")).otherwise(F.greatest("shared", F.lit(1)))
        step = F.when(ended, "").when(F.col("varied"), "/*").otherwise(F.concat(F.lit("/"), F.array_join(F.slice("rest", 1, taken), "/")))
        rows = stored(_join_nodes(rows, nodes, n_paths).select(
            "host", "segments", F.array_append("steps", step).alias("steps"), (F.col("at") + taken).alias("at"), (ended | single).alias("ends")), "path-templates")
        placed.append(rows.where("ends").select("host", "segments", "steps"))
        rows = rows.where("NOT ends").drop("ends")
        if rows.isEmpty():
            return reduce(DataFrame.unionAll, placed)


def template_purity(labelled: DataFrame) -> DataFrame:
    """The smoothed good share of every template (host and steps) from pages with ``good`` (0 to 1, or null).

    From the leaves up, the branches of each node whose labels lie within chance of all its
    branches' joint share become one branch, which is then compared with the node's siblings.
    Every template has the share of the largest branch that it became part of.
    """
    own = stored(labelled.groupBy("host", F.col("steps").alias("node")).agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).cast("double").alias("good")), "template-labels")
    n, good, depth = own.agg(F.sum("n"), F.sum("good"), F.max(F.size("node"))).first()
    overall = good / n if n else 1.0
    purity = (F.col("good") + SMOOTHING * overall) / (F.col("n") + SMOOTHING)
    levels, joined = [], None
    for level in range(depth or 0, 0, -1):
        branches = own.where(F.size("node") == level).withColumn("leaf", F.lit(True))
        if joined is not None:
            branches = branches.unionByName(joined.withColumn("leaf", F.lit(False)))
        branches = branches.withColumn("parent", F.slice("node", 1, level - 1))
        share = branches.groupBy("host", "parent").agg((F.sum("good") / F.nullif(F.sum("n"), F.lit(0))).alias("share"))
        expected = F.col("n") * F.col("share")
        # One label more or less never sets a branch apart, however small it is.
        similar = F.abs(F.col("good") - expected) <= 1 + SIMILAR * F.sqrt(expected * (1 - F.col("share")))
        levels.append(stored(branches.join(share, ["host", "parent"]).withColumn("joins", F.coalesce(similar, F.lit(True))).drop("share"), "url-branches"))
        joined = levels[-1].where("joins").groupBy("host", F.col("parent").alias("node")).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    if joined is None:
        return own.select("host", F.col("node").alias("steps"), purity.alias("purity"))
    above, found = joined.select("host", F.col("node").alias("parent"), purity.alias("above")), []
    for branches in reversed(levels):
        settled = F.when(F.col("joins"), F.col("above")).otherwise(purity).alias("purity")
        judged = stored(branches.join(above, ["host", "parent"], "left").select("host", "node", "leaf", settled), "branch-purity")
        found.append(judged.where("leaf").select("host", F.col("node").alias("steps"), "purity"))
        above = judged.where("NOT leaf").select("host", F.col("node").alias("parent"), F.col("purity").alias("above"))
    return reduce(DataFrame.unionAll, found)


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], least_purity: float = 0.5) -> DataFrame:
    """A verdict for every page: its longest rule's, else by the purity of its template.

    ``pages`` holds page_id and url, ``labels`` page_id and good (0, 1 or null; several
    labels of one page are averaged). Returns page_id, host, path, rule, verdict, template and
    purity. A url that is null or has no ``://`` has an empty host and path and is judged as
    a host of its own; repeated rows each keep their row.
    """
    host, path = url_parts("url")
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    pages = stored(pages.select("page_id", host.alias("host"), path.alias("path"), segments.alias("segments")), "page-urls")
    placed = pages.join(path_templates(pages.select("host", "segments").distinct()), ["host", "segments"])
    good = labels.groupBy("page_id").agg(F.avg("good").alias("good"))
    purity = template_purity(placed.join(good, "page_id", "left"))
    rule, verdict = matching_rule(rules)
    by_template = F.when(F.col("purity") < least_purity, BLOCK).otherwise(ALLOW)
    return placed.join(purity, ["host", "steps"]).select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_template).alias("verdict"), F.array_join("steps", "").alias("template"), "purity")

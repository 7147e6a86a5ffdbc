"""Allow or block web pages by their URLs.

Host and path rules decide first. The URLs they decide are labelled examples
for the rest: per host, paths form a tree of templates in which segments that
vary from page to page become wildcards. Sibling templates whose blocked share
does not differ significantly from their common one are merged, and a template
is rejected if its smoothed share of blocked examples is high enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.session import work_dir

TREE_DEPTH = 3             # path segments with a level of their own; the rest belongs to the last one
LITERAL_SHARE = 0.02       # a segment is kept if it is on this share of its parent's pages
VARIABLE_SHARE = 0.5       # a level with more distinct segments than this share of its pages is all wildcards
PRIOR_PAGES = 5            # allowed pages added to every template's examples
REJECT_SHARE = 0.5
SIMILAR_DEVIATIONS = 2.0   # siblings within so many standard deviations of their common share are merged

Rule = tuple[str, str, str]        # host, start of the path, verdict


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text from the end of the host to the next ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null.

    A rule fits its host and all subdomains if the path starts with the
    rule's. Of equally long rules the first wins.
    """
    fitting = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                      F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
               for name, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fitting)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Return (page_id, host, path, rule, verdict, template, blocked_share) for every page.

    ``verdict`` is ``allow`` or ``block``: the longest fitting rule's, else
    the template's. ``rule`` is null where no rule fits. A null URL or one
    without a scheme has an empty host and path. A template's share is smoothed
    towards allowing, so templates without labelled pages are allowed.
    Repeated rows stay repeated; an empty table gives no rows.
    """
    work_dir(pages.sparkSession)
    url = F.col(url_col)
    split = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    judged = split.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "found.rule", F.col("found.verdict").alias("known"),
        F.split(F.substring("path", F.lit(2), F.length("path")), "/").alias("segments"),
        F.col("host").alias("parent"), F.col("host").alias("template")).checkpoint()
    for level in range(TREE_DEPTH):
        judged = _next_level(judged, level).checkpoint()

    labelled = F.count("known")
    blocked = F.count(F.when(F.col("known") == "block", 1))
    shares = _merged_shares(judged.groupBy("parent", "template").agg(labelled.alias("labelled"),
                                                                    blocked.alias("blocked"))).checkpoint()
    return judged.join(shares, "template").select(
        "page_id", "host", "path", "rule",
        F.coalesce("known", F.when(F.col("blocked_share") >= REJECT_SHARE, "block").otherwise("allow")).alias("verdict"),
        "template", "blocked_share")


def _next_level(pages: DataFrame, level: int) -> DataFrame:
    """Extend every page's template by one segment, as it is if frequent, else as a wildcard."""
    pages = pages.withColumn("segment", F.get("segments", F.lit(level)))
    children = pages.filter("segment is not null").groupBy("template", "segment").agg(F.count(F.lit(1)).alias("n"))
    parents = children.groupBy("template").agg(F.sum("n").alias("pages"), F.count(F.lit(1)).alias("distinct"))
    literal = (children.join(parents, "template")
               .filter((F.col("n") >= LITERAL_SHARE * F.col("pages"))
                       & (F.col("distinct") <= VARIABLE_SHARE * F.col("pages")))
               .select("template", "segment", F.lit(True).alias("literal")).checkpoint())
    name = F.when(F.col("literal"), F.col("segment")).otherwise("*")
    return pages.join(literal, ["template", "segment"], "left").select(
        "page_id", "host", "path", "rule", "known", "segments",
        F.when(F.col("segment").isNull(), F.col("parent")).otherwise(F.col("template")).alias("parent"),
        F.when(F.col("segment").isNull(), F.col("template"))
        .otherwise(F.concat_ws("/", "template", name)).alias("template"))


def _merged_shares(templates: DataFrame) -> DataFrame:
    """(template, blocked_share), similar siblings counted together."""
    common = templates.groupBy("parent").agg(
        (F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).alias("common"))
    spread = F.sqrt(F.col("labelled") * F.col("common") * (1 - F.col("common")))
    similar = (F.col("labelled") > 0) & (
        F.abs(F.col("blocked") - F.col("labelled") * F.col("common")) <= SIMILAR_DEVIATIONS * spread)
    branches = templates.join(common, "parent").withColumn(
        "branch", F.when(similar, F.concat("parent", F.lit("/~"))).otherwise(F.col("template"))).checkpoint()
    shares = branches.groupBy("branch").agg(
        (F.sum("blocked") / (F.sum("labelled") + PRIOR_PAGES)).alias("blocked_share"))
    return branches.join(shares, "branch").select("template", "blocked_share")

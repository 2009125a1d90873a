"""URL verdicts from host rules and, where no rule fits, from a tree of path templates.

Each host has a tree whose nodes are path prefixes.  Variable segments
(numbers, long hexadecimal ids, values that neither a host nor other hosts
repeat) become wildcards.  Sibling branches whose share of blocked pages does not differ
beyond chance are merged and judged together.  A page is blocked when the
smoothed share of blocked pages among the labelled ones in its template is at
least one half: every node leans on its parent, and a host's root on what the
same template has on all other hosts, so hosts without labels are judged too.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


HOST_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

#: A segment is a wildcard unless so many pages of its host, or so many hosts, share it at one depth.
SUPPORT = 3
HOSTS = 10
#: Labelled pages that a parent's share counts for.
SMOOTHING = 4.0
#: Standard errors within which a branch is taken to be like its siblings.
LIKE_SIBLINGS = 2.0

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """page_id, host (A-Z in lower case) and path; both empty for a null url or one without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.select("page_id",
                        F.translate(F.regexp_extract(url, URL, 1), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
                        F.regexp_extract(url, URL, 2).alias("path"))


def best_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null without one."""
    found = [F.lit(None).cast("struct<rule:string,verdict:string>")]
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found.insert(-1, F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*found)


def path_shape(path: Column) -> Column:
    """Path segments, numbers and long hexadecimal ids replaced by ``*`` (an ending such as .html stays)."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.regexp_replace(s, r"^(\d+|(?=[^.]*\d)[0-9a-fA-F-]{8,})(?=$|\.)", "*"))


def _with_templates(shapes: DataFrame) -> DataFrame:
    """Adds ``template``: the shape, with segments that are hardly repeated replaced by ``*``."""
    segments = shapes.select("host", "shape", "pages", F.posexplode("shape").alias("depth", "segment"))
    seen = segments.groupBy("host", "depth", "segment").agg(F.sum("pages").alias("seen"))
    shared = (seen.groupBy("depth", "segment").agg(F.count("*").alias("hosts")).filter(F.col("hosts") >= HOSTS)
              .withColumn("common", F.lit(True)).drop("hosts"))
    repeated = seen.filter(F.col("seen") >= SUPPORT).drop("seen").withColumn("repeated", F.lit(True))
    templates = (
        segments.join(repeated, ["host", "depth", "segment"], "left").join(shared, ["depth", "segment"], "left")
        .withColumn("segment", F.when(F.coalesce("repeated", "common"), F.col("segment")).otherwise("*"))
        .groupBy("host", "shape").agg(F.sort_array(F.collect_list(F.struct("depth", "segment")))["segment"].alias("template"))
    )
    return (shapes.join(templates, ["host", "shape"], "left")
            .withColumn("template", F.coalesce("template", F.array().cast("array<string>"))))


def template_scores(shapes: DataFrame) -> DataFrame:
    """host, shape, template and blocked_share from rows of (host, shape, pages, labelled, blocked)."""
    templated = _with_templates(shapes)
    prefixes = F.transform(F.sequence(F.lit(0), F.size("template")),
                           lambda n: F.struct(n.alias("depth"), F.slice("template", 1, n).alias("node")))
    nodes = (
        templated.select("host", "labelled", "blocked", F.inline(prefixes))
        .groupBy("host", "depth", "node").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
        .withColumn("parent", F.when(F.col("depth") > 0, F.slice("node", 1, F.col("depth") - 1)))
    )
    total = nodes.groupBy("host", "parent").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    share = F.try_divide("all_blocked", "all_labelled")
    error = F.sqrt(share * (1 - share) / F.col("labelled"))
    alike = F.coalesce(F.abs(F.col("blocked") / F.nullif("labelled", F.lit(0)) - share) <= LIKE_SIBLINGS * error, F.lit(True))
    compared = (nodes.join(total, (nodes["host"] == total["host"]) & nodes["parent"].eqNullSafe(total["parent"]), "left")
                .select(nodes["*"], alike.alias("alike")))
    merged = compared.groupBy("host", "parent", "alike").agg(F.sum("labelled").alias("m_labelled"), F.sum("blocked").alias("m_blocked"))
    branches = compared.alias("n").join(
        merged.alias("m"), (F.col("n.host") == F.col("m.host")) & F.col("n.parent").eqNullSafe(F.col("m.parent"))
        & F.col("n.alike") & F.col("m.alike"), "left",
    ).select("n.host", "n.depth", "n.node", F.coalesce("m_labelled", "labelled").alias("labelled"),
             F.coalesce("m_blocked", "blocked").alias("blocked"))
    everywhere = nodes.groupBy("node").agg(F.sum("labelled").alias("any_labelled"), F.sum("blocked").alias("any_blocked"))
    chain = (
        templated.select("host", "shape", "template", F.inline(prefixes))
        .join(branches, ["host", "depth", "node"]).join(everywhere, "node")
        .groupBy("host", "shape", "template")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "labelled", "blocked", "any_labelled", "any_blocked"))).alias("chain"))
    )

    def leaning(labelled: str, blocked: str):
        return lambda above, n: (n[blocked] + SMOOTHING * above) / (n[labelled] + SMOOTHING)

    prior = F.aggregate("chain", F.lit(0.5), leaning("any_labelled", "any_blocked"))
    return chain.withColumn("prior", prior).select(
        "host", "shape", "template", F.aggregate("chain", F.col("prior"), leaning("labelled", "blocked")).alias("blocked_share"))


def url_verdicts(pages: DataFrame, rules: Sequence[Rule] = HOST_RULES) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule, verdict, template and blocked_share.

    The verdict is that of the longest fitting rule; pages that a rule decides are
    the labels from which templates learn to judge the others (rule is null there).
    Urls that are null or have no ``://`` share the template of an empty path.
    """
    parsed = with_host_and_path(pages)
    judged = (parsed.withColumn("by_rule", best_rule(rules, F.col("host"), F.col("path")))
              .withColumn("shape", path_shape(F.col("path"))))
    shapes = judged.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("by_rule").alias("labelled"),
        F.count_if(F.col("by_rule.verdict") == "block").alias("blocked"))
    method = F.when(F.col("blocked_share") >= 0.5, "block").otherwise("allow")
    return judged.join(template_scores(shapes), ["host", "shape"]).select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", method).alias("verdict"), F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        "blocked_share")


def pages_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the urls of all pages of a tables folder."""
    return url_verdicts(spark.read.parquet(f"{tables}/pages.parquet"))

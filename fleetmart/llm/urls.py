"""Allow or block web pages by host rules, and the rest by rules mined from URLs with a known verdict.

Given rules name a host and the start of a path. URLs that none of them fits are
judged by association rules: frequent combinations of URL parts that nearly
always come with the same verdict among the URLs already judged. An index from
each rule's rarest part finds the rules to try for a URL. The surest fitting rule
decides; at equal confidence and support, ``block`` wins. A URL that no rule fits
is allowed.

A null URL, or one without ``://``, has an empty host and path and is allowed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Verdicts by host and start of path. A rule holds for the host and all hosts below it; the longest one wins.
HOST_RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)
LEAST_SUPPORT = 0.002
LEAST_CONFIDENCE = 0.9
#: Parts, or groups of parts that always come together, that a mined rule combines at most.
MOST_PARTS = 3


@dataclass(frozen=True)
class MinedRule:
    """URL parts, rarest first, that come with ``verdict`` in a share ``confidence`` of the cases."""

    parts: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII letters in lower case) and ``path`` of ``url``."""
    rest = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END")
    return (pages.withColumn("host", F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1),
                                                 "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
            .withColumn("path", F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)))


def with_host_rule(pages: DataFrame, rules: tuple[tuple[str, str], ...] = HOST_RULES) -> DataFrame:
    """Add the longest of ``rules`` that fits ``host`` and ``path`` as ``rule``, and its verdict as ``ruled``."""
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):  # the last that fits is the longest
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, ruled = F.when(fits, text).otherwise(rule), F.when(fits, verdict).otherwise(ruled)
    return pages.withColumn("rule", rule).withColumn("ruled", ruled)


def url_parts() -> Column:
    """The distinct parts of a URL: host labels and path segments, with digits written as ``0``."""
    parts = [F.transform(F.split(F.col("host"), r"\."), lambda x: F.concat(F.lit("host:"), x)),
             F.transform(F.split(F.col("path"), "/"), lambda x: F.concat(F.lit("path:"), x))]
    plain = F.transform(F.concat(*parts), lambda x: F.regexp_replace(x, "[0-9]+", "0"))
    return F.array_distinct(F.filter(plain, lambda x: ~x.endswith(":")))


def merged_parts(judged: DataFrame, least: float) -> list[list[str]]:
    """The parts that at least ``least`` rows of ``judged`` have; those that occur in exactly the same rows are one group.

    FP-growth lists every combination of frequent parts, so a long path that many URLs share would give
    two to the power of its length. There are no more groups than a URL has parts, divided by the support.
    """
    row = F.xxhash64("parts").cast("decimal(20,0)")
    found = (judged.select(row.alias("row"), F.explode("parts").alias("part")).groupBy("part")
             .agg(F.count("*").alias("count"), F.sum("row").cast("string").alias("rows")).where(F.col("count") >= least)
             .groupBy("count", "rows").agg(F.sort_array(F.collect_list("part")).alias("group")))
    return sorted(r["group"] for r in found.collect())


def mine_rules(judged: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> list[MinedRule]:
    """Mine rules from ``judged`` (parts, verdict).

    Parts that always come together count as one. A rule is dropped if one with fewer of its parts is
    as sure of the same verdict. The number of frequent combinations, and so of rules, depends on
    ``support`` and the variety of URLs, not on the number of rows.
    """
    mark = "verdict:"
    groups = {group[0]: group for group in merged_parts(judged, support * judged.count())}
    if not groups:
        return []
    baskets = judged.select(F.concat(F.array_intersect("parts", F.from_json(F.lit(json.dumps(list(groups))), "array<string>")),
                                     F.array(F.concat(F.lit(mark), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = (model.associationRules
             .where(F.col("consequent")[0].startswith(mark) & (F.size("antecedent") <= MOST_PARTS)
                    & ~F.exists("antecedent", lambda x: x.startswith(mark))).collect())
    often = {r["items"][0]: r["freq"] for r in model.freqItemsets.where(F.size("items") == 1).collect()}
    kept: dict[tuple[frozenset, str], MinedRule] = {}
    for r in sorted(rules, key=lambda r: (len(r["antecedent"]), sorted(r["antecedent"]))):
        parts, verdict = frozenset(r["antecedent"]), r["consequent"][0].removeprefix(mark)
        if not any(known < parts and to == verdict and rule.confidence >= r["confidence"]
                   for (known, to), rule in kept.items()):
            order = sorted(parts, key=lambda x: (often[x], x))
            kept[parts, verdict] = MinedRule(tuple(p for first in order for p in groups[first]), verdict, r["confidence"], r["support"])
    return list(kept.values())


def mined_verdict(rules: list[MinedRule]) -> Column:
    """The verdict of the surest of ``rules`` whose parts are all in the column ``parts``; null if none fits."""
    index: dict[str, list[dict]] = {}
    for r in rules:
        index.setdefault(r.parts[0], []).append(
            {"parts": list(r.parts), "sure": r.confidence, "support": r.support, "verdict": r.verdict})
    rule = "struct<parts:array<string>,sure:double,support:double,verdict:string>"
    known = F.from_json(F.lit(json.dumps(index)), f"map<string,array<{rule}>>")
    tried = F.flatten(F.filter(F.transform("parts", lambda x: F.element_at(known, x)), lambda x: x.isNotNull()))
    fitting = F.filter(tried, lambda r: F.size(F.array_except(r["parts"], F.col("parts"))) == 0)
    return F.array_max(F.transform(fitting, lambda r: F.struct(r["sure"], r["support"], r["verdict"])))["verdict"]


def judge(pages: DataFrame, rules: tuple[tuple[str, str], ...] = HOST_RULES) -> DataFrame:
    """Add ``host``, ``path``, the host ``rule`` that fits and the ``verdict`` to ``pages`` (url)."""
    known = with_host_rule(with_host_and_path(pages), rules).withColumn("parts", url_parts())
    mined = mine_rules(known.where("ruled is not null").select("parts", F.col("ruled").alias("verdict")))
    verdict = F.coalesce("ruled", mined_verdict(mined), F.lit(ALLOW))
    return known.withColumn("verdict", verdict).drop("parts", "ruled")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, fitting host rule and verdict of every page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict")

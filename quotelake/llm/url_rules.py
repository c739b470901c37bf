"""Allowing and blocking pages by their addresses.

Written rules decide first.  They also label pages, and FP-growth mines from
those labels which combinations of address parts go with a verdict.  Mined
rules that are frequent and sure enough decide the pages no written rule
covers; an index by each rule's rarest part finds them without comparing every
page with every rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.storage import kept

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    bare = F.regexp_extract(rest, r"(?s)^[^?#]*", 0)
    host = F.regexp_extract(bare, r"(?s)^[^/]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.substring(bare, F.length(host) + 1, F.length(bare))


def written_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule (verdict, host, path prefix) that fits, as text, and its verdict; null if none does."""
    rule = verdict = None
    for what, rule_host, rule_path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = (F if rule is None else rule).when(fits, rule_host + rule_path)
        verdict = (F if verdict is None else verdict).when(fits, what)
    missing = F.lit(None).cast("string")
    return (missing, missing) if rule is None else (rule, verdict)


def address_parts(host: Column, path: Column) -> Column:
    """What mined rules can speak of: top-level domain, site, subdomain, first folder, and kind of last path part."""
    names = F.split(host, r"\.")
    part = lambda kind, value: F.when(F.length(value) > 0, F.concat(F.lit(f"{kind}:"), value))
    last = F.regexp_extract(path, r"[^/]*$", 0)
    return F.array_compact(F.array_distinct(F.array(
        part("top", F.element_at(names, -1)),
        part("site", F.when(F.size(names) > 1, F.array_join(F.slice(names, -2, 2), "."))),
        part("under", F.when(F.size(names) > 2, names[0])),
        part("folder", F.regexp_extract(path, r"^/([^/]*)/", 1)),
        part("page", F.when(last.rlike(r"^[0-9]+$"), "number").when(last.contains("."), F.regexp_extract(last, r"(\.[^.]*)$", 1))),
    )))


def mine_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Rules (parts, verdict, confidence, support, rarest) from rows of (parts, verdict).

    FP-growth runs over all rows; a rule holds in at least ``min_support`` of
    them and is right in at least ``min_confidence`` of those where it
    applies.  A longer rule is pruned unless it is surer than every shorter
    rule inside it with the same verdict.  At most 1/min_support parts are
    frequent and a row has at most five, which bounds the number of rules.
    """
    baskets = labelled.select(F.array_append("parts", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("parts"), F.regexp_extract(F.col("consequent")[0], "^verdict:(.*)", 1).alias("verdict"),
        "confidence", "support").where("verdict != '' and not exists(parts, x -> x like 'verdict:%')")
    counts = (model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("part"), "freq"))
    rarest = (rules.select("parts", "verdict", F.explode("parts").alias("part")).join(counts, "part")
              .groupBy("parts", "verdict").agg(F.min_by("part", F.struct("freq", "part")).alias("rarest")))
    rules = kept(rules.join(rarest, ["parts", "verdict"]), "url-rules")
    inner = rules.select(F.col("parts").alias("inner"), "verdict", F.col("confidence").alias("sure"), F.col("rarest").alias("part"))
    weaker = (rules.withColumn("part", F.explode("parts")).join(inner, ["part", "verdict"])
              .where((F.size("inner") < F.size("parts")) & (F.size(F.array_except("inner", "parts")) == 0) & (F.col("sure") >= F.col("confidence")))
              .select("parts", "verdict").distinct())
    return rules.join(weaker, ["parts", "verdict"], "left_anti")


def held_by_sites(rules: DataFrame, labelled: DataFrame, min_sites: int) -> DataFrame:
    """The mined rules that are right on pages of at least ``min_sites`` sites, so that none speaks for all others."""
    site = F.try_element_at(F.filter("parts", lambda p: p.startswith("site:")), F.lit(1))
    seen = labelled.select("parts", "verdict").distinct().withColumn("site", site)
    pages = seen.select(F.explode("parts").alias("rarest"), F.col("parts").alias("page"), "verdict", "site")
    fits = rules.join(pages, ["rarest", "verdict"]).where(F.size(F.array_except("parts", "page")) == 0)
    held = fits.groupBy("parts", "verdict").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites)
    return rules.join(held.select("parts", "verdict"), ["parts", "verdict"], "left_semi")


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow", min_support: float = 0.005,
                min_confidence: float = 0.8, min_sites: int = 3) -> DataFrame:
    """(page_id, host, path, rule, verdict, learned) for every page, one row per input row.

    ``rules`` are (verdict, host, path prefix).  Pages that they decide are the
    labels to learn from, and a mined rule counts if it is right on at least
    ``min_sites`` sites; ``learned`` names the parts of the mined rule that
    decided a page without a written rule: the surest, then the most frequent.
    Where none applies, as for null or odd addresses, the verdict is
    ``default``.  Columns other than page_id and url are not read.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = written_rule(F.col("host"), F.col("path"), rules)
    table = kept(parsed.select("*", rule.alias("rule"), verdict.alias("verdict"),
                               address_parts(F.col("host"), F.col("path")).alias("parts")), "pages")
    labelled = table.where("rule is not null")
    mined = held_by_sites(mine_rules(labelled, min_support, min_confidence), labelled, min_sites)
    # The same parts always get the same verdict, so each combination is looked up once.
    combinations = table.where("rule is null").select("parts").distinct()
    decided = (combinations.withColumn("rarest", F.explode("parts")).join(mined.withColumnRenamed("parts", "needed"), "rarest")
               .where(F.size(F.array_except("needed", "parts")) == 0).groupBy("parts")
               .agg(F.max(F.struct("confidence", "support", "needed", F.col("verdict").alias("says"))).alias("best")))
    left = table.where("rule is null").join(decided, "parts", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("best.says", F.lit(default)).alias("verdict"),
        F.array_join("best.needed", " ").alias("learned"))
    right = table.where("rule is not null").select("page_id", "host", "path", "rule", "verdict", F.lit(None).cast("string").alias("learned"))
    return right.unionByName(left)

"""URL filters: hand-written host and path rules, and rules mined from labelled pages.

URLs are split into tokens (host labels, registered name, path words, file ending, query
names). Frequent combinations of tokens are mined together with the pages' labels; a combination
that is frequent and mostly labelled bad becomes a blocking rule. Rules are looked up through an
inverted index that lists each rule under its rarest token. All of it is Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Host with its subdomains, beginning of the path, verdict. The longest fitting rule decides.
HOST_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
MIN_SUPPORT = 0.001  # share of the labelled pages that a rule's tokens and the bad label must share
MIN_PAGES = 10  # such pages there must be at least
MIN_CONFIDENCE = 0.6  # share of the pages with a rule's tokens that must be labelled bad
BAD = "label=bad"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    rest = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL; digits are left out, so numbered pages share their tokens."""
    labels = F.split(url_host(url), r"\.")
    names = F.transform(F.filter(labels, lambda x: x != ""), lambda x: F.concat(F.lit("host="), x))
    site = F.concat(F.lit("site="), F.regexp_extract(url_host(url), r"[^.]*\.?[^.]*$", 0))
    words = F.filter(F.split(F.lower(url_path(url)), r"[^\p{L}]+"), lambda x: x != "")
    query = F.filter(F.split(F.regexp_extract(F.lower(url), r"\?([^#]*)", 1), r"(=[^&]*)?(&|$)"), lambda x: x != "")
    tagged = [F.transform(words, lambda x: F.concat(F.lit("path="), x)), F.transform(query, lambda x: F.concat(F.lit("query="), x))]
    return F.array_distinct(F.coalesce(F.concat(F.array(site), names, *tagged), F.array().cast("array<string>")))


def hand_written(host: Column, path: Column, rules: tuple = HOST_RULES) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; null where none fits."""
    name = verdict = F.lit(None).cast("string")
    for rule_host, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        name, verdict = F.when(fits, rule_host + start).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def shared_items(tokens: DataFrame, least: int) -> DataFrame:
    """(token, item) of the tokens on at least ``least`` bad pages; tokens that always stand together are one item.

    Other tokens are part of no rule. The words of a URL template would otherwise be mined in every
    combination, and each of those rules would say the same.
    """
    kinds = tokens.groupBy("tokens").agg(F.count_if("bad").alias("n"))
    held = kinds.select("n", F.xxhash64("tokens").alias("kind"), F.explode("tokens").alias("token"))
    spread = held.groupBy("token").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"), F.bit_xor("kind").alias("which")).where(F.col("n") >= least)
    together = spread.groupBy("kinds", "which").agg(F.min("token").alias("item"), F.collect_list("token").alias("all"))
    return together.select(F.explode("all").alias("token"), "item")


def with_items(tokens: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct ``tokens`` that hold any of the items, with those."""
    held = tokens.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    return held.join(items, "token").groupBy("tokens").agg(F.collect_set("item").alias("items"))


def mine_rules(tokens: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> tuple[DataFrame, DataFrame]:
    """Item combinations (``needs``) that mark bad pages, and the items' tokens, from rows of ``tokens`` and boolean ``bad``."""
    rows = tokens.count()
    support = min(1.0, max(min_support, MIN_PAGES / max(1, rows)))
    items = shared_items(tokens, math.ceil(support * rows))
    held = F.coalesce("items", F.array().cast("array<string>"))
    baskets = tokens.join(with_items(tokens, items), "tokens", "left").select(F.when(F.col("bad"), F.concat(held, F.array(F.lit(BAD)))).otherwise(held).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == BAD).select(F.array_sort("antecedent").alias("needs"), "confidence", "support")
    return rules, items


def match_rules(tokens: DataFrame, rules: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of distinct ``tokens`` that hold all items of some rule."""
    held = with_items(tokens, items).select("tokens", "items", F.explode("items").alias("item"))
    frequency = held.groupBy("item").count()
    rarest = Window.partitionBy("needs").orderBy("count", "item")
    index = rules.select("needs", F.explode("needs").alias("item")).join(frequency, "item").withColumn("nth", F.row_number().over(rarest)).where("nth = 1").select("item", "needs")
    return held.join(index, "item").where(F.size(F.array_except("needs", "items")) == 0).select("tokens").distinct()


def judge_urls(pages: DataFrame, labels: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """host, path, rule and verdict of every page.

    ``labels`` has a boolean ``bad`` per ``page_id``. A hand-written rule decides where one fits,
    else a page is blocked if a mined rule matches its URL. A null URL, or one without ``://``,
    has an empty host and path and is allowed unless a mined rule fits it. Repeated rows are kept.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), F.array_sort(url_tokens(F.col(url))).alias("tokens"))
    rules, items = mine_rules(parts.join(labels.select("page_id", "bad"), "page_id"))
    matched = match_rules(parts.select("tokens"), rules, items).withColumn("matched", F.lit(True))
    rule, verdict = hand_written(F.col("host"), F.col("path"))
    mined = F.when(F.col("matched"), "block").otherwise("allow")
    return parts.join(matched, "tokens", "left").select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, mined).alias("verdict"))

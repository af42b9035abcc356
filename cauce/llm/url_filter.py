"""Filter URLs by host and path rules, and where no rule fits, by how much
they look like URLs that rules accept rather than reject.

Two Markov models over characters, one of accepted and one of rejected URLs,
give each next character's probability after the last two, smoothed with what
shorter contexts say (Witten-Bell). A URL's score is the mean over its
characters of the difference of log probabilities. Everything is counted and
looked up with joins on character triples, of which there are at most
``len(SYMBOLS) + 2`` cubed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.sources.store import materialize

# (host, path prefix, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
# Characters the models tell apart. Digits count as 0; any other character is one more symbol, and the start another.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-_:?=&#%"
OTHER, START = len(SYMBOLS) + 1, 0
N_SYMBOLS = len(SYMBOLS) + 2
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null where none does. A rule
    fits its host and all subdomains if the path starts with its path."""
    name = verdict = F.lit(None).cast("string")
    for own, prefix, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(prefix)
        name, verdict = F.when(fits, own + prefix).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def _triples(urls: DataFrame) -> DataFrame:
    """``urls`` with a row for each character: the symbols two before (``a``),
    one before (``b``) and its own (``c``)."""
    folded = F.translate(F.translate("url", CAPITALS, SMALL), "123456789", "0" * 9)
    codes = F.transform(F.split(folded, ""), lambda x: F.when(x == "", START).otherwise(F.coalesce(F.nullif(F.instr(F.lit(SYMBOLS), x), F.lit(0)), F.lit(OTHER))))
    before = [F.concat(F.array(*[F.lit(START)] * k), codes).alias(x) for x, k in (("a", 2), ("b", 1))]
    rows = urls.withColumn("__t", F.explode(F.arrays_zip(*before, codes.alias("c"))))
    return rows.select(*urls.columns, "__t.*").where("c is not null")  # the longer arrays' ends have no character


def _smoothed(counts: DataFrame, context: list[str], shorter: Column) -> tuple[DataFrame, DataFrame, Column]:
    """Characters seen after each context, how often each ``c`` was, and its
    probability there: with n characters seen after the context, t of them
    distinct, the share t / (n + t) goes to what the shorter context says."""
    totals = counts.groupBy("verdict", *context).agg(F.sum("n").alias("total"), F.countDistinct("c").alias("kinds"))
    seen = counts.groupBy("verdict", *context, "c").agg(F.sum("n").alias("seen"))
    n, t = F.coalesce("total", F.lit(0)), F.coalesce("kinds", F.lit(0))
    return totals, seen, F.when(n > 0, (F.coalesce("seen", F.lit(0)) + t * shorter) / (n + t)).otherwise(shorter)


def character_models(labelled: DataFrame) -> DataFrame:
    """(a, b, c, gain) for every triple of symbols: how much likelier, in log
    probability, ``c`` is after ``a, b`` in accepted than in rejected URLs.
    ``labelled`` has ``url`` and ``verdict`` (allow or block)."""
    spark = labelled.sparkSession
    counts = materialize(_triples(labelled).groupBy("verdict", "a", "b", "c").agg(F.count("*").alias("n")), "url-characters")
    cube = N_SYMBOLS ** 3
    table = spark.range(2 * cube).select(
        F.when(F.col("id") < cube, "allow").otherwise("block").alias("verdict"),
        *[(F.floor(F.col("id") / N_SYMBOLS ** k) % N_SYMBOLS).cast("int").alias(x) for x, k in (("a", 2), ("b", 1), ("c", 0))])
    table = table.withColumn("p", F.lit(1.0 / N_SYMBOLS))
    for context in ([], ["b"], ["a", "b"]):
        totals, seen, p = _smoothed(counts, context, F.col("p"))
        table = (table.join(totals, ["verdict", *context], "left").join(seen, ["verdict", *context, "c"], "left")
                 .withColumn("p", p).drop("total", "kinds", "seen"))
    sign = F.when(F.col("verdict") == "allow", 1).otherwise(-1)
    return table.groupBy("a", "b", "c").agg(F.sum(sign * F.log("p")).alias("gain"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    The models learn from the distinct URLs that rules accept or reject. The
    limit between them lies where it is equally many standard deviations from
    either group's mean score. Null and empty URLs have no score and pass, as
    does every URL without a rule while rules decide for one side only.
    Repeated rows stay repeated; columns named like the new ones are replaced.
    """
    pages = pages.drop("host", "path", "rule", "score", "verdict")
    host, path = url_parts(F.col("url"))
    judged = pages.withColumn("host", F.coalesce(host, F.lit(""))).withColumn("path", F.coalesce(path, F.lit("")))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumn("rule", rule).withColumn("verdict", verdict)
    urls = materialize(judged.where("url <> ''").groupBy("url").agg(F.first("verdict").alias("verdict")), "urls")
    # Bounded by the symbols: N_SYMBOLS ** 3 rows.
    models = F.broadcast(materialize(character_models(urls.where("verdict is not null")), "url-models"))
    scores = materialize(_triples(urls).join(models, ["a", "b", "c"]).groupBy("url", "verdict").agg(F.avg("gain").alias("score")), "url-scores")
    groups = {r.verdict: r for r in scores.where("verdict is not null").groupBy("verdict")
              .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    limit = float("-inf")
    if len(groups) == 2:
        good, bad = groups["allow"], groups["block"]
        spread = good.spread + bad.spread
        limit = (good.mean * bad.spread + bad.mean * good.spread) / spread if spread else (good.mean + bad.mean) / 2
    by_score = F.when(F.col("score") < limit, "block").otherwise("allow")
    return (judged.join(scores.select("url", "score"), "url", "left").withColumn("verdict", F.coalesce("verdict", by_score))
            .select(*pages.columns, "host", "path", "rule", "score", "verdict"))


def judged_pages(spark, source_dir: str) -> DataFrame:
    """Every page's URL judged by the rules or, without one, by its characters."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score")

"""Matching of fund payload elements to the wallets that front them.

A wallet fronts the first element of a payload (lowest position) whose
lower-cased fund name contains any of the wallet's patterns. Each distinct fund
name is tested once, and elements find their name's wallets by an equi-join,
since the same names recur every day. A few patterns are broadcast and all
tested on every name. Many patterns are indexed: each is filed under the one of
its three-letter pieces that the fewest names hold, so a name meets only
patterns that it nearly contains, and common beginnings gather no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.operators.joins import fits_broadcast

# Most patterns that are tested on every name.
TESTED_PATTERNS = 2_000
# Letters of the pieces that patterns are filed under.
PIECE = 3


def _pieces(text: Column, length: int) -> Column:
    """Every run of ``length`` letters in ``text``."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (length - 1), F.lit(1)))
    return F.filter(F.transform(starts, lambda i: F.substring(text, i, F.lit(length))), lambda p: F.length(p) == length)


def _indexed_hits(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of a name and a rule through the index. A pattern no longer than a
    piece is filed under itself."""
    pieces = F.array_distinct(F.flatten(F.array(*[_pieces(F.col("lname"), n) for n in range(PIECE + 1)])))
    held = names.select("lname").distinct().select("lname", F.explode(pieces).alias("piece"))
    spread = held.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    parts = F.when(F.length("pattern") <= PIECE, F.array("pattern")).otherwise(_pieces(F.col("pattern"), PIECE))
    filed = (rules.select("pattern").distinct().select("pattern", F.explode(parts).alias("piece")).join(spread, "piece", "left")
             .groupBy("pattern").agg(F.min(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "piece")).alias("_p"))
             .where("_p.names > 0").select("pattern", "_p.piece"))  # a piece that no name holds rules the pattern out
    found = held.join(filed, "piece").where(F.col("lname").contains(F.col("pattern"))).select("lname", "pattern")
    return names.join(found, "lname").join(rules, "pattern")


def pattern_hits(names: DataFrame, rules: DataFrame, max_tested: int = TESTED_PATTERNS) -> DataFrame:
    """Each name (``lname``, lower case) with every rule whose ``pattern`` it
    contains."""
    if fits_broadcast(rules, max_tested):
        return names.join(F.broadcast(rules), F.col("lname").contains(F.col("pattern")))
    return _indexed_hits(names, rules)


def match_first_by_pattern(feed: DataFrame, rules: DataFrame, max_tested: int = TESTED_PATTERNS) -> DataFrame:
    """For each payload and wallet, the first element whose name matches.

    ``feed`` has ``payload_id, req_day, fetched_at, pos, fondo`` plus any
    element columns to carry; ``rules`` has ``wallet, wallet_order, pattern``.
    Names are lower-cased with full Unicode rules, not trimmed or normalized;
    a NULL name never matches. One fund may be chosen by several wallets.

    More than ``max_tested`` rules are matched through the index.

    Returns one row per (payload, wallet) with the chosen element's columns,
    ``wallet, wallet_order`` and ``matches``: how many elements of the payload
    matched the wallet.
    """
    carry = [c for c in feed.columns if c not in ("payload_id", "req_day", "fetched_at")]
    elements = feed.where(F.col("fondo").isNotNull()).withColumn("lname", F.lower("fondo"))
    rule_rows = rules.select("wallet", "wallet_order", "pattern").dropDuplicates(["wallet", "pattern"])
    names = elements.select("lname").distinct()
    fronted = pattern_hits(names, rule_rows, max_tested).groupBy("lname", "wallet").agg(F.min("wallet_order").alias("wallet_order"))
    hits = elements.join(fronted, "lname")
    # An element delivered twice counts once.
    per_element = hits.groupBy("payload_id", "req_day", "fetched_at", "wallet", "pos").agg(
        F.first("wallet_order").alias("wallet_order"),
        F.first(F.struct(*carry)).alias("_e"),
    )
    chosen = per_element.groupBy("payload_id", "req_day", "fetched_at", "wallet").agg(
        F.min("wallet_order").alias("wallet_order"),
        F.min_by("_e", "pos").alias("_e"),
        F.count(F.lit(1)).alias("matches"),
    )
    return chosen.select("payload_id", "req_day", "fetched_at", "wallet", "wallet_order",
                         *[F.col(f"_e.{c}").alias(c) for c in carry], "matches")

"""Cleaning of fund price payloads and selection of loadable candidates.

NAV text must be a decimal number that fits ``decimal(18,6)``; assets under
management that are absent, empty, ``null`` in any case or numerically zero
become NULL. A wallet's matched element that cannot be stored is rejected with a
reason, and the wallet gets nothing from that payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.functions.text import is_missing_text, parse_decimal

# Longest fund name the stored table accepts.
FUND_NAME_MAX = 200

# Order in which candidates for one (fund, day) key are applied.
CANDIDATE_ORDER = ("fetched_at", "payload_id", "pos", "wallet_order", "wallet")


def nav_value(vcp: Column) -> Column:
    return parse_decimal(vcp, 18, 6)


def nav_status(vcp: Column) -> Column:
    """'missing' for NULL, empty or null-like text, 'invalid' when not a
    decimal that fits, else 'ok'."""
    return (F.when(is_missing_text(vcp), F.lit("missing"))
            .when(nav_value(vcp).isNull(), F.lit("invalid"))
            .otherwise(F.lit("ok")))


def aum_value(patrimonio: Column) -> Column:
    """Assets as ``decimal(20,2)``; NULL when missing, not a number or zero."""
    v = parse_decimal(patrimonio, 20, 2)
    return F.when(is_missing_text(patrimonio) | (v == 0), F.lit(None).cast("decimal(20,2)")).otherwise(v)


def clean_fund_feed(feed: DataFrame) -> DataFrame:
    """Typed view of every landed element, bad values nulled, reason kept."""
    return feed.select(
        "payload_id", "pos", "req_day", "fetched_at", "fondo",
        nav_value(F.col("vcp")).alias("nav"),
        aum_value(F.col("patrimonio")).alias("aum"),
        "horizonte",
        nav_status(F.col("vcp")).alias("nav_status"),
    )


def reject_reason(fondo: Column, vcp: Column) -> Column:
    """First reason a matched element cannot be stored, or NULL."""
    return (F.when(F.length(fondo) > FUND_NAME_MAX, F.lit("name_too_long"))
            .when(is_missing_text(vcp), F.lit("nav_missing"))
            .when(nav_value(vcp).isNull(), F.lit("nav_invalid")))


def judged_matches(matches: DataFrame) -> DataFrame:
    """Matched elements with their ``reason`` (NULL when loadable)."""
    return matches.withColumn("reason", reject_reason(F.col("fondo"), F.col("vcp")))


def candidates(judged: DataFrame) -> DataFrame:
    """Loadable candidates: wallet, fund, day, typed values and ordering columns."""
    return judged.where(F.col("reason").isNull()).select(
        "wallet",
        F.col("fondo").alias("fund"),
        F.col("req_day").alias("day"),
        nav_value(F.col("vcp")).alias("nav"),
        aum_value(F.col("patrimonio")).alias("aum"),
        F.col("horizonte").alias("horizon"),
        "fetched_at", "payload_id", "pos", "wallet_order",
    )


def rejects(judged: DataFrame) -> DataFrame:
    """Rejected matched elements with their reason."""
    return judged.where(F.col("reason").isNotNull()).select(
        "payload_id", "req_day", "pos", "wallet", "fondo", "vcp", "reason")

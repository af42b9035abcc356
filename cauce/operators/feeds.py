"""Cleaning of the dollar, inflation and deposit-rate payloads into typed rows.

Each function takes landed payload rows (one per array element, with the
element's ``pos``) and returns typed rows plus the columns that order the
loads. Rows that cannot be stored are split off with a reason instead of
failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.functions.finance import mid_price
from cauce.functions.text import capitalize_first, parse_decimal, parse_iso_date

# Dollar kinds the history load keeps, by the slug the feed is requested with.
FX_HISTORY_KINDS = ("oficial", "blue", "bolsa", "contadoconliqui", "mayorista", "cripto", "tarjeta")
# Display name of the one slug that is not simply capitalized.
FX_KIND_NAMES = {"contadoconliqui": "Contado con liquidación"}

# Bank name used when a deposit payload has none, and the longest name stored.
UNKNOWN_BANK = "Desconocido"
BANK_NAME_MAX = 150


def fx_kind_name(kind):
    """Display name of a history slug: first letter upper-cased, rest lower."""
    expr = capitalize_first(kind)
    for slug, name in FX_KIND_NAMES.items():
        expr = F.when(kind == slug, F.lit(name)).otherwise(expr)
    return expr


def quote_reason(compra, venta):
    """Why a quote cannot be stored (NULL when it can)."""
    bid = parse_decimal(compra, 10, 2)
    ask = parse_decimal(venta, 10, 2)
    return (F.when(compra.isNull() | venta.isNull(), F.lit("quote_missing"))
            .when(bid.isNull() | ask.isNull(), F.lit("quote_invalid")))


def judge_fx_history(fx_feed: DataFrame) -> DataFrame:
    """History rows of the seven kinds dated inside the fetch's calendar year,
    typed, with ``reason`` set for rows that cannot be stored."""
    day = parse_iso_date(F.col("fecha"))
    rows = (fx_feed.where(F.col("kind").isin(*FX_HISTORY_KINDS))
            .withColumn("day", day)
            .where(F.col("day").isNotNull() & (F.year("day") == F.year("fetched_at"))))
    bid = parse_decimal(F.col("compra"), 10, 2)
    ask = parse_decimal(F.col("venta"), 10, 2)
    return rows.select(
        "fetched_at", "pos", "day",
        fx_kind_name(F.col("kind")).alias("kind"),
        bid.alias("bid"), ask.alias("ask"), mid_price(bid, ask).alias("mid"),
        "compra", "venta",
        quote_reason(F.col("compra"), F.col("venta")).alias("reason"),
    )


def judge_fx_polls(fx_polls: DataFrame) -> DataFrame:
    """Per poll and name the highest-position entry, typed, with ``reason`` set
    when its quote cannot be stored."""
    last = fx_polls.groupBy("loaded_at", "nombre").agg(
        F.max_by(F.struct("pos", "compra", "venta", "fechaActualizacion"), "pos").alias("_e"))
    bid = parse_decimal(F.col("_e.compra"), 10, 2)
    ask = parse_decimal(F.col("_e.venta"), 10, 2)
    # ISO 8601 instant with a zone; shown as UTC wall-clock time without zone.
    instant = F.try_to_timestamp(F.col("_e.fechaActualizacion"), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"))
    return last.select(
        "loaded_at",
        F.col("nombre").alias("kind"),
        F.col("_e.pos").alias("pos"),
        bid.alias("bid"), ask.alias("ask"), mid_price(bid, ask).alias("mid"),
        F.to_utc_timestamp(instant, F.current_timezone()).cast("timestamp_ntz").alias("source_updated_at"),
        quote_reason(F.col("_e.compra"), F.col("_e.venta")).alias("reason"),
    )


def judge_inflation(inflation_feed: DataFrame) -> DataFrame:
    """Typed inflation rows; rows whose date or value does not parse get a
    reason. ``in_window`` marks rows whose date at midnight is at or after the
    fetch time minus 365 days."""
    day = parse_iso_date(F.col("fecha"))
    pct = parse_decimal(F.col("valor"), 10, 2)
    return inflation_feed.select(
        "fetched_at", "pos", day.alias("day"), pct.alias("monthly_pct"), "fecha", "valor",
        F.when(day.isNull(), F.lit("date_invalid")).when(pct.isNull(), F.lit("value_invalid")).alias("reason"),
        (day.cast("timestamp_ntz") >= F.col("fetched_at") - F.expr("INTERVAL 365 DAYS")).alias("in_window"),
    )


def judge_deposits(deposit_feed: DataFrame) -> DataFrame:
    """Typed deposit rates dated by the fetch day; a missing bank becomes the
    unknown bank, missing or non-numeric rates become 0; overlong names get a
    reason."""
    bank = F.coalesce(F.col("entidad"), F.lit(UNKNOWN_BANK))
    zero = F.lit(0).cast("decimal(10,4)")
    return deposit_feed.select(
        "fetched_at", "pos",
        bank.alias("bank"),
        F.to_date("fetched_at").alias("day"),
        F.coalesce(parse_decimal(F.col("tnaClientes"), 10, 4), zero).alias("rate_client"),
        F.coalesce(parse_decimal(F.col("tnaNoClientes"), 10, 4), zero).alias("rate_other"),
        F.when(F.length(bank) > BANK_NAME_MAX, F.lit("bank_too_long")).alias("reason"),
    )

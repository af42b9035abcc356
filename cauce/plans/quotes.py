"""Quote reports: bid-ask spreads of the dollar history, the board of current
quotes in display order, and the headline cards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.plans.market_loads import FX_HISTORY_LOAD_SQL, FX_SNAPSHOT_LOAD_SQL, fx_history_table, snapshot_table
from cauce.sources.store import materialize
from cauce.sources.tables import read_table

# Display priority of the current quotes; any other kind comes after them.
BOARD_PRIORITY = {"Oficial": 1, "Blue": 2, "MEP": 3, "CCL": 4, "Cripto": 5}
OTHER_PRIORITY = 6
# Kinds shown as headline cards, in order, and how many cards there are.
HEADLINE_KINDS = ("Oficial", "Blue", "MEP", "CCL", "Cripto")
HEADLINE_CARDS = 5


def spread_columns(bid: Column, ask: Column) -> list[Column]:
    """``spread = ask - bid`` exact in decimals and ``spread_pct`` = spread / bid
    * 100 rounded half to even to 2 places, NULL when bid is 0. Negative when
    bid exceeds ask."""
    spread = (ask - bid).cast("decimal(11,2)")
    pct = F.bround(F.try_divide(spread.cast("double"), bid.cast("double")) * F.lit(100.0), 2)
    return [spread.alias("spread"), pct.alias("spread_pct")]


def quote_spreads_of(history: DataFrame) -> DataFrame:
    return history.select("day", "kind", *spread_columns(F.col("bid"), F.col("ask")))


def quote_spreads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of every stored dollar quote in money and percent of the bid."""
    return quote_spreads_of(fx_history_table(read_table(spark, source_dir, "fx_feed")))


def fx_gap_of(history: DataFrame, official: str = "Oficial") -> DataFrame:
    """How far each other kind's ask lies from the official one, in percent.
    The official ask holds until the next day that has one."""
    asks = history.where((F.col("kind") == official) & F.col("ask").isNotNull())
    following = F.lead("day").over(Window.partitionBy("kind").orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), F.greatest(F.col("day"), history.agg(F.max("day")).scalar()))
    held = asks.withColumn("until", until).select(F.explode(F.sequence("day", "until")).alias("day"), F.col("ask").alias("official_ask"))
    ratio = F.try_divide(F.col("ask").cast("double"), F.col("official_ask").cast("double"))
    return history.where(F.col("kind") != official).join(held, "day", "left").select(
        "day", "kind", "ask", "official_ask", ((ratio - 1) * 100).alias("gap_pct"))


def fx_gap_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the gap between each dollar kind's ask and the official ask."""
    return fx_gap_of(materialize(fx_history_table(read_table(spark, source_dir, "fx_feed")), "fx-history"))


def _priority(kind: Column, priority: Mapping[str, int]) -> Column:
    expr = F.lit(OTHER_PRIORITY)
    for name, p in sorted(priority.items(), key=lambda kv: -kv[1]):
        expr = F.when(kind == name, F.lit(p)).otherwise(expr)
    return expr


def board_of(snapshot: DataFrame, priority: Mapping[str, int] = BOARD_PRIORITY) -> DataFrame:
    """Current quotes ranked by display priority, then kind name. The snapshot
    holds one row per kind, so ranking it is a tiny sort."""
    ranked = snapshot.withColumn("priority", _priority(F.col("kind"), priority))
    w = Window.orderBy("priority", "kind")
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "kind", F.col("priority").cast("int").alias("priority"),
        "bid", "ask", "mid", *spread_columns(F.col("bid"), F.col("ask")), "loaded_at")


def quote_board(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current dollar quotes in display order with spreads and load time."""
    return board_of(snapshot_table(read_table(spark, source_dir, "fx_polls")))


def headline_of(board: DataFrame, kinds: Sequence[str] = HEADLINE_KINDS, k: int = HEADLINE_CARDS) -> DataFrame:
    listed = board.where(F.col("kind").isin(*kinds))
    w = Window.orderBy("rank")
    return (listed.select(F.row_number().over(w).cast("int").alias("rank"), "kind", "bid", "ask", "mid")
            .where(F.col("rank") <= k))


def headline_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five headline quotes: only the listed kinds, in board order."""
    return headline_of(quote_board(spark, source_dir))


# --- reference SQL (DuckDB, tables registered as views by name) ---------------

QUOTE_SPREADS_SQL = f"""
WITH hist AS ({FX_HISTORY_LOAD_SQL})
SELECT day, kind, CAST(ask - bid AS DECIMAL(11,2)) AS spread,
    CASE WHEN bid = 0 THEN NULL
         ELSE round_even(CAST(ask - bid AS DOUBLE) / CAST(bid AS DOUBLE) * 100, 2) END AS spread_pct
FROM hist
"""

QUOTE_BOARD_SQL = f"""
WITH snap AS ({FX_SNAPSHOT_LOAD_SQL}),
pri AS (
    SELECT *, CASE kind WHEN 'Oficial' THEN 1 WHEN 'Blue' THEN 2 WHEN 'MEP' THEN 3 WHEN 'CCL' THEN 4
                        WHEN 'Cripto' THEN 5 ELSE 6 END AS priority
    FROM snap)
SELECT CAST(row_number() OVER (ORDER BY priority, kind) AS INTEGER) AS rank, kind, priority, bid, ask, mid,
    CAST(ask - bid AS DECIMAL(11,2)) AS spread,
    CASE WHEN bid = 0 THEN NULL
         ELSE round_even(CAST(ask - bid AS DOUBLE) / CAST(bid AS DOUBLE) * 100, 2) END AS spread_pct,
    loaded_at
FROM pri
"""

HEADLINE_QUOTES_SQL = f"""
WITH board AS ({QUOTE_BOARD_SQL})
SELECT CAST(row_number() OVER (ORDER BY rank) AS INTEGER) AS rank, kind, bid, ask, mid
FROM board WHERE kind IN ('Oficial', 'Blue', 'MEP', 'CCL', 'Cripto')
ORDER BY rank LIMIT 5
"""

FX_GAP_HISTORY_SQL = f"""
WITH hist AS ({FX_HISTORY_LOAD_SQL})
SELECT h.day, h.kind, h.ask, o.ask AS official_ask,
    CASE WHEN o.ask <> 0 THEN (CAST(h.ask AS DOUBLE) / CAST(o.ask AS DOUBLE) - 1) * 100 END AS gap_pct
FROM (SELECT * FROM hist WHERE kind <> 'Oficial') h
ASOF LEFT JOIN (SELECT day, ask FROM hist WHERE kind = 'Oficial' AND ask IS NOT NULL) o ON h.day >= o.day
"""

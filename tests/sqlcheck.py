"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("fund_feed", "fund_nav", "wallet_rules", "fx_feed", "fx_polls", "inflation_feed", "deposit_feed", "plans")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, source_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal
    as multisets, floats within tolerance). Column names must match."""
    cols, sql_rows = duckdb_rows(source_dir, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    s_rows = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    d_rows = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_sort_key)
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} sql {len(d_rows)}")
    for a, b in zip(s_rows, d_rows):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) > 5:
                break
    return problems

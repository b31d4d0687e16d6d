"""Comparison of a job's rows with the rows of its reference SQL in DuckDB.

Used by the test suite: both results are normalised (dates and timestamps to
ISO text, numbers rounded relative to their size) and compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ["ticket_txns", "daily_sales_exports", "event_editions", "ig_posts", "fb_posts", "lineup_artists",
          "playlist_pages", "artist_profiles", "artist_channels", "genre_rules", "stop_words",
          "partner_daily_sales", "social_files", "social_file_lines", "header_aliases"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the folder's tables registered as views by name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalised(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(df: DataFrame, folder: str, sql: str, digits: int = 9) -> tuple[bool, str]:
    """Whether the job's rows equal the SQL's rows; with a short explanation when not."""
    cols, ref = duckdb_rows(folder, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: job {df.columns} vs sql {cols}"
    got = normalised(df.collect(), digits)
    want = normalised(ref, digits)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra, missing = got - want, want - got
    return False, (f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:2]}; "
                   f"{sum(missing.values())} missing rows, e.g. {list(missing)[:2]}")

"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["people", "batting", "pitching", "fielding", "war_bat", "war_pit", "teams", "awards_players",
          "allstar_full", "hall_of_fame", "debuts", "country_codes", "flagged_teams"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"

"""Test helpers: inline article rows, and DuckDB over the Parquet tables for comparing with SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("articles", "article_exports", "new_articles", "editor_reviews")


def run_sql(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def same_rows(df, tables_dir: str, sql: str) -> bool:
    expected = sorted((tuple(norm(x) for x in r) for r in run_sql(tables_dir, sql)), key=repr)
    return rows_of(df) == expected


def articles_frame(spark, rows):
    """Inline article rows ``(doc_id, title, summary, body, category)``."""
    return spark.createDataFrame(
        rows, "doc_id bigint, title string, summary string, body string, category string"
    )

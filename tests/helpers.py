"""Comparison helpers: DataFrames against DuckDB SQL or expected rows, as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("shipments", "workbook_files", "history", "model_catalog", "fx_rates", "supplier_aliases",
          "dictionary_words")


def normalise(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(normalise(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(sf_dir: str, sql: str, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(normalise(r[i]) for i in idx) for r in rel.fetchall())

"""Compare a Spark result with the same question answered by DuckDB SQL."""

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("shoppers", "shop_orders", "order_lines", "order_payments", "order_reviews",
              "catalog_products", "merchants", "zip_geo", "category_names")


def duckdb_rows(sql, data_dir):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(r) for r in cur.fetchall()]


def _value(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(df, sql, data_dir, ordered=False):
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(df.columns) == cols
    got = [tuple(_value(v) for v in r) for r in df.collect()]
    expected = [tuple(_value(v) for v in r) for r in expected]
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == e

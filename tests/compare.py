"""Helpers to compare Spark results with DuckDB results as multisets."""

import math
import os

import duckdb


def duck(data_dir):
    con = duckdb.connect()
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{data_dir}/{name}'")
    return con


def normalize(value, digits=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}") if value else 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "toArray"):
        return tuple(normalize(float(v), digits) for v in value.toArray())
    return value


def _order_key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def rows_of_spark(df, digits=6):
    return sorted((tuple(normalize(v, digits) for v in r) for r in df.collect()), key=_order_key)


def rows_of_sql(con, sql, digits=6):
    rel = con.execute(sql)
    return [d[0] for d in rel.description], sorted(
        (tuple(normalize(v, digits) for v in r) for r in rel.fetchall()), key=_order_key
    )


def assert_same(df, con, sql, digits=6, columns=None):
    names, expected = rows_of_sql(con, sql, digits)
    assert df.columns == names
    got = rows_of_spark(df, digits)
    if columns is not None:
        keep = [names.index(c) for c in columns]
        got = sorted((tuple(r[i] for i in keep) for r in got), key=_order_key)
        expected = sorted((tuple(r[i] for i in keep) for r in expected), key=_order_key)
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; extra {extra}; missing {missing}")

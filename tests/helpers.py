"""Result comparison for tests: Spark rows against DuckDB rows, as multisets."""

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

SOURCE_TABLES = [
    "users", "candidate_profiles", "companies", "places", "markets", "skills", "jobs",
    "auction_memberships", "employments", "candidate_skill_selections", "offers", "activities",
    "customer", "orders", "supplier", "part", "lineitem", "nation", "region",
]


def normalize(v):
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    kinds = [str(d[1]) for d in cur.description]
    rows = cur.fetchall()
    map_cols = {i for i, k in enumerate(kinds) if k.startswith("MAP")}
    fixed = []
    for r in rows:
        r = list(r)
        for i in map_cols:
            if r[i] is not None:
                r[i] = ("map", tuple(sorted(((k, normalize(v)) for k, v in r[i].items()), key=repr)))
        fixed.append(tuple(r))
    return cols, fixed


def spark_rows(df):
    return df.columns, df.collect()


def _canon(rows, spark_side: bool):
    out = []
    for r in rows:
        vals = []
        for x in r:
            if spark_side and isinstance(x, dict):
                x = ("map", tuple(sorted(((k, normalize(v)) for k, v in x.items()), key=repr)))
            vals.append(normalize(x))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same_rows(df, root: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = _canon(s_rows, True)
    b = _canon(d_rows, False)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)

"""Run expected SQL on DuckDB and compare it with a Spark result."""

import math
import os

import duckdb

from dosewise.sources.tables import TABLE_NAMES


def duckdb_for(folder):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def rows_of_duckdb(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql, rel_tol=1e-6):
    cols, expected = rows_of_duckdb(con, sql)
    got = [r.asDict() for r in spark_df.collect()]
    assert set(spark_df.columns) == set(cols), (spark_df.columns, cols)
    key = lambda r: tuple((v is None, str(_norm(v))) for v in (r[c] for c in cols))
    expected.sort(key=key)
    got.sort(key=key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        for c in cols:
            a, b = g[c], e[c]
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, e)
                else:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (c, g, e)
            else:
                assert _norm(a) == _norm(b), (c, g, e)

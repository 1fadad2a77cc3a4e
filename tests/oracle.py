"""Compare a Spark result with DuckDB expected-result SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("stored_series", "query_series", "series_inputs", "projection_rows", "events", "embeddings")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda r: tuple((x is None, str(type(x)), x) for x in r))


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-12) -> int:
    """Rows equal as multisets; doubles within a tiny tolerance.  Returns the row count."""
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    a, b = rows_of(got), rows_of(expected)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
    return len(got)

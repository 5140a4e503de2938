"""Expected results: the same tables in DuckDB, and comparison of rows."""

from __future__ import annotations

import glob
import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A connection that sees every table of the folder under its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        con.execute(f"create view {os.path.basename(path)[:-8]} as select * from read_parquet('{path}')")
    return con


def normalise(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(x) for x in r) for r in df.collect()), key=repr)


def assert_matches_sql(df, sql: str, sf_dir: str) -> None:
    """The DataFrame's rows equal the expected-result SQL's rows (as bags)."""
    expected = sorted((tuple(normalise(x) for x in r) for r in duck(sf_dir).execute(sql).fetchall()),
                      key=repr)
    got = rows_of(df)
    assert len(got) == len(expected), (len(got), len(expected))
    diff = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diff, diff[:5]

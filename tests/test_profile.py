"""Column profile of the catalogue against per-column DuckDB queries."""

import os

import duckdb
import pytest

from ludex.plans import explore


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_matches_duckdb(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = {r["column_name"]: tuple(r) for r in explore.profile_games(spark, d).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW games AS SELECT * FROM read_parquet('{d}/games.parquet')")
    assert len(got) == 13
    for col, row in got.items():
        typ = con.sql(f"SELECT typeof({col}) FROM games LIMIT 1").fetchall()[0][0]
        nn, nulls, dv = con.sql(
            f"SELECT count({col}), count(*) - count({col}), count(DISTINCT {col}) FROM games"
        ).fetchall()[0]
        value, freq = con.sql(
            f"SELECT CAST({col} AS VARCHAR) v, count(*) c FROM games WHERE {col} IS NOT NULL "
            f"GROUP BY 1 ORDER BY c DESC, v LIMIT 1").fetchall()[0]
        top = None if typ == "DOUBLE" else (value.lower() if typ == "BOOLEAN" else value)
        assert row[1:6] == (nn, nulls, dv, top, freq), col
        if typ in ("INTEGER", "BIGINT", "DOUBLE"):
            exp = con.sql(f"SELECT avg({col}), stddev_samp({col}), min({col}), max({col}) "
                          f"FROM games").fetchall()[0]
            assert row[6:] == pytest.approx(exp, rel=1e-9), col
        else:
            assert row[6:] == (None, None, None, None), col

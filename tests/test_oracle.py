"""Spark analyses equal their plain-SQL statements run in DuckDB."""

import math
import os

import duckdb
import pytest

from tidewatch.plans import oracle, streams
from tidewatch.plans import queries as q

TABLES = ("camera_photos", "gate_sensor_readings", "species_aliases", "monitoring_sites")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


@pytest.mark.parametrize("name", sorted(oracle.ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_equals_sql(spark, data_dir, name, folder):
    base = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(oracle.ORACLE_SQL[name])
    cols = [d[0] for d in cur.description]
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=str)
    fn = getattr(q, name, None) or getattr(streams, name)
    got_df = fn(spark, base)
    assert got_df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=str)
    assert len(got) == len(want)
    assert got == want

"""Jobs agree with their reference SQL run by DuckDB over the same tables."""

import datetime

import duckdb
import pytest

from shoplens import jobs
from shoplens.reference_sql import reference_queries

TABLES = ["log_posts", "startup_log", "event_log", "db_changes", "dashboard_requests"]


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted((tuple(_norm(x) for x in r) for r in con.sql(reference_queries()[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    assert got == expected

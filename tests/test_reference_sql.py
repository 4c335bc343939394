"""Jobs whose result SQL states exactly, compared with the same SQL run in DuckDB."""

import duckdb
import pytest

from sessionflow.plans import archive_reports as ar

from helpers import assert_same_rows

TABLES = ("session_archive", "delivery_reports", "session_messages", "geo_points")


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_session_zone_does_not_move_buckets(spark, small_dir):
    before = [tuple(r) for r in ar.timeseries_hourly_country(spark, small_dir).collect()]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = [tuple(r) for r in ar.timeseries_hourly_country(spark, small_dir).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(after, before)

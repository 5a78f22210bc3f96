"""Every query with SQL beside its code equals that SQL run by DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from helpers import canonical_rows
from routegrid.plans import jobs

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
TABLES = ["trips", "trip_lines", "board_updates"]
# Replays of a whole table as a stream of about a hundred deliveries take
# minutes; test_stream_jobs runs them on small deliveries.
STREAMS = {"frequent_routes_snapshot", "frequent_routes_live", "live_latest_leaderboards", "format_snapshot_lines", "stream_trip_lines"}


# Results of hundreds of thousands of flat, non-null rows: compared inside Spark.
LARGE = {"route_window_counts", "route_ranks", "accepted_route_counts"}


def duck_relation(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    assert set(columns) <= set(rel.columns), (columns, rel.columns)
    return con, rel.project(", ".join(f'"{c}"' for c in columns))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_equals_sql(spark, data_root, folder, name):
    if name in STREAMS:
        pytest.skip("stream replay; see test_stream_jobs")
    data_dir = str(data_root / folder)
    if not Path(data_dir).exists():
        pytest.skip(f"{folder} not present")
    df = getattr(jobs, name)(spark, data_dir)
    con, rel = duck_relation(data_dir, (SQL_DIR / f"{name}.sql").read_text(), df.columns)
    if name in LARGE:
        want = spark.createDataFrame(rel.df(), schema=df.schema)
        assert df.count() == want.count()
        assert df.exceptAll(want).count() == 0 and want.exceptAll(df).count() == 0
        return
    ordered = name == "merge_update_log"
    assert canonical_rows(df.collect(), ordered) == canonical_rows(rel.fetchall(), ordered)

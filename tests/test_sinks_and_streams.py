"""Round trips through the sinks, and the streams against their batch equivalents."""

from __future__ import annotations

import pytest

from helpers import ROUTE_A, ROUTE_B, at, canonical, ride, rides_df
from routegrid.plans.pipelines import frequent_routes, frequent_routes_to_csv
from routegrid.session import work_dir
from routegrid.sources.sinks import read_ranked_csv
from routegrid.streaming.snapshot import read_snapshot, start_snapshot


def _rides(spark):
    rows = []
    for i, t in enumerate(["01:02", "01:09", "01:13", "01:24", "01:27", "01:44"]):
        rows.append(ride(at(t), ROUTE_A, f"f{i % 3}"))
    for i, t in enumerate(["01:05", "01:11", "01:18", "01:24", "01:24", "01:46"]):
        rows.append(ride(at(t), ROUTE_B, f"f{(i + 1) % 3}"))
    rows.append(ride(at("01:07:30"), (41.0, -74.0, 41.0, -74.0), "f2"))
    return rides_df(spark, rows)


def test_csv_round_trip_and_refusal(spark):
    rides = _rides(spark)
    out = work_dir(spark, "csv")
    frequent_routes_to_csv(rides, out)
    back = read_ranked_csv(spark, out)
    assert canonical(back.toPandas()) == canonical(frequent_routes(rides).toPandas())
    keys = [(r.window_start, r.route_rank) for r in back.collect()]
    assert keys == sorted(keys)
    with pytest.raises(Exception):
        frequent_routes_to_csv(rides, out)


def test_missing_earlier_version_stops_the_batch(spark, tmp_path):
    import pytest

    from routegrid.streaming.snapshot import SnapshotPublisher

    with pytest.raises(FileNotFoundError):
        SnapshotPublisher(str(tmp_path))._previous(spark, 3)

"""The named stream jobs over a few small deliveries, against plain Python.

All rides are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import random
import re
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from helpers import canonical_rows, ride, rides_df
from routegrid.config import DEFAULT_GRID, DEFAULT_WINDOWS
from routegrid.plans import jobs
from routegrid.schema import TRIP_LINES_SCHEMA, UPDATE_LOG_SCHEMA
from routegrid.sources.sinks import read_update_log, write_log_batch
from routegrid.streaming import live, snapshot
from routegrid.streaming.counts import BlockCounts, compressed, decompressed, packed, unpacked

START = dt.datetime(2025, 3, 1, 23, 0)
EPOCH = dt.datetime(1970, 1, 1)
MINUTE = dt.timedelta(minutes=1)
ROUTES = [(10, 10, 20, 20), (10, 10, 20, 21), (1, 300, 300, 1), (7, 7, 7, 7)]


def _point(row, col):
    return DEFAULT_GRID.origin_lat + (row - 1) * DEFAULT_GRID.lat_step, DEFAULT_GRID.origin_lon + (col - 1) * DEFAULT_GRID.lon_step


def _deliveries():
    """(file, drop-off, route) of rides that mostly fall into their file's 25 minutes.
    Rides across midnight, late ones, copies, and rides without time or off the grid."""
    random.seed(5)
    out = []
    for n in range(4):
        for _ in range(30):
            late = random.choice([0, 0, 0, 0, 20, 45])
            time = START + dt.timedelta(minutes=25 * n - late, seconds=random.randrange(25 * 60))
            out.append((f"f{n}", time, random.choice(ROUTES)))
        out += [out[-1], (f"f{n}", None, ROUTES[0]), (f"f{n}", START + 900 * MINUTE, (10, 10, 301, 1))]
    return out


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("deliveries"))
    rides = [ride(time, (*_point(*route[:2]), *_point(*route[2:])), file) for file, time, route in _deliveries()]
    rides_df(spark, rides).write.parquet(f"{folder}/trips.parquet")
    good = (
        "A1,B1,2025-06-02 00:08:37,2025-06-02 00:15:54,437,1.19,-73.985162,40.755185,"
        "-73.959002,40.697274,CSH,9.00,0.50,0.50,0.00,0.00,10.00"
    )
    lines = [(f"x_{i % 3}.csv", i, random.choice([good, good, "", good + ",more"])) for i in range(20)]
    spark.createDataFrame(lines, TRIP_LINES_SCHEMA).write.parquet(f"{folder}/trip_lines.parquet")
    return folder


def _windows(time):
    last = time.replace(second=0)
    return [last - i * MINUTE for i in range(30)]


def _ranked(counts):
    """(count, latest) by route, best first, full ties by route."""
    return sorted(counts.items(), key=lambda c: (-c[1][0], EPOCH - c[1][1], c[0]))


def _plain_updates(n=10):
    """Rows of batch, window and top as the live job should log them."""
    files = collections.defaultdict(list)
    for file, time, route in _deliveries():
        if time and route in ROUTES:
            files[file].append((time, route))
    counts = collections.defaultdict(dict)
    latest, out = None, []
    for batch, file in enumerate(sorted(files)):
        watermark = latest - MINUTE if latest else EPOCH
        touched = set()
        for time, route in files[file]:
            latest = max(latest or time, time)
            for window in _windows(time) if time > watermark else []:
                rides, last = counts[window].get(route, (0, EPOCH))
                counts[window][route] = (rides + 1, max(last, time))
                touched.add(window)
        for window in touched:
            top = [(*route, *score) for route, score in _ranked(counts[window])][:n]
            out.append((batch, window, window + 30 * MINUTE, tuple(top + [(-1, -1, -1, -1, -1, EPOCH)] * (n - len(top)))))
    return out


def _plain_snapshot(n=3):
    counts = collections.defaultdict(dict)
    for _, time, route in _deliveries():
        for window in _windows(time) if time and route in ROUTES else []:
            rides, last = counts[window].get(route, (0, EPOCH))
            counts[window][route] = (rides + 1, max(last, time))
    for window, routes in counts.items():
        scores = [(-rides, EPOCH - last) for rides, last in routes.values()]
        for route, (rides, last) in routes.items():
            rank = 1 + sum(s < (-rides, EPOCH - last) for s in scores)
            if rank <= n:
                yield (window, window + 30 * MINUTE, *route, last, rides, rank)


def _stamp(time):
    return time.strftime("%Y-%m-%d %H:%M:%S.0")


def test_live_job_logs_the_leaderboards_of_touched_windows(spark, tables):
    want = _plain_updates()
    assert {r[0] for r in want} == {0, 1, 2, 3}
    got = jobs.frequent_routes_live(spark, tables)
    assert canonical_rows(got.drop("updated_at").collect()) == canonical_rows(want)
    newest = {r[1]: r for r in sorted(want, key=lambda r: r[0])}
    assert canonical_rows(jobs.live_latest_leaderboards(spark, tables).collect()) == canonical_rows(newest.values())


def test_live_job_writes_the_same_updates_as_text(spark, tables):
    slots = {
        (batch, start): "".join(f"[(({a},{b}),({c},{d})) : {n},{_stamp(last)}]\t" for a, b, c, d, n, last in top)
        for batch, start, _, top in _plain_updates()
    }
    rows = jobs.live_update_lines(spark, tables).collect()
    assert {(r.batch_id, r.window_start): r.slots for r in rows} == slots and len(rows) == len(slots)
    for r in rows:
        head = re.escape(f"({_stamp(r.window_start)},{_stamp(r.window_start + 30 * MINUTE)})-")
        assert re.fullmatch(head + r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d+ : \t" + re.escape(r.slots), r.line)


def test_snapshot_jobs_end_with_the_ranking_of_all_rides(spark, tables):
    want = list(_plain_snapshot())
    assert canonical_rows(jobs.frequent_routes_snapshot(spark, tables).collect()) == canonical_rows(want)
    in_order = sorted(want, key=lambda r: (r[0], r[8], r[2:6]))
    assert canonical_rows(jobs.merge_snapshot(spark, tables).collect(), True) == canonical_rows(in_order, True)
    lines = {f"[[{_stamp(r[0])},{_stamp(r[1])}],{r[2]},{r[3]},{r[4]},{r[5]},{_stamp(r[6])},{r[7]},{r[8]}]" for r in want}
    assert {r.line for r in jobs.format_snapshot_lines(spark, tables).collect()} == lines


def test_ingest_job_loads_what_the_batch_job_loads(spark, tables):
    assert canonical_rows(jobs.stream_trip_lines(spark, tables).collect()) == canonical_rows(jobs.load_trip_lines(spark, tables).collect())


def test_replays_leave_no_copy_of_the_table(spark, tables):
    out = Path(jobs._replay(spark, spark.read.parquet(f"{tables}/trips.parquet"), "kept", live.start_live_leaderboards))
    assert (out / "log").exists() and not (out / "deliveries").exists()


def test_a_replay_writes_its_own_checkpoint_by_plain_renames(spark, tables):
    name, seen = "spark.sql.streaming.checkpointFileManagerClass", []

    def start(*args):
        seen.append(spark.conf.get(name, None))
        return live.start_live_leaderboards(*args)

    jobs._replay(spark, spark.read.parquet(f"{tables}/trips.parquet"), "plain", start)
    assert seen == [jobs.PLAIN_CHECKPOINTS] and spark.conf.get(name, None) is None


def test_reducing_the_log_needs_no_order(spark, tmp_path):
    row = (0, START, START + 30 * MINUTE, START, [])
    write_log_batch(spark.createDataFrame([row], UPDATE_LOG_SCHEMA), str(tmp_path / "log"), 0)
    plans = [read_update_log(spark, str(tmp_path / "log"), in_order)._jdf.queryExecution().executedPlan().toString() for in_order in (True, False)]
    assert ["rangepartitioning" in p for p in plans] == [True, False]


def test_a_late_ride_gives_only_its_own_route_to_the_snapshot():
    class State:
        exists, hasTimedOut, get = False, False, None

        def update(self, value):
            self.exists, self.get = True, value

    minute, state = 60_000_000, State()
    counts = BlockCounts(3, DEFAULT_WINDOWS, expires=False, updates=True)
    first, late = (pd.DataFrame({"time": [minute * 5] * len(routes), "route": routes}) for routes in ([7, 7, 8], [8]))
    found = [pd.concat(counts((minute * 29,), iter([rides]), state)) for rides in (first, late)]
    assert [[list(r) for r in f["routes"][:1]] for f in found] == [[[7, 8]], [[8]]]
    assert list(found[1]["counts"][0]) == [2]


def test_blocks_are_stored_compressed():
    minutes = np.arange(3000) * 60_000_000
    counts = np.stack([minutes, minutes % 7, np.ones_like(minutes)])
    state = compressed(counts)
    assert len(state) < counts.nbytes / 2 and (decompressed(state) == counts).all()
    assert decompressed(compressed(counts[:, :0])).shape == (3, 0)


def test_a_small_snapshot_is_published_in_one_file(spark, tables):
    out = Path(jobs._replay(spark, spark.read.parquet(f"{tables}/trips.parquet"), "small", partial(snapshot.start_snapshot, text_path=f"{tables}/text")))
    assert len([*(out / "published" / "v=3").glob("part-*")]) == len([*Path(tables, "text").glob("part-*")]) == 1


def test_rides_of_a_minute_travel_in_one_row():
    minute = 60_000_000
    rides = pa.RecordBatch.from_pydict({"time": [minute + 5, 3, minute + 1, -1, minute + 5], "route": [7, 8, 9, 7, 7]})
    rows = [r.to_pandas() for r in packed(iter([rides, rides.slice(0, 0)]), minute)]
    assert [list(r["time"]) for r in rows] == [[-1, 3, minute + 5], []]
    back = pd.concat(unpacked(iter(rows)))
    assert back.to_numpy().tolist() == [[-1, 7], [3, 8], [minute + 1, 9], [minute + 5, 7], [minute + 5, 7]]

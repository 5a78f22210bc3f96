"""Command line: frequent routes from a folder of ride CSV files to an output folder.

``static`` ranks all rides once and writes CSV. ``snapshot`` republishes the
ranking after every file, and ``live`` logs a leaderboard for every window that a
file changes; both take the files that are there, and go on from where they
stopped when they are started again with the same output folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from routegrid.plans.pipelines import frequent_routes_to_csv
from routegrid.session import use_utc
from routegrid.sources.rides import read_rides, stream_rides
from routegrid.streaming.live import start_live_leaderboards
from routegrid.streaming.snapshot import start_snapshot

STREAMS = {"snapshot": start_snapshot, "live": start_live_leaderboards}


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="routegrid", description=__doc__)
    parser.add_argument("pipeline", choices=["static", *STREAMS])
    parser.add_argument("rides", help="folder of headerless ride CSV files")
    parser.add_argument("out", help="output folder, on storage that all executors see")
    given = parser.parse_args(args)
    spark = SparkSession.builder.appName(f"routegrid {given.pipeline}").getOrCreate()
    use_utc(spark)
    if given.pipeline == "static":
        frequent_routes_to_csv(read_rides(spark, given.rides), given.out)
    else:
        start = STREAMS[given.pipeline]
        start(stream_rides(spark, given.rides), given.out, f"{given.out}/checkpoint").awaitTermination()


if __name__ == "__main__":
    main()

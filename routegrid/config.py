"""Default parameters of the route analytics jobs.

Every job takes these as arguments; the defaults describe the 500 m taxi grid
and the 30-minute leaderboard of the most frequent routes.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Grid:
    """A flat-earth grid of square-ish cells.

    Cell (1, 1) is centred on (origin_lat, origin_lon). Rows grow with
    latitude steps (negative step = southward), columns with longitude steps
    (positive step = eastward). Valid indexes run from 1 to ``rows`` and
    ``cols`` inclusive.
    """

    # Centre of cell (1, 1) and the size of one cell, in degrees.
    origin_lat: float = 41.474937
    origin_lon: float = -74.913585
    lat_step: float = -0.004491556
    lon_step: float = 0.005986
    rows: int = 300
    cols: int = 300


@dataclass(frozen=True)
class Windows:
    """Sliding event-time windows: ``size`` long, starting every ``slide``."""

    size_minutes: int = 30
    slide_minutes: int = 1

    @property
    def size(self) -> str:
        return f"{self.size_minutes} minutes"

    @property
    def slide(self) -> str:
        return f"{self.slide_minutes} minutes"


DEFAULT_GRID = Grid()
DEFAULT_WINDOWS = Windows()

# Leaderboard length of the static and live jobs, and of the snapshot job.
TOP_N = 10
SNAPSHOT_TOP_N = 3

# How far behind the newest accepted drop-off a ride may arrive and still count.
LATE_DELAY_MINUTES = 1

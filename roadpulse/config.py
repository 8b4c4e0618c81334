"""Parameters of the incident impact analysis.

Every value that changes a result is a parameter with the analysis' standard
value as its default, so a caller can rerun the analysis for another city,
period or set of time windows without touching operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Period:
    """Closed time range [start, end] kept by the analysis.

    The standard end is midnight at the start of 31 October 2022, so nearly all
    of that day falls outside the period.
    """

    start: dt.datetime = dt.datetime(2014, 3, 1)
    end: dt.datetime = dt.datetime(2022, 10, 31)


@dataclass(frozen=True)
class Grid:
    """Square-ish spatial grid anchored at the south-west corner of all link vertices.

    cell_size_m: edge of the base cell in metres.
    lat_m_per_deg / lon_m_per_deg: metres per degree, valid near New York City's latitude.
    stride: packing factor of the base cell id, ``row * stride + column``.
    """

    cell_size_m: float = 500.0
    lat_m_per_deg: float = 111000.0
    lon_m_per_deg: float = 85000.0
    stride: int = 1000

    @property
    def lat_step(self) -> float:
        return self.cell_size_m / self.lat_m_per_deg

    @property
    def lon_step(self) -> float:
        return self.cell_size_m / self.lon_m_per_deg


@dataclass(frozen=True)
class Window:
    """Named range of minute offsets from the incident, both ends included."""

    name: str
    start_min: float
    end_min: float


# The four windows of the impact analysis: 15 minutes before, and 5, 15 and 60
# minutes after the incident. The after windows are cumulative.
STANDARD_WINDOWS: tuple[Window, ...] = (
    Window("speed_15min_before", -15, 0),
    Window("speed_5min_after", 0, 5),
    Window("speed_15min_after", 0, 15),
    Window("speed_1hr_after", 0, 60),
)


@dataclass(frozen=True)
class ImpactSettings:
    """Everything the impact analysis needs besides its two input tables."""

    period: Period = field(default_factory=Period)
    grid: Grid = field(default_factory=Grid)
    windows: tuple[Window, ...] = STANDARD_WINDOWS

    @property
    def lead_minutes(self) -> float:
        """How far before the incident the earliest window reaches."""
        return max(0.0, -min(w.start_min for w in self.windows))

    @property
    def lag_minutes(self) -> float:
        """How far after the incident the latest window reaches."""
        return max(0.0, max(w.end_min for w in self.windows))

    @property
    def speed_columns(self) -> list[str]:
        return [w.name for w in self.windows]


DEFAULT_SETTINGS = ImpactSettings()

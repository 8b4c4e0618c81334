"""Column functions that place points on the spatial grid.

A point's row is its latitude offset from the grid origin divided by the cell
height in degrees, and its column the longitude offset divided by the cell
width. Offsets are taken in 32-bit float and the quotients in double, which is
what keeps points near a cell edge in the same cell as the original analysis.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.config import Grid


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quotient(value: Column | str, origin: Column | str, step: float) -> Column:
    offset = _col(value).cast("float") - _col(origin).cast("float")
    return offset.cast("double") / F.lit(float(step))


def grid_row(lat: Column | str, lat_min: Column | str, grid: Grid = Grid()) -> Column:
    """Row index truncated toward zero; NULL when out of int range or an input is NULL."""
    return _quotient(lat, lat_min, grid.lat_step).try_cast("int")


def grid_column(lon: Column | str, lon_min: Column | str, grid: Grid = Grid()) -> Column:
    """Column index truncated toward zero; NULL when out of int range or an input is NULL."""
    return _quotient(lon, lon_min, grid.lon_step).try_cast("int")


def cell_id(
    lat: Column | str,
    lon: Column | str,
    lat_min: Column | str,
    lon_min: Column | str,
    grid: Grid = Grid(),
) -> Column:
    """Packed base cell id ``row * stride + column``.

    Truncation toward zero puts points up to one cell south or west of the
    origin into row or column 0; a column outside 0..stride-1 shares its id with
    a cell of another row. NULL if either coordinate is NULL.
    """
    row = grid_row(lat, lat_min, grid)
    column = grid_column(lon, lon_min, grid)
    return F.try_add(F.try_multiply(row, F.lit(grid.stride)), column)


def parent_cell(c: Column | str) -> Column:
    """Halve a packed cell id, rounding down, so -1 stays -1.

    Halving a packed id merges neighbouring columns only: parent cells are
    strips, not squares.
    """
    return F.floor(_col(c) / F.lit(2))


def floor_index(value: Column | str, origin: Column | str, step: float) -> Column:
    """Row or column index rounded down (not toward zero), as bigint."""
    return F.floor(_quotient(value, origin, step))


def coarsen(index: Column | str, factor: int) -> Column:
    """Index of the enclosing coarser cell when ``factor`` cells merge along one axis."""
    return F.floor(_col(index) / F.lit(factor))

"""City region test and the spatial grid that bins points into cells.

The grid divides the region into ``nx`` by ``ny`` equal cells, numbered row by row from
the north-west corner: ``cell_id = x + y * nx``. All arithmetic is done in double on the
float coordinates, and the default bounds and cell size (1/1024 degree) are exact in
binary, so cell edges do not depend on rounding.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Grid:
    # Region bounds in degrees (edges included) and the number of cells along each axis.
    west: float = -74.25
    east: float = -73.625
    south: float = 40.5
    north: float = 41.0
    nx: int = 640
    ny: int = 512

    @property
    def dx(self) -> float:
        return (self.east - self.west) / self.nx

    @property
    def dy(self) -> float:
        return (self.north - self.south) / self.ny

    def inside(self, lon, lat) -> Column:
        """Region test as a filter predicate: null for a null coordinate, which a filter
        treats as false. Plain range comparisons on the columns are pushed down to the
        Parquet scan, which skips row groups whose coordinate statistics are outside."""
        lon, lat = _col(lon), _col(lat)
        return lon.between(self.west, self.east) & lat.between(self.south, self.north)

    def contains(self, lon, lat) -> Column:
        """True when the point lies in the region, edges included; never null.

        A null or NaN coordinate is outside: NaN fails both bounds of ``between`` and a
        null comparison is turned into false.
        """
        return F.coalesce(self.inside(lon, lat), F.lit(False))

    def cell_x(self, lon) -> Column:
        x = F.floor((_col(lon).cast("double") - F.lit(self.west)) / F.lit(self.dx))
        return F.least(x, F.lit(self.nx - 1))

    def cell_y(self, lat) -> Column:
        y = F.floor((F.lit(self.north) - _col(lat).cast("double")) / F.lit(self.dy))
        return F.least(y, F.lit(self.ny - 1))

    def cell_id(self, lon, lat) -> Column:
        """Cell of a point, or null when the point is outside the region.

        The region guard comes first: ``least`` skips nulls, so an unguarded null
        coordinate would land in the last row or column.
        """
        cell = (self.cell_x(lon) + self.cell_y(lat) * F.lit(self.nx)).cast("int")
        return F.when(self.contains(lon, lat), cell)

    def centre_lon(self, cell_id) -> Column:
        x = F.pmod(_col(cell_id), F.lit(self.nx))
        return (F.lit(self.west) + (x + F.lit(0.5)) * F.lit(self.dx)).cast("float")

    def centre_lat(self, cell_id) -> Column:
        y = F.floor(_col(cell_id) / F.lit(self.nx))
        return (F.lit(self.north) - (y + F.lit(0.5)) * F.lit(self.dy)).cast("float")


# The city region and grid the ride jobs use: lon -74.25..-73.625, lat 40.5..41.0,
# 640 x 512 cells of 1/1024 degree.
CITY_GRID = Grid()


def in_region(lon, lat, grid: Grid = CITY_GRID) -> Column:
    return grid.contains(lon, lat)


def cell_id(lon, lat, grid: Grid = CITY_GRID) -> Column:
    return grid.cell_id(lon, lat)


def centre_lon(cell, grid: Grid = CITY_GRID) -> Column:
    return grid.centre_lon(cell)


def centre_lat(cell, grid: Grid = CITY_GRID) -> Column:
    return grid.centre_lat(cell)

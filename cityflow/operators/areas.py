"""Areas of neighbouring grid cells that are busy together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.functions.geo import CITY_GRID, Grid
from cityflow.operators.windows import POPULARITY_THRESHOLD


def block_cells(cell: str, grid: Grid = CITY_GRID) -> Column:
    """The cell and its neighbours at sides and corners, without those beyond the grid's edges."""
    x, y = F.pmod(F.col(cell), F.lit(grid.nx)), F.floor(F.col(cell) / grid.nx)
    around = [F.when((x + dx).between(0, grid.nx - 1) & (y + dy).between(0, grid.ny - 1), F.col(cell) + dx + dy * grid.nx)
              for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    return F.array_compact(F.array(*around))


def connected_cells(cells: np.ndarray, nx: int) -> np.ndarray:
    """For each of the different ``cells``, the lowest cell of its area: all cells that can be reached
    over sides and corners."""
    order = np.argsort(cells)
    cells = cells[order]
    area = np.arange(len(cells))
    links = []
    for dx, dy in ((1, 0), (-1, 1), (0, 1), (1, 1)):
        other = cells + dx + dy * nx
        at = np.minimum(np.searchsorted(cells, other), len(cells) - 1)
        near = (cells[at] == other) & (cells % nx + dx >= 0) & (cells % nx + dx < nx)
        links.append((np.flatnonzero(near), at[near]))
    a, b = (np.concatenate(ends) for ends in zip(*links))
    while True:
        # Give the higher of two linked areas the number of the lower one, then follow the numbers.
        low, high = np.minimum(area[a], area[b]), np.maximum(area[a], area[b])
        if (low == high).all():
            break
        np.minimum.at(area, high, low)
        while (area[area] != area).any():
            area = area[area]
    found = np.empty_like(cells)
    found[order] = cells[area]
    return found


def busy_areas(counts: DataFrame, threshold: int = POPULARITY_THRESHOLD, grid: Grid = CITY_GRID) -> DataFrame:
    """``is_start, window_end_ms, area_id, cells, count`` from terminals per direction, cell and window.

    A cell is busy if it and its neighbours together hold more than ``threshold`` terminals. Busy
    cells that touch form an area, named by its lowest cell; ``count`` are the terminals in and
    around its cells, each once. One group of the search for areas is a direction and window, which
    has no more rows than the grid has cells.
    """
    place = ["is_start", "window_end_ms"]
    spread = counts.where("cell_id IS NOT NULL").select(*place, F.explode(block_cells("cell_id", grid)).alias("cell_id"), "count")
    busy = spread.groupBy(*place, "cell_id").agg(F.sum("count").alias("around")).where(F.col("around") > threshold)
    nx = grid.nx

    def connect(table: pa.Table) -> pa.Table:
        return table.append_column("area_id", pa.array(connected_cells(table["cell_id"].to_numpy(), nx), pa.int32()))

    areas = busy.select(*place, F.col("cell_id").cast("int").alias("cell_id")).groupBy(*place).applyInArrow(
        connect, "is_start boolean, window_end_ms bigint, cell_id int, area_id int")
    area = [*place, "area_id"]
    # A terminal near several busy cells of an area counts once.
    covered = areas.select(*area, F.col("cell_id").alias("busy"), F.explode(block_cells("cell_id", grid)).alias("cell_id")).groupBy(
        *area, "cell_id").agg(F.count_if(F.col("busy") == F.col("cell_id")).alias("busy"))
    return covered.join(counts, [*place, "cell_id"], "left").groupBy(*area).agg(
        F.sum("busy").alias("cells"), F.sum("count").alias("count"))

"""Exact geospatial radius search that avoids pairwise comparisons in dense areas.

Points are indexed in a hierarchical 3D grid, and each query point searches the few cells that its
radius intersects. A sparse cell stores its points. A dense cell stores its subcells instead, each
as a block with a bounding box and pre-aggregated values. A block fully inside the radius matches
as a whole, a block fully outside is pruned, and only a partially overlapping block is expanded at
the next level. A query near a cluster of any size therefore visits the blocks along the search
boundary rather than every point.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from pumpledger.folders import materialize
from pumpledger.functions.geo import (
    AXES,
    surface_to_chord_km,
    chord_to_surface_km,
    vector_length,
)
from pumpledger.operators.joins import join_on, repartition_by_keys

# Maximum number of distinct positions in a cell before it is subdivided.
CELL_CAPACITY = 128

# Maximum number of points or bounding boxes to broadcast per grid level.
BROADCAST_ROWS = 50_000

_SPLIT_FACTOR = 4
_MIN_CELL_SIDE_KM = 1e-9

# Cell IDs are hashes of the grid indices. A collision only adds candidates to the distance check.
_CUBE, _SUBCUBE = "_cube", "_subcube"
_LOWER_BOUND_COLUMNS = [f"_low_{axis}" for axis in AXES]
_UPPER_BOUND_COLUMNS = [f"_high_{axis}" for axis in AXES]


def grid_cell_indices(side_km: float) -> list[Column]:
    """Return the per-axis indices of the grid cell containing the point ``x``, ``y``, ``z``."""
    return [floor(col(axis) / side_km) for axis in AXES]


class _GridLevel(NamedTuple):
    """One grid resolution: the points of its sparse cells and the subcells of its dense cells."""

    points: DataFrame
    boxes: DataFrame | None = None
    blocks: DataFrame | None = None


class RadiusSearch:
    """Finds the points within ``radius_km`` of each query point.

    Both inputs need the columns of ``geo.to_point``. A query matches only points with equal values
    in the ``same`` columns. Matches are grouped by the ``apart`` columns and summarized by
    ``aggregations``, which maps point columns to functions that can re-aggregate their own partial
    results. ``query_keys`` uniquely identifies a query point.

    ``pack`` may combine all groups of one position or block into a single row. It receives the
    groups and the columns to group by, so a query joins to one row regardless of the group count.
    """

    def __init__(
        self,
        points: DataFrame,
        radius_km: float,
        aggregations: Mapping[str, Callable[[str], Column]],
        *,
        same: Sequence[str] = (),
        apart: Sequence[str] = (),
        pack: Callable[[DataFrame, list[str]], DataFrame] = lambda df, _: df,
    ):
        self._radius = surface_to_chord_km(radius_km)
        self._top_side = 2 * self._radius
        self._cube = [*same, _CUBE]
        self._apart = list(apart)
        self._pack = pack
        self._summaries = [
            agg_func(name).alias(name) for name, agg_func in aggregations.items()
        ]
        self._nearest, self._farthest = _chord_bounds_to_box()
        positions_df = points.groupBy(*same, *apart, *AXES).agg(*self._summaries)
        self._levels = list(self._subdivided(materialize(positions_df, "sites")))
        columns = self._levels[0].points.columns
        index_cols = {
            *self._cube,
            _SUBCUBE,
            *_LOWER_BOUND_COLUMNS,
            *_UPPER_BOUND_COLUMNS,
        }
        self._described_by = [name for name in columns if name not in index_cols]

    def within(self, query_df: DataFrame, query_keys: Sequence[str]) -> DataFrame:
        """Join each query point to groups that together cover exactly the points in its radius.

        ``at_probe`` flags the groups that any point at the query's own position belongs to.
        """
        frontier_df = self._first_cubes(query_df, query_keys)
        matches = []
        is_inside = self._farthest <= self._radius
        for points, boxes, blocks in self._levels:
            matches.append(self._touched(frontier_df, points))
            if boxes is not None:
                overlaps_df = self._touched(frontier_df, boxes)
                matches.append(
                    join_on(
                        overlaps_df.where(is_inside), blocks, [*self._cube, _SUBCUBE]
                    )
                )
                frontier_df = _expand_to_subcells(
                    overlaps_df.where(~is_inside), query_df, query_keys
                )
        at_probe = (col("_gap") == 0).alias("at_probe")
        return _union_parts(matches).select(
            *query_df.columns, *self._described_by, at_probe
        )

    def closest(self, query_df: DataFrame, query_keys: Sequence[str]) -> DataFrame:
        """Return each query's nearest-neighbour candidates in the radius, with ``distance_km``.

        Candidates are individual positions. They include the query's own position and the nearest
        other position, where such points exist.
        """
        frontier_df = self._first_cubes(query_df, query_keys)
        matches = []
        nonzero_max_distance = when(self._farthest > 0, self._farthest)
        upper_bound = F.min(nonzero_max_distance).over(Window.partitionBy(*query_keys))
        for points, boxes, _ in self._levels:
            matches.append(self._touched(frontier_df, points))
            if boxes is not None:
                bounded_df = self._touched(frontier_df, boxes).withColumn(
                    "_bound", upper_bound
                )
                candidates_df = bounded_df.where(
                    col("_gap") <= coalesce("_bound", lit(0.0))
                )
                frontier_df = _expand_to_subcells(candidates_df, query_df, query_keys)
        distance = chord_to_surface_km(col("_gap")).alias("distance_km")
        return _union_parts(matches).select(
            *query_df.columns, *self._described_by, distance
        )

    def _first_cubes(self, query_df: DataFrame, query_keys: Sequence[str]) -> DataFrame:
        """Explode each query point into the top-level cells (at most eight) its radius spans."""
        df = repartition_by_keys(query_df, query_keys)
        for axis in AXES:
            min_index = floor((col(axis) - self._radius) / self._top_side)
            max_index = floor((col(axis) + self._radius) / self._top_side)
            df = df.withColumn(
                f"_number_{axis}", explode(sequence(min_index, max_index))
            )
        cell_id = xxhash64(*(f"_number_{axis}" for axis in AXES))
        return df.select(*query_df.columns, cell_id.alias(_CUBE))

    def _touched(self, frontier_df: DataFrame, boxes_df: DataFrame) -> DataFrame:
        """Join queries to the in-range boxes in their cells, with the minimum distance to each."""
        overlaps_df = join_on(frontier_df, boxes_df, self._cube).where(
            self._nearest <= self._radius
        )
        return overlaps_df.withColumn("_gap", self._nearest)

    def _subdivided(self, positions_df: DataFrame) -> Iterator[_GridLevel]:
        cell_keys = self._cube
        subcell_keys = [*self._cube, _SUBCUBE]
        side_km = self._top_side
        bounds = [
            F.min(axis).alias(low) for low, axis in zip(_LOWER_BOUND_COLUMNS, AXES)
        ]
        bounds += [
            F.max(axis).alias(high) for high, axis in zip(_UPPER_BOUND_COLUMNS, AXES)
        ]
        while True:
            positions_df = positions_df.withColumn(
                _CUBE, xxhash64(*grid_cell_indices(side_km))
            )
            positions_df = positions_df.withColumn(
                _SUBCUBE, xxhash64(*grid_cell_indices(side_km / _SPLIT_FACTOR))
            )
            counts_df = positions_df.groupBy(*cell_keys).agg(
                count_distinct(*AXES).alias("positions")
            )
            dense_cells_df = counts_df.where(col("positions") > CELL_CAPACITY)
            strategy = _choose_join_strategy(positions_df)
            if side_km < _MIN_CELL_SIDE_KM or dense_cells_df.isEmpty():
                yield _GridLevel(
                    _to_bounding_boxes(
                        self._pack(positions_df, [*cell_keys, *AXES])
                    ).hint(strategy)
                )
                return
            dense_cells_df = materialize(dense_cells_df, "crowded-cubes")
            sparse_df = join_on(positions_df, dense_cells_df, cell_keys, "left_anti")
            positions_df = materialize(
                join_on(positions_df, dense_cells_df, cell_keys, "left_semi"),
                "crowded-sites",
            )
            boxes = materialize(
                positions_df.groupBy(*subcell_keys).agg(*bounds), "boxes"
            )
            blocks = positions_df.groupBy(*subcell_keys, *self._apart).agg(
                *self._summaries
            )
            points = _to_bounding_boxes(
                self._pack(sparse_df, [*cell_keys, *AXES])
            ).hint(strategy)
            yield _GridLevel(
                points,
                boxes.hint(_choose_join_strategy(boxes)),
                self._pack(blocks, subcell_keys),
            )
            side_km /= _SPLIT_FACTOR


def _choose_join_strategy(index_df: DataFrame) -> str:
    """Choose the join hint for the index side. Neither hint broadcasts the query points.

    Spark estimates their size as if each searched one cell, and would collect them on one machine.
    """
    return "broadcast" if index_df.count() <= BROADCAST_ROWS else "merge"


def _union_parts(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, (df.drop(_SUBCUBE) for df in dfs))


def _to_bounding_boxes(positions_df: DataFrame) -> DataFrame:
    """Convert each position to a zero-size bounding box."""
    bounds = {
        name: col(axis)
        for name, axis in zip(_LOWER_BOUND_COLUMNS + _UPPER_BOUND_COLUMNS, AXES * 2)
    }
    return positions_df.withColumns(bounds).drop(*AXES)


def _expand_to_subcells(
    overlaps_df: DataFrame, query_df: DataFrame, query_keys: Sequence[str]
) -> DataFrame:
    """Turn the matched subcells into the search frontier for the next grid level."""
    frontier_df = overlaps_df.select(*query_df.columns, col(_SUBCUBE).alias(_CUBE))
    return repartition_by_keys(materialize(frontier_df, "frontier"), query_keys)


def _chord_bounds_to_box() -> tuple[Column, Column]:
    """Return the minimum and maximum chord distance from a query point to a bounding box."""
    nearest_deltas, farthest_deltas = [], []
    for axis, low, high in zip(AXES, _LOWER_BOUND_COLUMNS, _UPPER_BOUND_COLUMNS):
        below = col(low) - col(axis)
        above = col(axis) - col(high)
        nearest_deltas.append(greatest(below, above, lit(0.0)))
        farthest_deltas.append(least(below, above))
    return vector_length(nearest_deltas), vector_length(farthest_deltas)

"""Cluster positions into connected components by distance, without an all-pairs comparison.

Positions are converted to 3D Cartesian points, so the poles and the antimeridian need no special
handling.

1. Points are bucketed into cubic grid cells small enough that all points in a cell are connected.
   Each cell then becomes a single graph node, regardless of how many points it contains.
2. Two nearby cells share an edge if their representative points are within the search radius, and
   are pruned if their bounding boxes are not. Only unresolved pairs are refined on a finer grid.
3. Components are merged within each tile, then across progressively larger tiles. A chain of any
   length takes a fixed number of passes, and task size is bounded by geometry, not by row count.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    lit,
    radians,
    sin,
    struct,
    when,
)
from pyspark.sql.types import StructType

from paceline.functions.geo import EARTH_RADIUS_M
from paceline.operators.iterative import map_whole_groups
from paceline.scratch import materialize

_AXES = ("x", "y", "z")

# Lengths are in cell widths. The radius equals a cell's diagonal, so spans up to two cells per axis.
_SQUARED_RADIUS_CELLS = 3.0
_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]

# A cell ID packs the three grid coordinates using this many bits each.
_BITS_PER_AXIS = 21
_MIN_RADIUS_M = 11

# Each refinement divides the cell width by four. At the last level, cells are nanometres wide and
# hold one position. Skip to that level once every unresolved pair is small enough to brute-force.
_REFINEMENT_STEP = 4
_MAX_REFINEMENT_LEVEL = 18
_MAX_BRUTE_FORCE_PAIRS = 2_500

# Tiles are 2 ** n cells wide; the largest covers the whole Earth.
_TILE_BITS = (7, 10, 13, 15, _BITS_PER_AXIS)


def with_connected_components(positions_df: DataFrame, radius_m: float) -> DataFrame:
    """Add ``component``, an ID shared by rows connected through hops of at most ``radius_m``.

    Uses the great-circle distance between the rows' ``lat`` and ``lon``, which must not be null.
    """
    if radius_m < _MIN_RADIUS_M:
        raise ValueError(f"reach_m must be at least {_MIN_RADIUS_M}")
    earth_radius_cells = math.sqrt(_SQUARED_RADIUS_CELLS) / (
        2 * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    )
    lat, lon = radians("lat"), radians("lon")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    cartesian_cols = {
        axis: earth_radius_cells * coordinate
        for axis, coordinate in zip(_AXES, unit_vector)
    }
    cell_id = _encode_cell_id(
        [floor(axis) + 2 ** (_BITS_PER_AXIS - 1) for axis in _AXES]
    )
    points_df = materialize(
        positions_df.withColumns(cartesian_cols).withColumn("cell", cell_id)
    )
    labelled_df = points_df.select(
        *positions_df.columns, col("cell").alias("component")
    )
    for mapping_df in _merge_components_by_tile(
        _find_cell_edges(points_df.select("cell", *_AXES))
    ):
        labelled_df = _relabel(labelled_df, "component", mapping_df)
    return labelled_df


def _find_cell_edges(points_df: DataFrame) -> DataFrame:
    """Return the cell pairs ``a``, ``b`` that have a pair of points within the search radius."""
    boxes_df = materialize(_bounding_boxes(points_df, 0, 0))
    offsets = lit([_encode_cell_id(offset) for offset in _NEIGHBOUR_OFFSETS])
    probes_df = boxes_df.select(col("box").alias("one"), explode(offsets).alias("step"))
    neighbours_df = boxes_df.select(col("box").alias("other"))
    pairs_df = _filter_candidate_pairs(
        probes_df.join(
            neighbours_df, col("one.cell") + col("step") == col("other.cell")
        )
    )
    edges_df = pairs_df.where("linked").select("a", "b")
    unresolved_df = pairs_df.where("NOT linked")
    level = 0
    while level < _MAX_REFINEMENT_LEVEL and (
        max_point_pairs := unresolved_df.agg(F.max("point_pairs")).first()[0]
    ):
        next_level = (
            _MAX_REFINEMENT_LEVEL
            if max_point_pairs <= _MAX_BRUTE_FORCE_PAIRS
            else level + 1
        )
        subcells_df = unresolved_df.select(
            explode(array("part_a", "part_b")).alias("part")
        )
        candidate_points_df = points_df.join(
            subcells_df, _subcell_coordinates(level) == col("part"), "left_semi"
        )
        points_df = materialize(candidate_points_df.distinct())
        boxes_df = _bounding_boxes(points_df, level, next_level)
        left_joined_df = unresolved_df.join(boxes_df.toDF("part_a", "one"), "part_a")
        pairs_df = _filter_candidate_pairs(
            left_joined_df.join(boxes_df.toDF("part_b", "other"), "part_b")
        )
        new_edges_df = pairs_df.where("linked").select("a", "b").distinct()
        edges_df = edges_df.unionByName(new_edges_df)
        level = next_level
        unresolved_df = pairs_df.join(new_edges_df, ["a", "b"], "left_anti")
    return edges_df


def _subcell_coordinates(level: int) -> Column:
    """Return the grid coordinates of a point's subcell at the given refinement level."""
    return struct(
        *(
            floor(col(axis) * float(_REFINEMENT_STEP**level)).alias(axis)
            for axis in _AXES
        )
    )


def _bounding_boxes(points_df: DataFrame, parent_level: int, level: int) -> DataFrame:
    """Return each non-empty subcell's bounding box and representative point, keyed by its parent."""
    parent_cell = _subcell_coordinates(parent_level).alias("enclosing")
    boxes_df = points_df.groupBy(
        parent_cell, "cell", _subcell_coordinates(level).alias("part")
    ).agg(
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        F.min(struct(*_AXES)).alias("witness"),
        count("*").cast("double").alias("points"),
    )
    return boxes_df.select("enclosing", struct(*boxes_df.columns[1:]).alias("box"))


def _filter_candidate_pairs(pairs_df: DataFrame) -> DataFrame:
    """Keep box pairs within the search radius, flagging confirmed edges as ``linked``."""
    box_a, box_b = col("one"), col("other")

    def axis_gap(axis: str) -> Column:
        return greatest(
            box_a["low"][axis] - box_b["high"][axis],
            box_b["low"][axis] - box_a["high"][axis],
            lit(0),
        )

    squared_distance = sum(
        (box_a["witness"][axis] - box_b["witness"][axis]) ** 2 for axis in _AXES
    )
    return materialize(
        pairs_df.where(
            sum(axis_gap(axis) ** 2 for axis in _AXES) <= _SQUARED_RADIUS_CELLS
        ).select(
            box_a["cell"].alias("a"),
            box_b["cell"].alias("b"),
            box_a["part"].alias("part_a"),
            box_b["part"].alias("part_b"),
            (box_a["points"] * box_b["points"]).alias("point_pairs"),
            (squared_distance <= _SQUARED_RADIUS_CELLS).alias("linked"),
        )
    )


def _merge_components_by_tile(edges_df: DataFrame) -> list[DataFrame]:
    """Return ``label`` to ``root`` mappings that, applied in order, map a cell to its component."""
    a, b = col("a"), col("b")
    shared_tiles = (
        when(
            _tile_id(a, bits) == _tile_id(b, bits),
            struct(lit(bits).alias("bits"), _tile_id(a, bits).alias("tile")),
        )
        for bits in _TILE_BITS
    )
    tiled_df = edges_df.withColumn("within", coalesce(*shared_tiles))
    edges_df = materialize(tiled_df.select(a, b, "within.*"))
    schema = StructType.fromDDL("label long, root long")
    mappings: list[DataFrame] = []
    for (bits,) in sorted(edges_df.select("bits").distinct().collect()):
        tile_edges_df = edges_df.where(col("bits") == bits)
        for mapping_df in mappings:
            tile_edges_df = _relabel(
                _relabel(tile_edges_df, "a", mapping_df), "b", mapping_df
            )
        mappings.append(
            materialize(
                map_whole_groups(
                    tile_edges_df.distinct(),
                    ["tile"],
                    [],
                    _find_component_roots,
                    schema,
                )
            )
        )
    return mappings


def _find_component_roots(edges: pa.Table, _tile_sizes: np.ndarray) -> pa.Table:
    """Map each label to the smallest label in its component. Tiles never share labels."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    labels, label_indices = np.unique(endpoints, return_inverse=True)
    a, b = label_indices.reshape(2, -1)
    root = np.arange(len(labels))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"label": labels, "root": labels[root]})


def _relabel(df: DataFrame, label_col: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df.toDF(label_col, "_root"), label_col, "left")
    return joined_df.withColumn(label_col, coalesce("_root", label_col)).select(
        *df.columns
    )


def _encode_cell_id(coordinates: list[Column] | tuple[int, ...]) -> Column | int:
    x, y, z = coordinates
    return (x * 2**_BITS_PER_AXIS + y) * 2**_BITS_PER_AXIS + z


def _tile_id(cell_id: Column, bits: int) -> Column:
    axis_mask = 2**_BITS_PER_AXIS - 2**bits
    return cell_id.bitwiseAND(_encode_cell_id((axis_mask,) * 3))

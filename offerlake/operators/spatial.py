"""Distance joins between events and stores, implemented as equi-joins on grid cells.

The spatial index is a 3D grid of cubic cells around the unit sphere. Unlike a latitude/longitude
grid, it needs no special handling for the poles, the antimeridian or out-of-range angles.

Points have an ``event_id`` and numeric ``lat`` and ``lon`` columns. Stores have ``store_id``,
``store_lat`` and ``store_lon`` columns.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnan,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from offerlake.functions.geo import (
    chord_length,
    haversine_km,
    is_finite,
    is_valid_coordinate,
    unit_vector,
)
from offerlake.functions.text import parse_double
from offerlake.operators.costly import with_expensive_columns
from offerlake.operators.joins import fits_broadcast, join_skewed, estimate_row_bytes
from offerlake.workspace import materialize

_AXES = ("_x", "_y", "_z")
_INDEXES = ("_i", "_j", "_k")
_CELLS_PER_AXIS = 1 << 20
_MIN_CELL_SIZE = 2.0**-16
# Average number of cells in the bounding cube of a store's radius. Only cells on the sphere's
# surface are kept (about a fifth), so this also bounds the size of the coverage.
_CELLS_PER_STORE = 400
_SITE_BYTES = 96
# Lengths are on the unit sphere. This tolerance (6 mm on Earth) exceeds any floating-point error.
_EPSILON = 1e-9
_NEAREST_CELL_SIZES = (2.0**-4, 2.0**-8, 2.0**-12)


def with_position(events: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon``, parsed from the string columns ``latitude`` and ``longitude``."""
    return with_expensive_columns(
        events, lat=parse_double("latitude"), lon=parse_double("longitude")
    )


def located(events: DataFrame) -> DataFrame:
    """Return the events with valid coordinates, with ``lat`` and ``lon`` added."""
    return with_position(events).filter(is_valid_coordinate("lat", "lon"))


def store_positions(campaigns: DataFrame, *columns: str) -> DataFrame:
    """Select each campaign's ``store_id``, ``store_lat`` and ``store_lon``, plus ``columns``."""
    coordinates = col("latitude").alias("store_lat"), col("longitude").alias(
        "store_lon"
    )
    return campaigns.select("store_id", *coordinates, *columns)


def store_distance_km() -> Column:
    """Return the distance in kilometres between the point and the store of a joined row."""
    return haversine_km("lat", "lon", "store_lat", "store_lon")


@dataclass(frozen=True)
class Coverage:
    """Spatial index of the grid cells that intersect the circle around each store.

    ``cells`` has one row per store and ``cell``; ``covers_cell`` is true if the circle contains the
    whole cell. ``size`` is an estimated upper bound on the index's size in bytes, refined with an
    exact row count when the initial estimate is too large to broadcast.
    """

    cells: DataFrame
    radius_km: Column
    cell_size: float
    size: int

    @classmethod
    def of(cls, stores: DataFrame, radius_km: Column) -> "Coverage":
        """Build the index with a cell size of about a quarter of the typical radius.

        Stores with non-finite coordinates or a null, NaN or negative radius are excluded.
        """
        is_valid = is_finite("store_lat") & is_finite("store_lon") & (radius_km >= 0)
        circles = stores.filter(is_valid & ~isnan(radius_km)).withColumn(
            "_reach", chord_length(radius_km) + _EPSILON
        )
        store_count, max_row_bytes, avg_volume = circles.agg(
            count("*"),
            F.max(estimate_row_bytes(circles)),
            avg(F.pow(col("_reach") * 2, 3)),
        ).first()
        cell_size = max(
            ((avg_volume or 0) / _CELLS_PER_STORE) ** (1 / 3), _MIN_CELL_SIZE
        )
        cells = _find_intersecting_cells(circles, cell_size).select(
            "cell", "covers_cell", *stores.columns
        )
        size_bytes = _CELLS_PER_STORE * store_count * (max_row_bytes or 0)
        if not fits_broadcast(stores.sparkSession, size_bytes):
            cells = materialize(cells)
            size_bytes = cells.count() * max_row_bytes
        return cls(cells, radius_km, cell_size, size_bytes)

    def frozen(self) -> "Coverage":
        """Return a materialized copy that is unaffected by later changes to the stores."""
        return replace(self, cells=materialize(self.cells))

    def cell(self) -> Column:
        """Return each point's cell key, or null if either coordinate is not finite."""
        has_coordinates = is_finite("lat") & is_finite("lon")
        return when(has_coordinates, _cell_key(_cell_indexes(self.cell_size)))

    def join(self, points: DataFrame, condition: Column | None = None) -> DataFrame:
        """Join each point to every store whose circle contains it, adding ``distance_km``.

        The optional ``condition`` filters the pairs first, avoiding most distance calculations.
        """
        pairs = _join_on_cell(
            points.withColumn("cell", self.cell()), self.cells, self.size
        )
        if condition is not None:
            pairs = pairs.filter(condition)
        pairs = pairs.drop("cell", "covers_cell").withColumn(
            "distance_km", store_distance_km()
        )
        return pairs.filter(col("distance_km") <= self.radius_km)


def join_nearest(points: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the ``store_id`` and ``distance_km`` of each point's nearest store, at any distance.

    Ties go to the lowest id. Starting from the eight octants, cells that contain points are
    subdivided, and each keeps only the stores that could be nearest to some point inside it.
    """
    min_size = _NEAREST_CELL_SIZES[-1]
    indexes = _cell_indexes(min_size)
    occupied_cells = materialize(points.select(*indexes).toDF(*_INDEXES).distinct())

    sites = stores.groupBy("store_lat", "store_lon").agg(
        F.min("store_id").alias("store_id")
    )
    axis_indexes = (-1, 0)
    octants = [
        _cell_key([x, y, z])
        for x in axis_indexes
        for y in axis_indexes
        for z in axis_indexes
    ]
    candidates = sites.withColumn("cell", explode(lit(octants)))
    parent_size = 2.0
    for cell_size in _NEAREST_CELL_SIZES:
        cells = occupied_cells.select(*_scaled_indexes(min_size / cell_size)).distinct()
        parents = cells.withColumn(
            "cell", _cell_key(_scaled_indexes(cell_size / parent_size))
        )
        candidates = _prune_nearest_candidates(
            parents.join(candidates, "cell"), cell_size
        )
        candidates = candidates.select("cell", *sites.columns)
        parent_size = cell_size

    candidates_by_cell = materialize(
        candidates.groupBy("cell").agg(
            collect_list(struct(*sites.columns)).alias("sites")
        )
    )
    candidate_count = candidates_by_cell.agg(F.sum(F.size("sites"))).first()[0] or 0

    def to_distance_struct(site: Column) -> Column:
        distance = haversine_km("lat", "lon", site["store_lat"], site["store_lon"])
        return struct(distance.alias("distance_km"), site["store_id"].alias("store_id"))

    nearest = array_min(transform("sites", to_distance_struct))
    indexed_points = points.withColumn("cell", _cell_key(indexes))
    joined = _join_on_cell(
        indexed_points, candidates_by_cell, candidate_count * _SITE_BYTES
    )
    return joined.select(*points.columns, inline(array(nearest)))


def _join_on_cell(points: DataFrame, cells: DataFrame, size_bytes: int) -> DataFrame:
    if fits_broadcast(points.sparkSession, size_bytes):
        return points.join(broadcast(cells), "cell")
    return join_skewed(points, cells, ["cell"], "inner", spread_by="event_id")


def _prune_nearest_candidates(pairs: DataFrame, cell_size: float) -> DataFrame:
    """Drop stores whose distance to the cell centre exceeds the minimum by over a cell diagonal."""
    pairs = pairs.withColumns(
        {
            "cell": _cell_key([col(index) for index in _INDEXES]),
            "_gap": _euclidean_norm(
                _axis_distances_to_centre(
                    unit_vector("store_lat", "store_lon"), cell_size
                )
            ),
        }
    )
    min_distance = F.min("_gap").over(Window.partitionBy("cell"))
    margin = math.sqrt(3) * cell_size + _EPSILON
    return pairs.withColumn("_best", min_distance).filter(
        col("_gap") <= col("_best") + margin
    )


def _find_intersecting_cells(circles: DataFrame, cell_size: float) -> DataFrame:
    """Return the cells in each circle's bounding cube that are on the sphere and within range."""
    chord_radius = col("_reach")
    cells = circles.withColumns(dict(zip(_AXES, unit_vector("store_lat", "store_lon"))))
    for axis, index in zip(_AXES, _INDEXES):
        low, high = (
            floor((col(axis) + offset) / cell_size)
            for offset in (-chord_radius, chord_radius)
        )
        cells = cells.withColumn(index, explode(sequence(low, high)))
    deltas = _axis_distances_to_centre([col(axis) for axis in _AXES], cell_size)
    min_distance = _euclidean_norm(
        [greatest(delta - cell_size / 2, lit(0.0)) for delta in deltas]
    )
    max_distance = _euclidean_norm([delta + cell_size / 2 for delta in deltas])
    surface_distance = F.abs(
        _euclidean_norm(_axis_distances_to_centre([0.0, 0.0, 0.0], cell_size)) - 1
    )
    on_surface = surface_distance <= math.sqrt(3) * cell_size / 2 + _EPSILON
    return cells.filter(on_surface & (min_distance <= chord_radius)).withColumns(
        {
            "cell": _cell_key([col(index) for index in _INDEXES]),
            "covers_cell": max_distance <= chord_radius - 2 * _EPSILON,
        }
    )


def _axis_distances_to_centre(
    vector: list[Column] | list[float], cell_size: float
) -> list[Column]:
    return [
        F.abs((col(index) + 0.5) * cell_size - axis)
        for index, axis in zip(_INDEXES, vector)
    ]


def _euclidean_norm(vector: list[Column]) -> Column:
    x, y, z = (F.pow(axis, 2) for axis in vector)
    return sqrt(x + y + z)


def _cell_indexes(cell_size: float) -> list[Column]:
    return [floor(axis / cell_size) for axis in unit_vector("lat", "lon")]


def _scaled_indexes(factor: float) -> list[Column]:
    return [floor(col(index) * factor).alias(index) for index in _INDEXES]


def _cell_key(indexes: list[Column] | list[int]) -> Column | int:
    i, j, k = indexes
    return (i * _CELLS_PER_AXIS + j) * _CELLS_PER_AXIS + k

"""Geospatial analysis of device locations. The grid does not wrap around at longitude 180."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    min_by,
)

from quayside.functions.geo import distance_km, grid_cell_index, is_valid_coordinate
from quayside.functions.numbers import finite_or_null, mean
from quayside.operators.components import connected_components, with_component
from quayside.operators.copies import deduplicate_by_key
from quayside.operators.joins import join_per_key_values
from quayside.operators.ranking import latest_per_key
from quayside.session import materialize

# Offsets of the four neighbours that sort after a cell. Adjacency is symmetric, so the other four are redundant.
_FORWARD_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def heat_map(readings: DataFrame, degrees: float = 0.5) -> DataFrame:
    """Compute the reading count, distinct device count and mean temperature per grid cell."""
    gridded_readings = _filter_valid_locations(readings).select(
        "id",
        "name",
        "temperature",
        grid_cell_index(col("lat"), degrees).alias("lat_cell"),
        grid_cell_index(col("lon"), degrees).alias("lon_cell"),
    )
    by_cell = deduplicate_by_key(gridded_readings, "id").groupBy("lat_cell", "lon_cell")
    return by_cell.agg(
        count("*").alias("n"),
        count_distinct("name").alias("devices"),
        mean(finite_or_null(col("temperature"))).alias("mean_temperature"),
    )


def find_nearby_devices(
    readings: DataFrame, lat: float, lon: float, radius_km: float
) -> DataFrame:
    """Return devices whose last known position is within ``radius_km`` of a point, with their ``distance_km``."""
    positions = (
        _filter_valid_locations(readings)
        .filter(isnotnull("name") & isnotnull("ts"))
        .select("name", "ts", "id", "lat", "lon")
    )
    latest_positions = latest_per_key(positions, ["name"], ["ts", "id"]).drop("id")
    with_distance = latest_positions.withColumn(
        "distance_km", distance_km(col("lat"), col("lon"), lat, lon)
    )
    return with_distance.filter(col("distance_km") <= radius_km)


def find_hotspots(
    readings: DataFrame, degrees: float = 0.5, min_devices: int = 2
) -> DataFrame:
    """Return each cell with at least ``min_devices`` devices, along with the contiguous area it belongs to.

    An area is a connected component of such cells, including diagonal neighbours. It is identified by its first cell,
    ordered south to north and then west to east.
    """
    dense_cells = heat_map(readings, degrees).filter(col("devices") >= min_devices)
    cells = materialize(
        dense_cells.select("lat_cell", "lon_cell", "n", _cell_id(0, 0).alias("cell"))
    )
    neighbours = explode(
        array(*[_cell_id(north, east) for north, east in _FORWARD_NEIGHBOUR_OFFSETS])
    )
    edges = cells.select(col("cell").alias("src"), neighbours.alias("dst"))
    edges = edges.join(cells.select(col("cell").alias("dst")), "dst", "left_semi")

    labelled_cells = with_component(cells, "cell", connected_components(edges))
    areas = labelled_cells.groupBy("component").agg(
        min_by("lat_cell", "cell").alias("area_lat_cell"),
        min_by("lon_cell", "cell").alias("area_lon_cell"),
        count("*").alias("area_cells"),
        F.sum("n").alias("area_readings"),
    )
    return join_per_key_values(labelled_cells, areas, ["component"]).drop(
        "n", "cell", "component"
    )


def _filter_valid_locations(readings: DataFrame) -> DataFrame:
    return readings.select("*", "location.*").filter(
        is_valid_coordinate(col("lat"), col("lon"))
    )


def _cell_id(lat_offset: int, lon_offset: int) -> Column:
    """Encode the cell at an offset from the row's cell as a bigint ID that sorts like ``(lat_cell, lon_cell)``."""
    return (
        (col("lat_cell").cast("bigint") + lat_offset) * 2**32
        + col("lon_cell")
        + lon_offset
    )

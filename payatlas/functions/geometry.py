"""Decoding GeoJSON boundary geometry into array columns.

A geometry column here is ``array<array<array<array<double>>>>``: polygons,
their rings (the first is the shell, the rest holes), the ring's positions,
and ``[lon, lat]``.  A GeoJSON ``Polygon`` becomes a one-part multipolygon.
Features with a null type or coordinates, empty coordinates (``[]``),
unreadable coordinates or another type have no geometry (null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

POLYGON_JSON = "array<array<array<double>>>"
MULTIPOLYGON_JSON = "array<array<array<array<double>>>>"
SUPPORTED_TYPES = ("Polygon", "MultiPolygon")


def decode_geometry(geometry_type: Column, coordinates: Column) -> Column:
    """GeoJSON type and coordinates text as a multipolygon array, or null."""
    poly = F.from_json(coordinates, POLYGON_JSON)
    multi = F.from_json(coordinates, MULTIPOLYGON_JSON)
    geom = (F.when(geometry_type == "Polygon", F.when(F.size(poly) > 0, F.array(poly)))
            .when(geometry_type == "MultiPolygon", multi))
    return F.when(F.size(geom) > 0, geom)


def geometry_stats(geom: Column) -> dict[str, Column]:
    """Shape counts and bounding box of a geometry column (0 and null without one)."""
    has = geom.isNotNull()
    rings = F.aggregate(geom, F.lit(0), lambda acc, part: acc + F.size(part))
    points = F.aggregate(
        geom, F.lit(0).cast("bigint"),
        lambda acc, part: acc + F.aggregate(part, F.lit(0).cast("bigint"),
                                            lambda a, ring: a + F.size(ring)))
    positions = F.flatten(F.flatten(geom))
    xs = F.transform(positions, lambda p: p[0])
    ys = F.transform(positions, lambda p: p[1])
    return {
        "has_geometry": has,
        "parts": F.when(has, F.size(geom)).otherwise(F.lit(0)),
        "rings": F.when(has, rings).otherwise(F.lit(0)),
        "points": F.when(has, points).otherwise(F.lit(0).cast("bigint")),
        "min_x": F.when(has, F.array_min(xs)),
        "min_y": F.when(has, F.array_min(ys)),
        "max_x": F.when(has, F.array_max(xs)),
        "max_y": F.when(has, F.array_max(ys)),
    }


def decode_layer(features: DataFrame, keep: list[Column]) -> DataFrame:
    """Boundary features with ``geom``, ``geometry_type`` and shape statistics."""
    geom = decode_geometry(F.col("geometry_type"), F.col("coordinates"))
    df = features.select(*keep, "geometry_type", "coordinates", geom.alias("geom"))
    return df.withColumns(geometry_stats(F.col("geom")))


def geometry_to_json(geom: Column) -> tuple[Column, Column]:
    """GeoJSON ``type`` and ``coordinates`` for a geometry column.

    One-part geometries are written as ``Polygon``, others as ``MultiPolygon``.
    """
    single = F.size(geom) == 1
    kind = F.when(geom.isNull(), F.lit(None)).when(single, F.lit("Polygon")) \
        .otherwise(F.lit("MultiPolygon"))
    coords = F.when(single, F.to_json(geom[0])).otherwise(F.to_json(geom))
    return kind, coords

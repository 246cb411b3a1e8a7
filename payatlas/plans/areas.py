"""Regional figures by area: overlaps, apportioned customers, merged and tiled maps.

The gazetteer repeats a postcode's customers on each of its rows, so its counts must
not be summed.  These jobs give figures that can: customers split over areas by how
much of their postcode lies in each, one merged boundary per postcode, and map tiles
with the exact share of every suburb.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from payatlas.operators.overlay import arrange, enclosed_area, in_any, in_both, in_member, outline
from payatlas.operators.rings import trace_outlines
from payatlas.operators.spatial import FIXED_SCALE, layer_boxes
from payatlas.plans import customers
from payatlas.plans.gazetteer import (build_gazetteer, edge_table, lga_layer, suburb_layer, suburb_lga_pair_table,
                                      suburb_postcode_lookup)
from payatlas.session import new_run_folder
from payatlas.sources.geojson import feature_lines, write_features
from payatlas.sources.tables import shared_table, stored, table_path

SUBURB, AREA = 0, 1  # members of an overlay of two

FIRST_ZOOM, LAST_ZOOM = 9, 12


# --------------------------------------------------------------- overlaps

def overlap_table(spark: SparkSession, folder: str) -> DataFrame:
    """``suburb_feature_no, lga_feature_no, overlap_area, suburb_area`` (shared table)."""
    keys = ["suburb_feature_no", "lga_feature_no"]

    def build():
        pairs = suburb_lga_pair_table(spark, folder)
        suburbs, lgas = edge_table(spark, folder, "suburb"), edge_table(spark, folder, "lga")
        own = pairs.join(suburbs.withColumnRenamed("fid", keys[0]), keys[0]).withColumn("member", F.lit(SUBURB))
        # Edges above, below or right of the suburb don't tell what is inside it.
        box = pairs.join(layer_boxes(suburbs).withColumnRenamed("fid", keys[0]), keys[0])
        other = (box.join(lgas.withColumnRenamed("fid", keys[1]), keys[1])
                 .where((F.least("y1", "y2") <= F.col("by1")) & (F.greatest("y1", "y2") >= F.col("by0"))
                        & (F.least("x1", "x2") <= F.col("bx1")))
                 .withColumn("member", F.lit(AREA)))
        columns = [*keys, "member", "part", "x1", "y1", "x2", "y2"]
        pieces = arrange(own.select(*columns).unionByName(other.select(*columns)), keys)
        areas = pieces.groupBy(*keys).agg(enclosed_area(in_both(SUBURB, AREA)).alias("overlap_area"),
                                          enclosed_area(in_member(SUBURB)).alias("suburb_area"))
        return (pairs.join(areas, keys, "left").fillna(0.0, ["overlap_area", "suburb_area"])
                .withColumn("overlap_area", F.least("overlap_area", "suburb_area")))

    return shared_table(spark, "suburb-lga-overlaps",
                        [table_path(folder, t) for t in ("suburb_bounds", "lga_bounds")], build)


def suburb_overlap_area(spark: SparkSession, folder: str) -> DataFrame:
    """The area that each suburb and LGA pair has in common, and its share of the suburb."""
    suburbs = suburb_layer(spark, folder).select(F.col("feature_no").alias("suburb_feature_no"), "suburb_id")
    lgas = lga_layer(spark, folder).select(F.col("feature_no").alias("lga_feature_no"), "lga_id")
    share = F.when(F.col("suburb_area") > 0, F.col("overlap_area") / F.col("suburb_area"))
    return (overlap_table(spark, folder).join(suburbs, "suburb_feature_no").join(lgas, "lga_feature_no")
            .select("suburb_feature_no", "suburb_id", "lga_feature_no", "lga_id", "overlap_area",
                    share.alias("suburb_share")))


def apportion_customers_by_lga(spark: SparkSession, folder: str) -> DataFrame:
    """Each postcode's customers split over LGAs by overlap area; sums are whole customers."""
    counts = customers.owners_per_postcode(customers.report_rows(spark, folder))
    placed = (build_gazetteer(spark, folder).where(F.col("postcode").isNotNull())
              .select("postcode", F.col("feature_no").alias("suburb_feature_no")).distinct())
    weights = (placed.join(overlap_table(spark, folder), "suburb_feature_no")
               .groupBy("postcode", "lga_feature_no").agg(F.sum("overlap_area").alias("weight"))
               .where(F.col("weight") > 0))
    whole = weights.groupBy("postcode").agg(F.sum("weight").alias("whole"))
    parts = (weights.join(whole, "postcode").join(counts.withColumnRenamed("p_code", "postcode"), "postcode")
             .groupBy("lga_feature_no")
             .agg(F.sum(F.col("customers") * F.col("weight") / F.col("whole")).alias("customers")))
    lgas = lga_layer(spark, folder).select(F.col("feature_no").alias("lga_feature_no"), "lga_id", "lga")
    return (lgas.join(parts, "lga_feature_no", "left")
            .select("lga_feature_no", "lga_id", "lga", F.coalesce("customers", F.lit(0.0)).alias("customers")))


# ------------------------------------------------------- merged boundaries

def merged_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """One boundary per postcode with a mapped suburb, and its customers."""
    layer = suburb_layer(spark, folder).where("has_geometry")
    members = (suburb_postcode_lookup(spark, folder).where(F.col("postcode").isNotNull())
               .select("postcode", "feature_no").distinct()
               .join(layer.select("feature_no", "min_x", "min_y", "max_x", "max_y"), "feature_no"))
    edges = edge_table(spark, folder, "suburb").withColumnRenamed("fid", "feature_no")
    pieces = stored(arrange(members.select("postcode", "feature_no").join(edges, "feature_no")
                            .withColumnRenamed("feature_no", "member"), ["postcode"]), "postcode-pieces")
    areas = pieces.groupBy("postcode").agg(enclosed_area(in_any).alias("area"))
    shapes = trace_outlines(outline(pieces, ["postcode"], in_any), ["postcode"])
    counts = customers.owners_per_postcode(customers.report_rows(spark, folder)).withColumnRenamed("p_code", "postcode")
    boxes = members.groupBy("postcode").agg(
        F.count(F.lit(1)).alias("suburbs"), F.min("min_x").alias("min_x"), F.min("min_y").alias("min_y"),
        F.max("max_x").alias("max_x"), F.max("max_y").alias("max_y"))
    return (boxes.join(counts, "postcode", "left").join(areas, "postcode", "left").join(shapes, "postcode", "left")
            .select("postcode", "suburbs", F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
                    F.coalesce("area", F.lit(0.0)).alias("area"), "min_x", "min_y", "max_x", "max_y",
                    F.coalesce("coordinates", F.lit("[]")).alias("coordinates")))


def merge_postcode_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """One merged boundary per postcode, also written as GeoJSON Features."""
    merged = stored(merged_postcodes(spark, folder), "postcode-layer")
    write_features(feature_lines(merged, F.col("postcode"), ["postcode", "suburbs", "customers", "area"],
                                 F.lit("MultiPolygon"), F.col("coordinates")),
                   new_run_folder(spark, "postcode-geojson") + "/features")
    return merged


# --------------------------------------------------------------- map tiles

def _tile_edge(number: Column, zoom: Column) -> Column:
    """The latitude at which row ``number`` of a zoom's Mercator tiles begins."""
    return F.degrees(F.atan(F.sinh(F.pi() * (1 - 2 * number / F.pow(F.lit(2.0), zoom)))))


def tiles_of_boxes(boxes: DataFrame) -> DataFrame:
    """The tiles that each box may reach, with their own bounds in degrees.

    ``boxes`` has ``min_x, min_y, max_x, max_y``.  Adds ``zoom, tile_x, tile_y`` and
    ``west, south, east, north``.
    """
    zoomed = boxes.withColumn("zoom", F.explode(F.sequence(F.lit(FIRST_ZOOM), F.lit(LAST_ZOOM))))
    across = F.pow(F.lit(2.0), F.col("zoom"))

    def column(x: Column) -> Column:
        return F.greatest(F.lit(0), F.least(across - 1, F.floor((x + 180) / 360 * across))).cast("int")

    def row(y: Column) -> Column:
        # Beyond 89 degrees the projection runs off; the outermost rows end at 85.
        slope = F.asinh(F.tan(F.radians(F.greatest(F.lit(-89.0), F.least(F.lit(89.0), y)))))
        return F.greatest(F.lit(0), F.least(across - 1, F.floor((1 - slope / F.pi()) / 2 * across))).cast("int")

    slack = 1e-9  # for boxes that end at a tile's bounds, whichever way they are rounded
    tiled = (zoomed.withColumn("tile_x", F.explode(F.sequence(column(F.col("min_x") - slack), column(F.col("max_x") + slack))))
             .withColumn("tile_y", F.explode(F.sequence(row(F.col("max_y") + slack), row(F.col("min_y") - slack)))))
    return tiled.withColumns({
        "west": 360 * F.col("tile_x") / across - 180, "east": 360 * (F.col("tile_x") + 1) / across - 180,
        "north": _tile_edge(F.col("tile_y"), F.col("zoom")), "south": _tile_edge(F.col("tile_y") + 1, F.col("zoom"))})


def cut_into_tiles(features: DataFrame, edges: DataFrame) -> DataFrame:
    """``zoom, tile_x, tile_y, feature_no, area, coordinates`` of every feature in every
    tile with which it shares an area.

    A feature within one tile keeps its whole shape, which is traced once for all zooms.
    """
    tile = ["zoom", "tile_x", "tile_y"]
    keys = ["feature_no", "cut_zoom", "cut_x", "cut_y"]
    within = ((F.col("min_x") >= F.col("west")) & (F.col("max_x") <= F.col("east"))
              & (F.col("min_y") >= F.col("south")) & (F.col("max_y") <= F.col("north")))
    tiled = tiles_of_boxes(features.select("feature_no", "min_x", "min_y", "max_x", "max_y"))
    tiled = stored(tiled.withColumns({cut: F.when(within, -1).otherwise(F.col(by)) for cut, by in zip(keys[1:], tile)}),
                   "feature-tiles")
    columns = [*keys, "member", "part", "x1", "y1", "x2", "y2"]
    shapes = tiled.select(*keys).distinct().join(edges.withColumnRenamed("fid", "feature_no"), "feature_no")
    west, south, east, north = (F.col(c) * float(FIXED_SCALE) for c in ("west", "south", "east", "north"))
    corners = [(west, south), (east, south), (east, north), (west, north)]
    sides = F.array(*(F.struct(x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))
                      for (x1, y1), (x2, y2) in zip(corners, corners[1:] + corners[:1])))
    frames = tiled.where("cut_zoom >= 0").select(*keys, F.lit(AREA).alias("member"), F.lit(0).alias("part"), F.inline(sides))
    ends = [F.col(c).cast("double").alias(c) for c in columns[-4:]]
    pieces = stored(arrange(shapes.withColumn("member", F.lit(SUBURB)).select(*columns[:-4], *ends)
                            .unionByName(frames), keys), "tile-pieces")
    inside = lambda parts: in_member(SUBURB)(parts) & ((F.col("cut_zoom") < 0) | in_member(AREA)(parts))
    areas = pieces.groupBy(*keys).agg(enclosed_area(inside).alias("area")).where("area > 0")
    traced = trace_outlines(outline(pieces, keys, inside), keys)
    return (tiled.select(*keys, *tile).join(areas, keys).join(traced, keys)
            .select(*tile, "feature_no", "area", "coordinates"))


def customer_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """The customer density layer in web map tiles, also written as GeoJSON per tile."""
    rows = build_gazetteer(spark, folder)
    counts = customers.owners_per_postcode(customers.report_rows(spark, folder))
    placed = rows.select("feature_no", "suburb", "postcode").distinct()
    features = (placed.join(counts, placed["postcode"] == counts["p_code"], "left")
                .groupBy("feature_no", "suburb").agg(F.coalesce(F.sum("customers"), F.lit(0)).alias("customers")))
    layer = suburb_layer(spark, folder).join(features.select("feature_no"), "feature_no")
    tiles = stored(cut_into_tiles(layer, edge_table(spark, folder, "suburb")).join(features, "feature_no").select(
        "zoom", "tile_x", "tile_y", "feature_no", "suburb", "customers", "area", "coordinates"), "tile-layer")
    write_features(feature_lines(tiles, F.col("feature_no"), ["suburb", "customers"], F.lit("MultiPolygon"),
                                 F.col("coordinates"), folders=("zoom", "tile_x", "tile_y")),
                   new_run_folder(spark, "tile-geojson") + "/features")
    return tiles

"""Map layers and their GeoJSON exports.

* the customer density layer: every gazetteer row with the customer count
  of its postcode (the postcode's whole count on each of its rows, so the
  counts must not be summed across rows);
* the franchise layer: every gazetteer row with its postcode's leading
  franchise label;
* the territory layer: every labelled suburb-LGA pair.

Display geometry is each suburb's boundary simplified once (tolerance
0.001 degrees) and joined to the layer rows by feature number; the spatial
join always used the original boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from payatlas.functions.labels import FRANCHISE_COLOURS, NO_FRANCHISE, lookup
from payatlas.operators.simplify import SIMPLIFIED_SCHEMA, simplify_batches
from payatlas.plans import customers
from payatlas.plans.gazetteer import (GAZETTEER_COLUMNS, feature_id, gazetteer_table,
                                      lga_layer, suburb_layer)
from payatlas.plans.territories import labelled_pairs
from payatlas.session import new_run_folder
from payatlas.sources.geojson import feature_lines, read_feature_lines, write_features
from payatlas.sources.tables import shared_table, table_path

TOLERANCE = 0.001


def simplified_suburbs(spark: SparkSession, folder: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Each suburb with geometry simplified once (shared table)."""
    def build():
        layer = suburb_layer(spark, folder).where(F.col("has_geometry")).select(
            "feature_no", "geometry_type", "coordinates")
        # The layer is a few files; spread features over every core first,
        # since each one costs Python time.
        spread = layer.repartition(spark.sparkContext.defaultParallelism * 2, "feature_no")
        return spread.mapInPandas(simplify_batches(tolerance), SIMPLIFIED_SCHEMA)
    return shared_table(spark, f"suburb-simplified-{tolerance}",
                        [table_path(folder, "suburb_bounds")], build)


def density_rows(spark: SparkSession, folder: str) -> DataFrame:
    counts = customers.owners_per_postcode(customers.report_rows(spark, folder))
    gaz = gazetteer_table(spark, folder).select(*GAZETTEER_COLUMNS)
    return (gaz.join(counts, gaz["postcode"] == counts["p_code"], "left")
            .select(*GAZETTEER_COLUMNS,
                    F.coalesce("customers", F.lit(0).cast("bigint")).alias("postcode_count")))


def franchise_rows(spark: SparkSession, folder: str) -> DataFrame:
    leaders = customers.leading_franchise(customers.report_rows(spark, folder))
    gaz = gazetteer_table(spark, folder).select(*GAZETTEER_COLUMNS)
    return (gaz.join(leaders.select("p_code", F.col("franchise").alias("leader")),
                     gaz["postcode"] == F.col("p_code"), "left")
            .select(*GAZETTEER_COLUMNS,
                    F.coalesce("leader", F.lit(NO_FRANCHISE)).alias("franchise")))


def write_layer(spark: SparkSession, folder: str, rows: DataFrame, name: str) -> str:
    """Write a map layer with simplified display geometry as Parquet."""
    shapes = simplified_suburbs(spark, folder).select("feature_no", "geometry_type", "coordinates")
    path = new_run_folder(spark, name) + "/layer"
    rows.join(shapes, "feature_no", "left").write.mode("overwrite").parquet(path)
    return path


def export_features(spark: SparkSession, rows: DataFrame, id_col: str, properties: list[str],
                    shapes: DataFrame, name: str) -> str:
    """Write one GeoJSON Feature per row (joined to ``shapes`` on feature_no)."""
    path = new_run_folder(spark, name) + "/features"
    joined = rows.join(shapes, "feature_no", "left")
    write_features(feature_lines(joined, F.col(id_col), properties,
                                 F.col("geometry_type"), F.col("coordinates")), path)
    return path


def read_back(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    feats = read_feature_lines(spark, path)
    return feats.select(F.col("id").alias("feature_id"),
                        *[F.col("properties")[k].cast(t).alias(k) for k, t in types.items()])


def one_per_feature(rows: DataFrame, values: list[str]) -> DataFrame:
    """Rows sharing a feature id (exact repeats) become one feature."""
    keyed = rows.withColumn("feature_id", feature_id())
    first = F.min(F.struct("feature_no", *values))
    return (keyed.groupBy("feature_id").agg(first.alias("_v"))
            .select("feature_id", F.col("_v.feature_no").alias("feature_no"),
                    *[F.col(f"_v.{v}").alias(v) for v in values]))


# --------------------------------------------------------------------- jobs

def simplify_suburb_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Each suburb boundary simplified at 0.001 degrees, rings kept valid."""
    simple = simplified_suburbs(spark, folder)
    ids = suburb_layer(spark, folder).select("feature_no", "suburb_id")
    return simple.join(ids, "feature_no").select(
        "feature_no", "suburb_id", "geometry_type", "coordinates", "points_in", "points_out")


def customer_density_map(spark: SparkSession, folder: str) -> DataFrame:
    """Customer count of its postcode on every gazetteer row."""
    rows = density_rows(spark, folder)
    write_layer(spark, folder, rows, "density-layer")
    return rows


def dominant_franchise_map(spark: SparkSession, folder: str) -> DataFrame:
    """Leading franchise of its postcode on every gazetteer row."""
    rows = franchise_rows(spark, folder)
    write_layer(spark, folder, rows, "franchise-layer")
    return rows


def export_density_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """The density layer as one GeoJSON Feature per line; returns what was written."""
    rows = one_per_feature(density_rows(spark, folder), ["suburb", "postcode", "lga", "postcode_count"])
    shapes = simplified_suburbs(spark, folder).select("feature_no", "geometry_type", "coordinates")
    path = export_features(spark, rows, "feature_id", ["suburb", "postcode", "lga", "postcode_count"],
                           shapes, "density-geojson")
    return read_back(spark, path, {"suburb": "string", "postcode": "int", "lga": "string",
                                   "postcode_count": "bigint"})


def export_franchise_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """The franchise layer as GeoJSON Features with each franchise's colour."""
    rows = one_per_feature(franchise_rows(spark, folder), ["suburb", "postcode", "lga", "franchise"])
    rows = rows.withColumn("color", lookup(F.col("franchise"), FRANCHISE_COLOURS))
    shapes = simplified_suburbs(spark, folder).select("feature_no", "geometry_type", "coordinates")
    path = export_features(spark, rows, "feature_id",
                           ["suburb", "postcode", "lga", "franchise", "color"], shapes,
                           "franchise-geojson")
    return read_back(spark, path, {"suburb": "string", "postcode": "int", "lga": "string",
                                   "franchise": "string", "color": "string"})


def export_territory_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """The territory layer as GeoJSON Features coloured by territory."""
    pairs = labelled_pairs(spark, folder)
    lgas = lga_layer(spark, folder).select(F.col("feature_no").alias("lga_feature_no"), "lga_id")
    rows = (pairs.join(lgas, "lga_feature_no")
            .select(F.col("suburb_feature_no").alias("feature_no"),
                    F.concat_ws(":", "suburb_id", "lga_id").alias("feature_id"),
                    "suburb", "loc_id", "lga", F.col("color_code").alias("color")))
    shapes = suburb_layer(spark, folder).select("feature_no", "geometry_type", "coordinates")
    path = export_features(spark, rows, "feature_id", ["suburb", "loc_id", "lga", "color"],
                           shapes, "territory-geojson")
    return read_back(spark, path, {"suburb": "string", "loc_id": "string", "lga": "string",
                                   "color": "string"})


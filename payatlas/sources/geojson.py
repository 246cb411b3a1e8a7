"""GeoJSON in and out: FeatureCollections, and one Feature per line.

Writing: each row becomes one GeoJSON ``Feature`` on its own line, so a
layer of any size is written (and read back) in parallel; a single
FeatureCollection document would be one record for one task.  Properties
that are null are written as ``null``, not left out.  The geometry is
spliced in as text, so coordinates are written exactly as computed.

Reading: both forms give rows of ``id``, a properties map and the geometry
``type`` and ``coordinates`` text, the same shape as the boundary tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

FEATURE_SCHEMA = StructType([
    StructField("type", StringType()),
    StructField("id", StringType()),
    StructField("properties", MapType(StringType(), StringType())),
    StructField("geometry", StructType([
        StructField("type", StringType()),
        StructField("coordinates", StringType()),
    ])),
])

COLLECTION_SCHEMA = StructType([
    StructField("type", StringType()),
    StructField("features", ArrayType(FEATURE_SCHEMA)),
])

GEOMETRY_TYPES = ("Polygon", "MultiPolygon")


def feature_lines(df: DataFrame, feature_id: Column, properties: list[str],
                  geometry_type: Column, coordinates: Column, folders: tuple[str, ...] = ()) -> DataFrame:
    """One ``value`` column holding a GeoJSON Feature per row, beside ``folders``.

    ``coordinates`` is GeoJSON coordinates text; rows without a supported
    geometry get ``"geometry": null``.
    """
    head = F.to_json(
        F.struct(F.lit("Feature").alias("type"), feature_id.cast("string").alias("id"),
                 F.struct(*[F.col(p) for p in properties]).alias("properties")),
        {"ignoreNullFields": "false"})
    geometry = F.when(
        geometry_type.isin(*GEOMETRY_TYPES) & coordinates.isNotNull(),
        F.concat(F.lit('{"type":"'), geometry_type, F.lit('","coordinates":'), coordinates,
                 F.lit("}"))).otherwise(F.lit("null"))
    line = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(',"geometry":'),
                    F.col("_geometry"), F.lit("}"))
    return (df.select(*folders, head.alias("_head"), geometry.alias("_geometry"))
            .select(*folders, line.alias("value")))


def write_features(lines: DataFrame, path: str) -> None:
    """Write Feature lines as text files (one Feature per line).

    Further columns become folders, ``{column}={value}``, each written by one task.
    """
    folders = [c for c in lines.columns if c != "value"]
    if folders:
        lines = lines.repartition(*folders)
    lines.write.mode("overwrite").partitionBy(*folders).text(path)


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one-Feature-per-line GeoJSON: ``id, properties, geometry_type, coordinates``."""
    raw = spark.read.schema(FEATURE_SCHEMA).json(path)
    return raw.select("id", "properties", F.col("geometry.type").alias("geometry_type"),
                      F.col("geometry.coordinates").alias("coordinates"))


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON FeatureCollection documents, one Feature per output row."""
    raw = spark.read.schema(COLLECTION_SCHEMA).option("multiLine", True).json(path)
    feats = raw.select(F.posexplode("features").alias("feature_no", "f"))
    return feats.select((F.col("feature_no") + 1).alias("feature_no"), F.col("f.id").alias("id"),
                        F.col("f.properties").alias("properties"),
                        F.col("f.geometry.type").alias("geometry_type"),
                        F.col("f.geometry.coordinates").alias("coordinates"))

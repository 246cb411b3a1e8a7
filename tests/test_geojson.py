import json
import os
import tempfile

from pyspark.sql import functions as F

from payatlas.functions.geometry import decode_layer
from payatlas.plans import gazetteer as G
from payatlas.plans import maps as M
from payatlas.sources.geojson import read_feature_collection, read_feature_lines


def test_feature_collection_reads_both_types(spark):
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"lc_ply_pid": "a", "nsw_loca_2": "ONE"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"lc_ply_pid": "b", "nsw_loca_2": None},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]],
                                                              [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
        {"type": "Feature", "properties": {"lc_ply_pid": "c"}, "geometry": None},
    ]}
    path = os.path.join(tempfile.mkdtemp(prefix="geojson-"), "suburbs.json")
    with open(path, "w") as fh:
        json.dump(doc, fh, indent=2)
    feats = read_feature_collection(spark, path)
    layer = decode_layer(feats, [F.col("feature_no"), F.col("properties")["lc_ply_pid"].alias("suburb_id")])
    rows = {r["suburb_id"]: (r["feature_no"], r["parts"], r["points"], r["has_geometry"])
            for r in layer.collect()}
    assert rows == {"a": (1, 1, 4, True), "b": (2, 2, 8, True), "c": (3, 0, 0, False)}


def test_exported_lines_decode_to_the_same_shapes(spark, sf001):
    M.export_territory_geojson(spark, sf001)
    # The export wrote one Feature per line; read the newest export back.
    candidates = []
    for base, dirs, _files in os.walk(spark.conf.get("spark.checkpoint.dir")):
        for d in dirs:
            if d.startswith("territory-geojson-"):
                candidates.append(os.path.join(base, d, "features"))
    assert candidates
    path = max(candidates, key=os.path.getmtime)
    back = decode_layer(read_feature_lines(spark, path), [F.col("id")])
    suburbs = G.decode_suburb_layer(spark, sf001)
    ids = spark.read.parquet(f"{sf001}/lga_bounds.parquet").select(
        F.col("feature_no").alias("lga_feature_no"), "lg_ply_pid")
    pairs = G.suburb_lga_pairs(spark, sf001).select("suburb_feature_no", "lga_feature_no").join(
        ids, "lga_feature_no")
    want = (pairs.join(suburbs.withColumnRenamed("feature_no", "suburb_feature_no"), "suburb_feature_no")
            .select(F.concat_ws(":", F.col("suburb_id"), F.col("lg_ply_pid")).alias("id"),
                    "parts", "rings", "points", "min_x", "max_y"))
    labelled = back.select("id", "parts", "rings", "points", "min_x", "max_y")
    assert labelled.exceptAll(want).count() == 0

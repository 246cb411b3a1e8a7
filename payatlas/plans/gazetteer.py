"""Boundary layers, the suburb-LGA spatial join and the gazetteer.

The *gazetteer* is the base layer of the customer maps: one row per suburb
feature x matching NSW postcode row x intersecting local government area
(LGA).  Suburbs meeting no LGA drop out; suburbs whose exact name has no
NSW postcode stay with a null postcode.

Decoded layers, their edges, the spatial join and the gazetteer are shared
tables: built once per set of inputs and read by every map job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from payatlas.functions.geometry import decode_layer
from payatlas.functions.labels import prefixed_digits
from payatlas.operators.spatial import (Grid, choose_grid, interior_overlaps, intersecting_pairs,
                                       layer_boxes, layer_edges, meeting_edges, part_points)
from payatlas.plans import customers
from payatlas.sources.tables import read_table, require_columns, shared_table, table_path

HOME_STATE = "NSW"


# ------------------------------------------------------------------ layers

def suburb_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded suburb features (shared table)."""
    def build():
        raw = read_table(spark, folder, "suburb_bounds")
        require_columns(raw, ["feature_no", "lc_ply_pid", "loc_pid", "nsw_loca_2",
                              "geometry_type", "coordinates"], "suburb_bounds")
        return decode_layer(raw, [F.col("feature_no"), F.col("lc_ply_pid").alias("suburb_id"),
                                  F.col("loc_pid"), F.col("nsw_loca_2").alias("suburb")])
    return shared_table(spark, "suburb-layer", [table_path(folder, "suburb_bounds")], build)


def lga_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded LGA features (shared table)."""
    def build():
        raw = read_table(spark, folder, "lga_bounds")
        require_columns(raw, ["feature_no", "lg_ply_pid", "nsw_lga__3", "nsw_lga__2",
                              "geometry_type", "coordinates"], "lga_bounds")
        return decode_layer(raw, [F.col("feature_no"), F.col("lg_ply_pid").alias("lga_id"),
                                  F.col("nsw_lga__3").alias("lga"),
                                  F.col("nsw_lga__2").alias("long_name")])
    return shared_table(spark, "lga-layer", [table_path(folder, "lga_bounds")], build)


def edge_table(spark: SparkSession, folder: str, which: str) -> DataFrame:
    layer = suburb_layer if which == "suburb" else lga_layer
    table = "suburb_bounds" if which == "suburb" else "lga_bounds"
    return shared_table(spark, f"{which}-edges", [table_path(folder, table)],
                        lambda: layer_edges(layer(spark, folder), "feature_no"))


def part_point_table(spark: SparkSession, folder: str, which: str) -> DataFrame:
    layer = suburb_layer if which == "suburb" else lga_layer
    return part_points(layer(spark, folder), "feature_no")


def _suburb_lga_grid(spark: SparkSession, folder: str) -> Grid:
    edges_a, edges_b = edge_table(spark, folder, "suburb"), edge_table(spark, folder, "lga")
    return choose_grid(edges_a, edges_b, layer_boxes(edges_a), layer_boxes(edges_b))


def suburb_lga_contacts(spark: SparkSession, folder: str, grid: Grid) -> DataFrame:
    """Suburb and LGA edges that meet (shared table)."""
    return shared_table(spark, "suburb-lga-contacts",
                        [table_path(folder, "suburb_bounds"), table_path(folder, "lga_bounds")],
                        lambda: meeting_edges(edge_table(spark, folder, "suburb"),
                                              edge_table(spark, folder, "lga"), grid.edge_cell))


def suburb_lga_pair_table(spark: SparkSession, folder: str) -> DataFrame:
    """``suburb_feature_no, lga_feature_no`` of every intersecting pair (shared)."""
    def build():
        grid = _suburb_lga_grid(spark, folder)
        pairs = intersecting_pairs(edge_table(spark, folder, "suburb"), part_point_table(spark, folder, "suburb"),
                                   edge_table(spark, folder, "lga"), part_point_table(spark, folder, "lga"),
                                   grid, contacts=suburb_lga_contacts(spark, folder, grid))
        return pairs.select(F.col("a_fid").alias("suburb_feature_no"),
                            F.col("b_fid").alias("lga_feature_no"))
    return shared_table(spark, "suburb-lga-pairs",
                        [table_path(folder, "suburb_bounds"), table_path(folder, "lga_bounds")],
                        build)


def nsw_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    postcodes = read_table(spark, folder, "postcodes")
    require_columns(postcodes, ["pcode", "locality", "state"], "postcodes")
    return postcodes.where(F.col("state") == HOME_STATE).select("pcode", "locality")


def postcode_lookup(suburbs: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Suburb features with every NSW postcode row of their exact name."""
    return (suburbs.join(postcodes, suburbs["suburb"].eqNullSafe(postcodes["locality"]), "left")
            .select("feature_no", "suburb_id", "suburb", F.col("pcode").alias("postcode")))


def gazetteer_table(spark: SparkSession, folder: str) -> DataFrame:
    """The gazetteer with each suburb's original geometry (shared table)."""
    def build():
        suburbs = suburb_layer(spark, folder)
        lookup = postcode_lookup(suburbs.select("feature_no", "suburb_id", "suburb"),
                                 nsw_postcodes(spark, folder))
        pairs = suburb_lga_pair_table(spark, folder)
        lgas = lga_layer(spark, folder).select(F.col("feature_no").alias("lga_feature_no"),
                                               "lga_id", "lga")
        rows = (lookup.join(pairs, lookup["feature_no"] == pairs["suburb_feature_no"])
                .join(lgas, "lga_feature_no")
                .select("feature_no", "suburb_id", "suburb", "postcode", "lga_id", "lga",
                        "lga_feature_no"))
        return rows.join(suburbs.select("feature_no", "geom"), "feature_no")
    return shared_table(spark, "gazetteer",
                        [table_path(folder, t) for t in ("suburb_bounds", "lga_bounds", "postcodes")],
                        build)


GAZETTEER_COLUMNS = ["feature_no", "suburb_id", "suburb", "postcode", "lga_id", "lga"]
LAYER_STATS = ["geometry_type", "has_geometry", "parts", "rings", "points",
               "min_x", "min_y", "max_x", "max_y"]


# --------------------------------------------------------------------- jobs

def decode_suburb_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Suburb features with ids, names, shape counts and bounding boxes."""
    return suburb_layer(spark, folder).select("feature_no", "suburb_id", "suburb", *LAYER_STATS)


def decode_lga_layer(spark: SparkSession, folder: str) -> DataFrame:
    """LGA features with ids, names, shape counts and bounding boxes."""
    return lga_layer(spark, folder).select("feature_no", "lga_id", "lga", "long_name", *LAYER_STATS)


def invalid_boundary_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features with missing or malformed geometry, or a missing name."""
    out = []
    for name, layer in (("suburb", suburb_layer(spark, folder)),
                        ("lga", lga_layer(spark, folder))):
        no_geometry = (F.col("geometry_type").isNull() | F.col("coordinates").isNull()
                       | (F.trim(F.col("coordinates")) == "[]"))
        unknown = ~no_geometry & ~F.col("geometry_type").isin("Polygon", "MultiPolygon")
        rings = F.flatten(F.coalesce(F.col("geom"), F.array()))
        open_ring = F.exists(rings, lambda r: (F.size(r) > 0) & (r[0] != r[F.size(r) - 1]))
        short_ring = F.exists(rings, lambda r: F.size(r) < 4)
        problems = F.array(
            F.when(no_geometry, F.lit("no_geometry")),
            F.when(unknown, F.lit("unknown_type")),
            F.when(open_ring, F.lit("open_ring")),
            F.when(short_ring, F.lit("short_ring")),
            F.when(F.col(name).isNull(), F.lit("no_name")))
        out.append(layer.select(F.lit(name).alias("layer"), "feature_no",
                                F.explode(F.array_compact(problems)).alias("problem")))
    return out[0].unionByName(out[1])


def clean_locality_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric locality id after ``NSW`` in each suburb's id, else null."""
    return suburb_layer(spark, folder).select(
        "feature_no", "loc_pid", prefixed_digits(F.col("loc_pid")).alias("loc_id"))


def suburb_lga_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every suburb and LGA whose boundaries intersect, touching included."""
    pairs = suburb_lga_pair_table(spark, folder)
    suburbs = suburb_layer(spark, folder).select(
        F.col("feature_no").alias("suburb_feature_no"), "suburb_id")
    lgas = lga_layer(spark, folder).select(F.col("feature_no").alias("lga_feature_no"), "lga_id")
    return (pairs.join(suburbs, "suburb_feature_no").join(lgas, "lga_feature_no")
            .select("suburb_feature_no", "suburb_id", "lga_feature_no", "lga_id"))


def suburb_postcode_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Suburb features with their NSW postcodes by exact name."""
    return postcode_lookup(suburb_layer(spark, folder).select("feature_no", "suburb_id", "suburb"),
                           nsw_postcodes(spark, folder))


def build_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Suburb x postcode row x LGA rows, the base layer of the customer maps."""
    return gazetteer_table(spark, folder).select(*GAZETTEER_COLUMNS)


def gazetteer_ids(gazetteer: DataFrame) -> DataFrame:
    """Stable feature id per distinct (suburb_id, postcode, lga_id)."""
    return (gazetteer.groupBy("suburb_id", "postcode", "lga_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(feature_id().alias("feature_id"), "suburb_id", "postcode", "lga_id", "rows"))


def feature_id(suburb_id: str = "suburb_id", postcode: str = "postcode", lga_id: str = "lga_id"):
    """``suburb_id:postcode:lga_id`` with an empty postcode when null."""
    return F.concat_ws(":", F.col(suburb_id),
                       F.coalesce(F.col(postcode).cast("string"), F.lit("")), F.col(lga_id))


def gazetteer_feature_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A stable map feature id for each distinct gazetteer row."""
    return gazetteer_ids(build_gazetteer(spark, folder))


def suburbs_outside_lgas(spark: SparkSession, folder: str) -> DataFrame:
    """Suburb features that meet no LGA (they drop out of the gazetteer)."""
    pairs = suburb_lga_pair_table(spark, folder)
    suburbs = suburb_layer(spark, folder)
    return (suburbs.join(pairs, suburbs["feature_no"] == pairs["suburb_feature_no"], "left_anti")
            .select("feature_no", "suburb_id", "suburb", "has_geometry"))


def suburbs_without_postcode(spark: SparkSession, folder: str) -> DataFrame:
    """Suburb features whose exact name has no NSW postcode row."""
    suburbs = suburb_layer(spark, folder)
    postcodes = nsw_postcodes(spark, folder)
    lonely = suburbs.join(postcodes, suburbs["suburb"].eqNullSafe(postcodes["locality"]), "left_anti")
    met = suburb_lga_pair_table(spark, folder).select(
        F.col("suburb_feature_no").alias("feature_no")).distinct().withColumn("met", F.lit(True))
    return (lonely.join(met, "feature_no", "left")
            .select("feature_no", "suburb_id", "suburb",
                    F.coalesce("met", F.lit(False)).alias("in_gazetteer")))


def multi_postcode_suburbs(spark: SparkSession, folder: str) -> DataFrame:
    """NSW localities with more than one postcode."""
    return (nsw_postcodes(spark, folder).groupBy("locality")
            .agg(F.countDistinct("pcode").alias("postcodes"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("postcodes") >= 2))


def namesake_suburbs(spark: SparkSession, folder: str) -> DataFrame:
    """Suburb names carried by several features, with the LGAs they meet."""
    suburbs = suburb_layer(spark, folder).where(F.col("suburb").isNotNull()) \
        .select("feature_no", "suburb")
    shared = (suburbs.groupBy("suburb").agg(F.count(F.lit(1)).alias("features"))
              .where(F.col("features") >= 2))
    pairs = suburb_lga_pair_table(spark, folder)
    met = (suburbs.join(shared.select("suburb"), "suburb")
           .join(pairs, suburbs["feature_no"] == pairs["suburb_feature_no"])
           .groupBy("suburb").agg(F.countDistinct("lga_feature_no").alias("lgas")))
    return (shared.join(met, "suburb", "left")
            .select("suburb", "features", F.coalesce("lgas", F.lit(0).cast("bigint")).alias("lgas")))


def lga_suburb_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of suburb features meeting each LGA."""
    counts = suburb_lga_pair_table(spark, folder).groupBy("lga_feature_no") \
        .agg(F.countDistinct("suburb_feature_no").alias("suburbs"))
    lgas = lga_layer(spark, folder).select(F.col("feature_no").alias("lga_feature_no"),
                                           "lga_id", "lga")
    return (lgas.join(counts, "lga_feature_no", "left")
            .select("lga_feature_no", "lga_id", "lga",
                    F.coalesce("suburbs", F.lit(0).cast("bigint")).alias("suburbs")))


def postcode_lga_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which LGAs each postcode's suburbs reach, with suburb counts."""
    return (build_gazetteer(spark, folder).where(F.col("postcode").isNotNull())
            .groupBy("postcode", "lga_id")
            .agg(F.max("lga").alias("lga"), F.countDistinct("feature_no").alias("suburbs")))


def suburb_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered pairs of distinct suburbs whose boundaries meet."""
    def build():
        edges = edge_table(spark, folder, "suburb")
        points = part_point_table(spark, folder, "suburb")
        return intersecting_pairs(edges, points, edges, points, same_layer=True)
    pairs = shared_table(spark, "suburb-neighbours", [table_path(folder, "suburb_bounds")], build)
    names = suburb_layer(spark, folder).select("feature_no", "suburb")
    a = names.select(F.col("feature_no").alias("a_fid"), F.col("suburb").alias("suburb_a"))
    b = names.select(F.col("feature_no").alias("b_fid"), F.col("suburb").alias("suburb_b"))
    return (pairs.join(a, "a_fid").join(b, "b_fid")
            .select(F.col("a_fid").alias("feature_no_a"), F.col("b_fid").alias("feature_no_b"),
                    "suburb_a", "suburb_b"))


def touch_only_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suburb-LGA pairs that meet only along their boundaries (no shared area)."""
    def build():
        edges_a, edges_b = edge_table(spark, folder, "suburb"), edge_table(spark, folder, "lga")
        grid = _suburb_lga_grid(spark, folder)
        pairs = suburb_lga_pair_table(spark, folder).select(
            F.col("suburb_feature_no").alias("a_fid"), F.col("lga_feature_no").alias("b_fid"))
        overlapping = interior_overlaps(edges_a, edges_b, pairs, grid,
                                        suburb_lga_contacts(spark, folder, grid))
        return pairs.join(overlapping, ["a_fid", "b_fid"], "left_anti")
    touching = shared_table(spark, "touch-only-pairs",
                            [table_path(folder, "suburb_bounds"), table_path(folder, "lga_bounds")],
                            build)
    suburbs = suburb_layer(spark, folder).select(F.col("feature_no").alias("a_fid"), "suburb_id")
    lgas = lga_layer(spark, folder).select(F.col("feature_no").alias("b_fid"), "lga_id")
    return (touching.join(suburbs, "a_fid").join(lgas, "b_fid")
            .select(F.col("a_fid").alias("suburb_feature_no"), "suburb_id",
                    F.col("b_fid").alias("lga_feature_no"), "lga_id"))


# ---------------------------------------------------- customers on the map

def gazetteer_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    return build_gazetteer(spark, folder).where(F.col("postcode").isNotNull()) \
        .select("postcode").distinct()


def customer_postcodes_off_map(spark: SparkSession, folder: str) -> DataFrame:
    """Postcodes with counted customers that no gazetteer row carries."""
    counts = customers.owners_per_postcode(customers.report_rows(spark, folder))
    on_map = gazetteer_postcodes(spark, folder)
    off = counts.join(on_map, counts["p_code"] == on_map["postcode"], "left_anti")
    known = read_table(spark, folder, "postcodes").select(F.col("pcode").alias("p_code")) \
        .distinct().withColumn("in_postcodes", F.lit(True))
    return (off.join(known, "p_code", "left")
            .select("p_code", "customers", F.coalesce("in_postcodes", F.lit(False)).alias("in_postcodes")))


def lga_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counted owners per LGA reached through the gazetteer, each owner once per LGA.

    Each counted owner has one postcode, so owners are counted per postcode
    first and the join to LGAs moves one row per postcode.
    """
    per_postcode = customers.owners_per_postcode(customers.report_rows(spark, folder))
    gaz = build_gazetteer(spark, folder)
    reach = gaz.where(F.col("postcode").isNotNull()).select("postcode", "lga_id").distinct()
    per_lga = (per_postcode.join(reach, per_postcode["p_code"] == reach["postcode"])
               .groupBy("lga_id").agg(F.sum("customers").alias("customers")))
    lgas = gaz.groupBy("lga_id").agg(F.max("lga").alias("lga"))
    return (lgas.join(per_lga, "lga_id", "left")
            .select("lga_id", "lga", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")))


def unmapped_owner_share(spark: SparkSession, folder: str) -> DataFrame:
    """Counted owners the maps can place, and why the rest are missing."""
    per_postcode = customers.owners_per_postcode(customers.report_rows(spark, folder))
    postcodes = read_table(spark, folder, "postcodes")
    any_state = postcodes.select(F.col("pcode").alias("p_code")).distinct() \
        .withColumn("known", F.lit(True))
    nsw = postcodes.where(F.col("state") == HOME_STATE).select(F.col("pcode").alias("p_code")) \
        .distinct().withColumn("nsw", F.lit(True))
    mapped = gazetteer_postcodes(spark, folder).select(F.col("postcode").alias("p_code")) \
        .withColumn("mapped", F.lit(True))
    flagged = (per_postcode.join(any_state, "p_code", "left").join(nsw, "p_code", "left")
               .join(mapped, "p_code", "left"))
    case = (F.when(F.col("known").isNull(), F.lit("unknown_postcode"))
            .when(F.col("nsw").isNull(), F.lit("no_nsw_locality"))
            .when(F.col("mapped").isNull(), F.lit("off_map"))
            .otherwise(F.lit("mapped")))
    return (flagged.groupBy(case.alias("case"))
            .agg(F.sum("customers").cast("bigint").alias("owners")))


# ------------------------------------------------------- reference SQL
# DuckDB statements over the input tables that state what some of the jobs
# above return; the tests compare them.

MULTI_POSTCODE_SUBURBS_SQL = """
SELECT locality, count(DISTINCT pcode) AS postcodes, count(*) AS rows
FROM postcodes
WHERE state = 'NSW'
GROUP BY locality
HAVING count(DISTINCT pcode) >= 2
"""

CLEAN_LOCALITY_IDS_SQL = """
SELECT feature_no, loc_pid,
       CASE WHEN regexp_full_match(loc_pid, 'NSW[0-9]+') THEN substr(loc_pid, 4) END AS loc_id
FROM suburb_bounds
"""

SUBURB_POSTCODE_LOOKUP_SQL = """
SELECT s.feature_no, s.lc_ply_pid AS suburb_id, s.nsw_loca_2 AS suburb, p.pcode AS postcode
FROM suburb_bounds s
LEFT JOIN (SELECT * FROM postcodes WHERE state = 'NSW') p ON p.locality IS NOT DISTINCT FROM s.nsw_loca_2
"""

# The statements below read the intersecting pairs from a table
# ``suburb_lga_pairs(suburb_feature_no, lga_feature_no)`` (DuckDB has no
# polygon predicates); the tests fill it with a brute-force pair list.

HAS_GEOMETRY_SQL = ("(geometry_type IN ('Polygon', 'MultiPolygon') AND coordinates IS NOT NULL "
                    "AND trim(coordinates) <> '[]')")

BUILD_GAZETTEER_SQL = f"""
SELECT l.feature_no, l.suburb_id, l.suburb, l.postcode, g.lg_ply_pid AS lga_id, g.nsw_lga__3 AS lga
FROM ({SUBURB_POSTCODE_LOOKUP_SQL}) l
JOIN suburb_lga_pairs p ON p.suburb_feature_no = l.feature_no
JOIN lga_bounds g ON g.feature_no = p.lga_feature_no
"""

GAZETTEER_FEATURE_IDS_SQL = f"""
SELECT concat_ws(':', suburb_id, coalesce(CAST(postcode AS VARCHAR), ''), lga_id) AS feature_id,
       suburb_id, postcode, lga_id, count(*) AS rows
FROM ({BUILD_GAZETTEER_SQL}) GROUP BY suburb_id, postcode, lga_id
"""

SUBURBS_OUTSIDE_LGAS_SQL = f"""
SELECT feature_no, lc_ply_pid AS suburb_id, nsw_loca_2 AS suburb, coalesce({HAS_GEOMETRY_SQL}, false) AS has_geometry
FROM suburb_bounds
WHERE feature_no NOT IN (SELECT suburb_feature_no FROM suburb_lga_pairs)
"""

SUBURBS_WITHOUT_POSTCODE_SQL = """
SELECT feature_no, lc_ply_pid AS suburb_id, nsw_loca_2 AS suburb,
       feature_no IN (SELECT suburb_feature_no FROM suburb_lga_pairs) AS in_gazetteer
FROM suburb_bounds s
WHERE NOT EXISTS (SELECT 1 FROM postcodes p WHERE p.state = 'NSW' AND p.locality = s.nsw_loca_2)
"""

NAMESAKE_SUBURBS_SQL = """
SELECT s.nsw_loca_2 AS suburb, count(DISTINCT s.feature_no) AS features,
       count(DISTINCT p.lga_feature_no) AS lgas
FROM suburb_bounds s LEFT JOIN suburb_lga_pairs p ON p.suburb_feature_no = s.feature_no
WHERE s.nsw_loca_2 IS NOT NULL
GROUP BY s.nsw_loca_2
HAVING count(DISTINCT s.feature_no) >= 2
"""

LGA_SUBURB_COUNTS_SQL = """
SELECT g.feature_no AS lga_feature_no, g.lg_ply_pid AS lga_id, g.nsw_lga__3 AS lga,
       count(DISTINCT p.suburb_feature_no) AS suburbs
FROM lga_bounds g LEFT JOIN suburb_lga_pairs p ON p.lga_feature_no = g.feature_no
GROUP BY ALL
"""

POSTCODE_LGA_COVERAGE_SQL = f"""
SELECT postcode, lga_id, max(lga) AS lga, count(DISTINCT feature_no) AS suburbs
FROM ({BUILD_GAZETTEER_SQL}) WHERE postcode IS NOT NULL GROUP BY postcode, lga_id
"""

_COUNTED_SQL = """
SELECT owner_id, p_code
FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY row_no) AS rn FROM customer_report)
WHERE rn = 1 AND state = 'NSW' AND p_code IS NOT NULL
"""

CUSTOMER_DENSITY_MAP_SQL = f"""
SELECT g.*, coalesce(c.customers, 0) AS postcode_count
FROM ({BUILD_GAZETTEER_SQL}) g
LEFT JOIN (SELECT p_code, count(*) AS customers FROM ({_COUNTED_SQL}) GROUP BY p_code) c
  ON c.p_code = g.postcode
"""

DOMINANT_FRANCHISE_MAP_SQL = f"""
WITH counts AS (
  SELECT p_code,
         CASE WHEN upper(franchise) IN ('BMW', 'KAWASAKI', 'KTM') THEN upper(franchise) ELSE 'NONE' END AS label,
         count(*) AS rows
  FROM customer_report WHERE state = 'NSW' AND p_code IS NOT NULL GROUP BY 1, 2),
leaders AS (
  SELECT p_code, label FROM (
    SELECT *, row_number() OVER (PARTITION BY p_code ORDER BY rows DESC, label) AS rn FROM counts)
  WHERE rn = 1)
SELECT g.*, coalesce(l.label, 'NONE') AS franchise
FROM ({BUILD_GAZETTEER_SQL}) g LEFT JOIN leaders l ON l.p_code = g.postcode
"""

CUSTOMER_POSTCODES_OFF_MAP_SQL = f"""
SELECT c.p_code, count(*) AS customers,
       c.p_code IN (SELECT pcode FROM postcodes) AS in_postcodes
FROM ({_COUNTED_SQL}) c
WHERE c.p_code NOT IN (SELECT postcode FROM ({BUILD_GAZETTEER_SQL}) WHERE postcode IS NOT NULL)
GROUP BY c.p_code
"""

LGA_CUSTOMER_COUNTS_SQL = f"""
WITH gaz AS ({BUILD_GAZETTEER_SQL}),
reach AS (
  SELECT DISTINCT g.lga_id, c.owner_id
  FROM gaz g JOIN ({_COUNTED_SQL}) c ON c.p_code = g.postcode)
SELECT l.lga_id, l.lga, count(r.lga_id) AS customers
FROM (SELECT lga_id, max(lga) AS lga FROM gaz GROUP BY lga_id) l
LEFT JOIN reach r ON r.lga_id = l.lga_id
GROUP BY l.lga_id, l.lga
"""

UNMAPPED_OWNER_SHARE_SQL = f"""
SELECT CASE WHEN c.p_code NOT IN (SELECT pcode FROM postcodes) THEN 'unknown_postcode'
            WHEN c.p_code NOT IN (SELECT pcode FROM postcodes WHERE state = 'NSW') THEN 'no_nsw_locality'
            WHEN c.p_code NOT IN (SELECT postcode FROM ({BUILD_GAZETTEER_SQL}) WHERE postcode IS NOT NULL)
              THEN 'off_map'
            ELSE 'mapped' END AS "case",
       count(*) AS owners
FROM ({_COUNTED_SQL}) c
GROUP BY 1
"""

EXPORT_DENSITY_GEOJSON_SQL = f"""
SELECT concat_ws(':', suburb_id, coalesce(CAST(postcode AS VARCHAR), ''), lga_id) AS feature_id,
       arg_min(suburb, feature_no) AS suburb, any_value(postcode) AS postcode,
       arg_min(lga, feature_no) AS lga, arg_min(postcode_count, feature_no) AS postcode_count
FROM ({CUSTOMER_DENSITY_MAP_SQL}) GROUP BY suburb_id, postcode, lga_id
"""

EXPORT_FRANCHISE_GEOJSON_SQL = f"""
SELECT concat_ws(':', suburb_id, coalesce(CAST(postcode AS VARCHAR), ''), lga_id) AS feature_id,
       arg_min(suburb, feature_no) AS suburb, any_value(postcode) AS postcode,
       arg_min(lga, feature_no) AS lga, arg_min(franchise, feature_no) AS franchise,
       CASE arg_min(franchise, feature_no) WHEN 'BMW' THEN '#0166B1' WHEN 'KAWASAKI' THEN '#6BBF23'
            WHEN 'KTM' THEN '#FF6600' WHEN 'NONE' THEN 'lightgrey' END AS color
FROM ({DOMINANT_FRANCHISE_MAP_SQL}) GROUP BY suburb_id, postcode, lga_id
"""


def _decode_layer_sql(table: str, columns: str) -> str:
    """Shape counts and bounding box of one boundary table, in DuckDB."""
    return f"""
WITH f AS (
  SELECT *,
         CASE WHEN geometry_type = 'Polygon'
                THEN try_cast(from_json('[' || coordinates || ']', '[[[["DOUBLE"]]]]') AS DOUBLE[][][][])
              WHEN geometry_type = 'MultiPolygon'
                THEN try_cast(from_json(coordinates, '[[[["DOUBLE"]]]]') AS DOUBLE[][][][]) END AS parsed
  FROM {table}),
g AS (
  SELECT *, CASE WHEN geometry_type = 'Polygon' AND len(parsed[1]) > 0 THEN parsed
                 WHEN geometry_type = 'MultiPolygon' AND len(parsed) > 0 THEN parsed END AS mp
  FROM f)
SELECT {columns}, geometry_type, mp IS NOT NULL AS has_geometry,
       coalesce(len(mp), 0) AS parts,
       coalesce(list_sum(list_transform(mp, lambda p: len(p))), 0) AS rings,
       coalesce(list_sum(list_transform(mp, lambda p: list_sum(list_transform(p, lambda r: len(r))))), 0) AS points,
       list_min(list_transform(flatten(flatten(mp)), lambda q: q[1])) AS min_x,
       list_min(list_transform(flatten(flatten(mp)), lambda q: q[2])) AS min_y,
       list_max(list_transform(flatten(flatten(mp)), lambda q: q[1])) AS max_x,
       list_max(list_transform(flatten(flatten(mp)), lambda q: q[2])) AS max_y
FROM g
"""


DECODE_SUBURB_LAYER_SQL = _decode_layer_sql(
    "suburb_bounds", "feature_no, lc_ply_pid AS suburb_id, nsw_loca_2 AS suburb")
DECODE_LGA_LAYER_SQL = _decode_layer_sql(
    "lga_bounds", "feature_no, lg_ply_pid AS lga_id, nsw_lga__3 AS lga, nsw_lga__2 AS long_name")


def _problems_sql(layer: str, table: str, name_column: str) -> str:
    """One row per feature and problem of one boundary table, in DuckDB."""
    return f"""
SELECT '{layer}' AS layer, feature_no, problem FROM (
  SELECT feature_no, unnest(list_filter([
      CASE WHEN missing THEN 'no_geometry' END,
      CASE WHEN NOT missing AND geometry_type NOT IN ('Polygon', 'MultiPolygon') THEN 'unknown_type' END,
      CASE WHEN len(list_filter(flatten(mp), lambda r: len(r) > 0 AND r[1] <> r[len(r)])) > 0
           THEN 'open_ring' END,
      CASE WHEN len(list_filter(flatten(mp), lambda r: len(r) < 4)) > 0 THEN 'short_ring' END,
      CASE WHEN name IS NULL THEN 'no_name' END], lambda x: x IS NOT NULL)) AS problem
  FROM (
    SELECT *, CASE WHEN geometry_type = 'Polygon' AND len(parsed[1]) > 0 THEN parsed
                   WHEN geometry_type = 'MultiPolygon' AND len(parsed) > 0 THEN parsed END AS mp
    FROM (
      SELECT feature_no, {name_column} AS name, geometry_type,
             geometry_type IS NULL OR coordinates IS NULL OR trim(coordinates) = '[]' AS missing,
             CASE WHEN geometry_type = 'Polygon'
                    THEN try_cast(from_json('[' || coordinates || ']', '[[[["DOUBLE"]]]]') AS DOUBLE[][][][])
                  WHEN geometry_type = 'MultiPolygon'
                    THEN try_cast(from_json(coordinates, '[[[["DOUBLE"]]]]') AS DOUBLE[][][][]) END AS parsed
      FROM {table})))
"""


INVALID_BOUNDARY_FEATURES_SQL = (_problems_sql("suburb", "suburb_bounds", "nsw_loca_2")
                                 + " UNION ALL "
                                 + _problems_sql("lga", "lga_bounds", "nsw_lga__3"))

"""Postcode suggestions for suburbs that the gazetteer can't match by exact name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from payatlas.operators.similar_names import within_edits
from payatlas.plans.gazetteer import (nsw_postcodes, suburb_neighbours, suburb_postcode_lookup,
                                      suburbs_without_postcode)

MAX_EDITS = 2


def plain_name(name: Column) -> Column:
    """A name in upper case without white space around it."""
    return F.upper(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def suggest_suburb_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """The most similar localities of each suburb without a postcode, at most two edits away.

    ``nearby`` tells suggestions that a neighbouring suburb supports from chance likeness.
    """
    lonely = (suburbs_without_postcode(spark, folder).where(F.col("suburb").isNotNull())
              .select("feature_no", "suburb", plain_name(F.col("suburb")).alias("name")))
    places = nsw_postcodes(spark, folder).distinct().withColumn("name", plain_name(F.col("locality")))
    similar = within_edits(lonely, places, "name", MAX_EDITS)
    nearest = similar.groupBy("left").agg(F.min("distance").alias("distance"))
    found = (lonely.withColumnRenamed("name", "left").join(similar.join(nearest, ["left", "distance"]), "left")
             .join(places.withColumnRenamed("name", "right"), "right")
             .select("feature_no", "suburb", "locality", F.col("pcode").alias("postcode"), "distance"))

    pairs = suburb_neighbours(spark, folder)
    both = pairs.select(F.col("feature_no_a").alias("feature_no"), F.col("feature_no_b").alias("other")).unionByName(
        pairs.select(F.col("feature_no_b").alias("feature_no"), F.col("feature_no_a").alias("other")))
    known = suburb_postcode_lookup(spark, folder).select(F.col("feature_no").alias("other"), "postcode")
    around = both.join(known, "other").select("feature_no", "postcode").distinct().withColumn("nearby", F.lit(True))
    return (found.join(around, ["feature_no", "postcode"], "left")
            .select("feature_no", "suburb", "locality", "postcode", "distance", F.coalesce("nearby", F.lit(False)).alias("nearby")))


# DuckDB statement over the input tables plus ``suburb_neighbours``, comparing all pairs.
SUGGEST_SUBURB_POSTCODES_SQL = r"""
WITH known AS (
  SELECT DISTINCT s.feature_no, p.pcode FROM suburb_bounds s
  JOIN postcodes p ON p.state = 'NSW' AND p.locality = s.nsw_loca_2),
pairs AS (
  SELECT DISTINCT s.feature_no, s.nsw_loca_2 AS suburb, p.locality, p.pcode AS postcode,
         levenshtein(upper(trim(s.nsw_loca_2)), upper(trim(p.locality))) AS distance
  FROM suburb_bounds s, postcodes p
  WHERE p.state = 'NSW' AND s.nsw_loca_2 IS NOT NULL AND s.feature_no NOT IN (SELECT feature_no FROM known))
SELECT p.*, EXISTS (
         SELECT 1 FROM suburb_neighbours n JOIN known k ON k.pcode = p.postcode
         WHERE (n.feature_no_a = p.feature_no AND n.feature_no_b = k.feature_no)
            OR (n.feature_no_b = p.feature_no AND n.feature_no_a = k.feature_no)) AS nearby
FROM pairs p
WHERE distance <= 2 AND distance = (SELECT min(distance) FROM pairs q WHERE q.feature_no = p.feature_no)
"""

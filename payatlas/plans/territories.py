"""Sales territories: which suburbs each branch covers.

Rules (``territory_rules``) list, per territory, the LGAs it covers and a
priority (1 first), plus LGAs and suburbs to exclude.  Excluded LGAs are
removed before the spatial join; a territory's *members* are the suburb
names of pairs with its LGAs.  A pair is labelled by its suburb **name**:
the best-priority territory holding that name, else ``Other``.  So all
features of a name share one label, including distant namesakes and pairs
with LGAs outside the territory.

Because intersection is decided pair by pair, removing excluded LGAs
before or after the join gives the same pairs; the shared suburb-LGA pair
table is reused and the excluded LGAs are dropped from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from payatlas.functions.labels import (OTHER_COLOUR, OTHER_TERRITORY,
                                       TERRITORY_COLOURS_BY_PRIORITY, prefixed_digits)
from payatlas.operators.grouping import leading_label
from payatlas.plans import customers
from payatlas.plans.gazetteer import (lga_layer, nsw_postcodes, suburb_layer,
                                      suburb_lga_pair_table, suburb_neighbours)
from payatlas.sources.tables import read_table, require_columns, shared_table, stored, table_path

# Steps between suburbs that one job takes before its result is stored.
STEPS_PER_JOB = 6


def rules(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "territory_rules")
    require_columns(df, ["rule_no", "kind", "name", "territory", "priority"], "territory_rules")
    return df


def territory_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suburb-LGA pairs without excluded LGAs (null LGA names stay)."""
    excluded = rules(spark, folder).where(F.col("kind") == "exclude_lga").select(
        F.col("name").alias("lga")).distinct()
    lgas = lga_layer(spark, folder).select(F.col("feature_no").alias("lga_feature_no"), "lga")
    kept = lgas.join(excluded, "lga", "left_anti")
    suburbs = suburb_layer(spark, folder).select(
        F.col("feature_no").alias("suburb_feature_no"), "suburb_id", "suburb", "loc_pid")
    return (suburb_lga_pair_table(spark, folder).join(kept, "lga_feature_no")
            .join(suburbs, "suburb_feature_no"))


def territory_members(spark: SparkSession, folder: str) -> DataFrame:
    """``territory, suburb, priority``: the suburb names of each territory."""
    listed = rules(spark, folder).where(F.col("kind") == "territory")
    priority = listed.groupBy("territory").agg(F.min("priority").alias("priority"))
    covers = listed.select("territory", F.col("name").alias("lga")).distinct()
    names = territory_pairs(spark, folder).select("lga", "suburb")
    return (names.join(covers, "lga").select("territory", "suburb").distinct()
            .join(priority, "territory"))


def labelled_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Territory pairs minus excluded suburbs, with ``color`` and ``color_code``
    (shared table: the territory map and its reports all read it)."""
    inputs = [table_path(folder, t) for t in ("suburb_bounds", "lga_bounds", "territory_rules")]
    return shared_table(spark, "territory-labels", inputs, lambda: _label_pairs(spark, folder))


def _label_pairs(spark: SparkSession, folder: str) -> DataFrame:
    excluded = rules(spark, folder).where(F.col("kind") == "exclude_suburb").select(
        F.col("name").alias("suburb")).distinct()
    pairs = territory_pairs(spark, folder).join(excluded, "suburb", "left_anti")
    best = (territory_members(spark, folder).groupBy("suburb")
            .agg(F.min(F.struct("priority", "territory")).alias("best"))
            .select(F.col("suburb").alias("member"), F.col("best.priority").alias("priority"),
                    F.col("best.territory").alias("territory")))
    out = pairs.join(best, pairs["suburb"].eqNullSafe(best["member"]), "left")
    colour = F.col("priority")
    code_map = F.create_map(*[x for k, v in TERRITORY_COLOURS_BY_PRIORITY.items()
                              for x in (F.lit(k), F.lit(v))])
    return out.select(
        "suburb_feature_no", "suburb_id", prefixed_digits(F.col("loc_pid")).alias("loc_id"),
        "suburb", "lga_feature_no", "lga",
        F.coalesce(F.col("territory"), F.lit(OTHER_TERRITORY)).alias("color"),
        F.when(colour.isNull(), F.lit(OTHER_COLOUR))
        .otherwise(F.try_element_at(code_map, colour)).alias("color_code"))


def _postcode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (pcode, territory label) reached through NSW localities."""
    names = labelled_pairs(spark, folder).select("suburb", "color").distinct()
    return (nsw_postcodes(spark, folder).join(names, F.col("locality") == F.col("suburb"))
            .select("pcode", F.col("color").alias("territory")).distinct())


# --------------------------------------------------------------------- jobs

def territory_lga_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suburb-LGA pairs for territory planning, excluded LGAs removed."""
    return territory_pairs(spark, folder).select("suburb_feature_no", "suburb",
                                                 "lga_feature_no", "lga")


def territory_suburb_names(spark: SparkSession, folder: str) -> DataFrame:
    """The suburb names of each territory, with its priority."""
    return territory_members(spark, folder).select("territory", "suburb", "priority")


def assign_sales_territories(spark: SparkSession, folder: str) -> DataFrame:
    """Every territory pair with its territory label and map colour."""
    return labelled_pairs(spark, folder)


def contested_suburb_names(spark: SparkSession, folder: str) -> DataFrame:
    """Suburb names claimed by several territories, and the winner."""
    members = territory_members(spark, folder)
    contested = (members.groupBy("suburb")
                 .agg(F.count(F.lit(1)).alias("territories"),
                      F.min(F.struct("priority", "territory")).alias("best"))
                 .where(F.col("territories") >= 2))
    labelled = labelled_pairs(spark, folder).groupBy("suburb").agg(
        F.count(F.lit(1)).alias("pairs")).withColumnRenamed("suburb", "name")
    return (contested.join(labelled, contested["suburb"].eqNullSafe(labelled["name"]), "left")
            .select("suburb", "territories", F.col("best.territory").alias("winner"),
                    F.coalesce("pairs", F.lit(0).cast("bigint")).alias("pairs")))


def territory_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs, suburb names and suburb features per territory label."""
    return (labelled_pairs(spark, folder).groupBy(F.col("color").alias("territory"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("suburb").alias("suburbs"),
                 F.countDistinct("suburb_feature_no").alias("features")))


def territory_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counted owners reaching each territory label through their postcode.

    Owners are counted per postcode first (each owner has one postcode), so
    the join to territory labels moves one row per postcode, not per owner.
    """
    per_postcode = customers.owners_per_postcode(customers.report_rows(spark, folder))
    reach = _postcode_labels(spark, folder)
    counts = (per_postcode.join(reach, per_postcode["p_code"] == reach["pcode"])
              .groupBy("territory").agg(F.sum("customers").alias("customers")))
    labels = labelled_pairs(spark, folder).select(F.col("color").alias("territory")).distinct()
    return (labels.join(counts, "territory", "left")
            .select("territory", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")))


def dominant_franchise_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Leading franchise label in each territory label.

    Every NSW report row with a postcode votes for its franchise label in
    each territory label its postcode's localities reach.  Returns the
    winner (ties to the alphabetically first label), its rows, and the
    territory's total rows.  Rows are counted per postcode and label before
    the join, so the busiest postcode is one row, not a hot key.
    """
    counts = customers.franchise_counts(customers.report_rows(spark, folder))
    reach = _postcode_labels(spark, folder)
    per_territory = (counts.join(reach, counts["p_code"] == reach["pcode"])
                     .groupBy("territory", "label").agg(F.sum("rows").cast("bigint").alias("rows")))
    totals = per_territory.groupBy("territory").agg(F.sum("rows").cast("bigint").alias("territory_rows"))
    leaders = leading_label(per_territory, ["territory"], "label", "rows")
    return (leaders.join(totals, "territory")
            .select("territory", F.col("label").alias("franchise"), "rows", "territory_rows"))


def fewest_steps(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """The nearest seed label of everything that ``links`` connect to a seed.

    ``seeds`` has ``node`` and an ordered ``label``; ``links`` has ``node, other`` in both
    directions.  Returns ``node, steps, label``, the smallest label where several are
    equally near.  Each pass carries labels one link further, and what has a label
    keeps it, so the work ends when a job labels nothing new.
    """
    moves = links.select("node", "other", F.lit(1).alias("step")).unionByName(
        links.select("node", F.col("node").alias("other"), F.lit(0).alias("step")).distinct())
    moves = stored(moves, "links")
    # A seed without links has no move of its own.
    alone = seeds.join(links, "node", "left_anti").groupBy("node").agg(F.min("label").alias("label"))
    found = stored(seeds.join(links, "node", "left_semi").select("node", F.struct(F.lit(0).alias("steps"), "label").alias("best")),
                   "steps")
    count, before = found.count(), -1
    while count != before:
        for _ in range(STEPS_PER_JOB):
            further = F.struct((F.col("best.steps") + F.col("step")).alias("steps"), F.col("best.label").alias("label"))
            found = (found.join(moves, "node").groupBy(F.col("other").alias("node"))
                     .agg(F.min(further).alias("best")))
        found = stored(found, "steps")
        count, before = found.count(), count
    return found.select("node", "best.steps", "best.label").unionByName(alone.select("node", F.lit(0).alias("steps"), "label"))


def extend_sales_territories(spark: SparkSession, folder: str) -> DataFrame:
    """Every suburb of the territory map with the territory that is the fewest suburbs away."""
    areas = labelled_pairs(spark, folder).select(F.col("suburb_feature_no").alias("node"), "suburb").distinct()
    listed = rules(spark, folder).where(F.col("kind") == "territory")
    label = listed.groupBy("territory").agg(F.min("priority").alias("priority")).select(
        "territory", F.struct("priority", "territory").alias("label"))
    named = listed.select("territory", F.col("name").alias("lga")).distinct().join(label, "territory")
    seeds = (territory_pairs(spark, folder).join(named, "lga").select(F.col("suburb_feature_no").alias("node"), "label")
             .join(areas, "node", "left_semi"))
    pairs = suburb_neighbours(spark, folder).select(F.col("feature_no_a").alias("node"), F.col("feature_no_b").alias("other"))
    links = (pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
             .join(areas, "node", "left_semi").join(areas.select(F.col("node").alias("other")), "other", "left_semi"))
    return (areas.join(fewest_steps(seeds, links), "node", "left")
            .select(F.col("node").alias("feature_no"), "suburb",
                    F.coalesce("label.territory", F.lit(OTHER_TERRITORY)).alias("territory"), "steps"))


# ------------------------------------------------------- reference SQL
# DuckDB statements over the input tables plus a table
# ``suburb_lga_pairs(suburb_feature_no, lga_feature_no)`` of intersecting
# pairs (DuckDB has no polygon predicates); the tests compare them.

TERRITORY_LGA_PAIRS_SQL = """
SELECT s.feature_no AS suburb_feature_no, s.nsw_loca_2 AS suburb, g.feature_no AS lga_feature_no,
       g.nsw_lga__3 AS lga
FROM suburb_lga_pairs p
JOIN suburb_bounds s ON s.feature_no = p.suburb_feature_no
JOIN lga_bounds g ON g.feature_no = p.lga_feature_no
WHERE g.nsw_lga__3 IS NULL
   OR g.nsw_lga__3 NOT IN (SELECT name FROM territory_rules WHERE kind = 'exclude_lga')
"""

TERRITORY_SUBURB_NAMES_SQL = f"""
SELECT DISTINCT r.territory, t.suburb, pr.priority
FROM ({TERRITORY_LGA_PAIRS_SQL}) t
JOIN territory_rules r ON r.kind = 'territory' AND r.name = t.lga
JOIN (SELECT territory, min(priority) AS priority FROM territory_rules WHERE kind = 'territory'
      GROUP BY territory) pr ON pr.territory = r.territory
"""

ASSIGN_SALES_TERRITORIES_SQL = f"""
WITH best AS (
  SELECT suburb, arg_min(territory, priority) AS territory, min(priority) AS priority
  FROM ({TERRITORY_SUBURB_NAMES_SQL}) GROUP BY suburb)
SELECT t.suburb_feature_no, s.lc_ply_pid AS suburb_id,
       CASE WHEN regexp_full_match(s.loc_pid, 'NSW[0-9]+') THEN substr(s.loc_pid, 4) END AS loc_id,
       t.suburb, t.lga_feature_no, t.lga,
       coalesce(b.territory, 'Other') AS color,
       CASE WHEN b.priority IS NULL THEN 'rgba(0,0,0,0)' WHEN b.priority = 1 THEN 'red'
            WHEN b.priority = 2 THEN 'blue' END AS color_code
FROM ({TERRITORY_LGA_PAIRS_SQL}) t
JOIN suburb_bounds s ON s.feature_no = t.suburb_feature_no
LEFT JOIN best b ON b.suburb IS NOT DISTINCT FROM t.suburb
WHERE t.suburb IS NULL
   OR t.suburb NOT IN (SELECT name FROM territory_rules WHERE kind = 'exclude_suburb')
"""

CONTESTED_SUBURB_NAMES_SQL = f"""
WITH members AS ({TERRITORY_SUBURB_NAMES_SQL}),
contested AS (
  SELECT suburb, count(*) AS territories, arg_min(territory, priority) AS winner
  FROM members GROUP BY suburb HAVING count(*) >= 2)
SELECT c.suburb, c.territories, c.winner,
       (SELECT count(*) FROM ({ASSIGN_SALES_TERRITORIES_SQL}) a
        WHERE a.suburb IS NOT DISTINCT FROM c.suburb) AS pairs
FROM contested c
"""

TERRITORY_ROW_COUNTS_SQL = f"""
SELECT color AS territory, count(*) AS rows, count(DISTINCT suburb) AS suburbs,
       count(DISTINCT suburb_feature_no) AS features
FROM ({ASSIGN_SALES_TERRITORIES_SQL}) GROUP BY color
"""

TERRITORY_CUSTOMER_COUNTS_SQL = f"""
WITH labels AS (SELECT DISTINCT suburb, color FROM ({ASSIGN_SALES_TERRITORIES_SQL})),
counted AS (
  SELECT owner_id, p_code
  FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY row_no) AS rn FROM customer_report)
  WHERE rn = 1 AND state = 'NSW' AND p_code IS NOT NULL),
reach AS (
  SELECT DISTINCT l.color, c.owner_id
  FROM counted c
  JOIN postcodes p ON p.state = 'NSW' AND p.pcode = c.p_code
  JOIN labels l ON l.suburb = p.locality)
SELECT t.color AS territory, count(r.color) AS customers
FROM (SELECT DISTINCT color FROM labels) t LEFT JOIN reach r ON r.color = t.color
GROUP BY t.color
"""

EXPORT_TERRITORY_GEOJSON_SQL = f"""
SELECT a.suburb_id || ':' || g.lg_ply_pid AS feature_id, a.suburb, a.loc_id, a.lga,
       a.color_code AS color
FROM ({ASSIGN_SALES_TERRITORIES_SQL}) a JOIN lga_bounds g ON g.feature_no = a.lga_feature_no
"""

DOMINANT_FRANCHISE_BY_TERRITORY_SQL = f"""
WITH labels AS (SELECT DISTINCT suburb, color FROM ({ASSIGN_SALES_TERRITORIES_SQL})),
reach AS (
  SELECT DISTINCT p.pcode, l.color AS territory
  FROM postcodes p JOIN labels l ON l.suburb = p.locality WHERE p.state = 'NSW'),
votes AS (
  SELECT r.territory,
         CASE WHEN upper(c.franchise) IN ('BMW', 'KAWASAKI', 'KTM') THEN upper(c.franchise) ELSE 'NONE' END AS label
  FROM customer_report c JOIN reach r ON r.pcode = c.p_code
  WHERE c.state = 'NSW' AND c.p_code IS NOT NULL),
counts AS (SELECT territory, label, count(*) AS rows FROM votes GROUP BY ALL)
SELECT territory, label AS franchise, rows, territory_rows
FROM (SELECT *, sum(rows) OVER (PARTITION BY territory) AS territory_rows,
             row_number() OVER (PARTITION BY territory ORDER BY rows DESC, label) AS rn FROM counts)
WHERE rn = 1
"""

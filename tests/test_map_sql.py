"""Map and territory jobs against DuckDB statements over the same tables,
with the intersecting pairs taken from the brute-force test of every pair."""

import glob
import os

import duckdb
import pandas as pd
import pytest

import brute_geometry as B
from oracle import as_bag
from payatlas.plans import gazetteer as G
from payatlas.plans import maps as M
from payatlas.plans import territories as T

CASES = [
    ("build_gazetteer", G.build_gazetteer, G.BUILD_GAZETTEER_SQL),
    ("gazetteer_feature_ids", G.gazetteer_feature_ids, G.GAZETTEER_FEATURE_IDS_SQL),
    ("suburbs_outside_lgas", G.suburbs_outside_lgas, G.SUBURBS_OUTSIDE_LGAS_SQL),
    ("suburbs_without_postcode", G.suburbs_without_postcode, G.SUBURBS_WITHOUT_POSTCODE_SQL),
    ("namesake_suburbs", G.namesake_suburbs, G.NAMESAKE_SUBURBS_SQL),
    ("lga_suburb_counts", G.lga_suburb_counts, G.LGA_SUBURB_COUNTS_SQL),
    ("postcode_lga_coverage", G.postcode_lga_coverage, G.POSTCODE_LGA_COVERAGE_SQL),
    ("customer_density_map", M.customer_density_map, G.CUSTOMER_DENSITY_MAP_SQL),
    ("dominant_franchise_map", M.dominant_franchise_map, G.DOMINANT_FRANCHISE_MAP_SQL),
    ("customer_postcodes_off_map", G.customer_postcodes_off_map, G.CUSTOMER_POSTCODES_OFF_MAP_SQL),
    ("lga_customer_counts", G.lga_customer_counts, G.LGA_CUSTOMER_COUNTS_SQL),
    ("unmapped_owner_share", G.unmapped_owner_share, G.UNMAPPED_OWNER_SHARE_SQL),
    ("territory_lga_pairs", T.territory_lga_pairs, T.TERRITORY_LGA_PAIRS_SQL),
    ("territory_suburb_names", T.territory_suburb_names, T.TERRITORY_SUBURB_NAMES_SQL),
    ("assign_sales_territories", T.assign_sales_territories, T.ASSIGN_SALES_TERRITORIES_SQL),
    ("contested_suburb_names", T.contested_suburb_names, T.CONTESTED_SUBURB_NAMES_SQL),
    ("territory_row_counts", T.territory_row_counts, T.TERRITORY_ROW_COUNTS_SQL),
    ("territory_customer_counts", T.territory_customer_counts, T.TERRITORY_CUSTOMER_COUNTS_SQL),
    ("dominant_franchise_by_territory", T.dominant_franchise_by_territory,
     T.DOMINANT_FRANCHISE_BY_TERRITORY_SQL),
    ("export_density_geojson", M.export_density_geojson, G.EXPORT_DENSITY_GEOJSON_SQL),
    ("export_franchise_geojson", M.export_franchise_geojson, G.EXPORT_FRANCHISE_GEOJSON_SQL),
    ("export_territory_geojson", M.export_territory_geojson, T.EXPORT_TERRITORY_GEOJSON_SQL),
]

_connections = {}


def connection(folder):
    if folder not in _connections:
        con = duckdb.connect()
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        q = "select feature_no, geometry_type, coordinates from "
        sub = {r[0]: B.decode(r[1], r[2]) for r in con.execute(q + "suburb_bounds").fetchall()}
        lga = {r[0]: B.decode(r[1], r[2]) for r in con.execute(q + "lga_bounds").fetchall()}
        pairs = pd.DataFrame(sorted(B.all_pairs(sub, lga)),
                             columns=["suburb_feature_no", "lga_feature_no"])
        con.register("pairs_frame", pairs)
        con.execute("CREATE TABLE suburb_lga_pairs AS SELECT * FROM pairs_frame")
        _connections[folder] = con
    return _connections[folder]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, which):
    folder = f"{data_root}/{which}"
    want = as_bag(connection(folder).execute(sql).fetchall())
    got = as_bag(tuple(r) for r in job(spark, folder).collect())
    assert not (want - got) and not (got - want), (
        f"missing {list((want - got).items())[:5]} extra {list((got - want).items())[:5]}")

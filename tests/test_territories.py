import json

from payatlas.plans import territories as T
from test_geometry import LGAS, SUBURBS, poly, square

RULES = "rule_no long, kind string, name string, territory string, priority int"


def test_labels_go_by_name_and_priority(spark, folder):
    folder("lga_bounds", [(1, "L1", "NORTH", "N", *poly(square(0.0, 0.0, 1.0))),
                          (2, "L2", "SOUTH", "S", *poly(square(0.0, -1.0, 1.0))),
                          (3, "L3", "PARK", "P", *poly(square(1.0, 0.0, 1.0))),
                          (4, "L4", None, "NULL NAME", *poly(square(10.0, 10.0, 1.0)))], LGAS)
    folder("suburb_bounds", [
        (1, "s1", "NSW01", "BOTH", *poly(square(0.2, -0.2, 0.4))),     # meets NORTH and SOUTH
        (2, "s2", "NSW2", "FAR BOTH", *poly(square(10.2, 10.2, 0.2))),  # null-named LGA
        (3, "s3", "NSW3", "BOTH", *poly(square(10.5, 10.5, 0.2))),      # distant namesake
        (4, "s4", "NSW4", "SKIP ME", *poly(square(0.1, 0.1, 0.1))),
        (5, "s5", "NSW5", "EDGE", *poly(square(0.9, 0.5, 0.5))),       # meets NORTH and PARK
    ], SUBURBS)
    folder("territory_rules", [(1, "territory", "SOUTH", "Tallowood", 2),
                               (2, "territory", "NORTH", "Harbourline", 1),
                               (3, "territory", "NORTH", "Tallowood", 2),
                               (4, "territory", "NOWHERE", "Tallowood", 2),
                               (5, "exclude_lga", "PARK", None, None),
                               (6, "exclude_suburb", "SKIP ME", None, None)], RULES)
    rows = {(r["suburb_feature_no"], r["lga_feature_no"]): (r["color"], r["color_code"], r["loc_id"])
            for r in T.assign_sales_territories(spark, folder.path).collect()}
    assert rows == {
        (1, 1): ("Harbourline", "red", "01"), (1, 2): ("Harbourline", "red", "01"),
        (3, 4): ("Harbourline", "red", "3"), (2, 4): ("Other", "rgba(0,0,0,0)", "2"),
        (5, 1): ("Harbourline", "red", "5"),
    }
    members = {(r["territory"], r["suburb"]) for r in T.territory_suburb_names(spark, folder.path).collect()}
    assert ("Tallowood", "BOTH") in members and ("Harbourline", "SKIP ME") in members
    contested = {r["suburb"]: (r["territories"], r["winner"], r["pairs"])
                 for r in T.contested_suburb_names(spark, folder.path).collect()}
    assert contested["BOTH"] == (2, "Harbourline", 3)
    assert contested["SKIP ME"] == (2, "Harbourline", 0)

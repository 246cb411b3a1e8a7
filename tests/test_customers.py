import pytest

from oracle import assert_same
from payatlas.plans import customers as C

REPORT = "row_no long, owner_id string, state string, p_code int, franchise string"

CASES = [
    ("first_owner_records", C.first_owner_records, C.FIRST_OWNER_RECORDS_SQL),
    ("customers_per_postcode", C.customers_per_postcode, C.CUSTOMERS_PER_POSTCODE_SQL),
    ("franchise_recode_audit", C.franchise_recode_audit, C.FRANCHISE_RECODE_AUDIT_SQL),
    ("franchise_counts_by_postcode", C.franchise_counts_by_postcode,
     C.FRANCHISE_COUNTS_BY_POSTCODE_SQL),
    ("dominant_franchise_by_postcode", C.dominant_franchise_by_postcode,
     C.DOMINANT_FRANCHISE_BY_POSTCODE_SQL),
    ("tied_franchise_postcodes", C.tied_franchise_postcodes, C.TIED_FRANCHISE_POSTCODES_SQL),
    ("owner_state_changes", C.owner_state_changes, C.OWNER_STATE_CHANGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), folder, sql)


def test_first_row_decides_state(spark, folder):
    # Owner 1 is first seen in VIC, then twice in NSW 2000: not counted.
    # Owner 2 is first seen in NSW 2000; the null owner group counts once.
    folder("customer_report", [
        (1, "1", "VIC", 3000, "ktm"), (2, "1", "NSW", 2000, "ktm"), (3, "1", "NSW", 2000, "ktm"),
        (4, "2", "NSW", 2000, "BMW"), (5, None, "NSW", 2000, "bmw"), (6, None, "NSW", 2001, None),
        (7, "3", " NSW", 2000, "KTM"), (8, "4", "nsw", 2000, "KTM"), (9, "5", "NSW", None, "KTM"),
    ], REPORT)
    got = {r["p_code"]: r["customers"] for r in C.customers_per_postcode(spark, folder.path).collect()}
    assert got == {2000: 2}
    leaders = {r["p_code"]: (r["franchise"], r["rows"])
               for r in C.dominant_franchise_by_postcode(spark, folder.path).collect()}
    # All NSW rows vote: 2000 has ktm x2, BMW x1, bmw x1 -> BMW 2 ties KTM 2, BMW wins.
    assert leaders[2000] == ("BMW", 2)
    assert leaders[2001] == ("NONE", 1)


def test_none_competes_and_ties_go_alphabetically(spark, folder):
    folder("customer_report", [
        (1, "a", "NSW", 2000, "KTM"), (2, "b", "NSW", 2000, "BMW"),
        (3, "c", "NSW", 2001, "Honda"), (4, "d", "NSW", 2001, None), (5, "e", "NSW", 2001, "BMW"),
        (6, "f", "NSW", 2002, " BMW"), (7, "g", "NSW", 2002, "BMW "),
    ], REPORT)
    leaders = {r["p_code"]: r["franchise"] for r in
               C.dominant_franchise_by_postcode(spark, folder.path).collect()}
    assert leaders == {2000: "BMW", 2001: "NONE", 2002: "NONE"}
    labels = {r["franchise"]: r["label"] for r in C.franchise_recode_audit(spark, folder.path).collect()}
    assert labels[" BMW"] == "NONE" and labels["BMW "] == "NONE" and labels[None] == "NONE"
    tied = {r["p_code"]: (r["tied"], r["winner"]) for r in
            C.tied_franchise_postcodes(spark, folder.path).collect()}
    assert tied == {2000: (2, "BMW")}


def test_hot_owner_is_one_group(spark, folder):
    # One fleet account holds most rows; it still yields one first row.
    rows = [(i, "1000001", "NSW" if i % 2 else "VIC", 2000 + i % 3, "BMW") for i in range(2000)]
    rows += [(5000 + i, str(i), "NSW", 2000, "KTM") for i in range(50)]
    folder("customer_report", rows, REPORT)
    first = {r["owner_id"]: r["row_no"] for r in C.first_owner_records(spark, folder.path).collect()}
    assert first["1000001"] == 0 and len(first) == 51

import pytest

from oracle import assert_same
from payatlas.plans import gazetteer as G
from payatlas.plans import refresh as R
from payatlas.plans import restatement

CASES = [
    ("history_rejected_rows", R.history_rejected_rows, R.HISTORY_REJECTED_ROWS_SQL),
    ("ledger_high_water_marks", R.ledger_high_water_marks, R.LEDGER_HIGH_WATER_MARKS_SQL),
    ("multi_postcode_suburbs", G.multi_postcode_suburbs, G.MULTI_POSTCODE_SUBURBS_SQL),
    ("clean_locality_ids", G.clean_locality_ids, G.CLEAN_LOCALITY_IDS_SQL),
    ("suburb_postcode_lookup", G.suburb_postcode_lookup, G.SUBURB_POSTCODE_LOOKUP_SQL),
    ("decode_suburb_layer", G.decode_suburb_layer, G.DECODE_SUBURB_LAYER_SQL),
    ("decode_lga_layer", G.decode_lga_layer, G.DECODE_LGA_LAYER_SQL),
    ("invalid_boundary_features", G.invalid_boundary_features, G.INVALID_BOUNDARY_FEATURES_SQL),
    ("refresh_ledger", R.refresh_ledger, R.REFRESH_LEDGER_SQL),
    ("restate_ledger", restatement.restate_ledger, restatement.RESTATE_LEDGER_SQL),
    ("late_payout_rows", R.late_payout_rows, R.LATE_PAYOUT_ROWS_SQL),
    ("drop_refresh_outcomes", R.drop_refresh_outcomes, R.DROP_REFRESH_OUTCOMES_SQL),
    ("import_ledger_history", R.import_ledger_history, R.IMPORT_LEDGER_HISTORY_SQL),
    ("current_ledger", R.current_ledger, R.CURRENT_LEDGER_SQL),
    ("payout_type_counts", R.payout_type_counts, R.PAYOUT_TYPE_COUNTS_SQL),
    ("ledger_repeated_rows", R.ledger_repeated_rows, R.LEDGER_REPEATED_ROWS_SQL),
    ("distinct_customers_per_feed", R.distinct_customers_per_feed, R.DISTINCT_CUSTOMERS_PER_FEED_SQL),
    ("ledger_feed_date_range", R.ledger_feed_date_range, R.LEDGER_FEED_DATE_RANGE_SQL),
    ("feed_monthly_totals", R.feed_monthly_totals, R.FEED_MONTHLY_TOTALS_SQL),
    ("feed_refresh_status", R.feed_refresh_status, R.FEED_REFRESH_STATUS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), folder, sql)

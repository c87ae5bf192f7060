"""Every job that has an SQL statement of its result returns the same rows as DuckDB running that SQL."""

import pytest

from tariffline.jobs import cleaning, currency, drift, history, market, matching, quality, review, workbooks
from tests.helpers import duck_rows, rows_of

CASES = [
    (cleaning.add_year_month, cleaning.ADD_YEAR_MONTH_SQL),
    (quality.bitzer_model_shares, quality.BITZER_MODEL_SHARES_SQL),
    (cleaning.classify_competitor, cleaning.CLASSIFY_COMPETITOR_SQL),
    (cleaning.classify_keyword_type, cleaning.CLASSIFY_KEYWORD_TYPE_SQL),
    (drift.compare_periods, drift.COMPARE_PERIODS_SQL),
    (history.competitor_market_share, history.COMPETITOR_MARKET_SHARE_SQL),
    (currency.convert_currency, currency.CONVERT_CURRENCY_SQL),
    (drift.daily_totals, drift.DAILY_TOTALS_SQL),
    (drift.detect_drift, drift.DETECT_DRIFT_SQL),
    (quality.distinct_values, quality.DISTINCT_VALUES_SQL),
    (matching.drop_dictionary_words, matching.DROP_DICTIONARY_WORDS_SQL),
    (cleaning.drop_low_unit_price, cleaning.DROP_LOW_UNIT_PRICE_SQL),
    (cleaning.drop_nonpositive_quantity, cleaning.DROP_NONPOSITIVE_QUANTITY_SQL),
    (quality.duplicate_lines_report, quality.DUPLICATE_LINES_REPORT_SQL),
    (cleaning.exclude_car_makers, cleaning.EXCLUDE_CAR_MAKERS_SQL),
    (cleaning.exclude_parts, cleaning.EXCLUDE_PARTS_SQL),
    (currency.fill_daily_rates, currency.FILL_DAILY_RATES_SQL),
    (cleaning.floats_to_ints, cleaning.FLOATS_TO_INTS_SQL),
    (history.competitor_type_trend, history.COMPETITOR_TYPE_TREND_SQL),
    (history.notebook_report, history.NOTEBOOK_REPORT_SQL),
    (history.history_snapshot_write, history.HISTORY_SNAPSHOT_WRITE_SQL),
    (matching.impute_weight_quantities, matching.IMPUTE_WEIGHT_QUANTITIES_SQL),
    (workbooks.index_catalog, workbooks.INDEX_CATALOG_SQL),
    (workbooks.ingest_workbooks, workbooks.INGEST_WORKBOOKS_SQL),
    (cleaning.join_bitzer_tokens, cleaning.JOIN_BITZER_TOKENS_SQL),
    (cleaning.keep_catalog_companies, cleaning.KEEP_CATALOG_COMPANIES_SQL),
    (workbooks.late_rows_report, workbooks.LATE_ROWS_REPORT_SQL),
    (history.latest_report_period, history.LATEST_REPORT_PERIOD_SQL),
    (workbooks.load_new_batch, workbooks.LOAD_NEW_BATCH_SQL),
    (quality.major_exporter_share, quality.MAJOR_EXPORTER_SHARE_SQL),
    (matching.match_models, matching.MATCH_MODELS_SQL),
    (matching.match_models_by_token, matching.MATCH_MODELS_BY_TOKEN_SQL),
    (history.merge_history_dedup, history.MERGE_HISTORY_DEDUP_SQL),
    (currency.missing_fx_rows, currency.MISSING_FX_ROWS_SQL),
    (currency.monthly_competitor_eur, currency.MONTHLY_COMPETITOR_EUR_SQL),
    (history.monthly_model_summary, history.MONTHLY_MODEL_SUMMARY_SQL),
    (cleaning.override_types, cleaning.OVERRIDE_TYPES_SQL),
    (history.period_report, history.PERIOD_REPORT_SQL),
    (drift.period_stats, drift.PERIOD_STATS_SQL),
    (quality.product_line_counts, quality.PRODUCT_LINE_COUNTS_SQL),
    (quality.profile_columns, quality.PROFILE_COLUMNS_SQL),
    (quality.quantity_density, quality.QUANTITY_DENSITY_SQL),
    (quality.quantity_stats_by_unit, quality.QUANTITY_STATS_BY_UNIT_SQL),
    (history.read_history_valid, history.READ_HISTORY_VALID_SQL),
    (workbooks.read_model_catalog, workbooks.READ_MODEL_CATALOG_SQL),
    (workbooks.replay_last_month, workbooks.REPLAY_LAST_MONTH_SQL),
    (cleaning.rewrite_bock_codes, cleaning.REWRITE_BOCK_CODES_SQL),
    (workbooks.scan_year_folders, workbooks.SCAN_YEAR_FOLDERS_SQL),
    (quality.slice_counts, quality.SLICE_COUNTS_SQL),
    (quality.split_at_date, quality.SPLIT_AT_DATE_SQL),
    (workbooks.split_increment, workbooks.SPLIT_INCREMENT_SQL),
    (workbooks.stage_counts, workbooks.STAGE_COUNTS_SQL),
    (workbooks.supplier_alias_list, workbooks.SUPPLIER_ALIAS_LIST_SQL),
    (history.trailing_months, history.TRAILING_MONTHS_SQL),
    (workbooks.translate_headers, workbooks.TRANSLATE_HEADERS_SQL),
    (quality.unexpected_types, quality.UNEXPECTED_TYPES_SQL),
    (quality.unidentified_by_hs_code, quality.UNIDENTIFIED_BY_HS_CODE_SQL),
    (quality.unknown_model_rate, quality.UNKNOWN_MODEL_RATE_SQL),
    (quality.unknown_type_rate, quality.UNKNOWN_TYPE_RATE_SQL),
    (quality.unmatched_descriptions, quality.UNMATCHED_DESCRIPTIONS_SQL),
    (quality.value_shares, quality.VALUE_SHARES_SQL),
    (workbooks.workbook_missing_columns, workbooks.WORKBOOK_MISSING_COLUMNS_SQL),
    (market.check_exporter_rules, market.CHECK_EXPORTER_RULES_SQL),
    (market.competitor_price_change, market.COMPETITOR_PRICE_CHANGE_SQL),
    (market.suggest_catalog_codes, market.SUGGEST_CATALOG_CODES_SQL),
    (market.supplier_switching, market.SUPPLIER_SWITCHING_SQL),
    (review.parts_quarantine, review.PARTS_QUARANTINE_SQL),
    (review.monthly_type_mix, review.MONTHLY_TYPE_MIX_SQL),
    (review.importer_concentration, review.IMPORTER_CONCENTRATION_SQL),
    (review.unit_price_bands, review.UNIT_PRICE_BANDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_its_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    got = job(spark, base)
    assert rows_of(got) == duck_rows(base, sql, got.columns)

"""Every configured job equals its SQL statement on the sf0.01 tables and on the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from tests.support import assert_matches_sql
from txfeatures.jobs import audits as ja
from txfeatures.jobs import features as jf
from txfeatures.jobs import profiles as jp
from txfeatures.jobs import runs as jr
from txfeatures.jobs import feeds as jd
from txfeatures.jobs import lookups as jl
from txfeatures.jobs import reports as jq

CASES = [
    ("features_as_stored", ja.features_as_stored, ja.FEATURES_AS_STORED_SQL),
    ("changed_client_days", ja.changed_client_days, ja.CHANGED_CLIENT_DAYS_SQL),
    ("features_as_of", jl.features_as_of, jl.FEATURES_AS_OF_SQL),
    ("feature_target_strength", jl.feature_target_strength, jl.FEATURE_TARGET_STRENGTH_SQL),
    ("monthly_feature_drift", jl.monthly_feature_drift, jl.MONTHLY_FEATURE_DRIFT_SQL),
    ("load_transactions", jf.load_transactions, jf.LOAD_TRANSACTIONS_SQL),
    ("derive_event_date", jf.derive_event_date, jf.DERIVE_EVENT_DATE_SQL),
    ("filter_day", jf.filter_day, jf.FILTER_DAY_SQL),
    ("filter_date_range", jf.filter_date_range, jf.FILTER_DATE_RANGE_SQL),
    ("filter_client_bucket", jf.filter_client_bucket, jf.FILTER_CLIENT_BUCKET_SQL),
    ("require_columns", jf.require_columns, jf.REQUIRE_COLUMNS_SQL),
    ("require_non_empty", jf.require_non_empty, jf.REQUIRE_NON_EMPTY_SQL),
    ("row_count", jf.row_count, jf.ROW_COUNT_SQL),
    ("empty_days", jf.empty_days, jf.EMPTY_DAYS_SQL),
    ("client_daily_features", jf.client_daily_features, jf.CLIENT_DAILY_FEATURES_SQL),
    ("daily_mean_amount", jf.daily_mean_amount, jf.DAILY_MEAN_AMOUNT_SQL),
    ("end_of_day_rolling_mean", jf.end_of_day_rolling_mean, jf.END_OF_DAY_ROLLING_MEAN_SQL),
    ("daily_event_type_baseline", jf.daily_event_type_baseline, jf.DAILY_EVENT_TYPE_BASELINE_SQL),
    ("client_mean_for_day", jf.client_mean_for_day, jf.CLIENT_MEAN_FOR_DAY_SQL),
    ("client_lifetime_mean", jf.client_lifetime_mean, jf.CLIENT_LIFETIME_MEAN_SQL),
    ("rolling_mean_rows", jf.rolling_mean_rows, jf.ROLLING_MEAN_ROWS_SQL),
    ("rolling_mean_min_samples", jf.rolling_mean_min_samples, jf.ROLLING_MEAN_MIN_SAMPLES_SQL),
    ("order_client_history", jf.order_client_history, jf.ORDER_CLIENT_HISTORY_SQL),
    ("client_event_type_mean", jf.client_event_type_mean, jf.CLIENT_EVENT_TYPE_MEAN_SQL),
    ("same_day_event_type_mean", jf.same_day_event_type_mean, jf.SAME_DAY_EVENT_TYPE_MEAN_SQL),
    ("rolling_mean_days", jf.rolling_mean_days, jf.ROLLING_MEAN_DAYS_SQL),
    ("calendar_daily_features", jf.calendar_daily_features, jf.CALENDAR_DAILY_FEATURES_SQL),
    ("point_in_time_daily_features", jf.point_in_time_daily_features, jf.POINT_IN_TIME_DAILY_FEATURES_SQL),
    ("client_day_profile", jp.client_day_profile, jp.CLIENT_DAY_PROFILE_SQL),
    ("client_day_profile_range", jp.client_day_profile_range, jp.CLIENT_DAY_PROFILE_RANGE_SQL),
    ("order_by_date", jp.order_by_date, jp.ORDER_BY_DATE_SQL),
    ("union_days", jp.union_days, jp.UNION_DAYS_SQL),
    ("client_history_profile", jp.client_history_profile, jp.CLIENT_HISTORY_PROFILE_SQL),
    ("rolling_mean_list", jp.rolling_mean_list, jp.ROLLING_MEAN_LIST_SQL),
    ("event_type_mean_list", jp.event_type_mean_list, jp.EVENT_TYPE_MEAN_LIST_SQL),
    ("union_buckets", jp.union_buckets, jf.CLIENT_DAILY_FEATURES_SQL),
    ("daily_run_from_snapshot", jr.daily_run_from_snapshot, jr.DAILY_RUN_FROM_SNAPSHOT_SQL),
    ("daily_run", jr.daily_run, jr.DAILY_RUN_SQL),
    ("backfill_run", jr.backfill_run, jr.BACKFILL_RUN_SQL),
    ("bucketed_backfill", jr.bucketed_backfill, jr.BUCKETED_BACKFILL_SQL),
    ("incremental_refresh", jr.incremental_refresh, jr.INCREMENTAL_REFRESH_SQL),
    ("refresh_plan", jr.refresh_plan, jr.REFRESH_PLAN_SQL),
    ("stale_days", jr.stale_days, jr.STALE_DAYS_SQL),
    ("missing_partitions", jr.missing_partitions, jr.MISSING_PARTITIONS_SQL),
    ("latest_partition_state", jr.latest_partition_state, jr.LATEST_PARTITION_STATE_SQL),
    ("ingest_partner_text_feed", jd.ingest_partner_text_feed, jd.INGEST_PARTNER_TEXT_FEED_SQL),
    ("partner_feed_quarantine", jd.partner_feed_quarantine, jd.PARTNER_FEED_QUARANTINE_SQL),
    ("parse_timestamp", jd.parse_timestamp, jd.PARSE_TIMESTAMP_SQL),
    ("combined_daily_features", jd.combined_daily_features, jd.COMBINED_DAILY_FEATURES_SQL),
    ("partner_feed_overlap", jd.partner_feed_overlap, jd.PARTNER_FEED_OVERLAP_SQL),
    ("late_arrival_report", jq.late_arrival_report, jq.LATE_ARRIVAL_REPORT_SQL),
    ("duplicate_deliveries", jq.duplicate_deliveries, jq.DUPLICATE_DELIVERIES_SQL),
    ("dedup_transactions", jq.dedup_transactions, jq.DEDUP_TRANSACTIONS_SQL),
    ("data_quality_report", jq.data_quality_report, jq.DATA_QUALITY_REPORT_SQL),
    ("event_type_variants", jq.event_type_variants, jq.EVENT_TYPE_VARIANTS_SQL),
    ("client_activity_span", jq.client_activity_span, jq.CLIENT_ACTIVITY_SPAN_SQL),
    ("daily_totals", jq.daily_totals, jq.DAILY_TOTALS_SQL),
    ("event_type_mix", jq.event_type_mix, jq.EVENT_TYPE_MIX_SQL),
    ("daily_feature_summary", jq.daily_feature_summary, jq.DAILY_FEATURE_SUMMARY_SQL),
    ("top_clients_by_volume", jq.top_clients_by_volume, jq.TOP_CLIENTS_BY_VOLUME_SQL),
    ("clients_split_across_folds", jq.clients_split_across_folds, jq.CLIENTS_SPLIT_ACROSS_FOLDS_SQL),
    ("feature_restatement", jq.feature_restatement, jq.FEATURE_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, name, job, sql, folder):
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, base_dir), sql, base_dir)

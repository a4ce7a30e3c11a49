"""Every report that SQL can state is compared with its SQL over the same tables.

Each case runs on the smallest data set and on the ``odd`` set (NULLs, blanks,
repeated rows and keys, malformed text).
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from quarry.plans import bills as B
from quarry.plans import exports as E
from quarry.plans import logins as L
from quarry.plans import media as M
from quarry.plans import orders as O
from quarry.plans import reviews as R
from quarry.plans import sequences as Q
from quarry.plans import staff as S
from quarry.plans import trends as T
from quarry.plans import visits as V
from quarry.streaming import traffic as W

CASES = {
    "geolocate_logins": (L.geolocate_logins_job, L.GEOLOCATE_LOGINS_SQL),
    "daily_unique_accounts": (L.daily_unique_accounts_job, L.DAILY_UNIQUE_ACCOUNTS_SQL),
    "linked_accounts": (L.linked_accounts_job, L.LINKED_ACCOUNTS_SQL),
    "ip_coverage_gaps": (L.ip_coverage_gaps_job, L.IP_COVERAGE_GAPS_SQL),
    "page_transitions": (Q.page_transitions_job, Q.PAGE_TRANSITIONS_SQL),
    "hourly_site_traffic": (W.hourly_site_traffic_job, W.HOURLY_TRAFFIC_SQL),
    "monthly_unique_accounts": (L.monthly_unique_accounts_job, L.MONTHLY_UNIQUE_ACCOUNTS_SQL),
    "driver_day_sheet": (T.driver_day_sheet_job, T.DRIVER_DAY_SHEET_SQL),
    "receiver_statement": (lambda spark, root: B.receiver_statement(spark.read.parquet(f"{root}/bill_records.parquet")), B.RECEIVER_STATEMENT_SQL),
    "first_logins_wide": (L.first_logins_wide_job, L.FIRST_LOGINS_WIDE_SQL),
    "province_daily_trend": (L.province_daily_trend_job, L.PROVINCE_DAILY_TREND_SQL),
    "province_top_accounts": (L.province_top_accounts_job, L.PROVINCE_TOP_ACCOUNTS_SQL),
    "login_time_dispersion": (L.login_time_dispersion_job, L.LOGIN_TIME_DISPERSION_SQL),
    "quarantine_malformed_logins": (L.quarantine_malformed_logins_job, L.QUARANTINE_MALFORMED_LOGINS_SQL),
    "load_login_partitions": (L.load_login_partitions_job, L.LOAD_LOGIN_PARTITIONS_SQL),
    "reload_one_login_day": (L.reload_one_login_day_job, L.RELOAD_ONE_LOGIN_DAY_SQL),
    "member_item_lists": (O.member_item_lists_job, O.MEMBER_ITEM_LISTS_SQL),
    "member_order_history": (O.member_order_history_job, O.MEMBER_ORDER_HISTORY_SQL),
    "order_aligned_lists": (O.order_aligned_lists_job, O.ORDER_ALIGNED_LISTS_SQL),
    "member_item_sets": (O.member_item_sets_job, O.MEMBER_ITEM_SETS_SQL),
    "order_item_string": (O.order_item_string_job, O.ORDER_ITEM_STRING_SQL),
    "order_item_prefixed": (O.order_item_prefixed_job, O.ORDER_ITEM_PREFIXED_SQL),
    "render_order_pairs": (O.render_order_pairs_job, O.RENDER_ORDER_PAIRS_SQL),
    "order_price_lists": (O.order_price_lists_job, O.ORDER_PRICE_LISTS_SQL),
    "member_order_tuples": (O.member_order_tuples_job, O.MEMBER_ORDER_TUPLES_SQL),
    "shared_items": (O.shared_items_job, O.SHARED_ITEMS_SQL),
    "repeat_purchases": (O.repeat_purchases_job, O.REPEAT_PURCHASES_SQL),
    "order_item_match_flags": (O.order_item_match_flags_job, O.ORDER_ITEM_MATCH_FLAGS_SQL),
    "inline_lookup_join": (O.inline_lookup_join_job, O.INLINE_LOOKUP_JOIN_SQL),
    "distinct_member_codes": (O.distinct_member_codes_job, O.DISTINCT_MEMBER_CODES_SQL),
    "duplicate_order_ids": (O.duplicate_order_ids_job, O.DUPLICATE_ORDER_IDS_SQL),
    "collapse_order_lines": (O.collapse_order_lines_job, O.COLLAPSE_ORDER_LINES_SQL),
    "conform_orders_schema": (O.conform_orders_schema_job, O.CONFORM_ORDERS_SCHEMA_SQL),
    "price_square_pairs": (O.price_square_pairs_job, O.PRICE_SQUARE_PAIRS_SQL),
    "rank_tiers": (O.rank_tiers_job, O.RANK_TIERS_SQL),
    "top_spenders": (O.top_spenders_job, O.TOP_SPENDERS_SQL),
    "top_brand_items": (O.top_brand_items_job, O.TOP_BRAND_ITEMS_SQL),
    "item_gap_to_brand_max": (O.item_gap_to_brand_max_job, O.ITEM_GAP_TO_BRAND_MAX_SQL),
    "order_totals": (O.order_totals_job, O.ORDER_TOTALS_SQL),
    "brand_price_stats": (O.brand_price_stats_job, O.BRAND_PRICE_STATS_SQL),
    "orders_per_member_code": (O.orders_per_member_code_job, O.ORDERS_PER_MEMBER_CODE_SQL),
    "member_price_share": (O.member_price_share_job, O.MEMBER_PRICE_SHARE_SQL),
    "member_positive_flag": (O.member_positive_flag_job, O.MEMBER_POSITIVE_FLAG_SQL),
    "sum_with_null_groups": (O.sum_with_null_groups_job, O.SUM_WITH_NULL_GROUPS_SQL),
    "member_spend_dispersion": (O.member_spend_dispersion_job, O.MEMBER_SPEND_DISPERSION_SQL),
    "member_price_geomean": (O.member_price_geomean_job, O.MEMBER_PRICE_GEOMEAN_SQL),
    "daily_volume_spine": (O.daily_volume_spine_job, O.DAILY_VOLUME_SPINE_SQL),
    "date_gaps": (O.date_gaps_job, O.DATE_GAPS_SQL),
    "active_days_to_sorted_set": (O.active_days_to_sorted_set_job, O.ACTIVE_DAYS_SQL),
    "chunked_fold_by_key": (B.chunked_fold_by_key_job, B.CHUNKED_FOLD_BY_KEY_SQL),
    "daily_volume_lag_lead": (B.daily_volume_lag_lead_job, B.DAILY_VOLUME_LAG_LEAD_SQL),
    "combine_global_totals": (B.combine_global_totals_job, B.COMBINE_GLOBAL_TOTALS_SQL),
    "incremental_merge_staff": (S.incremental_merge_staff_job, S.INCREMENTAL_MERGE_STAFF_SQL),
    "copy_table": (S.copy_table_job, S.COPY_TABLE_SQL),
    "name_predicate_counts": (S.name_predicate_counts_job, S.NAME_PREDICATE_COUNTS_SQL),
    "name_length_adult": (S.name_length_adult_job, S.NAME_LENGTH_ADULT_SQL),
    "new_visitors": (V.new_visitors_job, V.NEW_VISITORS_SQL),
    "new_visitors_per_site": (V.new_visitors_per_site_job, V.NEW_VISITORS_PER_SITE_SQL),
    "write_partitioned_visits": (V.write_partitioned_visits_job, V.WRITE_PARTITIONED_VISITS_SQL),
    "site_pairs_not_equal": (V.site_pairs_not_equal_job, V.SITE_PAIRS_NOT_EQUAL_SQL),
    "keyed_trip_snapshot": (E.keyed_trip_snapshot_job, E.KEYED_TRIP_SNAPSHOT_SQL),
    "export_single_csv": (E.export_single_csv_job, E.EXPORT_SINGLE_CSV_SQL),
    "export_csv_parts": (E.export_csv_parts_job, E.EXPORT_CSV_PARTS_SQL),
    "compact_login_files": (E.compact_login_files_job, E.COMPACT_LOGIN_FILES_SQL),
    "sql_over_parquet_path": (E.sql_over_parquet_path_job, E.SQL_OVER_PARQUET_PATH_SQL),
    "tag_membership": (M.tag_membership_job, M.TAG_MEMBERSHIP_SQL),
    "media_genres_normalized": (M.media_genres_normalized_job, M.MEDIA_GENRES_NORMALIZED_SQL),
    "review_tokens": (R.review_tokens_job, R.REVIEW_TOKENS_SQL),
    "explode_tags": (M.explode_tags_job, M.EXPLODE_TAGS_SQL),
    "doc_attribute_lookup": (M.doc_attribute_lookup_job, M.DOC_ATTRIBUTE_LOOKUP_SQL),
    "word_count": (R.word_count_job, R.WORD_COUNT_SQL),
    "index_order_codes": (R.index_order_codes_job, R.INDEX_ORDER_CODES_SQL),
    "index_all_string_columns": (R.index_all_string_columns_job, R.INDEX_ALL_STRING_COLUMNS_SQL),
    "media_tag_counts": (T.media_tag_counts_job, T.MEDIA_TAG_COUNTS_SQL),
    "trip_daily_rollup": (T.trip_daily_rollup_job, T.TRIP_DAILY_ROLLUP_SQL),
    "visitor_retention": (T.visitor_retention_job, T.VISITOR_RETENTION_SQL),
    "category_revenue_trend": (T.category_revenue_trend_job, T.CATEGORY_REVENUE_TREND_SQL),
    "visit_sessions": (Q.visit_sessions_job, Q.VISIT_SESSIONS_SQL),
    "items_bought_together": (Q.items_bought_together_job, Q.ITEMS_BOUGHT_TOGETHER_SQL),
    "member_purchase_sequence": (Q.member_purchase_sequence_job, Q.MEMBER_PURCHASE_SEQUENCE_SQL),
    "staff_change_history": (Q.staff_change_history_job, Q.STAFF_CHANGE_HISTORY_SQL),
    "member_geometric_mean": (Q.member_geometric_mean_job, O.MEMBER_PRICE_GEOMEAN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), root, sql)

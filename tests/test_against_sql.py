"""Every job with a SQL statement of its result matches DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from textmill.plans import custom, events, logs, numbers, pairs, recommend, text, weather
from textmill.streaming import jobs as streams

CASES = {
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "word_count_export": (text.word_count_export, text.WORD_COUNT_EXPORT_SQL),
    "word_tokens": (text.word_tokens, text.WORD_TOKENS_SQL),
    "top_words": (text.top_words, text.TOP_WORDS_SQL),
    "word_count_by_file": (text.word_count_by_file, text.WORD_COUNT_BY_FILE_SQL),
    "word_count_stream": (streams.word_count_stream, text.WORD_COUNT_SQL),
    "number_total": (numbers.number_total, numbers.NUMBER_TOTAL_SQL),
    "number_total_by_line": (numbers.number_total_by_line, numbers.NUMBER_TOTAL_BY_LINE_SQL),
    "number_total_by_frequency": (numbers.number_total_by_frequency, numbers.NUMBER_TOTAL_SQL),
    "line_sums": (numbers.line_sums, numbers.LINE_SUMS_SQL),
    "malformed_number_lines": (numbers.malformed_number_lines, numbers.MALFORMED_NUMBER_LINES_SQL),
    "number_value_frequencies": (numbers.number_value_frequencies, numbers.NUMBER_VALUE_FREQUENCIES_SQL),
    "number_total_stream": (streams.number_total_stream, numbers.NUMBER_TOTAL_SQL),
    "weather_records": (weather.weather_records, weather.WEATHER_RECORDS_SQL),
    "skipped_weather_lines": (weather.skipped_weather_lines, weather.SKIPPED_WEATHER_LINES_SQL),
    "yearly_max_temperature": (weather.yearly_max_temperature, weather.YEARLY_MAX_TEMPERATURE_SQL),
    "yearly_mean_temperature": (weather.yearly_mean_temperature, weather.YEARLY_MEAN_TEMPERATURE_SQL),
    "yearly_quality_mean_temperature": (
        weather.yearly_quality_mean_temperature,
        weather.YEARLY_QUALITY_MEAN_TEMPERATURE_SQL,
    ),
    "top_five_temperatures": (weather.top_five_temperatures, weather.TOP_FIVE_TEMPERATURES_SQL),
    "top_five_temperatures_padded": (
        weather.top_five_temperatures_padded,
        weather.TOP_FIVE_TEMPERATURES_PADDED_SQL,
    ),
    "top_temperatures_per_year": (weather.top_temperatures_per_year, weather.TOP_TEMPERATURES_PER_YEAR_SQL),
    "station_yearly_max_temperature": (
        weather.station_yearly_max_temperature,
        weather.STATION_YEARLY_MAX_TEMPERATURE_SQL,
    ),
    "station_yearly_mean_temperature": (
        weather.station_yearly_mean_temperature,
        weather.STATION_YEARLY_MEAN_TEMPERATURE_SQL,
    ),
    "hourly_page_views": (logs.hourly_page_views, logs.HOURLY_PAGE_VIEWS_SQL),
    "weather_quality_summary": (weather.weather_quality_summary, weather.WEATHER_QUALITY_SUMMARY_SQL),
    "duplicate_weather_reports": (weather.duplicate_weather_reports, weather.DUPLICATE_WEATHER_REPORTS_SQL),
    "late_weather_lines": (weather.late_weather_lines, weather.LATE_WEATHER_LINES_SQL),
    "yearly_max_temperature_stream": (streams.yearly_max_temperature_stream, weather.YEARLY_MAX_TEMPERATURE_SQL),
    "yearly_mean_temperature_stream": (
        streams.yearly_mean_temperature_stream,
        weather.YEARLY_MEAN_TEMPERATURE_SQL,
    ),
    "int_pair_records": (pairs.int_pair_records, pairs.INT_PAIR_RECORDS_SQL),
    "secondary_sort": (pairs.secondary_sort, pairs.SECONDARY_SORT_SQL),
    "secondary_sort_unsigned": (pairs.secondary_sort_unsigned, pairs.SECONDARY_SORT_UNSIGNED_SQL),
    "ordered_groups": (pairs.ordered_groups, pairs.ORDERED_GROUPS_SQL),
    "partitioned_sort": (pairs.partitioned_sort, pairs.PARTITIONED_SORT_SQL),
    "pair_group_sizes": (pairs.pair_group_sizes, pairs.PAIR_GROUP_SIZES_SQL),
    "pair_secondary_sort_report": (pairs.pair_secondary_sort_report, pairs.PAIR_SECONDARY_SORT_REPORT_SQL),
    "access_log_records": (logs.access_log_records, logs.ACCESS_LOG_RECORDS_SQL),
    "malformed_access_lines": (logs.malformed_access_lines, logs.MALFORMED_ACCESS_LINES_SQL),
    "access_log_cleaning": (logs.access_log_cleaning, logs.ACCESS_LOG_CLEANING_SQL),
    "access_log_export": (logs.access_log_export, logs.ACCESS_LOG_EXPORT_SQL),
    "daily_page_views": (logs.daily_page_views, logs.DAILY_PAGE_VIEWS_SQL),
    "daily_registrations": (logs.daily_registrations, logs.DAILY_REGISTRATIONS_SQL),
    "daily_unique_ips": (logs.daily_unique_ips, logs.DAILY_UNIQUE_IPS_SQL),
    "daily_bounce_ips": (logs.daily_bounce_ips, logs.DAILY_BOUNCE_IPS_SQL),
    "daily_log_report": (logs.daily_log_report, logs.DAILY_LOG_REPORT_SQL),
    "top_urls": (logs.top_urls, logs.TOP_URLS_SQL),
    "top_client_ips": (logs.top_client_ips, logs.TOP_CLIENT_IPS_SQL),
    "status_counts_by_day": (logs.status_counts_by_day, logs.STATUS_COUNTS_BY_DAY_SQL),
    "bytes_served_by_ip": (logs.bytes_served_by_ip, logs.BYTES_SERVED_BY_IP_SQL),
    "sliding_request_counts": (logs.sliding_request_counts, logs.SLIDING_REQUEST_COUNTS_SQL),
    "ip_sessions": (logs.ip_sessions, logs.IP_SESSIONS_SQL),
    "late_log_lines": (logs.late_log_lines, logs.LATE_LOG_LINES_SQL),
    "access_log_cleaning_stream": (streams.access_log_cleaning_stream, logs.ACCESS_LOG_CLEANING_SQL),
    "hourly_page_views_stream": (streams.hourly_page_views_stream, logs.HOURLY_PAGE_VIEWS_SQL),
    "ip_sessions_stream": (streams.ip_sessions_stream, logs.IP_SESSIONS_SQL),
    "hourly_status_counts_stream": (streams.hourly_status_counts_stream, logs.HOURLY_STATUS_COUNTS_SQL),
    "rating_records": (recommend.rating_records, recommend.RATING_RECORDS_SQL),
    "rejected_rating_lines": (recommend.rejected_rating_lines, recommend.REJECTED_RATING_LINES_SQL),
    "user_vectors": (recommend.user_vectors, recommend.USER_VECTORS_SQL),
    "item_pairs": (recommend.item_pairs, recommend.ITEM_PAIRS_SQL),
    "item_cooccurrence": (recommend.item_cooccurrence, recommend.ITEM_COOCCURRENCE_SQL),
    "unique_ratings": (recommend.unique_ratings, recommend.UNIQUE_RATINGS_SQL),
    "partial_scores": (recommend.partial_scores, recommend.PARTIAL_SCORES_SQL),
    "item_recommendation_explain": (recommend.item_recommendation_explain, recommend.ITEM_RECOMMENDATION_EXPLAIN_SQL),
    "item_recommendation": (recommend.item_recommendation, recommend.ITEM_RECOMMENDATION_SQL),
    "recommendation_resume": (recommend.recommendation_resume, recommend.ITEM_RECOMMENDATION_SQL),
    "recommendation_scores_all_users": (
        recommend.recommendation_scores_all_users,
        recommend.RECOMMENDATION_SCORES_ALL_USERS_SQL,
    ),
    "top_recommendations_unrated": (
        recommend.top_recommendations_unrated,
        recommend.TOP_RECOMMENDATIONS_UNRATED_SQL,
    ),
    "top_cooccurring_items": (recommend.top_cooccurring_items, recommend.TOP_COOCCURRING_ITEMS_SQL),
    "item_rating_counts": (recommend.item_rating_counts, recommend.ITEM_RATING_COUNTS_SQL),
    "word_tfidf_by_file": (text.word_tfidf_by_file, text.WORD_TFIDF_BY_FILE_SQL),
    "station_monthly_anomalies": (weather.station_monthly_anomalies, weather.STATION_MONTHLY_ANOMALIES_SQL),
    "yearly_temperature_report": (weather.yearly_temperature_report, weather.YEARLY_TEMPERATURE_REPORT_SQL),
    "page_transitions": (logs.page_transitions, logs.PAGE_TRANSITIONS_SQL),
    "visitor_retention": (logs.visitor_retention, logs.VISITOR_RETENTION_SQL),
    "thread_activity": (logs.thread_activity, logs.THREAD_ACTIVITY_SQL),
    "recommendation_holdout_evaluation": (recommend.recommendation_holdout_evaluation, recommend.RECOMMENDATION_HOLDOUT_EVALUATION_SQL),
    "missing_temperature_fill": (weather.missing_temperature_fill, weather.MISSING_TEMPERATURE_FILL_SQL),
    "peak_open_sessions": (logs.peak_open_sessions, logs.PEAK_OPEN_SESSIONS_SQL),
    "traffic_totals": (logs.traffic_totals, logs.TRAFFIC_TOTALS_SQL),
    "item_cooccurrence_stream": (streams.item_cooccurrence_stream, recommend.ITEM_COOCCURRENCE_SQL),
    "group_function_sql": (custom.group_function_sql, custom.GROUP_FUNCTION_SQL),
    "event_properties": (events.event_properties, events.EVENT_PROPERTIES_SQL),
    "recommendation_item_exposure": (recommend.recommendation_item_exposure, recommend.RECOMMENDATION_ITEM_EXPOSURE_SQL),
    "station_temperature_trend": (weather.station_temperature_trend, weather.STATION_TEMPERATURE_TREND_SQL),
    "registration_funnel": (logs.registration_funnel, logs.REGISTRATION_FUNNEL_SQL),
    "word_index": (text.word_index, text.WORD_INDEX_SQL),
    "file_inventory": (custom.file_inventory, custom.FILE_INVENTORY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir).collect(), duckdb_rows(data_dir, sql))

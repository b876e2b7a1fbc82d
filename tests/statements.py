"""Map each named query that is expressible in SQL to the DuckDB statement defining its expected result."""

STATEMENTS = {
    "census_age_indicators": "age_indicators",
    "census_age_pyramid": "age_pyramid",
    "census_analysis_job": "delivered_population_totals",
    "census_apply_revisions": "revised_census",
    "census_area_rollup": "area_rollup",
    "census_cell_changes": "cell_changes",
    "census_distinct_neighbourhoods": "distinct_neighbourhoods",
    "census_district_name_length": "district_name_length",
    "census_infer_schema": "delivered_column_types",
    "census_join_totals_by_full_key": "named_rows_with_area_total",
    "census_join_totals_by_name": "rows_with_namesake_totals",
    "census_load_csv": "delivered_rows",
    "census_neighbourhood_count": "neighbourhood_count",
    "census_overwrite_csv_partitioned": "stored_delivery",
    "census_pivot": "women_by_age",
    "census_pivot_shares": "women_shares_by_age",
    "census_population_projection": "population_projection",
    "census_population_totals": "population_totals",
    "census_protected_release_job": "protected_cells",
    "census_reassigned_sections": "reassigned_sections",
    "census_replace_districts": "refreshed_district_totals",
    "census_revision_history": "revision_history",
    "census_rows_with_group_total": "rows_with_area_total",
    "census_segregation_index": "segregation_index",
    "census_top_foreign_sections": "top_foreign_sections",
    "census_trim_names": "trimmed_census",
    "census_validate_delivery": "rule_failures",
    "census_write_csv_partitioned": "stored_census",
    "census_write_parquet_partitioned": "stored_census",
    "census_yearly_growth": "yearly_growth",
    "log_broken_link_sources": "broken_link_sources",
    "log_broken_links": "broken_links",
    "log_busiest_days": "busiest_days",
    "log_busiest_hours": "busiest_hours",
    "log_click_depth": "click_depths",
    "log_client_networks": "client_networks",
    "log_daily_404_counts": "daily_404_counts",
    "log_daily_404_errors": "daily_404_errors",
    "log_daily_summary": "daily_summary",
    "log_delivery_audit": "delivery_audit",
    "log_directory_rollup": "directory_rollup",
    "log_entry_exit_pages": "entry_and_exit_pages",
    "log_export_read_back": "exported_log",
    "log_file_type_traffic": "file_type_traffic",
    "log_host_peak_rate": "host_peak_rates",
    "log_host_profiles": "host_profiles",
    "log_host_retention": "host_retention",
    "log_ingest_with_quarantine": "ingest_outcomes",
    "log_lenient_export_job": "lenient_protocol_counts",
    "log_method_counts": "method_counts",
    "log_outage_gaps": "outage_gaps",
    "log_page_rank": "page_scores",
    "log_page_transitions": "page_transitions",
    "log_pages_viewed_together": "pages_viewed_together",
    "log_parse_lenient": "lenient_fields",
    "log_parse_strict": "strict_fields",
    "log_parser_comparison": "parser_comparison",
    "log_peak_concurrent_sessions": "peak_concurrent_sessions",
    "log_protocol_counts": "protocol_counts",
    "log_requests_with_host_totals": "requests_with_host_totals",
    "log_resource_byte_shares": "resource_byte_shares",
    "log_sessions": "sessions",
    "log_status_counts": "status_counts",
    "log_status_shares_by_day": "status_shares_by_day",
    "log_top_hosts": "top_hosts",
    "log_top_resource_by_bytes": "top_resource_by_bytes",
    "log_top_resource_by_hits": "top_resource_by_hits",
    "log_top_resources_per_day": "top_resources_per_day",
    "log_traffic_reports_job": "traffic_report_overview",
    "stream_census_revisions": "revised_population_totals",
    "stream_daily_404_errors": "daily_404_errors",
    "stream_log_ingest": "parsed_log_by_day",
    "stream_sessions": "sessions",
    "stream_top_hosts": "top_hosts",
    "stream_traffic_windows": "traffic_windows",
}

# Queries whose row order must also match that of the reference SQL statement.
SORTED_QUERIES = {
    "census_distinct_neighbourhoods",
    "census_pivot",
    "census_population_totals",
    "log_busiest_days",
    "log_busiest_hours",
    "log_daily_404_errors",
    "log_method_counts",
    "log_status_counts",
    "log_top_hosts",
    "stream_top_hosts",
}

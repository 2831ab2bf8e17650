"""Reference SQL (DuckDB dialect) of the jobs whose result SQL can state, by job name.

Each statement reads the landed tables as views named after them. The SQL
lives beside each job's code; this module only gathers it.
"""

from __future__ import annotations

from tickerhouse.plans import filing_jobs, index_jobs, monitoring_jobs, price_jobs


def _gather(module, names: dict[str, str]) -> dict[str, str]:
    return {query: getattr(module, constant) for query, constant in names.items()}


ORACLE_SQL: dict[str, str] = {
    **_gather(
        price_jobs,
        {
            "ticker_data_quality": "TICKER_DATA_QUALITY_SQL",
            "price_profile": "PRICE_PROFILE_SQL",
            "calendar_gaps": "CALENDAR_GAPS_SQL",
            "gap_stats": "GAP_STATS_SQL",
            "day_coverage": "DAY_COVERAGE_SQL",
            "stale_tickers": "STALE_TICKERS_SQL",
            "quality_by_listing": "QUALITY_BY_LISTING_SQL",
            "quality_report_changes": "QUALITY_REPORT_CHANGES_SQL",
            "price_bar_normalize": "PRICE_BAR_NORMALIZE_SQL",
            "price_watermarks": "PRICE_WATERMARKS_SQL",
            "price_fetch_plan": "PRICE_FETCH_PLAN_SQL",
            "price_bars_fetch": "PRICE_BARS_FETCH_SQL",
            "price_load_incremental": "PRICE_LOAD_INCREMENTAL_SQL",
            "price_load_restart": "PRICE_LOAD_INCREMENTAL_SQL",
            "price_load_summary": "PRICE_LOAD_SUMMARY_SQL",
            "price_load_totals": "PRICE_LOAD_TOTALS_SQL",
            "market_data_refresh": "MARKET_DATA_REFRESH_SQL",
            "price_bar_rejects": "PRICE_BAR_REJECTS_SQL",
            "conflicting_price_dates": "CONFLICTING_PRICE_DATES_SQL",
            "price_history_holes": "PRICE_HISTORY_HOLES_SQL",
            "late_bars": "LATE_BARS_SQL",
            "split_restatements": "SPLIT_RESTATEMENTS_SQL",
            "price_bars_outside_request": "PRICE_BARS_OUTSIDE_REQUEST_SQL",
            "price_fetch_failures": "PRICE_FETCH_FAILURES_SQL",
            "unlisted_price_tickers": "UNLISTED_PRICE_TICKERS_SQL",
            "price_bars_merge_latest": "PRICE_BARS_MERGE_LATEST_SQL",
            "price_bars_stream_store": "PRICE_BARS_STREAM_STORE_SQL",
            "price_profile_stream": "PRICE_PROFILE_SQL",
            "fetch_status_by_hour_stream": "FETCH_STATUS_BY_HOUR_SQL",
        },
    ),
    **_gather(monitoring_jobs, {"trading_day_coverage": "TRADING_DAY_COVERAGE_SQL"}),
    **_gather(
        index_jobs,
        {
            "master_index_parse": "MASTER_INDEX_PARSE_SQL",
            "index_parse_rejects": "INDEX_PARSE_REJECTS_SQL",
            "misdated_index_rows": "MISDATED_INDEX_ROWS_SQL",
            "latest_index_quarter": "LATEST_INDEX_QUARTER_SQL",
            "filing_form_counts": "FILING_FORM_COUNTS_SQL",
            "top_filers_by_quarter": "TOP_FILERS_BY_QUARTER_SQL",
            "company_name_variants": "COMPANY_NAME_VARIANTS_SQL",
            "index_fetch_status": "INDEX_FETCH_STATUS_SQL",
            "filing_index_load": "FILING_INDEX_LOAD_SQL",
            "filing_index_reopen_latest": "FILING_INDEX_LOAD_SQL",
            "index_rows_per_quarter": "INDEX_ROWS_PER_QUARTER_SQL",
            "keyed_new_rows": "KEYED_NEW_ROWS_SQL",
            "index_pages_stream_parse": "INDEX_PAGES_STREAM_PARSE_SQL",
        },
    ),
    **_gather(
        filing_jobs,
        {
            "filing_download_queue": "FILING_DOWNLOAD_QUEUE_SQL",
            "filing_documents_fetch": "FILING_DOCUMENTS_FETCH_SQL",
            "filing_records_build": "FILING_RECORDS_BUILD_SQL",
            "filing_text_load": "FILING_TEXT_LOAD_SQL",
            "filing_coverage": "FILING_COVERAGE_SQL",
            "filing_text_sizes": "FILING_TEXT_SIZES_SQL",
            "latest_report_per_ticker": "LATEST_REPORT_PER_TICKER_SQL",
            "stale_filers": "STALE_FILERS_SQL",
            "filing_header_mismatch": "FILING_HEADER_MISMATCH_SQL",
            "queue_accession_conflicts": "QUEUE_ACCESSION_CONFLICTS_SQL",
            "filing_fetch_failures": "FILING_FETCH_FAILURES_SQL",
            "filings_refresh": "FILINGS_REFRESH_SQL",
            "data_checks": "DATA_CHECKS_SQL",
            "filing_docs_stream_store": "FILING_DOCS_STREAM_STORE_SQL",
        },
    ),
}

"""DuckDB statements that state what some jobs return, keyed by job name.

Each statement reads the stored tables as views named ``rate_boards``,
``currency_dim``, ``rate_facts`` and ``rate_payloads``. They live beside the
operators they describe; this module only collects them.
"""

from fxspark.operators import analytics, calendar, ingest, quality, selection, view
from fxspark.plans import report_statements

ORACLE_SQL: dict[str, str] = {
    "rates_with_change": view.RATES_WITH_CHANGE_SQL,
    "join_currency": view.JOIN_CURRENCY_SQL,
    "rates_with_change_facts_only": view.RATES_WITH_CHANGE_FACTS_ONLY_SQL,
    "filter_latest_date": selection.FILTER_LATEST_DATE_SQL,
    "filter_trailing": selection.FILTER_TRAILING_SQL,
    "filter_selection": selection.FILTER_SELECTION_SQL,
    "latest_date": selection.LATEST_DATE_SQL,
    "headline_kpis": analytics.HEADLINE_KPIS_SQL,
    "top_movers": analytics.TOP_MOVERS_SQL,
    "volatility_leaderboard": analytics.VOLATILITY_LEADERBOARD_SQL,
    "volatility_leaderboard_all": analytics.VOLATILITY_LEADERBOARD_ALL_SQL,
    "moving_average": analytics.MOVING_AVERAGE_SQL,
    "moving_average_all": analytics.MOVING_AVERAGE_ALL_SQL,
    "indexed_to_100": analytics.INDEXED_TO_100_SQL,
    "indexed_selected": analytics.INDEXED_SELECTED_SQL,
    "period_change": analytics.PERIOD_CHANGE_SQL,
    "period_change_selected": analytics.PERIOD_CHANGE_SELECTED_SQL,
    "rate_history": analytics.RATE_HISTORY_SQL,
    "hero_series": analytics.HERO_SERIES_SQL,
    "latest_measures": analytics.LATEST_MEASURES_SQL,
    "change_direction": analytics.CHANGE_DIRECTION_SQL,
    "kpi_cards": analytics.KPI_CARDS_SQL,
    "currency_list": analytics.CURRENCY_LIST_SQL,
    "stale_currencies": analytics.STALE_CURRENCIES_SQL,
    "check_constraints": quality.CHECK_CONSTRAINTS_SQL,
    "orphan_facts": quality.ORPHAN_FACTS_SQL,
    "duplicate_keys": quality.DUPLICATE_KEYS_SQL,
    "rate_per_unit_drift": quality.RATE_PER_UNIT_DRIFT_SQL,
    "date_spine": calendar.DATE_SPINE_SQL,
    "pending_dates": calendar.PENDING_DATES_SQL,
    "loaded_dates": calendar.LOADED_DATES_SQL,
    "scan_payloads": ingest.SCAN_PAYLOADS_SQL,
    "explode_payloads": ingest.EXPLODE_PAYLOADS_SQL,
    "parse_quotes": ingest.PARSE_QUOTES_SQL,
    "quarantine_quotes": ingest.QUARANTINE_QUOTES_SQL,
    "payload_status": ingest.PAYLOAD_STATUS_SQL,
    "quarantine_summary": ingest.QUARANTINE_SUMMARY_SQL,
    "weekend_repeats": ingest.WEEKEND_REPEATS_SQL,
    "dedup_batch_quotes": ingest.DEDUP_BATCH_QUOTES_SQL,
    "dedup_currencies": ingest.DEDUP_CURRENCIES_SQL,
    "board_consensus": report_statements.BOARD_CONSENSUS_SQL,
    "board_publication_coverage": report_statements.BOARD_PUBLICATION_COVERAGE_SQL,
    "cross_rates": report_statements.CROSS_RATES_SQL,
    "monthly_rates": report_statements.MONTHLY_RATES_SQL,
    "published_diff_check": report_statements.PUBLISHED_DIFF_CHECK_SQL,
    "rates_in_force": report_statements.RATES_IN_FORCE_SQL,
}

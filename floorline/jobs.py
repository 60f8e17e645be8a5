"""Catalog of runnable jobs: name to ``run_*(spark, root)`` function.

Used by the command line (``python -m floorline``) and by the test suite.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from floorline.plans import analytics, compliance, cycle, daily, groups, history, ledger, loading, market, notices, state

Runner = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Runner] = {
    "below_floor_flags": compliance.run_below_floor_flags,
    "compliance_islands": compliance.run_compliance_islands,
    "seller_group_asof": compliance.run_seller_group_asof,
    "violation_rows": compliance.run_violation_rows,
    "violation_streaks": compliance.run_violation_streaks,
    "detail_streak_report": compliance.run_detail_streak_report,
    "violation_state_refresh": state.run_violation_state_refresh,
    "restricted_state_refresh": state.run_restricted_state_refresh,
    "attributed_open_violations": state.run_attributed_open_violations,
    "state_drift_audit": state.run_state_drift_audit,
    "daily_state_join": daily.run_daily_state_join,
    "restricted_state_join": daily.run_restricted_state_join,
    "daily_summary_report": daily.run_daily_summary_report,
    "summary_sections": daily.run_summary_sections,
    "unassigned_violations": daily.run_unassigned_violations,
    "client_severity_mix": daily.run_client_severity_mix,
    "restricted_client_reports": daily.run_restricted_client_reports,
    "client_report_manifest": daily.run_client_report_manifest,
    "observation_load": loading.run_observation_load,
    "violation_state_load": loading.run_violation_state_load,
    "brand_export_import": loading.run_brand_export_import,
    "snapshot_ingest": loading.run_snapshot_ingest,
    "observation_date_parse": loading.run_observation_date_parse,
    "report_day_observations": loading.run_report_day_observations,
    "excluded_listing_drop": loading.run_excluded_listing_drop,
    "latest_seller_group": groups.run_latest_seller_group,
    "group_restatement": groups.run_group_restatement,
    "group_split_lenient": groups.run_group_split_lenient,
    "group_split_strict": groups.run_group_split_strict,
    "client_slugs": groups.run_client_slugs,
    "seller_group_history": groups.run_seller_group_history,
    "group_name_conflicts": groups.run_group_name_conflicts,
    "client_name_variants": groups.run_client_name_variants,
    "representative_workload": groups.run_representative_workload,
    "seller_client_links": groups.run_seller_client_links,
    "approx_listings_per_client": analytics.run_approx_listings_per_client,
    "price_gap_quantiles": analytics.run_price_gap_quantiles,
    "listing_time_online": analytics.run_listing_time_online,
    "restricted_exposure_by_seller": analytics.run_restricted_exposure_by_seller,
    "restricted_relisting": analytics.run_restricted_relisting,
    "listing_migration": analytics.run_listing_migration,
    "daily_compliance_rates": analytics.run_daily_compliance_rates,
    "client_violation_counts": analytics.run_client_violation_counts,
    "seller_violation_history": analytics.run_seller_violation_history,
    "seller_price_undercut_depth": analytics.run_seller_price_undercut_depth,
    "product_floor_breaches": analytics.run_product_floor_breaches,
    "floor_price_history": analytics.run_floor_price_history,
    "duplicate_observations": analytics.run_duplicate_observations,
    "late_arrival_report": analytics.run_late_arrival_report,
    "price_change_events": analytics.run_price_change_events,
    "export_history_reconcile": analytics.run_export_history_reconcile,
    "excluded_ids_audit": analytics.run_excluded_ids_audit,
    "price_diff_audit": analytics.run_price_diff_audit,
    "product_category": analytics.run_product_category,
    "severity_bands": analytics.run_severity_bands,
    "recipient_address_lists": notices.run_recipient_address_lists,
    "recipient_report_match": notices.run_recipient_report_match,
    "notification_outbox": notices.run_notification_outbox,
    "notice_escalation": notices.run_notice_escalation,
    "notice_effectiveness": notices.run_notice_effectiveness,
    "notice_response_times": notices.run_notice_response_times,
    "representative_response_rates": notices.run_representative_response_rates,
    "repeat_offenders": notices.run_repeat_offenders,
    "ledger_boilerplate_filter": ledger.run_ledger_boilerplate_filter,
    "ledger_record_assembly": ledger.run_ledger_record_assembly,
    "ledger_field_parse": ledger.run_ledger_field_parse,
    "ledger_extraction": ledger.run_ledger_extraction,
    "ledger_file_totals": ledger.run_ledger_file_totals,
    "ledger_monthly_totals": ledger.run_ledger_monthly_totals,
    "ledger_account_balances": ledger.run_ledger_account_balances,
    "undercut_episodes": market.run_undercut_episodes,
    "floor_change_impact": market.run_floor_change_impact,
    "monthly_compliance_scorecard": market.run_monthly_compliance_scorecard,
    "listing_day_history": history.run_listing_day_history,
    "history_gap_fill": history.run_history_gap_fill,
    "daily_compliance_cycle": cycle.run_daily_compliance_cycle,
    "report_banner_check": cycle.run_report_banner_check,
    "suspended_clients": notices.run_suspended_clients,
    "reposts_after_notice": notices.run_reposts_after_notice,
    "ledger_reject_recovery": ledger.run_ledger_reject_recovery,
}

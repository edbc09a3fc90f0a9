"""Registry of the jobs available from the CLI, keyed by name."""

from __future__ import annotations

from winnowry.plans import (
    cleaning,
    end_to_end,
    estimates,
    incremental,
    increments,
    issue_log,
    layers,
    learning,
    links,
    loading,
    marts,
    monitoring,
    orphan_register,
    profiling,
    proposals,
    publishing,
    rechecks,
    rescue,
    resumable,
    rule_sets,
    settlement,
    suggestions,
)
from winnowry.streaming import checks, loads, metrics

JOBS = {
    job.__name__: job
    for job in (
        end_to_end.raw_to_clean,
        end_to_end.csv_to_clean,
        layers.staging_to_clean,
        increments.clean_increment,
        loading.load_raw_csv,
        loading.load_csv_quarantine,
        loading.load_staging,
        incremental.upsert_orders,
        incremental.customer_history,
        incremental.find_resent_files,
        incremental.delivery_drift,
        profiling.profile_dataset,
        profiling.null_counts,
        profiling.column_profile,
        profiling.duplicate_keys,
        profiling.text_pattern_violations,
        profiling.spelling_variants,
        profiling.amount_violations,
        profiling.sigma_outliers,
        profiling.bad_date_formats,
        profiling.date_range_and_sequence,
        profiling.date_text_defects,
        estimates.approx_distinct_profile,
        estimates.approx_amount_quantiles,
        estimates.approx_hot_keys,
        estimates.approx_orphan_screen,
        estimates.approx_key_overlap,
        links.find_orphans,
        links.drop_technical_orphans,
        links.find_induced_orphans,
        links.orders_without_items,
        links.payments_without_order_or_items,
        cleaning.clean_customers,
        cleaning.clean_products,
        cleaning.clean_orders,
        cleaning.clean_order_items,
        cleaning.clean_payments,
        cleaning.clean_dataset,
        cleaning.clean_dataset_retain,
        cleaning.clean_with_audit_history,
        cleaning.log_value_issues,
        cleaning.log_reference_issues,
        cleaning.build_orphan_register,
        cleaning.dedup_keep_oldest,
        resumable.resume_cleaning,
        publishing.publish_clean,
        publishing.publish_payments,
        publishing.refresh_clean,
        publishing.constraint_gate,
        issue_log.setup_audit_tables,
        issue_log.check_finding_columns,
        issue_log.append_new_issues,
        issue_log.resolve_issues,
        issue_log.resolve_technical_orphan_issues,
        issue_log.log_null_fields,
        issue_log.issue_backlog,
        issue_log.audit_trail_check,
        issue_log.sample_issues_for_review,
        orphan_register.register_orphans,
        orphan_register.resolve_orphans,
        orphan_register.reconcile_orphans,
        orphan_register.prune_orphan_register,
        orphan_register.recover_late_parents,
        orphan_register.check_register_columns,
        rechecks.resolve_stale_issues,
        rechecks.reprocess_recovered_orphans,
        monitoring.quality_scorecard,
        monitoring.cleaning_impact,
        monitoring.text_change_log,
        monitoring.freight_audit_gaps,
        monitoring.converge_outlier_limits,
        settlement.reconcile_payments,
        settlement.find_doubled_payments,
        rescue.repair_near_miss_keys,
        rescue.standardize_dates,
        rescue.standardize_amounts,
        rescue.rescue_raw,
        proposals.winsorize_by_category,
        proposals.fill_missing_prices,
        proposals.cluster_misspellings,
        proposals.link_duplicate_customers,
        learning.predict_category,
        learning.predict_delivery_days,
        learning.predict_freight,
        learning.score_order_anomalies,
        rule_sets.run_rule_set,
        suggestions.suggest_quality_rules,
        marts.build_star_schema,
        marts.monthly_revenue,
        marts.top_products,
        marts.category_revenue,
        marts.delivery_times_by_city,
        marts.customer_recurrence,
        marts.payment_mix,
        marts.customer_sales_mart,
        loads.stream_load_csv,
        loads.stream_upsert_products,
        loads.stream_dedup_customers,
        loads.stream_route_items,
        checks.stream_audit_orders,
        checks.stream_match_payments,
        metrics.stream_defect_rates,
        metrics.stream_running_limits,
    )
}

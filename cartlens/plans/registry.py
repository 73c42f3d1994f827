"""Catalogue of the jobs in :mod:`cartlens.plans`, by name."""

from __future__ import annotations

from cartlens.plans import (
    analysis, cleanse, jobs, landing, migrate, provenance, quality, recommendations, remediation, sampling, warehouse,
)

_MODULES = {
    analysis: [
        "dataset_summary", "column_profile", "approx_column_profile", "event_type_counts",
        "overall_funnel", "user_funnel", "session_funnel", "tier_funnel",
        "tier_conversion_disparity", "disparate_impact_tiers", "disparate_impact_split",
        "price_exposure_by_tier", "trim_prices_by_quantile", "price_density_histogram",
        "approx_price_quantiles", "price_exposure_ratio", "exposure_kl_divergence",
        "equal_opportunity", "daily_event_volume", "hourly_event_volume", "category_revenue_rollup",
        "column_profile_history", "explain_disparity", "find_proxy_features",
    ],
    quality: [
        "data_quality_report", "dq_severity_summary", "exact_duplicate_groups",
        "product_attribute_conflicts", "orphan_events", "rule_violations",
    ],
    cleanse: [
        "hash_events", "deduplicate_events", "quarantine_events", "time_since_previous",
        "debounce_events", "backfill_category", "apply_product_master", "check_against_lists",
        "split_category_path",
    ],
    warehouse: [
        "build_fact_event", "build_dim_category", "build_dim_brand", "build_product", "address_history",
        "build_brand_overrides", "cart_outcomes",
        "build_user", "build_dim_zip", "build_dim_session", "price_history", "flatten_census_feed",
        "flatten_complaint_feed", "flatten_zip_county_feed", "event_with_demographics", "price_as_of_event",
        "attribute_model_version", "weekly_disparate_impact", "fairness_gate", "fairness_metric_ledger", "recommendation_features",
    ],
    sampling: [
        "sample_events", "assign_sticky_zip", "perturb_for_rule_tests", "plant_fairness_bias", "append_replays",
        "price_percent_rank", "weighted_product_draw",
    ],
    landing: ["land_event_log", "land_user_overlay", "export_events_text"],
    jobs: ["eda_metrics_document", "acquire_events_with_overlay", "run_rule_catalog", "lineage_edges"],
    migrate: ["migrate_warehouse"],
    remediation: ["remediate_event_log", "remediation_report"],
    provenance: ["load_recommendation_provenance"],
    recommendations: ["recommended_price_exposure", "ranked_above_clicks", "build_zip_profile"],
}

JOBS = {name: getattr(module, name) for module, names in _MODULES.items() for name in names}

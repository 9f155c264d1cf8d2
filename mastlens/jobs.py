"""Registry of the jobs that can be run from the command line, keyed by name."""

from mastlens.plans.lapse import campaign, samples, segments
from mastlens.plans.lapse import features as lapse_features
from mastlens.plans.lapse import model as lapse_model
from mastlens.plans.lapse import tuning as lapse_tuning
from mastlens.plans.loading import extracts, fact_store, quality
from mastlens.plans.network import cells
from mastlens.plans.outlets import activity, monthly_run, optimum, resellers
from mastlens.plans.packages import (
    archive,
    backtest,
    peers,
    purchases,
    recommender,
    suggestions,
)
from mastlens.plans.packages import features as package_features
from mastlens.plans.packages import tuning as package_tuning
from mastlens.plans.panel import cleaning, profile, usage
from mastlens.plans.pilot import takeup, uplift
from mastlens.plans.recharges import channels, composition, late_loads
from mastlens.plans.sites import (
    coverage,
    decision,
    index_groups,
    lookup,
    mart,
    reconciliation,
)
from mastlens.streaming.channels import follow_channels
from mastlens.streaming.outlets import follow_outlet_activity
from mastlens.streaming.pilot import follow_pilot_takeup
from mastlens.streaming.recharges import follow_site_recharges
from mastlens.streaming.subscribers import follow_site_subscribers

_JOBS = (
    cells.cell_site_pairs,
    cells.site_profile,
    cells.cell_key_conflicts,
    channels.latest_channel_ref,
    channels.recharge_channel_labels,
    composition.recharge_composition,
    composition.site_recharge_composition,
    composition.recharge_denom_bands,
    composition.recharge_attribution_audit,
    late_loads.recharge_late_merge,
    takeup.pilot_takeup_transactions,
    takeup.pilot_subscriber_sites,
    takeup.pilot_takeup_rate,
    uplift.pilot_control_uplift,
    archive.monthly_table_upkeep,
    package_features.subscriber_package_months,
    package_features.site_product_features,
    package_features.site_product_ranked_export,
    peers.site_purchase_vectors,
    peers.most_similar_site,
    peers.similar_sites_top5,
    peers.approx_similar_sites,
    suggestions.peer_package_suggestions,
    purchases.package_price_buckets,
    purchases.approx_product_buyers,
    recommender.package_recommendations,
    backtest.recommendation_backtest,
    recommender.reorder_training_set,
    recommender.reorder_model_metrics,
    recommender.reorder_class_report,
    recommender.reorder_roc_curve,
    recommender.reorder_learning_curve,
    package_tuning.reorder_grid_search,
    activity.outlet_monthly_activity,
    activity.site_outlet_dataset,
    monthly_run.monthly_outlet_run,
    optimum.optimum_outlet_per_city,
    optimum.optimum_outlet_labels,
    optimum.outlet_gap_by_region,
    resellers.normalised_token_numbers,
    resellers.voucher_dealer_audit,
    coverage.site_polygon_shapes,
    coverage.outlet_projected_points,
    coverage.outlet_coverage_pairs,
    coverage.outlets_in_several_sites,
    coverage.site_minimart_counts,
    coverage.site_coverage_area,
    coverage.site_coverage_polygons,
    reconciliation.outlet_site_reconciliation,
    decision.site_outlier_fence,
    decision.site_mart_box_statistics,
    decision.site_mart_histograms,
    decision.site_quartile_scores,
    decision.optimum_outlet_by_index_group,
    decision.site_decision_matrix,
    decision.site_decision_summary,
    decision.decision_matrix_summary,
    decision.sites_per_archetype,
    decision.site_archetype_counts,
    index_groups.site_index_groups,
    index_groups.site_index_k_sweep,
    index_groups.site_index_group_summary,
    mart.site_coverage_mart,
    mart.site_area_mart,
    mart.site_mart_correlation,
    lookup.site_lookup,
    quality.input_null_profile,
    quality.repeated_id_report,
    quality.measure_histograms,
    fact_store.daily_fact_store,
    cleaning.lapse_clean_panel,
    cleaning.lapse_cleaning_funnel,
    cleaning.panel_revenue_mismatches,
    cleaning.panel_duplicate_groups,
    profile.panel_sanity_counts,
    profile.panel_summary_statistics,
    profile.approx_panel_quantiles,
    profile.panel_correlation,
    usage.usage_two_month_averages,
    usage.usage_scaled,
    usage.usage_box_statistics,
    lapse_features.city_lapse_rates,
    lapse_features.lapse_training_features,
    lapse_features.lapse_scoring_features,
    lapse_features.lapse_feature_correlation,
    lapse_features.lapse_measure_auc,
    lapse_features.lapse_baseline_roc,
    lapse_model.lapse_predictions,
    lapse_model.lapse_model_report,
    lapse_model.lapse_feature_importance,
    lapse_model.lapse_learning_curve,
    samples.lapse_train_test_split,
    samples.lapse_undersample,
    samples.lapse_smote,
    samples.panel_tenth_sample,
    segments.lapser_segments,
    segments.lapser_segment_profiles,
    segments.lapser_segment_box_statistics,
    segments.lapser_pca_segments,
    segments.lapser_pca_segment_profiles,
    segments.lapser_segment_summary,
    segments.predicted_lapser_summary,
    segments.predicted_lapser_correlation,
    lapse_tuning.lapser_elbow_sweep,
    lapse_tuning.lapser_silhouette_sweep,
    lapse_tuning.lapser_pca_variance,
    lapse_tuning.lapser_pca_elbow_sweep,
    lapse_tuning.lapser_pca_silhouette_sweep,
    campaign.lapse_campaign_run,
    extracts.load_masters,
    extracts.load_panel,
    follow_channels,
    follow_outlet_activity,
    follow_pilot_takeup,
    follow_site_recharges,
    follow_site_subscribers,
)
JOBS = {job.__name__: job for job in _JOBS}

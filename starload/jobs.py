"""Registry of the jobs available through ``python -m starload job NAME``.

A job is a function that takes a SparkSession and an input directory and returns a DataFrame. Jobs that
write tables also take a ``warehouse`` or ``staging`` target. If that argument is optional, omitting it
performs a dry run in scratch storage.
"""

from starload.analytics import (
    affinity,
    consumers,
    estimates,
    households,
    merchants,
    revenue,
)
from starload.identity import links, matching
from starload.maintenance import (
    changes,
    dimension,
    erasure,
    extracts,
    history,
    housekeeping,
    monthly_fact,
)
from starload.models import (
    chargebacks,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from starload.quality import (
    control_totals,
    drift,
    feed_files,
    keys,
    online_feed,
    profiling,
    sampling,
    store_txns,
)
from starload.retail import exports, ledger, mart, preferences
from starload.streaming import feeds, live_tables, postings

JOBS = (
    # The star schema and its exports
    mart.regis_dim_load,
    mart.child_dim_load,
    mart.rtl_txn_fact_load,
    mart.mart_refresh,
    mart.mart_revenue_report,
    mart.load_report,
    mart.configured_sql_target,
    ledger.inner_join_drop_id,
    ledger.settled_postings_refresh,
    preferences.profile_files_load,
    preferences.json_consent_load,
    exports.compacted_write,
    exports.online_feed_publish,
    # Incremental loads and maintenance
    extracts.store_snapshot_staging,
    extracts.store_increment_staging,
    monthly_fact.monthly_fact_delivery,
    changes.txn_change_merge,
    changes.daily_summary_update,
    dimension.registration_merge,
    dimension.placeholder_fact_load,
    dimension.placeholder_resolution,
    dimension.regis_dim_snapshot_diff,
    history.regis_dim_history,
    history.fact_point_in_time_load,
    erasure.consumer_erasure,
    housekeeping.table_compaction,
    housekeeping.release_rollback,
    # Data quality
    feed_files.feed_file_audit,
    feed_files.feed_schema_drift_load,
    drift.delivery_drift_report,
    online_feed.online_feed_quarantine,
    online_feed.online_feed_latest_version,
    profiling.source_column_profile,
    profiling.inferred_csv_load,
    profiling.approx_hot_keys,
    profiling.balanced_split_bounds,
    sampling.consistent_mart_sample,
    keys.mart_reference_audit,
    keys.mart_key_audit,
    keys.uuid_key_assignment,
    control_totals.balanced_fact_publish,
    store_txns.ledger_reconciliation,
    store_txns.txn_id_gaps,
    store_txns.double_posted_txns,
    store_txns.refund_matching,
    # Reports and summary tables
    revenue.revenue_cube,
    revenue.top_consumers_by_country,
    consumers.consumer_summary_load,
    consumers.registration_cohort_retention,
    consumers.channel_overlap,
    consumers.consumer_rfm_scores,
    households.spend_by_child_age,
    households.lapsed_parent_audience,
    merchants.merchant_daily_snapshot,
    merchants.merchant_hierarchy_rollup,
    affinity.product_pair_affinity,
    estimates.approx_active_consumers,
    estimates.approx_amount_quantiles,
    # Identity resolution
    links.consumer_identity_clusters,
    links.similar_name_registrations,
    links.referral_roots,
    matching.probabilistic_consumer_match,
    # Models
    repeat_purchase.repeat_purchase_model,
    chargebacks.chargeback_risk_model,
    segments.consumer_spend_clusters,
    recommendations.product_recommendations,
    forecast.merchant_revenue_forecast,
    # Streaming
    feeds.stream_feed_staging,
    feeds.stream_online_dedup,
    live_tables.stream_fact_append,
    live_tables.stream_merchant_daily_revenue,
    live_tables.stream_regis_dim_upsert,
    live_tables.stream_txn_change_apply,
    postings.stream_ledger_match,
)

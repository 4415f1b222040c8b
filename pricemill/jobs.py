"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pricemill.plans.drugs import identities, name_list, relations
from pricemill.plans.harvest import (
    continuation,
    full_catalog,
    names,
    single_stages,
    top_up,
    two_passes,
)
from pricemill.plans.models import (
    coupon_prices,
    drug_classes,
    pharmacy_segments,
    request_failures,
)
from pricemill.plans.monitoring import attempts, responses, run_logs
from pricemill.plans.pricing import catalog, changes, comparisons, history, pharmacies
from pricemill.plans.quality import completeness, reconciliation
from pricemill.plans.recovery import anchors, backlog, finishing, missed, repair, resume
from pricemill.plans.upkeep import (
    compaction,
    formatting,
    images,
    importing,
    merging,
    refreshing,
    result_files,
)
from pricemill.streaming import health, ingest, prices

_JOBS = [
    names.collect_drug_names,
    single_stages.harvest_drug_info,
    single_stages.harvest_drug_combos,
    single_stages.harvest_prices,
    single_stages.harvest_adjudications,
    full_catalog.harvest_full_catalog,
    top_up.top_up_prices_and_adjudications,
    continuation.continue_stored_harvest,
    two_passes.harvest_with_repair,
    formatting.format_drug_info,
    formatting.format_drug_combos,
    formatting.clean_price_rows,
    formatting.restore_bin_zeros,
    images.plan_image_downloads,
    images.localize_image_urls,
    images.image_name_collisions,
    images.image_retry_failures,
    images.pending_image_downloads,
    images.verify_drug_images,
    merging.remove_regenerated_combos,
    merging.upsert_prices,
    merging.upsert_drug_info,
    refreshing.refresh_stored_catalog,
    compaction.compact_stored_tables,
    result_files.merge_info_files,
    result_files.load_combo_files,
    result_files.load_price_files,
    result_files.load_adj_files,
    result_files.last_file_records,
    result_files.audit_result_files,
    result_files.export_result_files,
    importing.import_result_files,
    anchors.match_anchors,
    anchors.failed_groups,
    anchors.failed_group_members,
    backlog.remaining_work,
    backlog.unanswered_requests,
    backlog.request_manifest,
    missed.queue_missed_requests,
    repair.repair_drug_info,
    repair.repair_drug_combos,
    repair.repair_prices,
    repair.repair_adjudications,
    resume.resume_info_harvest,
    resume.resume_combo_harvest,
    resume.resume_price_harvest,
    resume.resume_adj_harvest,
    finishing.finish_stopped_runs,
    resume.verify_checkpoints,
    resume.request_positions,
    attempts.dead_letters,
    attempts.failure_bursts,
    attempts.retry_rounds,
    attempts.approx_daily_coverage,
    responses.route_captures,
    responses.price_entry_census,
    responses.response_field_drift,
    run_logs.parse_run_log,
    run_logs.session_checkpoints,
    run_logs.rotate_run_logs,
    run_logs.logged_failures,
    run_logs.write_request_log,
    completeness.required_fields,
    reconciliation.stage_reconcile,
    reconciliation.stage_lineage,
    reconciliation.orphan_rows,
    identities.resolve_drug_identities,
    name_list.duplicate_drug_names,
    name_list.drug_slugs,
    name_list.catalog_name_changes,
    relations.equivalent_drug_groups,
    relations.discover_unlisted_drugs,
    catalog.price_catalog,
    catalog.class_price_summary,
    catalog.generic_savings,
    comparisons.cheapest_pharmacies,
    comparisons.coupon_savings,
    comparisons.best_coupon_cards,
    comparisons.best_pack_size,
    comparisons.price_outliers,
    history.price_history,
    history.weekly_price_moves,
    history.stale_price_requests,
    changes.fresh_price_changes,
    pharmacies.pharmacy_directory,
    pharmacies.routing_by_pharmacy,
    pharmacies.approx_price_quantiles,
    pharmacies.pharmacy_head_to_head,
    pharmacies.pharmacy_price_levels,
    coupon_prices.estimate_coupon_prices,
    drug_classes.predict_drug_class,
    pharmacy_segments.segment_pharmacies,
    request_failures.predict_request_failures,
    health.stream_failure_rates,
    health.stream_session_progress,
    ingest.stream_ingest_captures,
    ingest.stream_open_failures,
    prices.stream_price_rows,
    prices.stream_latest_prices,
    prices.stream_adj_backlog,
]

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}

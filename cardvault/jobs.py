"""Every job of the library by name, each a function of (spark, table root) -> DataFrame.

Run one from the command line::

    python -m cardvault NAME --root /path/to/tables [--out /path/to/result.parquet] [--show 20]
"""

from __future__ import annotations

from cardvault.plans import (analytics, backfill, backfill_calls, catalog_calls, catalog_sync, completion, feeds,
                             holdings, import_apply, imports, landing, opportunities, printing_merge, quality, refresh, releases, resume,
                             similarity, valuation, views)
from cardvault.streaming import jobs as streams

JOBS = {
    "app_collection": views.app_collection_job,
    "latest_reference_prices": views.latest_reference_prices_job,
    "printing_image_fallback": views.printing_image_fallback_job,
    "price_context_filter": views.price_context_filter_job,
    "collection_by_source": views.collection_by_source_job,
    "collection_enriched": views.collection_enriched_job,
    "product_collection_enriched": views.product_collection_enriched_job,
    "price_latest": views.price_latest_job,
    "price_latest_by_target": views.price_latest_by_target_job,
    "set_availability": views.set_availability_job,
    "collection_value": valuation.collection_value_job,
    "collection_summary": valuation.collection_summary_job,
    "collection_value_by_set": valuation.collection_value_by_set_job,
    "collection_value_history": valuation.collection_value_history_job,
    "catalog_summary": valuation.catalog_summary_job,
    "graded_item_price": valuation.graded_item_price_job,
    "sealed_collection_value": valuation.sealed_collection_value_job,
    "app_collection_refresh": valuation.app_collection_refresh_job,
    "price_coverage": analytics.price_coverage_job,
    "stale_prices": analytics.stale_prices_job,
    "price_monthly_series": analytics.price_monthly_series_job,
    "price_change_alerts": analytics.price_change_alerts_job,
    "price_replay_dedup": analytics.price_replay_dedup_job,
    "language_coverage": analytics.language_coverage_job,
    "price_quantiles_approx": analytics.price_quantiles_approx_job,
    "priced_printings_approx": analytics.priced_printings_approx_job,
    "card_count": analytics.card_count_job,
    "card_batch_slice": analytics.card_batch_slice_job,
    "catalog_feed_scan": feeds.catalog_feed_scan_job,
    "catalog_normalize": feeds.catalog_normalize_job,
    "catalog_valid_rows": feeds.catalog_valid_rows_job,
    "feed_type_coerce": feeds.feed_type_coerce_job,
    "feed_dedup": feeds.feed_dedup_job,
    "catalog_page_window": feeds.catalog_page_window_job,
    "card_name_parse": feeds.card_name_parse_job,
    "print_origin_classify": feeds.print_origin_classify_job,
    "taxonomy_map": feeds.taxonomy_map_job,
    "price_feed_scan": backfill.price_feed_scan_job,
    "listing_attributes": backfill.listing_attributes_job,
    "listing_code_match": backfill.listing_code_match_job,
    "grade_price_unpivot": backfill.grade_price_unpivot_job,
    "listing_resolve": backfill.listing_resolve_job,
    "touched_printings": backfill.touched_printings_job,
    "listing_printing_upsert": backfill.listing_printing_upsert_job,
    "price_replace": backfill.price_replace_job,
    "price_backfill": backfill.price_backfill_job,
    "price_sync_report": backfill.price_sync_report_job,
    "variant_normalize": backfill.variant_normalize_job,
    "source_ref_assign": backfill.source_ref_assign_job,
    "set_upsert": catalog_sync.set_upsert_job,
    "sealed_set_upsert": catalog_sync.sealed_set_upsert_job,
    "card_upsert": catalog_sync.card_upsert_job,
    "printing_upsert": catalog_sync.printing_upsert_job,
    "product_upsert": catalog_sync.product_upsert_job,
    "card_price_append": catalog_sync.card_price_append_job,
    "sealed_price_append": catalog_sync.sealed_price_append_job,
    "catalog_sync_report": catalog_sync.catalog_sync_report_job,
    "catalog_key_resolve": catalog_sync.catalog_key_resolve_job,
    "catalog_sync_cards": catalog_sync.catalog_sync_cards_job,
    "catalog_sync_sealed": catalog_sync.catalog_sync_sealed_job,
    "domain_violations": quality.domain_violations_job,
    "target_violations": quality.target_violations_job,
    "unique_violations": quality.unique_violations_job,
    "orphan_rows": quality.orphan_rows_job,
    "integrity_check": quality.integrity_check_job,
    "delete_propagation": quality.delete_propagation_job,
    "external_id_duplicates": quality.external_id_duplicates_job,
    "csv_import_stage": imports.csv_import_stage_job,
    "import_match": imports.import_match_job,
    "collection_csv_import": imports.collection_csv_import_job,
    "image_hash_lookup": imports.image_hash_lookup_job,
    "json_recordset": imports.json_recordset_job,
    "printing_identity_groups": similarity.printing_identity_groups_job,
    "similar_scan_search": similarity.similar_scan_search_job,
    "visual_image_search": similarity.visual_image_search_job,
    "collection_reconcile": holdings.collection_reconcile_job,
    "collection_return": holdings.collection_return_job,
    "backfill_resume": backfill_calls.backfill_resume_job,
    "catalog_sync_resume": catalog_calls.catalog_sync_resume_job,
    "collection_import_apply": import_apply.collection_import_apply_job,
    "feed_json_landing": landing.feed_json_landing_job,
    "raw_feed_refresh": refresh.raw_feed_refresh_job,
    "printing_merge": printing_merge.printing_merge_job,
    "release_watch_history": releases.release_watch_history_job,
    "set_completion": completion.set_completion_job,
    "price_backfill_resume": backfill_calls.price_backfill_resume_job,
    "insert_if_absent": resume.insert_if_absent_job,
    "holding_update_stamp": resume.holding_update_stamp_job,
    "table_conform": resume.table_conform_job,
    "catalog_sync_stream": streams.catalog_sync_stream_job,
    "price_backfill_stream": streams.price_backfill_stream_job,
    "price_latest_stream": streams.price_latest_stream_job,
    "market_opportunity_scoring": opportunities.market_opportunity_scoring_job,
    "release_watch_detection": opportunities.release_watch_detection_job,
}

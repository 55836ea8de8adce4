import pytest

from orbitlake.plans import catalog_jobs as cj
from orbitlake.plans import item_jobs as ij
from orbitlake.plans import log_jobs as lj
from tests.oracle import assert_matches_sql

CASES = [
    (cj.row_counts, cj.ROW_COUNTS_SQL),
    (cj.aoi_scene_inventory, cj.AOI_SCENE_INVENTORY_SQL),
    (cj.monthly_revisit, cj.MONTHLY_REVISIT_SQL),
    (cj.acquisition_gaps, cj.ACQUISITION_GAPS_SQL),
    (cj.dedup_overlaps, cj.DEDUP_OVERLAPS_SQL),
    (cj.scene_overlap_pairs, cj.SCENE_OVERLAP_PAIRS_SQL),
    (cj.silver_pending, cj.SILVER_PENDING_SQL),
    (cj.skip_stored, cj.SKIP_STORED_SQL),
    (lj.distinct_aois, lj.DISTINCT_AOIS_SQL),
    (lj.status_summary, lj.STATUS_SUMMARY_SQL),
    (lj.log_latest_state, lj.LOG_LATEST_STATE_SQL),
    (lj.retry_backlog, lj.RETRY_BACKLOG_SQL),
    (lj.failure_reasons, lj.FAILURE_REASONS_SQL),
    (lj.run_summary, lj.RUN_SUMMARY_SQL),
    (lj.storage_usage, lj.STORAGE_USAGE_SQL),
    (lj.resolve_products, lj.RESOLVE_PRODUCTS_SQL),
    (lj.verify_archives, lj.VERIFY_ARCHIVES_SQL),
    (lj.registry_duplicates, lj.REGISTRY_DUPLICATES_SQL),
    (lj.retry_outcome, lj.RETRY_OUTCOME_SQL),
    (lj.repeat_downloads, lj.REPEAT_DOWNLOADS_SQL),
    (ij.asset_keys, ij.ASSET_KEYS_SQL),
    (ij.band_hrefs, ij.BAND_HREFS_SQL),
    (ij.product_tiles, ij.PRODUCT_TILES_SQL),
    (ij.storage_paths, ij.STORAGE_PATHS_SQL),
    (ij.tile_cloud_stats, ij.TILE_CLOUD_STATS_SQL),
    (ij.cloud_histogram, ij.CLOUD_HISTOGRAM_SQL),
    (ij.late_items, ij.LATE_ITEMS_SQL),
    (ij.item_revisions, ij.ITEM_REVISIONS_SQL),
    (ij.select_bands, ij.SELECT_BANDS_SQL),
    (ij.collection_filter, ij.COLLECTION_FILTER_SQL),
    (ij.padded_extent, ij.PADDED_EXTENT_SQL),
    (ij.bbox_ring, ij.BBOX_RING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)

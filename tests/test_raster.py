import pytest

from orbitlake.plans import raster_jobs as rj
from tests.oracle import assert_matches_sql

CASES = [
    (rj.product_metadata, rj.PRODUCT_METADATA_SQL),
    (rj.validate_grids, rj.VALIDATE_GRIDS_SQL),
    (rj.reflectance, rj.REFLECTANCE_SQL),
    (rj.resample, rj.RESAMPLE_SQL),
    (rj.scl_mask, rj.SCL_MASK_SQL),
    (rj.band_statistics, rj.BAND_STATISTICS_SQL),
    (rj.scl_class_distribution, rj.SCL_CLASS_DISTRIBUTION_SQL),
    (rj.ndvi, rj.NDVI_SQL),
    (rj.ndvi_monthly, rj.NDVI_MONTHLY_SQL),
    (rj.temporal_composite, rj.TEMPORAL_COMPOSITE_SQL),
    (rj.scene_qa, rj.SCENE_QA_SQL),
    (rj.qa_summary, rj.QA_SUMMARY_SQL),
    (rj.aoi_window, rj.AOI_WINDOW_SQL),
    (rj.unparsable_metadata, rj.UNPARSABLE_METADATA_SQL),
    (rj.class_persistence, rj.CLASS_PERSISTENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_raster_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, digits=5)

import pytest

from pyspark.sql import functions as F

from orbitlake.plans import catalog_jobs as cj
from tests.oracle import assert_matches_sql

CASES = [
    (cj.pending_scenes, cj.PENDING_SCENES_SQL),
    (cj.filter_aoi_cloud, cj.FILTER_AOI_CLOUD_SQL),
    (cj.ingested_set, cj.INGESTED_SET_SQL),
    (cj.catalog_search, cj.CATALOG_SEARCH_SQL),
    (cj.catalog_preview, cj.CATALOG_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_catalogue_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_boxes_that_meet_are_paired_once(spark):
    """Boxes over several grid cells, touching ones, points and repeated ones."""
    from orbitlake.functions import geo
    from orbitlake.operators.joins import box_join

    boxes = [[0.0, 0.0, 2.5, 1.5], [2.5, 1.5, 3.0, 3.0], [-0.5, -0.5, 0.0, 0.0], [1.0, 1.0, 1.0, 1.0], [1.2, 0.3, 1.4, 0.4], [0.0, 0.0, 2.5, 1.5], [-9.0, -9.0, -8.0, 9.0]]
    left = spark.createDataFrame(list(enumerate(boxes)), "a int, box array<double>")
    right = left.select(F.col("a").alias("b"), F.col("box").alias("other"))
    got = sorted(tuple(r) for r in box_join(left, right, "box", "other", lambda l, r: geo.boxes_meet(l["box"], r["other"])).select("a", "b").collect())
    assert got == [(i, j) for i, x in enumerate(boxes) for j, y in enumerate(boxes) if x[0] <= y[2] and y[0] <= x[2] and x[1] <= y[3] and y[1] <= x[3]]

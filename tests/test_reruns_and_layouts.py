import os

import pytest
from pyspark.sql import functions as F

from orbitlake.functions import times
from orbitlake.operators import raster
from orbitlake.operators.components import connected_components
from orbitlake.plans import gold_jobs
from orbitlake.sources.fetch import fetch_archives
from orbitlake.sources.tables import Tables
from orbitlake.operators import patches


def test_components_of_a_chain_a_ring_and_repeated_edges(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 102), (102, 100), (100, 101), (7, 7), (200, 201)]
    got = dict(connected_components(spark.createDataFrame(edges + [(None, 3)], "u long, v long")).collect())
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in (100, 101, 102)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_patches_without_blocks_stay(spark, sf0001):
    t = Tables(spark, sf0001)
    whole = patches.assemble_patches(t.band_blocks, t.band_grids, t.product_xml, 24, False)
    gaps = patches.assemble_patches(t.band_blocks.filter("block_row > 0"), t.band_grids, t.product_xml, 24, False)
    assert whole.count() == gaps.count() > 0
    top = patches.patch_quality(gaps, 24).filter("patch_row = 0")
    assert top.count() > 0 and top.filter("valid_fraction > 0 or kept").count() == 0


def test_a_repeated_run_replaces_its_patches(spark, sf0001, tmp_path):
    def write(run):
        return sum(r.n_patches for r in gold_jobs.patch_write(spark, sf0001, 24, run_id=run, out_path=str(tmp_path / "patches")).collect())

    first = write("a")
    assert first > 0 and write("a") == first and write("b") == first
    assert spark.read.parquet(str(tmp_path / "patches")).groupBy("run_id").count().filter(F.col("count") != first).count() == 0


@pytest.mark.parametrize("text, fine", [("<a><b/></a>", True), ("<?xml version='1.0'?><!-- <c> --><a>1</a> <!-- end -->\n", True),
                                        ("<a></a><a></a>", False), ("<a></a>text", False), ("<a></a><b></b>", False)])
def test_nothing_may_follow_the_root(spark, text, fine):
    df = spark.createDataFrame([("p", text)], "product_name string, xml string")
    assert df.select(raster._ends_with_root(F.col("xml"))).first()[0] is fine


def test_a_date_is_its_first_instant_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
        df = spark.createDataFrame([("2024-01-15",), ("2024-01-15T10:00:00-03:00",)], "t string")
        assert [r[0] for r in df.select(F.unix_seconds(times.parse_utc_timestamp(F.col("t")))).collect()] == [1705276800, 1705323600]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_broken_connection_is_tried_again(spark, tmp_path):
    class Broken:
        def __enter__(self):
            return self

        def __exit__(self, *error):
            return False

        def read(self, size):
            raise ConnectionResetError("reset by peer")

    work = spark.createDataFrame([("p", "link", str(tmp_path / "p.zip"), None, None)],
                                 "product_name string, href string, target string, content_length long, expected_md5 string")
    row = fetch_archives(work, opener=lambda href: Broken(), sleep=lambda s: None).first()
    assert (row.status, row.attempts) == ("failed_retryable", 3) and not os.path.exists(tmp_path / "p.zip")

"""Silver jobs that write: calibrated rasters and processing attempts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.functions import raster as rf
from orbitlake.operators import catalog, mosaic, raster, selection
from orbitlake.session import new_run_dir
from orbitlake.sources import sinks
from orbitlake.sources.tables import Tables, read_or_empty

# The processing settings a silver run is identified by; their hash marks which runs are current.
DEFAULT_SILVER_CONFIG = {
    "target_res_m": 10,
    "resampling": "nearest",
    "invalid_classes": list(rf.DEFAULT_INVALID_CLASSES),
    "bands": list(raster.OPTICAL_BANDS),
    "blank_invalid": False,
}


def config_hash_column(config: dict) -> F.Column:
    """SHA-256 of the configuration's JSON text, computed by Spark."""
    import json

    return F.sha2(F.lit(json.dumps(config, sort_keys=True, separators=(",", ":"))), 256)


def calibrated_blocks(blocks: DataFrame, xml: DataFrame) -> DataFrame:
    """Every product's optical blocks as ``reflectance``, and its SCL blocks unchanged, with their classes in ``dn``."""
    refl = raster.reflectance(blocks, raster.product_metadata(xml))
    scl = raster.distinct_blocks(blocks.filter(F.col("band") == "SCL"))
    return refl.unionByName(scl, allowMissingColumns=True)


def write_silver(blocks: DataFrame, grids: DataFrame, xml: DataFrame, out_dir: str) -> DataFrame:
    """Store reflectance and SCL blocks of every product whose QA succeeds, then append QA rows.

    Rasters go to the table ``blocks`` partitioned by product, replacing only the partitions of the products
    written. All bands of a product lie together, as creating files takes most of the time where products are small.
    The QA table is appended after the rasters. Returns per product: status and the number of block rows written.
    """
    qa = raster.scene_qa(blocks, grids, xml).checkpoint()
    ok = qa.filter(F.col("status") == "success").select("product_name")
    sinks.overwrite_partitions(calibrated_blocks(blocks, xml).join(ok, "product_name", "left_semi"),
                               os.path.join(out_dir, "blocks"), ["product_name"], sort_by=["band", "block_row", "block_col"])
    qa.withColumn("processed_at", F.current_timestamp()).write.mode("append").parquet(os.path.join(out_dir, "qa"))
    # The same rows are counted with a hash in place of their pixels, which is quicker than listing and opening every file.
    hashed = blocks.withColumn("dn", F.when(F.col("dn").isNotNull(), F.array(F.xxhash64("dn"))))
    written = calibrated_blocks(hashed, xml).groupBy("product_name").agg(F.count(F.lit(1)).alias("n"))
    return qa.select("product_name", "status").join(written, "product_name", "left").select(
        "product_name", "status",
        F.when(F.col("status") == "success", F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("blocks_written"))


def silver_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store calibrated blocks per product and append quality rows; report blocks written."""
    out = out_dir or new_run_dir(spark, "silver_write")
    t = Tables(spark, data_dir)
    return write_silver(t.band_blocks, t.band_grids, t.product_xml, out)


def silver_process(spark: SparkSession, data_dir: str, config: dict | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Process every pending fetched scene for its area: crop, calibrate, flag clouds, record attempts.

    Pending pairs are fetched catalogue scenes without a successful run of this
    configuration for that area. Each pair gets its AOI pixel window; products failing QA
    or windows leaving the grid fail permanently. Successful pairs get exactly their window's pixels:
    ``reflectance`` with every band at 10 m, and ``invalid`` with the flags from the scene classification.
    One attempt row per pair is appended to the run table, which is returned. A rerun into the same
    folder replaces the pixels of its pairs and appends only attempts with a new outcome.
    """
    cfg = config or DEFAULT_SILVER_CONFIG
    out = out_dir or new_run_dir(spark, "silver_process")
    t = Tables(spark, data_dir)
    rows = catalog.catalogue_rows(catalog.parse_items(t.stac_items), t.search_areas)
    chash = spark.range(1).select(config_hash_column(cfg).alias("config_hash"))
    pend = selection.silver_pending(rows, t.ingestion_log, t.silver_runs, chash)
    pairs = pend.join(rows.select("aoi_id", F.col("id").alias("product_name"), "aoi_bbox"),
                      ["aoi_id", "product_name"])
    win = raster.aoi_window(pairs, t.band_grids)
    qa = raster.scene_qa(t.band_blocks, t.band_grids, t.product_xml).select(
        "product_name", F.col("status").alias("qa_status"), "valid_fraction")
    att = (pend.join(win, ["aoi_id", "product_name"], "left").join(qa, "product_name", "left")
           .withColumn("status", F.when((F.col("qa_status") == "success") & (F.col("status") == "ok"), "success")
                       .otherwise("failed_permanent"))).checkpoint()
    good = att.filter(F.col("status") == "success").select("aoi_id", "product_name", "row0", "col0",
                                                           "height_px", "width_px")
    wanted = t.band_blocks.join(good.select("product_name").distinct(), "product_name", "left_semi")
    refl = raster.at_ten_metres(raster.reflectance(wanted, raster.product_metadata(t.product_xml)), "reflectance")
    flags = raster.scl_mask(wanted, cfg["invalid_classes"]).drop("n_invalid")
    owner = ["aoi_id", "product_name"]
    for name, blocks in (("reflectance", refl), ("invalid", flags)):
        sinks.overwrite_partitions(raster.crop(blocks, good, name), os.path.join(out, name), owner, sort_by=["block_row", "block_col"])
    runs = att.select("product_name", "aoi_id", config_hash_column(cfg).alias("config_hash"),
                      "status", F.current_timestamp().alias("processed_at"), "valid_fraction",
                      "row0", "col0", "height_px", "width_px")
    path = os.path.join(out, "silver_runs")
    known = read_or_empty(spark, path, runs.schema).select(*owner, "config_hash", "status")
    runs.join(known, known.columns, "left_anti").select(runs.columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def reproject(spark: SparkSession, data_dir: str, target_epsg: int = 32719) -> DataFrame:
    """Every product's bands on one target UTM zone at 10 m, nearest neighbour."""
    from orbitlake.operators import reproject as rp

    t = Tables(spark, data_dir)
    return rp.reproject(t.band_blocks, t.band_grids, target_epsg)


def seamless_mosaic(spark: SparkSession, data_dir: str, target_epsg: int = 32719, out_dir: str | None = None) -> DataFrame:
    """Store one mosaic per quarter from all products, with a grid row per band, and return its blocks."""
    t, out = Tables(spark, data_dir), out_dir or new_run_dir(spark, "seamless_mosaic")
    found = mosaic.seamless_mosaic(t.band_blocks, t.band_grids, t.product_xml, target_epsg)
    found.write.mode("overwrite").partitionBy("quarter").parquet(os.path.join(out, "mosaic"))
    stored = spark.read.schema(found.schema).parquet(os.path.join(out, "mosaic")).select(found.columns)
    mosaic.mosaic_grids(stored).write.mode("overwrite").parquet(os.path.join(out, "grids"))
    return stored

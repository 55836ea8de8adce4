"""Streaming catalogue indexing.

Harvested items arrive as a stream; each (aoi_id, scene) pair keeps its winning copy
(earliest harvested_at, then smallest raw id, then smallest properties text). Picking a
minimum is associative, so Spark's state store performs the upsert: a streaming
``min_by`` per pair, emitted in update mode. Each micro-batch's changed pairs are stored
under their batch id and the catalogue is the latest version of every pair. A copy that
arrives later but was harvested earlier replaces the stored one; items are never dropped
as late, so the state holds one entry per pair (use the RocksDB state store at scale).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.operators import catalog
from orbitlake.session import new_run_dir
from orbitlake.sources.tables import Tables, path_exists
from orbitlake.streaming.sources import stream_table, versions_sink


def winning_pairs(items_stream: DataFrame, areas: DataFrame) -> DataFrame:
    """Streaming aggregation: per (aoi_id, id) the winning copy and when the pair was first stored."""
    seen = items_stream.withColumn("_seen_at", F.current_timestamp())
    matched = catalog.match_items(catalog.parse_items(seen), areas)
    payload = F.struct("collection", "bbox", "acquisition_time", "cloud_cover", "harvested_at",
                       F.col("id").alias("raw_id"), "properties")
    order = catalog.copy_order(F.col("harvested_at"), F.col("id"), F.col("properties"))
    return (matched.groupBy("aoi_id", F.col("scene_id").alias("id"))
            .agg(F.min_by(payload, order).alias("w"), F.min("_seen_at").alias("ingested_at")))


def run_index_stream(items_stream: DataFrame, areas: DataFrame, versions_path: str, checkpoint: str,
                     available_now: bool = True):
    """Start the indexing stream; returns the StreamingQuery."""
    w = (winning_pairs(items_stream, areas).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(versions_sink(versions_path)))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def current_catalogue(spark: SparkSession, versions_path: str) -> DataFrame:
    """The catalogue as the latest stored version of every pair."""
    if not path_exists(spark, versions_path):
        return spark.createDataFrame([], schemas.CATALOGUE)
    v = spark.read.parquet(versions_path)
    latest = v.groupBy("aoi_id", "id").agg(F.max_by(F.struct("w", "ingested_at"), F.col("batch_id")).alias("l"))
    return latest.select("aoi_id", "id", "l.w.collection", "l.w.bbox", "l.w.acquisition_time", "l.w.cloud_cover",
                         "l.w.harvested_at", "l.ingested_at")


def index_catalog_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None,
                         run_dir: str | None = None) -> DataFrame:
    """Keep the catalogue current from the streamed items; returns it once the stream is consumed."""
    run = run_dir or new_run_dir(spark, "index_catalog_stream")
    t = Tables(spark, data_dir)
    q = run_index_stream(stream_table(spark, data_dir, "stac_items", files_per_trigger), t.search_areas,
                         os.path.join(run, "versions"), os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return current_catalogue(spark, os.path.join(run, "versions"))


def stream_new_scenes(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None,
                      run_dir: str | None = None) -> DataFrame:
    """Newly indexed scenes per area and UTC harvest day of the winning copy, from the streamed items."""
    from orbitlake.functions import times

    cat = index_catalog_stream(spark, data_dir, files_per_trigger, run_dir)
    return cat.groupBy("aoi_id", times.utc_date(F.col("harvested_at")).alias("harvest_day")).agg(
        F.count(F.lit(1)).alias("new_scenes"), F.max("cloud_cover").alias("max_cloud"))

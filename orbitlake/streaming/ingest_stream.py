"""Streaming ingestion: fetch, verify and log scenes as they become pending.

Each micro-batch stores its raw items under its batch id (a replay overwrites its own
partition), then re-derives the catalogue only for the scenes the batch touched, from
every copy seen so far. Scenes new to the stream are ingested as in a batch run. Those it
has handled before are never fetched again; if a revised item changes their area, date or
place in storage, or takes them off the work list, a further log row says so. So the
outcomes don't depend on the order in which items arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions import names, paths
from orbitlake.operators import catalog, revisions
from orbitlake.operators import ingest as fetch
from orbitlake.plans import bronze_jobs
from orbitlake.session import new_run_dir
from orbitlake.sources.tables import Tables, read_or_empty
from orbitlake.streaming.sources import stream_table


def revise(items: DataFrame, tables: Tables, handled: DataFrame, log_path: str, store: str) -> None:
    """Bring log and storage in line with the ``items`` of scenes that the stream has ``handled`` before."""
    rows = catalog.catalogue_rows(catalog.parse_items(items), tables.search_areas)
    work = fetch.work_list(catalog.pending_scenes(rows, tables.ingestion_log))
    revised = revisions.revisions(handled, fetch.resolved_scenes(work, tables.odata_products)).checkpoint()
    # Files first: a stop in between repeats them, and the log never names a place that is still empty.
    revisions.revise_files(revised, lambda p: bronze_jobs.physical_path(p, paths.DEFAULT_STORAGE_ROOT, store)).write.format("noop").mode("overwrite").save()
    changed = revised.where("changed").select(*fetch.LOG_COLUMNS)
    if not changed.isEmpty():
        changed.coalesce(1).write.mode("append").parquet(log_path)


def ingest_batches(tables: Tables, run: str, run_id: str):
    items_path = os.path.join(run, "items_seen")
    log_path = os.path.join(run, "ingestion_log")
    store = os.path.join(run, "store")
    spark = tables.spark

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(items_path))
        touched = batch.select(names.strip_safe(F.col("id")).alias("scene")).distinct()
        # Kept as they are now: the log grows below.
        handled = (revisions.latest_rows(read_or_empty(spark, log_path, schemas.INGESTION_LOG))
                   .join(touched.withColumnRenamed("scene", "product_name"), "product_name", "left_semi").checkpoint())
        seen = spark.read.parquet(items_path).drop("batch_id").withColumn("scene", names.strip_safe(F.col("id")))
        known = handled.select(F.col("product_name").alias("scene"))
        if not known.isEmpty():
            revise(seen.join(known, "scene", "left_semi").drop("scene"), tables, handled, log_path, store)
        fresh = seen.join(touched, "scene", "left_semi").join(known, "scene", "left_anti").drop("scene")
        bronze_jobs.ingest(fresh, tables.search_areas, tables.ingestion_log, tables.odata_products,
                           tables.archives, log_path, store, run_id=run_id)

    return per_batch, log_path


def stream_ingest_new_scenes(spark: SparkSession, data_dir: str, run_id: str = "interactive",
                             files_per_trigger: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Outcome rows of ingesting scenes as their items stream in."""
    run = run_dir or new_run_dir(spark, "stream_ingest_new_scenes")
    t = Tables(spark, data_dir)
    per_batch, log_path = ingest_batches(t, run, run_id)
    q = (stream_table(spark, data_dir, "stac_items", files_per_trigger).writeStream
         .option("checkpointLocation", os.path.join(run, "checkpoint"))
         .foreachBatch(per_batch).trigger(availableNow=True).start())
    q.awaitTermination()
    cols = [c for c in fetch.OUTCOME_COLUMNS if c != "checksum"]
    return revisions.current_outcomes(read_or_empty(spark, log_path, schemas.INGESTION_LOG)).select(*cols)

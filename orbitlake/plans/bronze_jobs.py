"""Bronze jobs that write: catalogue indexing and rebuild, and archive ingestion.

Tables and files go under the folder given by the caller, or else under a fresh run
folder inside the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions import paths
from orbitlake.operators import catalog
from orbitlake.operators import ingest as fetch
from orbitlake.operators.registry import unlogged_archives
from orbitlake.session import new_run_dir
from orbitlake.sources import sinks
from orbitlake.sources.tables import Tables, read_or_empty

DEFAULT_CUTOFF = "2024-07-01T00:00:00Z"


def index_into(items: DataFrame, areas: DataFrame, catalogue_path: str,
               source_catalog: str | None = None) -> tuple[int, DataFrame]:
    """Append catalogue pairs not yet in the table at ``catalogue_path``; returns (count, rows).

    Idempotent: a rerun on the same items appends nothing, and a later run appends only
    pairs it has not seen. The table is partitioned by collection. With ``source_catalog``
    the rows also record which catalogue they were harvested from (an added column, which
    the table accepts on append).
    """
    spark = items.sparkSession
    existing = sinks.read_catalogue(spark, catalogue_path)
    cand = catalog.catalogue(catalog.parse_items(items), areas)
    new = catalog.new_pairs(cand, existing).withColumn("ingested_at", F.current_timestamp())
    cols = [F.col(f.name) for f in schemas.CATALOGUE.fields]
    if source_catalog is not None:
        cols.append(F.lit(source_catalog).alias("source_catalog"))
    return sinks.append_new_rows(new.select(*cols), catalogue_path, ["collection"])


def index_catalog(spark: SparkSession, data_dir: str, catalogue_path: str | None = None) -> DataFrame:
    """Index all harvested items into a catalogue table and return the table's rows."""
    path = catalogue_path or os.path.join(new_run_dir(spark, "index_catalog"), "catalogue")
    t = Tables(spark, data_dir)
    index_into(t.stac_items, t.search_areas, path)
    return sinks.read_catalogue(spark, path).select(*[f.name for f in schemas.CATALOGUE.fields])


def catalog_overwrite(spark: SparkSession, data_dir: str, catalogue_path: str | None = None) -> DataFrame:
    """Rebuild the catalogue from scratch, replacing its rows and schema."""
    path = catalogue_path or os.path.join(new_run_dir(spark, "catalog_overwrite"), "catalogue")
    t = Tables(spark, data_dir)
    rows = catalog.catalogue(catalog.parse_items(t.stac_items), t.search_areas)
    sinks.overwrite_table(rows, path, ["collection"])
    return spark.read.parquet(path).select(*catalog.CATALOGUE_COLUMNS)


def incremental_new_scenes(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                           catalogue_path: str | None = None) -> DataFrame:
    """Pairs added by harvests at or after ``cutoff`` to a catalogue indexed up to it."""
    path = catalogue_path or os.path.join(new_run_dir(spark, "incremental_new_scenes"), "catalogue")
    t = Tables(spark, data_dir)
    items = t.stac_items
    cut = F.to_timestamp(F.lit(cutoff))
    index_into(items.filter(F.col("harvested_at") < cut), t.search_areas, path)
    _, added = index_into(items, t.search_areas, path)
    return added.select("aoi_id", "id", "acquisition_time", "cloud_cover", "harvested_at")


@dataclass
class IngestResult:
    outcomes: DataFrame
    sidecars: DataFrame
    log_path: str
    store_root: str


def physical_path(logical: F.Column, root: str, store_root: str) -> F.Column:
    """Where a logical storage path lives on the shared file system."""
    return F.concat(F.lit(store_root.rstrip("/")), F.substring(logical, len(root.rstrip("/")) + 1, 1 << 20))


def store_archives(fetched: DataFrame, root: str, store_root: str) -> DataFrame:
    """Store each verified archive and its sidecar; returns the scenes without payloads, with the time each took."""
    place = F.col("directory")
    files = F.array(
        F.struct(physical_path(paths.archive_path(place, F.col("product_name")), root, store_root).alias("target"),
                 F.col("payload").alias("content")),
        F.struct(physical_path(paths.sidecar_path(place), root, store_root).alias("target"),
                 F.encode(fetch.sidecar_json(), "UTF-8").alias("content")))
    ready = (fetched.withColumn("ingested_at", F.current_timestamp())
             .withColumn("files", F.when(F.col("status") == "success", files)).drop("payload"))
    return sinks.publish_files(ready).withColumns({
        "ingestion_started_at": F.timestamp_micros("started_us"),
        "ingestion_completed_at": F.timestamp_micros("completed_us")}).drop("started_us", "completed_us")


def ingest(items: DataFrame, areas: DataFrame, prior_log: DataFrame, registry: DataFrame,
           archives: DataFrame, log_path: str, store_root: str, root: str = paths.DEFAULT_STORAGE_ROOT,
           run_id: str = "interactive", batch_size: int = 10_000) -> IngestResult:
    """Fetch, verify, store and log every pending scene, batch by batch.

    Per batch: the needed objects are read once, and each verified archive is stored with its
    sidecar by the task that read it; then the outcome rows are appended to the log. A stop between
    batches loses nothing; a rerun sees the logged successes and skips them, so no success is
    fetched or logged twice. A batch's scenes, without archives, are sent to every task.
    """
    spark = items.sparkSession
    log = prior_log.unionByName(read_or_empty(spark, log_path, schemas.INGESTION_LOG).select(
        *[f.name for f in schemas.INGESTION_LOG.fields]))
    rows = catalog.catalogue_rows(catalog.parse_items(items), areas)
    work = fetch.resolved_scenes(fetch.work_list(catalog.pending_scenes(rows, log)), registry, root).checkpoint()
    n_batches = max(1, math.ceil(work.count() / batch_size))
    outs, cars = [], []
    for b in range(n_batches):
        started = F.lit(datetime.now(timezone.utc))
        part = work.filter(F.pmod(F.xxhash64("product_name"), F.lit(n_batches)) == b)
        fetched = store_archives(fetch.with_outcome(fetch.fetched_objects(part, archives)), root, store_root).checkpoint()
        others = fetch.with_outcome(fetch.without_object(part.join(fetched, "product_name", "left_anti"))).withColumns({
            "ingested_at": F.lit(None).cast("timestamp"), "ingestion_started_at": started,
            "ingestion_completed_at": F.current_timestamp()})
        out = fetch.log_rows(fetched.unionByName(others), run_id).checkpoint()
        out.select(*fetch.LOG_COLUMNS).coalesce(1).write.mode("append").parquet(log_path)
        outs.append(out.select(*fetch.OUTCOME_COLUMNS))
        cars.append(fetch.sidecar_records(out).select(*fetch.SIDECAR_COLUMNS))
    o, c = outs[0], cars[0]
    for x, y in zip(outs[1:], cars[1:]):
        o, c = o.unionByName(x), c.unionByName(y)
    return IngestResult(o, c, log_path, store_root)


def _ingest_fresh(spark, data_dir, run_id="interactive", batch_size=10_000) -> IngestResult:
    run = new_run_dir(spark, "ingest")
    t = Tables(spark, data_dir)
    return ingest(t.stac_items, t.search_areas, t.ingestion_log, t.odata_products, t.archives,
                  os.path.join(run, "ingestion_log"), os.path.join(run, "store"), run_id=run_id,
                  batch_size=batch_size)


def ingest_pending(spark: SparkSession, data_dir: str, run_id: str = "interactive",
                   batch_size: int = 10_000) -> DataFrame:
    """Fetch, verify, store and log every pending scene; returns this run's outcome rows."""
    return _ingest_fresh(spark, data_dir, run_id, batch_size).outcomes


def write_sidecars(spark: SparkSession, data_dir: str, run_id: str = "interactive") -> DataFrame:
    """Metadata records written beside each archive stored by an ingestion run."""
    return _ingest_fresh(spark, data_dir, run_id).sidecars


def restore_log(spark: SparkSession, data_dir: str, log_path: str | None = None, run_id: str = "restore") -> DataFrame:
    """Log the whole archives in storage whose success was never logged, as after a stop between storing and logging.

    The rows are appended to the log table at ``log_path``, which counts together with the given log, so a second run finds
    nothing. Returns the rows added.
    """
    path = log_path or os.path.join(new_run_dir(spark, "restore_log"), "ingestion_log")
    t = Tables(spark, data_dir)
    columns = [f.name for f in schemas.INGESTION_LOG.fields]
    log = t.ingestion_log.select(*columns).unionByName(read_or_empty(spark, path, schemas.INGESTION_LOG).select(*columns))
    found = unlogged_archives(t.odata_products, t.archives, log).checkpoint()
    if not found.isEmpty():
        now, nothing = F.current_timestamp(), F.lit(None).cast("string")
        found.withColumns({"error_message": nothing, "aoi_id": nothing, "run_id": F.lit(run_id), "ingestion_started_at": now,
                           "ingestion_completed_at": now}).select(*fetch.LOG_COLUMNS).write.mode("append").parquet(path)
    return found.drop("checksum")


RESTORE_LOG_SQL = """
WITH scenes AS (
  SELECT replace(name, '.SAFE', '') AS product_name, arg_min(struct_pack(id := product_id, size := content_length, sums := checksums), product_id) AS e
  FROM odata_products GROUP BY 1),
named AS (
  SELECT *, list_filter(string_split(product_name, '_'), lambda x: x LIKE 'T%' AND length(x) = 6)[1] AS tile_id,
         strftime(try_strptime(nullif(regexp_extract(product_name, '([0-9]{8})T[0-9]{6}', 1), ''), '%Y%m%d'), '%Y_%m_%d') AS acquisition_date,
         list_filter(e.sums, lambda c: upper(c.algorithm) = 'MD5')[1] AS md5_entry
  FROM scenes)
SELECT n.product_name, tile_id, acquisition_date, 'success' AS status, octet_length(payload) AS file_size_bytes, md5(payload) AS md5,
       '/mnt/raw/optical_l2/' || tile_id || '/' || acquisition_date || '/' || n.product_name || '/' || n.product_name || '.zip' AS storage_path
FROM named n JOIN archives a ON a.product_id = n.e.id
WHERE tile_id IS NOT NULL AND acquisition_date IS NOT NULL
  AND (e.size IS NULL OR e.size = octet_length(payload))
  AND (md5_entry IS NULL OR lower(coalesce(md5_entry.value, '')) = md5(payload))
  AND n.product_name NOT IN (SELECT replace(product_name, '.SAFE', '') FROM ingestion_log WHERE status = 'success')
"""

"""Archive ingestion: work list, registry resolution, fetch verdicts, log rows and sidecars.

The object store is read as a table of (product_id, payload, transient_failures,
failure_status): the server fails an object's first ``transient_failures`` requests,
and the fetch gives up after three attempts. Scenes are first resolved against the
registry, so only the needed objects are read, once: each is checked and stored where it is
read, and nothing but its outcome goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.functions import checksums, names, outcomes, paths, times
from orbitlake.operators.registry import chosen_entries

LOG_COLUMNS = ["product_name", "checksum", "tile_id", "acquisition_date", "status", "error_message",
               "file_size_bytes", "storage_path", "ingestion_started_at", "ingestion_completed_at",
               "aoi_id", "run_id"]
OUTCOME_COLUMNS = ["product_name", "aoi_id", "status", "error_message", "tile_id", "acquisition_date",
                   "file_size_bytes", "storage_path", "checksum", "ingestion_started_at",
                   "ingestion_completed_at", "run_id"]
SIDECAR_COLUMNS = ["product_name", "collection", "tile_id", "acquisition_time", "bbox", "odata_product_id",
                   "content_length_bytes", "checksum", "downloaded_bytes", "downloaded_md5", "sidecar_path",
                   "ingested_at"]


def work_list(pending: DataFrame) -> DataFrame:
    """One row per pending scene, handled under its smallest aoi_id."""
    payload = F.struct("aoi_id", "acquisition_time", "raw_id", "collection", "bbox")
    return (pending.groupBy(F.col("id").alias("product_name"))
            .agg(F.min_by(payload, F.col("aoi_id")).alias("w"))
            .select("product_name", "w.*"))


def resolved_scenes(work: DataFrame, registry: DataFrame, root: str = paths.DEFAULT_STORAGE_ROOT) -> DataFrame:
    """Work-list scenes with their registry entry (NULL if there is none) and their place in storage."""
    entry = chosen_entries(registry).select(
        F.col("name").alias("registry_name"), "product_id", "content_length", "checksums")
    tile = names.mgrs_tile(F.col("product_name"))
    date = times.underscore_date(F.col("acquisition_time"))
    return (work.withColumn("registry_name", F.concat(F.col("product_name"), F.lit(".SAFE")))
            .join(entry, "registry_name", "left")
            .select(*work.columns, "product_id", "content_length",
                    checksums.checksum_json(F.col("checksums")).alias("registry_checksum"),
                    checksums.expected_md5(F.col("checksums")).alias("expected_md5"),
                    tile.alias("tile_id"), date.alias("acquisition_date"),
                    paths.storage_directory(root, tile, date, F.col("product_name")).alias("directory")))


def fetched_objects(scenes: DataFrame, archives: DataFrame) -> DataFrame:
    """Resolved ``scenes`` that have an object, with its payload, size and MD5.

    ``scenes`` is sent to the tasks that read the objects, so payloads are never shuffled: give it one batch at a time.
    """
    wanted = scenes.where("product_id is not null and tile_id is not null")
    return (archives.select("product_id", "payload", "transient_failures", "failure_status")
            .join(F.broadcast(wanted), "product_id")
            .withColumns({"has_object": F.lit(True), "size": F.length("payload").cast("long"), "md5": F.md5("payload")}))


def without_object(scenes: DataFrame) -> DataFrame:
    """Resolved ``scenes`` in the columns of fetched ones, for those whose object doesn't exist or wasn't asked for."""
    return scenes.withColumns({
        "has_object": F.lit(False), "transient_failures": F.lit(None).cast("int"),
        "failure_status": F.lit(None).cast("int"), "size": F.lit(None).cast("long"), "md5": F.lit(None).cast("string")})


def with_outcome(scenes: DataFrame, max_attempts: int = outcomes.MAX_ATTEMPTS) -> DataFrame:
    """Add each scene's status and error message, from its registry entry and what was fetched."""
    name, size, md5 = F.col("product_name"), F.col("size"), F.col("md5")
    expected = F.col("expected_md5")
    no_entry = F.col("product_id").isNull()
    no_tile = F.col("tile_id").isNull()
    fetch_failed = ~F.col("has_object") | outcomes.fetch_failed(F.col("transient_failures"), max_attempts)
    size_bad = F.col("content_length").isNotNull() & (F.col("content_length") != size)
    md5_bad = expected.isNotNull() & (expected != md5)
    status = (F.when(no_entry | no_tile, outcomes.FAILED_PERMANENT)
              .when(fetch_failed, outcomes.FAILED_RETRYABLE)
              .when(size_bad | md5_bad, outcomes.FAILED_PERMANENT)
              .otherwise(outcomes.SUCCESS))
    download_msg = F.when(~F.col("has_object"), F.lit("Download failed: 404 Not Found")).otherwise(
        F.concat(F.lit("Download failed: HTTP "), F.col("failure_status").cast("string"),
                 F.lit(f" after {max_attempts} attempts")))
    message = (F.when(no_entry, F.concat(F.lit("Product not found in OData for "), name))
               .when(no_tile, F.concat(F.lit("Unable to extract tile_id from "), name))
               .when(fetch_failed, download_msg)
               .when(size_bad, F.concat(F.lit("Size mismatch: expected "), F.col("content_length").cast("string"),
                                        F.lit(" bytes, got "), size.cast("string")))
               .when(md5_bad, F.concat(F.lit("Checksum mismatch: expected "), expected, F.lit(", got "), md5)))
    return scenes.withColumns({"status": status, "error_message": outcomes.truncate_message(message)})


def log_rows(scenes: DataFrame, run_id: str) -> DataFrame:
    """The ingestion log's row of each scene with an outcome, and the columns its sidecar needs."""
    ok = F.col("status") == outcomes.SUCCESS
    located = F.col("product_id").isNotNull() & F.col("tile_id").isNotNull()
    return scenes.select(
        "product_name", "aoi_id", "status", "error_message", F.when(located, F.col("tile_id")).alias("tile_id"),
        F.when(located, F.col("acquisition_date")).alias("acquisition_date"),
        F.when(ok, F.col("size")).alias("file_size_bytes"),
        F.when(located, paths.archive_path(F.col("directory"), F.col("product_name"))).alias("storage_path"),
        F.when(ok, F.col("registry_checksum")).alias("checksum"),
        "ingestion_started_at", "ingestion_completed_at", F.lit(run_id).alias("run_id"),
        *SIDECAR_SOURCES)


#: What a sidecar record is made from, beside the outcome itself.
SIDECAR_SOURCES = ["raw_id", "collection", "acquisition_time", "bbox", "product_id", "content_length",
                   "registry_checksum", "md5", "size", "directory", "ingested_at"]


def sidecar_records(scenes: DataFrame) -> DataFrame:
    """The metadata record stored beside each successfully fetched archive."""
    return scenes.filter(F.col("status") == outcomes.SUCCESS).select(*sidecar_columns())


def sidecar_columns() -> list[F.Column]:
    return [F.col("raw_id").alias("product_name"), F.col("collection"), F.col("tile_id"), F.col("acquisition_time"),
            F.col("bbox"), F.col("product_id").alias("odata_product_id"),
            F.col("content_length").alias("content_length_bytes"), F.col("registry_checksum").alias("checksum"),
            F.col("size").alias("downloaded_bytes"), F.col("md5").alias("downloaded_md5"),
            paths.sidecar_path(F.col("directory")).alias("sidecar_path"), F.col("ingested_at")]


def sidecar_json() -> F.Column:
    """A scene's sidecar record as JSON text with every key present, NULLs written as null."""
    return F.to_json(F.struct(*sidecar_columns()), {"ignoreNullFields": "false"})

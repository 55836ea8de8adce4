"""Ingested scenes whose catalogue items were revised afterwards: what the log and the storage must say about them now.

A fetch's outcome depends on the scene's name alone, but its area, date and place in storage come from the catalogue item that counts, and
so does whether it is wanted at all. The log only grows: a revision is one more row, and a scene's last row counts.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.functions import outcomes, paths
from orbitlake.operators import ingest
from orbitlake.sources import storage

#: What a revised catalogue item can change in a scene's log row.
REVISED = ["aoi_id", "tile_id", "acquisition_date", "storage_path"]


def latest_rows(log: DataFrame) -> DataFrame:
    """Each scene's last log row, with ``fetched``: the status and message of its last fetch, whatever came after."""
    at, withdrawn = F.col("ingestion_completed_at"), F.col("status") == outcomes.WITHDRAWN
    last = log.groupBy("product_name").agg(
        F.max_by(F.struct(*[c for c in ingest.LOG_COLUMNS if c != "product_name"]), at).alias("last"),
        F.max_by(F.struct("status", "error_message"), F.when(~withdrawn, at)).alias("fetched"))
    return last.select("product_name", "last.*", "fetched")


def current_outcomes(log: DataFrame) -> DataFrame:
    """One row per scene that is still wanted: its last log row."""
    return latest_rows(log).where(F.col("status") != outcomes.WITHDRAWN).drop("fetched")


def revisions(handled: DataFrame, wanted: DataFrame) -> DataFrame:
    """Compare ``handled`` scenes (``latest_rows``) with what is ``wanted`` of them (``ingest.resolved_scenes``).

    Returns the log row that each scene should have now, ``changed`` if it hasn't, and ``before``, the place of its archive so far,
    beside the columns that its sidecar is made from.
    """
    located = F.col("w.product_id").isNotNull() & F.col("w.tile_id").isNotNull()
    gone = F.col("w.product_name").isNull()

    def now(column: str, value: Column) -> Column:
        return F.when(gone, F.col(f"h.{column}")).otherwise(value).alias(column)

    both = handled.alias("h").join(wanted.alias("w"), F.col("h.product_name") == F.col("w.product_name"), "left")
    rows = both.select(
        "h.product_name", "h.checksum", "h.file_size_bytes", "h.ingestion_started_at", "h.run_id", F.col("h.storage_path").alias("before"),
        F.when(gone, outcomes.WITHDRAWN).otherwise(F.col("h.fetched.status")).alias("status"),
        F.when(~gone, F.col("h.fetched.error_message")).alias("error_message"),
        now("aoi_id", F.col("w.aoi_id")), now("tile_id", F.when(located, F.col("w.tile_id"))),
        now("acquisition_date", F.when(located, F.col("w.acquisition_date"))),
        now("storage_path", F.when(located, paths.archive_path(F.col("w.directory"), F.col("w.product_name")))),
        # Later than the row it replaces, even if the clocks of two machines differ.
        F.greatest(F.current_timestamp(), F.col("h.ingestion_completed_at") + F.expr("interval 1 millisecond")).alias("ingestion_completed_at"),
        F.struct(*[F.col(f"h.{c}") for c in ["status", *REVISED]]).alias("held"),
        *[F.col(f"w.{c}") for c in ("raw_id", "collection", "acquisition_time", "bbox", "product_id", "content_length", "registry_checksum", "directory")])
    same = F.struct("status", *REVISED).eqNullSafe(F.col("held"))
    return rows.withColumn("changed", ~same).drop("held")


def _bring_up_to_date(batches):
    """Copy each archive that belongs elsewhere now, and write its sidecar anew if anything in it has changed."""
    for batch in batches:
        for row in batch.to_pylist():
            old = json.loads(storage.read(row["old_sidecar"]))
            # The fetch itself is past: its time and the digest of what arrived stay.
            new = {**json.loads(row["record"]), **{k: old[k] for k in ("downloaded_md5", "ingested_at")}}
            if row["old_archive"] != row["new_archive"]:
                storage.copy(row["old_archive"], row["new_archive"])
            if new != old or row["old_sidecar"] != row["new_sidecar"]:
                with storage.published(row["new_sidecar"]) as out:
                    out.write(json.dumps(new, ensure_ascii=False, separators=(",", ":")).encode())
        yield pa.RecordBatch.from_arrays([batch.column("product_name")], names=["product_name"])


def revise_files(revised: DataFrame, place) -> DataFrame:
    """Keep the stored archives and sidecars of successfully fetched scenes in line with ``revisions``; returns their names.

    ``place`` turns a storage path of the log into the file's own. The files at a former place stay, so that a repeated task finds them.
    """
    record = revised.withColumns({"size": F.col("file_size_bytes"), "md5": F.lit(None).cast("string"), "ingested_at": F.lit(None).cast("timestamp")})
    folder = F.regexp_replace("before", "/[^/]*$", "")
    return record.where(F.col("status") == outcomes.SUCCESS).select(
        "product_name", ingest.sidecar_json().alias("record"), place(F.col("before")).alias("old_archive"), place(F.col("storage_path")).alias("new_archive"),
        place(paths.sidecar_path(folder)).alias("old_sidecar"), place(paths.sidecar_path(F.col("directory"))).alias("new_sidecar"),
    ).mapInArrow(_bring_up_to_date, "product_name string")

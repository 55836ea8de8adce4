"""Download-registry operators: entry resolution, archive verification and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.functions import checksums, names, outcomes, paths


def chosen_entries(registry: DataFrame) -> DataFrame:
    """One row per registry name: the entry with the smallest product_id, and the entry count.

    The aggregation combines on the map side, so a name listed many times never moves whole.
    """
    entry = F.struct("product_id", "content_length", "checksums")
    return (registry.groupBy("name")
            .agg(F.min_by(entry, F.col("product_id")).alias("e"), F.count(F.lit(1)).alias("entries"))
            .select("name", "e.product_id", "e.content_length", "e.checksums", "entries"))


def resolve_products(scene_names: DataFrame, registry: DataFrame) -> DataFrame:
    """Each distinct scene name with its chosen registry entry (exact name + '.SAFE')."""
    chosen = chosen_entries(registry)
    s = scene_names.select(F.col("product_name"), F.concat(F.col("product_name"), F.lit(".SAFE"))
                           .alias("name"))
    return (s.join(chosen, "name", "left")
            .select("product_name", "product_id", "content_length",
                    checksums.expected_md5(F.col("checksums")).alias("expected_md5"),
                    F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries")))


def archive_digests(archives: DataFrame) -> DataFrame:
    """Byte length and lower-case hex MD5 of every stored object, in one pass over the payload."""
    return archives.select("product_id", F.length("payload").cast("long").alias("actual_bytes"),
                           F.md5("payload").alias("actual_md5"))


def verify_archives(registry: DataFrame, archives: DataFrame) -> DataFrame:
    """Verdict per registry entry: missing, size_mismatch, checksum_mismatch or pass."""
    d = archive_digests(archives).withColumn("has_object", F.lit(True))
    r = registry.select("product_id", "name", "content_length",
                        checksums.expected_md5(F.col("checksums")).alias("expected_md5"))
    j = r.join(d, "product_id", "left")
    size_bad = F.col("content_length").isNotNull() & (F.col("content_length") != F.col("actual_bytes"))
    md5_bad = F.col("expected_md5").isNotNull() & (F.col("expected_md5") != F.col("actual_md5"))
    verdict = (F.when(F.col("has_object").isNull(), "missing")
               .when(size_bad, "size_mismatch")
               .when(md5_bad, "checksum_mismatch")
               .otherwise("pass"))
    return j.select("product_id", "name", "actual_bytes", "actual_md5", "expected_md5",
                    verdict.alias("verdict")) \
        .withColumn("md5_checked", F.col("verdict").isin("pass", "checksum_mismatch")
                    & F.col("expected_md5").isNotNull())


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """Names held by two or more registry rows, with their ids and the chosen entry."""
    g = registry.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.array_sort(F.collect_list("product_id")).alias("product_ids"),
        F.min("product_id").alias("chosen"),
        (F.count_distinct("content_length") > 1).alias("lengths_differ"),
    )
    return g.filter(F.col("n_entries") >= 2)


def retry_outcome(archives: DataFrame, max_attempts: int = outcomes.MAX_ATTEMPTS) -> DataFrame:
    """Attempts, backoff wait and final status of fetching each object under the retry policy."""
    tf = F.col("transient_failures")
    n = outcomes.attempts(tf, max_attempts)
    failed = outcomes.fetch_failed(tf, max_attempts)
    return archives.select(
        "product_id", n.alias("attempts"), outcomes.total_wait_s(n).alias("total_wait_s"),
        F.when(failed, outcomes.FAILED_RETRYABLE).otherwise(outcomes.SUCCESS).alias("status"),
        F.when(failed, F.col("failure_status")).cast("int").alias("last_http_status"),
    )


def scene_names(items: DataFrame) -> DataFrame:
    """Distinct scene names ('.SAFE' removed) of the harvested items."""
    return items.select(names.strip_safe(F.col("id")).alias("product_name")).distinct()


def unlogged_archives(registry: DataFrame, archives: DataFrame, log: DataFrame, root: str = paths.DEFAULT_STORAGE_ROOT) -> DataFrame:
    """Scenes whose stored archive is whole and as registered, but that no log row calls fetched, with the row's values.

    A scene listed more than once goes by its smallest product_id. Names without a tile or a date have no place in storage and are left out.
    """
    entry = F.struct("product_id", "content_length", "checksums")
    scenes = (registry.withColumn("product_name", names.strip_safe(F.col("name"))).groupBy("product_name")
              .agg(F.min_by(entry, F.col("product_id")).alias("e")).select("product_name", "e.*"))
    logged = log.where(F.col("status") == outcomes.SUCCESS).select(names.strip_safe(F.col("product_name")).alias("product_name"))
    tile, date = names.mgrs_tile(F.col("product_name")), F.date_format(names.sensing_date(F.col("product_name")), "yyyy_MM_dd")
    missing = (scenes.join(logged, "product_name", "left_anti").withColumns({"tile_id": tile, "acquisition_date": date})
               .where("tile_id is not null and acquisition_date is not null"))
    whole = verify_archives(missing.withColumnRenamed("product_name", "name"), archives).where("verdict = 'pass'")
    folder = paths.storage_directory(root, F.col("tile_id"), F.col("acquisition_date"), F.col("product_name"))
    return missing.join(whole.select("product_id", "actual_bytes", "actual_md5"), "product_id").select(
        "product_name", "tile_id", "acquisition_date", F.lit(outcomes.SUCCESS).alias("status"), F.col("actual_bytes").alias("file_size_bytes"),
        F.col("actual_md5").alias("md5"), paths.archive_path(folder, F.col("product_name")).alias("storage_path"),
        checksums.checksum_json(F.col("checksums")).alias("checksum"))

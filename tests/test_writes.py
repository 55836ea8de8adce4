import hashlib
import json
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orbitlake.plans import bronze_jobs as bj
from orbitlake.session import new_run_dir
from orbitlake.sources import sinks
from orbitlake.sources.tables import Tables
from orbitlake.streaming import catalog_stream, ingest_stream
from tests.oracle import assert_matches_sql

CAT_COLS = ["aoi_id", "id", "collection", "bbox", "acquisition_time", "cloud_cover", "harvested_at"]


def test_index_rerun_appends_nothing(spark, sf001):
    path = os.path.join(new_run_dir(spark, "test_index"), "catalogue")
    t = Tables(spark, sf001)
    n1, _ = bj.index_into(t.stac_items, t.search_areas, path)
    n2, _ = bj.index_into(t.stac_items, t.search_areas, path)
    assert n1 > 0 and n2 == 0
    assert sinks.read_catalogue(spark, path).count() == n1


def test_index_later_run_adds_only_new_pairs_and_accepts_new_columns(spark, sf001):
    path = os.path.join(new_run_dir(spark, "test_index2"), "catalogue")
    t = Tables(spark, sf001)
    early = t.stac_items.filter(F.col("harvested_at") < F.lit("2024-01-01").cast("timestamp"))
    n1, _ = bj.index_into(early, t.search_areas, path)
    n2, added = bj.index_into(t.stac_items, t.search_areas, path)
    full = bj.index_catalog(spark, sf001)
    assert n1 + n2 == full.count()
    # an added column on append is kept on read
    extra = sinks.read_catalogue(spark, path).limit(1).withColumn("note", F.lit("x"))
    extra.write.mode("append").partitionBy("collection").option("mergeSchema", "true").parquet(path)
    assert "note" in sinks.read_catalogue(spark, path).columns


def test_overwrite_matches_index(spark, sf001):
    a = bj.catalog_overwrite(spark, sf001).select(*CAT_COLS)
    b = bj.index_catalog(spark, sf001).select(*CAT_COLS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_rerun_refetches_no_success(spark, sf001):
    run = new_run_dir(spark, "test_ingest")
    t = Tables(spark, sf001)
    args = (t.stac_items, t.search_areas, t.ingestion_log, t.odata_products, t.archives,
            os.path.join(run, "log"), os.path.join(run, "store"))
    first = bj.ingest(*args, batch_size=3)
    ok = first.outcomes.filter(F.col("status") == "success").count()
    assert ok > 0
    assert first.outcomes.select("product_name").distinct().count() == first.outcomes.count()
    second = bj.ingest(*args)
    assert second.outcomes.filter(F.col("status") == "success").count() == 0
    # every stored archive has its sidecar, and no temporary file is left behind
    files = [os.path.join(d, f) for d, _, fs in os.walk(os.path.join(run, "store")) for f in fs]
    assert sum(f.endswith(".zip") for f in files) == ok
    assert sum(f.endswith("metadata.json") for f in files) == ok
    assert not any(".tmp-" in f for f in files)


def test_streaming_catalogue_equals_batch(spark, sf001, tmp_path):
    # split the item table into several files so the stream sees several micro-batches
    items = spark.read.parquet(os.path.join(sf001, "stac_items.parquet"))
    src = str(tmp_path / "src")
    os.makedirs(src)
    for i, part in enumerate(items.randomSplit([1.0] * 4, seed=7)):
        part.toPandas().to_parquet(os.path.join(src, f"stac_items-{i}.parquet"), coerce_timestamps="us")
    spark.read.parquet(os.path.join(sf001, "search_areas.parquet")).toPandas().to_parquet(
        os.path.join(src, "search_areas.parquet"), coerce_timestamps="us")
    streamed = catalog_stream.index_catalog_stream(spark, src, files_per_trigger=1).select(*CAT_COLS)
    batch = bj.index_catalog(spark, sf001).select(*CAT_COLS)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_ingest_equals_batch(spark, sf001):
    cols = ["product_name", "aoi_id", "status", "tile_id", "acquisition_date", "file_size_bytes", "storage_path"]
    a = ingest_stream.stream_ingest_new_scenes(spark, sf001).select(*cols)
    b = bj.ingest_pending(spark, sf001).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reset_tables_needs_confirmation(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS control_test")
    spark.range(3).write.mode("overwrite").saveAsTable("control_test.log_copy")
    with pytest.raises(sinks.NotConfirmed):
        sinks.reset_tables(spark, ["log_copy", "missing"], namespace="control_test")
    assert spark.table("control_test.log_copy").count() == 3
    done = sinks.reset_tables(spark, ["log_copy", "missing"], confirm=True, namespace="control_test")
    assert done == ["control_test.log_copy"] and spark.table("control_test.log_copy").count() == 0


def test_stored_tables_are_emptied_together(spark, tmp_path):
    """One is partitioned; afterwards both take appends, and a table that wasn't named stays."""
    tables = {n: str(tmp_path / n) for n in ("parts", "plain", "missing", "other")}
    rows = spark.range(6).selectExpr("id", "cast(id % 2 as string) as part", "array(id) as held")
    for name in ("parts", "plain", "other"):
        rows.write.partitionBy(*["part"] * (name == "parts")).parquet(tables[name])
    named = {n: tables[n] for n in ("parts", "plain", "missing")}
    with pytest.raises(sinks.NotConfirmed):
        sinks.reset_stored_tables(spark, named)
    assert spark.read.parquet(tables["parts"]).count() == 6
    report = sinks.reset_stored_tables(spark, named, confirm=True).collect()
    assert sorted(map(tuple, report)) == [("missing", False, 0, 0), ("parts", True, 6, 0), ("plain", True, 6, 0)]
    assert spark.read.parquet(tables["plain"]).dtypes == rows.dtypes and spark.read.parquet(tables["other"]).count() == 6
    for name in ("parts", "plain"):
        rows.write.mode("append").partitionBy(*["part"] * (name == "parts")).parquet(tables[name])
        assert spark.read.parquet(tables[name]).select("id", "held").exceptAll(rows.select("id", "held")).count() == 0
        assert spark.read.parquet(tables[name]).count() == 6


def _split_table(spark, data_dir, name, folder, parts):
    rows = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    paths = []
    for i, part in enumerate(rows.randomSplit([1.0] * parts, seed=11)):
        p = os.path.join(folder, f"{name}-{i}.parquet")
        part.toPandas().to_parquet(p, coerce_timestamps="us")
        paths.append(p)
    return paths


def test_index_stream_restart_loses_and_duplicates_nothing(spark, sf001, tmp_path):
    staging = tmp_path / "staging"
    src = tmp_path / "src"
    staging.mkdir()
    src.mkdir()
    parts = _split_table(spark, sf001, "stac_items", str(staging), 4)
    shutil.copy(os.path.join(sf001, "search_areas.parquet"), src / "search_areas.parquet")
    run = new_run_dir(spark, "test_stream_restart")
    for p in parts[:2]:
        os.link(p, src / os.path.basename(p))
    catalog_stream.index_catalog_stream(spark, str(src), files_per_trigger=1, run_dir=run)
    for p in parts[2:]:
        os.link(p, src / os.path.basename(p))
    streamed = catalog_stream.index_catalog_stream(spark, str(src), files_per_trigger=1, run_dir=run)
    batch = bj.index_catalog(spark, sf001)
    a, b = streamed.select(*CAT_COLS), batch.select(*CAT_COLS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stream_restart_fetches_no_success_twice(spark, sf001, tmp_path):
    staging = tmp_path / "staging"
    src = tmp_path / "src"
    staging.mkdir()
    src.mkdir()
    parts = _split_table(spark, sf001, "stac_items", str(staging), 3)
    for name in ("search_areas", "ingestion_log", "odata_products", "archives"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), src / f"{name}.parquet")
    run = new_run_dir(spark, "test_ingest_stream_restart")
    os.link(parts[0], src / os.path.basename(parts[0]))
    ingest_stream.stream_ingest_new_scenes(spark, str(src), files_per_trigger=1, run_dir=run)
    for p in parts[1:]:
        os.link(p, src / os.path.basename(p))
    out = ingest_stream.stream_ingest_new_scenes(spark, str(src), files_per_trigger=1, run_dir=run)
    assert out.count() == out.select("product_name").distinct().count()
    ok = out.filter(F.col("status") == "success").count()
    batch = bj.ingest_pending(spark, sf001)
    assert ok == batch.filter(F.col("status") == "success").count()


def _next_day_or_clouded(properties: str, next_day: bool) -> str:
    held = json.loads(properties)
    if next_day:
        held["datetime"] = (pd.Timestamp(held["datetime"]) + pd.Timedelta(days=1)).isoformat()
    else:
        held["eo:cloud_cover"] = 100.5
    return json.dumps(held)


@pytest.mark.parametrize("decisive_first", [False, True])
def test_ingest_stream_gives_the_same_in_any_order(spark, sf001, tmp_path, decisive_first):
    """Made-up copies of earlier harvests, which count, move some pending scenes to another day and make others too cloudy."""
    for name in ("search_areas", "ingestion_log", "odata_products", "archives"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    fetched = bj.ingest_pending(spark, sf001).where("status = 'success'").orderBy("product_name")
    moved, clouded = [[r.product_name for r in fetched.offset(k).limit(3).collect()] for k in (0, 3)]
    items = spark.read.parquet(os.path.join(sf001, "stac_items.parquet")).toPandas()
    copies = items[items.id.str.replace(".SAFE", "").isin(moved + clouded)].drop_duplicates("id").copy()
    copies["harvested_at"] = items.harvested_at.min() - pd.Timedelta(days=1)
    copies["properties"] = [_next_day_or_clouded(p, i.replace(".SAFE", "") in moved) for i, p in zip(copies.id, copies.properties)]
    parts = [copies, items] if decisive_first else [items, copies]
    for k, part in enumerate(parts):
        part.to_parquet(tmp_path / f"stac_items-{k}.parquet", coerce_timestamps="us")
        os.utime(tmp_path / f"stac_items-{k}.parquet", (1e9 + k, 1e9 + k))
    run = new_run_dir(spark, "test_ingest_stream_order")
    out = ingest_stream.stream_ingest_new_scenes(spark, str(tmp_path), files_per_trigger=1, run_dir=run)
    pd.concat(parts).to_parquet(tmp_path / "stac_items.parquet", coerce_timestamps="us")
    cols = ["product_name", "aoi_id", "status", "error_message", "tile_id", "acquisition_date", "file_size_bytes", "storage_path"]
    batch = bj.ingest_pending(spark, str(tmp_path))
    assert sorted(map(str, out.select(*cols).collect())) == sorted(map(str, batch.select(*cols).collect()))
    names = {r.product_name for r in out.collect()}
    assert set(moved) <= names and not set(clouded) & names
    for row in out.where("status = 'success'").collect():
        place = os.path.join(run, "store", row.storage_path.removeprefix("/mnt/raw/optical_l2/"))
        with open(os.path.join(os.path.dirname(place), "metadata.json")) as f:
            held = json.load(f)
        assert os.path.getsize(place) == row.file_size_bytes == held["downloaded_bytes"]
        assert held["downloaded_md5"] == hashlib.md5(open(place, "rb").read()).hexdigest()
        assert held["acquisition_time"][:10].replace("-", "_") == row.acquisition_date


def test_ingest_statuses_messages_and_paths(spark, sf001):
    # Made-up payloads and registry entries, one for each way a fetch can end.
    t = Tables(spark, sf001)
    pending = [r.product_name for r in bj.ingest_pending(spark, sf001).where("tile_id is not null")
               .orderBy("product_name").limit(6).collect()]
    body = bytearray(b"archive")
    digest = hashlib.md5(body).hexdigest()
    wrong = "0" * 32
    # product_id, expected size, expected MD5, failures before the object is served
    cases = [("good", 7, digest, 2), ("flaky", 7, digest, 3), ("short", 8, digest, 0), ("spoilt", 7, wrong, 0),
             ("absent", 7, digest, None)]
    registry = t.odata_products.limit(0).unionByName(spark.createDataFrame(
        [(f"{name}.SAFE", pid, size, [("MD5", md5)]) for name, (pid, size, md5, _) in zip(pending, cases)],
        "name string, product_id string, content_length long, sums array<struct<a string, v string>>").select(
        "name", "product_id", "content_length",
        F.col("sums").cast(t.odata_products.schema["checksums"].dataType).alias("checksums")), allowMissingColumns=True)
    archives = t.archives.limit(0).unionByName(spark.createDataFrame(
        [(pid, body, fails, 503) for pid, _, _, fails in cases if fails is not None],
        "product_id string, payload binary, transient_failures int, failure_status int"), allowMissingColumns=True)
    run = new_run_dir(spark, "test_outcomes")
    result = bj.ingest(t.stac_items, t.search_areas, t.ingestion_log, registry, archives,
                       os.path.join(run, "log"), os.path.join(run, "store"), root="/root-dir")
    rows = {r.product_name: r for r in result.outcomes.collect()}
    expected = [
        ("success", None),
        ("failed_retryable", "Download failed: HTTP 503 after 3 attempts"),
        ("failed_permanent", "Size mismatch: expected 8 bytes, got 7"),
        ("failed_permanent", f"Checksum mismatch: expected {wrong}, got {digest}"),
        ("failed_retryable", "Download failed: 404 Not Found"),
        ("failed_permanent", f"Product not found in OData for {pending[5]}")]
    assert [(rows[n].status, rows[n].error_message) for n in pending] == expected
    good = rows[pending[0]]
    assert good.storage_path == f"/root-dir/{good.tile_id}/{good.acquisition_date}/{pending[0]}/{pending[0]}.zip"
    assert good.file_size_bytes == 7 and rows[pending[5]].storage_path is None
    assert all(r.ingestion_started_at <= r.ingestion_completed_at for r in rows.values())
    assert good.ingestion_started_at < good.ingestion_completed_at
    stored = [os.path.join(d, f) for d, _, fs in os.walk(os.path.join(run, "store")) for f in fs]
    assert sorted(map(os.path.basename, stored)) == sorted([f"{pending[0]}.zip", "metadata.json"])
    with open(next(f for f in stored if f.endswith(".json"))) as fh:
        sidecar = json.load(fh)
    assert sidecar["downloaded_md5"] == digest and sidecar["downloaded_bytes"] == 7


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unlogged_archives_are_logged_once(spark, request, which):
    data_dir = request.getfixturevalue(which)
    path = os.path.join(new_run_dir(spark, "test_restore_log"), "log")
    added = bj.restore_log(spark, data_dir, path)
    assert_matches_sql(added, bj.RESTORE_LOG_SQL, data_dir)
    n = added.count()
    assert n and bj.restore_log(spark, data_dir, path).count() == 0
    assert spark.read.parquet(path).where("status = 'success'").count() == n

"""Table and file sinks: catalogue append/overwrite, log append and atomic file publishing."""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake import schemas
from orbitlake.session import shared_dir
from orbitlake.sources.storage import published
from orbitlake.sources.tables import path_exists, read_or_empty


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue table at ``path`` (empty when absent), columns added by later appends kept."""
    return read_or_empty(spark, path, schemas.CATALOGUE)


def append_new_rows(rows: DataFrame, path: str, partition_by: list[str] | None = None,
                    files_per_partition: int | None = None) -> tuple[int, DataFrame]:
    """Append ``rows`` to the Parquet table at ``path``; write nothing when there are none.

    The rows are materialised once (checkpointed to the shared folder) so that the
    count, the emptiness check and the write all see the same rows and the plan that
    produced them is not run twice. Returns (appended count, appended rows).
    """
    shared_dir(rows.sparkSession)
    staged = rows.checkpoint(eager=True)
    n = staged.count()
    if n == 0:
        return 0, staged
    out = staged if files_per_partition is None else staged.coalesce(files_per_partition)
    w = out.write.mode("append").option("mergeSchema", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return n, staged


def overwrite_table(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace every row and the schema of the table at ``path``."""
    w = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, partition_by: list[str], sort_by: list[str] | None = None) -> None:
    """Replace only the partitions present in ``rows`` (dynamic partition overwrite).

    Rows are gathered by the partition columns, in as many tasks as their measured size asks for: small partitions share
    one, and a very large one (a heavy product) is split over many, each writing a file of its own.
    """
    out = rows.hint("rebalance", *[F.col(c) for c in partition_by])
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def publish_files(rows: DataFrame) -> DataFrame:
    """Write the ``files`` of each row, an array of (target, content), to shared storage, atomically.

    Content appears under the target's name at once, so readers never see a partial file and a retried task simply
    republishes the same bytes. A row without files writes nothing. Returns the other columns with
    ``started_us`` and ``completed_us``, the microseconds since 1970 between which the row was handled.
    """
    kept = rows.drop("files")
    columns = kept.columns

    def write_batches(batches):
        for batch in batches:
            started, completed = [], []
            for k in range(len(batch)):
                started.append(time.time_ns() // 1000)
                for file in batch.column("files")[k].as_py() or []:
                    with published(file["target"]) as out:
                        out.write(file["content"])
                completed.append(time.time_ns() // 1000)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(started, pa.int64()), pa.array(completed, pa.int64())],
                names=[*columns, "started_us", "completed_us"])

    schema = T.StructType([*kept.schema.fields, T.StructField("started_us", T.LongType()),
                           T.StructField("completed_us", T.LongType())])
    return rows.select(*columns, "files").mapInArrow(write_batches, schema)


class NotConfirmed(Exception):
    """A job that empties tables was started without confirmation."""


def _confirmed(confirm: bool, tables) -> None:
    if confirm is not True:
        raise NotConfirmed(f"pass confirm=True to empty {', '.join(tables)}")


def reset_tables(spark: SparkSession, tables: list[str], confirm: bool = False,
                 namespace: str | None = None) -> list[str]:
    """Empty the named metastore tables (e.g. the catalogue or the log), keeping their schemas.

    Fails, and changes nothing, unless ``confirm`` is true. The namespace is created when absent and a
    table that does not exist is skipped. Returns the tables emptied.
    """
    _confirmed(confirm, tables)
    if namespace:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    done = []
    for name in tables:
        full = f"{namespace}.{name}" if namespace and "." not in name else name
        if spark.catalog.tableExists(full):
            spark.sql(f"TRUNCATE TABLE {full}")
            done.append(full)
    return done


def reset_stored_tables(spark: SparkSession, tables: dict[str, str], confirm: bool = False) -> DataFrame:
    """Empty the Parquet tables at the given paths (by name), keeping their columns and types, ready for appends.

    Fails, and changes nothing, unless ``confirm`` is true. Every table is read before the first one is emptied, so one that is
    unreadable stops the reset while all are still whole; after a stop in between, the reset can be repeated. A missing table stays missing.
    Returns per name: table_name, existed, rows_before and rows_after.
    """
    _confirmed(confirm, tables)
    found = {name: spark.read.option("mergeSchema", "true").parquet(path) for name, path in tables.items() if path_exists(spark, path)}
    before = {name: df.count() for name, df in found.items()}
    for name, df in found.items():
        # An empty table has no partition folders; appends bring their own.
        overwrite_table(spark.createDataFrame([], df.schema), tables[name])
    after = {name: spark.read.parquet(tables[name]).count() for name in found}
    return spark.createDataFrame([(name, name in found, before.get(name, 0), after.get(name, 0)) for name in tables],
                                 "table_name string, existed boolean, rows_before bigint, rows_after bigint")

"""Tables that jobs write and read again, and groups of rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orbitlake.session import new_run_dir


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for ``job`` in the shared folder, with the scheme that the session's setting has."""
    path = new_run_dir(spark, job)
    named = spark.conf.get("spark.checkpoint.dir", None) or ""
    return f"file://{path}" if named.startswith("file:") else path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps don't compute it again."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key`` as one table; the batches are sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        start = 0
        for end in [*((values[1:] != values[:-1]).nonzero()[0] + 1), len(values)]:
            if end == start:
                continue
            if held and held[-1].column(key)[0].as_py() != values[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            start = end
    if held:
        yield pa.Table.from_batches(held)

"""Declared-schema readers for the input tables and path-based state tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table under its declared schema (columns not in the schema are ignored)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a (possibly remote) path, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                  merge_schema: bool = True) -> DataFrame:
    """Read a Parquet table at ``path``; a missing table counts as empty with ``schema``.

    Columns added by later appends are kept (schema merging); the declared columns
    always come first, in declared order.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    declared = [f.name for f in schema.fields]
    extra = [c for c in df.columns if c not in declared]
    cols = [df[f.name].cast(f.dataType).alias(f.name) if f.name in df.columns
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return df.select(*cols, *extra)

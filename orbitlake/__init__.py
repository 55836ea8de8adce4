"""orbitlake: satellite scene catalogue, ingestion and raster analytics on Spark.

The package is organised as plain DataFrame -> DataFrame operators:

* ``functions``  column expressions (names, JSON properties, times, geodesy, checksums)
* ``sources``    declared-schema table readers, archive fetch and the table/file sinks
* ``operators``  catalogue, registry, log, raster and patch operators
* ``plans``      end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame
* ``streaming``  Structured Streaming variants of the catalogue and log jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

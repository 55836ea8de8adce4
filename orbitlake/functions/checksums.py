"""Registry checksums: the expected MD5 and the JSON text kept in the log and sidecars."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def expected_md5(checksums: Column) -> Column:
    """Lower-cased value of the first entry whose algorithm is MD5 in any case.

    '' when that entry's value is NULL; NULL when there is no such entry or the list is NULL.
    """
    first = F.get(F.filter(checksums, lambda c: F.upper(c["algorithm"]) == F.lit("MD5")), 0)
    return F.when(first.isNotNull(), F.coalesce(F.lower(first["value"]), F.lit("")))


def checksum_json(checksums: Column) -> Column:
    """The checksum list as compact JSON text; NULL stays NULL."""
    return F.when(checksums.isNotNull(), F.to_json(checksums))

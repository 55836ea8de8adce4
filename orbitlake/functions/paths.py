"""Archive store layout: {root}/{tile}/{yyyy_MM_dd}/{name}/{name}.zip plus metadata.json."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_STORAGE_ROOT = "/mnt/raw/optical_l2"


def storage_directory(root: str, tile: Column, date_text: Column, name: Column) -> Column:
    """Directory of a scene; NULL when tile, date or name is NULL (concat propagates NULL)."""
    return F.concat(F.lit(root.rstrip("/") + "/"), tile, F.lit("/"), date_text, F.lit("/"), name)


def archive_path(directory: Column, name: Column) -> Column:
    return F.concat(directory, F.lit("/"), name, F.lit(".zip"))


def sidecar_path(directory: Column) -> Column:
    return F.concat(directory, F.lit("/metadata.json"))

"""How long ground keeps its scene class: per-pixel counters over all products of a grid."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = 12
GRID = ["epsg", "origin_x", "origin_y", "width", "height"]
CELL = [*GRID, "block_row", "block_col"]

_COUNTS = "class int, n_seen bigint, n_held bigint, n_pixels bigint"


def _counters(table: pa.Table) -> np.ndarray:
    """How many products give each pixel of the block each class; copies of a product's block count once."""
    _, first = np.unique(table["product_name"].to_numpy(), return_index=True)
    pixels = np.stack([np.nan_to_num(x.values.to_numpy(zero_copy_only=False), nan=0).astype(np.int64) for x in table["dn"].take(first)])
    return np.stack([(pixels == c).sum(axis=0) for c in range(CLASSES)])


def class_persistence(blocks: DataFrame, grids: DataFrame) -> DataFrame:
    """Ground pixels by grid, class, products that saw the pixel (n_seen) and products that gave it that class (n_held).

    Products share a grid if their classification layers agree in system, corner and size. Class 0, missing blocks and undecodable ones
    count as not seen. A task holds the products of one 240 m block at a time, as a few numbers per pixel, and returns only the block's histogram.
    """
    layers = grids.where("band = 'SCL'").select("product_name", *GRID).distinct()
    # The block's own size isn't needed: blocks of one cell of a grid are equal in it.
    seen = blocks.where("band = 'SCL' and dn is not null").select("product_name", "block_row", "block_col", "dn").join(layers, "product_name")

    def histogram(key, table):
        held = _counters(table)
        held[0] = 0
        seen_by = np.broadcast_to(held.sum(axis=0), held.shape)
        kind, pixel = np.nonzero(held)
        rows, times = np.unique(np.stack([kind, seen_by[kind, pixel], held[kind, pixel]]), axis=1, return_counts=True)
        grid = [pa.array([k.as_py()] * len(times), k.type) for k in key[:len(GRID)]]
        return pa.table([*grid, pa.array(rows[0], pa.int32()), *(pa.array(x, pa.int64()) for x in (rows[1], rows[2], times))],
                        names=[*GRID, "class", "n_seen", "n_held", "n_pixels"])

    types = dict(grids.dtypes)
    found = seen.groupBy(*CELL).applyInArrow(histogram, ", ".join(f"{c} {types[c]}" for c in GRID) + ", " + _COUNTS)
    return found.groupBy(*GRID, "class", "n_seen", "n_held").agg(F.sum("n_pixels").alias("n_pixels"))

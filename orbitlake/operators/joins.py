"""Join of boxes that meet, by the grid cells they touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def box_cells(bbox: Column, cell_deg: float) -> Column:
    """Every (cx, cy) grid cell of size ``cell_deg`` a proper box touches."""
    x0 = F.floor(F.get(bbox, 0) / cell_deg)
    x1 = F.floor(F.get(bbox, 2) / cell_deg)
    y0 = F.floor(F.get(bbox, 1) / cell_deg)
    y1 = F.floor(F.get(bbox, 3) / cell_deg)
    return F.flatten(F.transform(
        F.sequence(x0, F.greatest(x0, x1)),
        lambda cx: F.transform(F.sequence(y0, F.greatest(y0, y1)),
                               lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def box_join(left: DataFrame, right: DataFrame, left_box: str, right_box: str,
             condition, equi: list[tuple[str, str]] | None = None,
             cell_deg: float = 1.0) -> DataFrame:
    """Inner join of ``left`` rows with ``right`` rows whose boxes meet and ``condition`` holds.

    ``condition(l, r)`` receives the two aliased frames. Both sides are exploded to the 1-degree cells
    their boxes touch and equi-joined on the cell; Spark broadcasts a side if its measured size allows. Each pair is kept only in the cell holding the lower-left
    corner of the two boxes' intersection, so no pair is emitted twice.
    """
    equi = equi or []
    l = left.alias("l")
    r = right.alias("r")
    lc = l.withColumn("_cell", F.explode(box_cells(F.col(left_box), cell_deg)))
    rc = r.withColumn("_cell", F.explode(box_cells(F.col(right_box), cell_deg)))
    lc = lc.alias("l")
    rc = rc.alias("r")
    cond = (lc["_cell"] == rc["_cell"]) & condition(lc, rc)
    for a, b in equi:
        cond = cond & (lc[a] == rc[b])
    lx = F.greatest(F.get(lc[left_box], 0), F.get(rc[right_box], 0))
    ly = F.greatest(F.get(lc[left_box], 1), F.get(rc[right_box], 1))
    owner = (lc["_cell"]["cx"] == F.floor(lx / cell_deg)) & (lc["_cell"]["cy"] == F.floor(ly / cell_deg))
    return lc.join(rc, cond & owner, "inner").drop(lc["_cell"]).drop(rc["_cell"])

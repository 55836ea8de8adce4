"""Differences between processing baselines against a plain computation over the same reflectance."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from orbitlake.operators import raster
from orbitlake.plans import raster_jobs
from orbitlake.sources.tables import Tables


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_baseline_shift_equals_a_plain_computation(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t = Tables(spark, data_dir)
    ok = {r.product_name for r in raster.validate_grids(t.band_grids).collect() if r.verdict == "ok"}
    baseline = {r.product_name: r.baseline for r in raster.product_metadata(t.product_xml).collect() if r.baseline is not None}
    grid = {r.product_name: (r.epsg, r.origin_x, r.origin_y, r.width, r.height) for r in t.band_grids.where("band = 'B04'").collect()}
    seen = defaultdict(list)
    for r in raster_jobs.masked_reflectance(spark, data_dir).collect():
        if r.product_name in ok and r.product_name in baseline and r.product_name in grid:
            for k, value in enumerate(r.reflectance):
                if value is not None:
                    seen[r.band, grid[r.product_name], r.block_row, r.block_col, k, baseline[r.product_name]].append(value)
    ground = defaultdict(dict)
    for (*place, held), values in seen.items():
        ground[tuple(place)][held] = np.mean(values)
    diffs = defaultdict(list)
    for (band, where, *_), means in ground.items():
        for a, b in combinations(sorted(means), 2):
            diffs[band, a, b].append((where, means[b] - means[a]))
    got = {(r.band, r.baseline_a, r.baseline_b): r for r in raster_jobs.baseline_shift(spark, data_dir).collect()}
    assert got.keys() == diffs.keys()
    for key, held in diffs.items():
        values = [d for _, d in held]
        assert (got[key].n_grids, got[key].n_pixels) == (len({w for w, _ in held}), len(held))
        assert np.allclose([got[key].mean_diff, got[key].std_diff], [np.mean(values), np.std(values)], atol=1e-9)

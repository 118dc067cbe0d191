"""Convolution kernels of a made-up raster against sums over single cells."""

import math

import pytest

from gridalign.operators import resample as RS

INDEXED = "region_id string, grid_id string, row int, col int, _u double, _v double"
CELLS = "grid_id string, month date, row int, col int, value double"


def cubic(d):
    d = abs(d)
    return 1.5 * d**3 - 2.5 * d**2 + 1 if d <= 1 else -0.5 * d**3 + 2.5 * d**2 - 4 * d + 2 if d < 2 else 0.0


def spline(d):
    d = abs(d)
    return (4 - 6 * d**2 + 3 * d**3) / 6 if d <= 1 else (2 - d) ** 3 / 6 if d < 2 else 0.0


def lanczos(d):
    return 1.0 if d == 0 else 3 * math.sin(math.pi * d) * math.sin(math.pi * d / 3) / (math.pi * d) ** 2 if abs(d) < 3 else 0.0


def test_convolutions_match_sums_over_all_cells(spark):
    cells = {(r, c): float(r * c % 7) for r in range(28, 40) for c in range(28, 40) if (r + c) % 5}
    places = [(31.2, 30.9), (31.9, 32.0), (33.5, 31.5), (29.0, 38.4), (27.1, 27.3), (90.0, 90.0)]
    indexed = spark.createDataFrame([("r", "g", i, 0, u, v) for i, (u, v) in enumerate(places)], INDEXED)
    raster = spark.createDataFrame([("g", None, r, c, v) for (r, c), v in cells.items()], CELLS)
    convolved = RS.convolve(indexed, raster)
    found = {r.row: r for r in convolved.collect()}
    for i, (u, v) in enumerate(places[:5]):
        for kernel, weigh in {"cubic": cubic, "cubicspline": spline, "lanczos": lanczos}.items():
            weights = {at: weigh(v - at[0]) * weigh(u - at[1]) for at in cells}
            assert found[i][kernel] == pytest.approx(sum(w * cells[at] for at, w in weights.items()) / sum(weights.values()))
    assert 5 not in found or found[5].cubic is None

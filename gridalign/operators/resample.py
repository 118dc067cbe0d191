"""Warping cell tables onto target grids.

Every target cell centre is mapped into the source grid's index space, and a kernel says which source
cells it reads with which weights. Missing cells drop out and the remaining weights are scaled up, so a
NULL never spreads into its neighbours. All months of a monthly raster are warped in the same plan.

Kernels:

* ``nearest``: the source cell containing the target centre.
* ``bilinear``: weights fall off in a straight line from the centre, along rows and along columns. They
  reach zero after one source cell or, where the target has the larger cells, after as many as make up a
  target cell, rounded up. So no source cell is skipped, and a linear field stays as it is in both
  directions. The target is empty when the source cell containing its centre is.
* ``cubic`` (Keys, a = -0.5), ``cubicspline`` (cubic B-spline): 4 x 4 cells; ``lanczos`` (a = 3): 6 x 6.
* ``average``, ``sum``, ``min``, ``max``, ``mode``, ``rms``, ``med``, ``q1``, ``q3``: over all source cells
  that share area with the target cell. ``average`` and ``rms`` weigh them by the shared area, ``sum`` takes
  each cell's part that lies in the target cell, the others count cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..functions.utm import to_utm
from .overlap import overlaps

CONVOLUTION_KERNELS = ("cubic", "cubicspline", "lanczos")
AREA_KERNELS = ("average", "sum", "min", "max", "mode", "rms", "med", "q1", "q3")
ALL_KERNELS = ("nearest", "bilinear", *CONVOLUTION_KERNELS, *AREA_KERNELS)

_RADIUS = {"cubic": 2, "cubicspline": 2, "lanczos": 3}
TILE, MARGIN = 32, 3  # source cells along a side of a tile, and how far the widest kernel reaches out of it
BAND = 32  # target rows that are added up in one place


def with_reach(src_grids: DataFrame, steps: DataFrame, join_key=("region_id",)) -> DataFrame:
    """Source grids with ``reach_u`` and ``reach_v``: after how many source cells bilinear weights reach zero.

    That is one, unless a target cell, ``steps`` (join_key, lon_step, lat_step) in degrees, is larger.
    """

    def reach(step: str, size: str) -> Column:
        return F.greatest(F.ceil(F.col(step) / F.abs(size) - 1e-6), F.lit(1)).cast("int")

    sized = src_grids.join(steps, list(join_key)).withColumns({"reach_u": reach("lon_step", "a"), "reach_v": reach("lat_step", "e")})
    return sized.drop("lon_step", "lat_step")


def source_index(targets: DataFrame, src_grids: DataFrame, join_key=("region_id",)) -> DataFrame:
    """Targets (join_key, row, col, lon, lat) with the source grid and their place in its index space.

    ``_u`` and ``_v`` are the target centre in source columns and rows less a half, so whole numbers are
    centres of source cells.
    """
    reach = [F.col(f"reach_{n}").alias(f"_reach_{n}") for n in "uv" if f"reach_{n}" in src_grids.columns]
    g = src_grids.select(
        *join_key,
        "grid_id",
        *reach,
        F.col("a").alias("_sa"),
        F.col("c").alias("_sc"),
        F.col("e").alias("_se"),
        F.col("f").alias("_sf"),
        F.col("width").alias("_sw"),
        F.col("height").alias("_sh"),
    )
    return targets.join(g, list(join_key)).withColumns(
        {
            "_u": (F.col("lon") - F.col("_sc")) / F.col("_sa") - F.lit(0.5),
            "_v": (F.col("lat") - F.col("_sf")) / F.col("_se") - F.lit(0.5),
        }
    )


def blocks_of_four(cells: DataFrame) -> DataFrame:
    """All months of each 2 x 2 block of cells in one row: (grid_id, _r0, _c0, months).

    ``months`` holds a month and the values ``v00`` to ``v11`` by row and column. Blocks overlap, so every
    target centre lies between the four centres of exactly one.
    """
    corners = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (0, 1) for j in (0, 1)])
    spread = cells.filter(F.col("value").isNotNull()).select("grid_id", "row", "col", "month", "value", F.inline(corners))
    keyed = spread.select("grid_id", (F.col("row") - F.col("i")).alias("_r0"), (F.col("col") - F.col("j")).alias("_c0"), "month", "i", "j", "value")
    # Both groupings find their rows where this one shuffle puts them.
    keyed = keyed.repartition("grid_id", "_r0", "_c0")
    values = [F.max(F.when((F.col("i") == i) & (F.col("j") == j), F.col("value"))).alias(f"v{i}{j}") for i in (0, 1) for j in (0, 1)]
    by_month = keyed.groupBy("grid_id", "_r0", "_c0", "month").agg(*values)
    months = F.collect_list(F.struct("month", "v00", "v01", "v10", "v11")).alias("months")
    return by_month.groupBy("grid_id", "_r0", "_c0").agg(months)


def _between_four(indexed: DataFrame, cells: DataFrame, key) -> DataFrame:
    """Bilinear values where the weights reach one source cell: one join and nothing to add up."""
    t = indexed.select(*key, "grid_id", F.floor("_v").cast("int").alias("_r0"), F.floor("_u").cast("int").alias("_c0"), "_u", "_v")
    j = t.join(blocks_of_four(cells), ["grid_id", "_r0", "_c0"])
    j = j.select(*key, "grid_id", (F.col("_u") - F.col("_c0")).alias("_fu"), (F.col("_v") - F.col("_r0")).alias("_fv"), F.inline("months"))
    fu, fv = F.col("_fu"), F.col("_fv")
    weights = {"v00": (1 - fv) * (1 - fu), "v01": (1 - fv) * fu, "v10": fv * (1 - fu), "v11": fv * fu}
    total, weight = F.lit(0.0), F.lit(0.0)
    for name, w in weights.items():
        total += F.coalesce(F.col(name) * w, F.lit(0.0))
        weight += F.when(F.col(name).isNotNull(), w).otherwise(0.0)
    centre = F.when(fv < 0.5, F.when(fu < 0.5, F.col("v00")).otherwise(F.col("v01"))).otherwise(
        F.when(fu < 0.5, F.col("v10")).otherwise(F.col("v11"))
    )
    return j.select(*key, "grid_id", "month", F.when(centre.isNotNull(), total / weight).alias("value"))


def _over_window(indexed: DataFrame, cells: DataFrame, key) -> DataFrame:
    """Bilinear values where a target cell spans several source cells: the sum over all that the weights reach."""
    t = indexed.select(*key, "grid_id", "_u", "_v", "_reach_u", "_reach_v")
    for index, at, reach in (("_tr", "_v", "_reach_v"), ("_tc", "_u", "_reach_u")):
        base = F.floor(at).cast("int")
        t = t.withColumn(index, F.explode(F.sequence(base - F.col(reach) + 1, base + F.col(reach))))
    weight = (1 - F.abs(F.col("_u") - F.col("_tc")) / F.col("_reach_u")) * (1 - F.abs(F.col("_v") - F.col("_tr")) / F.col("_reach_v"))
    centre = (F.col("_tc") == F.floor(F.col("_u") + 0.5)) & (F.col("_tr") == F.floor(F.col("_v") + 0.5))
    t = t.select(*key, "grid_id", "_tr", "_tc", weight.alias("_w"), centre.alias("_contains")).filter("_w > 0")
    return _weighted(t, cells, key, needs_centre=True)


def bilinear(targets_of, src_grids: DataFrame, cells: DataFrame, key=("region_id", "row", "col")) -> DataFrame:
    """Warp ``cells`` (grid_id, month, row, col, value; NULL = missing) onto targets.

    ``src_grids`` come from ``with_reach``. ``targets_of`` gives the targets of the regions (region_id) it is
    called with: grids that are coarser than their target, the usual case, read one row for each target
    cell, the others a window, and no region's targets are made for a way that it doesn't take.
    Returns (key, grid_id, month, value) for targets with a value; others are absent.
    """
    fine = (F.col("reach_u") > 1) | (F.col("reach_v") > 1)
    found = []
    for grids, way in ((src_grids.filter(~fine), _between_four), (src_grids.filter(fine), _over_window)):
        targets = targets_of(grids.select("region_id").distinct())
        found.append(way(source_index(targets, grids), cells, key))
    return found[0].unionByName(found[1]).filter(F.col("value").isNotNull())


def _kernel_weight(kernel: str, d: np.ndarray) -> np.ndarray:
    """1-D kernel weight at signed distance ``d`` (in source cells)."""
    ad = np.abs(d)
    if kernel == "cubic":
        a = -0.5
        near = (a + 2) * ad**3 - (a + 3) * ad**2 + 1
        far = a * ad**3 - 5 * a * ad**2 + 8 * a * ad - 4 * a
        return np.where(ad <= 1, near, np.where(ad < 2, far, 0.0))
    if kernel == "cubicspline":
        near = (4.0 - 6 * ad**2 + 3 * ad**3) / 6
        far = (2.0 - ad) ** 3 / 6
        return np.where(ad <= 1, near, np.where(ad < 2, far, 0.0))
    if kernel == "lanczos":
        return np.where(ad < 3, np.sinc(d) * np.sinc(d / 3), 0.0)
    raise ValueError(f"unknown convolution kernel {kernel!r}")


def _convolve_tile(targets: pd.DataFrame, cells: pd.DataFrame, kernels) -> pd.DataFrame:
    """The kernels' values at ``targets``, whose places all lie in one tile of the source grid ``cells`` are from."""
    found = []
    u, v = targets["_u"].to_numpy(), targets["_v"].to_numpy()
    base_c, base_r = np.floor(u).astype(int), np.floor(v).astype(int)
    for _, part in cells.groupby("month", dropna=False) if len(targets) else ():
        row0, col0 = (targets[n].iloc[0] * TILE - MARGIN for n in ("_tile_r", "_tile_c"))
        total, count = np.zeros((2, TILE + 2 * MARGIN, TILE + 2 * MARGIN))
        at = part["row"].to_numpy() - row0, part["col"].to_numpy() - col0
        np.add.at(total, at, part["value"].to_numpy())
        np.add.at(count, at, 1)
        values = targets.drop(columns=["_u", "_v", "_tile_r", "_tile_c"]).assign(month=part["month"].iloc[0])
        for kernel in kernels:
            num, den = np.zeros((2, len(targets)))
            offsets = range(1 - _RADIUS[kernel], _RADIUS[kernel] + 1)
            across = [_kernel_weight(kernel, u - (base_c + j)) for j in offsets]
            for i in offsets:
                down = _kernel_weight(kernel, v - (base_r + i))
                for j, w in zip(offsets, across):
                    near = base_r + i - row0, base_c + j - col0
                    num += down * w * total[near]
                    den += down * w * count[near]
            values[kernel] = np.divide(num, den, out=np.full(len(targets), np.nan), where=den != 0)
        found.append(values)
    return pd.concat(found) if found else pd.DataFrame()


def convolve(indexed: DataFrame, cells: DataFrame, kernels=CONVOLUTION_KERNELS, key=("region_id", "row", "col")) -> DataFrame:
    """Warp ``cells`` with the wider kernels: (key, grid_id, month) and a column for each of ``kernels``.

    The source grid is cut into tiles. Every target goes to the tile it lies in and every cell to all tiles
    that it is near to, so both are shuffled about once, however many cells a kernel reads.
    """
    tile = {"_tile_r": F.floor(F.col("_v") / TILE), "_tile_c": F.floor(F.col("_u") / TILE)}
    targets = indexed.filter(F.col("_u").isNotNull() & F.col("_v").isNotNull()).select(*key, "grid_id", "_u", "_v", *[t.alias(n) for n, t in tile.items()])
    near = cells.filter(F.col("value").isNotNull()).select("grid_id", "month", "row", "col", "value")
    for name, at in (("_tile_r", "row"), ("_tile_c", "col")):
        near = near.withColumn(name, F.explode(F.sequence(F.floor((F.col(at) - MARGIN) / TILE), F.floor((F.col(at) + MARGIN - 1) / TILE))))
    schema = StructType([*targets.select(*key, "grid_id").schema, cells.schema["month"], *[StructField(k, DoubleType()) for k in kernels]])
    by = ["grid_id", *tile]
    return targets.groupBy(*by).cogroup(near.groupBy(*by)).applyInPandas(lambda t, c: _convolve_tile(t, c, kernels), schema)


def _weighted(weights: DataFrame, cells: DataFrame, key, needs_centre: bool) -> DataFrame:
    """The weighted mean of the source cells (_tr, _tc) of each target and month."""
    src = cells.filter(F.col("value").isNotNull()).select(
        "grid_id", F.col("row").alias("_tr"), F.col("col").alias("_tc"), "month", "value"
    )
    sums = weights.join(src, ["grid_id", "_tr", "_tc"]).groupBy(*key, "grid_id", "month").agg(
        F.sum(F.col("_w") * F.col("value")).alias("_num"), F.sum("_w").alias("_den"), F.max("_contains").alias("_has")
    )
    usable = (F.col("_den") != 0) & (F.col("_has") if needs_centre else F.lit(True))
    return sums.select(*key, "grid_id", "month", F.when(usable, F.col("_num") / F.col("_den")).alias("value"))


def nearest(indexed: DataFrame, cells: DataFrame, key=("region_id", "row", "col")) -> DataFrame:
    """Value of the source cell containing each target centre; NULL off the grid or on a missing cell.

    For single-band rasters; keeps one row per target via a left join.
    """
    sc = F.floor(F.col("_u") + 0.5).try_cast("int")
    sr = F.floor(F.col("_v") + 0.5).try_cast("int")
    t = indexed.select(*key, "grid_id", sc.alias("_tc"), sr.alias("_tr"), "_sw", "_sh")
    t = t.withColumn(
        "_on", (F.col("_tc") >= 0) & (F.col("_tc") < F.col("_sw")) & (F.col("_tr") >= 0) & (F.col("_tr") < F.col("_sh"))
    )
    src = cells.select("grid_id", F.col("row").alias("_tr"), F.col("col").alias("_tc"), "value")
    j = t.join(src, ["grid_id", "_tr", "_tc"], "left")
    return j.select(*key, "grid_id", F.when(F.col("_on"), F.col("value")).alias("value"))


def projected_cells(cells: DataFrame, src_grids: DataFrame, target_grids: DataFrame) -> DataFrame:
    """Source cells as rectangles on the metric grid of their region, as ``overlaps`` takes them.

    A side lies where its middle is projected to. Neighbours share that middle, so cells leave no gaps
    between them and never overlap. Write the result before using it further: a filter on it would
    repeat the whole projection.
    """
    s = src_grids.select("grid_id", "region_id", *[F.col(n).alias(f"_s{n}") for n in "acef"])
    t = target_grids.select("region_id", "epsg", *[F.col(n).alias(f"_t{n}") for n in "acef"], "width", "height")
    found = cells.filter(F.col("value").isNotNull()).select("grid_id", "row", "col", "value").join(s.join(t, "region_id"), "grid_id")
    for name, row, col in (("u0", 0.5, 0.0), ("u1", 0.5, 1.0), ("v0", 0.0, 0.5), ("v1", 1.0, 0.5)):
        lon, lat = F.col("_sc") + F.col("_sa") * (F.col("col") + col), F.col("_sf") + F.col("_se") * (F.col("row") + row)
        found = to_utm(found.withColumns({"_lon": lon, "_lat": lat}), "_lon", "_lat", "epsg", "_x", "_y")
        place = (F.col("_x") - F.col("_tc")) / F.col("_ta") if name[0] == "u" else (F.col("_y") - F.col("_tf")) / F.col("_te")
        found = found.withColumn(name, place)
    return found.select("region_id", "grid_id", "value", "width", "height", "u0", "u1", "v0", "v1")


def area_kernels(rectangles: DataFrame, kernels=AREA_KERNELS) -> DataFrame:
    """All named area kernels in one pass: (region_id, grid_id, row, col) and a column for each kernel."""
    v, area = F.col("value"), F.col("area")
    found = {
        "average": F.sum(area * v) / F.sum(area),
        "sum": F.sum(F.col("share") * v),
        "min": F.min(v),
        "max": F.max(v),
        "mode": F.mode(v, True),
        "rms": F.sqrt(F.sum(area * v * v) / F.sum(area)),
        "med": F.percentile(v, 0.5),
        "q1": F.percentile(v, 0.25),
        "q3": F.percentile(v, 0.75),
    }
    # Source cells are shuffled once, to the bands of target rows they touch; all that follows stays in its task.
    low, high = F.least("v0", "v1"), F.greatest("v0", "v1")
    first, last = F.greatest(low, F.lit(0.0)), F.least(high, F.col("height").cast("double"))
    touched = rectangles.filter((high > 0) & (low < F.col("height"))).withColumn("_band", F.explode(F.sequence(F.floor(first / BAND), F.floor(last / BAND))))
    shared = overlaps(touched.repartition("region_id", "grid_id", "_band")).filter(F.floor(F.col("t_row") / BAND) == F.col("_band"))
    shared = shared.withColumnsRenamed({"t_row": "row", "t_col": "col"})
    return shared.groupBy("region_id", "grid_id", "_band", "row", "col").agg(*[found[k].alias(k) for k in kernels]).drop("_band")

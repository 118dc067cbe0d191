"""Transverse Mercator (UTM) on the WGS84 ellipsoid as Spark column arithmetic.

Forward and inverse use the Krüger series in the third flattening n, as given
by Karney, "Transverse Mercator with an accuracy of a
few nanometers" (J. Geodesy 85, 2011). The inverse recovers geodetic latitude
from conformal latitude by Newton's method on tan(latitude). Everything is built
from Spark's math functions, so it runs inside generated code with no Python.
Four series terms are kept: the first term left out is below 0.1 mm anywhere
within a zone. Multiple angles come from double-angle recurrences on sin, cos,
sinh and cosh of the doubled arguments, so each point costs four transcendental
calls for the series and the generated code stays small.

Intermediate values are added as named columns in successive projections to
keep each expression small; callers get only the output columns back. A value
that cannot be projected (NULL input, latitude beyond ±90°, overflow) is NULL,
never an error, because far-off points are kept in the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config

_A = config.WGS84_A
_F = config.WGS84_F
_N = _F / (2.0 - _F)
_E2 = _F * (2.0 - _F)
_E = math.sqrt(_E2)
_K0 = config.UTM_K0

# Rectifying radius A = a / (1 + n) * (1 + n^2/4 + n^4/64 + n^6/256).
_RECT = _A / (1.0 + _N) * (1.0 + _N**2 / 4.0 + _N**4 / 64.0 + _N**6 / 256.0)

# Krüger series coefficients to order n^4 (Karney 2011, eqs. 35 and 36), forward (alpha) and inverse (beta).
_n = _N
_ALPHA = (
    _n / 2 - 2 * _n**2 / 3 + 5 * _n**3 / 16 + 41 * _n**4 / 180,
    13 * _n**2 / 48 - 3 * _n**3 / 5 + 557 * _n**4 / 1440,
    61 * _n**3 / 240 - 103 * _n**4 / 140,
    49561 * _n**4 / 161280,
)
_BETA = (
    _n / 2 - 2 * _n**2 / 3 + 37 * _n**3 / 96 - _n**4 / 360,
    _n**2 / 48 + _n**3 / 15 - 437 * _n**4 / 1440,
    17 * _n**3 / 480 - 37 * _n**4 / 840,
    4397 * _n**4 / 161280,
)

_NEWTON_STEPS = 2


def zone_central_meridian(zone: Column) -> Column:
    """Central meridian of a UTM zone in degrees: 6·zone − 183."""
    return zone * F.lit(6.0) - F.lit(183.0)


def epsg_zone(epsg: Column) -> Column:
    return (epsg % F.lit(100)).cast("int")


def epsg_is_south(epsg: Column) -> Column:
    return (epsg >= F.lit(32700)) & (epsg < F.lit(32800))


def utm_epsg(lon: Column, lat: Column) -> Column:
    """UTM EPSG code for a point: zone floor((lon + 180) / 6) + 1 kept within 1..60; 326xx north, 327xx south."""
    zone = F.least(F.greatest(F.floor((lon + F.lit(180.0)) / F.lit(6.0)) + 1, F.lit(1)), F.lit(60)).cast("int")
    return F.when(lat >= 0, F.lit(32600) + zone).otherwise(F.lit(32700) + zone).cast("int")


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(1e300)), c)


def _atanh(c: Column) -> Column:
    return F.lit(0.5) * F.log(F.try_divide(F.lit(1.0) + c, F.lit(1.0) - c))


def _krueger(df: DataFrame, p: str, xi: str, eta: str, coeffs, sign: float, xi_out: str, eta_out: str) -> DataFrame:
    """xi_out = xi + sign·Σ c_j sin(2jξ) cosh(2jη); eta_out = eta + sign·Σ c_j cos(2jξ) sinh(2jη)."""
    x, e = F.col(xi), F.col(eta)
    df = df.withColumns(
        {
            f"{p}s2": F.sin(F.lit(2.0) * x),
            f"{p}c2": F.cos(F.lit(2.0) * x),
            f"{p}h2": F.sinh(F.lit(2.0) * e),
            f"{p}k2": F.cosh(F.lit(2.0) * e),
        }
    )
    s2, c2, h2, k2 = (F.col(f"{p}{n}") for n in ("s2", "c2", "h2", "k2"))
    df = df.withColumns(
        {
            f"{p}s4": F.lit(2.0) * s2 * c2,
            f"{p}c4": F.lit(2.0) * c2 * c2 - F.lit(1.0),
            f"{p}h4": F.lit(2.0) * h2 * k2,
            f"{p}k4": F.lit(2.0) * k2 * k2 - F.lit(1.0),
        }
    )
    s4, c4, h4, k4 = (F.col(f"{p}{n}") for n in ("s4", "c4", "h4", "k4"))
    df = df.withColumns(
        {
            f"{p}s6": s4 * c2 + c4 * s2,
            f"{p}c6": c4 * c2 - s4 * s2,
            f"{p}h6": h4 * k2 + k4 * h2,
            f"{p}k6": k4 * k2 + h4 * h2,
            f"{p}s8": F.lit(2.0) * s4 * c4,
            f"{p}c8": F.lit(2.0) * c4 * c4 - F.lit(1.0),
            f"{p}h8": F.lit(2.0) * h4 * k4,
            f"{p}k8": F.lit(2.0) * k4 * k4 - F.lit(1.0),
        }
    )
    sum_xi, sum_eta = F.lit(0.0), F.lit(0.0)
    for j, coef in enumerate(coeffs, start=1):
        sj, cj, hj, kj = (F.col(f"{p}{n}{2 * j}") for n in ("s", "c", "h", "k"))
        sum_xi = sum_xi + F.lit(coef) * sj * kj
        sum_eta = sum_eta + F.lit(coef) * cj * hj
    return df.withColumns({xi_out: x + F.lit(sign) * sum_xi, eta_out: e + F.lit(sign) * sum_eta})


def to_utm(df: DataFrame, lon: str, lat: str, epsg: str, x_out: str = "x", y_out: str = "y") -> DataFrame:
    """Add UTM easting and northing (metres) of (lon, lat) degrees in the zone of column ``epsg``."""
    p = "_tm_"
    zone = epsg_zone(F.col(epsg))
    fn = F.when(epsg_is_south(F.col(epsg)), F.lit(config.UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))
    ok = F.col(lat).between(-90.0, 90.0) & F.col(lon).isNotNull() & F.col(epsg).isNotNull()
    out = df.withColumns(
        {
            f"{p}phi": F.when(ok, F.radians(F.col(lat))),
            f"{p}lam": F.radians(F.col(lon) - zone_central_meridian(zone)),
            f"{p}fn": fn,
        }
    )
    sphi = F.sin(F.col(f"{p}phi"))
    out = out.withColumns(
        {
            f"{p}t": F.sinh(_atanh(sphi) - F.lit(_E) * _atanh(F.lit(_E) * sphi)),
            f"{p}cl": F.cos(F.col(f"{p}lam")),
            f"{p}sl": F.sin(F.col(f"{p}lam")),
        }
    )
    t, cl, sl = F.col(f"{p}t"), F.col(f"{p}cl"), F.col(f"{p}sl")
    out = out.withColumns({f"{p}xi": F.atan2(t, cl), f"{p}eta": F.asinh(F.try_divide(sl, F.sqrt(t * t + cl * cl)))})
    out = _krueger(out, p, f"{p}xi", f"{p}eta", _ALPHA, 1.0, f"{p}XI", f"{p}ETA")
    scale = F.lit(_K0 * _RECT)
    out = out.withColumns(
        {
            x_out: _finite(F.lit(config.UTM_FALSE_EASTING) + scale * F.col(f"{p}ETA")),
            y_out: _finite(F.col(f"{p}fn") + scale * F.col(f"{p}XI")),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith(p)])


def from_utm(df: DataFrame, x: str, y: str, epsg: str, lon_out: str = "lon", lat_out: str = "lat") -> DataFrame:
    """Add longitude and latitude (degrees) of UTM (x, y) metres in the zone of column ``epsg``."""
    p = "_ti_"
    zone = epsg_zone(F.col(epsg))
    fn = F.when(epsg_is_south(F.col(epsg)), F.lit(config.UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))
    scale = F.lit(_K0 * _RECT)
    out = df.withColumns(
        {
            f"{p}xi": (F.col(y) - fn) / scale,
            f"{p}eta": (F.col(x) - F.lit(config.UTM_FALSE_EASTING)) / scale,
            f"{p}lam0": zone_central_meridian(zone),
        }
    )
    out = _krueger(out, p, f"{p}xi", f"{p}eta", _BETA, -1.0, f"{p}xp", f"{p}ep")
    xp, ep = F.col(f"{p}xp"), F.col(f"{p}ep")
    out = out.withColumns(
        {
            f"{p}taup": F.try_divide(F.sin(xp), F.sqrt(F.sinh(ep) * F.sinh(ep) + F.cos(xp) * F.cos(xp))),
            f"{p}lam": F.atan2(F.sinh(ep), F.cos(xp)),
        }
    )
    taup = F.col(f"{p}taup")
    out = out.withColumn(f"{p}tau", taup / F.lit(1.0 - _E2))
    for _ in range(_NEWTON_STEPS):
        tau = F.col(f"{p}tau")
        s1 = F.sqrt(F.lit(1.0) + tau * tau)
        sig = F.sinh(F.lit(_E) * _atanh(F.lit(_E) * tau / s1))
        out = out.withColumns({f"{p}s1": s1, f"{p}sig": sig})
        s1c, sigc = F.col(f"{p}s1"), F.col(f"{p}sig")
        taupi = tau * F.sqrt(F.lit(1.0) + sigc * sigc) - sigc * s1c
        out = out.withColumn(f"{p}tpi", taupi)
        tpi = F.col(f"{p}tpi")
        dtau = (
            (taup - tpi)
            / F.sqrt(F.lit(1.0) + tpi * tpi)
            * (F.lit(1.0) + F.lit(1.0 - _E2) * tau * tau)
            / (F.lit(1.0 - _E2) * s1c)
        )
        out = out.withColumn(f"{p}tau", tau + dtau)
    out = out.withColumns(
        {
            lon_out: _finite(F.col(f"{p}lam0") + F.degrees(F.col(f"{p}lam"))),
            lat_out: _finite(F.degrees(F.atan(F.col(f"{p}tau")))),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith(p)])


def web_mercator_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """Inverse spherical Mercator (EPSG:3857, R = 6378137 m) to degrees."""
    r = F.lit(config.WEB_MERCATOR_RADIUS)
    lon = F.degrees(x / r)
    lat = F.degrees(F.lit(2.0) * F.atan(F.exp(y / r)) - F.lit(math.pi / 2))
    return lon, lat

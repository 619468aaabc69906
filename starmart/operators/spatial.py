"""Distance joins on the sphere without comparing all pairs.

Points are mapped to 3-D unit vectors and bucketed in a cubic grid.  Two
points whose great-circle distance is at most ``d`` have a chord of at most
``2 R sin(d / 2R)``, so with cells that wide they lie in the same or an
adjacent cell: each point is compared only with points of the 27 cells
around it, an equi-join on cell coordinates.  Candidates are then filtered
with the exact haversine distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.geo import EARTH_RADIUS_KM, haversine_km

OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def chord_km(distance_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    return 2.0 * radius_km * math.sin(min(distance_km / (2.0 * radius_km), math.pi / 2))


def _xyz(lat: str, lon: str) -> tuple[Column, Column, Column]:
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi)


def with_cell(df: DataFrame, lat: str, lon: str, cell_km: float, prefix: str = "") -> DataFrame:
    """Append integer grid coordinates ``{prefix}cx, cy, cz`` for cells ``cell_km`` wide."""
    x, y, z = _xyz(lat, lon)
    size = F.lit(cell_km)
    return (
        df.withColumn(f"{prefix}cx", F.floor(x / size).cast("long"))
        .withColumn(f"{prefix}cy", F.floor(y / size).cast("long"))
        .withColumn(f"{prefix}cz", F.floor(z / size).cast("long"))
    )


def neighbour_cells(df: DataFrame) -> DataFrame:
    """One row per point and each of the 27 cells around it (columns ncx, ncy, ncz)."""
    offs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in OFFSETS])
    return (
        df.select("*", F.explode(offs).alias("__o"))
        .withColumn("ncx", F.col("cx") + F.col("__o.a"))
        .withColumn("ncy", F.col("cy") + F.col("__o.b"))
        .withColumn("ncz", F.col("cz") + F.col("__o.c"))
        .drop("__o")
    )


def pairs_within(points: DataFrame, id_col: str, lat: str, lon: str, distance_km: float) -> DataFrame:
    """Pairs (a, b), a < b, of points within ``distance_km`` (haversine), with the distance."""
    cell = chord_km(distance_km) * 1.000001
    p = with_cell(points.select(id_col, lat, lon), lat, lon, cell)
    left = neighbour_cells(p).select(
        F.col(id_col).alias("a"), F.col(lat).alias("a_lat"), F.col(lon).alias("a_lon"), "ncx", "ncy", "ncz"
    )
    right = p.select(
        F.col(id_col).alias("b"), F.col(lat).alias("b_lat"), F.col(lon).alias("b_lon"),
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), F.col("cz").alias("ncz"),
    )
    cand = left.join(right, ["ncx", "ncy", "ncz"], "inner").where(F.col("a") < F.col("b"))
    d = haversine_km("a_lat", "a_lon", "b_lat", "b_lon")
    return cand.withColumn("distance_km", d).where(F.col("distance_km") <= distance_km).select(
        "a", "b", "distance_km"
    )

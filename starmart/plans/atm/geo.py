"""Where the machines stand: nearest neighbours and walking-distance clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import event_hour
from starmart.functions.geo import EARTH_RADIUS_KM, haversine_km
from starmart.operators.components import connected_components
from starmart.operators.spatial import neighbour_cells, pairs_within, with_cell
from starmart.plans.atm.star_jobs import feed_table


def machine_positions(landed: DataFrame) -> DataFrame:
    """Per machine, its coordinates at its latest valid event hour (ties: least lat, then lon)."""
    d = landed.withColumn("__eh", event_hour()).where(
        F.col("atm_id").isNotNull() & F.col("__eh").isNotNull() & F.col("atm_lat").isNotNull() & F.col("atm_lon").isNotNull()
    )
    pos = d.groupBy("atm_id").agg(
        F.max_by(F.struct("atm_lat", "atm_lon"), F.struct("__eh", -F.col("atm_lat"), -F.col("atm_lon"))).alias("p")
    )
    return pos.select("atm_id", F.col("p.atm_lat").alias("lat"), F.col("p.atm_lon").alias("lon"))


def nearest_neighbours(positions: DataFrame, start_km: float = 1.0, growth: float = 8.0) -> DataFrame:
    """For each machine, the nearest other machine (ties by lower id).

    Machines sharing a position take the lowest other id there (distance 0).
    The others search distinct positions on grids of growing cell size: at
    cell width w, the 27 cells around a point hold every point within w of
    it, so a machine is settled once its best candidate is within w.
    Unsettled machines move on to the next, coarser grid.
    """
    by_pos = positions.groupBy("lat", "lon").agg(F.min("atm_id").alias("id1"), F.count(F.lit(1)).alias("n"))
    # The second-lowest id at a position: a grouped minimum (combined on the
    # map side), so many machines at one spot never meet in one task.
    second = (
        positions.join(by_pos, ["lat", "lon"])
        .where(F.col("atm_id") > F.col("id1"))
        .groupBy("lat", "lon")
        .agg(F.min("atm_id").alias("id2"))
    )
    shared = (
        positions.join(by_pos, ["lat", "lon"]).join(second, ["lat", "lon"], "left").where(F.col("n") > 1)
        .select(
            "atm_id",
            F.when(F.col("atm_id") == F.col("id1"), F.col("id2")).otherwise(F.col("id1")).alias("neighbour_id"),
            F.lit(0.0).alias("distance_km"),
        )
    )
    pending = by_pos.where(F.col("n") == 1).select(F.col("id1").alias("atm_id"), "lat", "lon")
    targets = by_pos.select(F.col("id1").alias("b"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"))
    total_positions = by_pos.count()
    results = [shared]
    cell = start_km
    while total_positions > 1:
        pend = pending.checkpoint(eager=True)
        if pend.limit(1).count() == 0:
            break
        p = with_cell(pend, "lat", "lon", cell)
        t = with_cell(targets, "b_lat", "b_lon", cell).withColumnRenamed("cx", "ncx").withColumnRenamed(
            "cy", "ncy"
        ).withColumnRenamed("cz", "ncz")
        cand = neighbour_cells(p).join(t, ["ncx", "ncy", "ncz"]).where(F.col("b") != F.col("atm_id"))
        cand = cand.withColumn("d", haversine_km("lat", "lon", "b_lat", "b_lon"))
        best = cand.groupBy("atm_id").agg(F.min(F.struct("d", "b")).alias("m"))
        final = cell >= 2 * EARTH_RADIUS_KM
        settled = best.where(F.lit(final) | (F.col("m.d") <= F.lit(cell))).select(
            "atm_id", F.col("m.b").alias("neighbour_id"), F.col("m.d").alias("distance_km")
        ).checkpoint(eager=True)
        results.append(settled)
        pending = pend.join(settled.select("atm_id"), "atm_id", "left_anti")
        if final:
            break
        cell = min(cell * growth, 2 * EARTH_RADIUS_KM + 1)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("atm_id").cast("int"), F.col("neighbour_id").cast("int"), "distance_km")


def nearest_atm_neighbours(landed: DataFrame) -> DataFrame:
    return nearest_neighbours(machine_positions(landed))


def nearby_location_clusters(landed: DataFrame, walk_km: float = 0.5) -> DataFrame:
    """Sites linked by chains of steps of at most ``walk_km``, as connected components."""
    pts = (
        landed.select(F.col("atm_lat").alias("lat"), F.col("atm_lon").alias("lon"))
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .distinct()
        .withColumn("id", F.struct("lat", "lon"))
    )
    edges = pairs_within(pts, "id", "lat", "lon", walk_km).select("a", "b")
    comp = connected_components(pts.select("id"), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("id.lat").alias("lat"),
        F.col("id.lon").alias("lon"),
        F.col("component.lat").alias("cluster_lat"),
        F.col("component.lon").alias("cluster_lon"),
        "cluster_size",
    )


def run_nearest_atm_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_atm_neighbours(feed_table(spark, tables_dir))


def run_nearby_location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearby_location_clusters(feed_table(spark, tables_dir))



# What nearest_atm_neighbours returns, stated by comparing every pair (fine
# as a check on small tables; the Spark plan above avoids it).
NEAREST_ATM_NEIGHBOURS_SQL = """WITH r AS (SELECT *, CASE upper(month) WHEN 'JANUARY' THEN 1 WHEN 'FEBRUARY' THEN 2
    WHEN 'MARCH' THEN 3 WHEN 'APRIL' THEN 4 WHEN 'MAY' THEN 5 WHEN 'JUNE' THEN 6 WHEN 'JULY' THEN 7
    WHEN 'AUGUST' THEN 8 WHEN 'SEPTEMBER' THEN 9 WHEN 'OCTOBER' THEN 10 WHEN 'NOVEMBER' THEN 11
    WHEN 'DECEMBER' THEN 12 END AS mnum FROM atm_txn),
h AS (SELECT *, CASE WHEN year IS NOT NULL AND mnum IS NOT NULL AND day IS NOT NULL AND hour BETWEEN 0 AND 23
    AND day BETWEEN 1 AND day(last_day(make_date(year, mnum, 1))) THEN make_timestamp(year, mnum, day, hour, 0, 0)
    END AS eh FROM r),
p AS (SELECT atm_id, arg_max({'lat': atm_lat, 'lon': atm_lon}, (eh, -atm_lat, -atm_lon)) AS pos FROM h
      WHERE atm_id IS NOT NULL AND eh IS NOT NULL AND atm_lat IS NOT NULL AND atm_lon IS NOT NULL GROUP BY atm_id),
d AS (SELECT a.atm_id, b.atm_id AS nb,
        2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.pos.lat - a.pos.lat) / 2), 2)
          + cos(radians(a.pos.lat)) * cos(radians(b.pos.lat)) * pow(sin(radians(b.pos.lon - a.pos.lon) / 2), 2)))) AS dist
      FROM p a JOIN p b ON a.atm_id <> b.atm_id)
SELECT atm_id, arg_min(nb, (dist, nb)) AS neighbour_id, min(dist) AS distance_km FROM d GROUP BY atm_id"""

STATEMENTS = {"nearest_atm_neighbours": NEAREST_ATM_NEIGHBOURS_SQL}

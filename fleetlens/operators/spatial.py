"""Where things happen: grid-cell hotspots and clusters of stop positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import grid_cell, has_fix, speeding
from fleetlens.operators.episodes import SEQUENCE_KEYS, STOP_EVENTS_SQL, stop_events
from fleetlens.operators.graph import link_components
from fleetlens.plans.workspace import ensure_checkpoint_dir
from fleetlens.sql_common import READINGS_CTE


def speeding_hotspots(df: DataFrame, threshold: float = 80.0, cells_per_degree: int = 100) -> DataFrame:
    """Speeding samples per grid cell (0.01 degree by default)."""
    rows = df.filter(has_fix() & speeding(threshold))
    return rows.groupBy(
        grid_cell("latitude", cells_per_degree).alias("lat_cell"),
        grid_cell("longitude", cells_per_degree).alias("lon_cell"),
    ).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("veh_id").alias("vehicles"),
        F.max("speed_kmh").alias("max_speed_kmh"),
    )


def stop_hotspots(df: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Stops per grid cell of their first position, with vehicles and total standing time."""
    stops = stop_events(df).filter(has_fix())
    return stops.groupBy(
        grid_cell("latitude", cells_per_degree).alias("lat_cell"),
        grid_cell("longitude", cells_per_degree).alias("lon_cell"),
    ).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("veh_id").alias("vehicles"),
        F.sum("duration_ms").alias("total_stop_ms"),
    )


# Offsets to the eight neighbouring cells.
_NEIGHBOURS = [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)]


def parking_visits(df: DataFrame, cells_per_degree: int, min_stop_ms: int) -> DataFrame:
    """One row per vehicle, day and grid cell in which the vehicle was parked, with its mean position there.

    Loggers stop when a vehicle parks, so it was parked at the first and at the last fix
    of every vehicle-trip; stops of at least ``min_stop_ms`` within a trip count too.
    """
    located = (
        has_fix() & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )
    keyed = F.col("veh_id").isNotNull() & F.col("trip_id").isNotNull() & F.col("timestamp_ms").isNotNull()
    place, when = F.struct("latitude", "longitude"), F.struct("timestamp_ms", "latitude", "longitude")
    trips = df.filter(located & keyed).groupBy(*SEQUENCE_KEYS).agg(
        F.floor(F.min("day_num")).alias("day"),
        F.array(F.min_by(place, when), F.max_by(place, when)).alias("ends"),
    )
    ends = trips.select("veh_id", "day", F.explode("ends").alias("place"))
    stops = stop_events(df).filter(located & (F.col("duration_ms") >= min_stop_ms))
    stops = stops.join(trips.select(*SEQUENCE_KEYS, "day"), SEQUENCE_KEYS)
    parked = ends.union(stops.select("veh_id", "day", place)).select("veh_id", "day", "place.*")
    return parked.groupBy(
        "veh_id",
        "day",
        grid_cell("latitude", cells_per_degree).alias("lat_cell"),
        grid_cell("longitude", cells_per_degree).alias("lon_cell"),
    ).agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def stop_location_clusters(
    df: DataFrame,
    cells_per_degree: int = 1000,
    min_stop_ms: int = 600_000,
    min_days: int = 3,
    min_share: float = 0.1,
) -> DataFrame:
    """Depots and frequent parking places: connected areas of cells where vehicles park regularly.

    Parking positions (see ``parking_visits``) are snapped to a grid (0.001 degree, about
    100 m, by default).  A cell counts when some vehicle parked there on at least
    ``min_days`` days and on at least ``min_share`` of all days on which it parked
    anywhere.  That share does not grow with the period covered, so a longer history
    does not fill the map.  Such cells touching each other, corners included, form one
    cluster.

    Each cluster reports its visits (one per vehicle, day and cell), vehicles, days,
    centre (mean parking position) and extent in cells.  ``cluster_lat_cell`` and
    ``cluster_lon_cell`` name the cluster by its smallest cell.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Visits feed the choice of cells and the final figures; writing them once to the
    # checkpoint folder keeps their detection from running twice.
    visits = parking_visits(df, cells_per_degree, min_stop_ms).checkpoint()
    days = visits.groupBy("veh_id").agg(F.count_distinct(F.coalesce("day", F.lit(-1))).alias("all_days"))
    regular = visits.groupBy("veh_id", "lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("days")).join(days, "veh_id")
    cells = regular.filter(
        (F.col("days") >= min_days) & (F.col("days") >= min_share * F.col("all_days"))
    ).select(F.struct("lat_cell", "lon_cell").alias("cell")).distinct()
    # Each cell proposes an edge to each of its eight neighbours; keeping only
    # proposals whose neighbour counts too is an equi-join on the neighbour cell.
    offsets = F.array(*[F.struct(F.lit(a).alias("da"), F.lit(b).alias("db")) for a, b in _NEIGHBOURS])
    proposals = cells.select("cell", F.explode(offsets).alias("o")).select(
        "cell",
        F.struct(
            (F.col("cell.lat_cell") + F.col("o.da")).alias("lat_cell"),
            (F.col("cell.lon_cell") + F.col("o.db")).alias("lon_cell"),
        ).alias("other"),
    )
    edges = proposals.join(cells.select(F.col("cell").alias("other")), on="other")
    link = F.struct(F.least("cell", "other").alias("a"), F.greatest("cell", "other").alias("b"))
    linked = edges.select(F.col("cell").alias("item"), link.alias("link"))
    # Cells without such a neighbour are clusters of their own: items without a link.
    alone = cells.select(F.col("cell").alias("item"), F.lit(None).cast(linked.schema["link"].dataType).alias("link"))
    members = linked.unionByName(alone)
    comps = link_components(members, "item", "link")
    located = visits.join(
        comps.select(
            F.col("item.lat_cell").alias("lat_cell"),
            F.col("item.lon_cell").alias("lon_cell"),
            F.col("component"),
        ),
        on=["lat_cell", "lon_cell"],
    )
    return located.groupBy("component").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("veh_id").alias("vehicles"),
        F.count_distinct("day").alias("days"),
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
        F.count_distinct("lat_cell", "lon_cell").alias("cells"),
    ).select(
        F.col("component.lat_cell").alias("cluster_lat_cell"),
        F.col("component.lon_cell").alias("cluster_lon_cell"),
        "visits",
        "vehicles",
        "days",
        "center_latitude",
        "center_longitude",
        "cells",
    )


# Reference SQL (DuckDB) for speeding and stop hotspots on the 0.01-degree grid.
SPEEDING_HOTSPOTS_SQL = f"""
WITH {READINGS_CTE}
SELECT CAST(floor(100 * latitude) AS BIGINT) AS lat_cell, CAST(floor(100 * longitude) AS BIGINT) AS lon_cell,
       count(*) AS samples, count(DISTINCT veh_id) AS vehicles, max(speed_kmh) AS max_speed_kmh
FROM r WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND speed_kmh > 80 GROUP BY 1, 2
"""

STOP_HOTSPOTS_SQL = f"""
SELECT CAST(floor(100 * latitude) AS BIGINT) AS lat_cell, CAST(floor(100 * longitude) AS BIGINT) AS lon_cell,
       count(*) AS stops, count(DISTINCT veh_id) AS vehicles, sum(duration_ms) AS total_stop_ms
FROM ({STOP_EVENTS_SQL}) st WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""

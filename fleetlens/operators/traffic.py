"""Traffic of the whole fleet: vehicles on the road at once, flows between areas, tagged roads, even sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.sequences import with_previous

DAY_MS = 86_400_000


def _area(c: str, per_degree: int) -> Column:
    return F.floor(F.col(c) * per_degree).cast("bigint")


# --- Even sampling -----------------------------------------------------------------------------

def trip_resample(df: DataFrame, step_ms: int = 1000, max_gap_ms: int = 5000) -> DataFrame:
    """Speed and air flow of every vehicle-trip at whole steps of time.

    A step has the reading taken then, or lies on the straight line between the readings
    before and after it if these are at most ``max_gap_ms`` apart, else it is NULL.  The
    two readings are resampled apart from each other; a row needs one of them.  Missing
    and negative readings are left out, and readings of one time are averaged.
    """
    keys = ["veh_id", "trip_id"]
    known = df.filter(F.col("veh_id").isNotNull() & F.col("trip_id").isNotNull() & F.col("timestamp_ms").isNotNull())
    names = ["speed_kmh", "maf_g_sec"]
    means = known.groupBy(*keys, "timestamp_ms").agg(*[F.avg(F.when(F.col(c) >= 0, F.col(c))).alias(c) for c in names])
    readings = means.unpivot([*keys, "timestamp_ms"], names, "reading", "value").filter(F.col("value").isNotNull())
    pairs = with_previous(readings, [*keys, "reading"], ["timestamp_ms"], ["timestamp_ms", "value"])
    last, now = F.col("prev_timestamp_ms"), F.col("timestamp_ms")
    own = now - F.pmod(now, F.lit(step_ms))  # the last step up to the reading
    first = last - F.pmod(last, F.lit(step_ms)) + step_ms  # the first step after the one before
    between = (now - last <= max_gap_ms) & (first <= own)
    steps = F.when(between, F.sequence(first, own, F.lit(step_ms).cast("bigint"))).when(own == now, F.array(own))
    share = (F.col("second_ms") - last) / (now - last)
    line = F.col("prev_value") + (F.col("value") - F.col("prev_value")) * share
    placed = pairs.withColumn("second_ms", F.explode(steps)).withColumn(
        "value", F.when(F.col("second_ms") == now, F.col("value")).otherwise(line)
    )
    return placed.groupBy(*keys, "second_ms").agg(
        *[F.max(F.when(F.col("reading") == c, F.col("value"))).alias(c) for c in names]
    )


# --- Vehicles on the road ------------------------------------------------------------------------

def _stretches(trips: DataFrame, period_ms: int = 30 * DAY_MS) -> DataFrame:
    """(started, ended): times that each vehicle was on the road, overlapping trips joined.

    A stretch begins with a trip that starts after all earlier ones have ended.  The latest
    end so far is found per period first, so a vehicle with very many trips is not sorted whole.
    """
    placed = trips.withColumn("period", F.floor(F.col("started") / period_ms))
    before = Window.partitionBy("veh_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("veh_id", "period").agg(F.max("ended").alias("latest")).select(
        "veh_id", "period", F.max("latest").over(before).alias("carried")
    )
    within = Window.partitionBy("veh_id", "period").orderBy("started", "ended")
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    joined = placed.join(carried, ["veh_id", "period"]).withColumn(
        "latest", F.greatest("carried", F.max("ended").over(earlier))
    )
    # A trip adds the part that lies after everything before it.
    begins = F.when(F.col("latest") >= F.col("started"), F.col("latest") + 1).otherwise(F.col("started"))
    return joined.select(begins.alias("started"), "ended").filter(F.col("started") <= F.col("ended"))


def peak_vehicles_on_road(df: DataFrame, block_ms: int = DAY_MS // 24) -> DataFrame:
    """Per day: trips begun, the most vehicles on the road at once, and when that was first reached.

    ``day_num`` is when a trip began and ``timestamp_ms`` counts from there.  A vehicle is on
    the road from the first to the last sample of a trip.  The count is taken whenever a trip
    begins; days without one have no row.

    Starts and ends are counted per time first.  Running sums go over blocks of an hour, each
    with what earlier blocks leave, so no task sweeps over the whole history.
    """
    began = F.round(F.col("day_num") * DAY_MS).cast("bigint")
    keys = ["veh_id", "trip_id", "day_num"]
    known = [F.col(c).isNotNull() for c in [*keys, "timestamp_ms"]]
    times = df.filter(known[0] & known[1] & known[2] & known[3]).groupBy(*keys).agg(
        F.min("timestamp_ms").alias("first"), F.max("timestamp_ms").alias("last")
    )
    trips = times.select("veh_id", (began + F.col("first")).alias("started"), (began + F.col("last")).alias("ended"))
    stretches = _stretches(trips)
    nothing = F.lit(0).cast("bigint")
    events = (
        trips.select(F.col("started").alias("time"), nothing.alias("change"), F.lit(1).alias("begun"))
        .union(stretches.select("started", nothing + 1, F.lit(0)))
        .union(stretches.select(F.col("ended") + 1, nothing - 1, F.lit(0)))
    )
    moments = events.groupBy("time").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun")).withColumn(
        "block", F.floor(F.col("time") / block_ms)
    )
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = moments.groupBy("block").agg(F.sum("change").alias("change"))  # a row for each hour of the history
    carried = blocks.select("block", F.coalesce(F.sum("change").over(before), nothing).alias("carried"))
    running = F.sum("change").over(Window.partitionBy("block").orderBy("time"))
    counted = moments.withColumn("running", running).join(carried, "block").filter(F.col("begun") > 0)
    vehicles = F.struct((F.col("running") + F.col("carried")).alias("vehicles"), (-F.col("time")).alias("earliest"))
    return counted.groupBy(F.floor(F.col("time") / DAY_MS).cast("bigint").alias("day")).agg(
        F.sum("begun").cast("bigint").alias("trips"), F.max(vehicles).alias("peak")
    ).select("day", "trips", F.col("peak.vehicles").alias("peak_vehicles"), (-F.col("peak.earliest")).alias("peak_ms"))


# --- Flows between areas ---------------------------------------------------------------------------

def exact_medians(df: DataFrame, keys: list[str], value: str, block: int = 60_000) -> DataFrame:
    """The exact median of a whole-number column per group, the mean of the middle two for an even count.

    Values are counted per block of neighbouring ones; only the blocks that hold the middle
    are sorted.  So a very large group is neither collected nor sorted whole.
    """
    placed = df.select(*keys, value, F.floor(F.col(value) / block).alias("block"))
    counts = placed.groupBy(*keys, "block").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    running = group.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"upto": F.sum("n").over(running), "total": F.sum("n").over(group)})
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = ranked.filter((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high))
    own = F.row_number().over(Window.partitionBy(*keys, "block").orderBy(value))
    rows = placed.join(middle, [*keys, "block"]).withColumn("rank", own + F.col("upto") - F.col("n"))
    return rows.filter((F.col("rank") == low) | (F.col("rank") == high)).groupBy(*keys).agg(F.avg(value).alias("median"))


def origin_destination_flows(df: DataFrame, cells_per_degree: int = 20) -> DataFrame:
    """Trips between areas: their number, vehicles and median duration, for each pair of areas and direction.

    A vehicle-trip leads from its first fix to its last; of fixes at one time the smallest
    latitude, then longitude, counts.  (0, 0) is not a fix.
    """
    known = [F.col(c).isNotNull() for c in ["veh_id", "trip_id", "timestamp_ms", "latitude", "longitude"]]
    fixes = df.filter(known[0] & known[1] & known[2] & known[3] & known[4])
    fixes = fixes.filter((F.col("latitude") != 0) | (F.col("longitude") != 0))
    where = ["latitude", "longitude"]
    trips = fixes.groupBy("veh_id", "trip_id").agg(
        F.min(F.struct("timestamp_ms", *where)).alias("a"),
        F.min(F.struct((-F.col("timestamp_ms")).alias("before"), *where)).alias("b"),
    )
    flow = ["from_lat_area", "from_lon_area", "to_lat_area", "to_lon_area"]
    ends = ["a.latitude", "a.longitude", "b.latitude", "b.longitude"]
    routed = trips.select(
        "veh_id", *[_area(end, cells_per_degree).alias(name) for end, name in zip(ends, flow)],
        (-F.col("b.before") - F.col("a.timestamp_ms")).alias("duration_ms"),
    )
    by_vehicle = routed.groupBy(*flow, "veh_id").agg(F.count(F.lit(1)).alias("trips"))
    counts = by_vehicle.groupBy(*flow).agg(F.sum("trips").alias("trips"), F.count("veh_id").alias("vehicles"))
    medians = exact_medians(routed, flow, "duration_ms").withColumnRenamed("median", "median_duration_ms")
    return counts.join(medians, flow)


# --- Tagged roads ------------------------------------------------------------------------------------

def road_feature_speeding(df: DataFrame) -> DataFrame:
    """Per road feature: samples near it with a posted limit, those above the limit, and vehicles.

    Features are the junction and bus-stop tags and the parts of the points of interest,
    without regard to case and surrounding white space; a sample counts once for each.
    """
    parts = F.concat(
        F.array("intersection", "bus_stops"), F.coalesce(F.split("focus_points", "[,;]"), F.array().cast("array<string>"))
    )
    tags = F.transform(parts, lambda tag: F.lower(F.regexp_replace(tag, r"(?U)^\s+|\s+$", "")))
    features = F.array_distinct(F.filter(tags, lambda tag: tag != ""))
    rated = df.filter(F.col("speed_kmh").isNotNull() & F.col("speed_limit_kmh").isNotNull())
    tagged = rated.select("veh_id", (F.col("speed_kmh") > F.col("speed_limit_kmh")).alias("over"), F.explode(features).alias("feature"))
    by_vehicle = tagged.groupBy("feature", "veh_id").agg(F.count(F.lit(1)).alias("rated"), F.count_if("over").alias("over"))
    return by_vehicle.groupBy("feature").agg(
        F.sum("rated").alias("rated_samples"), F.sum("over").alias("over_samples"), F.count("veh_id").alias("vehicles"),
        (F.sum("over") / F.sum("rated")).alias("over_share"),
    )


# --- Reference SQL (DuckDB) ----------------------------------------------------------------------------

_READINGS = """SELECT * REPLACE (CASE WHEN isnan(speed_kmh) THEN NULL ELSE speed_kmh END AS speed_kmh,
  CASE WHEN isnan(maf_g_sec) THEN NULL ELSE maf_g_sec END AS maf_g_sec) FROM readings"""

TRIP_RESAMPLE_SQL = f"""
WITH r AS ({_READINGS}),
m AS (
  SELECT veh_id, trip_id, timestamp_ms AS t, 's' AS k, avg(speed_kmh) AS v FROM r WHERE speed_kmh >= 0 GROUP BY ALL
  UNION ALL SELECT veh_id, trip_id, timestamp_ms, 'm', avg(maf_g_sec) FROM r WHERE maf_g_sec >= 0 GROUP BY ALL),
n AS (SELECT *, lead(t) OVER w AS t2, lead(v) OVER w AS v2 FROM m
  WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY veh_id, trip_id, k ORDER BY t)),
s AS (SELECT *, unnest(range(t - t % 1000, coalesce(CASE WHEN t2 - t <= 5000 THEN t2 END, t + 1), 1000)) AS second_ms FROM n)
SELECT veh_id, trip_id, second_ms,
  max(CASE WHEN k = 's' THEN CASE WHEN second_ms = t THEN v ELSE v + (v2 - v) * (second_ms - t) / (t2 - t) END END) AS speed_kmh,
  max(CASE WHEN k = 'm' THEN CASE WHEN second_ms = t THEN v ELSE v + (v2 - v) * (second_ms - t) / (t2 - t) END END) AS maf_g_sec
FROM s WHERE second_ms >= t GROUP BY ALL
"""

PEAK_VEHICLES_ON_ROAD_SQL = """
WITH t AS (
  SELECT veh_id, CAST(round(day_num * 86400000) AS BIGINT) + min(timestamp_ms) AS a,
         CAST(round(day_num * 86400000) AS BIGINT) + max(timestamp_ms) AS b
  FROM readings WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL AND timestamp_ms IS NOT NULL AND NOT isnan(day_num)
  GROUP BY veh_id, trip_id, day_num),
c AS (SELECT a, (SELECT count(DISTINCT veh_id) FROM t o WHERE o.a <= s.a AND s.a <= o.b) AS n FROM t s)
SELECT a // 86400000 AS day, count(*) AS trips, max(n) AS peak_vehicles, min(a) FILTER (WHERE n = m) AS peak_ms
FROM (SELECT *, max(n) OVER (PARTITION BY a // 86400000) AS m FROM c) GROUP BY 1
"""

ORIGIN_DESTINATION_FLOWS_SQL = """
WITH f AS (
  SELECT * FROM readings WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL AND timestamp_ms IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0)),
t AS (
  SELECT veh_id, max(timestamp_ms) - min(timestamp_ms) AS d,
    first(latitude ORDER BY timestamp_ms, latitude, longitude) AS a, first(longitude ORDER BY timestamp_ms, latitude, longitude) AS b,
    first(latitude ORDER BY timestamp_ms DESC, latitude, longitude) AS x, first(longitude ORDER BY timestamp_ms DESC, latitude, longitude) AS y
  FROM f GROUP BY veh_id, trip_id)
SELECT CAST(floor(a * 20) AS BIGINT) AS from_lat_area, CAST(floor(b * 20) AS BIGINT) AS from_lon_area,
  CAST(floor(x * 20) AS BIGINT) AS to_lat_area, CAST(floor(y * 20) AS BIGINT) AS to_lon_area,
  count(*) AS trips, count(DISTINCT veh_id) AS vehicles, median(d) AS median_duration_ms
FROM t GROUP BY ALL
"""

ROAD_FEATURE_SPEEDING_SQL = r"""
WITH r AS (
  SELECT veh_id, speed_kmh > speed_limit_kmh AS o, unnest(list_distinct(list_filter(list_transform(
    list_concat([intersection, bus_stops], regexp_split_to_array(coalesce(focus_points, ''), '[,;]')),
    lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> ''))) AS feature
  FROM readings WHERE NOT isnan(speed_kmh) AND NOT isnan(speed_limit_kmh))
SELECT feature, count(*) AS rated_samples, count(*) FILTER (WHERE o) AS over_samples, count(DISTINCT veh_id) AS vehicles,
  count(*) FILTER (WHERE o) / count(*) AS over_share
FROM r GROUP BY feature
"""

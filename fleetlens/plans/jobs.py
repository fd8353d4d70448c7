"""Ready-made jobs: each reads the tables under a data folder and returns a lazy DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds ``readings.parquet``
(the seed sample table), ``landing_files.parquet`` and ``landing_lines.parquet``
(the landing folder as a listing and as text lines).  Parameters are the
analyses' defaults unless a job's docstring says otherwise.  Nothing is collected;
the caller runs the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import (
    approx,
    episodes,
    graph,
    models,
    positions,
    powertrains,
    quality,
    rankings,
    sensors,
    spatial,
    summaries,
    timelines,
    tracks,
    traffic,
)
from fleetlens.plans import ingest
from fleetlens.plans.workspace import scratch_path
from fleetlens.sources.readings import read_samples


def readings(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """The seed sample table, uncleaned, with NaN as NULL (optionally pre-filtered in the scan)."""
    return read_samples(spark, f"{data_dir}/readings.parquet", where)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing folder's listing: one row per landed file."""
    return spark.read.parquet(f"{data_dir}/landing_files.parquet")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of the landed files, one row per line."""
    return spark.read.parquet(f"{data_dir}/landing_lines.parquet")


# --- Analyses over the seed readings ---------------------------------------------------

def vehicle_last_position(spark, data_dir):
    """Per vehicle, the latest sample that has both GPS coordinates."""
    return positions.last_position(readings(spark, data_dir))


def vehicle_last_position_by_day(spark, data_dir):
    """Latest GPS position of every vehicle, ranked by day first, then trip timestamp."""
    return positions.last_position(readings(spark, data_dir), order_by="day")


def vehicle_summary(spark, data_dir):
    """Per vehicle: distinct trips, mean speed and RPM, estimated fuel and anomaly rule hits."""
    return summaries.vehicle_summary(readings(spark, data_dir))


def fleet_summary(spark, data_dir):
    """One-row dashboard: vehicles, trip numbers, mean speed, fuel and the top speeding vehicle."""
    return summaries.fleet_summary(readings(spark, data_dir))


def fleet_daily_summary(spark, data_dir):
    """The fleet summary per calendar day number (rows without a day are left out)."""
    return summaries.fleet_daily_summary(readings(spark, data_dir))


def distinct_counts(spark, data_dir):
    """Exact distinct vehicles, trip numbers and vehicle-trip pairs, and the row count."""
    return summaries.distinct_counts(readings(spark, data_dir))


def fuel_estimate(spark, data_dir):
    """Estimated litres burnt per vehicle (or per ``key``), from usable MAF samples."""
    return summaries.fuel_estimate(readings(spark, data_dir))


def trip_fuel_estimate(spark, data_dir):
    """Estimated litres burnt per trip number; vehicles sharing a number merge."""
    return summaries.trip_fuel_estimate(readings(spark, data_dir))


def anomaly_counts(spark, data_dir):
    """Per vehicle, the hits of each anomaly rule and their total (a row can count twice)."""
    return summaries.anomaly_counts(readings(spark, data_dir))


def vehicle_anomaly_rates(spark, data_dir):
    """Vehicles ranked by anomaly rule hits per thousand samples."""
    return summaries.vehicle_anomaly_rates(readings(spark, data_dir))


def top_speeding_vehicle(spark, data_dir):
    """The vehicle with most samples strictly above ``threshold``; no row when nobody speeds."""
    return summaries.top_speeding_vehicle(readings(spark, data_dir, F.col("speed_kmh") > 80.0))


def anomaly_samples(spark, data_dir):
    """Every row breaking at least one anomaly rule, with one flag per rule and the hit count."""
    return quality.anomaly_samples(readings(spark, data_dir))


def trip_timeline(spark, data_dir):
    """The earliest ``limit`` samples of each trip number, with their 1-based position ``seq``."""
    return timelines.trip_timeline(readings(spark, data_dir))


def trip_timeline_arrays(spark, data_dir):
    """Each trip's first samples as aligned lists: timestamps, speed, RPM and MAF."""
    return timelines.trip_timeline_arrays(readings(spark, data_dir))


def trip_segments(spark, data_dir):
    """Every GPS segment of every trip number, unrounded."""
    return tracks.trip_segments(readings(spark, data_dir))


def trip_summary(spark, data_dir):
    """Per trip: vehicle, first and last timestamp, GPS distance and mean speed."""
    return tracks.trip_summary(readings(spark, data_dir))


def vehicle_trip_summary(spark, data_dir):
    """Per (vehicle, trip number): times, GPS distance and mean speed, without merging vehicles."""
    return tracks.vehicle_trip_summary(readings(spark, data_dir))


def trip_extremes(spark, data_dir):
    """Per trip number: samples, first and last timestamp, peak speed and RPM."""
    return tracks.trip_extremes(readings(spark, data_dir))


def trip_fuel_efficiency(spark, data_dir):
    """Per trip number: GPS distance, estimated fuel and litres per 100 km."""
    return tracks.trip_fuel_efficiency(readings(spark, data_dir))


def daily_vehicle_activity(spark, data_dir):
    """Per vehicle and calendar day: samples, trips, GPS distance and estimated fuel."""
    return tracks.daily_vehicle_activity(readings(spark, data_dir))


def gps_gap_report(spark, data_dir):
    """Per trip number: samples, samples without a fix, void segments and the longest fix-less run."""
    return tracks.gps_gap_report(readings(spark, data_dir))


def trip_elevation_gain(spark, data_dir):
    """Per (vehicle, trip): climb and descent along the smoothed elevation, and its range."""
    return tracks.trip_elevation_gain(readings(spark, data_dir))


def speeding_events(spark, data_dir):
    """Vehicle-trip-day groups ranked by samples strictly above ``threshold`` km/h."""
    return rankings.speeding_events(readings(spark, data_dir, F.col("speed_kmh") > 80.0), threshold=80.0)


def speeding_events_filtered(spark, data_dir):
    """Vehicle 10, days 30 to 120 inclusive, above 90 km/h, up to 1000 groups."""
    in_scan = (F.col("veh_id") == 10) & F.col("day_num").between(30.0, 120.0)
    return rankings.speeding_events(
        readings(spark, data_dir, in_scan), threshold=90.0, veh_id=10, day_min=30, day_max=120, limit=1000
    )


def high_rpm_driving(spark, data_dir):
    """Vehicle-trips ranked by moving samples with engine RPM strictly above the threshold."""
    return rankings.high_rpm_driving(readings(spark, data_dir, F.col("engine_rpm") > 3500.0), rpm_threshold=3500.0)


def high_rpm_driving_filtered(spark, data_dir):
    """Vehicle 10 above 3000 RPM, up to 50 groups."""
    in_scan = F.col("veh_id") == 10
    return rankings.high_rpm_driving(readings(spark, data_dir, in_scan), rpm_threshold=3000.0, veh_id=10, limit=50)


def sustained_high_rpm_runs(spark, data_dir):
    """Maximal runs of consecutive moving samples above the RPM threshold, at least ``min_samples`` long."""
    return episodes.sustained_high_rpm_runs(readings(spark, data_dir))


def harsh_braking_events(spark, data_dir):
    """Consecutive sample pairs decelerating at ``threshold`` m/s² or more, keyed by the later sample."""
    return episodes.harsh_braking_events(readings(spark, data_dir))


def stop_events(spark, data_dir):
    """Maximal runs of stationary samples (speed exactly 0), with duration and first position."""
    return episodes.stop_events(readings(spark, data_dir))


def sampling_gaps(spark, data_dir):
    """Consecutive samples of a vehicle-trip more than ``gap_ms`` apart."""
    return episodes.sampling_gaps(readings(spark, data_dir))


def stop_hotspots(spark, data_dir):
    """Stops per grid cell of their first position, with vehicles and total standing time."""
    return spatial.stop_hotspots(readings(spark, data_dir))


def speeding_hotspots(spark, data_dir):
    """Speeding samples per grid cell (0.01 degree by default)."""
    return spatial.speeding_hotspots(readings(spark, data_dir, F.col("speed_kmh") > 80.0))


def stop_location_clusters(spark, data_dir):
    """Depots and frequent parking places: connected areas of busy stop cells."""
    return spatial.stop_location_clusters(readings(spark, data_dir))


def clean_samples(spark, data_dir):
    """Keep rows with an energy reading and a non-negative speed; nothing is deduplicated."""
    return quality.clean_samples(readings(spark, data_dir))


def rejected_samples(spark, data_dir):
    """The rows cleaning drops, each with the first failing test as ``reason``."""
    return quality.rejected_samples(readings(spark, data_dir))


def dedup_samples(spark, data_dir):
    """One copy of every distinct row; NULLs compare equal, text compares exactly."""
    return quality.dedup_samples(readings(spark, data_dir))


def sample_key_conflicts(spark, data_dir):
    """(vehicle, trip, timestamp) keys whose rows are not all exact copies of each other."""
    return quality.sample_key_conflicts(readings(spark, data_dir))


def shared_trip_numbers(spark, data_dir):
    """Trip numbers carried by two or more vehicles, with the vehicles and the rows involved."""
    return quality.shared_trip_numbers(readings(spark, data_dir))


def shared_trip_components(spark, data_dir):
    """Vehicles grouped into components linked, transitively, by shared trip numbers."""
    return graph.shared_trip_components(readings(spark, data_dir))


def posted_limit_speeding(spark, data_dir):
    """Per vehicle-trip: samples above the posted limit recorded with them, and the worst excess."""
    return sensors.posted_limit_speeding(readings(spark, data_dir))


def idle_share_by_vehicle(spark, data_dir):
    """Share of rated samples where the vehicle stands still with the engine turning."""
    return sensors.idle_share_by_vehicle(readings(spark, data_dir))


def speed_histogram(spark, data_dir):
    """Samples per vehicle in each speed band; 80 falls in band 80, 79 in band 70."""
    return sensors.speed_histogram(readings(spark, data_dir))


def trip_idle_fuel(spark, data_dir):
    """Per vehicle-trip: fuel burnt while idling (stationary with the engine turning) and its share."""
    return sensors.trip_idle_fuel(readings(spark, data_dir))


def climate_power_by_vehicle(spark, data_dir):
    """Mean air-conditioning power (kW, or W/1000 when only watts are reported), heater power and outside temperature."""
    return sensors.climate_power_by_vehicle(readings(spark, data_dir))


def map_match_offsets(spark, data_dir):
    """Per vehicle: distance in metres between raw GPS fixes and their map-matched positions."""
    return sensors.map_match_offsets(readings(spark, data_dir))


def hv_battery_trip_usage(spark, data_dir):
    """Per vehicle-trip with battery data: state of charge at start and end, its drop and range."""
    return sensors.hv_battery_trip_usage(readings(spark, data_dir))


def trip_resample_1s(spark, data_dir):
    """Speed and air flow of every vehicle-trip at whole seconds."""
    return traffic.trip_resample(readings(spark, data_dir))


def peak_vehicles_on_road(spark, data_dir):
    """Per day, the most vehicles on the road at once."""
    return traffic.peak_vehicles_on_road(readings(spark, data_dir))


def origin_destination_flows(spark, data_dir):
    """Trips between areas of 0.05 degrees, with their median duration."""
    return traffic.origin_destination_flows(readings(spark, data_dir))


def road_feature_speeding(spark, data_dir):
    """Samples above the posted limit near each tagged road feature."""
    return traffic.road_feature_speeding(readings(spark, data_dir))


def maf_gap_fill(spark, data_dir):
    """Every sample's mass air flow as other engine readings suggest it."""
    return models.maf_gap_fill(readings(spark, data_dir))


def powertrain_comparison(spark, data_dir):
    """Fuel and energy per 100 km of combustion, hybrid and electric vehicles."""
    return powertrains.powertrain_comparison(readings(spark, data_dir))


def battery_charging_stops(spark, data_dir):
    """Where and how much vehicles charged between two trips."""
    return powertrains.battery_charging_stops(readings(spark, data_dir))


def fuel_trim_shifts(spark, data_dir):
    """The day on which each vehicle's long-term fuel trim changed level."""
    return powertrains.fuel_trim_shifts(readings(spark, data_dir))


def approx_distinct_counts(spark, data_dir):
    """HyperLogLog++ estimates of distinct vehicles, trip numbers and vehicle-trip pairs."""
    return approx.approx_distinct_counts(readings(spark, data_dir))


def speed_percentiles_by_vehicle(spark, data_dir):
    """Approximate median, 90th and 99th percentile of speed per vehicle."""
    return approx.speed_percentiles_by_vehicle(readings(spark, data_dir))


def approx_top_speeding_vehicles(spark, data_dir):
    """The ``k`` vehicles with most samples above ``threshold``, ranked."""
    return approx.approx_top_speeding_vehicles(readings(spark, data_dir, F.col("speed_kmh") > 80.0))


def fuel_rate_calibration(spark, data_dir):
    """Per vehicle, the least-squares slope through the origin from MAF to reported fuel rate."""
    return models.fuel_rate_calibration(readings(spark, data_dir))


def energy_consumption_model(spark, data_dir):
    """A linear model of a sample's energy consumption from speed, climb, auxiliaries and temperature."""
    return models.energy_consumption_model(readings(spark, data_dir))


def sample_anomaly_model(spark, data_dir):
    """Score how unusual each sample's combination of readings is (squared Mahalanobis distance)."""
    return models.sample_anomaly_model(readings(spark, data_dir))


# --- Landing folder ------------------------------------------------------------------------

def csv_scan(spark, data_dir):
    """Parse landed lines ``(file_name, line_no, line)`` into typed, canonically named rows."""
    return ingest.csv_scan(landing_lines(spark, data_dir))


def batch_ingest(spark, data_dir):
    """Parse, clean and append every landed file to a fresh processed table; returns that table."""
    table = scratch_path(spark, "processed")
    ingest.append_samples(ingest.batch_ingest(landing_lines(spark, data_dir)), table)
    return ingest.read_processed(spark, table)


def landing_file_audit(spark, data_dir):
    """Per landed file: header check, data lines, rows kept by cleaning and rows dropped."""
    return ingest.landing_file_audit(landing_files(spark, data_dir), landing_lines(spark, data_dir))


def rejected_landing_rows(spark, data_dir):
    """Ingest the landing folder into a fresh table with its quarantine beside it; returns the quarantine."""
    table = scratch_path(spark, "processed")
    ingest.ingest_landing(landing_lines(spark, data_dir), table)
    return spark.read.parquet(ingest.quarantine_path(table))


def duplicate_landing_files(spark, data_dir):
    """Landed files whose content repeats an earlier landed file."""
    return ingest.duplicate_landing_files(landing_files(spark, data_dir), landing_lines(spark, data_dir))


def late_landed_rows(spark, data_dir):
    """Per landed file, cleaned rows that arrived after a file carrying a later day for the same vehicle."""
    return ingest.late_landed_rows(landing_files(spark, data_dir), landing_lines(spark, data_dir))


def header_mismatches(spark, data_dir):
    """Each rejected header: its number of names and where it first departs from the export format."""
    return ingest.header_mismatches(landing_lines(spark, data_dir))


def cell_parse_failures(spark, data_dir):
    """Per accepted file and numeric column: cells that could not be read as numbers."""
    return ingest.cell_parse_failures(landing_lines(spark, data_dir))


def source_fallback(spark, data_dir):
    """Ingest the landing folder into a fresh table, then choose the analyses' input."""
    table = scratch_path(spark, "processed")
    ingest.append_samples(ingest.batch_ingest(landing_lines(spark, data_dir)), table)
    return ingest.source_fallback(spark, table, f"{data_dir}/readings.parquet")


def parquet_append(spark, data_dir):
    """A table seeded with the cleaned readings, then one append of the cleaned landing rows."""
    table = scratch_path(spark, "processed")
    ingest.append_samples(quality.clean_samples(readings(spark, data_dir)), table)
    ingest.append_samples(ingest.batch_ingest(landing_lines(spark, data_dir)), table)
    return ingest.read_processed(spark, table)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing folder, then read the written processed table back."""
    table = scratch_path(spark, "processed")
    ingest.append_samples(ingest.batch_ingest(landing_lines(spark, data_dir)), table)
    return ingest.read_processed(spark, table)


def landed_fleet_summary(spark, data_dir):
    """Ingest the landing folder, then the one-row fleet summary over the written table."""
    return summaries.fleet_summary(_landed(spark, data_dir))


def landed_speeding_events(spark, data_dir):
    """Ingest the landing folder, then the speeding ranking (80 km/h, 200 groups) over the written table."""
    return rankings.speeding_events(_landed(spark, data_dir))


def landed_high_rpm_driving(spark, data_dir):
    """Ingest the landing folder, then the high-RPM ranking (3500 RPM, 200 groups) over the written table."""
    return rankings.high_rpm_driving(_landed(spark, data_dir))


def landed_vehicle_summary(spark, data_dir):
    """Ingest the landing folder, then the per-vehicle summary over the written table."""
    return summaries.vehicle_summary(_landed(spark, data_dir))


def landed_trip_summary(spark, data_dir):
    """Ingest the landing folder, then the per-trip summary over the written table."""
    return tracks.trip_summary(_landed(spark, data_dir))

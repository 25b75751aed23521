"""Read-only consistency checks across the feeds, stores, database and maps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lit, struct, when

from roadflow.functions.geo import POSITION, distance_m, is_latitude, is_longitude
from roadflow.functions.numeric import is_finite, total
from roadflow.functions.times import is_rfc_3339
from roadflow.functions.traffic import is_uuid
from roadflow.operators.constraints import statistic_rules, with_known_road
from roadflow.operators.rules import (
    Rules,
    all_of,
    all_not_null,
    failure_counts,
    unpivot_failure_counts,
    rule_report,
)
from roadflow.schemas import EVENT_COLUMNS, HOURLY, HOURLY_KEY, HOURLY_MEASURES, SOURCES


def event_rules() -> Rules:
    """Return rules for the event schema and the database's event constraints. Rows must already be canonical."""
    return {
        "required": all_not_null(
            name for name in EVENT_COLUMNS if name != "vehicle_count"
        ),
        "uuid": is_uuid(col("event_id")),
        "source": col("source").isin(*SOURCES),
        "not_empty": all_of(col(name) != "" for name in ("city", "region", "road_id")),
        "date_time": is_rfc_3339(col("ts")) & is_rfc_3339(col("ingest_ts")),
        "speed_finite": is_finite(col("speed_kmh")),
        "speed_sign": col("speed_kmh") >= 0,
        "count_sign": col("vehicle_count") >= 0,
        "latitude": is_latitude(col("latitude")),
        "longitude": is_longitude(col("longitude")),
    }


def event_rule_report(events: DataFrame) -> DataFrame:
    """Count the events that violate each of the ``event_rules``, per source."""
    # Temporarily alias the grouping column to avoid a collision with the rule named "source".
    report = rule_report(
        events.withColumn("sender", col("source")), event_rules(), by=["sender"]
    )
    return report.withColumnRenamed("sender", "source")


def ingest_backlog(feed_events: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Report the raw store's backlog relative to ``feeds.get_latest_valid_events``, per date and source.

    An event is ``missing`` if its ID is not in the store, and ``outdated`` if no row with that ID has its reading.
    Stored IDs and readings are deduplicated before the joins, so repeated IDs do not inflate the counts.
    """
    reading = struct("road_id", "ts", "speed_kmh", "vehicle_count").alias("reading")
    stored_readings = stored_events.select(
        "event_id", reading, lit(True).alias("is_current")
    ).distinct()
    stored_ids = stored_events.select(
        "event_id", lit(True).alias("is_stored")
    ).distinct()
    return (
        feed_events.select("event_id", reading, "dt", "source")
        .join(stored_ids, "event_id", "left")
        .join(stored_readings, ["event_id", "reading"], "left")
        .groupBy("dt", "source")
        .agg(
            count("*").alias("events"),
            count_if(col("is_stored").isNull()).alias("missing"),
            count_if(col("is_stored") & col("is_current").isNull()).alias("outdated"),
        )
    )


def find_misplaced_features(
    features: DataFrame, roads: DataFrame, tolerance_m: float = 100.0
) -> DataFrame:
    """Return the ``geojson.parse_features`` rows whose road is unregistered or more than ``tolerance_m`` away."""
    rename_map = {name: f"registered_{name}" for name in POSITION}
    distance = col("distance_m")
    problem = when(distance.isNull(), "unknown_road").when(
        distance > tolerance_m, "moved"
    )
    return (
        features.join(roads.withColumnsRenamed(rename_map), "road_id", "left")
        .withColumn(
            "distance_m", distance_m(*map(col, (*POSITION, *rename_map.values())))
        )
        .select(
            "document_id",
            "feature_index",
            "road_id",
            problem.alias("problem"),
            distance,
        )
        .dropna(subset="problem")
    )


def constraint_report(
    curated: DataFrame, roads: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Count the curated rows that would violate each constraint of the statistics table.

    Rows are pre-aggregated by key, so each key is joined once regardless of how many duplicates it has.
    """
    row_rules = statistic_rules()
    counts_by_key = curated.groupBy(*HOURLY_KEY).agg(*failure_counts(row_rules))
    stored_keys = _filter_to_curated_period(statistics, curated).select(
        *HOURLY_KEY, "stored"
    )
    key_rules = {
        "known_road": col("known_road"),
        "unique_key": ~all_not_null(HOURLY_KEY) | (col("checked") == 1),
        "new_key": col("stored").isNull(),
    }
    counts = with_known_road(
        counts_by_key.join(stored_keys, list(HOURLY_KEY), "left"), roads
    ).agg(
        *(total(name).alias(name) for name in ("checked", *row_rules)),
        *(
            total(when(~rule, col("checked"))).alias(name)
            for name, rule in key_rules.items()
        ),
    )
    return unpivot_failure_counts(counts)


def find_duplicate_keys(curated: DataFrame) -> DataFrame:
    """Return road-hours with multiple rows. ``versions`` is 1 for exact duplicates and higher for conflicts."""
    return (
        curated.filter(all_not_null(HOURLY_KEY))
        .groupBy(*HOURLY.names)
        .count()
        .groupBy(*HOURLY_KEY)
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        .filter(col("copies") > 1)
    )


def find_orphan_roads(curated: DataFrame, roads: DataFrame) -> DataFrame:
    """Return unregistered roads that have statistics, and registered roads that have none."""
    road_stats = (
        curated.filter(col("road_id").isNotNull())
        .groupBy("road_id")
        .agg(
            count("*").alias("stat_rows"),
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
        )
    )
    is_unregistered = col("registered").isNull()
    has_no_stats = col("stat_rows").isNull()
    return (
        road_stats.join(
            roads.select("road_id", lit(True).alias("registered")), "road_id", "full"
        )
        .filter(is_unregistered | has_no_stats)
        .withColumn(
            "problem", when(is_unregistered, "unknown_road").otherwise("no_statistics")
        )
        .select("road_id", "problem", "stat_rows", "first_hour", "last_hour")
        .fillna({"stat_rows": 0})
    )


def reconcile(
    curated: DataFrame, statistics: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compare the curated folder with the statistics table key by key, over the period the folder covers.

    All of a key's rows match the stored row if their min and max values do, so each key is joined as a single row.
    """
    keyed_df = curated.filter(all_not_null(HOURLY_KEY))
    curated_by_key = keyed_df.groupBy(*HOURLY_KEY).agg(
        count("*").alias("folder_rows"),
        every(all_not_null(HOURLY_MEASURES)).alias("complete"),
        *(F.min(name).alias(f"min_{name}") for name in HOURLY_MEASURES),
        *(F.max(name).alias(f"max_{name}") for name in HOURLY_MEASURES),
    )
    is_match = col("complete") & all_of(
        (col(f"{bound}_vehicle_count") == col("vehicle_count"))
        & (F.abs(col(f"{bound}_avg_speed") - col("avg_speed")) <= tolerance)
        & (
            F.abs(col(f"{bound}_congestion_index") - col("congestion_index"))
            <= tolerance
        )
        for bound in ("min", "max")
    )
    status = (
        when(col("folder_rows").isNull(), "only_database")
        .when(col("stored").isNull(), "only_folder")
        .when(is_match, "equal")
        .otherwise("different")
    )
    return (
        curated_by_key.join(
            _filter_to_curated_period(statistics, keyed_df), list(HOURLY_KEY), "full"
        )
        .select(*HOURLY_KEY, status.alias("status"), "folder_rows")
        .fillna({"folder_rows": 0})
    )


def _filter_to_curated_period(statistics: DataFrame, curated: DataFrame) -> DataFrame:
    """Filter the statistics to the time range of ``curated`` and flag them as ``stored``."""
    first_hour, last_hour = (
        curated.agg(agg_func("hour_ts")).scalar() for agg_func in (F.min, F.max)
    )
    return statistics.filter(col("hour_ts").between(first_hour, last_hour)).withColumn(
        "stored", lit(True)
    )

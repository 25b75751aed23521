"""Spatiotemporal clustering of congestion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from roadflow.functions.geo import POSITION
from roadflow.functions.numeric import clamp
from roadflow.functions.times import (
    DAY,
    HOUR,
    WEEK,
    duration,
    period_number,
    seconds_between,
)
from roadflow.functions.traffic import CONGESTED_BELOW_KMH, is_congested
from roadflow.operators.components import with_connected_components
from roadflow.operators.frames import union_all
from roadflow.operators.network import NEIGHBOR_RADIUS_M, RoadNetwork
from roadflow.operators.quantiles import ranked_values
from roadflow.operators.spatial import with_map_cell
from roadflow.scratch import ScratchDir

# These offsets and their negations cover a cell's eight neighbors.
_FORWARD_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def connect_road_periods(
    df: DataFrame,
    time_col: str,
    network: RoadNetwork,
    scratch: ScratchDir,
    lags: tuple[int, ...] = (),
) -> DataFrame:
    """Add a connected ``component`` ID to rows keyed by ``road_id`` and ``time_col``.

    Two rows are connected if their roads are the same or neighbors, and their times are equal or differ by one of
    the ``lags``, in seconds. Rows for unregistered roads are dropped.
    """
    with_sites = df.join(network.sites, "road_id")
    nodes = scratch.keep(
        with_sites.select("site", time_col, *POSITION)
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    targets = nodes.select(
        col("site").alias("neighbor"),
        col(time_col).alias("later"),
        col("node").alias("other"),
    )
    # Nodes in a clique are all mutual neighbors, so one edge to the smallest node connects to all of them.
    edges = (
        network.send(
            nodes, [time_col], [F.min(name).alias(name) for name in ("node", *POSITION)]
        )
        .withColumns(
            _block_columns(
                *map(col, POSITION), period_number(col(time_col), DAY if lags else HOUR)
            )
        )
        .withColumn(
            "later",
            explode(array(time_col, *(col(time_col) + duration(lag) for lag in lags))),
        )
        .join(targets, ["neighbor", "later"])
        .filter((col("later") != col(time_col)) | (col("node") < col("other")))
    )
    components = with_connected_components(nodes, edges, scratch).select(
        "site", time_col, "component"
    )
    return with_sites.join(components, ["site", time_col]).select(
        *df.columns, "component"
    )


def find_congestion_clusters(
    hourly: DataFrame,
    roads: DataFrame,
    radius_m: float = NEIGHBOR_RADIUS_M,
    threshold: float = CONGESTED_BELOW_KMH,
) -> DataFrame:
    """Cluster roads that are congested in the same hour into connected components of neighboring roads."""
    congested = _filter_congested(hourly, threshold).select(
        "road_id", "hour_ts", "vehicle_count"
    )
    with ScratchDir(hourly.sparkSession) as scratch:
        network = RoadNetwork(roads, scratch, radius_m)
        members = ScratchDir(scratch.spark).keep(
            connect_road_periods(congested, "hour_ts", network, scratch)
        )
    clusters = members.groupBy("component").agg(
        F.min("road_id").alias("cluster_id"),
        count("*").alias("cluster_roads"),
        F.sum("vehicle_count").alias("cluster_vehicles"),
    )
    return members.join(clusters, "component").select(
        "hour_ts", "road_id", "cluster_id", "cluster_roads", "cluster_vehicles"
    )


def find_slow_spots(
    events: DataFrame,
    cells_per_degree: int = 500,
    min_events: int = 3,
    threshold: float = CONGESTED_BELOW_KMH,
) -> DataFrame:
    """Find clusters of adjacent grid cells that each contain at least ``min_events`` slow readings.

    Each cluster is identified by its westernmost cell, with ties going to the southernmost.
    """
    scratch = ScratchDir(events.sparkSession)
    x, y = col("cell_x"), col("cell_y")
    # Node IDs are in column-major order, so each neighbor's ID is at a fixed offset.
    column_height = 180 * cells_per_degree + 2
    dense_cells = scratch.keep(
        with_map_cell(
            events.filter(is_congested(col("speed_kmh"), threshold)), cells_per_degree
        )
        .groupBy(x, y)
        .agg(count("*").alias("events"), F.sum("speed_kmh").alias("speed_sum"))
        .filter(col("events") >= min_events)
        .withColumn("node", x.cast("long") * column_height + y)
    )
    neighbor_ids = array(
        *(
            col("node") + (dx * column_height + dy)
            for dx, dy in _FORWARD_NEIGHBOR_OFFSETS
        )
    )
    edges = (
        dense_cells.withColumns(
            _block_columns(y / cells_per_degree, x / cells_per_degree, lit(0))
        )
        .withColumn("other", explode(neighbor_ids))
        .join(dense_cells.select(col("node").alias("other")), "other", "left_semi")
    )
    is_root = col("node") == col("component")
    return (
        with_connected_components(dense_cells, edges, scratch)
        .groupBy("component")
        .agg(
            F.min(x).alias("cell_x"),
            F.min(when(is_root, y)).alias("cell_y"),
            count("*").alias("cells"),
            F.sum("events").alias("events"),
            (F.sum("speed_sum") / F.sum("events")).alias("avg_speed"),
        )
        .drop("component")
    )


def find_congestion_origins(
    hourly: DataFrame,
    roads: DataFrame,
    radius_m: float = NEIGHBOR_RADIUS_M,
    threshold: float = CONGESTED_BELOW_KMH,
) -> DataFrame:
    """Trace every congested road-hour back to the earliest congested road-hour that led to it.

    Congestion propagates to the same road or a neighbor one hour later. Ties are broken by ascending road ID.
    """
    result_scratch = ScratchDir(hourly.sparkSession)
    with ScratchDir(hourly.sparkSession) as scratch:
        network = RoadNetwork(roads, scratch, radius_m)
        congested = _filter_congested(hourly, threshold).join(network.sites, "road_id")
        # Rank the rows by origin precedence so they can be compared as integers in hash aggregates.
        candidates = congested.select(
            lit(True).alias("all"), struct("hour_ts", "road_id", "site").alias("row")
        )
        ranked = result_scratch.keep(
            ranked_values(candidates, ["all"], "row").select("row.*", "last_rank")
        )
        nodes = ranked.groupBy("site", "hour_ts").agg(F.min("last_rank").alias("node"))
        origins = _propagate_origins(
            nodes, network, scratch, result_scratch.path("origins")
        )
    origin_lookup = ranked.select("last_rank", "road_id", "hour_ts").toDF(
        "origin", "origin_road", "origin_hour"
    )
    age_hours = seconds_between(col("origin_hour"), col("hour_ts")) / HOUR
    return ranked.join(
        origins.join(origin_lookup, "origin"), ["site", "hour_ts"]
    ).select(
        "road_id",
        "hour_ts",
        when(age_hours > 0, col("origin_road"))
        .otherwise(col("road_id"))
        .alias("origin_road"),
        "origin_hour",
        age_hours.cast("int").alias("age_hours"),
    )


def _propagate_origins(
    nodes: DataFrame, network: RoadNetwork, scratch: ScratchDir, path: str
) -> DataFrame:
    """Propagate the minimum ``origin`` (a ``node`` ID) to each site-hour from its predecessors until convergence.

    Each iteration passes an origin to the neighbors and then along their run of consecutive congested hours. Each
    node also adopts the origins of its ``ancestors`` (every origin it has had). This pointer jumping doubles the
    distance covered per iteration, and a lower origin found later reuses the same shortcuts. Nodes that no
    still-propagating origin can improve have converged and are moved to the result table at ``path``.
    """
    keys = ["site", "hour_ts"]
    hour = col("hour_ts")
    origin = col("origin")
    week_window = Window.partitionBy("site", period_number(hour, WEEK)).orderBy(hour)
    is_consecutive = coalesce(
        hour - F.lag(hour).over(week_window) == duration(HOUR), lit(False)
    )
    running_min_origin = F.min("origin").over(
        Window.partitionBy("spell").orderBy("node")
    )
    min_updated_origin = F.min(when(col("improved"), origin))
    state, [lower_bound] = scratch.keep_measured(
        nodes.withColumn("spell", when(~is_consecutive, col("node")))
        .withColumn("spell", F.max("spell").over(week_window))
        .withColumns(
            {"origin": col("spell"), "ancestors": array("spell"), "improved": lit(True)}
        ),
        min_updated_origin,
    )
    while lower_bound is not None:
        state.filter(origin <= lower_bound).select(*keys, origin).write.mode(
            "append"
        ).parquet(path)
        updated = state.filter("improved")
        active = state.filter(origin > lower_bound)
        next_hour_origins = updated.select(
            "site", (hour + duration(HOUR)).alias("hour_ts"), origin.alias("offer")
        )
        neighbor_messages = network.fetch(
            active, next_hour_origins, ["hour_ts"], [F.min("offer").alias("offer")]
        )
        ancestor_origins = updated.select(
            col("node").alias("ancestor"), origin.alias("offer")
        )
        ancestor_messages = active.withColumn("ancestor", explode("ancestors")).join(
            ancestor_origins, "ancestor"
        )
        lower_origins = union_all([neighbor_messages, ancestor_messages]).filter(
            col("offer") < origin
        )
        next_state = (
            active.join(
                lower_origins.groupBy("node").agg(F.min("offer").alias("offer")),
                "node",
                "left",
            )
            .withColumns({"before": origin, "origin": least("origin", "offer")})
            .withColumn("origin", running_min_origin)
            .withColumn("ancestors", array_union("ancestors", array(origin)))
            .withColumn("improved", origin < col("before"))
        )
        previous_state = state
        state, [lower_bound] = scratch.keep_measured(
            next_state.select(*state.columns), min_updated_origin
        )
        scratch.release(previous_state)
    state.select(*keys, origin).write.mode("append").parquet(path)
    return scratch.spark.read.parquet(path)


def _filter_congested(hourly: DataFrame, threshold: float) -> DataFrame:
    return hourly.filter(is_congested(col("avg_speed"), threshold))


def _block_columns(
    latitude: Column, longitude: Column, period: Column
) -> dict[str, Column]:
    """Return block keys for ``with_connected_components``. Each block spans one square degree and one period."""
    # Offset the grid so the equator and the prime meridian are not block boundaries at every level.
    return {
        "block_x": floor(clamp(longitude, -180, 180) + 183.5),
        "block_y": floor(clamp(latitude, -90, 90) + 103.5),
        "block_t": period,
    }

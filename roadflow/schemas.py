"""Explicit schemas. Inference is avoided because it costs a scan and parses the hour ``08`` as the integer 8.

All timestamp columns are ``timestamp_ntz`` in UTC. Speeds are in km/h and coordinates are in degrees.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCES = ("api", "sensor", "gps")

# Maps feed field names to canonical event column names.
FEED_FIELDS = {
    "id": "event_id",
    "source": "source",
    "city": "city",
    "region": "region",
    "roadId": "road_id",
    "timestamp": "ts",
    "speedKmh": "speed_kmh",
    "vehicleCount": "vehicle_count",
    "lat": "latitude",
    "lon": "longitude",
    "ingestTs": "ingest_ts",
}
EVENT_COLUMNS = tuple(FEED_FIELDS.values())

PARTITION_COLUMNS = ("dt", "hour", "region")
HOURLY_KEY = ("road_id", "hour_ts")
HOURLY_MEASURES = ("avg_speed", "vehicle_count", "congestion_index")

# Maximum lengths of the database's VARCHAR columns, in characters.
ROAD_ID_LENGTH = 64
ROAD_NAME_LENGTH = 255
TIME_TEXT_LENGTH = 32

FEED_MESSAGE = schema_of(
    message_id=LONG, feed=STRING, received_at=TIMESTAMP, payload=STRING
)

REASONS = ArrayType(schema_of(field=STRING, problem=STRING))

RAW_EVENT = schema_of(
    event_id=STRING,
    source=STRING,
    city=STRING,
    road_id=STRING,
    ts=STRING,
    speed_kmh=DOUBLE,
    vehicle_count=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    ingest_ts=STRING,
    dt=STRING,
    hour=STRING,
    region=STRING,
)

READING = schema_of(
    id=LONG, road_id=STRING, ts=STRING, speed_kmh=DOUBLE, vehicle_count=INT
)

ROAD = schema_of(road_id=STRING, name=STRING, latitude=DOUBLE, longitude=DOUBLE)

ROAD_REMOVAL = schema_of(road_id=STRING, requested_at=TIMESTAMP)

HOURLY = schema_of(
    road_id=STRING,
    hour_ts=TIMESTAMP,
    avg_speed=DOUBLE,
    vehicle_count=LONG,
    congestion_index=DOUBLE,
)

STATISTIC = schema_of(schema_of(id=LONG), HOURLY)

MAP_DOCUMENT = schema_of(document_id=LONG, body=STRING)

"""Column lists and schema definitions shared by the jobs.

A *record* is one raw input row of strings. A *trip* is a cleaned record: its timestamp is parsed
and each point is split into two coordinates. Coordinates remain strings, so ``7.5`` and ``7.50``
are distinct values. By warehouse convention, ``lat_*`` holds a point's first coordinate, which is
actually the longitude.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()

RECORD_FIELDS = (
    "region",
    "origin_coord",
    "destination_coord",
    "datetime",
    "datasource",
)
RECORD_KEY = ("origin_coord", "destination_coord", "datetime")
ARRIVAL_ORDER = ("file_id", "line_no")
COORDINATES = ("lat_origin", "long_origin", "lat_destination", "long_destination")
LABELS = ("region", "datasource")
TRIP_FIELDS = ("region", "datetime", "datasource", *COORDINATES)
TRIP_KEY = ("datetime", *COORDINATES)
WEEKLY_FIELDS = ("region", "weekofyear", "count")


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RECORD_TEXT_SCHEMA = schema(**dict.fromkeys(RECORD_FIELDS, STRING))
RECORDS_SCHEMA = schema(schema(file_id=LONG, line_no=LONG), RECORD_TEXT_SCHEMA)
REJECTED_RECORDS_SCHEMA = schema(RECORDS_SCHEMA, problem=STRING)
MALFORMED_LINES_SCHEMA = schema(
    load=STRING, file_id=LONG, line_no=LONG, line_text=STRING, problem=STRING
)
TRIP_VALUES_SCHEMA = schema(
    region=STRING,
    datetime=TIMESTAMP_NTZ,
    datasource=STRING,
    **dict.fromkeys(COORDINATES, STRING)
)
TRIPS_SCHEMA = schema(schema(id=LONG), TRIP_VALUES_SCHEMA)
STAGED_TRIPS_SCHEMA = schema(TRIPS_SCHEMA, file_id=LONG)
WEEKLY_VALUES_SCHEMA = schema(region=STRING, weekofyear=INT, count=LONG)
WEEKLY_COUNTS_SCHEMA = schema(schema(id=LONG), WEEKLY_VALUES_SCHEMA)
DROP_FILES_SCHEMA = schema(file_id=LONG, file_name=STRING, arrived_at=TIMESTAMP_NTZ)
CSV_LINES_SCHEMA = schema(object_key=STRING, line_no=LONG, line_text=STRING)
ATTEMPTS_SCHEMA = schema(
    attempt_id=LONG,
    file_id=LONG,
    task_name=STRING,
    try_no=INT,
    started_at=TIMESTAMP_NTZ,
    duration_s=DOUBLE,
    outcome=STRING,
    error_message=STRING,
)
AREA_BOXES_SCHEMA = schema(
    area_id=LONG,
    area_name=STRING,
    kind=STRING,
    region=STRING,
    min_lon=DOUBLE,
    min_lat=DOUBLE,
    max_lon=DOUBLE,
    max_lat=DOUBLE,
)

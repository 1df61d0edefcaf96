"""Declared schemas of the raw feeds and of the Silver and Gold layers.

Reading a stored table with its declared schema keeps partition values such as month '06' or
pickup_date '2024-06-01' as text, and lets an empty table read back with its columns.
"""

from pyspark.sql import types as T

_TS = T.TimestampType()
_TS_NTZ = T.TimestampNTZType()
_INT = T.IntegerType()
_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_STR = T.StringType()


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


YELLOW_RAW = _struct([
    ("VendorID", _INT), ("tpep_pickup_datetime", _TS_NTZ), ("tpep_dropoff_datetime", _TS_NTZ),
    ("passenger_count", _LONG), ("trip_distance", _DOUBLE), ("RatecodeID", _LONG),
    ("store_and_fwd_flag", _STR), ("PULocationID", _INT), ("DOLocationID", _INT),
    ("payment_type", _LONG), ("fare_amount", _DOUBLE), ("extra", _DOUBLE), ("mta_tax", _DOUBLE),
    ("tip_amount", _DOUBLE), ("tolls_amount", _DOUBLE), ("improvement_surcharge", _DOUBLE),
    ("total_amount", _DOUBLE), ("congestion_surcharge", _DOUBLE), ("Airport_fee", _DOUBLE),
    ("source_file", _STR),
])

GREEN_RAW = _struct([
    ("VendorID", _INT), ("lpep_pickup_datetime", _TS_NTZ), ("lpep_dropoff_datetime", _TS_NTZ),
    ("store_and_fwd_flag", _STR), ("RatecodeID", _LONG), ("PULocationID", _INT),
    ("DOLocationID", _INT), ("passenger_count", _LONG), ("trip_distance", _DOUBLE),
    ("fare_amount", _DOUBLE), ("extra", _DOUBLE), ("mta_tax", _DOUBLE), ("tip_amount", _DOUBLE),
    ("tolls_amount", _DOUBLE), ("ehail_fee", _DOUBLE), ("improvement_surcharge", _DOUBLE),
    ("total_amount", _DOUBLE), ("payment_type", _LONG), ("trip_type", _LONG),
    ("congestion_surcharge", _DOUBLE), ("source_file", _STR),
])

FHVHV_RAW = _struct([
    ("hvfhs_license_num", _STR), ("dispatching_base_num", _STR), ("originating_base_num", _STR),
    ("request_datetime", _TS_NTZ), ("on_scene_datetime", _TS_NTZ), ("pickup_datetime", _TS_NTZ),
    ("dropoff_datetime", _TS_NTZ), ("PULocationID", _INT), ("DOLocationID", _INT),
    ("trip_miles", _DOUBLE), ("trip_time", _LONG), ("base_passenger_fare", _DOUBLE),
    ("tolls", _DOUBLE), ("bcf", _DOUBLE), ("sales_tax", _DOUBLE), ("congestion_surcharge", _DOUBLE),
    ("airport_fee", _DOUBLE), ("tips", _DOUBLE), ("driver_pay", _DOUBLE),
    ("shared_request_flag", _STR), ("shared_match_flag", _STR), ("access_a_ride_flag", _STR),
    ("wav_request_flag", _STR), ("wav_match_flag", _STR), ("source_file", _STR),
])

FHV_RAW = _struct([
    ("dispatching_base_num", _STR), ("pickup_datetime", _TS_NTZ), ("dropOff_datetime", _TS_NTZ),
    ("PUlocationID", _DOUBLE), ("DOlocationID", _DOUBLE), ("SR_Flag", _INT),
    ("Affiliated_base_number", _STR), ("source_file", _STR),
])

RAW_SCHEMAS = {"yellow": YELLOW_RAW, "green": GREEN_RAW, "fhvhv": FHVHV_RAW, "fhv": FHV_RAW}

# Bronze adds the file period, as text, to the raw columns.
PERIOD_COLUMNS = ("year", "month")


def columns_of(schema: T.StructType) -> list[tuple[str, str]]:
    """Names and types of a schema's columns, as text."""
    return [(f.name, f.dataType.simpleString()) for f in schema]


def bronze_schema(raw: T.StructType) -> T.StructType:
    return T.StructType(list(raw.fields) + [T.StructField(c, _STR, True) for c in PERIOD_COLUMNS])


# The nine columns every conformed feed shares, in order.
COMMON_TRIPS = _struct([
    ("pickup_datetime", _TS), ("dropoff_datetime", _TS), ("pu_location_id", _INT),
    ("do_location_id", _INT), ("trip_distance", _DOUBLE), ("fare_amount", _DOUBLE),
    ("tip_amount", _DOUBLE), ("total_amount", _DOUBLE), ("service_type", _STR),
])

SILVER_TRIPS = T.StructType(list(COMMON_TRIPS.fields) + list(_struct([
    ("duration_min", _DOUBLE), ("pickup_date", _STR), ("pickup_hour", _INT),
]).fields))
SILVER_PARTITIONS = ("pickup_date", "service_type")

DAILY_REVENUE_BY_ZONE = _struct([
    ("pickup_date", _STR), ("pu_location_id", _INT), ("service_type", _STR), ("trips", _LONG),
    ("revenue", _DOUBLE), ("avg_miles", _DOUBLE), ("avg_duration_min", _DOUBLE),
])
HOURLY_DEMAND_BY_ZONE = _struct([
    ("pickup_date", _STR), ("pickup_hour", _INT), ("pu_location_id", _INT),
    ("service_type", _STR), ("trips", _LONG),
])
GOLD_PARTITIONS = ("pickup_date", "service_type")
GOLD_SCHEMAS = {
    "daily_revenue_by_zone": DAILY_REVENUE_BY_ZONE,
    "hourly_demand_by_zone": HOURLY_DEMAND_BY_ZONE,
}

# The keyed order file, every field as written.
KEYED_CSV_TEXT = _struct([
    ("CustomerID", _STR), ("Name", _STR), ("Amount", _STR), ("OrderDate", _STR),
])


def widen_integers(schema: T.StructType) -> T.StructType:
    """The schema with every int column read as bigint.

    Monthly files of one feed may store the same column as int in one month and bigint in
    another; Parquet int32 values read through a bigint column, so one scan reads them all.
    """
    return T.StructType([T.StructField(f.name, _LONG if isinstance(f.dataType, T.IntegerType)
                                       else f.dataType, f.nullable) for f in schema.fields])

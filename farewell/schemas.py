"""Schemas for the input tables and the tables maintained by the jobs."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from farewell.functions.codes import CANCELLATION_CLASSES, VARIANT_CODES

STRING = StringType()
TIMESTAMP = TimestampNTZType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


class RideColumns(NamedTuple):
    """Profile column names for ride count, distance and fare totals. The stored table spells fare as "fair"."""

    rides: str
    distance: str
    fare: str


OVERALL_RIDE_COLUMNS = RideColumns(
    "total_rides_overall", "total_dist_travelled_overall", "total_fair_paid"
)
VARIANT_RIDE_COLUMNS = {
    name: RideColumns(
        f"total_no_of_{name}_rides",
        f"total_dist_travelled_in_{name}",
        f"total_fair_paid_in_{name}",
    )
    for name in VARIANT_CODES
}
RIDE_TOTAL_TYPES = {
    name: data_type
    for columns in (OVERALL_RIDE_COLUMNS, *VARIANT_RIDE_COLUMNS.values())
    for name, data_type in zip(columns, (LONG, DOUBLE, MONEY))
}
CANCELLATION_COUNT_COLUMNS = tuple(category.column for category in CANCELLATION_CLASSES)

# Profile columns, grouped by batch merge strategy.
FIRST_DATE_COLUMNS = ("first_search_date", "first_ride_date", "first_booking_date")
LAST_DATE_COLUMNS = ("last_search_date", "last_ride_date", "last_booking_date")
ADDITIVE_METRIC_TYPES = (
    dict.fromkeys(
        ("total_searches", "total_bookings", *CANCELLATION_COUNT_COLUMNS), LONG
    )
    | RIDE_TOTAL_TYPES
)
EARLY_RIDES_COLUMN = "rides_in_first_30_days"
BOOKING_GAP_COLUMN = "gap_in_first_n_last_booking"
METRIC_TYPES = {EARLY_RIDES_COLUMN: LONG, **ADDITIVE_METRIC_TYPES}

PROFILE_SCHEMA = schema_of(
    rider_id=STRING,
    registered_on=TIMESTAMP,
    **dict.fromkeys(FIRST_DATE_COLUMNS + LAST_DATE_COLUMNS, TIMESTAMP),
    **METRIC_TYPES,
    **{BOOKING_GAP_COLUMN: LONG},
)
PREDICTIONS_SCHEMA = schema_of(rider_id=STRING, churn_status=INT, probability=DOUBLE)

# Source tables from the rider app and the ride providers ("bpp"). The first column of each is its primary key.
SOURCE_TABLE_SCHEMAS = {
    "person": schema_of(
        id=STRING,
        first_name=STRING,
        gender=STRING,
        created_at=TIMESTAMP,
        merchant_operating_city_id=STRING,
        merchant_id=STRING,
        version=INT,
    ),
    "search_request": schema_of(id=STRING, rider_id=STRING, created_at=TIMESTAMP),
    "booking": schema_of(
        id=STRING,
        rider_id=STRING,
        created_at=TIMESTAMP,
        status=STRING,
        from_location_id=STRING,
        to_location_id=STRING,
        updated_at=TIMESTAMP,
    ),
    "booking_cancellation_reason": schema_of(booking_id=STRING, source=STRING),
    "ride": schema_of(
        booking_id=STRING,
        vehicle_variant=STRING,
        total_fare=MONEY,
        chargeable_distance=DOUBLE,
        status=STRING,
        created_at=TIMESTAMP,
    ),
    "bpp_search_request": schema_of(
        id=STRING, transaction_id=STRING, created_at=TIMESTAMP
    ),
    "bpp_search_try": schema_of(
        id=STRING, request_id=STRING, created_at=TIMESTAMP, search_repeat_type=STRING
    ),
}

# Optional partition column for event tables: the IST date of created_at.
DAY_PARTITION_COLUMN = "created_ist_day"

TABLE_SCHEMAS = {
    **SOURCE_TABLE_SCHEMAS,
    "person_meta": PROFILE_SCHEMA,
    "churn_label": schema_of(rider_id=STRING, churn_status=INT),
    "profile_upload": schema_of(file_name=STRING, line_no=LONG, line_text=STRING),
    "churn_model_tree": schema_of(
        tree_id=LONG,
        learner=STRING,
        feature=ArrayType(STRING),
        threshold=ArrayType(DOUBLE),
        left_child=ArrayType(INT),
        right_child=ArrayType(INT),
        leaf_value=ArrayType(DOUBLE),
    ),
}

# Schemas of the CSV extracts used to build a profile, keyed by directory name.
EXTRACT_SCHEMAS = {
    "riders": schema_of(
        rider_id=STRING,
        first_name=STRING,
        gender=STRING,
        registered_on=TIMESTAMP,
        mocid=STRING,
        mid=STRING,
    ),
    "searches": schema_of(rider_id=STRING, bap_sr_id=STRING, created_at=TIMESTAMP),
    "bookings": schema_of(
        rider_id=STRING,
        booking_id=STRING,
        booking_created_at=TIMESTAMP,
        booking_status=STRING,
    ),
    "cancellations": schema_of(booking_id=STRING, source=STRING),
    "rides": schema_of(
        booking_id=STRING,
        vehicle_variant=STRING,
        total_fare=MONEY,
        chargeable_distance=DOUBLE,
    ),
}

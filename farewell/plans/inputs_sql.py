"""SQL fragments shared by the DuckDB reference queries.

The queries assume the default date settings and a view for each input table. They favour readability over
performance and define their own constants so that they can catch bugs in the Spark code.
"""

SINCE = "TIMESTAMP '2024-11-18 18:30:00'"
CANCELLATIONS_SINCE = "TIMESTAMP '2024-12-01 18:30:00'"
AS_OF = "TIMESTAMP '2025-02-24 18:30:00'"
ACTIVE_SINCE = "TIMESTAMP '2024-11-18 06:55:00'"

VARIANTS = (
    "auto",
    "bike",
    "delivery_bike",
    "hatchback",
    "sedan",
    "suv",
    "suv_plus",
    "taxi",
    "taxi_plus",
)
VARIANT_EXPR = f"""CASE
    WHEN vehicle_variant = 'AUTO_RICKSHAW' THEN 'auto'
    WHEN vehicle_variant IN {tuple(variant.upper() for variant in VARIANTS[1:])} THEN lower(vehicle_variant)
    ELSE 'other' END"""

RIDERS_SUBQUERY = """(
    SELECT id AS rider_id, version, first_name, gender, created_at AS registered_on,
           merchant_operating_city_id AS mocid, merchant_id AS mid
    FROM person QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
)"""

CANCELLATION_CLASS_EXPR = """CASE
    WHEN source = 'ByDriver' THEN 'driver'
    WHEN source = 'ByUser' THEN 'user'
    WHEN source IN ('ByMerchant', 'ByApplication') THEN 'app_or_merchant' END"""

CANCELLATION_AGG_EXPRS = """
    count(DISTINCT id) FILTER (source = 'ByDriver') AS bydrivercanc,
    count(DISTINCT id) FILTER (source = 'ByUser') AS byusercanc,
    count(DISTINCT id) FILTER (source IN ('ByMerchant', 'ByApplication')) AS byappormerchantcanc"""

RIDE_AGG_EXPRS = """
    count(*) AS rides,
    coalesce(sum(chargeable_distance), 0) AS distance,
    coalesce(sum(total_fare), 0)::DECIMAL(18, 2) AS fare"""


def days(start: str, end: str) -> str:
    """Build an expression for the number of 24-hour periods from ``start`` to ``end``, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def ist_day(timestamp: str) -> str:
    return f"({timestamp} + INTERVAL 330 MINUTE)::DATE"


def ist_hour_start(timestamp: str) -> str:
    return (
        f"date_trunc('hour', {timestamp} + INTERVAL 330 MINUTE) - INTERVAL 330 MINUTE"
    )


def created_in_window(start: str, end: str) -> str:
    """Build a predicate matching rows created in the half-open window ``[start, end)``."""
    return f"created_at >= TIMESTAMP '{start}' AND created_at < TIMESTAMP '{end}'"


def bounds(start: str, end: str) -> str:
    return f"TIMESTAMP '{start}' AS window_start, TIMESTAMP '{end}' AS window_end"

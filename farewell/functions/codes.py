"""Source system codes. Matching is case-sensitive: ``completed`` does not match ``COMPLETED``."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

COMPLETED = "COMPLETED"
FIRST_ATTEMPT = "FIRST"

# Maps each vehicle variant name (used in column names and reports) to its code in the ride table.
VARIANT_CODES = {
    "auto": "AUTO_RICKSHAW",
    "bike": "BIKE",
    "delivery_bike": "DELIVERY_BIKE",
    "hatchback": "HATCHBACK",
    "sedan": "SEDAN",
    "suv": "SUV",
    "suv_plus": "SUV_PLUS",
    "taxi": "TAXI",
    "taxi_plus": "TAXI_PLUS",
}


class CancellationClass(NamedTuple):
    name: str
    column: str
    sources: tuple[str, ...]


# Cancellation categories by initiator: report name, profile column and matching source codes.
CANCELLATION_CLASSES = (
    CancellationClass("driver", "bydrivercanc", ("ByDriver",)),
    CancellationClass("user", "byusercanc", ("ByUser",)),
    CancellationClass(
        "app_or_merchant", "byappormerchantcanc", ("ByMerchant", "ByApplication")
    ),
)

# Report labels for totals, unrecognized codes and missing values.
OVERALL = "overall"
OTHER = "other"
UNKNOWN = "unknown"


def is_completed(status_col: str) -> Column:
    """Check whether the status is ``COMPLETED``. Null-safe, so negating it keeps rows with a null status."""
    return col(status_col).eqNullSafe(COMPLETED)


def variant_name(code_col: str) -> Column:
    """Map a vehicle variant code to its report name, or to ``other`` if it is unrecognized or null."""
    branches = " ".join(
        f"WHEN '{code}' THEN '{name}'" for name, code in VARIANT_CODES.items()
    )
    return expr(f"CASE {code_col} {branches} ELSE '{OTHER}' END")


def coalesce_unknown(column: str) -> Column:
    """Replace nulls in a string column with ``unknown``."""
    return coalesce(column, lit(UNKNOWN))

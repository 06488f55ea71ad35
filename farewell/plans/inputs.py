"""Readers for the inputs and stored tables shared across jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farewell.functions.periods import ALL_TIME, Period
from farewell.models.decision import ChurnModel
from farewell.models.saved import ModelOptions, load_model
from farewell.operators import extracts, features, merge
from farewell.schemas import PREDICTIONS_SCHEMA, PROFILE_SCHEMA
from farewell.session import map_concurrently
from farewell.sources.tables import read_table, table_path
from farewell.sources.versioned import VersionedTable

ACTIVITY_TABLES = (
    "person",
    "search_request",
    "booking",
    "booking_cancellation_reason",
    "ride",
)


def read_activity(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    *,
    bookings_in: Period | None = None,
    rides_in: Period | None = None,
) -> extracts.ActivityExtracts:
    """Read the searches, bookings and completed rides in a period, plus all accounts and cancellation records."""
    periods = {
        "search_request": period,
        "booking": bookings_in or period,
        "ride": rides_in or period,
    }
    person, search_request, booking, cancellation_reasons, ride = map_concurrently(
        spark,
        lambda name: read_table(
            spark, data_dir, name, within=periods.get(name, ALL_TIME)
        ),
        ACTIVITY_TABLES,
    )
    return extracts.ActivityExtracts(
        riders=extracts.riders(person),
        searches=extracts.searches(search_request, period),
        bookings=extracts.bookings(booking, periods["booking"]),
        cancellations=cancellation_reasons,
        rides=extracts.completed_rides(ride, periods["ride"]),
    )


def read_history(
    spark: SparkSession, data_dir: str, period: Period
) -> extracts.ActivityExtracts:
    """Read the inputs for bounded batches: searches in the period, all bookings up to its end, and all rides."""
    return read_activity(
        spark, data_dir, period, bookings_in=Period(end=period.end), rides_in=ALL_TIME
    )


def read_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest account record for each rider."""
    return extracts.riders(read_table(spark, data_dir, "person"))


def get_profile_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of lifetime profiles maintained by the merge jobs."""
    return VersionedTable(spark, path, PROFILE_SCHEMA, key=("rider_id",))


def get_predictions_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table holding the latest prediction for each rider."""
    return VersionedTable(spark, path, PREDICTIONS_SCHEMA, key=("rider_id",))


def read_profile_rows(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read profiles from ``path``, defaulting to ``person_meta``. The result may contain duplicate rows."""
    return _read_stored_profiles(spark, data_dir, path)[0]


def read_profiles(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read the stored profiles, deduplicated to one row per rider."""
    profiles, has_unique_key = _read_stored_profiles(spark, data_dir, path)
    return profiles if has_unique_key else merge.deduplicate_profiles(profiles)


def transform_stored_profiles(
    spark: SparkSession,
    data_dir: str,
    path: str | None,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the stored profiles. Any deduplication runs afterwards, when rows are narrow."""
    profiles, has_unique_key = _read_stored_profiles(spark, data_dir, path)
    return transform(profiles) if has_unique_key else transform(profiles).distinct()


def _read_stored_profiles(
    spark: SparkSession, data_dir: str, path: str | None
) -> tuple[DataFrame, bool]:
    """Return the profiles and whether riders are guaranteed unique: true for versioned tables, not plain Parquet."""
    path = path or table_path(data_dir, "person_meta")
    if VersionedTable.exists(spark, path):
        return get_profile_table(spark, path).read(), True
    return read_table(spark, data_dir, "person_meta", path), False


def read_model_inputs(
    spark: SparkSession, data_dir: str, profile_path: str | None = None
) -> DataFrame:
    """Return the features of every stored rider eligible for scoring."""
    return transform_stored_profiles(
        spark, data_dir, profile_path, features.model_inputs
    )


def read_examples(
    spark: SparkSession,
    data_dir: str,
    profile_path: str | None = None,
    label_path: str | None = None,
) -> DataFrame:
    """Return the features of labelled riders, joined to their ``churn_status`` label."""
    labels = read_table(spark, data_dir, "churn_label", label_path)
    return read_model_inputs(spark, data_dir, profile_path).join(labels, "rider_id")


def read_saved_model(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    options: ModelOptions = ModelOptions(),
) -> ChurnModel:
    """Load the classifier from ``path``, defaulting to the trees in ``churn_model_tree``."""
    return load_model(spark, path or table_path(data_dir, "churn_model_tree"), options)

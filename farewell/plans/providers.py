"""Provider-side search outcomes: match attempts, reconciliation, funnel and retry metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farewell import settings
from farewell.functions.periods import Period
from farewell.operators import extracts, providers
from farewell.sources.tables import read_table, read_tables


def provider_search_tries(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Return provider match attempts since the cutoff, each linked to its originating rider search."""
    attempts, provider_requests = read_tables(
        spark, data_dir, "bpp_search_try", "bpp_search_request"
    )
    period = Period.after(since)
    return providers.join_tries_to_searches(
        extracts.provider_search_attempts(attempts, period),
        extracts.provider_searches(provider_requests, period),
    )


def provider_search_map(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Reconcile provider searches with rider searches since the cutoff, including unmatched rows from both sides."""
    provider_requests, search = read_tables(
        spark, data_dir, "bpp_search_request", "search_request"
    )
    period = Period.after(since)
    return providers.reconcile_searches(
        extracts.provider_searches(provider_requests, period),
        extracts.searches(search, period),
    )


def rider_match_funnel(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Build each rider's match funnel: searches, searches forwarded to a provider, match attempts and retries."""
    search, provider_requests, attempts = read_tables(
        spark, data_dir, "search_request", "bpp_search_request", "bpp_search_try"
    )
    period = Period.after(since)
    return providers.build_match_funnel(
        extracts.searches(search, period),
        extracts.provider_searches(provider_requests, period),
        extracts.provider_search_attempts(attempts, period),
    )


def provider_retry_daily(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Aggregate the count and duration of provider match retries by IST day."""
    attempts = read_table(spark, data_dir, "bpp_search_try")
    return providers.aggregate_daily_retries(
        extracts.provider_search_attempts(attempts, Period.after(since))
    )

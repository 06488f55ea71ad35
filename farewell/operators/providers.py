"""Join rider searches to provider-side searches and their match attempts (tries)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, expr, lit, when

from farewell.functions.codes import FIRST_ATTEMPT
from farewell.functions.rows import explode_rows
from farewell.functions.time import elapsed_seconds, ist_day
from farewell.operators.extracts import drop_anonymous_rows
from farewell.operators.skew import skew_aware_join


def get_search_id_pairs(provider_searches: DataFrame) -> DataFrame:
    """Return the distinct pairs of provider search ID and non-null rider search ID."""
    return (
        provider_searches.filter("bap_sr_id IS NOT NULL")
        .select("bpp_sr_id", "bap_sr_id")
        .distinct()
    )


def join_tries_to_searches(tries: DataFrame, provider_searches: DataFrame) -> DataFrame:
    """Add the originating rider search ID to each try, or null if there is no match."""
    joined = skew_aware_join(tries, get_search_id_pairs(provider_searches), "bpp_sr_id")
    return joined.select(
        "bpp_st_id", "bpp_sr_id", "bap_sr_id", "created_at", "search_repeat_type"
    )


def reconcile_searches(provider_searches: DataFrame, searches: DataFrame) -> DataFrame:
    """Label provider and rider searches as ``matched``, ``provider_only`` or ``rider_only``."""
    id_pairs = provider_searches.select("bpp_sr_id", "bap_sr_id").distinct()
    rider_searches = (
        searches.select("bap_sr_id").distinct().withColumn("known", lit(True))
    )
    status = expr(
        "CASE WHEN bpp_sr_id IS NULL THEN 'rider_only' WHEN known THEN 'matched' ELSE 'provider_only' END"
    )
    joined = skew_aware_join(
        id_pairs, rider_searches, "bap_sr_id", "full", census=provider_searches
    )
    return joined.select("bpp_sr_id", "bap_sr_id", status.alias("link_status"))


def build_match_funnel(
    searches: DataFrame, provider_searches: DataFrame, tries: DataFrame
) -> DataFrame:
    """Count each rider's sent, forwarded and tried searches, and the resulting tries and repeat tries.

    Forwarded searches and tries are deduplicated in a single shuffle. ``went_on`` flags searches that led to a try
    and tries that are repeats.
    """
    # The join implies this null filter. Making it explicit lets Spark reuse one shuffle for both uses of the searches.
    sent = (
        drop_anonymous_rows(searches)
        .filter("bap_sr_id IS NOT NULL")
        .select("rider_id", "bap_sr_id")
        .distinct()
    )
    forwarded = skew_aware_join(
        get_search_id_pairs(provider_searches),
        sent,
        "bap_sr_id",
        "inner",
        census=provider_searches,
    )
    attempts = tries.filter("bpp_sr_id IS NOT NULL").select(
        "bpp_sr_id",
        "bpp_st_id",
        (col("search_repeat_type") != FIRST_ATTEMPT).alias("is_repeat"),
    )
    search_step = {
        "kind": "search",
        "id": col("bap_sr_id"),
        "went_on": col("bpp_st_id").isNotNull(),
    }
    try_step = {"kind": "try", "id": col("bpp_st_id"), "went_on": col("is_repeat")}
    funnel_steps = (
        skew_aware_join(attempts, forwarded, "bpp_sr_id", "right")
        .select("rider_id", explode_rows([search_step, try_step]))
        .filter("id IS NOT NULL")
        .groupBy("rider_id", "kind", "id")
        .agg(bool_or("went_on").alias("went_on"))
    )
    return (
        funnel_steps.unionByName(
            sent.withColumn("kind", lit("sent")), allowMissingColumns=True
        )
        .groupBy("rider_id")
        .agg(
            expr("count_if(kind = 'sent') AS searches"),
            expr("count_if(kind = 'search') AS forwarded_searches"),
            expr("count_if(kind = 'search' AND went_on) AS tried_searches"),
            expr("count_if(kind = 'try') AS tries"),
            expr("count_if(kind = 'try' AND went_on) AS repeat_tries"),
        )
    )


def aggregate_daily_retries(tries: DataFrame) -> DataFrame:
    """Aggregate provider retry counts and durations by the IST day of each request's first try."""
    requests = (
        tries.filter("bpp_sr_id IS NOT NULL")
        .groupBy("bpp_sr_id", "bpp_st_id")
        .agg(F.min("created_at").alias("tried_at"))
        .groupBy("bpp_sr_id")
        .agg(
            count("*").alias("n"),
            F.min("tried_at").alias("first_at"),
            F.max("tried_at").alias("last_at"),
        )
    )
    was_retried = col("n") > 1
    return requests.groupBy(ist_day("first_at").alias("ist_day")).agg(
        count("*").alias("requests"),
        F.sum("n").alias("tries"),
        F.max("n").alias("max_tries"),
        count_if(was_retried).alias("retried_requests"),
        avg(when(was_retried, elapsed_seconds("first_at", "last_at"))).alias(
            "mean_retry_seconds"
        ),
    )

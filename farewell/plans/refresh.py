"""Pipelines that chain merging, scoring and reporting on one shared profile table, ``<output_dir>/profile``."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from farewell import settings
from farewell.functions.measures import sum_money, total
from farewell.functions.periods import Period, resolve_reporting_window
from farewell.functions.time import timestamp_literal
from farewell.models.saved import ModelOptions
from farewell.operators import activity, audits, risk
from farewell.plans import inputs, series
from farewell.plans.audits import find_miscounts
from farewell.plans.profiles import profile_merge_upsert
from farewell.plans.scoring import model_inputs, score_profiles, write_predictions
from farewell.schemas import LONG, EARLY_RIDES_COLUMN, INT, MONEY, TIMESTAMP, schema_of
from farewell.session import checkpoint, resolve_output_dir, run_concurrently
from farewell.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_TABLE_TOTALS = {
    "searches": "total_searches",
    "bookings": "total_bookings",
    "rides": "total_rides_overall",
    "early_rides": EARLY_RIDES_COLUMN,
}
RUN_LOG_SCHEMA = schema_of(
    run_no=INT,
    period_start=TIMESTAMP,
    period_end=TIMESTAMP,
    **dict.fromkeys(("inserted", "updated", *_TABLE_TOTALS), LONG),
    fare=MONEY,
    scored=LONG,
    churners=LONG,
)


def profile_refresh_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
    model_path: str | None = None,
    model_options: ModelOptions = ModelOptions(),
    since: datetime = settings.SINCE,
    through: datetime | None = None,
    cancellations_since: datetime = settings.CANCELLATIONS_SINCE,
    as_of: datetime = settings.AS_OF,
    active_since: datetime = settings.ACTIVE_SINCE,
) -> DataFrame:
    """Build one batch, merge it, score the merged profiles and upsert the predictions.

    Writes ``profile`` and ``predictions`` to ``output_dir`` and returns each rider's current and previous
    prediction. Each stage is recorded once it is written, so a restarted run skips completed stages.
    """
    folder = resolve_output_dir(spark, output_dir)
    model = inputs.read_saved_model(spark, data_dir, model_path, model_options)
    predictions = inputs.get_predictions_table(spark, f"{folder}/predictions")

    def refresh_profiles() -> DataFrame:
        time_bounds = {
            "since": since,
            "through": through,
            "cancellations_since": cancellations_since,
            "as_of": as_of,
        }
        return profile_merge_upsert(
            spark, data_dir, folder, profile_path=profile_path, **time_bounds
        )

    def seed_predictions() -> None:
        if not predictions.batches:
            scoring_inputs = model_inputs(
                spark, data_dir, profile_path=profile_path, active_since=active_since
            )
            predictions.replace(model.predict(scoring_inputs))

    merged_profiles, _ = run_concurrently(spark, refresh_profiles, seed_predictions)
    batch_id = str(Period.after(since, through))
    predictions.add(score_profiles(merged_profiles, model, active_since), batch_id)
    return (
        merged_profiles.join(
            predictions.read_before(batch_id).alias("old"), "rider_id", "left"
        )
        .join(predictions.read_batch(batch_id).alias("new"), "rider_id", "left")
        .selectExpr(
            "rider_id",
            "total_searches",
            "total_bookings",
            "total_rides_overall",
            "last_ride_date",
            "coalesce(new.churn_status, old.churn_status) AS churn_status",
            "coalesce(new.probability, old.probability) AS probability",
            "old.churn_status AS previous_status",
            "new.churn_status IS NOT NULL AS rescored",
        )
    )


def refresh_due_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    mode: str,
    zone: str = "IST",
    clock: datetime | None = None,
    first_date: date | str | None = None,
    last_date: date | str | None = None,
    profile_path: str | None = None,
    model_path: str | None = None,
    model_options: ModelOptions = ModelOptions(),
    stored_until: datetime = settings.SINCE,
    cancellations_since: datetime = settings.CANCELLATIONS_SINCE,
    active_since: datetime = settings.ACTIVE_SINCE,
) -> DataFrame:
    """Run a scheduled incremental refresh: merge pending data, rescore, and return the full run log.

    The mode, zone, dates and clock (default: now) determine the end of the period. It starts at the profile table's
    high-water mark, so missed periods are backfilled and none is reprocessed. Writes ``profile``, ``predictions``
    and ``run_log`` to ``output_dir``. The log is written last; a run that failed before logging is completed first.
    """
    window = resolve_reporting_window(
        mode,
        clock or datetime.now(UTC).replace(tzinfo=None),
        zone,
        first_date,
        last_date,
    )
    model = inputs.read_saved_model(spark, data_dir, model_path, model_options)
    folder = resolve_output_dir(spark, output_dir)
    profiles = inputs.get_profile_table(spark, f"{folder}/profile")
    predictions = inputs.get_predictions_table(spark, f"{folder}/predictions")
    run_log = _get_run_log_table(spark, folder)

    def score_and_log(period: Period) -> None:
        def rescore() -> dict:
            scores = checkpoint(score_profiles(profiles.read(), model, active_since))
            predictions.add(scores.subtract(predictions.read()))
            return _first_row_as_dict(
                scores.agg(
                    count("*").alias("scored"), total("churn_status").alias("churners")
                )
            )

        run_no = sum(map(bool, run_log.batches)) + 1
        score_counts, merge_counts, table_totals = run_concurrently(
            spark,
            rescore,
            lambda: _count_inserts_and_updates(profiles, period),
            lambda: _compute_table_totals(profiles.read()),
        )
        entry = {
            "run_no": run_no,
            "period_start": timestamp_literal(period.start),
            "period_end": timestamp_literal(period.end),
        }
        entry |= merge_counts | table_totals | score_counts
        entry_df = spark.range(1, numPartitions=1).select(
            *(lit(value).alias(name) for name, value in entry.items())
        )
        run_log.add(entry_df.to(RUN_LOG_SCHEMA), f"{run_no} {period}")
        log.info("run %d covered %s: %s", run_no, period, merge_counts | score_counts)

    series.initialize_table(profiles, data_dir, profile_path)
    covered_period = series.get_covered_period(profiles)
    logged_periods = {batch_id.partition(" ")[2] for batch_id in run_log.batches}
    start = covered_period.end or stored_until
    due_period = Period(start, max(start, window.end))
    needs_merge = due_period.start < due_period.end and series.is_pending(
        profiles, due_period
    )
    last_applied = series.get_applied_periods(profiles)[-1:]
    unlogged_periods = [
        period
        for period in last_applied
        if period.end and str(period) not in logged_periods
    ]
    for period in unlogged_periods:
        score_and_log(period)
    if needs_merge:
        series.merge_periods(profiles, data_dir, [due_period], cancellations_since)
    if needs_merge or not unlogged_periods:
        score_and_log(due_period)
    return run_log.read()


def scheduled_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
    model_path: str | None = None,
    model_options: ModelOptions = ModelOptions(),
) -> DataFrame:
    """Run ``refresh_due_profiles`` for each ``settings.REFRESH_SCHEDULE`` entry, resuming at the first unlogged run."""
    folder = resolve_output_dir(spark, output_dir)
    common_kwargs = {
        "profile_path": profile_path,
        "model_path": model_path,
        "model_options": model_options,
    }
    for run_kwargs in settings.REFRESH_SCHEDULE[
        sum(map(bool, _get_run_log_table(spark, folder).batches)) :
    ]:
        refresh_due_profiles(spark, data_dir, folder, **common_kwargs, **run_kwargs)
    return _get_run_log_table(spark, folder).read()


def retention_campaign_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
    model_path: str | None = None,
    model_options: ModelOptions = ModelOptions(),
    since: datetime = settings.SINCE,
    through: datetime | None = None,
    active_since: datetime = settings.ACTIVE_SINCE,
    per_city: int = risk.CAMPAIGN_SIZE,
) -> DataFrame:
    """Correct, merge, score and rank profiles to refresh the retention list and the risk report.

    Each stage reads the previous stage's output in ``output_dir``: ``corrections``, ``profile``, ``predictions``,
    ``retention_list`` and ``risk_report``. Corrections apply only to the initial table, so a rerun never reverts the
    merge. Returns one row per scored rider, with their rank if they are on their city's retention list.
    """
    folder = resolve_output_dir(spark, output_dir)
    model = inputs.read_saved_model(spark, data_dir, model_path, model_options)
    corrections = VersionedTable(
        spark, f"{folder}/corrections", audits.CORRECTIONS_SCHEMA
    )
    profiles = inputs.get_profile_table(spark, f"{folder}/profile")
    if not profiles.batches:
        initial_profiles = inputs.read_profiles(spark, data_dir, profile_path)
        miscounts = find_miscounts(
            initial_profiles, data_dir, settings.HISTORY_START, stored_until=since
        )
        profiles.replace(
            audits.apply_recounts(initial_profiles, corrections.publish(miscounts))
        )
    merged_profiles = profile_merge_upsert(
        spark, data_dir, folder, since=since, through=through
    )
    predictions = write_predictions(
        score_profiles(merged_profiles, model, active_since), folder
    )

    metric_columns = ["total_searches", "total_bookings", "total_fair_paid"]
    scored_riders = checkpoint(
        predictions.join(
            merged_profiles.select("rider_id", *metric_columns), "rider_id"
        ).fillna(0, metric_columns)
    )
    riders = inputs.read_riders(spark, data_dir)

    def publish_table(name: str, df: DataFrame) -> DataFrame:
        return VersionedTable(spark, f"{folder}/{name}", df.schema).publish(df)

    retention_list, _ = run_concurrently(
        spark,
        lambda: publish_table(
            "retention_list",
            risk.select_campaign_riders(scored_riders, riders, per_city),
        ),
        lambda: publish_table(
            "risk_report", risk.aggregate_risk_by_segment(scored_riders, riders)
        ),
    )
    return (
        activity.with_city_id(
            scored_riders.join(riders.select("rider_id", "mocid"), "rider_id", "left")
        )
        .join(
            corrections.read().select("rider_id", lit(True).alias("repaired")),
            "rider_id",
            "left",
        )
        .join(retention_list.select("rider_id", "risk_rank"), "rider_id", "left")
        .fillna({"repaired": False})
        .select(
            "rider_id",
            "city_id",
            "repaired",
            *metric_columns,
            "churn_status",
            "probability",
            "risk_rank",
        )
    )


def _get_run_log_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/run_log", RUN_LOG_SCHEMA)


def _first_row_as_dict(df: DataFrame) -> dict:
    return df.first().asDict()


def _count_inserts_and_updates(profiles: VersionedTable, period: Period) -> dict:
    if str(period) not in profiles.batches:
        return {"inserted": 0, "updated": 0}
    existing_keys = (
        profiles.keys_before(str(period)).distinct().withColumn("known", lit(True))
    )
    batch_df = profiles.read_batch(str(period)).join(existing_keys, "rider_id", "left")
    return _first_row_as_dict(
        batch_df.selectExpr(
            "count_if(known IS NULL) AS inserted", "count(known) AS updated"
        )
    )


def _compute_table_totals(profiles: DataFrame) -> dict:
    sum_exprs = (total(column).alias(name) for name, column in _TABLE_TOTALS.items())
    return _first_row_as_dict(
        profiles.agg(*sum_exprs, sum_money("total_fair_paid").alias("fare"))
    )

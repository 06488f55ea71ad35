"""Tests comparing sketch-based estimates with exact results."""

import numpy as np
import pytest

from farewell.plans import sketches
from farewell.plans.sketches_sql import EXACT_ACTIVE_RIDERS_SQL, EXACT_SEARCH_TOTALS_SQL
from tests.support import assert_same_rows, run_sql, write_tables


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_estimated_and_exact(result_df, data_dir, exact_query):
    key = result_df.columns[0]
    estimated = result_df.toArrow().to_pandas().set_index(key).sort_index()
    exact = run_sql(data_dir, exact_query).to_pandas().set_index(key).sort_index()
    assert list(estimated.index) == list(exact.index)
    assert ((estimated - exact).abs() <= np.maximum(0.03 * exact, 1)).all(axis=None)
    return estimated, exact


def test_active_rider_estimates_are_within_tolerance(spark, data_dir):
    collect_estimated_and_exact(
        sketches.approx_active_riders(spark, data_dir),
        data_dir,
        EXACT_ACTIVE_RIDERS_SQL,
    )


def test_search_totals_are_within_tolerance_and_batch_counts_are_exact(spark, data_dir):
    result_df = sketches.approx_overlapping_search_totals(spark, data_dir)
    estimated, exact = collect_estimated_and_exact(
        result_df, data_dir, EXACT_SEARCH_TOTALS_SQL
    )
    assert estimated.batches.equals(exact.batches)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (sketches.approx_active_riders, EXACT_ACTIVE_RIDERS_SQL),
        (sketches.approx_overlapping_search_totals, EXACT_SEARCH_TOTALS_SQL),
    ],
    ids=["active_riders", "search_totals"],
)
def test_stored_sketches_merge_across_overlapping_runs(
    spark, awkward_rows, awkward_dir, tmp_path, job, statement
):
    for run_name, row_slice in (("earlier", slice(500)), ("later", slice(300, None))):
        tables = {
            table: awkward_rows[table][row_slice]
            for table in ("search_request", "booking")
        }
        result_df = job(
            spark, write_tables(tmp_path / run_name, **tables), str(tmp_path)
        )
    assert_same_rows(result_df, run_sql(awkward_dir, statement))


def test_fare_quantiles_are_within_rank_error_bounds(spark, data_dir):
    rides = (
        run_sql(data_dir, "FROM ride WHERE status = 'COMPLETED'")
        .to_pandas()
        .fillna({"vehicle_variant": "unknown"})
    )
    fare = rides.total_fare.astype(float)
    distance = rides.chargeable_distance
    measures = {
        "fare": fare,
        "distance": distance,
        "fare_per_km": (fare * 1000 / distance).where(distance > 0),
    }
    groups = {
        (variant, measure): values.to_numpy()
        for measure, column in measures.items()
        for variant, values in column.dropna().groupby(rides.vehicle_variant)
    }
    quantile_rows = sketches.approx_fare_quantiles(spark, data_dir).collect()
    expected_keys = [
        (*group, pct) for group in groups for pct in (5, 25, 50, 75, 95, 99)
    ]
    assert sorted(row[:3] for row in quantile_rows) == sorted(expected_keys)
    for variant, measure, pct, n_values, estimate in quantile_rows:
        values = groups[variant, measure]
        is_tied = np.isclose(values, estimate, rtol=1e-12, atol=0)
        assert n_values == len(values) and is_tied.any()
        assert 100 * (is_tied | (values < estimate)).mean() >= pct - 0.2
        assert 100 * (~is_tied & (values < estimate)).mean() <= pct + 0.2

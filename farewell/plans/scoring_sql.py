"""DuckDB SQL equivalents of the ``scoring`` plans."""

from farewell.operators.features import FEATURES
from farewell.plans.inputs_sql import ACTIVE_SINCE, RIDERS_SUBQUERY, days

_IS_RECENT = (
    f"(registered_on > {ACTIVE_SINCE} OR last_search_date > {ACTIVE_SINCE}) IS TRUE"
)


def features_sql(profile_table: str) -> str:
    """Build a query that computes the model features from a profile table."""
    return f"""
    SELECT * FROM (
        SELECT DISTINCT rider_id,
               coalesce(total_searches, 0) AS total_searches,
               coalesce(bydrivercanc, 0) AS bydrivercanc,
               coalesce(byusercanc, 0) AS byusercanc,
               coalesce(byappormerchantcanc, 0) AS byappormerchantcanc,
               coalesce(rides_in_first_30_days, 0) AS rides_in_first_30_days,
               coalesce({days("registered_on", "first_search_date")}, 0) AS first_search_n_reg_gap,
               {_ratio_sql("total_fair_paid * 1000", "total_dist_travelled_overall")} AS average_fare,
               {_ratio_sql("total_rides_overall * 100", "total_bookings")} AS booking_ride_rate,
               {_ratio_sql("total_bookings", "gap_in_first_n_last_booking")} AS avg_bookings_per_day,
               {_IS_RECENT} AS is_candidate
        FROM {profile_table} WHERE last_ride_date IS NOT NULL
    ) WHERE isfinite(average_fare) AND isfinite(booking_ride_rate) AND isfinite(avg_bookings_per_day)
    """


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"""CASE WHEN {denominator} <> 0 THEN coalesce(({numerator})::DOUBLE / {denominator}, 0)
                    WHEN {denominator} = 0 AND {numerator} <> 0 THEN 'Infinity'::DOUBLE ELSE 0 END"""


def probabilities_sql(input_query: str, key: str = "rider_id") -> str:
    """Build a query that traverses every tree of the saved model and returns ``key`` and ``probability`` per row."""
    feature_cases = " ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in FEATURES)
    return f"""
    WITH RECURSIVE to_score AS MATERIALIZED ({input_query}), nodes AS MATERIALIZED (
        SELECT tree_id, learner, unnest(range(len(feature))) AS node, unnest(feature) AS split_on,
               unnest(threshold) AS split_at, unnest(left_child) AS low, unnest(right_child) AS high,
               unnest(leaf_value) AS leaf
        FROM churn_model_tree
    ), walk AS (
        SELECT {key}, unnest((SELECT list(tree_id) FROM churn_model_tree)) AS tree_id, 0 AS node FROM to_score
        UNION ALL
        SELECT {key}, tree_id, if(CASE split_on {feature_cases} END <= split_at, low, high)
        FROM walk JOIN nodes USING (tree_id, node) JOIN to_score USING ({key}) WHERE low >= 0
    )
    SELECT {key}, 1 / (1 + exp(3 - 3.5 * avg(leaf) FILTER (learner = 'forest')
                                 - 2.5 / (1 + exp(-sum(leaf) FILTER (learner = 'boosting'))))) AS probability
    FROM walk JOIN nodes USING (tree_id, node) WHERE low < 0 GROUP BY {key}
    """


def scores_sql(profile_table: str) -> str:
    candidates_query = (
        f"SELECT * FROM ({features_sql(profile_table)}) WHERE is_candidate"
    )
    probabilities_query = probabilities_sql(candidates_query)
    return f"SELECT rider_id, (probability > 0.5)::INT AS churn_status, probability FROM ({probabilities_query})"


SCORING_CANDIDATES_SQL = f"""
SELECT DISTINCT rider_id, registered_on, first_search_date, last_ride_date, total_searches, bydrivercanc, byusercanc,
       byappormerchantcanc, rides_in_first_30_days, total_fair_paid, total_dist_travelled_overall,
       total_rides_overall, total_bookings, gap_in_first_n_last_booking
FROM person_meta WHERE {_IS_RECENT}
"""

CHURN_FEATURES_SQL = features_sql("person_meta")

MODEL_INPUTS_SQL = (
    f"SELECT * EXCLUDE (is_candidate) FROM ({CHURN_FEATURES_SQL}) WHERE is_candidate"
)

UNSCORABLE_RIDERS_SQL = f"""
SELECT DISTINCT rider_id, CASE
    WHEN NOT ({_IS_RECENT}) THEN 'not_recent'
    WHEN last_ride_date IS NULL THEN 'no_ride'
    WHEN total_dist_travelled_overall = 0 AND total_fair_paid <> 0 THEN 'zero_distance'
    WHEN total_bookings = 0 AND total_rides_overall <> 0 THEN 'zero_bookings'
    WHEN gap_in_first_n_last_booking = 0 AND total_bookings <> 0 THEN 'zero_span' END AS reason
FROM person_meta WHERE reason IS NOT NULL
"""

CHURN_SCORES_SQL = scores_sql("person_meta")

_SCORED_RIDERS = f"""(
    SELECT rider_id, churn_status, probability, coalesce(total_fair_paid, 0) AS total_fair_paid,
           coalesce(mocid, 'unknown') AS city, coalesce(mid, 'unknown') AS merchant,
           coalesce(gender, 'unknown') AS gender, 'overall' AS overall
    FROM ({CHURN_SCORES_SQL})
    JOIN (SELECT DISTINCT rider_id, total_fair_paid FROM person_meta) USING (rider_id)
    LEFT JOIN {RIDERS_SUBQUERY} USING (rider_id)
)"""

RISK_BY_SEGMENT_SQL = f"""
SELECT dimension, segment, count(*) AS riders, count(*) FILTER (churn_status = 1) AS churners,
       avg(probability) AS mean_probability, sum(churn_status * total_fair_paid)::DECIMAL(18, 2) AS fare_at_risk
FROM {_SCORED_RIDERS} UNPIVOT (segment FOR dimension IN (city, merchant, gender, overall))
GROUP BY ALL
"""

TOP_AT_RISK_SQL = f"""
SELECT city AS city_id,
       (row_number() OVER (PARTITION BY city ORDER BY total_fair_paid DESC, rider_id))::INT AS risk_rank,
       rider_id, total_fair_paid, probability
FROM {_SCORED_RIDERS} WHERE churn_status = 1 QUALIFY risk_rank <= 100
"""

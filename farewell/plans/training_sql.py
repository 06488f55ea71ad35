"""DuckDB reference queries for the ``training`` jobs that do not fit a model."""

from farewell.operators.features import FEATURES
from farewell.plans.inputs_sql import SINCE, created_in_window
from farewell.plans.profiles_sql import batch_sql
from farewell.plans.scoring_sql import CHURN_FEATURES_SQL, features_sql

_BEFORE_CUTOFF = "created_at < TIMESTAMP '2025-01-22 18:30:00'"
_LABEL = f"""if(rider_id IN (
    SELECT rider_id FROM booking WHERE status = 'COMPLETED' AND {created_in_window("2025-01-22 18:30:00", "2025-02-21 18:30:00")}
), 0, 1) AS churn_status"""

CHURN_LABELS_SQL = f"""
SELECT rider_id, max(created_at) AS last_ride_date, {_LABEL}
FROM booking WHERE status = 'COMPLETED' AND rider_id IS NOT NULL AND {_BEFORE_CUTOFF} GROUP BY rider_id
"""

POINT_IN_TIME_EXAMPLES_SQL = f"""
WITH known_then AS ({batch_sql(f"created_at > {SINCE} AND {_BEFORE_CUTOFF}")})
SELECT * EXCLUDE (is_candidate), {_LABEL} FROM ({features_sql("known_then")})
"""

SPLITS_AND_FOLDS_SQL = """
SELECT rider_id, churn_status, if(number % 5 = 0, 'test', 'train') AS split,
       if(number % 5 = 0, NULL, number % 3)::INT AS fold
FROM (SELECT *, ('0x' || md5(rider_id)[:12])::BIGINT AS number FROM churn_label)
"""

_STANDARDIZED_FEATURES = ", ".join(
    f"if(count(DISTINCT {name}) OVER () = 1, 0, ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS {name}"
    for name in FEATURES
)
SCALED_FEATURES_SQL = (
    f"SELECT rider_id, {_STANDARDIZED_FEATURES} FROM ({CHURN_FEATURES_SQL})"
)

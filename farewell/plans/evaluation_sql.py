"""DuckDB reference queries for the ``evaluation`` jobs."""

from itertools import combinations

from farewell.operators.features import FEATURES
from farewell.plans.profiles_sql import MERGED_PROFILES_SQL
from farewell.plans.scoring_sql import (
    CHURN_FEATURES_SQL,
    features_sql,
    probabilities_sql,
)

EXAMPLES_SQL = f"SELECT * FROM ({CHURN_FEATURES_SQL}) JOIN churn_label USING (rider_id)"

_SCORED_CTE = f"""scored AS MATERIALIZED (
    SELECT *, (probability > 0.5)::INT AS predicted
    FROM ({probabilities_sql(EXAMPLES_SQL)}) JOIN churn_label USING (rider_id)
)"""


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce({numerator} / nullif({denominator}, 0), 0)"


def _count(predicate: str) -> str:
    return f"(SELECT count(*) FROM scored WHERE {predicate})"


def _unpivot_features_sql(relation: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{feature}' AS feature, {feature}::DOUBLE AS x FROM {relation}"
        for feature in FEATURES
    )


CLASS_REPORT_SQL = f"""
WITH {_SCORED_CTE}, counts AS (
    SELECT class_label, {_count("churn_status = class_label")} AS support,
           {_count("churn_status = class_label AND predicted = 0")} AS predicted_0,
           {_count("churn_status = class_label AND predicted = 1")} AS predicted_1,
           {_count("churn_status = class_label AND predicted = class_label")} AS hits,
           {_count("predicted = class_label")} AS claimed
    FROM (VALUES (0), (1)) AS classes (class_label)
)
SELECT *, {_safe_divide_sql('2 * "precision" * recall', '"precision" + recall')} AS f1,
       {_safe_divide_sql(_count("predicted = churn_status"), _count("true"))} AS accuracy
FROM (
    SELECT * EXCLUDE (hits, claimed), {_safe_divide_sql("hits", "claimed")} AS "precision", {_safe_divide_sql("hits", "support")} AS recall
    FROM counts
)
"""

THRESHOLD_CURVE_SQL = f"""
WITH {_SCORED_CTE}
SELECT *, {_safe_divide_sql("true_positives", "flagged")} AS "precision",
       {_safe_divide_sql("true_positives", _count("churn_status = 1"))} AS recall,
       {_safe_divide_sql("false_positives", _count("churn_status = 0"))} AS false_positive_rate
FROM (
    SELECT pct::INT AS threshold_pct, {_count("probability > pct / 100")} AS flagged,
           {_count("probability > pct / 100 AND churn_status = 1")} AS true_positives,
           {_count("probability > pct / 100 AND churn_status = 0")} AS false_positives
    FROM range(101) AS thresholds (pct)
)
"""

_ABLATED_INPUTS = " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, * REPLACE ((SELECT neutral_value FROM middles WHERE feature = '{feature}') AS {feature})
        FROM examples"""
    for feature in FEATURES
)

FEATURE_IMPORTANCE_SQL = f"""
WITH examples AS MATERIALIZED ({EXAMPLES_SQL}), {_SCORED_CTE}, middles AS MATERIALIZED (
    SELECT feature, list(x ORDER BY x)[(count(*) + 1) // 2] AS neutral_value
    FROM ({_unpivot_features_sql("examples")}) GROUP BY feature
)
SELECT feature, neutral_value, avg(-ln(abs(1 - churn_status - s.probability))) AS base_loss,
       avg(-ln(abs(1 - churn_status - w.probability))) AS loss_without,
       count(*) FILTER ((w.probability > 0.5)::INT <> predicted) AS flipped
FROM ({probabilities_sql(_ABLATED_INPUTS, "feature, rider_id")}) w
JOIN scored s USING (rider_id) JOIN middles USING (feature)
GROUP BY ALL
"""

FEATURE_CORRELATIONS_SQL = f"WITH examples AS MATERIALIZED ({EXAMPLES_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n_riders,
               if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL) AS correlation
        FROM examples"""
    for a, b in combinations(sorted((*FEATURES, "churn_status")), 2)
)

FEATURE_DRIFT_SQL = f"""
WITH merged AS ({MERGED_PROFILES_SQL}), earlier AS MATERIALIZED ({CHURN_FEATURES_SQL}),
     later AS MATERIALIZED ({features_sql("merged")}), steps AS (
    SELECT *, count(x_before) OVER up_to / nullif(count(x_before) OVER whole, 0)
              - count(x_after) OVER up_to / nullif(count(x_after) OVER whole, 0) AS gap
    FROM (
        SELECT *, x AS x_before, NULL AS x_after FROM ({_unpivot_features_sql("earlier")})
        UNION ALL SELECT *, NULL, x FROM ({_unpivot_features_sql("later")})
    )
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(x_before) AS n_before, count(x_after) AS n_after, avg(x_before) AS mean_before,
       avg(x_after) AS mean_after, max(abs(gap)) AS max_cdf_gap
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN steps USING (feature) GROUP BY feature
"""

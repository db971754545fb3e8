"""The results of ``barloom.plans.evaluation`` in DuckDB SQL."""

from barloom.plans.features_sql import QUANTILE_SIGNAL_LABELS
from barloom.plans.feeds_sql import (
    DAILY_CLOSES,
    DAILY_SIDES,
    INTRADAY_SIDES,
    latest_versions_query,
)

_PREDICTION_CTES = f"""
    labels AS MATERIALIZED ({QUANTILE_SIGNAL_LABELS}),
    calls AS MATERIALIZED (FROM {INTRADAY_SIDES} JOIN labels USING (symbol, bar_time))"""

_TRIALS = f"""(
    SELECT search_id, candidate_no, fold_no, trial_id, params,
           if(isfinite(test_score), test_score, NULL) AS test_score,
           if(isfinite(train_score), train_score, NULL) AS train_score,
           if(isfinite(fit_seconds), fit_seconds, NULL) AS fit_time,
           if(isfinite(score_seconds), score_seconds, NULL) AS score_time
    FROM {latest_versions_query("search_log", "search_id, candidate_no, fold_no", "trial_id")} WHERE fold_no BETWEEN 0 AND 4)"""


def _splits(metric: str) -> str:
    return ", ".join(
        f"max({metric}) FILTER (fold_no = {fold}) AS split{fold}_{metric}"
        for fold in range(5)
    )


def _mean_and_std_columns(metric: str) -> str:
    return f"if(count({metric}) = 5, avg({metric}), NULL) AS mean_{metric}, if(count({metric}) = 5, stddev_pop({metric}), NULL) AS std_{metric}"


SIGNAL_ACCURACY = f"""
    SELECT strategy, symbol, segment, count(*) AS n_signals, count(*) FILTER (side = label) AS n_correct,
           n_correct / n_signals AS accuracy
    FROM {DAILY_SIDES} JOIN {DAILY_CLOSES} USING (symbol, trade_date) GROUP BY strategy, symbol, segment"""

CONFUSION_MATRIX = f"""
    WITH {_PREDICTION_CTES}, cells AS (
        SELECT *, unnest([-1, 0, 1]) AS side
        FROM (SELECT strategy, unnest([-1, 0, 1]) AS label FROM (SELECT DISTINCT strategy FROM calls)))
    SELECT *, coalesce(n_rows / nullif(sum(n_rows) OVER (PARTITION BY strategy, label), 0), 0) AS label_share
    FROM (SELECT strategy, label, side, count(bar_time) AS n_rows
          FROM cells LEFT JOIN calls USING (strategy, label, side) GROUP BY ALL)"""

CLASSIFICATION_REPORT = f"""
    WITH {_PREDICTION_CTES}, classes AS (
        SELECT strategy, symbol, c::VARCHAR AS entry, coalesce(avg((label = c)::INT) FILTER (side = c), 0) AS p,
               coalesce(avg((side = c)::INT) FILTER (label = c), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, count(*) FILTER (label = c) AS s
        FROM (SELECT *, unnest(list_distinct([label, side])) AS c FROM calls) GROUP BY strategy, symbol, c)
    SELECT strategy, symbol, entry, p AS precision_score, r AS recall_score, f AS f1_score, s AS support FROM classes
    UNION ALL
    SELECT strategy, symbol, 'macro avg', avg(p), avg(r), avg(f), sum(s)::BIGINT FROM classes GROUP BY ALL
    UNION ALL
    SELECT strategy, symbol, 'weighted avg', sum(p * s) / sum(s), sum(r * s) / sum(s), sum(f * s) / sum(s),
           sum(s)::BIGINT
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT strategy, symbol, 'accuracy', avg((label = side)::INT) AS a, a, a, count(*)
    FROM calls GROUP BY strategy, symbol"""

COMPARE_TO_BASELINE = f"""
    WITH {_PREDICTION_CTES}, frequent AS (
        SELECT symbol, label AS commonest FROM labels WHERE is_train GROUP BY symbol, label
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, label) = 1),
    curves AS (
        SELECT *, sum(play * fwd_ret) OVER (PARTITION BY strategy, symbol, contender ORDER BY bar_time) AS curve
        FROM (SELECT *, unnest(['own', 'constant', 'most_frequent']) AS contender,
                     unnest([side, 1, commonest]) AS play
              FROM calls JOIN frequent USING (symbol) WHERE NOT is_train))
    SELECT strategy, symbol, contender, count(*) AS n_bars, avg((play = label)::INT) AS accuracy,
           arg_max(curve, bar_time) AS total_ret,
           if(min(curve) = max(curve), NULL, (total_ret - sum(fwd_ret)) / stddev_pop(curve)) AS excess_ratio
    FROM curves GROUP BY strategy, symbol, contender"""

SEARCH_RESULTS_EXPORT = f"""
    SELECT search_id, candidate_no, unnest(arg_max_null(params, trial_id)),
           {_splits("test_score")}, {_mean_and_std_columns("test_score")},
           if(mean_test_score IS NULL, NULL,
              rank() OVER (PARTITION BY search_id ORDER BY round(mean_test_score, 12) DESC NULLS LAST))::INT
               AS rank_test_score,
           {_splits("train_score")}, {_mean_and_std_columns("train_score")}, {_mean_and_std_columns("fit_time")}, {_mean_and_std_columns("score_time")}
    FROM {_TRIALS} GROUP BY search_id, candidate_no"""

BEST_CANDIDATE = f"""
    SELECT search_id, candidate_no, kernel, c, gamma, degree, mean_test_score AS best_score,
           count(*) OVER s AS n_complete, count(*) FILTER (rank_test_score = 1) OVER s AS n_tied
    FROM ({SEARCH_RESULTS_EXPORT}) WHERE mean_test_score IS NOT NULL WINDOW s AS (PARTITION BY search_id)
    QUALIFY row_number() OVER (s ORDER BY rank_test_score, candidate_no) = 1"""

SCORE_DISTRIBUTION = f"""
    SELECT search_id, kernel, n_scores, q1, q2, q3, least(list_min(inside), q1) AS whisker_low,
           greatest(list_max(inside), q3) AS whisker_high, n_scores - len(inside) AS n_outliers
    FROM (SELECT *, [x FOR x IN scores IF x BETWEEN q1 - reach AND q3 + reach] AS inside
          FROM (SELECT search_id, params.kernel AS kernel, count(*) AS n_scores, list(test_score) AS scores,
                       quantile_cont(test_score, 0.25) AS q1, quantile_cont(test_score, 0.5) AS q2,
                       quantile_cont(test_score, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
                FROM {_TRIALS} WHERE test_score IS NOT NULL AND params.kernel IS NOT NULL GROUP BY 1, 2))"""

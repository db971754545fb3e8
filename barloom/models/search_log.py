"""Summaries of a hyperparameter search log, where each row is one trial of one candidate on one fold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions.values import finite_or_null
from barloom.models.search import COMPARED_SCORE, PARAMETERS
from barloom.operators.frames import (
    aggregate,
    deduplicate_and_split_by_size,
    union,
    with_columns,
)
from barloom.operators.series import Series
from barloom.operators.summaries import box_plot, with_rank

LOGGED_FOLDS = 5

_METRIC_COLUMNS = {
    "test_score": "test_score",
    "train_score": "train_score",
    "fit_time": "fit_seconds",
    "score_time": "score_seconds",
}


def rank_candidates(log_df: DataFrame) -> DataFrame:
    """Return one wide row per candidate, with ``rank_test_score`` ranking its mean test score within its search."""
    candidates_df = _summarize_candidates(log_df)
    columns = list(candidates_df.columns)
    columns.insert(columns.index("std_test_score") + 1, "rank_test_score")
    ranked_df = with_rank(
        candidates_df,
        ["search_id"],
        "candidate_no",
        COMPARED_SCORE,
        "rank_test_score",
        sized_by=log_df,
    )
    return ranked_df.selectExpr(*columns)


def select_best_candidates(log_df: DataFrame) -> DataFrame:
    """Return the best complete candidate per search, with counts of complete and tied candidates.

    A candidate is complete if every fold has a test score. Ties are broken by the lowest ``candidate_no``.
    """
    complete_df = _summarize_candidates(log_df).where("mean_test_score IS NOT NULL")
    ties_df = aggregate(
        with_columns(complete_df, level=COMPARED_SCORE),
        ["search_id", "level"],
        first=f"min(struct(candidate_no, {', '.join(PARAMETERS)}, mean_test_score AS best_score))",
        n_tied="count(*)",
    )
    best_df = aggregate(
        ties_df,
        ["search_id"],
        winner="max_by(first, level)",
        n_complete="sum(n_tied)",
        n_tied="max_by(n_tied, level)",
    )
    return best_df.selectExpr("search_id", "winner.*", "n_complete", "n_tied")


def score_box_plots(log_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of the fold test scores per search and kernel."""
    scores_df = _get_latest_trials(log_df).where(
        "test_score IS NOT NULL AND kernel IS NOT NULL"
    )
    sizing_df = log_df.selectExpr("search_id", "params.kernel")
    return box_plot(
        Series.of(scores_df, ["search_id", "kernel"], ["trial_id"], sizing_df),
        "test_score",
    )


def _get_latest_trials(log_df: DataFrame) -> DataFrame:
    """Return the latest trial per candidate and fold. Failed trials have null metrics, with no fallback to older ones."""
    folds_df = log_df.where(f"fold_no BETWEEN 0 AND {LOGGED_FOLDS - 1}")
    return union(
        deduplicate_and_split_by_size(
            folds_df, ["search_id"], ["candidate_no", "fold_no"], "trial_id"
        )
    ).selectExpr(
        "search_id",
        "candidate_no",
        "fold_no",
        "trial_id",
        "params.*",
        *(
            f"{finite_or_null(column)} AS {name}"
            for name, column in _METRIC_COLUMNS.items()
        ),
    )


def _summarize_candidates(log_df: DataFrame) -> DataFrame:
    """Return each candidate's parameters, per-fold scores and summary statistics (null unless all folds have a value)."""
    agg_exprs = {name: f"max_by({name}, trial_id)" for name in PARAMETERS}
    for name in _METRIC_COLUMNS:
        if name.endswith("_score"):
            agg_exprs |= {
                f"split{fold}_{name}": f"max(if(fold_no = {fold}, {name}, NULL))"
                for fold in range(LOGGED_FOLDS)
            }
        agg_exprs[f"mean_{name}"] = (
            f"if(count({name}) = {LOGGED_FOLDS}, avg({name}), NULL)"
        )
        agg_exprs[f"std_{name}"] = (
            f"if(count({name}) = {LOGGED_FOLDS}, stddev_pop({name}), NULL)"
        )
    return aggregate(
        _get_latest_trials(log_df), ["search_id", "candidate_no"], **agg_exprs
    )

"""Propensity models that predict user behaviour after a cutoff date from activity up to it.

Models are trained on earlier snapshots whose outcomes were known by the cutoff. Logs after the
cutoff only supply the ground-truth labels used to evaluate the scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.expressions import named_columns
from meterhouse.scratch import stage

TRAINING_WEEKS = 4

# L2 regularisation strength, expressed as a number of training rows; stabilises fits on small samples.
PRIOR_ROWS = 5.0

SCORE_DECIMALS = 6

# Point-in-time user features; ``ago`` is the number of days before the snapshot date.
_FEATURES = {
    "calls": "sum(call_count) FILTER (WHERE ago >= 0)",
    "calls_7d": "sum(call_count) FILTER (WHERE ago BETWEEN 0 AND 6)",
    "calls_30d": "sum(call_count) FILTER (WHERE ago BETWEEN 0 AND 29)",
    "active_days": "count_if(call_count > 0 AND ago >= 0)",
    "active_days_7d": "count_if(call_count > 0 AND ago BETWEEN 0 AND 6)",
    "active_days_14d": "count_if(call_count > 0 AND ago BETWEEN 0 AND 13)",
    "idle_days": "min(ago) FILTER (WHERE call_count > 0 AND ago >= 0)",
    "account_age": "max(ago) FILTER (WHERE ago >= 0)",
    "topups": "sum(topup_count) FILTER (WHERE ago >= 0)",
}


@dataclass(frozen=True)
class PredictionTask:
    """A binary classification task: whether ``happens`` holds over the next ``horizon`` days for ``eligible`` users.

    Both are SQL predicates: ``happens`` over ``calls_ahead`` and ``topups_ahead``, ``eligible`` over the features.
    """

    outcome: str
    score: str
    horizon: int
    eligible: str
    happens: str


CHURN = PredictionTask(
    outcome="churned",
    score="churn_score",
    horizon=14,
    eligible="calls_30d > 0",
    happens="calls_ahead = 0",
)
CONVERSION = PredictionTask(
    outcome="converted",
    score="conversion_score",
    horizon=30,
    eligible="calls > 0 AND topups = 0",
    happens="topups_ahead > 0",
)


def score_users(activity: DataFrame, task: PredictionTask, cutoff: date) -> DataFrame:
    """Return each eligible user's actual outcome and its probability as predicted by logistic regression.

    ``activity`` has one row per day and user. If the training data does not contain both classes,
    no model is fitted and all users get the smoothed base rate.
    """
    examples = stage(_build_labeled_examples(activity, task, cutoff))
    train_df = examples.filter("days_earlier > 0")
    scoring_df = examples.filter("days_earlier = 0")
    num_rows, num_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < num_positives < num_rows:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        # Newton's method (IRLS) converges in a few passes over the data, whereas gradient methods take dozens.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=PRIOR_ROWS / num_rows
        )
        predictions = regression.fit(assembler.transform(train_df)).transform(
            assembler.transform(scoring_df)
        )
    else:
        predictions = scoring_df.withColumn(
            "prediction", F.lit((num_positives + 1) / (num_rows + 2))
        )
    return predictions.select(
        "user_id",
        *named_columns(
            **{
                task.outcome: "label = 1",
                task.score: f"round(prediction, {SCORE_DECIMALS})",
            }
        ),
    )


def evaluate_scores(predictions: DataFrame, task: PredictionTask) -> DataFrame:
    """Return one row with the ROC AUC (ties count as half) and the Brier score.

    Rows are grouped by score first; rounding bounds the number of distinct scores.
    """
    counts_by_score = predictions.groupBy(*named_columns(score=task.score)).agg(
        *named_columns(
            hits=f"count_if({task.outcome})", misses=f"count_if(NOT {task.outcome})"
        )
    )
    ranked = counts_by_score.selectExpr(
        "*", "sum(misses) OVER (ORDER BY score) - misses / 2 AS misses_below"
    )
    return ranked.agg(
        *named_columns(
            users="coalesce(sum(hits + misses), 0)",
            positives="coalesce(sum(hits), 0)",
            auc="try_divide(sum(hits * misses_below), double(sum(hits)) * sum(misses))",
            brier_score="sum(hits * pow(1 - score, 2) + misses * pow(score, 2)) / sum(hits + misses)",
        )
    )


def _build_labeled_examples(
    activity: DataFrame, task: PredictionTask, cutoff: date
) -> DataFrame:
    """Build each eligible user's features and label as of the cutoff and each earlier training snapshot."""
    offsets = [0, *(task.horizon + 7 * week for week in range(TRAINING_WEEKS))]
    snapshots = activity.withColumn(
        "days_earlier", F.explode(F.lit(offsets))
    ).selectExpr("*", f"datediff(DATE '{cutoff}', stat_date) - days_earlier AS ago")
    agg_exprs = {
        **_FEATURES,
        "calls_ahead": "sum(call_count) FILTER (WHERE ago < 0)",
        "topups_ahead": "sum(topup_count) FILTER (WHERE ago < 0)",
    }
    return (
        snapshots.filter(f"ago >= {-task.horizon}")
        .groupBy("user_id", "days_earlier")
        .agg(
            *named_columns(
                **{name: f"coalesce({expr}, 0)" for name, expr in agg_exprs.items()}
            )
        )
        .filter(task.eligible)
        .select(
            "user_id",
            "days_earlier",
            *named_columns(
                label=f"double({task.happens})",
                **{name: f"log1p({name})" for name in _FEATURES},
            ),
        )
    )

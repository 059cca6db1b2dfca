"""Predict session payments by logistic regression on first-minute activity and user history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.actions import (
    action_time,
    in_session_timeline,
    action_type_predicates,
    user_id_or_null,
)
from hourlake.functions.clock import MINUTE_MS, epoch_ms
from hourlake.operators.frames import estimate_task_count
from hourlake.operators.salting import with_key_totals
from hourlake.schemas import NO_ID
from hourlake.session import cut_lineage

# Smooth each user's pay rate with a prior of this many pseudo-sessions at this rate.
_PRIOR_SESSIONS = 3
_PRIOR_PAY_RATE = 0.1
# Round away floating-point noise from distributed summation order to keep reruns reproducible.
_WEIGHT_DECIMALS = 6


def score_sessions(
    actions: DataFrame, cutoff: str, observation_ms: int = MINUTE_MS
) -> DataFrame:
    """Return the ``score`` and ``paid`` label for each session starting at or after ``cutoff``.

    The score is the predicted probability of a payment after the observation window (the session's
    first ``observation_ms``). It depends only on that window and on rows before ``cutoff``, so
    ``paid`` can be used to evaluate it.
    """
    sessions = _with_user_pay_rate(
        cut_lineage(_build_session_features(actions, epoch_ms(cutoff), observation_ms))
    )
    features = {
        "actions": F.log1p("row_count"),
        "searches": F.log1p("search_count"),
        "clicks": F.log1p("click_count"),
        "has_ordered": (F.col("order_count") > 0).cast("double"),
        "has_open_order": (F.col("order_count") > F.col("payment_count")).cast(
            "double"
        ),
        "user_record": F.log("user_pay_rate"),
    }
    examples = cut_lineage(
        sessions.withColumns(features).select(
            "session_id", "paid", "training", *features
        )
    )
    score = _fit(examples.filter("training"), list(features))
    return examples.filter(~F.col("training")).select(
        "session_id", "paid", score.alias("score")
    )


def _build_session_features(
    actions: DataFrame, cutoff_ms: int, observation_ms: int
) -> DataFrame:
    """Build observation-window features and a label per session.

    Training sessions use only actions before the cutoff, to prevent leakage.
    """
    action_types = action_type_predicates()
    timeline = actions.filter(in_session_timeline()).withColumns(action_types)
    is_training = F.col("start_ms") < cutoff_ms
    in_window = action_time() - F.col("start_ms") < observation_ms
    return (
        with_key_totals(
            timeline, ["session_id"], F.min(action_time()).alias("start_ms")
        )
        .filter(~is_training | (action_time() < cutoff_ms))
        .groupBy("session_id", is_training.alias("training"))
        .agg(
            F.max(F.col("payment") & ~in_window).alias("paid"),
            F.coalesce(F.min(F.when(in_window, user_id_or_null())), F.lit(NO_ID)).alias(
                "user_id"
            ),
            F.count_if(in_window).alias("row_count"),
            *(
                F.count_if(in_window & F.col(name)).alias(f"{name}_count")
                for name in action_types
            ),
        )
    )


def _with_user_pay_rate(sessions: DataFrame) -> DataFrame:
    """Add ``user_pay_rate``, the smoothed leave-one-out pay rate of the user's training sessions."""
    session_flag = (F.col("training") & (F.col("user_id") != NO_ID)).cast("int")
    paid_flag = session_flag * F.col("paid").cast("int")
    smoothed_sessions = F.col("user_sessions") - session_flag + _PRIOR_SESSIONS
    smoothed_paid = F.col("user_paid") - paid_flag + _PRIOR_SESSIONS * _PRIOR_PAY_RATE
    return with_key_totals(
        sessions,
        ["user_id"],
        F.sum(session_flag).alias("user_sessions"),
        F.sum(paid_flag).alias("user_paid"),
    ).withColumn("user_pay_rate", smoothed_paid / smoothed_sessions)


def _fit(examples: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return a scoring expression over the feature columns."""
    session_count, paid_count = examples.agg(F.count("*"), F.count_if("paid")).first()
    if paid_count in (0, session_count):
        return F.lit((paid_count + 1) / (session_count + 2))
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    labelled = vectors.select("features", F.col("paid").cast("double").alias("label"))
    model = LogisticRegression(regParam=0.001).fit(
        labelled.coalesce(estimate_task_count(session_count))
    )

    log_odds = F.lit(round(model.intercept, _WEIGHT_DECIMALS))
    for name, weight in zip(
        feature_cols, model.coefficients.toArray().tolist(), strict=True
    ):
        log_odds += F.col(name) * round(weight, _WEIGHT_DECIMALS)
    return 1 / (1 + F.exp(-log_odds))

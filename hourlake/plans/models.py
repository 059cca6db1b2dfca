"""Models trained on the data directory's ingested actions. Data from ``cutoff`` onward is held out."""

from pyspark.sql import DataFrame, SparkSession

from hourlake.models.purchase import score_sessions
from hourlake.models.recommendations import recommend
from hourlake.models.segments import segment_users
from hourlake.models.volume import forecast_volume
from hourlake.plans.working import user_actions

CUTOFF = "2024-03-08"


def session_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict each held-out session's payment probability from its first minute."""
    return score_sessions(user_actions(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Recommend ten products to each user that they have not clicked yet."""
    return recommend(user_actions(spark, data_dir), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into three segments by their mix of searches, clicks, orders and payments."""
    return segment_users(user_actions(spark, data_dir))


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-02-26",
    cutoff: str = CUTOFF,
    end: str = "2024-03-11",
) -> DataFrame:
    """Forecast the row count of each held-out hour and flag abnormally low volume."""
    return forecast_volume(user_actions(spark, data_dir), start, cutoff, end)

"""Reports on the data directory's ingested actions."""

from pyspark.sql import DataFrame, SparkSession

from hourlake.plans.working import read_lookup_tables, user_actions
from hourlake.reports import products, sessions, traffic, users
from hourlake.session import save_working_copy


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions by type, distinct users and distinct sessions per hourly partition."""
    return traffic.hourly_traffic(user_actions(spark, data_dir))


def top_search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most searched keywords per day."""
    return traffic.top_keywords(user_actions(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session: user, time span, entry and exit pages, and action counts by type."""
    return sessions.session_summary(user_actions(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per day that reach each funnel stage: search, click, order and payment."""
    return sessions.purchase_funnel(user_actions(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visitors' page-to-page transitions."""
    return sessions.page_transitions(user_actions(spark, data_dir))


def search_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each product click to the most recent preceding search."""
    return sessions.click_attribution(user_actions(spark, data_dir))


def sample_whole_sessions(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of sessions, each with all its rows."""
    return sessions.sample_sessions(user_actions(spark, data_dir), share, seed)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by clicks, orders and payments."""
    return products.top_categories(user_actions(spark, data_dir))


def area_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked products per area, each with its top city by clicks."""
    return products.area_top_products(
        user_actions(spark, data_dir), *read_lookup_tables(spark, data_dir)
    )


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are ordered together, with their lift."""
    return products.find_co_ordered_products(user_actions(spark, data_dir))


def product_click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product by its centrality in visitors' click paths."""
    return products.click_rank(user_actions(spark, data_dir))


def user_retention(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-02-26",
    last_day: str = "2024-03-10",
) -> DataFrame:
    """Count how many users in each daily cohort return on each later day."""
    return users.cohort_retention(user_actions(spark, data_dir), first_day, last_day)


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with thirty or more actions within a minute."""
    return users.detect_burst_users(user_actions(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day's users and estimate daily and weekly active users from the sketches."""
    sketches = users.daily_user_sketches(user_actions(spark, data_dir))
    return users.estimate_active_users(save_working_copy(sketches, "user-sketches"))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by shared sessions."""
    return users.find_linked_accounts(user_actions(spark, data_dir))

"""Event types, filters and readers shared by the behaviour jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktide.functions.columns import all_not_null
from clicktide.sources.tables import BEHAVIOR_EVENTS

# Values of the behavior column. Comparisons require an exact match.
VIEW = "pv"
CART = "cart"
FAVORITE = "fav"
BUY = "buy"


def has_behavior(*behaviors: str) -> Column:
    """Return a predicate that matches rows with any of the given behaviours."""
    return col("behavior").isin(*behaviors)


def filter_views(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return the page views whose timestamp and ``required_cols`` are non-null."""
    return events.where(has_behavior(VIEW) & all_not_null("epoch_s", *required_cols))


def read_views(spark: SparkSession, tables: str, *required_cols: str) -> DataFrame:
    """Read the stored behaviour events and apply ``filter_views``."""
    return filter_views(BEHAVIOR_EVENTS.read(spark, tables), *required_cols)


def read_behavior(spark: SparkSession, tables: str, *required_cols: str) -> DataFrame:
    """Read all stored behaviour events whose timestamp and ``required_cols`` are non-null."""
    return BEHAVIOR_EVENTS.read(spark, tables).where(
        all_not_null("epoch_s", *required_cols)
    )

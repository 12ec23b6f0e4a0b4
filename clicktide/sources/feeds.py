"""Schemas of the comma-separated feeds, and parsing of their lines into typed records.

Feeds have no header or quoting. Lines are split on every comma and extra fields are ignored.
A line is valid if it has every field in the schema and each integer is an optional sign followed
by ASCII digits, within range for its type. Spark's CSV reader is more permissive and cannot report
which field is invalid, so lines are read as text and parsed with column expressions.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    isnull,
    lit,
    split,
    try_element_at,
    when,
)

from clicktide.functions.columns import with_pushdown_barrier
from clicktide.functions.parsing import empty_as_null, parse_integer, strip_blanks
from clicktide.sources import tables


@dataclass(frozen=True)
class Feed:
    """A text feed whose fields are the columns of ``table``, excluding ``seq``."""

    name: str
    table: tables.Table
    trims: bool

    @property
    def fields(self) -> dict[str, str]:
        """Mapping of field name to SQL type, in input order."""
        return {
            name: sql_type
            for name, sql_type in self.table.columns.items()
            if name != "seq"
        }

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse ``line`` into typed columns and add ``bad_field``, which is null for valid rows."""
        raw_df = _split_fields(lines).withColumns(self._texts())
        int_cols = {
            name: parse_integer(name, sql_type) for name, sql_type in self._integers()
        }
        string_cols = [name for name in self.fields if name not in int_cols]
        return raw_df.select(
            *lines.columns, *string_cols, with_pushdown_barrier(**int_cols)
        ).select(
            *lines.columns,
            *(
                name if name in int_cols else empty_as_null(name).alias(name)
                for name in self.fields
            ),
            _first_null_position(map(F.col, self.fields)).alias("bad_field"),
        )

    def bad_field(self) -> Column:
        """Return the one-based position of the first missing or invalid field in a split line."""
        raw_cols = self._texts()
        int_cols = {
            name: parse_integer(raw_cols[name], sql_type)
            for name, sql_type in self._integers()
        }
        return _first_null_position((raw_cols | int_cols).values())

    def reason(self) -> Column:
        """Return the rejection reason for the field at position ``bad_field``."""
        reasons = [
            f"{name} is missing"
            + ("" if sql_type == "string" else f" or no valid {sql_type}")
            for name, sql_type in self.fields.items()
        ]
        return try_element_at(lit(reasons), "bad_field")

    def _texts(self) -> dict[str, Column]:
        raw_cols = {
            name: get("_fields", position) for position, name in enumerate(self.fields)
        }
        return (
            {name: strip_blanks(col) for name, col in raw_cols.items()}
            if self.trims
            else raw_cols
        )

    def _integers(self) -> list[tuple[str, str]]:
        return [field for field in self.fields.items() if field[1] != "string"]


BEHAVIOR_FEED = Feed("behavior", tables.BEHAVIOR_EVENTS, trims=True)
AD_CLICK_FEED = Feed("ad_click", tables.AD_CLICKS, trims=True)
LOGIN_FEED = Feed("login", tables.LOGIN_EVENTS, trims=True)
ORDER_FEED = Feed("order", tables.ORDER_EVENTS, trims=False)
RECEIPT_FEED = Feed("receipt", tables.PAY_RECEIPTS, trims=False)

FEEDS = {
    feed.name: feed
    for feed in (BEHAVIOR_FEED, AD_CLICK_FEED, LOGIN_FEED, ORDER_FEED, RECEIPT_FEED)
}


def is_valid() -> Column:
    """Return a predicate that is true when a parsed line is a valid record."""
    return isnull("bad_field")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid ``feed, line`` rows from any feeds, with ``bad_field`` and ``reason``.

    ``bad_field`` is the one-based position of the first missing field or invalid integer.
    It is null if the feed is unknown.
    """

    def dispatch_by_feed(build_expr: Callable[[Feed], Column]) -> Column:
        return coalesce(
            *(when(F.col("feed") == name, build_expr(FEEDS[name])) for name in FEEDS)
        )

    reason = when(F.col("feed").isin(*FEEDS), dispatch_by_feed(Feed.reason)).otherwise(
        "unknown feed"
    )
    validated = _split_fields(lines).select(
        *lines.columns,
        with_pushdown_barrier(bad_field=dispatch_by_feed(Feed.bad_field)),
    )
    return validated.withColumn("reason", reason).where(F.col("reason").isNotNull())


def _split_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", split("line", ","))


def _first_null_position(cols: Iterable[Column]) -> Column:
    return coalesce(
        *(when(isnull(col), position) for position, col in enumerate(cols, 1))
    )

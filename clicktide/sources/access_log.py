"""Parse web server access logs: ``ip user_id unused dd/MM/yyyy:HH:mm:ss zone method url``.

Lines are split on single spaces, so consecutive spaces produce an empty token. A line is a valid
request if it has a valid timestamp and a non-empty URL. The zone token and any tokens after the
URL are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, split

from clicktide.functions.columns import with_pushdown_barrier, all_not_null
from clicktide.functions.parsing import empty_as_null, parse_log_time, strip_blanks
from clicktide.sources.tables import Table

# Zero-based position of each extracted token.
TOKEN_POSITIONS = {"ip": 0, "user_id": 1, "time": 3, "method": 5, "url": 6}

REQUESTS = Table(
    "requests",
    "seq bigint, ip string, user_id string, epoch_s bigint, method string, url string",
)


def parse_log(lines: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add the columns parsed from ``line``, interpreting its timestamp in ``time_zone``."""
    tokens = lines.withColumn("_tokens", split("line", " ")).withColumns(
        {
            name: strip_blanks(get("_tokens", position))
            for name, position in TOKEN_POSITIONS.items()
        }
    )
    return tokens.select(
        *lines.columns,
        *(empty_as_null(name).alias(name) for name in ("ip", "user_id", "method")),
        with_pushdown_barrier(
            epoch_s=parse_log_time("time", time_zone), url=empty_as_null("url")
        ),
    )


def is_request() -> Column:
    """Return a predicate that is true when a parsed line is a valid request."""
    return all_not_null("epoch_s", "url")


def extract_requests(lines: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Parse batch or streaming log lines and return the valid requests."""
    return parse_log(lines, time_zone).where(is_request()).drop("line")

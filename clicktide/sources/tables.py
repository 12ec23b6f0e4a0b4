"""The shop's event tables and their declared schemas.

``seq`` is a row's arrival order within its feed. All other columns are nullable.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet`` under a base directory."""

    name: str
    schema: str

    @classmethod
    def like(cls, name: str, schema: StructType) -> "Table":
        """Create a table definition from a Spark schema."""
        return cls(
            name, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        )

    @property
    def columns(self) -> dict[str, str]:
        """Column names mapped to their SQL types, in schema order."""
        fields = re.findall(r"(?:^|, )(?:`([^`]+)`|(\w+)) (.+?)(?=, |$)", self.schema)
        return {quoted or unquoted: sql_type for quoted, unquoted, sql_type in fields}

    def path(self, base_dir: str) -> str:
        """Return the table's path under ``base_dir``."""
        return f"{base_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, base_dir: str) -> DataFrame:
        """Read the table using its declared schema."""
        return (
            spark.read.schema(self.schema)
            .parquet(self.path(base_dir))
            .select(*self.columns)
        )


BEHAVIOR_EVENTS = Table(
    "behavior_events",
    "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint",
)
AD_CLICKS = Table(
    "ad_clicks",
    "seq bigint, user_id bigint, ad_id bigint, province string, city string, epoch_s bigint",
)
MARKETING_EVENTS = Table(
    "marketing_events",
    "seq bigint, user_id string, behavior string, channel string, epoch_ms bigint",
)
LOGIN_EVENTS = Table(
    "login_events",
    "seq bigint, user_id bigint, ip string, event_type string, epoch_s bigint",
)
ORDER_EVENTS = Table(
    "order_events",
    "seq bigint, order_id bigint, event_type string, tx_id string, epoch_s bigint",
)
PAY_RECEIPTS = Table(
    "pay_receipts",
    "seq bigint, tx_id string, pay_channel string, epoch_s bigint",
)
ACCESS_LOG = Table("access_log", "seq bigint, line string")
FEED_LINES = Table("feed_lines", "seq bigint, feed string, line string")

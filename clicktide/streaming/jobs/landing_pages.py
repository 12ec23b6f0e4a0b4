"""Landing page and bounce metrics computed from raw web server logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, substring_index

from clicktide.functions.columns import all_not_null
from clicktide.functions.times import utc_day
from clicktide.plans.journeys import SESSION_GAP_S
from clicktide.sources.access_log import is_request, parse_log
from clicktide.sources.tables import Table
from clicktide.streaming.job import DEFAULT_DELAY_S, StreamJob
from clicktide.streaming.text_input import read_text
from clicktide.streaming.visits import group_by_session

REPORT = Table(
    "landing_pages",
    "utc_day date, page string, visits bigint, bounces bigint, requests bigint",
)
REJECTED_LINES = Table("rejected_access_log", "line string")


def landing_pages(
    job: StreamJob,
    log_files: str,
    *,
    gap_s: int = SESSION_GAP_S,
    skipped_endings: str = ".js,.css,.ico,.svg",
    delay_s: int = DEFAULT_DELAY_S,
    zone: str = "UTC",
) -> None:
    """Stream raw log files and aggregate closed sessions into a daily report per landing page.

    Requests are sessionized by IP address, and a single-page session counts as a bounce. A page is
    a URL without its query string. Each micro-batch appends its incremental counts to the report.
    """
    parsed = parse_log(read_text(job, log_files), zone)
    is_valid_request = is_request() & all_not_null("ip")
    job.append(REJECTED_LINES, parsed.where(~is_valid_request))

    requests = parsed.where(is_valid_request).select(
        "ip", "epoch_s", substring_index("url", "?", 1).alias("page")
    )
    for suffix in filter(None, skipped_endings.split(",")):
        requests = requests.where(~col("page").endswith(suffix))
    sessions = group_by_session(job, requests, "ip", gap_s, delay_s).agg(
        F.min(struct("epoch_s", "page")).alias("landing"),
        (F.min("page") == F.max("page")).alias("bounced"),
        count("*").alias("requests"),
    )

    def append_to_report(closed_sessions: DataFrame, batch_id: int) -> None:
        totals = closed_sessions.groupBy(
            utc_day("landing.epoch_s").alias("utc_day"), "landing.page"
        ).agg(
            count("*").alias("visits"),
            count_if("bounced").alias("bounces"),
            F.sum("requests").alias("requests"),
        )
        job.publish(REPORT, totals, batch_id)

    job.each_batch("visits", sessions, append_to_report)


def read_landing_report(job: StreamJob) -> DataFrame:
    """Return totals per day and page from the current output of ``landing_pages``."""
    totals = (F.sum(name).alias(name) for name in ("visits", "bounces", "requests"))
    return job.result(REPORT).groupBy("utc_day", "page").agg(*totals)

"""DuckDB reference queries that define expected job results independently of the Spark code."""

from importlib.resources import files

PACKAGES = ("clicktide.plans", "clicktide.streaming.jobs")


def load_expected_sql(name: str) -> str:
    """Load the query in ``sql/<name>.sql`` from the batch or streaming jobs package."""
    for package in PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return sql_file.read_text(encoding="utf-8")
    raise KeyError(name)

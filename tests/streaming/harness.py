"""Test harness that runs streaming jobs batch by batch, restarting from the checkpoint each time."""

from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicktide.sources.tables import Table
from clicktide.streaming.job import StreamJob
from clicktide.streaming.replay import PRIVATE_CHECKPOINT_SETTINGS
from tests.support import to_arrow_table, collect_sorted_rows

SMALL_STATE_SETTINGS = {
    **PRIVATE_CHECKPOINT_SETTINGS,
    "spark.sql.shuffle.partitions": 2,
}


class Rig:
    """Manage a streaming job's directories. Each run rebuilds the job to simulate a restart."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        define_job: Callable,
        *inputs: Table,
        **job_params,
    ):
        self.spark = spark
        self.folder = folder
        self.inputs = inputs
        self._declare = define_job
        self._parameters = job_params
        self._files = self._rows = 0
        self.keep_late = False
        for table in inputs:
            (folder / table.name).mkdir(parents=True)

    def job(self, **options) -> StreamJob:
        job_dirs = str(self.folder / "output"), str(self.folder / "checkpoint")
        options = {
            "keep_late": self.keep_late,
            "spark_settings": dict(SMALL_STATE_SETTINGS),
            **options,
        }
        job = StreamJob(self.spark, *job_dirs, **options)
        source_dirs = (str(self.folder / table.name) for table in self.inputs)
        self._declare(job, *source_dirs, **self._parameters)
        return job

    def land_table(self, table: Table, rows: pa.Table) -> None:
        self._files += 1
        staging_path = self.folder / f"{self._files:04}.parquet"
        pq.write_table(rows, staging_path)
        staging_path.rename(self.folder / table.name / staging_path.name)

    def land(self, *batches: Sequence[tuple]) -> "Rig":
        """Write one file per input table. Pass rows in arrival order, without ``seq``."""
        for table, rows in zip(self.inputs, batches, strict=True):
            rows_with_seq = [
                (seq, *row) for seq, row in enumerate(rows, self._rows + 1)
            ]
            self._rows += len(rows)
            self.land_table(table, to_arrow_table(table, rows_with_seq))
        return self

    def feed(self, *batches: Sequence[tuple]) -> None:
        """Write and process input files without flushing pending state."""
        self.land(*batches).job().drain()

    def run_side_by_side(self) -> list[StreamingQuery]:
        """Run the job's queries concurrently on the available input, then stop and return them."""
        queries = self.job().start()
        try:
            for query in queries:
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
        return queries

    def written(self, table: Table, *columns: str) -> list[tuple]:
        reader = StreamJob(
            self.spark, str(self.folder / "output"), str(self.folder / "checkpoint")
        )
        return collect_sorted_rows(reader.result(table), *columns)

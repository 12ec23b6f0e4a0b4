"""Sources, sinks, checkpointing and the three run modes of a streaming job."""

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, timestamp_seconds, when
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clicktide.functions.times import CALENDAR_LIMIT_S, MINUTE, floor_to
from clicktide.session import cached, settings, get_unset_defaults
from clicktide.sources import folders
from clicktide.sources.sinks import print_rows, upsert, write_intermediate_data
from clicktide.sources.tables import Table
from clicktide.streaming.carry import ScalarState
from clicktide.streaming.event_time import (
    DUE_COLUMN,
    to_clamped_timestamp,
    add_seconds_clamped,
)

LOG = logging.getLogger(__name__)

DEFAULT_DELAY_S = MINUTE

# Default to off-heap RocksDB state with changelog checkpointing, unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# End of input is signaled by a sentinel row with this flag, timestamped after any possible event.
END_OF_INPUT = "end_of_input"
END_OF_INPUT_S = CALENDAR_LIMIT_S + 2 * 10**11

BatchHandler = Callable[[DataFrame, int], None]


def with_cached_batch(handle: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache its micro-batch, so the batch can be read more than once."""

    def handle_cached(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handle(batch_df, batch_id)

    return handle_cached


class _Query(NamedTuple):
    writer: DataStreamWriter
    settings: Mapping[str, str]


@dataclass
class StreamJob:
    """One or more chained streaming queries that share an output directory and checkpoint.

    A function from ``clicktide.streaming.jobs`` registers the queries. Then ``start`` runs them
    indefinitely, ``drain`` processes the available files, and ``finish`` also flushes all pending
    state. Defining the same job on the same directories resumes it with exactly-once output.
    A job without an ``output`` directory prints its results to the console.

    Events that exceed a job's allowed lateness go to a separate table, ``late_events``. This costs
    an extra copy of the input; set ``keep_late=False`` to avoid it when events cannot be late.
    """

    spark: SparkSession
    output: str | None
    checkpoint: str
    files_per_trigger: int | None = None
    keep_late: bool = True
    spark_settings: dict[str, object] = field(default_factory=dict)
    late_tables: list[Table] = field(default_factory=list, init=False)
    _queries: list[_Query] = field(default_factory=list, init=False, repr=False)
    _inputs: Iterator[int] = field(default_factory=count, init=False, repr=False)

    @property
    def console(self) -> bool:
        """Whether results are printed instead of written."""
        return self.output is None

    def read(self, input_dir: str, table: Table) -> DataFrame:
        """Stream the Parquet files arriving in ``input_dir``, using the table's schema.

        Override this to run the jobs on another kind of source.
        """
        return self.reader().schema(table.schema).parquet(input_dir)

    def reader(self) -> DataStreamReader:
        """Create a stream reader that scans an input directory recursively."""
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if self.files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        return reader

    def with_end_of_input(self, stream: DataFrame) -> DataFrame:
        """Union the stream with the sentinel row that ``finish`` sends to the next registered query.

        The row has only ``END_OF_INPUT`` set. It is read from a directory inside the checkpoint, so
        nothing is ever written to the input.
        """
        signal_dir = self._signal_folder(len(self._queries))
        folders.make_folder(self.spark, signal_dir)
        sentinel = self.spark.readStream.text(signal_dir).select(
            lit(True).alias(END_OF_INPUT)
        )
        return stream.unionByName(sentinel, allowMissingColumns=True)

    def watermarked(
        self, events: DataFrame, delay_s: int, shift_s: int = 0
    ) -> DataFrame:
        """Route late events to a separate table and apply ``with_watermark`` to the rest.

        An event is late if it is more than ``delay_s`` behind the maximum event time of earlier
        micro-batches. Late events from a job's second input go to ``late_events_2``.
        """
        if not self.keep_late:
            return self.with_watermark(events, delay_s, shift_s)
        name = f"late_events_{len(self.late_tables) + 1}".removesuffix("_1")
        late_table = Table.like(name, events.schema)
        max_time_state = ScalarState(self.state_folder(name))
        self.late_tables.append(late_table)

        def route_late_events(batch_df: DataFrame, batch_id: int) -> DataFrame:
            batch_min_s, batch_max_s = batch_df.agg(
                F.min("epoch_s"), F.max("epoch_s")
            ).first()
            [previous_max_s] = max_time_state.raise_to(
                batch_df.sparkSession, batch_id, batch_max_s
            )
            if batch_min_s is None or batch_min_s >= previous_max_s - delay_s:
                return batch_df
            is_late = (col("epoch_s") < previous_max_s - delay_s).eqNullSafe(True)
            self.publish(late_table, batch_df.where(is_late), batch_id)
            LOG.warning(
                "events came later than the allowed delay; they are in %s", name
            )
            return batch_df.where(~is_late)

        on_time_events = self.relay(
            f"not_{name}", events, route_late_events, events.schema
        )
        return self.with_watermark(on_time_events, delay_s, shift_s)

    def with_watermark(
        self, events: DataFrame, delay_s: int, shift_s: int = 0
    ) -> DataFrame:
        """Add the watermark column. Rows up to ``delay_s`` behind the latest are never dropped.

        Rows filtered out downstream still advance the watermark, so a job that selects rare events
        does not stall until the next one arrives. The column is shifted forward by ``shift_s``.
        """
        sentinel_time = timestamp_seconds(lit(END_OF_INPUT_S))
        event_end_time = to_clamped_timestamp(add_seconds_clamped(shift_s + 1))
        due_time = when(col(END_OF_INPUT), sentinel_time).otherwise(event_end_time)
        return (
            self.with_end_of_input(events)
            .withColumn(DUE_COLUMN, due_time)
            .withWatermark(DUE_COLUMN, f"{delay_s + 1} seconds")
            # observe() blocks predicate pushdown, which would move later filters before the watermark.
            .observe(f"input_{next(self._inputs)}", F.count("epoch_s").alias("events"))
            .where(isnull(END_OF_INPUT))
            .drop(END_OF_INPUT)
        )

    def append(self, table: Table, stream: DataFrame) -> None:
        """Register a query that appends ``stream`` to an output table, or prints it."""
        if self.console:
            self.each_batch(table.name, stream, partial(self.publish, table))
            return
        writer = stream.select(*table.columns).writeStream.format("parquet")
        self._add(table.name, writer.option("path", table.path(self.output)))

    def hand_over(self, name: str, stream: DataFrame) -> DataFrame:
        """Register a query that materializes ``stream``, and read it back for downstream queries."""
        path = self.state_folder(name)
        folders.make_folder(self.spark, path)
        self._add(name, stream.writeStream.format("parquet").option("path", path))
        return self.spark.readStream.schema(stream.schema).parquet(path)

    def relay(
        self,
        name: str,
        stream: DataFrame,
        transform: Callable[[DataFrame, int], DataFrame],
        schema: StructType | str,
    ) -> DataFrame:
        """Like ``hand_over``, but apply ``transform(batch_df, batch_id)`` to each micro-batch."""

        @with_cached_batch
        def transform_and_send(batch_df: DataFrame, batch_id: int) -> None:
            self.send(name, transform(batch_df, batch_id), batch_id)

        self.each_batch(name, stream, transform_and_send)
        return self.receive(name, schema)

    def send(self, name: str, batch_df: DataFrame, batch_id: int) -> None:
        """Deliver a micro-batch to the queries that ``receive`` it, atomically and exactly once."""
        staging_dir = self.state_folder(name)
        write_intermediate_data(batch_df, f"{staging_dir}/pending")
        if not folders.exists(self.spark, f"{staging_dir}/sent/{batch_id}"):
            folders.rename(
                self.spark, f"{staging_dir}/pending", f"{staging_dir}/sent/{batch_id}"
            )

    def receive(self, name: str, schema: StructType | str) -> DataFrame:
        """Stream the rows that an upstream query of this job has passed to ``send``."""
        sent_dir = f"{self.state_folder(name)}/sent"
        folders.make_folder(self.spark, sent_dir)
        return self.spark.readStream.schema(schema).parquet(
            sent_dir, recursiveFileLookup=True
        )

    def each_batch(
        self, name: str, stream: DataFrame, handle: BatchHandler, mode: str = "append"
    ) -> None:
        """Register a query that calls ``handle(batch_df, batch_id)`` per batch, including replays.

        Consuming the batch is what executes the query and commits its state. A handler must
        therefore consume every row, and cache the batch if it reads it more than once.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A stateful query disables adaptive query execution, but the handler runs batch plans.
            with settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                handle(batch_df, batch_id)

        # In update mode nothing changes without new rows, and the next batch evicts old state.
        query_settings = NO_EMPTY_BATCHES if mode == "update" else {}
        self._add(
            name,
            stream.writeStream.outputMode(mode).foreachBatch(process_batch),
            query_settings,
        )

    def publish(self, table: Table, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to an output table exactly once, or print it."""
        batch_df = batch_df.select(*table.columns)
        if self.console:
            with cached(batch_df):
                print(f"{table.name}, batch {batch_id}: {batch_df.count()} rows")
                print_rows(batch_df)
            return
        path = f"{table.path(self.output)}/batch={batch_id}"
        if folders.is_write_complete(self.spark, path):
            # A replayed batch must still be consumed so that Spark commits its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            write_intermediate_data(batch_df, path)

    def route(
        self, routes: Mapping[Table, Column], batch_df: DataFrame, batch_id: int
    ) -> None:
        """Publish the rows matching each table's condition, computing the batch only once."""
        with cached(batch_df):
            if batch_df.count() == 0:
                return
            for table, condition in routes.items():
                self.publish(table, batch_df.where(condition), batch_id)

    def upsert_windows(
        self, table: Table, batch_df: DataFrame, batch_id: int, period_s: int
    ) -> None:
        """Upsert a micro-batch into an output table on ``window_end``, or print it.

        The table is partitioned by periods of ``period_s``; only affected partitions are rewritten.
        """
        if self.console:
            self.publish(table, batch_df, batch_id)
            return
        updates = batch_df.select(
            *table.columns, floor_to("window_end", period_s).alias("period")
        )
        journal_path = self.state_folder(f"{table.name}_journal")
        upsert(
            updates,
            table.path(self.output),
            ["window_end"],
            "period",
            journal_path,
            batch_id,
        )

    def result(self, table: Table) -> DataFrame:
        """Read the current contents of an output table."""
        folders.make_folder(self.spark, table.path(self.output))
        return table.read(self.spark, self.output)

    def state_folder(self, name: str) -> str:
        """Return the path for intermediate data under the checkpoint directory."""
        return f"{self.checkpoint}/state/{name}"

    def start(self, trigger_interval: str = "0 seconds") -> list[StreamingQuery]:
        """Start all queries in the background, polling for new files at ``trigger_interval``."""
        return [
            self._start(query, processingTime=trigger_interval)
            for query in self._queries
        ]

    def drain(self) -> None:
        """Process all available files and stop. Open windows remain in the checkpoint."""
        for query in self._queries:
            self._drain(query)

    def finish(self) -> None:
        """Process all available files, signal end of input, and flush all pending state."""
        for query_index, query in enumerate(self._queries):
            if self.files_per_trigger is not None:
                # Drain the backlog first so the sentinel is not processed ahead of pending files.
                self._drain(query)
            folders.write_text_line(
                self.spark, f"{self._signal_folder(query_index)}/signal", END_OF_INPUT
            )
            self._drain(query)

    def _signal_folder(self, query_index: int) -> str:
        return f"{self.checkpoint}/{END_OF_INPUT}/{query_index}"

    def _add(
        self,
        name: str,
        writer: DataStreamWriter,
        query_settings: Mapping[str, str] | None = None,
    ) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.checkpoint}/queries/{name}"
        )
        self._queries.append(_Query(writer, query_settings or {}))

    def _start(self, query: _Query, **trigger: object) -> StreamingQuery:
        defaults = get_unset_defaults(self.spark, STATE_SETTINGS)
        with settings(
            self.spark, {**defaults, **self.spark_settings, **query.settings}
        ):
            return query.writer.trigger(**trigger).start()

    def _drain(self, query: _Query) -> None:
        active_query = self._start(query, availableNow=True)
        try:
            active_query.awaitTermination()
        finally:
            active_query.stop()
        dropped_count = sum(
            operator.numRowsDroppedByWatermark
            for progress in active_query.recentProgress
            for operator in progress.stateOperators
        )
        if dropped_count:
            LOG.warning(
                "at least %d rows came later than the allowed delay and were dropped",
                dropped_count,
            )

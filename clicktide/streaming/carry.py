"""Lightweight state persisted between micro-batches outside Spark's state store.

Writes rotate through a few files or directories, so a batch never overwrites its own input state. A
replayed batch therefore reads the same state as its first attempt, and checkpoint size is bounded.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicktide.sources import folders
from clicktide.sources.sinks import write_intermediate_data
from clicktide.streaming.event_time import BEGINNING_S


@dataclass(frozen=True)
class ScalarState:
    """Integer state, such as an event-time clock, stored in ``folder``. Starts at ``initial``."""

    folder: str
    initial: tuple[int, ...] = (BEGINNING_S,)

    def before(self, spark: SparkSession, batch_id: int) -> tuple[int, ...]:
        """Load the values saved by the previous batch."""
        if batch_id == 0:
            return self.initial
        serialized = folders.read_text_line(
            spark, f"{self.folder}/note-{(batch_id - 1) % 2}"
        )
        return tuple(map(int, serialized.split()))

    def leave(self, spark: SparkSession, batch_id: int, *values: int) -> None:
        """Save ``values`` for the next batch."""
        folders.write_text_line(
            spark, f"{self.folder}/note-{batch_id % 2}", " ".join(map(str, values))
        )

    def raise_to(
        self, spark: SparkSession, batch_id: int, *observed: int | None
    ) -> tuple[int, ...]:
        """Save the element-wise max of previous and observed values, and return the previous ones."""
        previous = self.before(spark, batch_id)
        pairs = zip(previous, observed, strict=True)
        self.leave(
            spark,
            batch_id,
            *(old if new is None else max(old, new) for old, new in pairs),
        )
        return previous


@dataclass(frozen=True)
class BatchState:
    """An event-time clock and state rows, persisted in ``folder`` between micro-batches."""

    folder: str
    schema: StructType | str

    @property
    def _clock_and_slot(self) -> ScalarState:
        return ScalarState(self.folder, (BEGINNING_S, 0))

    def into(self, batch_df: DataFrame, batch_id: int) -> tuple[int, DataFrame]:
        """Load the previous batch's clock and rows, using the session of ``batch_df``."""
        spark = batch_df.sparkSession
        clock_s, slot = self._clock_and_slot.before(spark, batch_id)
        if clock_s == BEGINNING_S:
            folders.make_folder(spark, f"{self.folder}/rows-{slot}")
        return clock_s, spark.read.schema(self.schema).parquet(
            f"{self.folder}/rows-{slot}"
        )

    def leave(self, batch_id: int, clock_s: int, state_df: DataFrame) -> None:
        """Save the clock and state rows for the next batch."""
        spark = state_df.sparkSession
        slot = 1 - self._clock_and_slot.before(spark, batch_id)[1]
        write_intermediate_data(state_df, f"{self.folder}/rows-{slot}")
        self._clock_and_slot.leave(spark, batch_id, clock_s, slot)

    def pass_on(self, spark: SparkSession, batch_id: int) -> None:
        """Propagate the state to the next batch unchanged."""
        self._clock_and_slot.raise_to(spark, batch_id, None, None)


@dataclass(frozen=True)
class RollingBatchState:
    """An incremental ``BatchState``: each batch appends its own rows, so none is written twice.

    Rows are retained until the clock is ``keep_s`` past that of the batch that wrote them. Their
    directory can then be reused by another batch.
    """

    folder: str
    schema: StructType | str
    keep_s: int

    @property
    def _clocks(self) -> ScalarState:
        """The clock value at which each slot directory was written."""
        return ScalarState(self.folder)

    def into(self, batch_df: DataFrame, batch_id: int) -> tuple[int, DataFrame]:
        """Load the latest clock and all unexpired rows, using the session of ``batch_df``."""
        spark = batch_df.sparkSession
        clocks = self._clocks.before(spark, batch_id)
        if max(clocks) == BEGINNING_S:
            folders.make_folder(spark, f"{self.folder}/rows-0")
        paths = [f"{self.folder}/rows-{slot}" for slot in self._live(clocks)]
        return max(clocks), spark.read.schema(self.schema).parquet(*paths)

    def leave(self, batch_id: int, clock_s: int, state_df: DataFrame) -> None:
        """Append ``state_df`` to the state available to subsequent batches."""
        spark = state_df.sparkSession
        clocks = self._clocks.before(spark, batch_id)
        slot = min(set(range(len(clocks) + 1)) - set(self._live(clocks)))
        write_intermediate_data(state_df, f"{self.folder}/rows-{slot}")
        self._clocks.leave(
            spark, batch_id, *clocks[:slot], clock_s, *clocks[slot + 1 :]
        )

    def pass_on(self, spark: SparkSession, batch_id: int) -> None:
        """Propagate the state to the next batch unchanged."""
        self._clocks.leave(spark, batch_id, *self._clocks.before(spark, batch_id))

    def _live(self, clocks: tuple[int, ...]) -> list[int]:
        return [
            slot
            for slot, clock_s in enumerate(clocks)
            if max(clocks) - clock_s < self.keep_s
        ]

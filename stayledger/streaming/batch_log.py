"""An append-only log with exactly-once writes for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayledger.sources.storage import Location
from stayledger.sources.tables import conform_to_schema, empty_table

COMPACT_EVERY = 16

_COMMIT_MARKER = ".done"


class BatchLog:
    """Store each batch in its own Parquet directory, visible to readers only once its commit marker exists.

    Failed attempts are never read and replayed batches are never rewritten. Reading only the batches ``before``
    the current one gives a job the same state on replay as on the first attempt.

    If ``compact`` is given, it is used to merge every 16 batches into one additional directory, then every 16 of
    those, and so on. Even after a million batches, a read scans fewer than a hundred directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._compact = compact

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append the batch unless it is already committed, and return the stored rows."""
        batch_path = self._write_once(batch_id, batch_id, rows)
        first_id = _compaction_start_id(batch_id)
        if self._compact and first_id < batch_id:
            self._write_once(
                first_id,
                batch_id,
                self._compact(self._scan(self._folders(first_id, batch_id))),
            )
        return self._scan([batch_path])

    def write_stateful(self, batch_id: int, rows: DataFrame) -> None:
        """Append a stateful operator's output, evaluating it even on replay because Spark only commits state then."""
        if self._finished(batch_id, batch_id):
            rows.write.format("noop").mode("append").save()
        self.write(batch_id, rows)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an id below ``before``."""
        return self._scan(self._folders(0, self._last_batch(before)))

    def last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch (below ``before``, if given), for logs where every batch is a full snapshot."""
        batch_id = self._last_batch(before)
        return self._scan(self._folders(max(batch_id, 0), batch_id))

    def _write_once(self, first_id: int, last_id: int, rows: DataFrame) -> str:
        if committed_path := self._finished(first_id, last_id):
            return committed_path
        attempt_dir = f"{first_id}-{last_id}/{uuid4().hex}"
        conform_to_schema(rows, self._schema).write.parquet(
            f"{self._root.path}/{attempt_dir}"
        )
        (self._root / (attempt_dir + _COMMIT_MARKER)).touch()
        return f"{self._root.path}/{attempt_dir}"

    def _finished(self, first_id: int, last_id: int) -> str | None:
        range_dir = self._root / f"{first_id}-{last_id}"
        markers = (name for name in range_dir.names() if name.endswith(_COMMIT_MARKER))
        return next(
            (
                f"{range_dir.path}/{name.removesuffix(_COMMIT_MARKER)}"
                for name in markers
            ),
            None,
        )

    def _folders(self, first_id: int, last_id: int) -> list[str]:
        """Return the fewest directories that cover batches ``first_id`` through ``last_id``, inclusive."""
        paths = []
        while last_id >= first_id:
            start_id = _compaction_start_id(last_id)
            if not (
                first_id <= start_id < last_id and self._finished(start_id, last_id)
            ):
                start_id = last_id
            committed_path = self._finished(start_id, last_id)
            if committed_path is None:
                raise FileNotFoundError(
                    f"Batch {last_id} is missing from {self._root.path}"
                )
            paths.append(committed_path)
            last_id = start_id - 1
        return paths

    def _last_batch(self, before: int | None) -> int:
        if before is not None:
            return before - 1
        attempted_ids = sorted(
            (int(name.partition("-")[2]) for name in self._root.names()), reverse=True
        )
        return next(
            (
                batch_id
                for batch_id in attempted_ids
                if self._finished(batch_id, batch_id)
            ),
            -1,
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)


def into_large_files(rows: DataFrame) -> DataFrame:
    """Rebalance partitions to avoid small files. Use this to compact logs that must retain every row."""
    return rows.hint("rebalance")


def _compaction_start_id(batch_id: int) -> int:
    """Return the first id of the largest aligned range of 1, 16, 256, ... batches that ends at ``batch_id``."""
    range_size = 1
    while (batch_id + 1) % (range_size * COMPACT_EVERY) == 0:
        range_size *= COMPACT_EVERY
    return batch_id + 1 - range_size

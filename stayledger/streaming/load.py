"""Load export files into the store as they arrive."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayledger.concurrency import run_concurrently
from stayledger.functions.months import timestamp_literal
from stayledger.jobs.load import split_close_records
from stayledger.operators.exports import (
    apply_load_defaults,
    find_files_with_unknown_properties,
    get_known_property_ids,
    materialize_drop,
    filter_to_files,
    reject_files_with_unknown_properties,
    build_rows_by_table,
    stage_exports,
    build_version_ledger,
    exclude_files,
)
from stayledger.operators.month_blocks import (
    BLOCK_KEY,
    MonthBlocks,
    enable_copartitioned_joins,
)
from stayledger.schemas import (
    CONSOLIDATED,
    COUNT,
    DATASETS,
    DATE,
    FACT_KEY,
    FACT_TABLES,
    FEEDBACKS,
    INPUT_TABLES,
    SERIAL,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from stayledger.sources.close_exports import stream_close_export
from stayledger.sources.dropped_files import FileDrop
from stayledger.sources.folders import LISTING_SCHEMA, list_files
from stayledger.sources.storage import Location
from stayledger.sources.store import PROPERTIES, Store
from stayledger.streaming.batch_log import BatchLog, into_large_files
from stayledger.streaming.job import StreamJob
from stayledger.workspace import NUMERIC_DATA_CODEC, materialize, scratch_folder

Clock = Callable[[], datetime]

_VERDICTS_SCHEMA = StructType(
    [*INPUT_TABLES["export_files"], *build_schema(verdict=TEXT, record_count=SERIAL)]
)
_PENDING_FEEDBACK_SCHEMA = StructType(
    [
        *build_schema(file_id=SERIAL, modified_at=TIMESTAMP, line_no=COUNT),
        *FEEDBACKS.schema,
    ]
)
_LOAD_LOG_SCHEMA = build_schema(
    loaded_at=TIMESTAMP, table_name=TEXT, month=DATE, inserted=SERIAL, replaced=SERIAL
)
_QUARANTINE_SCHEMA = build_schema(dataset=TEXT, property_id=TEXT, month=DATE)


def _now() -> datetime:
    return datetime.now(UTC)


class _BaseExportLoad(StreamJob):
    """Validate and upsert a stream of files. The result matches a single backfill, regardless of order or batching.

    A valid feedback file that references a property not yet in the store stays pending and is retried with every batch.
    """

    def __init__(self, store: Store, folder: str, clock: Clock):
        super().__init__(store.spark, folder)
        self._store = store.create_tables()
        self._clock = clock
        self._verdicts = BatchLog(
            self.spark, f"{folder}/verdicts", _VERDICTS_SCHEMA, into_large_files
        )
        self._waiting = BatchLog(
            self.spark, f"{folder}/waiting", _PENDING_FEEDBACK_SCHEMA
        )

    @abstractmethod
    def open_files(self, batch: DataFrame, batch_id: int, scratch_dir: str) -> FileDrop:
        """Return the files in the batch that have not been validated yet, along with their lines."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark) as scratch_dir:
            verdicts, close_records, new_feedback = stage_exports(
                self.open_files(batch, batch_id, scratch_dir), scratch_dir
            )

            candidate_feedback = new_feedback.unionByName(
                self._waiting.last(before=batch_id)
            )
            known_property_ids = get_known_property_ids(
                self._store.read(PROPERTIES), close_records
            )
            pending_files = materialize(
                find_files_with_unknown_properties(
                    candidate_feedback, known_property_ids, scratch_dir
                ),
                scratch_dir,
            )

            accepted_feedback = exclude_files(candidate_feedback, pending_files)
            blocks = self._store.blocks_to_rewrite(close_records, accepted_feedback)
            rows_by_table = build_rows_by_table(
                close_records, accepted_feedback, blocks
            )
            if blocks:
                self._store.rewrite_months(rows_by_table, self._clock(), blocks)
            else:
                self._store.upsert_all(rows_by_table, self._clock())
            run_concurrently(
                self.spark,
                lambda: self._waiting.write(
                    batch_id, filter_to_files(candidate_feedback, pending_files)
                ),
                lambda: self._verdicts.write(batch_id, verdicts),
            )

    def result(self) -> DataFrame:
        """Return every file seen so far with its verdict. Pending files are reported as ``unknown_property``."""
        return reject_files_with_unknown_properties(
            self._verdicts.read(), self._waiting.last().select("file_id").distinct()
        )

    def ledger(self) -> DataFrame:
        """Return every version of each export with its verdict and how much of its data remains in the store."""
        return build_version_ledger(
            self.result(), self._store.read("bookings"), self._store.read("feedbacks")
        )


class IncrementalLoad(_BaseExportLoad):
    """Load the files listed in an ``export_files`` stream, reading their contents from the ``lines`` table."""

    tables = ("export_files",)

    def __init__(
        self, store: Store, folder: str, lines: DataFrame, clock: Clock = _now
    ):
        super().__init__(store, folder, clock)
        self._lines = lines

    def open_files(self, batch: DataFrame, batch_id: int, scratch_dir: str) -> FileDrop:
        new_files = batch.dropDuplicates(["file_id"]).join(
            self._verdicts.read(before=batch_id), "file_id", "left_anti"
        )
        return materialize_drop(FileDrop(new_files, self._lines), scratch_dir)


class DropFolderLoad(_BaseExportLoad):
    """Load the files under ``drop_folder``, and reload them whenever an office overwrites them.

    Spark's file source processes each path only once, so each poll appends new file versions to a manifest and the job
    streams that manifest instead.
    """

    def __init__(
        self, store: Store, folder: str, drop_folder: str, clock: Clock = _now
    ):
        super().__init__(store, folder, clock)
        self._drop_folder = drop_folder
        self._manifest = Location(self.spark, f"{folder}/manifest")

    def poll(self) -> None:
        """List the drop folder once, then process new files and any backlog from an earlier run."""
        self._manifest.make_folder()
        seen_files = self.spark.read.schema(LISTING_SCHEMA).parquet(self._manifest.path)
        with scratch_folder(self.spark) as scratch_dir:
            new_files = materialize(
                list_files(self.spark, self._drop_folder).join(
                    seen_files, "file_id", "left_anti"
                ),
                scratch_dir,
            )
            if not new_files.isEmpty():
                into_large_files(new_files).write.mode("append").parquet(
                    self._manifest.path
                )
        self.catch_up(
            self.spark.readStream.schema(LISTING_SCHEMA).parquet(self._manifest.path)
        )

    def open_files(self, batch: DataFrame, batch_id: int, scratch_dir: str) -> FileDrop:
        return FileDrop.snapshot(
            materialize(batch, scratch_dir), self._drop_folder, scratch_dir
        )


class CloseExportLoad(StreamJob):
    """Load the monthly close exports under ``output_dir``, and reload a month whenever it is republished."""

    def __init__(self, store: Store, folder: str, output_dir: str, clock: Clock = _now):
        super().__init__(store.spark, folder)
        self._store = store.create_tables()
        self._output_dir = output_dir
        self._clock = clock
        self._loaded = BatchLog(
            self.spark, f"{folder}/loaded", _LOAD_LOG_SCHEMA, into_large_files
        )
        self._set_aside = BatchLog(
            self.spark, f"{folder}/set_aside", _QUARANTINE_SCHEMA, into_large_files
        )

    def poll(self) -> None:
        """Load everything published since the last poll in a single batch."""
        self.catch_up(
            *(
                stream_close_export(self.spark, self._output_dir, dataset)
                for dataset in DATASETS
            )
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        close_records, feedback = streams
        return close_records.unionByName(feedback, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        now = self._clock()
        with scratch_folder(self.spark) as scratch_dir:
            records = materialize(
                batch.withColumn("line_no", F.monotonically_increasing_id()),
                scratch_dir,
                NUMERIC_DATA_CODEC,
            )
            close_records, feedback = (
                records.filter(F.col("dataset") == dataset.name)
                for dataset in (CONSOLIDATED, FEEDBACKS)
            )
            blocks = MonthBlocks.of(close_records, feedback)
            quarantined_df, rows_by_table = split_close_records(
                self._store,
                apply_load_defaults(close_records),
                feedback,
                scratch_dir,
                blocks,
            )
            # Log the counts before the upsert; otherwise a replayed batch would count its own rows as replaced.
            self._set_aside.write(batch_id, quarantined_df)
            with enable_copartitioned_joins(records.sparkSession):
                self._loaded.write(
                    batch_id,
                    self._counts(rows_by_table, blocks).withColumn(
                        "loaded_at", timestamp_literal(now)
                    ),
                )
            self._store.upsert_months(rows_by_table, now, blocks)

    def result(self) -> DataFrame:
        """Return the ``inserted`` and ``replaced`` row counts for each load, fact table and month."""
        return self._loaded.read()

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows: those with a missing key, and feedback for properties unknown at load time."""
        return self._set_aside.read()

    def _counts(
        self, rows_by_table: dict[str, DataFrame], blocks: MonthBlocks
    ) -> DataFrame:
        def count_upserts(table_name: str) -> DataFrame:
            existing_keys = blocks.gather(
                self._store.read(table_name).select(*FACT_KEY)
            ).withColumn("is_stored", F.lit(True))
            by_month = (
                rows_by_table[table_name]
                .select(*BLOCK_KEY)
                .join(existing_keys, BLOCK_KEY, "left")
                .groupBy("month")
            )
            inserted = F.count_if(F.isnull("is_stored"))
            replaced = F.count("is_stored")
            return by_month.agg(
                inserted.alias("inserted"),
                replaced.alias("replaced"),
                F.lit(table_name).alias("table_name"),
            )

        return reduce(DataFrame.union, map(count_upserts, FACT_TABLES))

"""A keyed, partitioned Parquet table with merge-on-read upserts that write only the changed rows, and only once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stayledger.operators.current import get_latest_rows
from stayledger.operators.merge import get_rows_to_upsert
from stayledger.operators.skew import can_broadcast, estimate_total_bytes
from stayledger.schemas import COUNT
from stayledger.sources.storage import Location
from stayledger.sources.tables import conform_to_schema, empty_table
from stayledger.workspace import NUMERIC_DATA_CODEC, materialize, scratch_folder

COMMIT = "commit_no"
# Changes are compacted into the base once they exceed both this size and this fraction of the affected partitions.
COMPACTION_BYTES = 8 << 20
COMPACTION_RATIO = 1 / 8
# Smaller changes are merged into a single commit once the commit count exceeds this limit.
MAX_COMMITS = 16

_READY_SUFFIX = ".ready"
_SNAPSHOT_SUFFIX = ".whole"
_CURRENT_ROWS_SQL = f"""
SELECT {{columns}} FROM {{base}} base ANTI JOIN {{changes}} changes USING ({{keys}})
UNION ALL
SELECT {{columns}}
FROM (SELECT *, row_number() OVER (PARTITION BY {{keys}} ORDER BY {COMMIT} DESC) AS age FROM {{changes}})
WHERE age = 1
"""


class KeyedTable:
    """A base directory plus numbered commits whose rows override it. Supports only one writer at a time.

    All writes go to a staging directory and are published by renaming, so a failed write leaves the table unchanged.
    Directories replaced by compaction are moved to ``<path>.retired``, which is never read.

    The partition column must be derivable from the key and have low cardinality (e.g. month), because its distinct
    values are collected to the driver.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_column: str,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(dict.fromkeys([*keys, partition_column]))
        self.partition = partition_column
        self.base = Location(spark, path)
        self.changes = Location(spark, f"{self.base.path}.changes")
        self.changes_schema = StructType([*schema, StructField(COMMIT, COUNT)])
        self._staging = Location(spark, f"{self.base.path}.staging")
        self._retired = Location(spark, f"{self.base.path}.retired")

    def open(self) -> None:
        """Create the table if it does not exist and complete any interrupted compaction."""
        self.base.make_folder()
        self.changes.make_folder()
        for staging_dir in self._interrupted_folds():
            self._replace_partitions(staging_dir)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the given partition directory names."""
        base_df, changes_df = self._base_and_changes(partitions)
        if changes_df is None:
            return base_df
        return self.spark.sql(
            self.current_rows_sql("{base}", "{changes}"),
            base=base_df,
            changes=changes_df,
        )

    def read_base(self, partitions: Collection[str]) -> DataFrame:
        """Return the base rows of ``partitions``, ignoring uncompacted changes. They can be counted without a join."""
        return self._base_and_changes(partitions)[0]

    def current_rows_sql(self, base_table: str, changes_table: str) -> str:
        """Build the query used by :meth:`read` for the given table names."""
        columns = ", ".join(self.schema.names)
        keys = ", ".join(self.keys)
        return _CURRENT_ROWS_SQL.format(
            columns=columns, keys=keys, base=base_table, changes=changes_table
        )

    def merge(self, source_df: DataFrame, version: Sequence[str]) -> None:
        """Upsert ``source_df`` and publish immediately. Use when the table need not be published with others."""
        if staging_dir := self.stage_merge(source_df, version):
            self.publish(staging_dir)
            self.compact_if_due()

    def stage_merge(
        self,
        source_df: DataFrame,
        version: Sequence[str],
        preserved_columns: Sequence[str] = (),
        enrich: Callable[
            [DataFrame, DataFrame], DataFrame
        ] = lambda changed_df, existing_df: changed_df,
    ) -> Location | None:
        """Stage the rows changed by upserting ``source_df``. Readers do not see them until :meth:`publish`.

        ``source_df`` must have one row per key. See :func:`stayledger.operators.merge.get_rows_to_upsert` for the
        merge rules. ``enrich`` can post-process the changed rows, and also receives all stored row versions in the
        affected partitions. Only those partitions are read, and they are not shuffled if the source keys are small
        enough to broadcast.
        """
        self.open()
        source_df = conform_to_schema(source_df, self.schema)
        with scratch_folder(self.spark) as scratch_dir:
            if self._partitions_in(self.base):
                source_df = materialize(source_df, scratch_dir)
                keys_df = source_df.select(*self.keys)
                bytes_by_partition = dict(
                    keys_df.groupBy(self._folder_name())
                    .agg(estimate_total_bytes(keys_df))
                    .collect()
                )
                if not bytes_by_partition:
                    return None
                should_broadcast = can_broadcast(sum(bytes_by_partition.values()))
                existing_df, matched_df = self._look_up(
                    F.broadcast(keys_df) if should_broadcast else keys_df,
                    bytes_by_partition.keys(),
                )
            else:
                existing_df = matched_df = empty_table(self.spark, self.schema)
            return self._staged(
                enrich(
                    get_rows_to_upsert(
                        matched_df, source_df, self.keys, version, preserved_columns
                    ),
                    existing_df,
                )
            )

    def stage_changes(self, changed_df: DataFrame) -> Location:
        """Stage inserted and updated rows for :meth:`publish`, without repartitioning them."""
        return self._write(changed_df, self._staging / uuid4().hex)

    def stage_partitions(self, df: DataFrame) -> Location:
        """Stage complete partitions for :meth:`publish` to overwrite. The target partitions must be fully compacted."""
        return self._write(df, self._staging / (uuid4().hex + _SNAPSHOT_SUFFIX))

    def is_folded(self, partitions: Collection[str] | None = None) -> bool:
        """Return whether the table, or just the given partitions, has no uncompacted changes."""
        changed_partitions = self._changed_partitions()
        return (
            not changed_partitions
            if partitions is None
            else changed_partitions.isdisjoint(partitions)
        )

    def publish(self, staging_dir: Location) -> None:
        """Make a staged write visible to readers. This only renames directories."""
        if staging_dir.path.endswith(_SNAPSHOT_SUFFIX):
            self._fold(staging_dir, restated={}, commits=[])
            return
        staged_partitions = self._partitions_in(staging_dir)
        base_partitions = self._partitions_in(self.base)
        for name in staged_partitions - base_partitions:
            (staging_dir / name).move_to(self.base / name)
        if staged_partitions & base_partitions:
            self._commit(staging_dir)
        else:
            staging_dir.remove()

    def compact(self) -> None:
        """Compact all changes into their base partitions so that reads need no join.

        A partition fully restated by a single commit is not rewritten. The commit's directory replaces it instead.
        """
        self.open()
        if not (commits := self._commits()):
            return
        restated = self._restated_partitions(commits)
        self._fold(
            self._staged(self.read(self._changed_partitions() - restated.keys())),
            restated,
            commits,
        )

    def compact_if_due(self) -> None:
        """Compact if the changes exceed the size thresholds, otherwise merge the commits if there are too many."""
        commits = self._commits()
        changes_bytes = self.changes.size()
        partition_sizes = (
            (self.base / name).size() for name in self._changed_partitions()
        )
        if changes_bytes > COMPACTION_BYTES and changes_bytes > COMPACTION_RATIO * sum(
            partition_sizes
        ):
            self.compact()
        elif len(commits) > MAX_COMMITS:
            changes_df = self._scan(
                self.changes, [commit.path for commit in commits], self.changes_schema
            )
            query = self.current_rows_sql("{base}", "{changes}")
            self._commit(
                self._staged(
                    self.spark.sql(query, base=changes_df.limit(0), changes=changes_df)
                )
            )
            self._retire(commits)

    def _restated_partitions(self, commits: Sequence[Location]) -> dict[str, Location]:
        """Return the change directory of each partition that has exactly one commit, covering all of its base keys."""
        dirs_by_partition = defaultdict(list)
        for commit in commits:
            for name in self._partitions_in(commit):
                dirs_by_partition[name].append(commit / name)
        single_commit_dirs = {
            name: change_dirs[0]
            for name, change_dirs in dirs_by_partition.items()
            if len(change_dirs) == 1
        }
        # Skip the key comparison when the changes are much smaller than the base partition.
        candidates = {
            name: change_dir
            for name, change_dir in single_commit_dirs.items()
            if 2 * change_dir.size() > (self.base / name).size()
        }
        if not candidates:
            return {}
        base_df, changes_df = self._base_and_changes(candidates.keys())
        partially_updated_df = (
            base_df.join(changes_df, self.keys, "left_anti")
            .select(self._folder_name())
            .distinct()
        )
        return {
            name: candidates[name]
            for name in candidates.keys()
            - {name for (name,) in partially_updated_df.collect()}
        }

    def _folder_name(self) -> Column:
        return F.concat(
            F.lit(f"{self.partition}="), F.col(self.partition).cast("string")
        )

    def _look_up(
        self, keys_df: DataFrame, partitions: Collection[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return all row versions in ``partitions`` and the current rows for the keys in ``keys_df``.

        Rows are filtered by key before the latest version is selected, which avoids joining the base to the changes.
        """
        base_df, changes_df = self._base_and_changes(partitions)
        if changes_df is None:
            return base_df, base_df.join(keys_df, self.keys, "left_semi")
        versions_df = base_df.withColumn(COMMIT, F.lit(0)).union(changes_df)
        return versions_df, get_latest_rows(
            versions_df.join(keys_df, self.keys, "left_semi"), self.keys, [COMMIT]
        )

    def _base_and_changes(
        self, partitions: Collection[str] | None
    ) -> tuple[DataFrame, DataFrame | None]:
        partition_roots = {
            name: root
            for root in (self.base, *self._interrupted_folds())
            for name in self._partitions_in(root)
        }
        selected_partitions = (
            partition_roots.keys()
            if partitions is None
            else partition_roots.keys() & partitions
        )
        base_dfs = (
            self._scan(
                root,
                [
                    f"{root.path}/{name}"
                    for name in sorted(selected_partitions)
                    if partition_roots[name] is root
                ],
                self.schema,
            )
            for root in dict.fromkeys([self.base, *partition_roots.values()])
        )
        change_paths = [
            f"{commit.path}/{name}"
            for commit in self._commits()
            for name in self._partitions_in(commit) & selected_partitions
        ]
        changes_df = (
            self._scan(self.changes, change_paths, self.changes_schema)
            if change_paths
            else None
        )
        return reduce(DataFrame.union, base_dfs), changes_df

    def _staged(self, df: DataFrame) -> Location:
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        return self.stage_changes(
            conform_to_schema(df, self.schema).hint("rebalance", self.partition)
        )

    def _write(self, df: DataFrame, staging_dir: Location) -> Location:
        conform_to_schema(df, self.schema).write.partitionBy(self.partition).parquet(
            staging_dir.path, compression=NUMERIC_DATA_CODEC
        )
        return staging_dir

    def _fold(
        self,
        staging_dir: Location,
        restated: Mapping[str, Location],
        commits: Sequence[Location],
    ) -> None:
        # Once the marker exists, readers load partitions that have not been moved yet from the staging directory.
        ready_marker = Location(self.spark, staging_dir.path + _READY_SUFFIX)
        ready_marker.touch()
        for name, change_dir in restated.items():
            change_dir.move_to(staging_dir / name)
        self._replace_partitions(staging_dir)
        self._retire(commits)
        ready_marker.remove()
        staging_dir.remove()

    def _commit(self, staging_dir: Location) -> None:
        staging_dir.move_to(
            self.changes / f"{COMMIT}={max(self._commit_numbers(), default=0) + 1}"
        )

    def _replace_partitions(self, staging_dir: Location) -> None:
        staged_partitions = self._partitions_in(staging_dir)
        self._retire(
            [
                self.base / name
                for name in staged_partitions & self._partitions_in(self.base)
            ]
        )
        for name in staged_partitions:
            (staging_dir / name).move_to(self.base / name)

    def _retire(self, folders: Sequence[Location]) -> None:
        """Retire ``folders`` in order. Pass commits oldest first, so any left by a failure still hold the latest rows."""
        for folder in folders:
            self._retired.make_folder()
            folder.move_to(self._retired / uuid4().hex)

    def _commit_numbers(self) -> list[int]:
        return sorted(
            int(name.partition("=")[2])
            for name in self.changes.names()
            if name.startswith(f"{COMMIT}=")
        )

    def _commits(self) -> list[Location]:
        return [
            self.changes / f"{COMMIT}={number}" for number in self._commit_numbers()
        ]

    def _changed_partitions(self) -> set[str]:
        return {
            name for commit in self._commits() for name in self._partitions_in(commit)
        }

    def _interrupted_folds(self) -> list[Location]:
        return [
            self._staging / name.removesuffix(_READY_SUFFIX)
            for name in self._staging.names()
            if name.endswith(_READY_SUFFIX)
        ]

    def _partitions_in(self, folder: Location) -> set[str]:
        return {
            name for name in folder.names() if name.startswith(f"{self.partition}=")
        }

    def _scan(
        self, root: Location, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", root.path)
            .parquet(*paths)
            .select(*schema.names)
        )

from __future__ import annotations

import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from stayledger.operators import components, skew
from stayledger.plans.catalog import QUERY_REGISTRY
from stayledger.session import build_session
from stayledger.workspace import CHECKPOINT_DIR_KEY
from tests.odd_tables import make_edge_case_tables
from tests.support import get_physical_plan, collect_sorted_rows, write_tables

# The tests run thousands of tiny jobs. These settings reduce per-job overhead without affecting query plans.
LOW_OVERHEAD_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn256m -XX:MetaspaceSize=1g -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            **LOW_OVERHEAD_CONF,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def query(spark, tmp_path):
    """Run a named query on the given records and return its sorted rows, optionally selecting columns."""

    def run_query(name: str, *columns: str, **tables) -> list[tuple]:
        return collect_sorted_rows(
            QUERY_REGISTRY[name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_query


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Use the plans for large inputs: disable broadcast joins and partition coalescing, and force graph contraction."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(components, "FINAL_LINKS", 2)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, list[str]]:
    """Capture the physical plan of each partitioned write in a test, keyed by partition column."""
    plans = defaultdict(list)
    original_partition_by = DataFrameWriter.partitionBy

    def capture_plan(writer, column):
        plans[column].append(get_physical_plan(writer._df))
        return original_partition_by(writer, column)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", capture_plan)
    return plans

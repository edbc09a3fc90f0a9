from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import datasets
from winnowry.session import build_session
from winnowry.sources.constants import create_literal_df
from winnowry.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            # For a few rows, compiling code takes longer than interpreting it.
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@contextmanager
def _override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Treat every table as large: nothing is broadcast, partitions stay apart and hot keys are looked for."""
    values = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    with _override_spark_conf(spark, values):
        yield


@pytest.fixture(params=["small", "large"])
def any_scale(request) -> None:
    """Run a test once on the plans for small tables and once on those for large ones."""
    if request.param == "large":
        request.getfixturevalue("at_scale")


@pytest.fixture
def broadcast_limit(spark) -> Iterator[Callable[[int], None]]:
    """Set the bytes up to which a table is broadcast, for the rest of the test."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    with _override_spark_conf(spark, {name: spark.conf.get(name)}):
        yield lambda limit: spark.conf.set(name, limit)


@pytest.fixture
def tiny_splits(spark) -> Iterator[None]:
    """Cut even small files into many splits."""
    with _override_spark_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        yield


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    """Let a few thousand rows be more than the session's tasks should hold."""
    with _override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        yield


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    return lambda rows, schema: create_literal_df(spark, rows, schema)


@pytest.fixture(scope="session")
def data(tmp_path_factory) -> Callable[[str], str]:
    """The folder of a dataset: one that :mod:`tests.datasets` builds, or a scale under ``TEST_DATA_DIR``."""

    @cache
    def folder(name: str) -> str:
        if name in datasets.DATASET_BUILDERS:
            return datasets.write(
                tmp_path_factory.mktemp(name), datasets.DATASET_BUILDERS[name]()
            )
        return str(Path(os.environ["TEST_DATA_DIR"], name))

    return folder


class Outcome(NamedTuple):
    result: DataFrame
    store: TableStore


@pytest.fixture(scope="session")
def run(spark, data, tmp_path_factory) -> Callable[[Callable, str], Outcome]:
    """Run a job on a dataset, once for all the tests that look at what it returns or stores."""

    @cache
    def outcome(job: Callable, dataset: str) -> Outcome:
        output_dir = str(tmp_path_factory.mktemp(job.__name__))
        stores_tables = "output_dir" in job.__annotations__
        result = job(
            spark,
            data(dataset),
            **({"output_dir": output_dir} if stores_tables else {}),
        )
        return Outcome(result, TableStore(spark, output_dir))

    return outcome

"""Test helpers for running queries concurrently, capturing plans and metrics, and simulating job crashes."""

import io
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from farehouse.queries import Query
from farehouse.sources.files import HadoopFileSystem


class QueryResult(NamedTuple):
    frame: DataFrame
    rows: pa.Table


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def run_selected_queries(
    request: pytest.FixtureRequest,
    queries: Mapping[str, Query],
    spark: SparkSession,
    data_dir: str,
) -> dict[str, Future[QueryResult]]:
    """Run the query given by the ``name`` parameter of each selected test that uses the calling fixture.

    Queries run concurrently because on small data most of the time goes to planning, which uses one core per query.
    """
    module_items = (item for item in request.session.items if item.path == request.path)
    query_names = {
        item.callspec.params["name"]
        for item in module_items
        if request.fixturename in item.fixturenames
    }

    def run_query(name: str) -> QueryResult:
        df = queries[name](spark, data_dir)
        return QueryResult(df, df.toArrow())

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in sorted(query_names, reverse=True)
        }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def recorded_writes() -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame written or checkpointed inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet
    original_checkpoint = ClassicDataFrame.checkpoint

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    def record_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        patch.setattr(ClassicDataFrame, "checkpoint", record_and_checkpoint)
        yield plans


def count_shuffled_and_written_rows(
    spark: SparkSession, job: Callable[[], object]
) -> int:
    """Run the job and return its total shuffle write and output records, based on Spark's task metrics."""
    return sum(
        stage.shuffleWriteRecords() + stage.outputRecords()
        for stage in collect_stage_metrics(spark, job)
    )


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run the job and return the metrics for each of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    job()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages may already have been evicted from the status store.
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


@contextmanager
def stopped_before_move(is_fatal: Callable[[str], bool]) -> Iterator[None]:
    """Simulate a crash before any file move whose target matches ``is_fatal``, and assert that the block crashes."""
    original_move = HadoopFileSystem.move

    def move_or_crash(fs: HadoopFileSystem, source: str, target: str) -> None:
        if is_fatal(target):
            raise SimulatedCrash(target)
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HadoopFileSystem, "move", move_or_crash)
        yield

"""Scratch storage for intermediate results. Uses the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tracklore.sources.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the current scope or the application ends."""
    return temporary_folder(
        spark, _get_checkpoint_dir(spark), f"tracklore-{purpose}"
    ).uri


def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> TemporaryFolder:
    """Create a temporary directory under ``parent``, with the same lifetime as a ``scratch_dir``."""
    folder = TemporaryFolder(spark, parent, prefix)
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block. Intended for long-running applications."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate its lineage by writing it to Parquet and reading it back.

    Unlike ``checkpoint()``, this gives downstream plans column pruning, filter pushdown and accurate size
    statistics for broadcast decisions.
    """
    spark = rows.sparkSession
    path = f"{scratch_dir(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently[T](
    spark: SparkSession, jobs: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent jobs concurrently in the current scratch scope to make use of idle task slots."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracklore-"))
    return sc.getCheckpointDir()

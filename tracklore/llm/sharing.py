"""Helpers for broadcasting fitted models and limiting Python worker memory usage."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model, which is deserialized once per Python worker. The caller must bound its size.

    The model's classes are serialized with it, so the library does not need to be installed on executors.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES`` for the rest of the session, unless a limit is already set.

    By default, a batch of texts or tokens can reach tens of megabytes. Each task buffers several input and output
    batches, both in the Python worker and in executor off-heap memory, where they cannot be spilled.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def releasing_memory(task: BatchFunction) -> BatchFunction:
    """Wrap a task to release unused memory to the OS afterwards, since allocators in reused workers retain it."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)

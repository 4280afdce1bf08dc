"""Shared storage for intermediate results and helpers for running Spark actions concurrently.

Intermediate results are written under `spark.checkpoint.dir`, so they survive executor
failures. A `ScratchScope` frees that storage as soon as the job finishes.
"""

import atexit
import operator
import pickle
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelrank.filesystem import ScratchDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS = 5
# Let glibc retain up to 256 MB of freed memory per process. Other allocators ignore these settings.
_MALLOC_ENV = {
    "MALLOC_TRIM_THRESHOLD_": str(2**28),
    "MALLOC_MMAP_THRESHOLD_": str(2**25),
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


class ScratchScope:
    """Context manager that releases its checkpoints, scratch folders and broadcasts on exit.

    Call `keep` on any DataFrame that must outlive the scope.
    """

    def __enter__(self) -> "ScratchScope":
        self._outside, self._own = copy_context(), ExitStack()
        self._token = _cleanup_stack.set(self._own)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _cleanup_stack.reset(self._token)
        self._own.close()

    def keep(self, df: DataFrame) -> DataFrame:
        """Return a checkpoint of `df` owned by the enclosing scope, or the caller if there is none."""
        return self.outside(checkpoint, df)

    def outside(self, func: Callable[..., Result], *args: Any) -> Result:
        """Run `func` in the enclosing context, so this scope does not release its resources."""
        return self._outside.copy().run(func, *args)


def releasing_scratch(job: Callable[..., Result]) -> Callable[..., Result]:
    """Run each call to `job` in its own `ScratchScope`. The job must write all its results out."""

    @wraps(job)
    def wrapper(*args: Any, **kwargs: Any) -> Result:
        with ScratchScope():
            return job(*args, **kwargs)

    return wrapper


def _register_cleanup(callback: Callable[..., Any], *args: Any) -> None:
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(callback, *args)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reelrank-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> ScratchDirectory:
    """Allocate a unique scratch folder under the shared folder."""
    folder = ScratchDirectory(spark, get_shared_folder(spark), purpose)
    _register_cleanup(folder.remove)
    return folder


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast `value`. The caller is responsible for bounding its size."""
    broadcast = spark.sparkContext.broadcast(_SelfContainedPickle(value))
    _register_cleanup(broadcast.destroy)
    return broadcast


class _SelfContainedPickle:
    """Wrapper that unpickles as `value`, even on executors that cannot import its kernel classes."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder and truncate its lineage.

    Upstream shuffle files are removed immediately rather than at the next JVM garbage collection.
    """
    spark = df.sparkSession
    get_shared_folder(spark)
    source_df = df.select("*")
    checkpointed_df = source_df.checkpoint()
    source_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    rdd = checkpointed_df._jdf.queryExecution().analyzed().rdd()
    cleaner = spark._jvm.org.apache.spark.rdd.ReliableRDDCheckpointData
    _register_cleanup(cleaner.cleanCheckpoint, rdd.context(), rdd.id())
    return checkpointed_df


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and collect its row count (`rows`) and the named metrics in the same pass."""
    observed_df, observation = observe(df, **metrics)
    return checkpoint(observed_df), observation.get


def observe(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Observe the row count (`rows`) and the named metrics during the next action on `df`."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        df.observe(observation, count("*").alias("rows"), *metric_columns),
        observation,
    )


class ScratchTable:
    """An intermediate result written as Parquet to a new scratch folder.

    Unlike a checkpoint, it supports column pruning, gives the optimizer accurate size
    statistics, and can be dropped as soon as the job no longer needs it.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self._own_folder = allocate_scratch_folder(spark, "scratch")
        df.write.parquet(self._own_folder.location)
        self.frame = spark.read.schema(df.schema).parquet(self._own_folder.location)

    def drop(self) -> None:
        self._own_folder.remove()

    def __enter__(self) -> DataFrame:
        return self.frame

    def __exit__(self, *exc_info: object) -> None:
        self.drop()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it can be pruned."""
    return spark.createDataFrame([], schema).limit(0)


def get_partition_count(row_count: int, rows_per_partition: int) -> int:
    """Return `row_count / rows_per_partition` rounded up, with a minimum of one partition."""
    return max(1, -(-row_count // rows_per_partition))


def get_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a task count that keeps each task within `rows_per_task` and uses every core."""
    return max(
        spark.sparkContext.defaultParallelism,
        get_partition_count(row_count, rows_per_task),
    )


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int) -> None:
    """Cap Arrow batches sent to Python at roughly `max_bytes` for the rest of the session."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > max_bytes:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", max_bytes)


@contextmanager
def reusing_memory(spark: SparkSession) -> Iterator[None]:
    """Configure Python UDFs defined in this context to retain freed memory for reuse.

    Otherwise the OS reclaims and zeroes the pages of every large temporary array. Values
    set through `spark.executorEnv` are not overridden.
    """
    environment = spark.sparkContext.environment
    added_vars = {
        name: value for name, value in _MALLOC_ENV.items() if name not in environment
    }
    environment.update(added_vars)
    try:
        yield
    finally:
        for name in added_vars:
            environment.pop(name, None)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Larger inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 0 < df.rdd.getNumPartitions() < parallelism
        else df
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item in a thread pool, so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, operator.call, actions)

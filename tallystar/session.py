"""Spark session defaults, shared checkpoint storage, and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join if all dimension partitions are this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Reuse compiled generated code across stages, queries and streaming sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile larger methods, which a long chain of joins can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Clean up checkpoints of finished batches, which would otherwise accumulate in a stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM calls for each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A local session runs many tiny tasks, and each would otherwise zero memory pages of up to 64 MB.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}

# Spark's default size estimate for a relation without statistics.
UNKNOWN_BYTES = 2**63 - 1

_settings_lock = threading.RLock()
# Number of active callers for each (session, setting) pair applied by ``with_defaults``.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default settings, none of which affect query results."""
    builder = SparkSession.builder.appName("tallystar")
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if _is_local(master) else {}
        )
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, holding a lock so only one thread does at a time."""
    with _settings_lock:
        previous_values = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply defaults for unset session settings, and unset them when the last caller exits.

    The defaults are visible to other threads, so they must not affect query results.
    """
    acquired_settings = []
    try:
        with _settings_lock:
            for name, value in settings.items():
                if spark.conf.get(name, None) is None:
                    spark.conf.set(name, value)
                elif not _default_ref_counts[spark, name]:
                    continue
                _default_ref_counts[spark, name] += 1
                acquired_settings.append(name)
        yield
    finally:
        with _settings_lock:
            for name in acquired_settings:
                _default_ref_counts[spark, name] -= 1
                if not _default_ref_counts[spark, name]:
                    del _default_ref_counts[spark, name]
                    spark.conf.unset(name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    It must be configured on a cluster. Only a local session falls back to a temporary directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not _is_local(context.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallystar-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, so that it survives executor loss.

    Upstream shuffle files are then released. Spark would otherwise keep them on the executors'
    disks until its next garbage collection.
    """
    get_shared_folder(frame.sparkSession)
    projected_df = frame.select("*")
    checkpointed_df = projected_df.checkpoint()
    projected_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return _with_bounded_estimate(checkpointed_df)


def run_concurrently[Item, Result](
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int,
) -> list[Result]:
    """Run ``job`` for each item on up to ``at_once`` threads, so small jobs can use idle cores."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile[Result](
    spark: SparkSession, job: Callable[[], Result]
) -> Iterator[Callable[[], Result]]:
    """Run ``job`` in a background thread and yield a function that waits for its result."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(job)).result


def _with_bounded_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate to unknown if it exceeds ``UNKNOWN_BYTES``.

    Spark estimates a join's size as the product of its inputs' sizes, stored as a BigInt. Because
    checkpoints inherit the estimate, it grows on each loop iteration until it exhausts the driver.
    """
    spark = checkpointed_df.sparkSession
    plan = checkpointed_df._jdf.logicalPlan()
    if plan.stats().sizeInBytes() <= UNKNOWN_BYTES:
        return checkpointed_df
    jvm_session = spark._jsparkSession
    scala_option = getattr(spark._jvm, "scala.Option")
    plan_args = (
        plan.output(),
        plan.rdd(),
        plan.outputPartitioning(),
        plan.outputOrdering(),
    )
    stats = scala_option.empty()
    constraints = scala_option.apply(plan.constraints())
    plan = plan.copy(
        *plan_args, plan.isStreaming(), plan.stream(), jvm_session, stats, constraints
    )
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(jvm_session, plan), spark)


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"

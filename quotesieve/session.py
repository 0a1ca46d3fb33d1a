"""Spark session setup, library configuration, and shared directories for intermediate data and default outputs."""

import re
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

PAGES_PER_FILTER = "spark.quotesieve.pagesPerFilter"
ROWS_PER_TASK = "spark.quotesieve.rowsPerTask"
WORK_DIR = "spark.quotesieve.workDir"

_DEFAULT_ROWS_PER_TASK = 500_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps (session, config key) to (original value, reference count).
_active_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_overrides_lock = threading.Lock()


def session_builder(app_name: str = "quotesieve") -> SparkSession.Builder:
    """Return a session builder tuned for the jobs. The settings are optional and do not affect results."""
    return (
        SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
        # Recording the Python call site of every column operation makes plans ten times slower to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Scraped text compresses tenfold, so even a file of a few megabytes is worth splitting across tasks.
        .config("spark.sql.files.openCostInBytes", "1m")
        # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this limit.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        # Long-running streams rely on Spark cleaning up checkpoints that are no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per task for a single group. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


def materialized(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage. The checkpoint survives executor loss."""
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`materialized`, but stage ``df`` as a Parquet table. Suited to the large steps of a batch job.

    Downstream steps benefit from column pruning and accurate size statistics. Upstream shuffle files are
    cleaned up immediately, so peak disk usage is that of the largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = f"{_checkpoint_folder(spark)}/table-{uuid.uuid4().hex}"
    with overriding(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the work directory for a job with no explicit output location."""
    return f"{_work_folder(spark)}/results/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Use only for settings that do not affect results.

    Threads may share a session, so overrides are reference-counted and the last to exit restores the original value.
    """
    key = spark, setting
    with _overrides_lock:
        original_value, ref_count = _active_overrides.get(key) or (
            spark.conf.get(setting),
            0,
        )
        _active_overrides[key] = original_value, ref_count + 1
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _overrides_lock:
            if (ref_count := _active_overrides.pop(key)[1] - 1) > 0:
                _active_overrides[key] = original_value, ref_count
            else:
                spark.conf.set(setting, original_value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python workers to about 2 MB for jobs run in this context. Rows are never split.

    By default, batches of text reach 64 MB. Each is copied several times off-heap and in the worker, and the
    allocators retain that memory, so usage accumulates over the steps of a job.
    """
    return overriding(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Call ``read`` with ``settings`` applied to file listing and splitting, leaving the session config unchanged.

    A source reads its session's config at execution time, which for a stream is long after an :func:`overriding`
    context has exited. The source is therefore created in a cloned session, and the result is bound to ``spark``.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for setting, value in settings.items():
        cloned_session.conf.set(setting, value)
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_cls.ofRows(
            spark._jsparkSession, read(cloned_session)._jdf.logicalPlan()
        ),
        spark,
    )


def _work_folder(spark: SparkSession) -> str:
    """Return ``WORK_DIR`` if set, else a path under the warehouse or, if that is node-local, the checkpoint dir."""
    if configured_dir := spark.conf.get(WORK_DIR, None):
        return configured_dir
    shared_dir = spark.conf.get("spark.sql.warehouse.dir")
    if shared_dir.startswith("file:") and not re.fullmatch(
        r"local(\[.*])?", spark.sparkContext.master
    ):
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not shared_dir:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{shared_dir}/quotesieve"


def _checkpoint_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir`` or, if that is unset, below the work folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None)
            or f"{_work_folder(spark)}/checkpoints"
        )
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()

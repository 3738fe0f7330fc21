"""SparkSession setup, the shared checkpoint directory and helpers for running jobs."""

import os
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps
from urllib.parse import urlsplit

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_STARTUP_CONF = {
    # Every load run plans the same few dozen stages, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Raw text compresses to a few bytes per row in Parquet, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also run in any other session.

    Settings from spark-submit or the cluster defaults take precedence over the runtime tuning.
    """
    builder = SparkSession.builder.appName("revisory").config(
        map=_STARTUP_CONF | dict(overrides or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, so that Spark and Python tasks use the same file system."""
    path = str(path).rstrip("/")
    if urlsplit(path).scheme:
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"Give an absolute path or a URI, not {path!r}")
    return default_fs.rstrip("/") + path


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder, reachable from every executor, that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revisory-"))
        folder = sc.getCheckpointDir()
    folder = qualify_path(spark, folder)
    if folder.startswith("file:") and not _is_local(spark):
        require_mount(spark, folder)
    return folder


@lru_cache(maxsize=8)
def require_mount(spark: SparkSession, folder: str) -> None:
    """Raise unless the driver sees executor writes to a ``file:`` folder, as on a network mount."""
    num_tasks = spark.sparkContext.defaultParallelism
    probe_path = f"{folder}/revisory/probe-{uuid.uuid4().hex}"
    spark.range(num_tasks, numPartitions=num_tasks).write.parquet(probe_path)
    if len(spark.read.schema("id long").parquet(probe_path).inputFiles()) < num_tasks:
        raise RuntimeError(
            f"{folder} is not shared: executors write to disks of their own there"
        )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/revisory/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back, using ``spark`` if given.

    The result survives executor loss. Storing it as Parquet also enables downstream column
    pruning, and lets Spark choose join strategies from its actual size instead of an estimate.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_parallelism(
    df: DataFrame, *keys: str, at_least: int = 0
) -> DataFrame:
    """Repartition small but expensive rows, such as file paths, that AQE would coalesce."""
    spark = df.sparkSession
    # In local mode all cores are available from the start, so extra tasks only add overhead.
    num_tasks = (
        spark.sparkContext.defaultParallelism
        if _is_local(spark)
        else get_parallelism(spark)
    )
    return df.repartition(max(num_tasks, at_least), *keys)


def run_concurrently[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all before returning or raising."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def built_once[F: Callable](build: F) -> F:
    """Memoize a function's column expressions for the lifetime of the SparkContext.

    Building a large expression takes hundreds of JVM calls, which a streaming query would
    otherwise repeat for every micro-batch.
    """
    cached = lru_cache(maxsize=32)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached(SparkContext.getOrCreate(), *args))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)

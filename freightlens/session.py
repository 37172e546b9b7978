"""Spark session helpers: the shared scratch directory, checkpointing, staging and concurrent actions."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.schemas import to_ddl
from freightlens.sources.files import HadoopDirectory

# Recommended Spark configuration. Job results do not depend on any of these settings.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs and micro-batches repeat their query plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "freightlens") -> SparkSession:
    """Get or create a session for the CLI. Master, memory and parallelism come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint directory. Only a local-mode session may
    leave both unset, in which case a temporary directory is created and removed at process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="freightlens-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet to the shared directory and read them back.

    Unlike a checkpoint, the result supports partition and column pruning and has accurate size
    statistics, which Spark uses to choose between a broadcast join and a shuffle join.
    """
    return _write_and_read_back(
        rows, new_scratch_dir(rows.sparkSession, "stage"), partition_by
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the files on context exit so that they do not accumulate across micro-batches."""
    with HadoopDirectory(
        rows.sparkSession, get_shared_dir(rows.sparkSession)
    ).temporary() as temp_dir:
        yield _write_and_read_back(rows, f"{temp_dir}/rows")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action within the context.

    Otherwise the files remain until the next garbage collection, and a job that materializes many steps needs
    disk space for all their shuffles at once. The setting is session-wide while the context is active, so no
    DataFrame object should be executed twice during that time.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from literal rows without requiring a Python worker."""
    records_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    parsed = F.from_json(F.lit(records_json), f"array<struct<{to_ddl(columns)}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))

"""Session settings, shared scratch space, and helpers for reusing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trayline.sources.files import FileStore

S = TypeVar("S")
T = TypeVar("T")

RUNTIME_DEFAULTS = {
    # One location can account for a third of a table. Split skewed join partitions even if that
    # adds a shuffle, including inside cached plans.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
LOCAL_DEFAULTS = {
    # On a local disk, listing folders is faster than launching a Spark job, and opening files is cheap.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.files.openCostInBytes": "512k",
    # Local tasks are cheap, so use several cores to write the many date partitions of even a small table.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.shuffle.partitions": "32",
}
# Artifact isolation gives each session its own class loader and Python workers, so generated code is recompiled and
# warmed up again. Every stream and every write with custom settings uses a separate session, and none adds artifacts.
ARTIFACT_SHARING_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}
STARTUP_DEFAULTS = {
    **ARTIFACT_SHARING_SETTINGS,
    "spark.ui.enabled": "false",
    # Recording a Python call site for every Column makes building a wide plan take seconds.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default cache size of 100, which would force recompilation on each run.
    "spark.sql.codegen.cache.maxEntries": "4000",
}
MAX_CONCURRENT_ACTIONS = 8

_SCOPES: dict[SparkSession, str] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("trayline").config(map=STARTUP_DEFAULTS)
    if master:
        builder = builder.master(master)
    return apply_session_defaults(
        builder.config(map=dict(settings or {})).getOrCreate()
    )


def apply_session_defaults(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the library defaults and ``extra_defaults`` without overriding values already set on the session."""
    defaults = (
        RUNTIME_DEFAULTS | LOCAL_DEFAULTS if is_local(spark) else RUNTIME_DEFAULTS
    )
    for name, value in (defaults | dict(extra_defaults or {})).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def with_settings(rows: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Rebind ``rows`` to a new session so that ``settings`` apply to its plan without affecting concurrent jobs."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    changed_settings = spark.conf.getAll.items() - new_session.conf.getAll.items()
    inherited_settings = {
        name: value for name, value in changed_settings if spark.conf.isModifiable(name)
    }
    for name, value in (
        inherited_settings | ARTIFACT_SHARING_SETTINGS | dict(settings)
    ).items():
        new_session.conf.set(name, value)
    rows.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _get_scratch_root(spark: SparkSession) -> FileStore:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trayline-"))
        root = spark.sparkContext.getCheckpointDir()
    return FileStore(spark, root)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return _get_scratch_root(spark).make_temporary_folder(
        f"trayline-{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scoped_scratch(spark: SparkSession) -> Iterator[None]:
    """Store data materialized through this session object in a temporary folder, deleted when the block exits."""
    with _get_scratch_root(spark).temporary_folder(
        f"trayline-scope-{uuid.uuid4().hex}"
    ) as folder:
        _SCOPES[spark] = folder
        try:
            yield
        finally:
            del _SCOPES[spark]


def materialize(
    rows: DataFrame, settings: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``rows`` to shared scratch space as Parquet, using any ``settings`` given, and read the result back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for choosing between broadcast and shuffle joins.
    """
    spark = rows.sparkSession
    path = f"{_SCOPES.get(spark) or create_scratch_folder(spark, 'step')}/rows-{uuid.uuid4().hex}"
    (with_settings(rows, settings) if settings else rows).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return ``rows`` with an observation attached, and a getter for the metrics collected by its first action.

    The metrics are empty if the optimizer prunes the observed rows from the plan.
    """
    observation = Observation()
    rows = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return rows, cache(
        lambda: observation.get if observation._jo.getRow().size() else {}
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect ``metrics`` during the write, avoiding a second Spark job."""
    rows, get_metrics = observe_metrics(rows, **metrics)
    return materialize(rows), get_metrics()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[S], T], inputs: Iterable[S]
) -> list[T]:
    """Apply ``action`` to each input using :func:`run_concurrently`."""
    return run_concurrently(spark, (partial(action, value) for value in inputs))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)

"""Spark session configuration and the shared directory for checkpoints and intermediate data."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Results do not depend on any of these, so the library also runs in an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Concurrent jobs share one session, and therefore its settings.
_SETTINGS_LOCK = threading.Lock()
# Executors recompile generated code for each session, so reuse sessions through an LRU cache.
_MAX_CACHED_SESSIONS = 16
_sessions_by_settings: dict[tuple, SparkSession] = {}


def build_session(app_name: str) -> SparkSession:
    """Get or create a session, applying the recommended settings unless already configured."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in filter_unset_settings(spark, RECOMMENDED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set in this session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit.

    The settings also affect other jobs in the session. See ``while_opening`` and ``with_settings``.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def while_opening(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any unset settings, under a lock, while opening a reader or a stream."""
    with _SETTINGS_LOCK, using_settings(spark, filter_unset_settings(spark, settings)):
        yield


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Clone the session, including its temporary views, and apply ``settings`` to the clone."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def with_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``rows`` to a cloned session so that ``settings`` do not affect other jobs."""
    spark = rows.sparkSession
    parent_conf = spark._jsparkSession.conf().getAll().toString()
    cache_key = (parent_conf, *settings.items())
    with _SETTINGS_LOCK:
        session = _sessions_by_settings.pop(cache_key, None) or session_with_settings(
            spark, settings
        )
        _sessions_by_settings[cache_key] = session
        if len(_sessions_by_settings) > _MAX_CACHED_SESSIONS:
            del _sessions_by_settings[next(iter(_sessions_by_settings))]
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, rows._jdf.logicalPlan()), session
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="hourlake-")
    if (
        not checkpoint_dir
        or urlsplit(shared_dir).path.rstrip("/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def save_working_copy(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` like ``cut_lineage``, but as a Parquet table that other jobs can read."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    log.info("%s saved in %s", purpose, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

"""Scratch storage for intermediate results, shared across the cluster."""

import atexit
import shutil
import tempfile
from collections import defaultdict
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from duskwatt.sources.folders import Folder

_folders: dict[tuple[str, str], Folder] = {}
_cleanups: dict[str, list[Callable[[], None]]] = defaultdict(list)
_lock = Lock()


def _shared_path(spark: SparkSession) -> str:
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="duskwatt-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _shared_folder(spark: SparkSession) -> Folder:
    with _lock:
        path = _shared_path(spark)
        key = (spark.sparkContext.applicationId, path)
        if key not in _folders:
            _folders[key] = Folder(spark, path)
        return _folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path under `spark.checkpoint.dir`. Only a local session may leave that setting unset."""
    folder = _shared_folder(spark)
    return folder / folder.new_child(f"duskwatt-{label}")


def on_release(spark: SparkSession, cleanup: Callable[[], None]) -> None:
    """Register a callback for `release_scratch` to clean up a resource that references scratch files."""
    _cleanups[spark.sparkContext.applicationId].append(cleanup)


def release_scratch(spark: SparkSession) -> None:
    """Delete the files this process wrote under `scratch_path`, invalidating any DataFrames that read them."""
    for cleanup in _cleanups.pop(spark.sparkContext.applicationId, []):
        cleanup()
    for (app_id, _), folder in list(_folders.items()):
        if app_id == spark.sparkContext.applicationId:
            for name in folder.own_children:
                folder.remove_own_child(name)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner accurate size statistics.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    obs = Observation()
    materialized_df = materialize(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return materialized_df, obs.get["rows"]

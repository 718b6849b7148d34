"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join partitions;
# the session time zone pins date arithmetic on timestamps. The contract table
# has 181 columns: raising the whole-stage code generation limit above that
# keeps its projections compiled instead of interpreted.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.codegen.maxFields": "400",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetmart",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or get) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


SHARED_DIR_CONF = "fleetmart.shared.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their state tables there. A checkpoint folder
    set on the context (``setCheckpointDir``) is used as well. When neither is
    set on a local session (tests, a laptop) a fresh private folder is made
    and registered as the checkpoint folder; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    candidates = [spark.conf.get("spark.checkpoint.dir", None),
                  spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
                  spark.conf.get(SHARED_DIR_CONF, None),
                  spark.sparkContext.getCheckpointDir()]
    base = next((c for c in candidates if c), None)
    if not base:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="fleetmart-")
        spark.conf.set(SHARED_DIR_CONF, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return base


def table_path(spark: SparkSession, name: str, scope: str = "") -> str:
    """A stable location for a job's output table under the shared folder.

    ``scope`` (usually the input folder) keeps tables built from different
    inputs apart, so rerunning a job on the same input overwrites the same
    table and nothing else.
    """
    tag = hashlib.sha1(scope.encode()).hexdigest()[:12] if scope else "default"
    return os.path.join(shared_dir(spark), "fleetmart", tag, name)

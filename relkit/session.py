"""Session helpers: a tuned builder and the shared folder for written state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "relkit",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs expect.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time and splits skewed join partitions; the hot class and the hot lector in
    the service's data rely on that.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``, or else the checkpoint folder
    already set on the context.  Only a local-mode session with neither gets a
    fresh private folder (set as the context's checkpoint folder); a cluster
    session is refused, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or getattr(sc, "_relkit_work_dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running relkit jobs")
        folder = tempfile.mkdtemp(prefix="relkit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    sc._relkit_work_dir = folder
    return folder.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location under the shared folder."""
    return os.path.join(work_dir(spark), "relkit", f"{name}-{uuid.uuid4().hex}")


def ship_package(spark: SparkSession) -> None:
    """Make relkit importable in the Python workers (once per SparkContext).

    Only the Pandas-UDF stages need this; on a cluster where relkit is
    installed on every node the zip is simply unused."""
    import shutil
    sc = spark.sparkContext
    if getattr(sc, "_relkit_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="relkit-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "relkit"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="relkit")
    sc.addPyFile(archive)
    sc._relkit_shipped = True

"""Session settings and shared working folders.

Every job pins the session time zone to UTC: event times are stored and
reported in UTC, and calendar parts must not shift with the cluster's zone.

Jobs that keep state between runs (streams, batch merges, landed tables)
write under the folder the cluster names in ``spark.checkpoint.dir``. That
folder is shared by all executors and survives executor loss. Only a local
session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory). A local-mode session without one gets a fresh temporary
    folder, registered as the session's checkpoint directory; on a cluster a
    missing setting is an error, because a machine-local folder would not be
    visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} must name a shared folder for stateful jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="stayflow-checkpoint-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_KEY, root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return join_path(root, f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Jobs that run Python in tasks (grouped-map and stateful pandas
    functions, the paged API source) reference functions of this package,
    which workers import by name. When the package is not installed on the
    executors, it is zipped once per application and shipped with
    ``addPyFile``.
    """
    import shutil

    import stayflow

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(stayflow.__file__))
    staging = tempfile.mkdtemp(prefix="stayflow-lib-")
    archive = shutil.make_archive(os.path.join(staging, "stayflow"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="stayflow")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)

"""Where jobs keep checkpoints and working files.

Snapshots of the label table, streaming checkpoints and staged output all go
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so they
survive the loss of any executor. A folder is made up only when the session
names none and Spark runs in local mode; on a cluster that is an error,
because a machine-local folder would vanish with the machine.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

from feedroute.paths import FileSystem

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if it is only configured."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach; "
            "jobs keep label snapshots and stream checkpoints there"
        )
    # The setting is fixed once Spark starts, so a local session without one gets a folder
    # through the context instead.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedroute-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root, unique to one job run."""
    return f"{checkpoint_root(spark)}/feedroute/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    User functions run in executor Python processes, which need the package
    that defines them. A zip of it is written to the shared checkpoint folder
    and added with ``addPyFile``; deployments that install the package on
    every executor can skip this by setting ``feedroute.shipPackage=false``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    if spark.conf.get("feedroute.shipPackage", "true").lower() == "false":
        _SHIPPED.add(sc.applicationId)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    dest = work_dir(spark, "pyfiles") + "/feedroute.zip"
    fs = FileSystem(spark, dest)
    fs.write_bytes(dest, buf.getvalue())
    sc.addPyFile(dest)
    _SHIPPED.add(sc.applicationId)

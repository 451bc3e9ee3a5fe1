"""The shared work folder where jobs keep models, exports, stream state and sink tables.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``, so every
executor and a restarted driver see the same files. Only a local-mode session without
that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:  # the setting was made on a running session
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="riskframe-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "checkpoints"))
    return _LOCAL_ROOTS[app]


def work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for one input data folder: ``<root>/riskframe/<version>/<data tag>/<parts...>``.

    Outputs derived from different inputs never share a folder, and a new release never
    resumes streams or reuses models written by an older one.
    """
    from riskframe import __version__

    absolute = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(absolute.rstrip("/"))) or "data"
    tag = f"{name}-{hashlib.sha1(absolute.encode()).hexdigest()[:10]}"
    return os.path.join(shared_root(spark), "riskframe", __version__, tag, *parts)


def run_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A new folder below ``work_dir`` for one run, so that no run replaces what an earlier
    one returned."""
    return work_dir(spark, data_dir, *parts, uuid.uuid4().hex)


def located(spark: SparkSession, path: str):
    """The file system (local, HDFS or object store) that holds a path, and the path on it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    system, place = located(spark, path)
    return system.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, place = located(spark, path)
    return system.exists(place) and system.getFileStatus(place).isDirectory()

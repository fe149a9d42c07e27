"""Where jobs keep checkpoints, tables and other files they create.

Every job that writes takes a fresh folder under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage. Only a local-mode
session without that setting gets a temporary folder of its own, set as its checkpoint
directory so later jobs share it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, set for local sessions if missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its "
            "checkpoints and tables"
        )
    root = tempfile.mkdtemp(prefix="taskstream-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds a path, and the path as that system takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file, on whatever file system holds it."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job; nothing exists there yet."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df, spark: SparkSession, name: str):
    """Write ``df`` as a table in a fresh run folder and read it back.

    Used where several branches of a plan read the same costly intermediate: it is
    computed once, and the lineage is cut at a table on shared storage.
    """
    folder = new_run_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


_SHIPPED: set[int] = set()


def ensure_importable_on_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers that cannot import it, as ``--py-files`` would.

    Checked once per session with a one-element job. A cluster normally has the
    package installed; otherwise a zip of it is written under the checkpoint directory
    (a local folder here) and added to the session.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    # A lambda travels by value, so the probe itself does not need the package.
    probe = sc.parallelize([0], 1).map(lambda _: __import__("importlib.util").util.find_spec("taskstream"))
    if probe.map(lambda spec: spec is not None).first():
        _SHIPPED.add(id(sc))
        return
    folder = new_run_dir(spark, "pyfiles")
    if "://" in folder and not folder.startswith("file:"):
        raise RuntimeError("Python workers cannot import taskstream; install it on the cluster")
    folder = folder.removeprefix("file:")
    os.makedirs(folder)
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(folder, "taskstream.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))

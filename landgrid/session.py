"""Session helpers: shipping the package to Python workers and shared storage.

Jobs that cut lineage or stage a table write under the folder named by the
session's ``spark.checkpoint.dir``, which on a cluster is shared storage.
Only a local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package (``landgrid`` by default) importable on Python workers, once per context."""
    sc = spark.sparkContext
    package_dir = package_dir or os.path.dirname(os.path.abspath(__file__))
    key = (id(sc._jsc), package_dir)
    if key in _SHIPPED:
        return
    zip_dir = tempfile.mkdtemp(prefix="landgrid-pyfiles-")
    zip_path = os.path.join(zip_dir, os.path.basename(package_dir) + ".zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    arc = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, arc)
    sc.addPyFile(zip_path)
    _SHIPPED.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set only where the context has none yet.

    Spark adds a subfolder of its own each time the folder is set, so an
    existing one is returned as it is.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="landgrid-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/landgrid/{name}-{uuid.uuid4().hex[:12]}"


def stored(df, name: str):
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    Later steps read only the columns they need, and a lost executor costs a
    reread instead of the steps before.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df):
    """Round-robin a stored table whose scan gives fewer partitions than the cluster has cores.

    Heavy per-row work (reprojection, exact geometry tests) runs where the
    rows are; a layer stored as one small file would otherwise run it in a
    single task.  Large inputs already split into many partitions and are
    returned unchanged, so this adds no shuffle at scale.  Call it on a plain
    scan: counting the partitions of a joined DataFrame would run the join.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def local_path(path: str) -> str:
    """A path for Python's own file calls: ``file:`` URIs become plain paths.

    Code that opens files from Python (shapefile decoding, archive
    extraction) needs a file system mounted at the same path on every node;
    other URI schemes are refused rather than misread as relative paths.
    """
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path or (":" in path.split("/")[0] and not path.startswith("/")):
        raise ValueError(f"{path} is not on a mounted file system")
    return path


def filesystem(path: str):
    """A PyArrow file system and the path within it, for files opened from Python tasks.

    Plain paths and ``file:`` URIs map to the local file system; other URIs
    (``s3://``, ``hdfs://``, ...) to PyArrow's matching file system, so tasks
    on any node reach the same files without a shared mount.
    """
    from pyarrow import fs as pafs

    if path.startswith("file:") or "://" not in path:
        return pafs.LocalFileSystem(), os.path.abspath(local_path(path))
    return pafs.FileSystem.from_uri(path)

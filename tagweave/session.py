"""Session helpers: a configured SparkSession and a shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tagweave",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a SparkSession set up for annotation jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the session time zone is UTC so day and hour boundaries are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Texts reach tens of thousands of characters; smaller Arrow batches
        # than the default 10,000 rows bound the memory of Python extractors.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4000",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, so the
    files survive the loss of any single executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running "
            "jobs that stage intermediate tables")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the checkpoint root for one run's staging."""
    return f"{checkpoint_root(spark)}/tagweave-{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, so that later steps don't repeat its work."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the checkpoint root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Python UDFs are pickled by reference to their module, so executors need
    the package.  It is zipped once on the driver and distributed with
    ``addPyFile``; nothing is done when the workers already share the
    driver's ``PYTHONPATH`` entry for it.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if not any(os.path.abspath(p) == root for p in paths):
        out_dir = tempfile.mkdtemp(prefix="tagweave-pkg-")
        target = os.path.join(out_dir, "tagweave.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, root))
        spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


_SHIPPED_FOLDERS: set[tuple[str, str]] = set()


def ship_folder(spark: SparkSession, folder: str) -> str:
    """Copy a folder to every worker and return its name there, for ``SparkFiles.get``.

    The folder is a path or URI.  On a cluster Spark sends files but no folders from local disks, so
    such a folder travels as an archive that Spark unpacks.  Other folders need different names.
    """
    import hashlib
    import shutil
    import tempfile

    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    local = uri.getScheme() == "file"
    name = f"folder-{hashlib.sha256(uri.toString().encode()).hexdigest()[:32]}" if local else path.getName()
    if (context.applicationId, uri.toString()) not in _SHIPPED_FOLDERS:
        if local:
            target = f"{tempfile.mkdtemp(prefix='tagweave-folder-')}/{name}"
            context.addArchive(f"{shutil.make_archive(target, 'zip', uri.getPath())}#{name}")
        else:
            context.addFile(uri.toString(), recursive=True)
        _SHIPPED_FOLDERS.add((context.applicationId, uri.toString()))
    return name

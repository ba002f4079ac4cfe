"""Session-level helpers: where jobs keep their outputs and the time zone they assume."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that materialise tables, snapshots or streaming checkpoints write below it, so
    every executor sees the same files and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode every executor runs on this machine, so a local folder is shared.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeloom-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared root, one per call."""
    return "/".join([shared_root(spark), "lakeloom", *parts, uuid.uuid4().hex])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``lakeloom`` importable on executors before a step runs Python code there.

    Zips the installed package once per application and adds it with ``addPyFile``, as
    ``--py-files`` would. The zip goes to the shared root when that is a local path, else to
    the driver's temporary folder, from where Spark serves it to the executors.
    """
    import os
    import tempfile
    import zipfile

    import lakeloom

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(lakeloom.__file__))
    root = shared_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    folder = os.path.join(local, "lakeloom", "pyfiles") if "://" not in local else tempfile.gettempdir()
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"lakeloom-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(target, "w") as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared root and read it back.

    Later steps start from these files, which every executor can reach, and repeat no earlier work.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

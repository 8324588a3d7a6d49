"""Where jobs keep their outputs: under the session's shared checkpoint folder.

Jobs that save models, reports, stream checkpoints or exports write below
``spark.checkpoint.dir``, the folder a cluster shares between driver and
executors.  Nothing here picks a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none, a folder under its warehouse directory (the
    session's own location for stored tables) is set as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def dataset_key(tables_dir: str) -> str:
    """A short stable name for a folder of input tables."""
    where = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    return hashlib.sha1(where.encode("utf-8")).hexdigest()[:12]


RUN_NAMESPACE_CONF = "hepalens.workspace.run"


def output_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Stable output location of a job over one set of input tables.

    Locations carry the library version, so state written by an older version
    (a stream checkpoint, a saved model) is never resumed by a newer one.  A
    session may set ``hepalens.workspace.run`` to keep one run's outputs apart
    from another's.
    """
    from hepalens import __version__

    run = spark.conf.get(RUN_NAMESPACE_CONF, None)
    base = [checkpoint_root(spark), "hepalens", f"v{__version__}"]
    if run:
        base.append(run)
    return "/".join([*base, dataset_key(tables_dir), *parts])


def fresh_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A new, never used output location (one per run)."""
    return output_dir(spark, tables_dir, *parts, uuid.uuid4().hex[:12])


def _files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Size and modification time of every data file of a table, by its path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    listed = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    found = {}
    while listed.hasNext():
        status = listed.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            found[status.getPath().toUri().getPath()] = [int(status.getLen()), int(status.getModificationTime())]
    return found


def state_dir(spark: SparkSession, tables_dir: str, table: str, *parts: str, may_grow: bool = False) -> str:
    """Where a job keeps what it derived from ``table``; a new place once the table was replaced.

    The place is kept while every file the job knew is still there unchanged.
    New files keep it only for jobs that take up additions (``may_grow``), such
    as streams.
    """
    root = output_dir(spark, tables_dir, *parts)
    files = _files(spark, f"{tables_dir}/{table}.parquet")
    jvm = spark.sparkContext._jvm
    known = jvm.org.apache.hadoop.fs.Path(f"{root}/inputs.json")
    fs = known.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = {"place": None, "files": {}}
    if fs.exists(known):
        state = json.loads(spark.read.text(str(known), wholetext=True).first()[0])
    same = all(files.get(name) == stamp for name, stamp in state["files"].items())
    if not state["place"] or not same or (not may_grow and files != state["files"]):
        state["place"] = uuid.uuid4().hex[:12]
    if files != state["files"]:
        out = fs.create(known, True)
        out.write(bytearray(json.dumps({"place": state["place"], "files": files}), "utf-8"))
        out.close()
    return f"{root}/{state['place']}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """True for a table stored as a folder of part files."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def local_path(path: str) -> str:
    """The local file-system path of a ``file:`` URI or plain path."""
    return path[len("file:") :] if path.startswith("file:") else path


def modification_time(spark: SparkSession, path: str) -> int:
    """Last modification time (ms) of a file or folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(hpath).getModificationTime())



def checkpointed(df):
    """``df`` computed once and kept in the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

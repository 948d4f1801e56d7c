"""Where jobs put the tables they write.

Output goes under the shared folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach. A session without that setting gets a fresh local folder only in local mode;
on a cluster the setting is required.
"""

import hashlib
import os
import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from a new local folder only for a local master."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one job run's output, under the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the job ``name`` keeps its output for a data folder; the same path on every run.

    It lies in the folder that ``spark.checkpoint.dir`` names, so other sessions find it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    source = data_dir.rstrip("/")
    return join_path(root, "tillroll", f"{source.rsplit('/', 1)[-1]}-{zlib.crc32(source.encode()):08x}", name)


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path and the path itself, as Spark sees them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def contents_digest(spark: SparkSession, path: str) -> str | None:
    """A digest of the names, sizes and modification times of a file or of all files in a folder;
    None if there is nothing."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Store a short text in a file, in place of what it held."""
    fs, p = hadoop_path(spark, path)
    out = fs.create(p, True)
    out.writeUTF(text)
    out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text that :func:`write_note` stored; None without one."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    note = fs.open(p)
    text = note.readUTF()
    note.close()
    return text


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return fs.exists(p)

"""Session-level helpers: the shared work folder and Hadoop file system access.

Jobs keep tables they create for themselves (staging, quarantine, lineage
iterations, warehouse copies) under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  A local session with
no such setting gets a fresh temporary folder; a cluster session without it is
an error, because a machine-local folder is invisible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for the session if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="rowbridge-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str = "run") -> str:
    """A new, uniquely named folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/rowbridge/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Change settings of the session for the length of a ``with`` block."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def _rename_new(spark: SparkSession, fs, source, target) -> bool:
    """Rename ``source`` unless ``target`` exists; one writer wins, however close they are.

    A local rename replaces its target, so there a hard link, which never does, takes its
    place.  HDFS refuses the rename itself.  On object stores, whose rename is a copy, only
    one writer at a time is safe.
    """
    jvm = spark.sparkContext._jvm
    try:
        if fs.getScheme() == "file":
            jvm.java.nio.file.Files.createLink(*(jvm.java.io.File(p.toUri().getPath()).toPath() for p in (target, source)))
            fs.delete(source, False)
        else:
            none = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(fs.makeQualified(source), fs.makeQualified(target), none)
        return True
    except Py4JJavaError as exc:
        if fs.exists(target):
            fs.delete(source, False)
            return False
        raise exc


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` to a new file at ``path`` atomically; False if it already exists.

    The text goes to a uniquely named sibling first and is renamed into place, so
    readers never see a partial file and two writers cannot both publish.
    """
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return _rename_new(spark, fs, tmp, jpath)

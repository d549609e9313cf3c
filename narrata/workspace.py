"""Shared workspace for fitted models and materialised intermediate tables.

Fitted artefacts (vocabulary, topic model, classifiers) and tables that many
jobs reuse (corpus, annotations, features) are written once under the folder
that the cluster names in ``spark.checkpoint.dir``, keyed by a fingerprint of
the inputs and parameters. Later jobs on the same inputs load them instead of
refitting. Writes go to a unique staging folder first and are published with
a rename, so a lost executor or a crashed job never leaves a half-written
artefact in place.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_SUBDIR = "narrata"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses ``spark.checkpoint.dir`` when the session names one. Only a local
    session without one gets a fresh private folder; a cluster session must
    name a shared folder, because executors on other hosts cannot see a
    machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="narrata-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def file_states(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and modification time of every file under ``path``, by the file's own path."""
    fs, jpath = _hadoop_fs(spark, path)
    states = {}
    if fs.exists(jpath):
        it = fs.listFiles(jpath, True)
        while it.hasNext():
            st = it.next()
            states[st.getPath().toString()] = f"{st.getLen()}:{st.getModificationTime()}"
    return states


def path_signature(spark: SparkSession, path: str) -> str:
    """One text that changes with any file under ``path``."""
    states = file_states(spark, path)
    return "|".join(sorted(f"{file}:{state}" for file, state in states.items())) or f"{path}:missing"


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _hadoop_fs(spark, src)
    _, jdst = _hadoop_fs(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(jsrc, jdst))


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that this library wrote in the same session."""
    fs, jpath = _hadoop_fs(spark, path)
    fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    out = fs.create(jpath, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def code_signature() -> str:
    """Digest of this library's source, so artefacts of older code are never reused.

    The corpus operators in ``llm`` keep nothing here, so changes to them count for nothing.
    """
    global _CODE_SIGNATURE
    if _CODE_SIGNATURE is None:
        import pathlib

        h = hashlib.sha256()
        pkg = pathlib.Path(__file__).resolve().parent
        for f in sorted(f for f in pkg.rglob("*.py") if pkg / "llm" not in f.parents):
            h.update(str(f.relative_to(pkg)).encode("utf-8"))
            h.update(f.read_bytes())
        _CODE_SIGNATURE = h.hexdigest()
    return _CODE_SIGNATURE


_CODE_SIGNATURE: str | None = None


class Workspace:
    """A folder of artefacts derived from one set of inputs and parameters."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(
        cls,
        spark: SparkSession,
        inputs: Iterable[str],
        params: dict | None = None,
        root: str | None = None,
    ) -> Workspace:
        """Workspace keyed by the content signature of ``inputs`` and ``params``."""
        base = root or f"{checkpoint_root(spark)}/{WORKSPACE_SUBDIR}"
        h = hashlib.sha256()
        for p in sorted(inputs):
            h.update(path_signature(spark, p).encode("utf-8"))
        h.update(json.dumps(params or {}, sort_keys=True, default=str).encode("utf-8"))
        h.update(code_signature().encode("utf-8"))
        return cls(spark, f"{base}/{h.hexdigest()[:24]}")

    @classmethod
    def for_stream(cls, spark: SparkSession, name: str, source: str, model: str = "") -> Workspace:
        """Workspace of a stream, the same for every run over ``source`` with the same ``model``.

        Neither new files nor new code change it, so a stream resumes from its checkpoint.
        """
        key = hashlib.sha256(json.dumps([name, source, model]).encode("utf-8")).hexdigest()
        return cls(spark, f"{checkpoint_root(spark)}/{WORKSPACE_SUBDIR}/streams/{name}-{key[:24]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex}"

    def has(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_PUBLISHED")

    def publish(self, staged: str, name: str) -> str:
        """Move a finished staging folder into place; the first publisher wins."""
        write_text(self.spark, f"{staged}/_PUBLISHED", "ok")
        target = self.path(name)
        if not path_exists(self.spark, target):
            rename(self.spark, staged, target)
        return target

    def table(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """Read table ``name``, building and writing it once if absent."""
        if not self.has(name):
            staged = self.staging(name)
            writer = build().write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(staged)
            self.publish(staged, name)
        return self.spark.read.parquet(self.path(name))

    def artefact(self, name: str, build: Callable[[str], None], load: Callable[[str], object]):
        """Load artefact ``name``; if absent, ``build(folder)`` writes it first."""
        if not self.has(name):
            staged = self.staging(name)
            build(staged)
            self.publish(staged, name)
        return load(self.path(name))

    def json(self, name: str, build: Callable[[], dict]) -> dict:
        """A small JSON record, such as the parameters and metrics of a fit."""
        target = f"{self.path(name)}/record.json"
        if not self.has(name):
            staged = self.staging(name)
            write_text(self.spark, f"{staged}/record.json", json.dumps(build(), sort_keys=True))
            self.publish(staged, name)
        return json.loads(read_text(self.spark, target))

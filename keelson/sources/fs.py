"""Small metadata files and renames, done from the Spark driver.

Commit records are a few hundred bytes; writing or reading one through a Spark
job costs a job's scheduling.  They go straight through the Hadoop FileSystem of the
session instead, which works for every storage Spark itself can write to.
This is the only place that reaches into the JVM for file access.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text`` (UTF-8); fails if it already exists."""
    p, fs = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` (file or folder) exists."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its storage scheme, as Spark names the files it reads."""
    p, fs = _fs(spark, path)
    return fs.makeQualified(p).toString()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, sorted; none if it is absent."""
    p, fs = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The text (UTF-8) of a small file."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, creating the target's folder; fails if the target exists."""
    p, fs = _fs(spark, source)
    to, _ = _fs(spark, target)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(p, to):
        raise FileExistsError(f"cannot move {source} to {target}")


def move_contents(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> int:
    """Move the one data file of each source folder to its target path, many at a time.

    All folders lie in one storage.  What files have in common is looked up once, so a
    file costs few calls.  Fails if a target exists or a folder holds several data
    files.  Returns the number of files moved.
    """
    moved, made, moves = 0, set(), iter(moves)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = None

    def place(pair: tuple[str, str]) -> None:
        source, target = pair
        (found,) = [p for p in (s.getPath() for s in fs.listStatus(new_path(source))) if p.getName().startswith("part-")]
        folder, to = target.rsplit("/", 1)[0], new_path(target)
        if folder not in made:
            fs.mkdirs(new_path(folder))
            made.add(folder)
        if fs.exists(to) or not fs.rename(found, to):
            raise FileExistsError(f"cannot move {source} to {target}")

    with ThreadPoolExecutor(max_workers=16) as pool:
        while some := list(islice(moves, 4096)):
            fs = fs or _fs(spark, some[0][0])[1]
            moved += len(list(pool.map(place, some)))
    return moved


def beside(path: str, label: str) -> str:
    """A fresh hidden folder name next to ``path``, on the same storage."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.{label}-{uuid.uuid4().hex[:12]}"


def switch(spark: SparkSession, fresh: str, path: str) -> None:
    """Put the complete folder ``fresh`` in the place of ``path``.

    What ``path`` held moves beside it, to a hidden folder whose name contains
    ``replaced``; its owner removes it when no reader needs it any more.  If
    the switch fails, it moves back.
    """
    new, fs = _fs(spark, fresh)
    to, _ = _fs(spark, path)
    old, _ = _fs(spark, beside(path, "replaced"))
    held = fs.exists(to)
    if held and not fs.rename(to, old):
        raise OSError(f"cannot move {path} aside")
    if not fs.rename(new, to):
        if held:
            fs.rename(old, to)
        raise OSError(f"cannot move {fresh} to {path}")
    spark.catalog.refreshByPath(path)

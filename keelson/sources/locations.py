"""Where jobs put the tables they write for themselves.

Intermediate and staged tables go under the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage.  Each
call gets a fresh folder, so concurrent or repeated runs never collide and
nothing is overwritten in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local-mode session without it
    (a laptop or a test) gets a fresh temporary folder, set as its checkpoint
    folder so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        import tempfile

        root = tempfile.mkdtemp(prefix="keelson-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, unused folder path for a table called ``name``."""
    base = (root or checkpoint_root(spark)).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"

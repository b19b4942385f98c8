"""Files and folders of any file system that Spark writes to, through Hadoop's file system API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The Hadoop path and the file system it lies on."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark._jsc.hadoopConfiguration())


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, in order of name."""
    located, system = _located(spark, pattern)
    return sorted(status.getPath().toString() for status in system.globStatus(located) or [])


class RunLock:
    """Lets one run at a time work on what ``folder`` stands for.

    Every run leaves a file of its own in the folder and then looks for others.
    That needs no atomic operation, so it holds on object stores too: of two runs
    that start at the same moment, at most one goes on, and both may give way. A
    run that was killed leaves its file behind, which the error names. With
    ``take_over`` a run called ``name`` goes on where an earlier one of that name
    was killed, and writes its file anew.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None, take_over: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.own = f"{self.folder}/{name or uuid.uuid4().hex}"
        self.take_over = take_over

    def __enter__(self) -> RunLock:
        located, system = _located(self.spark, self.own)
        if not self.take_over and system.exists(located):
            raise RuntimeError(f"another run holds {self.own}")
        system.create(located, self.take_over).close()
        others = [f for f in matching(self.spark, f"{self.folder}/*") if not f.endswith(located.getName())]
        if others:
            self._release()
            raise RuntimeError(f"another run holds {others[0]}")
        return self

    def __exit__(self, *exc) -> bool:
        self._release()
        return False

    def _release(self) -> None:
        located, system = _located(self.spark, self.own)
        system.delete(located, False)

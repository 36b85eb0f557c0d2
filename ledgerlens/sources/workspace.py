"""Write-once work tables that cut a plan's lineage.

A job with several stages writes an intermediate DataFrame once as Parquet under its own folder and
reads it back, so later stages start from the written table: it is computed once, survives the loss
of executors, and keeps later plans small. The folder lies under the session's checkpoint folder
unless the caller names one. A workspace can have SQL settings under which its tables are computed.

A workspace that resumes takes up the tables that a stopped run finished in the same folder. Its folder must
therefore be named by everything that the tables depend on (see `inputs_digest`).
"""

from __future__ import annotations

import hashlib
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import session_settings, work_dir


@cache
def _code() -> str:
    """A digest of this package's modules: tables that other code wrote are not taken up."""
    root = Path(__file__).parents[1]
    files = sorted(root.rglob("*.py")) if root.is_dir() else []
    return hashlib.sha256(b"".join(f.read_bytes() for f in files)).hexdigest() if files else uuid.uuid4().hex


def inputs_digest(spark: SparkSession, *inputs) -> str:
    """A name for the tables that this code makes from `inputs`, given as values whose text tells them apart."""
    return hashlib.sha256(repr((_code(), spark.version, inputs)).encode()).hexdigest()[:24]


class Workspace:
    def __init__(self, spark: SparkSession, root: str | None = None, purpose: str = "work", conf: dict[str, str] | None = None,
                 resumes: bool = False):
        self.spark = spark
        self.root = root or work_dir(spark, purpose)
        self.conf = conf or {}
        self.resumes = resumes
        self._n = 0

    def path(self, name: str) -> str:
        self._n += 1
        return f"{self.root}/{self._n:04d}-{name}"

    def _finished(self, path: str) -> str | None:
        """The folder under `path` that an earlier run wrote to its end, if there is one."""
        sc = self.spark.sparkContext
        marker = sc._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
        found = marker.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(marker)
        return found[0].getPath().getParent().toString() if found else None

    def stash(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` once and return a DataFrame reading the written table."""
        path = self.path(name)
        if self.resumes:
            finished = self._finished(path)
            if finished:
                return self.spark.read.schema(df.schema).parquet(finished)
            path = f"{path}/{uuid.uuid4().hex[:12]}"  # an unfinished table of a stopped run stays beside it
        with session_settings(self.spark, self.conf):
            df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def workspace_for(df: DataFrame, workspace: Workspace | None, purpose: str) -> Workspace:
    return workspace if workspace is not None else Workspace(df.sparkSession, purpose=purpose)

"""Published table sets: readers see all tables of a run, or those of the run before.

Each run writes its tables to a folder of its own below `root/runs`.  Only when all are there does a commit record with the next number
appear in `root/commits`, by one rename; it names the run's tables and their row counts.  Readers follow the newest record.  So a rerun
replaces every table at once, and a run that stops half-way changes nothing.  Folders of earlier runs stay until their owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_checkpoint_dir

TABLES_AT_ONCE = 4


class Folder:
    """The few file calls that tables in parts need, by Hadoop's file system, so that shared and object stores work alike."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm, self.path = spark._jvm, path.rstrip("/")
        self.files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}".rstrip("/"))

    def names(self) -> list[str]:
        return sorted(f.getPath().getName() for f in self.files.listStatus(self._at(""))) if self.files.exists(self._at("")) else []

    def add(self, name: str, text: str) -> None:
        """Let a file appear whole; fail where another has the name."""
        draft = f".draft-{uuid.uuid4().hex}"
        out = self.files.create(self._at(draft), False)
        out.write(bytearray(text.encode()))
        out.close()
        if self.files.exists(self._at(name)) or not self.files.rename(self._at(draft), self._at(name)):
            raise RuntimeError(f"another run has published {name} in the meantime; run again")


def shared_folder(spark: SparkSession, name: str) -> str:
    """Where a job publishes if its caller names no folder: below the cluster's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}"


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, worked out once and read back from a table below the shared checkpoint folder.

    Parquet takes a fraction of a checkpoint's space, and later steps read only the columns that they need."""
    spark = rows.sparkSession
    path = shared_folder(spark, f"rows-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def commits(spark: SparkSession, root: str) -> list[str]:
    return [n for n in Folder(spark, f"{root}/commits").names() if n.endswith(".json") and not n.startswith(".")]


def published_tables(spark: SparkSession, root: str) -> dict[str, dict]:
    """Path and row count of each table of the newest complete run; empty before the first."""
    done = commits(spark, root)
    return json.loads(spark.read.text(f"{root}/commits/{done[-1]}", wholetext=True).first()[0]) if done else {}


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(published_tables(spark, root)[name]["path"])


def publish_tables(spark: SparkSession, root: str, tables: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Write all tables, each made by its function, then commit them together.  Returns table_name and row_count, as read back."""
    run = f"{root}/runs/{uuid.uuid4().hex}"

    def write(name: str, make: Callable[[], DataFrame]) -> dict:
        path = f"{run}/{name}"
        make().write.parquet(path)
        return {"path": path, "rows": spark.read.parquet(path).count()}

    number = int(done[-1].split(".")[0]) + 1 if (done := commits(spark, root)) else 1
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        writes = {name: pool.submit(inheritable_thread_target(spark)(write), name, make) for name, make in tables.items()}
        record = {name: w.result() for name, w in writes.items()}
    Folder(spark, f"{root}/commits").add(f"{number:012d}.json", json.dumps(record))
    return spark.createDataFrame([(name, r["rows"]) for name, r in record.items()], "table_name string, row_count long")

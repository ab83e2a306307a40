"""Tables that change by whole, committed steps.

Spark's file writes are not atomic as a whole: a job that dies can leave a
half-written folder, and an overwrite deletes the old data before the new
data exists. Jobs that update a table repeatedly (incremental loads, merges,
streaming sinks, republished reports) therefore never rewrite a folder in
place. Each step writes its data to a new, uniquely named folder and then
appends a small commit record naming it. Readers see only data that a commit
record names, so a step that dies midway changes nothing, and a rerun starts
from the last commit. The folder must be shared by all executors.

Records are numbered. A record is written in full under a name of its own and then
put in the place of its number in one step, which fails if the place is taken. So of
two writers that start from the same state one commits, and the other is told and
redoes its step on the new state; a writer that stalls or dies before that step has
committed nothing. This needs a file system that renames in one step and never onto
an existing file, as local disks and HDFS do. On object stores that copy instead,
let only one job at a time write to a table.

Every ``PAGE`` commits, the records since the last page are copied into one file, so
that a table that has changed for months is still opened by reading few files.

Superseded folders stay on disk until the owner prunes them; this code never
deletes anything.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

T_ = TypeVar("T_")

PAGE = 100


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``, shared by the
    driver and every executor."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that every executor shares")
    return folder.rstrip("/")


def unique_name(prefix: str = "") -> str:
    """A name that sorts by creation time and never repeats."""
    return f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a new shared folder and read back, so that later steps
    read the same rows instead of computing them again."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/periodlens/{name}/{unique_name()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _file_name(seq: int) -> str:
    return f"{seq:012d}.json"


class CommitConflict(Exception):
    """Another writer committed since this one read the state."""


class CommitLog:
    """An append-only list of JSON records, one file per record, and pages that
    repeat many of them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.pages = f"{self.folder}.pages"

    def _read(self, folder: str, after: int = 0) -> dict[int, dict]:
        """The records in the files of ``folder`` with numbers over ``after``."""
        try:
            files = self.spark.read.text(folder)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        if after:
            files = files.where(F.col("_metadata.file_name") > _file_name(after))
        return {record["seq"]: record for record in (json.loads(row.value) for row in files.collect())}

    def records(self) -> list[dict]:
        """Committed records in commit order."""
        # A page begins where one that its writer saw ends, so together they have no gap.
        found = self._read(self.pages)
        found |= self._read(self.folder, max(found, default=0))
        return [found[seq] for seq in sorted(found)]

    def last(self) -> dict | None:
        recs = self.records()
        return recs[-1] if recs else None

    def append_after(self, last: dict | None, record: dict) -> dict:
        """Commit ``record`` as the successor of ``last``; raise
        :class:`CommitConflict` if ``last`` has one already."""
        rec = {**record, "seq": last["seq"] + 1 if last else 1}
        if not self._put(self.folder, [rec]):
            raise CommitConflict(f"{self.folder}/{_file_name(rec['seq'])}")
        if rec["seq"] % PAGE == 0:
            paged = max(self._read(self.pages), default=0)
            self._put(self.pages, [r for r in self.records() if paged < r["seq"] <= rec["seq"]])
        return rec

    def _put(self, folder: str, records: list[dict]) -> bool:
        """Write ``records`` to one file, named by the last one's number, in one
        step; False if that file exists."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        path = hadoop.Path(f"{folder}/{_file_name(records[-1]['seq'])}")
        pending = hadoop.Path(f"{self.folder}.pending/{unique_name()}.json")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        files.mkdirs(path.getParent())
        out = files.create(pending, False)
        out.write(bytearray("\n".join(json.dumps(record, default=str) for record in records).encode()))
        out.close()
        try:
            if files.getScheme() == "file":  # Hadoop's rename of local files replaces others
                os.link(pending.toUri().getPath(), path.toUri().getPath())
                files.delete(pending, False)
            elif not files.rename(pending, path):
                raise FileExistsError(str(path))
        except (FileExistsError, Py4JJavaError):
            taken = files.exists(path)
            files.delete(pending, False)
            if taken:
                return False
            raise
        return True

    def append(self, record: dict) -> dict:
        """Commit ``record``, which depends on no other, with the next number."""
        while True:
            try:
                return self.append_after(self.last(), record)
            except CommitConflict:
                time.sleep(0.1)


@dataclass
class SnapshotTable:
    """A table replaced as a whole on each commit; readers see the latest."""

    spark: SparkSession
    root: str
    schema: T.StructType

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/_commits")

    def latest(self) -> dict | None:
        return self.log.last()

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self, record: dict | None = None) -> DataFrame:
        """The state of ``record``, the latest if None."""
        record = record if record is not None else self.latest()
        if record is None:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/snapshots/{record['data']}")

    def commit(self, df: DataFrame, last: dict | None, **meta) -> dict:
        """Make ``df`` the next state. It was built from the state of the record
        ``last``; if that is no longer the latest, raise CommitConflict."""
        name = unique_name("s")
        df.write.mode("errorifexists").parquet(f"{self.root}/snapshots/{name}")
        return self.log.append_after(last, {"data": name, **meta})


def until_committed(step: Callable[[], T_]) -> T_:
    """Run ``step``, which reads a state and commits its successor; run it again
    for as long as other writers come first."""
    while True:
        try:
            return step()
        except CommitConflict:
            time.sleep(0.1)

"""Small building blocks for tables kept as Parquet folders.

``VersionedTable`` replaces a whole table without ever exposing a half-written one: each
version is written to its own folder, and only after that write has committed is a row
appended to the table's commit log. Readers take the newest logged version, so a failed write
leaves the previous version current. ``ProgressLog`` records per-day job steps the same way.
Both logs are folders of small JSON files, each of which appears whole.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.plans.files import SharedFiles

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.StringType()),
])

PROGRESS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("recorded_at", T.StringType()),
])


def _now() -> str:
    return _dt.datetime.now(_dt.timezone.utc).isoformat()


def read_or_none(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "parquet") -> DataFrame | None:
    """Read a folder with a fixed schema, or return None when it does not exist yet."""
    try:
        # A missing path fails here, when the relation is resolved, without running a job.
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


class VersionedTable:
    """A table replaced whole, version by version, with a commit log.

    Writers are assumed to be one at a time (one job per table), so the object remembers the
    version it last read or committed instead of re-reading the log.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 initial_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.initial_path = initial_path
        self._current: tuple[int, str | None] | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> DataFrame | None:
        return read_or_none(self.spark, self.log_path, LOG_SCHEMA, "json")

    def current(self) -> tuple[int, str | None]:
        """The newest committed version and its folder; version 0 is the initial table."""
        if self._current is None:
            self._current = 0, self.initial_path
            log = self._log()
            if log is not None:
                last = log.orderBy(F.desc("version")).limit(1).collect()
                if last:
                    self._current = last[0]["version"], last[0]["path"]
        return self._current

    def read(self) -> DataFrame:
        _, path = self.current()
        columns = [f.name for f in self.schema.fields]
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path).select(*columns)

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and commit it. ``df`` may read the current version:
        the new version goes to a new folder, so nothing is overwritten while being read."""
        version, _ = self.current()
        version += 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(path)
        return self.commit(path)

    def commit(self, path: str) -> int:
        """Make a finished folder the table's next version."""
        version = self.current()[0] + 1
        entry = {"version": version, "path": path, "committed_at": _now()}
        SharedFiles(self.spark).write_text(self.log_path, f"{version:06d}-{uuid.uuid4().hex[:8]}.json", json.dumps(entry) + "\n")
        self._current = version, path
        return version


class ProgressLog:
    """Per-day steps of a multi-day job, appended as they complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def record(self, rows: Iterable[tuple]) -> None:
        """Append ``(day, step, status, detail)`` rows, all together."""
        run, now = uuid.uuid4().hex, _now()
        lines = [json.dumps({"run_id": run, "day": str(day), "step": step, "status": status, "detail": detail, "recorded_at": now})
                 for day, step, status, detail in rows]
        if lines:
            SharedFiles(self.spark).write_text(self.path, f"{run}.json", "\n".join(lines) + "\n")

    def record_one(self, day, step: str, status: str, detail: str | None = None) -> None:
        self.record([(day, step, status, detail)])

    def read(self) -> DataFrame:
        log = read_or_none(self.spark, self.path, PROGRESS_SCHEMA, "json")
        if log is None:
            return self.spark.createDataFrame([], PROGRESS_SCHEMA)
        return log

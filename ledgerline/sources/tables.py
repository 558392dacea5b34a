"""Reading ledger tables and writing them atomically.

Plain Parquet has no transactions: an overwrite deletes before it writes, and a write
stopped half way leaves half a table. ``Warehouse`` keeps each table as a set of data
folders named in a small append-only commit log (a JSON table written by Spark). A write
first fills a new folder, then commits it with one log entry; readers only see committed
folders. An overwrite therefore replaces a table whole or not at all, a stopped write can
simply be repeated, and a table can be rebuilt from a plan that reads its old content.
All I/O goes through Spark, so the root may be any file system the cluster can write,
such as the shared folder named by ``spark.checkpoint.dir``. One writer per warehouse.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder`` (as ``name.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unique folder under the session's checkpoint directory.

    The checkpoint directory is the cluster's shared scratch space. A local run without one
    gets a temporary folder; on a cluster that would scatter the files, so it is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not base:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def parsed_schema(schema: str) -> T.StructType:
    """A schema from the JSON that ``StructType.json`` gives."""
    return T.StructType.fromJson(json.loads(schema))


def one_row(spark: SparkSession, values: dict, schema: T.StructType) -> DataFrame:
    """A table of one row. From Arrow data it takes Spark a third of the time it takes from a list."""
    return spark.createDataFrame(pa.Table.from_pylist([values], to_arrow_schema(schema)))


@dataclass(frozen=True)
class Commit:
    seq: int
    folder: str
    mode: str
    rows: int
    tag: str | None
    schema: str


class Warehouse:
    """Named tables under ``root``, each optionally seeded by an existing Parquet path.

    ``seeds`` maps a table name to a Parquet path holding its content before the first
    overwrite, so a job can append to an existing raw table without copying it. ``fresh``
    says the root is a new, empty folder, so no commit log needs to be read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seeds: dict[str, str] | None = None,
        fresh: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self.fresh = fresh
        self._logs: dict[str, list[Commit]] = {}

    def _log_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def commits(self, name: str) -> list[Commit]:
        """Committed writes of ``name`` in order (a handful of rows per run).

        The log is read once per table and then kept up to date by this object's own
        writes, which is valid under the single-writer rule.
        """
        if name not in self._logs:
            self._logs[name] = [] if self.fresh else self._read_log(name)
        return list(self._logs[name])

    def _read_log(self, name: str) -> list[Commit]:
        try:
            rows = self.spark.read.schema(_LOG_SCHEMA).json(self._log_dir(name)).collect()
        except AnalysisException:
            return []
        out = [
            Commit(r.seq, r.folder, r.mode, r.rows, r.tag, r.schema)
            for r in rows
            if r.seq is not None
        ]
        return sorted(out, key=lambda c: c.seq)

    def _live(self, name: str) -> tuple[bool, list[Commit]]:
        commits = self.commits(name)
        base = [i for i, c in enumerate(commits) if c.mode == "overwrite"]
        if base:
            return False, commits[base[-1] :]
        return name in self.seeds, commits

    def exists(self, name: str) -> bool:
        seeded, live = self._live(name)
        return seeded or bool(live)

    def committed(self, name: str, tag: str) -> bool:
        """Whether a write carrying ``tag`` (for instance a stream batch id) is committed."""
        return any(c.tag == tag for c in self.commits(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The committed content of ``name``; empty with ``schema`` if nothing is there."""
        seeded, live = self._live(name)
        frames = []
        if seeded:
            frames.append(self.spark.read.parquet(self.seeds[name]))
        # One scan per schema, however many appends the table has seen.
        folders: dict[str, list[str]] = {}
        for c in live:
            if c.folder:
                folders.setdefault(c.schema, []).append(c.folder)
        frames += [self.spark.read.schema(parsed_schema(s)).parquet(*paths) for s, paths in folders.items()]
        if not frames:
            if schema is None and not live:
                raise AnalysisException(f"table {name} has no content")
            return self.spark.createDataFrame([], schema or parsed_schema(live[-1].schema))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        if schema is not None:
            out = out.select(*[out[f.name].cast(f.dataType).alias(f.name) for f in schema])
        return out

    def _write(self, name: str, df: DataFrame, mode: str, tag: str | None) -> int:
        seq = max((c.seq for c in self.commits(name)), default=0) + 1
        folder = f"{self.root}/{name}/{mode}-{seq:06d}-{uuid.uuid4().hex[:8]}"
        written = Observation(f"rows_{seq}")
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            folder
        )
        rows = int(written.get["rows"])
        if mode == "append" and not rows:
            # The log records that the step is done; readers have nothing to look for.
            folder = ""
        committed_at = dt.datetime.now(dt.timezone.utc)
        entry = dict(zip(_LOG_SCHEMA.names, (seq, folder, mode, rows, tag, df.schema.json(), committed_at)))
        one_row(self.spark, entry, _LOG_SCHEMA).write.mode("append").json(self._log_dir(name))
        self._logs[name] = self.commits(name) + [Commit(seq, folder, mode, rows, tag, df.schema.json())]
        return rows

    def overwrite(self, name: str, df: DataFrame, tag: str | None = None) -> int:
        """Replace ``name`` with ``df`` atomically; returns the number of rows written."""
        return self._write(name, df, "overwrite", tag)

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> int:
        """Add the rows of ``df`` to ``name`` atomically; returns the number appended.

        Without rows only the log entry is written, so a rerun knows that the step is done.
        """
        return self._write(name, df, "append", tag)

    def rows_of(self, name: str, tag: str) -> DataFrame | None:
        """The rows written by the committed write carrying ``tag``, if any."""
        for c in self.commits(name):
            if c.tag == tag:
                s = parsed_schema(c.schema)
                return self.spark.read.schema(s).parquet(c.folder) if c.folder else self.spark.createDataFrame([], s)
        return None

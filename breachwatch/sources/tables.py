"""Reading the landed and stored tables, and publishing new table versions.

Stored tables are folders of Parquet files.  A job never overwrites the
version it reads: it writes a new version folder next to the old ones and the
version becomes visible only once Spark has committed the whole write (the
``_SUCCESS`` marker).  A failed or interrupted run therefore leaves the
previous version readable, and readers always pick the newest complete one.

A table that merges keep current is split into parts by a hash of its key.
Its versions then hold only the parts that a merge changed, and readers take
the newest copy of every part.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The tables that merges write to.
STORED_TABLES = ("breach_store", "kev_store", "cve_store")
#: Rows that one part of a split table should hold.
ROWS_PER_PART = 10_000_000
#: Rows that one task of a merge should hold.
ROWS_PER_TASK = 250_000


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class TableStore:
    """Versioned Parquet tables below one root folder.

    ``publish`` writes ``<root>/<name>/v00000001``, ``v00000002``, ... and
    returns the committed version read back, so downstream steps start from
    the written files instead of recomputing the lineage.
    """

    _VERSION = re.compile(r"^v(\d{8})$")
    #: Folder of one part: the version that last wrote the table whole, the number of parts, and which of them it is.
    #: Without the "k", rows were dealt by another hash than that of :func:`part_of`.
    _PART = re.compile(r"^_part=(k?)(\d+)-(\d+)-(\d+)$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        base = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            m = self._VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                done = self._fs.exists(self._Path(status.getPath(), "_SUCCESS"))
                found.append((int(m.group(1)), done))
        return sorted(found)

    def latest_path(self, name: str) -> str | None:
        complete = self.versions(name)
        return f"{self.root}/{name}/v{complete[-1]:08d}" if complete else None

    def versions(self, name: str) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        return [v for v, done in self._versions(name) if done]

    def read_versions(self, name: str, versions: list[int]) -> DataFrame:
        """The rows of several versions together; each one is the whole table as it was then."""
        return self.spark.read.parquet(*[path for v in versions for path in self._paths(name, v)])

    def read_near(self, name: str, version: int, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The table as of ``version``, without the parts that can't hold any key of ``rows``."""
        table = self.read_versions(name, [version])
        _, parts, newest = self._newest_parts(name, version)
        if not parts:
            return table
        typed = [F.col(k).cast(table.schema[k].dataType) for k in keys]
        wanted = [row[0] for row in rows.select(part_of(typed, parts)).distinct().collect()]
        held = [newest[part] for part in wanted if part in newest]
        return self.spark.read.parquet(*held) if held else table.limit(0)

    def written_parts(self, name: str, version: int) -> list[int]:
        """The parts that a version of a split table wrote; none if the table was not split then."""
        return sorted(part for *_, part in self._part_folders(name, version))

    def _part_folders(self, name: str, version: int) -> dict[tuple[str, int, int, int], str]:
        path = f"{self.root}/{name}/v{version:08d}"
        names = [status.getPath().getName() for status in self._fs.listStatus(self._Path(path))]
        return {(m[1], *map(int, m.groups()[1:])): f"{path}/{m.string}" for m in map(self._PART.match, names) if m}

    def _newest_parts(self, name: str, version: int) -> tuple[int, int, dict[int, str]]:
        """Base version, number of parts and newest folder of each part, as of ``version``.

        The number is 0 if the table is not split, or not by :func:`part_of`.
        """
        own = self._part_folders(name, version)
        if not own:
            return version, 0, {}
        dealt, base, parts, _ = next(iter(own))
        newest = {}
        for v in self.versions(name):
            if base <= v <= version:
                newest.update({part: path for (_, of, _, part), path in self._part_folders(name, v).items() if of == base})
        return base, parts if dealt else 0, newest

    def _paths(self, name: str, version: int) -> list[str]:
        return list(self._newest_parts(name, version)[2].values()) or [f"{self.root}/{name}/v{version:08d}"]

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def read(self, name: str, schema=None, fmt: str = "parquet") -> DataFrame:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"no complete version of table {name!r} under {self.root}")
        if fmt == "parquet":
            return self.read_versions(name, versions[-1:])
        return self._reader(schema, fmt)(self.latest_path(name))

    def _reader(self, schema, fmt):
        if fmt == "csv":
            return lambda path: self.spark.read.csv(path, schema=schema, header=True, escape='"',
                                                    multiLine=True, mode="FAILFAST")
        return self.spark.read.parquet

    def publish(self, df: DataFrame, name: str, partitions: int | None = None,
                fmt: str = "parquet") -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back.

        ``fmt="csv"`` writes headered CSV with doubled-quote escaping (the
        canonical breach file format) and reads it back with ``df``'s schema.
        """
        path = f"{self.root}/{name}/v{self._next_version(name):08d}"
        out = df.coalesce(partitions) if partitions else df
        writer = out.write.mode("errorifexists")
        if fmt == "csv":
            writer.csv(path, header=True, escape='"',
                       ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        else:
            writer.parquet(path)
        return self._reader(df.schema, fmt)(path)

    def _next_version(self, name: str) -> int:
        versions = self._versions(name)
        return versions[-1][0] + 1 if versions else 1

    def merge(self, name: str, updates: DataFrame, keys: Sequence[str],
              combine: Callable[[DataFrame, DataFrame], DataFrame], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
        """Merge ``updates`` into the table and return it, writing only the parts that hold keys of the updates.

        ``combine(stored, updates)`` gives the merged rows.  It gets the stored
        rows of those parts only, and must keep every row in its part, so it
        may neither change nor look beyond the keys.  ``updates`` are read
        several times and should come from a written table.

        Both get to ``combine`` partitioned by ``keys`` in such a way that a
        task holds rows of one part only.  Joins on ``keys`` and the write by
        part then need no further shuffle.

        The first merge into a table splits it.  Once it has twice the rows
        its parts are meant for, a merge writes it whole with more parts, so
        over time a row is rewritten for the table's growth only a few times.
        A merge that fails leaves the table as it was.  Empty updates write
        nothing.
        """
        stored, n_updates = self.read(name), updates.count()
        if not n_updates:
            return stored
        base, parts, _ = self._newest_parts(name, self.versions(name)[-1])
        version = self._next_version(name)
        rows = stored.count() + n_updates
        wanted = -(-rows // rows_per_part)
        if not parts or wanted > 2 * parts:
            base, parts = version, wanted
        else:
            stored = self.read_near(name, self.versions(name)[-1], updates, keys)
        tasks = parts * -(-rows // (parts * ROWS_PER_TASK))
        label = F.format_string(f"k{base}-{parts}-%d", part_of([F.col(k) for k in keys], parts))
        (combine(stored.repartition(tasks, *keys), updates.repartition(tasks, *keys)).withColumn("_part", label)
         .write.mode("errorifexists").partitionBy("_part").parquet(f"{self.root}/{name}/v{version:08d}"))
        return self.read(name)


def part_of(keys: Sequence[Column], parts: int) -> Column:
    """Which of ``parts`` parts a key belongs to.

    ``repartition`` deals rows by the same hash, so with a multiple of
    ``parts`` as its number, every partition lies in one part.
    """
    return F.pmod(F.hash(*keys), F.lit(parts)).cast("int")


def published(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a complete version of the table ``name`` in a workspace of its own, and read it back."""
    from breachwatch.session import job_workspace

    return TableStore(df.sparkSession, job_workspace(df.sparkSession, name)).publish(df, name)


#: Folders that the enclosing ``only_result_kept`` block has written, innermost block.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    Used to cut long lineages that several later steps reread.  Unlike
    ``Dataset.checkpoint`` the plan runs once (no second job to write the
    checkpoint) and the copy is columnar, so rereads prune columns and push
    filters down.  The folder lives on the shared checkpoint storage, so a lost
    executor or a retried stage still finds it.
    """
    import uuid

    from breachwatch.session import checkpoint_root

    path = f"{checkpoint_root(df.sparkSession)}/breachwatch/stages/{label}-{uuid.uuid4().hex}"
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def only_result_kept(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize` writes in this block when it ends, except the last one.

    The last table is the block's result; nothing that is used after the block
    may read the others.  Inside another such block, the result counts as
    written by that one.  A block that fails keeps nothing.
    """
    outer, written = _written.get(), []
    token = _written.set(written)
    try:
        yield
        if written:
            result = written.pop()
            if outer is not None:
                outer.append(result)
    finally:
        _written.reset(token)
        for path in written:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

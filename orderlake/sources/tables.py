"""Stored tables as committed Parquet snapshots, one per load.

Each write of table ``name`` for load ``N`` goes to a new folder
``<root>/<name>/load=<N>/attempt=<stamp>``. Spark's file committer writes the
``_SUCCESS`` marker only after every task has committed, so a folder without
it is a stopped or failed attempt and is never read. A reader takes the newest
committed attempt of the highest load (at or before a requested load), which
gives an overwrite that is atomic for readers, readable earlier states, and
restarts that merge from the last completed load rather than from partial
files. An attempt that holds the ``_WITHDRAWN`` marker instead makes its load
unreadable. Stopped attempts stay on disk. A store deletes only attempts that it
wrote itself; those of earlier applications are left to the storage's own tools.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.session import PARQUET_OPTIONS


class SchemaMismatchError(RuntimeError):
    """A replace-rows write whose columns or types differ from the stored table."""


class MissingLoadError(RuntimeError):
    """A requested load never completed."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def same_columns(a: StructType, b: StructType) -> bool:
    """Equal column names, order and types; nullability is ignored."""
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


@dataclass
class TableStore:
    """Stored tables under one root folder shared by the cluster.

    A store is the single writer of its tables. It remembers what it has
    listed and forgets a table's listing when it writes that table; committed
    attempts never change, so their DataFrames are reused.
    """

    spark: SparkSession
    root: str
    _listings: dict[str, dict[int, str]] = field(default_factory=dict, init=False, repr=False)
    _frames: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _written: list[str] = field(default_factory=list, init=False, repr=False)
    _views: set[str] = field(default_factory=set, init=False, repr=False)

    def table_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def committed(self, name: str) -> dict[int, str]:
        """Load number -> path of its newest committed attempt."""
        if name not in self._listings:
            self._listings[name] = self._list_committed(name)
        return dict(self._listings[name])

    def _frame(self, path: str) -> DataFrame:
        if path not in self._frames:
            self._frames[path] = self.spark.read.parquet(path)
        return self._frames[path]

    def _list_committed(self, name: str) -> dict[int, str]:
        out: dict[int, str] = {}
        base = self.table_path(name)
        for load_dir in _list_dirs(self.spark, base):
            if not load_dir.startswith("load="):
                continue
            load = int(load_dir.split("=", 1)[1])
            attempts = sorted(
                (a for a in _list_dirs(self.spark, f"{base}/{load_dir}") if a.startswith("attempt=")),
                reverse=True,
            )
            for a in attempts:
                path = f"{base}/{load_dir}/{a}"
                if _exists(self.spark, f"{path}/_SUCCESS"):
                    out[load] = path
                    break
                if _exists(self.spark, f"{path}/_WITHDRAWN"):
                    break
        return out

    def latest_load(self, name: str, at_or_before: int | None = None) -> int | None:
        loads = [n for n in self.committed(name) if at_or_before is None or n <= at_or_before]
        return max(loads) if loads else None

    def exists(self, name: str, at_or_before: int | None = None) -> bool:
        return self.latest_load(name, at_or_before) is not None

    def read(self, name: str, at_or_before: int | None = None) -> DataFrame:
        """The table as of the latest committed load (at or before a load)."""
        committed = self.committed(name)
        loads = [n for n in committed if at_or_before is None or n <= at_or_before]
        if not loads:
            raise MissingLoadError(f"{name} has no committed load at or before {at_or_before}")
        return self._frame(committed[max(loads)])

    def read_load(self, name: str, load: int) -> DataFrame:
        """Exactly the state that load ``load`` committed; raises if it never completed."""
        committed = self.committed(name)
        if load not in committed:
            raise MissingLoadError(f"load {load} of {name} never completed")
        return self._frame(committed[load])

    def write(
        self,
        df: DataFrame,
        name: str,
        load: int,
        replace_schema: bool = False,
        partition_by: tuple[str, ...] = (),
    ) -> str:
        """Replace the table's rows with ``df`` as load ``load``.

        Without ``replace_schema`` the new rows must keep the stored column
        names and types; otherwise the write is refused before any file is
        written and the stored rows stay as they were. ``partition_by`` lays
        the files out in folders by those columns, so a filter on them reads
        only the matching folders; every task still writes its own share.
        """
        if not replace_schema and self.exists(name):
            stored = self.read(name).schema
            if not same_columns(stored, df.schema):
                raise SchemaMismatchError(
                    f"{name}: new columns {df.schema.simpleString()} differ from stored "
                    f"{stored.simpleString()}"
                )
        path = self._new_attempt(name, load)
        writer = df.write.mode("errorifexists").options(**PARQUET_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.parquet(path)
        finally:
            self._listings.pop(name, None)
        return path

    def _new_attempt(self, name: str, load: int) -> str:
        stamp = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.table_path(name)}/load={load:06d}/attempt={stamp}"
        self._written.append(path)
        return path

    def withdraw(self, name: str, load: int) -> None:
        """Make a load unreadable: reading it raises, and the latest state is that of the load before.

        Writing the load again makes it readable again.
        """
        if load in self.committed(name):
            fs, marker = _fs(self.spark, f"{self._new_attempt(name, load)}/_WITHDRAWN")
            fs.create(marker).close()
            self._listings.pop(name, None)

    def discard_unread(self, name: str) -> list[str]:
        """Delete the attempts of a table that no reader can see: stopped, replaced and withdrawn ones.

        Returns those that another application wrote. They are kept, for their owner to delete.
        """
        read, left = set(self.committed(name).values()), []
        for load_dir in _list_dirs(self.spark, self.table_path(name)):
            folder = f"{self.table_path(name)}/{load_dir}"
            for path in (f"{folder}/{a}" for a in _list_dirs(self.spark, folder) if a.startswith("attempt=")):
                if path in read or _exists(self.spark, f"{path}/_WITHDRAWN"):
                    continue
                if path in self._written:
                    fs, p = _fs(self.spark, path)
                    fs.delete(p, True)
                    self._frames.pop(path, None)
                else:
                    left.append(path)
        return left

    def row_count(self, name: str) -> int:
        return self.read(name).count()

    def names(self) -> list[str]:
        """Tables with a completed load."""
        return sorted(n for n in _list_dirs(self.spark, self.root) if self.committed(n))

    def register_views(self) -> list[str]:
        """Let SQL read every stored table by name, and each of its loads as ``<name>_load_<N>``.

        The plain name reads the latest state. A load that never completed, or was
        withdrawn, has no view, so a statement that names it fails instead of reading
        another load. Returns the names of the views.
        """
        frames = {}
        for name in self.names():
            frames[name] = self.read(name)
            frames |= {f"{name}_load_{load}": self.read_load(name, load) for load in self.committed(name)}
        # Another store of this session may have left views of loads that this one lacks.
        shown = {r.viewName for r in self.spark.sql("SHOW VIEWS").collect() if r.isTemporary}
        loads = {v for v in shown if v.rpartition("_load_")[0] in frames and v.rpartition("_load_")[2].isdigit()}
        for view in (self._views | loads) - frames.keys():
            self.spark.catalog.dropTempView(view)
        for view, frame in frames.items():
            frame.createOrReplaceTempView(view)
        self._views = set(frames)
        return list(frames)

    def readable_loads(self) -> DataFrame:
        """(table_name, load_no, row_count, is_latest) of everything SQL can read by name."""
        self.register_views()
        counts = [
            f"SELECT '{name}' AS table_name, {load}L AS load_no, count(*) AS row_count, {load == max(loads)} AS is_latest "
            f"FROM {name}_load_{load}"
            for name in self.names()
            for loads in [self.committed(name)]
            for load in sorted(loads)
        ]
        nothing = "SELECT '' AS table_name, 0L AS load_no, 0L AS row_count, false AS is_latest WHERE false"
        return self.spark.sql(" UNION ALL ".join(counts or [nothing]))

"""A store of partitioned Parquet tables with atomic multi-table commits.

Plain Parquet has no MERGE or transactions, so every write creates new folders and a small pointer file lists the
active ones. Changes become visible to readers only when that pointer is published. Not every file system can overwrite
a file by renaming, so each pointer gets the next version number and only the latest is read.
"""

from __future__ import annotations

import json
import re
import threading
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.files import Folder, OwnedFolder
from matchweave.session import FILE_COMPRESSION_SETTINGS, set_defaults
from matchweave.store.catalog import METADATA_TABLES, CORE_TABLES
from matchweave.store.changes import Append, Change, Upsert
from matchweave.store.folders import TableFolders
from matchweave.store.tables import PERIOD_COLUMN, RefusedBatch, Table
from matchweave.workspace import run_concurrently, union_all

_POINTER = "pointer-"
# Folders and pointers written by this application, keyed by store path. Only these are eligible for cleanup.
_own_folders: dict[str, list[OwnedFolder]] = defaultdict(list)
_own_pointers: dict[str, deque[Callable[[], None]]] = defaultdict(deque)


@dataclass(frozen=True)
class Pointer:
    """A commit manifest: each table's definition and folders, plus the progress of each resumable job."""

    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class Transaction:
    """Stages changes from any thread for an atomic commit. Uncommitted changes are not visible to `Store.read`."""

    def __init__(self, store: Store, base: Pointer):
        self.store = store
        self.number = base.number + 1
        self.written = []
        self.folders = dict(base.folders)
        self.progress = dict(base.progress)
        self._turns = defaultdict(threading.Lock)

    def apply(self, *changes: Change) -> dict[str, int]:
        """Apply changes concurrently across tables and in order within each; return ingested row counts by table."""
        changes_by_table = defaultdict(list)
        row_counts = Counter()
        for change in changes:
            changes_by_table[change.table].append(change)

        def apply_table_changes(table: str) -> None:
            with self._turns[table]:
                existing = self.store.folders(table).only(self.folders.get(table, ()))
                updated = replace(
                    existing, commit_number=self.number, written=self.written
                )
                for change in changes_by_table[table]:
                    updated, count = change.apply(updated)
                    row_counts[table] += count
                if updated.names != existing.names:
                    self.folders[table] = sorted(updated.names)

        run_concurrently(self.store.spark, apply_table_changes, changes_by_table)
        return dict(row_counts)

    def attach(self, table: str, path: str) -> None:
        """Register existing Parquet files as the table's data. They are never copied, validated or modified."""
        self.folders[table] = [Folder(self.store.spark, path).path]


class Store:
    """The table store at `path`. A table that has never been written reads as empty, with its declared schema."""

    def __init__(
        self, spark: SparkSession, path: str, extra_tables: Iterable[Table] = ()
    ):
        self.spark = spark
        self.path = Folder(spark, path).path
        self._pointers = Folder(spark, f"{path}/_current")
        self._declared = {}
        self._pointer = Pointer()
        self._writing = threading.Lock()
        set_defaults(spark, FILE_COMPRESSION_SETTINGS)
        self.declare(*extra_tables)

    @property
    def pointer(self) -> Pointer:
        latest_name = max(self._pointers.names(_POINTER), default=None)
        if (
            latest_name
            and int(latest_name.removeprefix(_POINTER)) > self._pointer.number
        ):
            fields = json.loads(self._pointers.read_text(latest_name))
            tables = {
                name: Table(**spec | {"keys": tuple(spec["keys"])})
                for name, spec in fields["tables"].items()
            }
            self._pointer = Pointer(**fields | {"tables": tables})
        return self._pointer

    @property
    def tables(self) -> dict[str, Table]:
        """All known tables: built-in, listed in the cached pointer, or declared on this instance."""
        return (
            {table.name: table for table in CORE_TABLES + METADATA_TABLES}
            | self._pointer.tables
            | self._declared
        )

    def table(self, name: str) -> Table:
        if (table := self.tables.get(name)) is None:
            raise RefusedBatch(f"{name} is not a table of this store")
        return table

    def declare(self, *tables: Table) -> None:
        """Add or update table definitions. The next transaction persists them."""
        current = self.pointer
        for table in tables:
            existing = current.folders.get(table.name) and current.tables[table.name]
            if existing and (existing.dated_by, existing.period) != (
                table.dated_by,
                table.period,
            ):
                raise RefusedBatch(
                    f"{table.name} has rows, so its periods cannot change"
                )
            self._declared[table.name] = table

    def folders(self, table: str) -> TableFolders:
        names = frozenset(self.pointer.folders.get(table, ()))
        return TableFolders(
            self.spark, self.table(table), f"{self.path}/{table}", names
        )

    def read(self, table: str, between: Sequence[date | Column] = ()) -> DataFrame:
        """Read a snapshot, optionally pruned to the partitions `between` two times. Later commits do not affect it."""
        folders = self.folders(table)
        if not between:
            return folders.rows()
        start, end = (folders.table.period_of(F.lit(bound)) for bound in between)
        return (
            folders.scan()
            .where(F.col(PERIOD_COLUMN).between(start, end))
            .select(folders.table.schema.names)
        )

    def read_together(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read a consistent snapshot of several tables from the same commit."""
        snapshot = self.pointer.folders
        return {
            table: self.folders(table).only(snapshot.get(table, ())).rows()
            for table in tables
        }

    def is_empty(self, table: str) -> bool:
        return not self.pointer.folders.get(table)

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        return union_all(
            self.read(name).selectExpr(f"'{name}' table_name", "count(*) row_count")
            for name in tables
        )

    def sql(
        self, text: str, parameters: Mapping[str, Any] | Sequence[Any] | None = None
    ) -> DataFrame:
        """Query the tables, binding `:name` or `?` to `parameters`. No temp views are left behind or replaced."""
        referenced_tables = (self.pointer.tables | self.tables).keys() & set(
            re.findall(r"\w+", text.lower())
        )
        if not referenced_tables:
            return self.spark.sql(text, parameters)
        ctes = ", ".join(
            f"{table} as (table {{{table}}})" for table in referenced_tables
        )
        query = text.rstrip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(
            f"with {ctes} ({query}\n)",
            parameters,
            **self.read_together(referenced_tables),
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes atomically, unless it raises.

        Transactions from jobs and streams sharing this instance run serially. If another application has committed
        in the meantime, this raises `FileExistsError` and commits nothing.
        """
        with self._writing:
            transaction = Transaction(self, base := self.pointer)
            try:
                yield transaction
                updated = Pointer(
                    base.number, self.tables, transaction.folders, transaction.progress
                )
                if updated != base:
                    self._publish(replace(updated, number=transaction.number))
            finally:
                _own_folders[self.path] += transaction.written

    def _publish(self, pointer: Pointer) -> None:
        name = f"{_POINTER}{pointer.number:012d}"
        cleanup_callbacks = _own_pointers[self.path]
        if self.pointer.number >= pointer.number:
            raise FileExistsError(f"{self._pointers.path}/{name}")
        cleanup_callbacks.append(
            self._pointers.publish_text(name, json.dumps(asdict(pointer)))
        )
        self._pointer = pointer
        # Retain the previous pointer, since a reader may have just listed it.
        while len(cleanup_callbacks) > 2:
            cleanup_callbacks.popleft()()

    def commit(
        self, *changes: Change, progress: Mapping[str, Any] | None = None
    ) -> dict[str, int]:
        """Commit changes and progress markers atomically; return ingested row counts by table."""
        with self.transaction() as transaction:
            transaction.progress.update(progress or {})
            return transaction.apply(*changes)

    def write(self, table: str, rows: DataFrame, order: Sequence[str] = ()) -> int:
        """Upsert into a keyed table or append to a log; return the batch row count, including overwritten rows."""
        return self.commit(
            Upsert(table, rows, order)
            if self.table(table).keys
            else Append(table, rows)
        )[table]

    def remove_replaced(self, *retained_pointers: Pointer) -> None:
        """Delete folders written by this application that no current or retained pointer references."""
        with self._writing:
            entries = (
                entry
                for pointer in (self.pointer, *retained_pointers)
                for entry in pointer.folders.items()
            )
            live_paths = {
                f"{self.path}/{table}/{name}"
                for table, names in entries
                for name in names
            }
            _own_folders[self.path] = [
                folder
                for folder in _own_folders[self.path]
                if folder.keep_only(live_paths)
            ]

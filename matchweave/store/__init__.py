"""Curated tables with declared schemas and keys, stored as Parquet and updated atomically."""

from matchweave.store.changes import (
    Append,
    Change,
    Delete,
    Insert,
    Merge,
    Replace,
    Upsert,
)
from matchweave.store.store import Store
from matchweave.store.tables import RefusedBatch, Table

__all__ = [
    "Append",
    "Change",
    "Delete",
    "Insert",
    "Merge",
    "RefusedBatch",
    "Replace",
    "Store",
    "Table",
    "Upsert",
]

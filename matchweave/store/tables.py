"""Table definitions and schema enforcement for incoming batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchweave.functions.times import utc_period

# Partition column for table files.
PERIOD_COLUMN = "_period"


class RefusedBatch(ValueError):
    """Raised when a batch fails validation against its table. No part of its transaction is committed."""


@dataclass(frozen=True)
class Table:
    """A table definition.

    columns: schema DDL, with `not null` on required columns. The store populates `commit_number` if declared.
    keys: primary key columns, from coarsest to finest; a table without keys is an append-only log.
    rules: validation rule names mapped to SQL predicates that are true for invalid rows.
    defaults: default SQL expressions for columns that a batch may omit.
    dated_by: the date or timestamp column used for partitioning. Unless it is part of the key, a batch may
        override the derived partition by supplying its own `PERIOD_COLUMN`.
    period: partition granularity (hour, day, week, month or year). Choose it so that the cost of rewriting one
        partition is acceptable.
    """

    name: str
    columns: str
    keys: tuple[str, ...] = ()
    rules: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    dated_by: str | None = None
    period: str = "month"

    @property
    def identity(self) -> Sequence[str]:
        return self.keys or self.schema.names

    @property
    def is_keyed_by_time(self) -> bool:
        """Whether a row's key determines its partition."""
        return self.dated_by in self.keys

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def all_rules(self) -> dict[str, str]:
        required = (column.name for column in self.schema if not column.nullable)
        return {
            **{f"missing_{name}": f"{name} is null" for name in required},
            **self.rules,
        }

    def period_of(self, time_col: Column | None = None) -> Column:
        """Return the partition value for `time_col` (default `dated_by`), or 0 for nulls and unpartitioned tables."""
        period = (
            utc_period(
                F.col(self.dated_by) if time_col is None else time_col, self.period
            )
            if self.dated_by
            else F.lit(0)
        )
        return F.zeroifnull(period).cast("bigint").alias(PERIOD_COLUMN)

    def conform(
        self,
        batch_df: DataFrame,
        extra_columns: Sequence[str] = (),
        check_required: bool = True,
    ) -> DataFrame:
        """Align a batch to the table schema, raising on unknown, missing required or mistyped columns."""
        input_types = dict(batch_df.dtypes)
        passthrough = [name for name in extra_columns if name not in self.schema.names]
        passthrough += (
            [PERIOD_COLUMN]
            if PERIOD_COLUMN in input_types and self.dated_by not in self.identity
            else []
        )
        errors = [
            f"unknown column {name}"
            for name in input_types
            if name not in [*self.schema.names, *passthrough]
        ]
        select_exprs = []
        for column in self.schema:
            name, expected_type = column.name, column.dataType.simpleString()
            if (
                check_required
                and name not in input_types
                and not column.nullable
                and name not in self.defaults
            ):
                errors.append(f"missing required column {name}")
            elif input_types.get(name, expected_type) not in (expected_type, "void"):
                errors.append(
                    f"column {name} is {input_types[name]}, not {expected_type}"
                )
            value_expr = (
                name if name in input_types else self.defaults.get(name, "null")
            )
            select_exprs.append(f"cast({value_expr} as {expected_type}) as {name}")
        if errors:
            raise RefusedBatch(f"{self.name}: {'; '.join(errors)}")
        return batch_df.selectExpr(*select_exprs, *passthrough)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Range-partition by time if it is part of the key, so grouping by key and writing share one shuffle."""
        if not self.is_keyed_by_time:
            return df
        return df.repartitionByRange(
            self.dated_by, *(key for key in self.keys if key != self.dated_by)
        )

    def key_hash(self) -> Column:
        """Return a 64-bit hash of the row's key. Collisions are possible but very rare."""
        return F.xxhash64(
            *(F.col(key).try_cast(self.schema[key].dataType) for key in self.identity)
        ).alias("_key")

    def by_key(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        """Perform a null-safe semi or anti join on the table's key."""
        conditions = (
            f"{key} {'<=>' if self.schema[key].nullable else '='} _{key}_too"
            for key in self.identity
        )
        keys_df = right_df.selectExpr(
            *(f"{key} as _{key}_too" for key in self.identity)
        )
        return left_df.join(keys_df, F.expr(" and ".join(conditions)), how)


def build_allowed_values_rule(column: str, allowed: Sequence[str]) -> str:
    """Build a SQL predicate that flags rows where `column` is null or not in `allowed`."""
    return f"{column} is null or {column} not in ({', '.join(map(repr, allowed))})"

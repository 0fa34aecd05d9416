"""Validation of unique, foreign key and check constraints on stored tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline
from pyspark.sql.types import IntegralType


class ConstraintError(ValueError):
    """Raised when stored rows violate a declared constraint."""


@dataclass(frozen=True)
class TableColumns:
    """A reference to one or more columns of a table."""

    table: str
    names: tuple[str, ...]

    def __str__(self) -> str:
        return f"{self.table}({', '.join(self.names)})"


@dataclass(frozen=True)
class KeyConstraint:
    """A unique key and the foreign keys that reference it."""

    columns: TableColumns
    children: tuple[TableColumns, ...] = ()


@dataclass(frozen=True)
class CheckConstraint:
    """A SQL condition that every row of a table must satisfy. As in SQL, a null result passes."""

    table: str
    name: str
    condition: str


def count_key_violations(
    tables: Mapping[str, DataFrame], keys: Sequence[KeyConstraint]
) -> DataFrame:
    """Count the rows violating each unique and foreign key, ignoring keys that contain a null.

    All keys share one scan per table and one shuffle, with no join: every row emits its key values,
    which are then counted in the parent and in each child. Partial aggregation reduces hot foreign
    keys before the shuffle. Returns ``constraint_name``, ``kind`` and ``violating_rows``.
    """
    key_width = max(len(key.columns.names) for key in keys)
    structs_by_table: dict[str, list[str]] = {}
    count_exprs = {}
    for key_no, key in enumerate(keys):
        # Role 0 is the parent key; its foreign keys are numbered from 1.
        for role, columns in enumerate((key.columns, *key.children)):
            fields = _normalized_key_sql(
                tables[columns.table], columns.names, key_width
            )
            struct_sql = f"struct({key_no} AS key_no, {role} AS role, {fields})"
            structs_by_table.setdefault(columns.table, []).append(struct_sql)
            kind, violation_sql = (
                ("foreign_key", "rows_0 = 0") if role else ("unique", "rows_0 > 1")
            )
            count_exprs[str(columns), kind] = (
                f"sum(if(key_no = {key_no} AND {violation_sql}, rows_{role}, 0))"
            )

    key_dfs = [
        tables[table].selectExpr(f"inline(array({', '.join(structs)}))")
        for table, structs in structs_by_table.items()
    ]
    key_values_df = reduce(DataFrame.union, key_dfs).filter("filled").drop("filled")
    roles = range(1 + max(len(key.children) for key in keys))
    key_counts_df = key_values_df.groupBy(*key_values_df.drop("role").columns).agg(
        *[expr(f"count_if(role = {role}) AS rows_{role}") for role in roles]
    )
    return _aggregate_and_unpivot(key_counts_df, count_exprs)


def count_check_violations(
    tables: Mapping[str, DataFrame], checks: Sequence[CheckConstraint]
) -> DataFrame:
    """Count the rows violating each check in one scan per table, like :func:`count_key_violations`."""
    exprs_by_table: dict[str, dict[tuple[str, str], str]] = {}
    for check in checks:
        label = (f"{check.table}: {check.name}", "check")
        exprs_by_table.setdefault(check.table, {})[
            label
        ] = f"count_if(NOT ({check.condition}))"
    count_dfs = [
        _aggregate_and_unpivot(tables[table], exprs)
        for table, exprs in exprs_by_table.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def enforce_constraints(violations_df: DataFrame) -> None:
    """Raise :class:`ConstraintError` listing every constraint that has violating rows."""
    failures = violations_df.filter("violating_rows > 0").collect()
    if failures:
        messages = [
            f"{kind} {name}: {row_count} rows" for name, kind, row_count in failures
        ]
        raise ConstraintError("; ".join(messages))


def _normalized_key_sql(df: DataFrame, key_cols: Sequence[str], key_width: int) -> str:
    """Build SQL that casts a key to a common schema of ``key_width`` integer or string parts."""
    fields = [" AND ".join(f"{name} IS NOT NULL" for name in key_cols) + " AS filled"]
    for index, name in zip_longest(range(key_width), key_cols, fillvalue="NULL"):
        is_integral = name in key_cols and isinstance(
            df.schema[name].dataType, IntegralType
        )
        number_sql, text_sql = (name, "NULL") if is_integral else ("NULL", name)
        fields += [
            f"bigint({number_sql}) AS number_{index}",
            f"string({text_sql}) AS text_{index}",
        ]
    return ", ".join(fields)


def _aggregate_and_unpivot(
    df: DataFrame, count_exprs: Mapping[tuple[str, str], str]
) -> DataFrame:
    structs_sql = ", ".join(
        f"struct('{name}' AS constraint_name, '{kind}' AS kind, "
        f"coalesce({count_expr}, 0) AS violating_rows)"
        for (name, kind), count_expr in count_exprs.items()
    )
    return df.agg(expr(f"array({structs_sql}) AS entries")).select(inline("entries"))

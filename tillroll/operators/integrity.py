"""Validate entire tables against the schema's constraints.

Validation lists each row's violations in a ``reasons`` column. Jobs can use it to reject an entire
load, quarantine invalid rows or count them for an audit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    nullif,
    shiftright,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

from tillroll.operators import union_all
from tillroll.operators.skew import flag_matches, skew_join, prefilter_by_batch
from tillroll.schema import BIGINT, ForeignKey, Table
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import TableProvider


@dataclass(frozen=True)
class ValidationRule:
    """A column constraint. ``broken`` is true for rows that violate it."""

    column: str
    violation: str
    broken: Column

    @property
    def reason(self) -> str:
        return f"{self.column}:{self.violation}"


def required(*columns: str) -> list[ValidationRule]:
    """Build NOT NULL rules for ``columns``. Empty strings are allowed."""
    return [ValidationRule(column, "missing", isnull(column)) for column in columns]


def required_rules(table: Table) -> list[ValidationRule]:
    """Build NOT NULL rules for the required columns of ``table``."""
    return required(*(field.name for field in table.fields if field.required))


def fits_type_rule(column: str, stored_type: DataType) -> ValidationRule:
    """Build a rule requiring non-null values to be castable to ``stored_type``."""
    cast_failed = isnotnull(column) & col(column).try_cast(stored_type).isNull()
    return ValidationRule(column, "out_of_range", cast_failed)


def domain_rules(df: DataFrame, table: Table) -> list[ValidationRule]:
    """Build rules for maximum string length (in code points) and storage type compatibility."""
    rules = []
    for field in table.fields:
        name = field.name
        stored_type = field.stored_as or field.type
        if field.max_length is not None:
            rules.append(
                ValidationRule(name, "too_long", length(name) > field.max_length)
            )
        if df.schema[name].dataType != stored_type:
            rules.append(fits_type_rule(name, stored_type))
    return rules


def row_rules(df: DataFrame, table: Table) -> list[ValidationRule]:
    """Build all row-level rules for ``table``. New rows may not have an id column yet."""
    if table.id not in df.columns:
        table = replace(table, fields=table.sent_fields)
    return [*required_rules(table), *domain_rules(df, table)]


def foreign_key_rules(
    df: DataFrame, foreign_keys: Iterable[ForeignKey], parents: TableProvider
) -> tuple[DataFrame, list[ValidationRule]]:
    """Flag whether each row's parents exist, and return the flagged rows and matching rules."""
    flagged_df, rules = df, []
    for fk in foreign_keys:
        flag = f"_{fk.column}_known"
        parent_ids_df = prefilter_by_batch(
            parents[fk.parent].select(fk.column), df, fk.column
        )
        flagged_df = flag_matches(flagged_df, parent_ids_df, fk.column, flag, base=df)
        rules.append(
            ValidationRule(fk.column, "unknown", isnotnull(fk.column) & ~col(flag))
        )
    return flagged_df, rules


def uniqueness_rules(
    flagged_df: DataFrame,
    df: DataFrame,
    unique_keys: Iterable[Sequence[str]],
    stored: DataFrame,
) -> tuple[DataFrame, list[ValidationRule]]:
    """Build rules marking a value ``taken`` if a stored row or one with a lower ``row_id`` has it.

    ``flagged_df`` is the incoming ``df`` plus any existing flag columns. Return it with additional
    flag columns, along with the rules that use them.
    """
    rules = []
    for columns in map(list, unique_keys):
        owner_col = f"_{columns[0]}_holder"
        existing_df = prefilter_by_batch(stored.select(columns), df, *columns)
        values_df = df.select(*columns, "row_id").unionByName(
            existing_df, allowMissingColumns=True
        )
        # Stored rows have a null row_id, so every incoming row with the same value is rejected.
        owner_id = F.expr("if(every(row_id IS NOT NULL), min(row_id), NULL)").alias(
            owner_col
        )
        flagged_df = skew_join(
            flagged_df,
            values_df.groupBy(columns).agg(owner_id),
            columns,
            "left",
            base=df,
        )
        is_duplicate = ~any_null(columns) & ~col(owner_col).eqNullSafe(col("row_id"))
        rules.append(ValidationRule("+".join(columns), "taken", is_duplicate))
    return flagged_df, rules


def format_reasons(rules: Iterable[ValidationRule], *reason_cols: str) -> Column:
    """Format a row's violations, e.g. ``email:missing,last_name:too_long``; null if it has none."""
    reasons = concat_ws(
        ",", *reason_cols, *(when(rule.broken, rule.reason) for rule in rules)
    )
    return nullif(reasons, lit(""))


def with_reasons(df: DataFrame, rules: Iterable[ValidationRule]) -> DataFrame:
    """Add or extend the ``reasons`` column and drop the underscore-prefixed flag columns."""
    reason_cols = {"reasons"}.intersection(df.columns)
    data_cols = [
        name
        for name in df.columns
        if not name.startswith("_") and name not in reason_cols
    ]
    return df.select(*data_cols, format_reasons(rules, *reason_cols).alias("reasons"))


def get_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping the ``reasons`` column."""
    return checked_df.filter(isnull("reasons")).drop("reasons")


def bad_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``reasons``."""
    return checked_df.filter(isnotnull("reasons"))


def split_batches(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted and rejected, rejecting any batch that contains an invalid row.

    Only the rejected rows include ``reasons``.
    """
    failed_batches_df = bad_rows(checked_df).select("batch_id").distinct()
    rejected_df = skew_join(checked_df, failed_batches_df, "batch_id", "semi").fillna(
        "batch_id:rejected", "reasons"
    )
    accepted_df = skew_join(checked_df, failed_batches_df, "batch_id", "anti")
    return accepted_df.select(checked_df.columns).drop("reasons"), rejected_df.select(
        checked_df.columns
    )


def any_null(columns: Sequence[str]) -> Column:
    """Test whether any of ``columns`` is null, in a form that allows Parquet predicate pushdown."""
    return F.expr(" OR ".join(f"{column} IS NULL" for column in columns))


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicated values of ``columns``, ignoring rows where any of them is null."""
    counts_df = df.filter(~any_null(columns)).groupBy(*columns).count()
    return counts_df.filter("count > 1").drop("count")


@dataclass(frozen=True)
class ValidationResult:
    """A table's rows annotated with ``reasons``, plus the total and invalid row counts."""

    checked: DataFrame
    row_count: int
    bad_count: int


def validate_table(
    df: DataFrame, table: Table, parents: TableProvider, stored: DataFrame | None = None
) -> DataFrame:
    """Add ``reasons`` for all rules of ``table``, as if ``df`` were appended to ``stored``."""
    return validate_and_count(df, table, parents, stored).checked


def validate_and_count(
    df: DataFrame,
    table: Table,
    parents: TableProvider,
    stored: DataFrame | None = None,
    named: Mapping[str, DataFrame] | None = None,
) -> ValidationResult:
    """Validate as ``validate_table`` does, and also count the total and invalid rows.

    ``named`` optionally maps foreign key columns to their precomputed distinct values.

    Primary key, unique and foreign key constraints are checked on distinct values only. The primary
    key pass also counts total rows and rows that fail row-level rules. Rows are joined to violating
    values only for constraints that fail, so a valid table's full rows are never shuffled.
    """
    flagged_df, rules = df, row_rules(df, table)
    counts_df = _compute_validation_counts(df, table, rules, stored)
    cross_row_checks = list(
        _find_cross_row_violations(df, table, parents, stored, named or {})
    )
    # Skip the first check (the primary key), which counts_df already covers.
    violation_count_dfs = (
        violations_df.select(lit(str(index)).alias("finding"), lit(1).alias("count"))
        for index, (_, violations_df) in enumerate(cross_row_checks[1:], 1)
    )
    totals = dict(
        union_all([counts_df, *violation_count_dfs])
        .groupBy("finding")
        .sum("count")
        .collect()
    )

    for index, (violation, violations_df) in enumerate(cross_row_checks):
        if totals.get(str(index)):
            columns = violations_df.columns
            flag = f"_breaks_{index}"
            flagged_df = flag_matches(
                flagged_df, materialize(violations_df), columns, flag, base=df
            )
            rules.append(ValidationRule("+".join(columns), violation, col(flag)))
    checked_df = with_reasons(flagged_df, rules)
    bad_count = (
        totals.get("flawed", 0) if flagged_df is df else bad_rows(checked_df).count()
    )
    return ValidationResult(checked_df, totals.get("rows", 0), bad_count)


def _find_cross_row_violations(
    df: DataFrame,
    table: Table,
    parents: TableProvider,
    stored: DataFrame | None,
    named: Mapping[str, DataFrame],
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each cross-row constraint's violation type and violating values, primary key first."""
    for columns in (table.key, *([name] for name in table.unique_columns)):
        values_df = df.select(*columns)
        if stored is not None:
            values_df = values_df.union(
                prefilter_by_batch(stored.select(*columns), df, *columns)
            )
        yield "repeated", find_duplicate_values(values_df, columns)
    for fk in table.foreign_keys:
        values_df = named.get(fk.column, df.select(fk.column).distinct()).select(
            fk.column
        )
        parent_df = parents[fk.parent]
        yield "unknown", values_df.filter(isnotnull(fk.column)).join(
            parent_df, fk.column, "anti"
        )


def _compute_validation_counts(
    df: DataFrame,
    table: Table,
    rules: Sequence[ValidationRule],
    stored: DataFrame | None,
) -> DataFrame:
    """Compute partial counts of ``rows``, invalid rows (``flawed``) and duplicate keys (``0``).

    Each range of 64 ids is packed into one bitmask, greatly reducing shuffle for sequential ids.
    """
    is_invalid = reduce(or_, (rule.broken for rule in rules))
    keys_df = df.select(*table.key, coalesce(is_invalid, lit(False)).alias("flawed"))
    if stored is not None:
        existing_df = prefilter_by_batch(stored.select(*table.key), df, *table.key)
        keys_df = keys_df.unionByName(existing_df, allowMissingColumns=True)
    non_null_count = count_if(~any_null(table.key))
    if table.id and keys_df.schema[table.id].dataType == BIGINT:
        grouped = keys_df.groupBy(shiftright(table.id, 6))
        distinct_count = F.expr(
            f"bit_count(bit_or(shiftleft(1L, int({table.id} & 63))))"
        )
    else:
        grouped = keys_df.groupBy(*table.key)
        distinct_count = least(non_null_count, lit(1))
    count_exprs = {
        "rows": count("flawed"),
        "flawed": count_if("flawed"),
        "0": non_null_count - zeroifnull(distinct_count),
    }
    counts_df = grouped.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    return counts_df.unpivot([], list(count_exprs), "finding", "count")

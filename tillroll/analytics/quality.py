"""Data quality reports on schema constraint violations in incoming feeds and stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from tillroll.operators import union_all
from tillroll.operators.integrity import (
    any_null,
    domain_rules,
    format_reasons,
    required_rules,
)
from tillroll.operators.versions import deduplicate_feed
from tillroll.schema import (
    CUSTOMERS,
    INT,
    NEW_CUSTOMERS,
    NEW_ORDER_ITEMS,
    NEW_ORDERS,
    TABLES,
    ForeignKey,
    Table,
)
from tillroll.sources.tables import Source, read

INSERT_FEEDS = (NEW_CUSTOMERS, NEW_ORDERS, NEW_ORDER_ITEMS)


def check_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in each required column of the insert feeds, with the first affected row id."""

    def check_feed(feed: Table) -> DataFrame:
        rules = required_rules(feed)
        null_flags = read(spark, source, feed).select(
            "row_id", *(rule.broken.alias(rule.column) for rule in rules)
        )
        column_stats = [
            struct(
                lit(rule.column).alias("column_name"),
                count("*").alias("rows_checked"),
                count_if(rule.column).alias("null_rows"),
                expr(f"min(row_id) FILTER (WHERE {rule.column})").alias("first_row_id"),
            )
            for rule in rules
        ]
        stats_df = deduplicate_feed(null_flags).agg(
            array(*column_stats).alias("findings")
        )
        return stats_df.select(_table_name_column(feed), inline("findings"))

    return union_all(map(check_feed, INSERT_FEEDS))


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find null and duplicate primary keys in the incoming orders and order lines.

    ``n_versions`` counts distinct records, so 1 on a duplicate key means it was only redelivered.
    """

    def check_feed(feed: Table) -> DataFrame:
        has_null_key = any_null(feed.key)
        violation = when(has_null_key, "null_key").otherwise("repeated_key")
        return (
            read(spark, source, feed)
            .groupBy(*feed.key)
            .agg(
                count("*").alias("n_rows"), count_distinct("row_id").alias("n_versions")
            )
            .filter(has_null_key | (col("n_rows") > 1))
            .select(
                _table_name_column(feed),
                *feed.key,
                violation.alias("violation"),
                "n_rows",
                "n_versions",
            )
        )

    return check_feed(NEW_ORDER_ITEMS).unionByName(
        check_feed(NEW_ORDERS), allowMissingColumns=True
    )


def check_unique_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find unique constraint violations across stored rows and pending sign-ups combined."""

    def unpivot_unique_columns(df: DataFrame, table: Table, is_new: bool) -> DataFrame:
        return df.unpivot([], table.unique_columns, "column", "repeated_value").select(
            concat(lit(f"{table.name}."), "column").alias("rule_name"),
            "repeated_value",
            lit(is_new).alias("is_new"),
        )

    stored_dfs = [
        unpivot_unique_columns(read(spark, source, table), table, is_new=False)
        for table in TABLES
        if table.unique_columns
    ]
    incoming_df = unpivot_unique_columns(
        deduplicate_feed(read(spark, source, NEW_CUSTOMERS)), CUSTOMERS, is_new=True
    )
    return (
        union_all([*stored_dfs, incoming_df])
        .filter(isnotnull("repeated_value"))
        .groupBy("rule_name", "repeated_value")
        .agg(
            count_if(~col("is_new")).alias("stored_rows"),
            count_if("is_new").alias("new_rows"),
        )
        .filter("stored_rows + new_rows > 1")
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign key values in stored and incoming rows, with their row counts.

    Child rows are counted per id first, so a hot key joins to the parent table as a single row.
    """

    def find_orphaned_keys(child: Table, foreign_key: ForeignKey) -> DataFrame:
        child_df = read(spark, source, child).filter(isnotnull(foreign_key.column))
        n_rows = count_distinct("row_id") if child in INSERT_FEEDS else count("*")
        parent_ids = read(spark, source, foreign_key.parent).select(foreign_key.column)
        return (
            child_df.groupBy(foreign_key.column)
            .agg(n_rows.alias("n_rows"))
            .join(
                (
                    parent_ids.distinct()
                    if foreign_key.parent in INSERT_FEEDS
                    else parent_ids
                ),
                foreign_key.column,
                "anti",
            )
            .select(
                _table_name_column(child),
                lit(foreign_key.column).alias("column_name"),
                col(foreign_key.column).alias("missing_id"),
                "n_rows",
            )
        )

    child_tables = (*TABLES, *INSERT_FEEDS)
    return union_all(
        find_orphaned_keys(child, key)
        for child in child_tables
        for key in child.foreign_keys
    )


def check_value_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming strings that are too long and numbers that don't fit their column's type."""

    def check_feed(feed: Table) -> DataFrame:
        feed_df = read(spark, source, feed)
        rules = domain_rules(feed_df, feed)
        rule_results = [
            struct(
                lit(rule.column).alias("column_name"),
                lit(rule.violation).alias("violation"),
                _text_length(rule.column, rule.violation).alias("text_length"),
                rule.broken.alias("broken"),
            )
            for rule in rules
        ]
        invalid_df = feed_df.filter(format_reasons(rules).isNotNull())
        return invalid_df.select(
            _table_name_column(feed), "row_id", inline(array(*rule_results))
        )

    # Deduplicate redeliveries last, so only the violations are shuffled instead of the full feeds.
    return (
        union_all(map(check_feed, INSERT_FEEDS))
        .filter("broken")
        .drop("broken")
        .distinct()
    )


def _table_name_column(table: Table) -> Column:
    return lit(table.file_name).alias("table_name")


def _text_length(column: str, violation: str) -> Column:
    return length(column) if violation == "too_long" else lit(None).cast(INT)

"""Customer analytics: order history, RFM scores, cohort retention and duplicate accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_diff,
    isnotnull,
    lit,
    months_between,
    posexplode,
)

from tillroll.functions.clock import day_of, month_of
from tillroll.functions.money import sum_money
from tillroll.functions.text import normalize_email, normalize_phone
from tillroll.operators.components import connected_components
from tillroll.operators.ordering import exact_quantiles, with_running_totals
from tillroll.operators.skew import skew_join
from tillroll.schema import CUSTOMERS, INT, NEW_CUSTOMERS, ORDERS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, read

MAX_SCORE = 5


def get_orders_by_email(
    emails: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return all orders for accounts that exactly match one of ``emails``.

    An account without orders gets one row with null order columns.
    """
    distinct_emails = emails.select("email").distinct()
    accounts = customers.select("customer_id", "email")
    matched_accounts = materialize(
        skew_join(accounts, distinct_emails, "email", "semi").select(
            "customer_id", "email"
        )
    )
    # An outer join from the accounts would send all orders of a house account to one task.
    with_orders = skew_join(
        orders.filter(isnotnull("customer_id")), matched_accounts, "customer_id"
    )
    buyer_ids = with_orders.select("customer_id").distinct()
    without_orders = matched_accounts.join(buyer_ids, "customer_id", "anti")
    return without_orders.unionByName(with_orders, allowMissingColumns=True)


def find_customer_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find existing accounts whose email matches a pending sign-up, along with their orders."""
    return get_orders_by_email(
        read(spark, source, NEW_CUSTOMERS),
        read(spark, source, CUSTOMERS),
        read(spark, source, ORDERS),
    )


def customer_order_history(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's orders, adding days since the previous order and cumulative spend."""
    orders = (
        read(spark, source, ORDERS).filter(isnotnull("customer_id")).drop("store_id")
    )
    history = with_running_totals(
        orders.withColumn("one", lit(1)),
        ["customer_id"],
        ["order_timestamp", "order_id"],
        totals={"order_no": "one", "spend_to_date": "total_amount"},
        previous={"previous_time": "order_timestamp"},
    )
    gap_days = date_diff(day_of("order_timestamp"), day_of("previous_time"))
    return history.select(
        "order_id",
        "customer_id",
        "order_no",
        gap_days.alias("days_since_previous"),
        "spend_to_date",
    )


def customer_value_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each known buyer from 1 to 5 on recency, frequency and spend (RFM).

    A score is 1 plus the number of full quintiles of buyers who rank strictly lower, so equal
    values get equal scores. Recency is relative to the latest order date in the whole table.
    """
    orders = read(spark, source, ORDERS)
    last_order_date = day_of(F.max("order_timestamp"))
    buyers = materialize(
        orders.groupBy("customer_id")
        .agg(
            last_order_date.alias("last_day"),
            count("*").alias("order_count"),
            sum_money().alias("lifetime_spend"),
        )
        .join(read(spark, source, CUSTOMERS), "customer_id", "semi")
        .withColumn(
            "recency_days", date_diff(orders.agg(last_order_date).scalar(), "last_day")
        )
        .select("customer_id", "recency_days", "order_count", "lifetime_spend")
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "spend_score": col("lifetime_spend") * 100,
    }
    thresholds = exact_quantiles(buyers.withColumns(metrics), list(metrics), MAX_SCORE)
    scores = {
        name: sum(
            ((metric > threshold).cast(INT) for threshold in thresholds[name]), lit(1)
        )
        for name, metric in metrics.items()
    }
    return buyers.withColumns(scores)


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Both windows run over data that is already aggregated to one row per month.
    """
    monthly_spend = (
        read(spark, source, ORDERS)
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id", month_of("order_timestamp").alias("month"))
        .agg(sum_money().alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast(INT).alias("months_since")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_spend.groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), sum_money("spend").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def duplicate_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that are transitively linked by a normalized email or phone number.

    ``group_id`` is the group's smallest customer id. Accounts that share a contact are linked only
    to the lowest id among them, so a placeholder value on millions of accounts produces a star
    graph instead of an edge for every pair.
    """
    customers = read(spark, source, CUSTOMERS)
    normalized_contacts = array(
        normalize_email("email"), normalize_phone("phone_number")
    )
    contacts = customers.select(
        "customer_id", posexplode(normalized_contacts).alias("kind", "contact")
    )
    contacts = contacts.filter("contact != ''")
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("a"), count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    edges = skew_join(contacts, shared_contacts, ["kind", "contact"]).selectExpr(
        "a", "customer_id AS b"
    )
    members = connected_components(edges.filter("a != b")).withColumnRenamed(
        "vertex", "customer_id"
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    return customers.join(
        skew_join(members, groups, "component"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )

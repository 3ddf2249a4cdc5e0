"""Reports on the sales in the purchases topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.plans import sales as plan
from souk.sources.tables import TableFolder


def purchase_topic_consume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sale in the purchases topic, its first delivery."""
    return plan.consume_purchases(TableFolder(spark, tables_dir).purchase_messages)


def seller_sales_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every seller lists and sold, to how many buyers and for how much."""
    t = TableFolder(spark, tables_dir)
    return plan.seller_report(plan.consume_purchases(t.purchase_messages), t.products, t.users)


def daily_activity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, logins, sales and revenue per day, and how many visitors bought."""
    t = TableFolder(spark, tables_dir)
    return plan.daily_activity(t.visits, t.sessions, plan.consume_purchases(t.purchase_messages))


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products that most buyers of each product also bought."""
    messages = TableFolder(spark, tables_dir).purchase_messages
    return plan.bought_together(plan.consume_purchases(messages))


def buyer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many first-time buyers of each week bought again in later weeks."""
    messages = TableFolder(spark, tables_dir).purchase_messages
    return plan.buyer_retention(plan.consume_purchases(messages))


def purchase_event_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published sales checked against the accounts and the catalog."""
    t = TableFolder(spark, tables_dir)
    return plan.audit_sales(plan.consume_purchases(t.purchase_messages), t.users, t.products)

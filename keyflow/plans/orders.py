"""Orders enriched with the profile of their buyer.

``shop_orders`` and ``shop_members`` are logs exported with their partitions.
``partition`` and ``position`` identify a record, but positions of different
partitions cannot be compared, so records are ordered by time, then partition,
then position. The buyer is a field of the order, not its record key, so orders
are looked up by a key of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import json_object, text_field
from keyflow.operators import as_of_join
from keyflow.plans.users import enrichment_text
from keyflow.sources import distinct_records, read_partitioned_log

ORDER_LOG = "shop_orders"
MEMBER_LOG = "shop_members"


def order_records(orders: DataFrame, *, distinct: bool = True) -> DataFrame:
    """Orders with a key and a value: ``partition, position, key, value, buyer, at``.

    ``buyer`` is the text field ``user`` of the order, null if there is none.
    Redelivered copies are dropped if ``distinct``."""
    records = orders.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select("partition", "position", "ts", "key", "value")
    records = distinct_records(records) if distinct else records
    parsed = records.withColumn("order", json_object(F.col("value")))
    return parsed.select("partition", "position", "key", "value", text_field(F.col("order"), "user").alias("buyer"), F.unix_micros("ts").alias("at"))


def enrich_by_buyer(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Every order with its buyer's profile at the time of the order:
    ``partition, position, key, buyer, purchase, profile``. A profile written at
    the very time of the order counts as earlier."""
    changes = distinct_records(
        members.where(F.col("key").isNotNull()).select(
            F.col("key").alias("buyer"), F.unix_micros("ts").alias("at"), "partition", "position", F.col("value").alias("profile")
        )
    )
    # Members' columns after ``at`` are in the order that settles equal times.
    matched = as_of_join(order_records(orders), changes, "buyer", "at", include_equal=True)
    return matched.select("partition", "position", "key", "buyer", F.col("value").alias("purchase"), F.col("match.profile").alias("profile"))


def order_sinks(enriched: DataFrame) -> DataFrame:
    """Rows for both output logs: every order goes to ``left``, matched ones also to ``inner``."""
    sinks = F.when(F.col("profile").isNotNull(), F.array(F.lit("left"), F.lit("inner"))).otherwise(F.array(F.lit("left")))
    text = enrichment_text(F.col("purchase"), F.col("profile"))
    return enriched.select(F.explode(sinks).alias("sink"), "partition", "position", "key", "buyer", text.alias("value"))


def enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both output logs of the order enrichment."""
    orders = read_partitioned_log(spark, tables_dir, ORDER_LOG)
    return order_sinks(enrich_by_buyer(orders, read_partitioned_log(spark, tables_dir, MEMBER_LOG)))


def enrich_orders_by_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order as a text record with its buyer's profile."""
    return enriched_orders(spark, tables_dir).where("sink = 'left'").drop("sink")


# --- Reference SQL (DuckDB) --------------------------------------------------

ENRICH_ORDERS_BY_BUYER_SQL = """
WITH o AS (SELECT DISTINCT "partition", "position", ts, key, value,
                  CASE WHEN json_valid(value) THEN value END AS j
           FROM shop_orders WHERE key IS NOT NULL AND value IS NOT NULL),
b AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.user') = 'VARCHAR'
                     THEN json_extract_string(j, '$.user') END AS buyer FROM o),
m AS (SELECT key, ts, last(value ORDER BY "partition", "position") AS value FROM shop_members
      WHERE key IS NOT NULL GROUP BY key, ts)
SELECT b."partition", b."position", b.key, b.buyer,
       CASE WHEN m.value IS NOT NULL THEN 'Purchase=' || b.value || ', User Info[' || m.value || ']'
            ELSE 'Purchase=' || b.value || ', User Info=null' END AS value
FROM b ASOF LEFT JOIN m ON b.buyer = m.key AND b.ts >= m.ts
"""

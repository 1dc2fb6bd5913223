"""Duplicate-account detection: shared e-mail keys, identity clusters and look-alike product names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.functions.keys import email_key, name_key, phone_key
from snapline.operators.components import connected_components


def shared_keys(df: DataFrame, key: F.Column, id_col: str = "id") -> DataFrame:
    """Keys held by at least two distinct ids: ``key, ids (sorted), count``."""
    keyed = df.select(key.alias("key"), F.col(id_col).alias("_id")).where(
        F.col("key").isNotNull() & F.col("_id").isNotNull()
    )
    pairs = keyed.distinct()
    grouped = pairs.groupBy("key").agg(F.sort_array(F.collect_list("_id")).alias("ids"), F.count(F.lit(1)).alias("n"))
    return grouped.where(F.col("n") >= 2)


def email_duplicates(customers: DataFrame) -> DataFrame:
    dups = shared_keys(customers, email_key("email"))
    return dups.select(F.col("key").alias("email_key"), F.col("ids").alias("customer_ids"), F.col("n").alias("customers"))


def product_name_duplicates(products: DataFrame) -> DataFrame:
    dups = shared_keys(products.where(F.col("name").isNotNull()), name_key("name"))
    return dups.select(F.col("ids").alias("product_ids"), F.col("n").alias("products"))


def identity_edges(customers: DataFrame) -> DataFrame:
    """``(a, b)``: each customer id linked to its e-mail key and to its phone key.

    Ids carry the prefix ``0`` and keys ``1``, so an id and a key never coincide and every id sorts
    before every key: the least node of a component is its least customer id.
    """
    base = customers.where(F.col("id").isNotNull())
    node = F.concat(F.lit("0"), "id").alias("a")
    emails = base.select(node, F.concat(F.lit("1e:"), email_key("email")).alias("b"))
    phones = base.select(node, F.concat(F.lit("1p:"), phone_key("phone")).alias("b"))
    return emails.unionByName(phones).where(F.col("b").isNotNull())


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Customers in a cluster of at least two ids: ``customer_id, cluster_id, cluster_size``."""
    comps = connected_components(identity_edges(customers)).where(F.col("node").startswith("0"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes.where(F.col("cluster_size") >= 2), "component").select(
        F.expr("substr(node, 2)").alias("customer_id"), F.expr("substr(component, 2)").alias("cluster_id"), "cluster_size"
    )

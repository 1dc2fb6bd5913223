"""A copy of a delivery for analysts: it can be joined and counted on, but not traced back to people."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.functions.keys import email_key
from snapline.plans import lake
from snapline.session import checkpoint_dir
from snapline.sources.storage import spark_path
from snapline.specs import CHARGES

#: Customer columns that say nothing about a single person.
PLAIN_COLUMNS = ("address_country", "currency", "created", "balance", "delinquent", "deleted")


def token(value: Column, secret: str) -> Column:
    """SHA-256 of a secret followed by the text, in hexadecimal; NULL stays NULL.

    Without the secret nobody can find a text's token by trying texts.
    """
    return F.sha2(F.concat(F.lit(secret), value), 256)


def masked_customers(customers: DataFrame, secret: str) -> DataFrame:
    """Customers with tokens for id and e-mail; equal addresses, whatever their case or outer blanks, have equal tokens."""
    return customers.select(token(F.col("id"), secret).alias("customer_token"), token(email_key("email"), secret).alias("email_token"), *PLAIN_COLUMNS)


def masked_charges(charges: DataFrame, secret: str) -> DataFrame:
    """Charges with the declared columns and the tokens of their customer and receipt address."""
    return charges.select(*CHARGES.columns, token(F.col("customer_id"), secret).alias("customer_token"), token(email_key("receipt_email"), secret).alias("email_token"))


def write_masked_copy(customers: DataFrame, charges: DataFrame, path: str, secret: str) -> tuple[DataFrame, DataFrame]:
    """Write both masked tables below ``path`` and read them back.

    Raises unless as many charges find their customer as before.
    """
    spark = customers.sparkSession
    masked = {"customers": masked_customers(customers, secret), "charges": masked_charges(charges, secret)}
    for name, rows in masked.items():
        rows.write.parquet(spark_path(path, name))
    copied = {name: spark.read.schema(rows.schema).parquet(spark_path(path, name)) for name, rows in masked.items()}
    before = charges.join(customers.select("id"), charges["customer_id"] == customers["id"], "left_semi").count()
    after = copied["charges"].join(copied["customers"].select("customer_token"), "customer_token", "left_semi").count()
    if before != after:
        raise ValueError(f"{after} masked charges find their customer, not {before}")
    return copied["customers"], copied["charges"]


def masked_delivery_copy(spark: SparkSession, tables_dir: str, path: str | None = None, secret: str = "analysts-2024:") -> DataFrame:
    """The masked customers of the latest delivery, written with its masked charges to ``path`` or a new folder."""
    folder = lake.latest_delivery(spark, tables_dir)
    customers, charges = (lake.delivery(spark, tables_dir, t, folder) for t in ("customers", "charges"))
    return write_masked_copy(customers, charges, path or new_folder(spark), secret)[0]


def new_folder(spark: SparkSession) -> str:
    """A new folder's path on the cluster's shared storage."""
    return spark_path(checkpoint_dir(spark), f"masked-{uuid.uuid4().hex}")


MASKED_DELIVERY_COPY_SQL = r"""
SELECT sha256('analysts-2024:' || id) AS customer_token,
       sha256('analysts-2024:' || nullif(lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '')) AS email_token,
       address_country, currency, created, balance, delinquent, deleted
FROM snap_customers WHERE snapshot = '2024053106'"""

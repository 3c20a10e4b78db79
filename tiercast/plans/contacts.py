"""Contact records: e-mail flags and the latest contact per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions import email_is_valid
from tiercast.operators.latest import latest_per_key
from tiercast.sources.tables import read_table


def contacts_email_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each contact with its e-mail and whether the address is well formed."""
    contacts = read_table(spark, source_dir, "contacts", ["contact_id", "email"])
    return contacts.withColumn("email_valid", email_is_valid("email"))


def latest_contact_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recently updated contact of each customer (ties: greatest
    contact_id); contacts without a customer are left out."""
    contacts = read_table(spark, source_dir, "contacts", ["customer_id", "contact_id", "email", "updated_at"])
    known = contacts.where(F.col("customer_id").isNotNull())
    return latest_per_key(known, ["customer_id"], ["updated_at", "contact_id"])

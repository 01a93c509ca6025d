"""The register of contacts: every person and organisation of the retained accounts under one id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import assign_keys
from ..session import fresh_path
from .contacts import debtor_contacts, related_party_contacts, representatives
from .insurance import insurance_parties

KINDS = ("debtor", "representative", "related_party", "insurance")  # in the order of their ids


def _contacts(rows: DataFrame, kind: str, key: Column, represents: Column | None = None, active: Column | None = None) -> DataFrame:
    return rows.select(F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), "full_debt_code", key.alias("contact_key"),
                       (F.lit(None) if represents is None else represents).cast("string").alias("represents_key"),
                       (F.lit(True) if active is None else active).alias("active"))


def contact_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write contacts and their account links as two tables, and return them joined.

    Ids run by kind, account and key, so they don't depend on the order of the input. Rows that repeat a
    key within an account are one contact. A representative stands for its debtor, or for the insured.
    """
    found = _contacts(debtor_contacts(spark, source_dir), "debtor", F.col("debtor_code")).unionByName(
        _contacts(representatives(spark, source_dir), "representative", F.concat("debtor_code", F.lit("*REP")), F.col("debtor_code"), F.col("active"))
    ).unionByName(
        _contacts(related_party_contacts(spark, source_dir).filter(F.col("zid").isNotNull()), "related_party", F.col("zid"))
    ).unionByName(
        _contacts(insurance_parties(spark, source_dir), "insurance", F.col("party_key"), F.col("represents_key")))
    key = ["rank", "kind", "full_debt_code", "contact_key"]
    contacts = found.groupBy(*key).agg(F.max("represents_key").alias("represents_key"), F.max("active").alias("active"))
    contacts = assign_keys(contacts, [F.col("rank"), F.col("full_debt_code"), F.col("contact_key")], "contact_id")

    stood_for = contacts.filter(F.col("kind").isin("debtor", "insurance")).select(
        F.when(F.col("kind") == "debtor", "representative").otherwise("insurance").alias("kind"), "full_debt_code",
        F.col("contact_key").alias("represents_key"), F.col("contact_id").alias("represents_contact_id"))
    linked = contacts.join(stood_for, ["kind", "full_debt_code", "represents_key"], "left")
    contacts_path, links_path = fresh_path(spark, "contacts"), fresh_path(spark, "account-contacts")
    contacts.select("contact_id", "kind", "contact_key").write.parquet(contacts_path)
    linked.select("contact_id", "full_debt_code", "represents_contact_id", "active").write.parquet(links_path)
    return spark.read.parquet(contacts_path).join(spark.read.parquet(links_path), "contact_id").select(
        "kind", "full_debt_code", "contact_key", "contact_id", "represents_contact_id", "active")

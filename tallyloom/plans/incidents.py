"""Insured incidents: the incident with its address, the insurance policy, the claim and the witnesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..operators.codes import CodeBook, Policy
from ..operators.families import with_children, write_linked
from ..session import fresh_path
from ..sources.tables import Tables
from .accounts import STAMPS, stamp_audit
from .codes import incident_types, resolve_states
from .context import DEFAULT_CONTEXT, RunContext
from .insurance import filled, party_key
from .messages import account_ids

#: Characters that the target keeps of an incident's description and of a witness's remark.
REMARK_WIDTH = 500
INSURED, INSURER = "INS", "TPI"


def witnesses(related: DataFrame, book: CodeBook) -> DataFrame:
    """Related parties that are witnesses by their relationship or gave a statement."""
    related = book.resolve(related, "related_party_type_code", "relationship", "rel", Policy(unmapped_label="Secondary Contact"))
    name = F.concat_ws(" ", filled("first_name"), filled("last_name"))
    return related.filter((F.col("rel_label") == "Witness") | ~is_blank("witness_statement")).select(
        F.col("extended_debt_code").alias("full_debt_code"), F.col("zid").alias("witness_key"),
        F.when(name != "", name).alias("witness_name"), filled("witness_statement").substr(1, REMARK_WIDTH).alias("remark"))


def build_incidents(t: Tables, accounts: DataFrame, path: str, ctx: RunContext = DEFAULT_CONTEXT) -> dict[str, DataFrame]:
    """Write the incidents of ``accounts`` (full_debt_code, account_id) with all that hangs on them.

    An account has an incident when it is in the insurance extract; the account's cause text gives its
    type. A policy exists where the insured is named and a policy field is filled, a claim where its number
    is. All tables carry incident_id and the load's stamps.
    """
    book = CodeBook(t.code_lookups)
    rows = t.account_details.filter(F.col("insurance").isNotNull()).select("full_debt_code", "insurance.*").join(accounts, "full_debt_code").join(
        t.debt_accounts.select("full_debt_code", "cause_description"), "full_debt_code")
    rows = resolve_states(incident_types(rows, book).withColumn("state", filled("incident_state")), "state", book)

    def incidents(keyed: DataFrame) -> DataFrame:
        return keyed.select(
            "incident_id", "account_id", "full_debt_code", "incident_type", F.col("incident_type_id").cast("int"), "incident_date",
            filled("incident_description").substr(1, REMARK_WIDTH).alias("description"), filled("incident_place").alias("street"),
            filled("incident_suburb").alias("suburb"), "state", "state_id", filled("incident_postcode").alias("postcode"))

    def policies(keyed: DataFrame) -> DataFrame:
        fields = {"policy_no": "policy_no", "registration": "registration", "insured_items": "description"}
        found = keyed.filter(~is_blank("insured_surname")).select(
            "incident_id", party_key(INSURED).alias("insured_key"), *[filled(f"insured_property_{c}").alias(n) for n, c in fields.items()])
        return found.filter(F.coalesce(*fields).isNotNull())

    def claims(keyed: DataFrame) -> DataFrame:
        insurer = ~is_blank("insurer_name_on_document") | ~is_blank("insurer_code")
        return keyed.filter(~is_blank("insurer_claim_no")).select(
            "incident_id", filled("insurer_claim_no").alias("claim_no"), F.when(insurer, party_key(INSURER)).alias("insurer_key"),
            F.lit(False).alias("liability_admitted"))

    def present(keyed: DataFrame) -> DataFrame:
        return witnesses(t.related_parties, book).join(keyed.select("full_debt_code", "incident_id"), "full_debt_code").drop("full_debt_code")

    tables = {"incidents": incidents, "policies": policies, "claims": claims, "witnesses": present}
    return write_linked(rows, [F.col("full_debt_code")], "incident_id", path,
                        {name: lambda keyed, build=build: stamp_audit(build(keyed), ctx) for name, build in tables.items()})


def incidents(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """The written incidents of migrated accounts, each with its policies, claims and witnesses."""
    t = Tables(spark, source_dir)
    written = build_incidents(t, account_ids(t), fresh_path(spark, "incidents"), ctx)
    plain = {name: table.drop(*STAMPS) for name, table in written.items()}
    return with_children(plain.pop("incidents"), "incident_id", {name: table.drop("load_id") for name, table in plain.items()})

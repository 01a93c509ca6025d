"""Insurance jobs: the parties to an insured incident with their phones, emails and addresses.

An account has at most one insurance row, wide, with a group of fields per role. Each job turns that row
into one row per role in a single scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank, strip_ws
from ..operators.codes import CodeBook
from ..operators.reshape import explode_multivalue
from ..sources.tables import Tables
from . import sql_parts as q
from .codes import resolve_states
from .contacts import retained_keys


@dataclass(frozen=True)
class Role:
    """Fields of one party; it exists where one of its ``names`` is filled, the first of them counts."""

    code: str
    names: tuple[str, ...]
    email: str
    phones: tuple[tuple[str, str], ...]
    first_name: str | None = None
    address: str | None = None
    represents: str | None = None


ROLES = (
    Role("INS", ("insured_surname",), "insured_email",
         (("insured_phone_m", "Mobile"), ("insured_phone_h", "Home"), ("insured_phone_w", "Work")), "insured_first_name", "insured"),
    Role("IPR", ("rep_name",), "rep_email", (("rep_phone_no", "Mobile"),), address="rep", represents="INS"),
    Role("IPD", ("insured_driver_name",), "insured_driver_email",
         (("insured_driver_phone_h", "Home"), ("insured_driver_phone_w", "Work")), address="insured_driver"),
    Role("TPD", ("tpd_name",), "tpd_email", (("tpd_phone_m", "Mobile"), ("tpd_phone_h", "Home"), ("tpd_phone_w", "Work")), address="tpd"),
    Role("TPO", ("tpo_surname",), "tpo_email", (("tpo_phone_h", "Home"), ("tpo_phone_w", "Work")), "tpo_first_name", "tpo"),
    Role("TPI", ("insurer_name_on_document", "insurer_code"), "insurer_email", (("insurer_phone_no", "Home"),)),
)
INCIDENT = "INCIDENT"


def insured_accounts(t: Tables) -> DataFrame:
    """The insurance fields of retained accounts."""
    rows = t.account_details.filter(F.col("insurance").isNotNull()).select("full_debt_code", "insurance.*")
    return rows.join(retained_keys(t), "full_debt_code", "left_semi")


def filled(column: str) -> Column:
    """The trimmed value, NULL where nothing is left."""
    return F.when(~is_blank(column), strip_ws(column))


def party_name(role: Role) -> Column:
    return F.coalesce(*[filled(n) for n in role.names])


def party_key(code: str) -> Column:
    return F.concat(F.col("full_debt_code").cast("string"), F.lit(f"*{code}"))


def build_parties(accounts: DataFrame) -> DataFrame:
    named = {r.code: party_name(r).isNotNull() for r in ROLES}
    rows = [F.struct(
        F.lit(r.code).alias("role"), party_key(r.code).alias("party_key"),
        (filled(r.first_name) if r.first_name else F.lit(None).cast("string")).alias("first_name"), party_name(r).alias("name"),
        (F.when(named[r.represents], party_key(r.represents)) if r.represents else F.lit(None).cast("string")).alias("represents_key"),
    ) for r in ROLES]
    return accounts.select("full_debt_code", F.inline(F.array(*rows))).filter(F.col("name").isNotNull())


def insurance_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insured, representative, both drivers, owner and insurer of each retained account, where named."""
    return build_parties(insured_accounts(Tables(spark, source_dir)))


def insurance_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phones of named parties, one row per party, type and number; a field may list several."""
    rows = [F.struct(F.lit(r.code).alias("role"), F.lit(kind).alias("phone_type"),
                     F.when(party_name(r).isNotNull(), F.col(field)).alias("numbers")) for r in ROLES for field, kind in r.phones]
    lists = insured_accounts(Tables(spark, source_dir)).select("full_debt_code", F.inline(F.array(*rows)))
    keys = ["full_debt_code", "role", "phone_type"]
    return explode_multivalue(lists, "numbers", "number", keep=keys).groupBy(*keys, "number").agg(
        F.min("position").cast("int").alias("position"))


def insurance_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """The email address of each named party that has one."""
    rows = [F.struct(F.lit(r.code).alias("role"), F.when(party_name(r).isNotNull(), filled(r.email)).alias("email")) for r in ROLES]
    return insured_accounts(Tables(spark, source_dir)).select("full_debt_code", F.inline(F.array(*rows))).filter(F.col("email").isNotNull())


def insurance_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses of the named parties and of the incident, with the state's id; wholly blank ones are left out."""
    t = Tables(spark, source_dir)

    def address(code: str, lines: tuple[str, ...], prefix: str, exists: Column) -> Column:
        parts = [filled(f"{prefix}_{x}") for x in ("suburb", "state", "postcode")]
        street = F.concat_ws("\r\n", *[filled(x) for x in lines])
        return F.struct(F.lit(code).alias("role"), F.when(street != "", street).alias("street"),
                        *[p.alias(x) for p, x in zip(parts, ("suburb", "state", "postcode"), strict=True)], exists.alias("exists"))

    rows = [address(r.code, (f"{r.address}_address_line1", f"{r.address}_address_line2"), r.address, party_name(r).isNotNull())
            for r in ROLES if r.address]
    rows.append(address(INCIDENT, ("incident_place",), "incident", F.lit(True)))
    found = insured_accounts(t).select("full_debt_code", F.inline(F.array(*rows))).filter(
        F.col("exists") & F.coalesce("street", "suburb", "state", "postcode").isNotNull())
    return resolve_states(found, "state", CodeBook(t.code_lookups)).select(
        "full_debt_code", "role", "street", "suburb", "state", "state_id", "postcode")


def insurance_emails_sql(retained_sql: str) -> str:
    """Cross-check SQL of ``insurance_emails``, given the SQL of the retained accounts."""
    rows = " UNION ALL ".join(
        f"SELECT full_debt_code, '{r.code}' AS role, {q.strip_sql(f'insurance.{r.email}')} AS email FROM account_details "
        f"WHERE {' OR '.join(f'{q.strip_sql(f"insurance.{n}")} <> {chr(39) * 2}' for n in r.names)}" for r in ROLES)
    return f"SELECT * FROM ({rows}) WHERE email <> '' AND full_debt_code IN (SELECT full_debt_code FROM ({retained_sql}))"

"""Correspondence jobs: text messages, emails, letters and calls of migrated accounts, and their timeline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_value, remove_chars, strip_ws, yes_flag
from ..operators.codes import CodeBook
from ..operators.families import with_children, write_linked
from ..operators.joins import insert_missing
from ..session import fresh_path
from ..sources.tables import Tables
from .accounts import STAMPS, retained_accounts, stamp_audit, with_account_ids
from .context import DEFAULT_CONTEXT, RunContext

SENT, FAILED = 2, 5
CALLS = {"O": "outbound", "I": "inbound", "V": "voice system"}
CHECK_RESULTS = ("completed", "no_answer_busy", "left_message", "wrong_number", "disconnected_number",
                 "left_number_on_voicemail", "no_message_left", "customer_terminated_call")


def account_ids(t: Tables) -> DataFrame:
    return with_account_ids(retained_accounts(t.debt_accounts, t.payments)).select("full_debt_code", "account_id")


def records(t: Tables, extract: str, accounts: DataFrame) -> DataFrame:
    """One extract's records of the accounts; records that repeat a zid are copies."""
    rows = t.account_records.filter(F.col(extract).isNotNull()).select(
        F.col("extended_debt_code").alias("full_debt_code"), "zid", f"{extract}.*")
    return rows.dropDuplicates(["zid"]).join(accounts, "full_debt_code")


def with_operator(rows: DataFrame, column: str, book: CodeBook) -> DataFrame:
    return book.resolve_operator(rows.withColumn("__op", clean_value(column)), "__op", "operator")


def sms_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queued text messages: sent, or failed where an error is set; the sender has no commas."""
    t = Tables(spark, source_dir)
    rows = with_operator(records(t, "sms_queue", account_ids(t)), "operator_code", CodeBook(t.code_lookups))
    return rows.select("zid", "full_debt_code", "account_id", "contact_ref", "mobile_phone",
                       remove_chars("sms_source_tag", ",").alias("sender"), "message_text",
                       F.when(F.col("error_message").isNull(), SENT).otherwise(FAILED).alias("status_id"),
                       "operator_contact_id", "date_queued", "date_to_send")


def email_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """One communication with its email per queued email; inactive when sending failed."""
    t = Tables(spark, source_dir)
    rows = with_operator(records(t, "email_queue", account_ids(t)), "op_code", CodeBook(t.code_lookups))
    return rows.select("zid", "full_debt_code", "account_id", "debtor_code", "doc_hist_code", "document_code",
                       strip_ws("email_addr").alias("email"), F.col("fail_date").isNull().alias("is_active"),
                       "operator_contact_id", "queue_date")


def template_key(c: str | Column) -> Column:
    return F.upper(strip_ws(c))


def build_letters(t: Tables, accounts: DataFrame, path: str, ctx: RunContext = DEFAULT_CONTEXT) -> dict[str, DataFrame]:
    """Write the letters of ``accounts`` (full_debt_code, account_id) with all that hangs on them.

    Every letter is a communication, inactive when it was withdrawn. Its recipient is the debtor or related party
    that it names, if there is one. Where its template has an active version, it also has a document on the newest
    one, that document's group of values, and the letter itself. All tables carry communication_id. Documents
    linked as H are no letters.
    """
    book = CodeBook(t.code_lookups)
    newest = t.catalogue.filter("document_templates.active").groupBy(
        template_key(F.col("document_templates.template_code")).alias("__template")).agg(F.max("entry_id").alias("template_version_id"))
    rows = records(t, "document_history", accounts).filter(F.coalesce(F.upper(strip_ws("doc_link_via")), F.lit("")) != "H")
    rows = with_operator(rows, "operator_code", book).withColumn("template_code", template_key("document_code")).join(
        newest, F.col("template_code") == F.col("__template"), "left").withColumn("is_sent", F.col("date_de_queued").isNull())
    people = t.debtors.select(F.col("debtor_code").alias("contact_key"), F.lit("debtor").alias("contact_kind")).unionByName(
        t.related_parties.select(F.col("zid").alias("contact_key"), F.lit("related_party").alias("contact_kind"))).groupBy(
        "contact_key").agg(F.min("contact_kind").alias("contact_kind"))

    def written(keyed: DataFrame) -> DataFrame:
        return keyed.filter(F.col("template_version_id").isNotNull())

    tables = {
        "communications": lambda k: k.select("communication_id", "zid", "full_debt_code", "account_id", "is_sent"),
        "recipients": lambda k: k.filter(F.col("multi_letter_keys").isNotNull()).join(
            people, F.col("multi_letter_keys") == F.col("contact_key")).select("communication_id", "contact_kind", "contact_key", "is_sent"),
        "value_groups": lambda k: written(k).select("communication_id", "template_version_id", "is_sent"),
        "documents": lambda k: written(k).select("communication_id", "account_id", "template_code", "template_version_id", "operator_contact_id",
                                                 "is_sent"),
        "letters": lambda k: written(k).select("communication_id", "account_id", "date_queued", "date_printed", "skip_reason", "is_sent"),
    }

    def stamped(build: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
        return lambda keyed: stamp_audit(build(keyed), ctx).withColumn("is_active", F.col("is_sent")).drop("is_sent")

    return write_linked(rows, [F.col("zid")], "communication_id", path, {name: stamped(build) for name, build in tables.items()})


def letters(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """The written communications of letters, each with its recipients, value groups, documents and letters."""
    t = Tables(spark, source_dir)
    written = build_letters(t, account_ids(t), fresh_path(spark, "letters"), ctx)
    plain = {name: table.drop(*[s for s in STAMPS if s != "is_active" or name != "communications"]) for name, table in written.items()}
    return with_children(plain.pop("communications"), "communication_id", {name: table.drop("load_id") for name, table in plain.items()})


def contact_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identity checks and logged contacts; a contact that was a call has its direction."""
    t = Tables(spark, source_dir)
    accounts = account_ids(t)
    results = F.concat_ws(",", *[F.when(F.col(r) == 1, F.lit(r)) for r in CHECK_RESULTS])
    checks = records(t, "identity_checks", accounts).select(
        F.lit("identity_check").alias("kind"), "zid", "full_debt_code", "account_id", F.col("check_date").alias("at"),
        F.lit(None).cast("string").alias("call"), F.lit(None).cast("string").alias("phone"), F.when(results != "", results).alias("outcome"))
    contacts = records(t, "contact_log", accounts).select(
        F.lit("contact").alias("kind"), "zid", "full_debt_code", "account_id", F.col("contact_date").alias("at"),
        call_direction().alias("call"), "phone", strip_ws("outcome").alias("outcome"))
    return checks.unionByName(contacts)


def call_direction() -> Column:
    """How a logged contact was a call; NULL for letters and messages."""
    kind = F.upper(strip_ws("type"))
    return F.coalesce(*[F.when(kind == code, F.lit(name)) for code, name in CALLS.items()])


def build_timeline(t: Tables, accounts: DataFrame) -> DataFrame:
    """Every message and call of the accounts, one row each, told apart by channel and zid."""
    def event(rows: DataFrame, channel: Column, solicited: Column, delivered: Column, at: str) -> DataFrame:
        return rows.select(channel.alias("channel"), "zid", "full_debt_code", "account_id", F.col(at).alias("at"),
                           solicited.alias("is_solicited"), delivered.alias("is_delivered"))

    history = records(t, "document_history", accounts)
    asked = t.account_records.filter(F.col("document_history").isNotNull()).dropDuplicates(["zid"]).select(
        F.col("zid").alias("doc_hist_code"), F.col("document_history.solicited").alias("solicited"))
    calls = records(t, "contact_log", accounts).withColumn("call", call_direction()).filter("call IS NOT NULL")
    return event(records(t, "sms_queue", accounts), F.lit("SMS"), yes_flag("solicited"), F.col("error_message").isNull(), "date_queued").unionByName(
        event(records(t, "email_queue", accounts).join(asked, "doc_hist_code", "left"), F.lit("Email"), yes_flag("solicited"),
              F.col("fail_date").isNull(), "queue_date")).unionByName(
        event(history.filter(F.coalesce(F.upper(strip_ws("doc_link_via")), F.lit("")) != "H"), F.lit("Letter"), yes_flag("solicited"),
              F.col("date_de_queued").isNull(), "date_queued")).unionByName(
        event(calls, F.when(F.col("call") == CALLS["V"], "IVR").otherwise("Phone"), yes_flag("solicited"), F.lit(False), "contact_date"))


def correspondence_history(spark: SparkSession, source_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """The accounts' timeline; with an ``existing`` one, only the rows that it lacks."""
    t = Tables(spark, source_dir)
    rows = build_timeline(t, account_ids(t))
    return rows if existing is None else insert_missing(existing, rows, ["channel", "zid"])

"""Code-mapping jobs: legacy codes of each domain to canonical lookup labels, with reports.

Every job aggregates the fact column to its distinct raw values first (a partial
aggregate on the map side), then resolves those values against a broadcast map built from
the lookup table. Only counts travel through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.lists import split_list
from ..functions.text import match_key, strip_ws
from ..operators.codes import CodeBook, Policy, classify_keywords, clean_operator
from ..operators.reshape import unpivot_columns
from ..sources.tables import Tables
from . import sql_parts as q

# Per mapped source column: (table, column, domain, policy).
MAPPED_COLUMNS = (
    ("debt_accounts", "ma_status", "account_status", Policy()),
    ("debt_accounts", "reason_closed", "closure_reason", Policy(unmapped_label="Other")),
    ("payments", "payment_method", "payment_method", Policy()),
    ("arrangements", "payment_method", "payment_method", Policy()),
    ("arrangements", "arrangement_type", "arrangement_type", Policy(blank_label="Payment Plan")),
    ("arrangements", "frequency", "frequency", Policy()),
    ("related_parties", "related_party_type_code", "relationship", Policy(unmapped_label="Secondary Contact")),
    ("complaints", "cmp_source", "complainant", Policy(unmapped_label="Unknown")),
    ("complaints", "cmp_issue_1", "complaint_root", Policy()),
    ("complaints", "cmp_issue_2", "complaint_root", Policy()),
    ("complaints", "cmp_issue_3", "complaint_root", Policy()),
)

# Ordered keyword rules of the incident type: the first keyword found in the cause wins.
INCIDENT_RULES = [("THEFT", "Theft"), ("FIRE", "Fire"), ("WATER", "Flood"), ("DAMAGE", "Damage")]
INCIDENT_DEFAULT = "Property"

# Columns that carry operator codes.
OPERATOR_SOURCES = (
    ("debt_accounts", "operator"),
    ("payments", "payment_operator"),
    ("note_lines", "operator"),
)

# Declared widths of columns rewritten in place with canonical labels (-1: unlimited).
LABEL_WIDTHS = (
    ("debt_accounts.ma_status", "account_status", 50),
    ("arrangements.frequency", "frequency", 10),
    ("arrangements.arrangement_type", "arrangement_type", 20),
    ("payments.payment_method", "payment_method", 20),
    ("related_parties.related_party_type_code", "relationship", 20),
    ("debt_accounts.reason_closed", "closure_reason", 50),
    ("complaints.cmp_source", "complainant", 20),
)

CHARGE_PREFIX, PAID_PREFIX = "chg_", "paid_"


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """(raw_value, n_rows) per distinct value of a column, NULL included."""
    return df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows"))


def _mapped_counts(t: Tables, book: CodeBook, table: str, column: str, domain: str, policy: Policy,
                   prefix: str) -> DataFrame:
    return book.resolve(value_counts(getattr(t, table), column), "raw_value", domain, prefix, policy)


def _domain_report(spark, source_dir, table, column, domain, policy, name) -> DataFrame:
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    out = _mapped_counts(t, book, table, column, domain, policy, name)
    return out.select("raw_value", f"{name}_label", f"{name}_id", F.col(f"{name}_resolution").alias("resolution"), "n_rows")


def build_code_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alias map of every domain: one row per alias match key, first label in build order."""
    return CodeBook(Tables(spark, source_dir).code_lookups).alias_map().select(
        "domain", "alias_key", "label", "n_entries", "n_labels")


def map_account_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's status code resolved to a canonical status (direct beats alias)."""
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    out = book.resolve(t.debt_accounts.select("full_debt_code", "ma_status"), "ma_status", "account_status", "status")
    return out.select("full_debt_code", "ma_status", "status_label", "status_id",
                      F.col("status_resolution").alias("resolution"))


def map_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment method codes of payments and arrangements to canonical transaction methods."""
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    counts = value_counts(t.payments, "payment_method").withColumn("source_table", F.lit("payments")).unionByName(
        value_counts(t.arrangements, "payment_method").withColumn("source_table", F.lit("arrangements")))
    out = book.resolve(counts, "raw_value", "payment_method", "method")
    return out.select("source_table", "raw_value", "method_label", "method_id",
                      F.col("method_resolution").alias("resolution"), "n_rows")


def map_arrangement_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrangement types; a blank type defaults to Payment Plan."""
    return _domain_report(spark, source_dir, "arrangements", "arrangement_type", "arrangement_type",
                          Policy(blank_label="Payment Plan"), "type")


def map_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalment frequency codes to canonical frequencies."""
    return _domain_report(spark, source_dir, "arrangements", "frequency", "frequency", Policy(), "frequency")


def map_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Related-party type codes; unmapped ones fall back to Secondary Contact."""
    return _domain_report(spark, source_dir, "related_parties", "related_party_type_code", "relationship",
                          Policy(unmapped_label="Secondary Contact"), "relationship")


def map_closure_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closure reasons; unmapped ones fall back to Other."""
    return _domain_report(spark, source_dir, "debt_accounts", "reason_closed", "closure_reason",
                          Policy(unmapped_label="Other"), "reason")


def map_complainant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complaint sources; unmapped ones fall back to Unknown, blanks stay blank."""
    return _domain_report(spark, source_dir, "complaints", "cmp_source", "complainant",
                          Policy(unmapped_label="Unknown"), "complainant")


def map_complaint_root(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three numbered complaint issue columns to canonical root causes."""
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    long = unpivot_columns(t.complaints, [], ["cmp_issue_1", "cmp_issue_2", "cmp_issue_3"], value="raw_value")
    counts = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    out = book.resolve(counts, "raw_value", "complaint_root", "root")
    return out.select("column_name", "raw_value", "root_label", "root_id",
                      F.col("root_resolution").alias("resolution"), "n_rows")


def incident_types(accounts: DataFrame, book: CodeBook) -> DataFrame:
    """Incident type of each account from its cause text by the ordered keyword rules."""
    out = accounts.withColumn("incident_type", classify_keywords("cause_description", INCIDENT_RULES, INCIDENT_DEFAULT))
    ids = book.small(book.label_ids("incident_type")).select(
        F.col("label").alias("incident_type"), F.col("lookup_id").alias("incident_type_id"))
    return out.join(ids, "incident_type", "left")


def map_incident_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident type per account: THEFT, FIRE, WATER (Flood), DAMAGE, else Property."""
    t = Tables(spark, source_dir)
    out = incident_types(t.debt_accounts.select("full_debt_code", "cause_description"), CodeBook(t.code_lookups))
    return out.select("full_debt_code", "incident_type", F.col("incident_type_id").cast("int"))


def operator_counts(t: Tables) -> DataFrame:
    """(source, cleaned, n_rows) over every column that carries operator codes."""
    parts = [
        getattr(t, table).groupBy(clean_operator(column).alias("cleaned")).agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("source", F.lit(f"{table}.{column}"))
        for table, column in OPERATOR_SOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def map_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operator codes of accounts, payments and notes to user contacts (default contact otherwise)."""
    t = Tables(spark, source_dir)
    out = CodeBook(t.code_lookups).resolve_operator(operator_counts(t), "cleaned", "op")
    return out.select("source", "cleaned", F.col("op_contact_id").alias("contact_id"),
                      F.col("op_resolution").alias("resolution"), "n_rows")


def state_tokens(t: Tables) -> DataFrame:
    """The raw state item (fifth of six) of every non-NULL address list, NULL when too short."""
    lists = [(t.debtors, c) for c in ("street_address", "mailing_address", "legal_address")] + [
        (t.related_parties, c) for c in ("street_address", "mailing_address")]
    parts = []
    for df, column in lists:
        items = split_list(column)
        parts.append(df.filter(F.col(column).isNotNull()).select(
            F.when(F.size(items) >= 5, F.get(items, 4)).alias("raw_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_states(df: DataFrame, token: str, book: CodeBook, prefix: str = "state") -> DataFrame:
    """State by exact short code (trimmed, any case) first, then by match key of a label or alias."""
    ids = book.label_ids("state")
    exact = book.small(ids.groupBy(F.upper("label").alias("__x_key"))
                       .agg(F.min_by("label", "lookup_id").alias("__x_label"), F.min("lookup_id").alias("__x_id")))
    syn = book.small(book.resolution_map("state").select(
        F.col("key").alias("__s_key"), F.col("label").alias("__s_label"), F.col("id").alias("__s_id")))
    out = df.join(exact, F.upper(strip_ws(token)) == F.col("__x_key"), "left")
    out = out.join(syn, match_key(token) == F.col("__s_key"), "left")
    res = (F.when(F.col("__x_id").isNotNull(), "exact").when(F.col("__s_id").isNotNull(), "synonym")
           .when(match_key(token) == "", "blank").otherwise("unmapped"))
    return out.withColumns({
        f"{prefix}_label": F.coalesce("__x_label", "__s_label"),
        f"{prefix}_id": F.coalesce("__x_id", "__s_id").cast("int"),
        f"{prefix}_resolution": res,
    }).drop("__x_key", "__x_label", "__x_id", "__s_key", "__s_label", "__s_id")


def map_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The state written in every address resolved by exact code, then by synonym."""
    t = Tables(spark, source_dir)
    counts = state_tokens(t).groupBy("raw_value").agg(F.count(F.lit(1)).alias("n_addresses"))
    out = resolve_states(counts, "raw_value", CodeBook(t.code_lookups))
    return out.select("raw_value", "state_label", "state_id", F.col("state_resolution").alias("resolution"),
                      "n_addresses")


def _all_mapped(t: Tables, book: CodeBook, with_policy: bool) -> DataFrame:
    """Every mapped source column's distinct values with counts, resolved in one pass.

    Each table is scanned once: its mapped columns are unpivoted and counted together, and
    all counts are resolved against one broadcast map of every domain.
    """
    by_table: dict[str, list] = {}
    for table, column, domain, policy in MAPPED_COLUMNS:
        by_table.setdefault(table, []).append((column, domain, policy))
    parts = []
    for table, cols in by_table.items():
        entries = []
        for column, domain, policy in cols:
            blank = policy.blank_label if with_policy else None
            miss = policy.unmapped_label if with_policy else None
            entries.append(F.struct(
                F.lit(f"{table}.{column}").alias("source"), F.lit(domain).alias("domain"),
                F.col(column).alias("raw_value"), F.lit(blank).cast("string").alias("blank_label"),
                F.lit(miss).cast("string").alias("unmapped_label")))
        long = getattr(t, table).select(F.inline(F.array(*entries)))
        parts.append(long.groupBy("source", "domain", "raw_value", "blank_label", "unmapped_label").agg(
            F.count(F.lit(1)).alias("n_rows")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return book.resolve_many(counts, "raw_value", "domain", "blank_label", "unmapped_label", "m")


def unmapped_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-blank codes per source column that resolve neither directly nor by alias."""
    t = Tables(spark, source_dir)
    out = _all_mapped(t, CodeBook(t.code_lookups), with_policy=False)
    return out.filter(F.col("m_resolution") == "unmapped").select("source", "raw_value", "domain", "n_rows")


def rewrite_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mapped column: rows unchanged, rewritten, defaulted, left blank or left unmapped."""
    t = Tables(spark, source_dir)
    out = _all_mapped(t, CodeBook(t.code_lookups), with_policy=True)
    res = F.col("m_resolution")
    resolved = res.isin("direct", "alias")
    same = resolved & F.coalesce(F.col("m_label") == F.col("raw_value"), F.lit(False))

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n_rows"))), F.lit(0)).cast("bigint")

    return out.groupBy("source").agg(
        rows_where(F.lit(True)).alias("n_rows"),
        rows_where(same).alias("n_unchanged"),
        rows_where(resolved & ~same).alias("n_rewritten"),
        rows_where(res.isin("default", "fallback")).alias("n_defaulted"),
        rows_where(res == "blank").alias("n_blank"),
        rows_where(res == "unmapped").alias("n_unmapped"),
    )


def operator_code_rows(t: Tables) -> DataFrame:
    """(source, code, n_rows) of cleaned, non-blank operator codes, status-history items included."""
    hist = (t.debt_accounts.select(F.explode(split_list("stat_code_hist_op")).alias("item"))
            .groupBy(clean_operator("item").alias("cleaned")).agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("source", F.lit("debt_accounts.stat_code_hist_op")))
    out = operator_counts(t).unionByName(hist)
    return out.filter(F.col("cleaned").isNotNull() & (F.col("cleaned") != "")).withColumnRenamed("cleaned", "code")


def code_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each cleaned operator code occurs over all operator-carrying columns."""
    rows = operator_code_rows(Tables(spark, source_dir))
    return rows.groupBy("code").agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                                    F.count_distinct("source").cast("int").alias("n_sources"))


def top_unresolved_operators(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent operator codes that resolve to no user (a top-k report)."""
    t = Tables(spark, source_dir)
    freqs = operator_code_rows(t).groupBy("code").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
    out = CodeBook(t.code_lookups).resolve_operator(freqs, "code", "op").filter(F.col("op_resolution") == "default")
    order = [F.col("n_rows").desc(), F.col("code").asc()]
    top = out.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "code", "n_rows")


def ambiguous_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup labels whose match key is shared by several rows of a domain."""
    rows = Tables(spark, source_dir).code_lookups.filter(F.col("lookup_id").isNotNull())
    return (rows.groupBy("domain", match_key("label").alias("match_key"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_join(F.array_sort(F.collect_set("label")), "|").alias("labels"),
                 F.min("lookup_id").cast("int").alias("chosen_id"))
            .filter(F.col("n_rows") > 1))


def check_label_widths(spark: SparkSession, source_dir: str, widths=LABEL_WIDTHS) -> DataFrame:
    """Mapped columns too narrow for the longest canonical label they may receive."""
    lookups = Tables(spark, source_dir).code_lookups.filter(F.col("lookup_id").isNotNull())
    longest = lookups.groupBy("domain").agg(
        F.min_by("label", F.struct((-F.length("label")).alias("l"), F.col("label").alias("s"))).alias("longest"))
    spec = spark.createDataFrame([(s, d, w) for s, d, w in widths], "source string, domain string, width int")
    out = spec.filter(F.col("width").isNotNull() & (F.col("width") != -1)).join(longest, "domain")
    out = out.withColumn("longest_length", F.length("longest").cast("int"))
    return out.filter(F.col("width") < F.col("longest_length")).select("source", "domain", "width", "longest",
                                                                       "longest_length")


# --- charges ------------------------------------------------------------------------


def charge_columns(costs: DataFrame) -> list[str]:
    return [c for c in costs.columns if c.lower().startswith(CHARGE_PREFIX)]


def charge_rows(costs: DataFrame) -> DataFrame:
    """Wide charge extract to (debtor_code, column_name, code, amount, paid), NULLs kept."""
    cols = charge_columns(costs)
    entries = []
    for c in cols:
        code = c[len(CHARGE_PREFIX):]
        paid = next((p for p in costs.columns if p.lower() == PAID_PREFIX + code.lower()), None)
        entries.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(code.upper()).alias("code"),
            F.col(c).cast("decimal(18,2)").alias("amount"),
            (F.col(paid) if paid else F.lit(None)).cast("decimal(18,2)").alias("paid"),
        ))
    return costs.select("debtor_code", F.inline(F.array(*entries)))


def charge_profile(costs: DataFrame) -> DataFrame:
    """Per charge column: non-zero and negative counts, charged and paid totals."""
    rows = charge_rows(costs)
    nonzero = F.col("amount").isNotNull() & (F.col("amount") != 0)
    return rows.groupBy("column_name", "code").agg(
        F.count_if(nonzero).alias("n_nonzero"),
        F.count_if(F.col("amount") < 0).alias("n_negative"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_charged"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(38,2)").alias("total_paid"),
    )


def cost_code_maps(book: CodeBook) -> tuple[DataFrame, DataFrame]:
    """(mapped codes with cost type and master cost, excluded codes), keyed by match key."""
    entries = book.entries()
    first = (entries.filter((F.col("domain") == "cost_code") & F.col("lookup_id").isNotNull())
             .groupBy("alias_key")
             .agg(F.min_by(F.struct("label", "lookup_id"),
                           F.struct("lookup_id", "label", "pos")).alias("m")))
    parents = book.domain("cost_code").select(F.col("lookup_id").alias("__cid"), F.col("parent_id"))
    mapped = (first.select("alias_key", F.col("m.label").alias("cost_type"), F.col("m.lookup_id").alias("cost_type_id"))
              .join(parents.groupBy("__cid").agg(F.min("parent_id").alias("master_cost_id")),
                    F.col("cost_type_id") == F.col("__cid"), "left").drop("__cid"))
    excluded = entries.filter(F.col("domain") == "cost_code_excluded").select("alias_key").distinct()
    return book.built("cost_codes", mapped), book.built("excluded_cost_codes", excluded)


def cost_code_status(costs: DataFrame, book: CodeBook) -> DataFrame:
    """Per charge column: code, cost type, master cost, carries_money and mapping status."""
    profile = charge_profile(costs)
    mapped, excluded = cost_code_maps(book)
    out = profile.join(book.small(mapped), match_key("code") == F.col("alias_key"), "left").drop("alias_key")
    out = out.join(book.small(excluded.withColumn("__excluded", F.lit(True))),
                   match_key("code") == F.col("alias_key"), "left").drop("alias_key")
    carries = F.col("n_nonzero") > 0
    status = (F.when(F.col("cost_type_id").isNotNull(), "mapped")
              .when(F.col("__excluded").isNotNull(), "excluded")
              .when(carries, "fatal").otherwise("idle"))
    return out.withColumns({"carries_money": carries, "status": status})


def map_cost_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each charge column's cost type and master cost; money-carrying unknown codes are fatal."""
    t = Tables(spark, source_dir)
    out = cost_code_status(t.debt_costs, CodeBook(t.code_lookups))
    return out.select("column_name", "code", "cost_type", F.col("cost_type_id").cast("int"),
                      F.col("master_cost_id").cast("int"), "carries_money", "status")


def unmapped_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money-carrying charge codes neither mapped nor excluded: these block the migration."""
    t = Tables(spark, source_dir)
    status = cost_code_status(t.debt_costs, CodeBook(t.code_lookups)).filter(F.col("status") == "fatal")
    rows = charge_rows(t.debt_costs).filter(F.col("amount").isNotNull() & (F.col("amount") != 0))
    return (rows.join(status.select("code"), "code", "left_semi")
            .groupBy("code").agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.sum("amount").cast("decimal(38,2)").alias("total")))


class UnmappedChargeError(RuntimeError):
    """Raised when charges carry money under codes that are neither mapped nor excluded."""


def profile_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-zero and negative counts and charged and paid totals of every charge column."""
    out = charge_profile(Tables(spark, source_dir).debt_costs)
    return out.select("code", "n_nonzero", "n_negative", "total_charged", "total_paid")


def cost_code_set_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue, exclusion list and present charge columns compared, with money flags."""
    t = Tables(spark, source_dir)
    lk = t.code_lookups

    def alias_codes(domain: str, flag: str) -> DataFrame:
        items = lk.filter(F.col("domain") == domain).select(F.explode("aliases").alias("a"))
        return items.select(F.upper("a").alias("code")).distinct().withColumn(flag, F.lit(True))

    catalogued, excluded = alias_codes("cost_code", "catalogued"), alias_codes("cost_code_excluded", "excluded")
    present = charge_profile(t.debt_costs).select("code", F.lit(True).alias("present"),
                                                  (F.col("n_nonzero") > 0).alias("carries_money"))
    out = catalogued.join(excluded, "code", "full").join(present, "code", "full")
    flags = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("catalogued", "excluded", "present", "carries_money")}
    out = out.withColumns(flags)
    category = (F.when(F.col("catalogued") & F.col("excluded"), "overridden")
                .when(F.col("present") & ~F.col("catalogued") & ~F.col("excluded"), "uncatalogued")
                .when(~F.col("present"), "no_column").otherwise("ok"))
    return out.select("code", "catalogued", "excluded", "present", "carries_money", category.alias("category"))


# --- cross-check SQL ------------------------------------------------------------------

BUILD_CODE_MAP_SQL = f"""
WITH entries AS (
  SELECT domain, lookup_id, label, {q.match_key_sql('alias')} AS alias_key, pos
  FROM (SELECT domain, lookup_id, label, unnest(aliases) AS alias, generate_subscripts(aliases, 1) AS pos
        FROM code_lookups))
SELECT domain, alias_key,
  arg_min(label, (CASE WHEN lookup_id IS NULL THEN 1 ELSE 0 END, lookup_id, label, pos)) AS label,
  count(*) AS n_entries, count(DISTINCT label) AS n_labels
FROM entries WHERE alias_key <> '' GROUP BY domain, alias_key
"""

_sa = q.resolved_sql("account_status", "a.ma_status")
MAP_ACCOUNT_STATUS_SQL = f"""
SELECT a.full_debt_code, a.ma_status, {_sa[1]} AS status_label, {_sa[2]} AS status_id, {_sa[3]} AS resolution
FROM debt_accounts a {_sa[0]}
"""


def _report_sql(table: str, column: str, domain: str, name: str, blank=None, unmapped=None) -> str:
    j, label, ident, res = q.resolved_sql(domain, "c.raw_value", blank, unmapped)
    return f"""
SELECT c.raw_value, {label} AS {name}_label, {ident} AS {name}_id, {res} AS resolution, c.n_rows
FROM (SELECT {column} AS raw_value, count(*) AS n_rows FROM {table} GROUP BY 1) c {j}
"""


MAP_ARRANGEMENT_TYPE_SQL = _report_sql("arrangements", "arrangement_type", "arrangement_type", "type",
                                       blank="Payment Plan")
MAP_FREQUENCY_SQL = _report_sql("arrangements", "frequency", "frequency", "frequency")
MAP_RELATIONSHIP_SQL = _report_sql("related_parties", "related_party_type_code", "relationship", "relationship",
                                   unmapped="Secondary Contact")
MAP_CLOSURE_REASON_SQL = _report_sql("debt_accounts", "reason_closed", "closure_reason", "reason", unmapped="Other")
MAP_COMPLAINANT_SQL = _report_sql("complaints", "cmp_source", "complainant", "complainant", unmapped="Unknown")

_pm = q.resolved_sql("payment_method", "c.raw_value")
MAP_PAYMENT_METHOD_SQL = f"""
SELECT c.source_table, c.raw_value, {_pm[1]} AS method_label, {_pm[2]} AS method_id, {_pm[3]} AS resolution, c.n_rows
FROM (SELECT 'payments' AS source_table, payment_method AS raw_value, count(*) AS n_rows FROM payments GROUP BY 2
      UNION ALL
      SELECT 'arrangements', payment_method, count(*) FROM arrangements GROUP BY 2) c {_pm[0]}
"""

_cr = q.resolved_sql("complaint_root", "c.raw_value")
MAP_COMPLAINT_ROOT_SQL = f"""
SELECT c.column_name, c.raw_value, {_cr[1]} AS root_label, {_cr[2]} AS root_id, {_cr[3]} AS resolution, c.n_rows
FROM (SELECT 'cmp_issue_1' AS column_name, cmp_issue_1 AS raw_value, count(*) AS n_rows FROM complaints GROUP BY 2
      UNION ALL SELECT 'cmp_issue_2', cmp_issue_2, count(*) FROM complaints GROUP BY 2
      UNION ALL SELECT 'cmp_issue_3', cmp_issue_3, count(*) FROM complaints GROUP BY 2) c {_cr[0]}
"""

_norm_cause = q.normalize_label_sql("a.cause_description")
MAP_INCIDENT_TYPE_SQL = f"""
WITH t AS (SELECT full_debt_code, {_norm_cause} AS n FROM debt_accounts a),
c AS (SELECT full_debt_code, CASE WHEN n LIKE '%THEFT%' THEN 'Theft' WHEN n LIKE '%FIRE%' THEN 'Fire'
        WHEN n LIKE '%WATER%' THEN 'Flood' WHEN n LIKE '%DAMAGE%' THEN 'Damage' ELSE 'Property' END AS incident_type
      FROM t)
SELECT c.full_debt_code, c.incident_type,
  CAST((SELECT min(lookup_id) FROM code_lookups l WHERE l.domain = 'incident_type' AND l.label = c.incident_type
        AND l.lookup_id IS NOT NULL) AS INTEGER) AS incident_type_id
FROM c
"""

_op = q.operator_resolution_sql("c.cleaned")
MAP_OPERATOR_SQL = f"""
SELECT c.source, c.cleaned, {_op[1]} AS contact_id, {_op[2]} AS resolution, c.n_rows
FROM (SELECT 'debt_accounts.operator' AS source, {q.clean_sql('operator')} AS cleaned, count(*) AS n_rows
      FROM debt_accounts GROUP BY 2
      UNION ALL SELECT 'payments.payment_operator', {q.clean_sql('payment_operator')}, count(*) FROM payments GROUP BY 2
      UNION ALL SELECT 'note_lines.operator', {q.clean_sql('operator')}, count(*) FROM note_lines GROUP BY 2) c
{_op[0]}
"""

_st = q.resolved_sql("state", "c.raw_value")
MAP_STATE_SQL = f"""
WITH tokens AS (
  SELECT CASE WHEN len(string_split(x, '|')) >= 5 THEN string_split(x, '|')[5] END AS raw_value FROM (
    SELECT street_address AS x FROM debtors UNION ALL SELECT mailing_address FROM debtors
    UNION ALL SELECT legal_address FROM debtors UNION ALL SELECT street_address FROM related_parties
    UNION ALL SELECT mailing_address FROM related_parties) WHERE x IS NOT NULL),
c AS (SELECT raw_value, count(*) AS n_addresses FROM tokens GROUP BY 1),
exact AS (SELECT upper(label) AS k, arg_min(label, lookup_id) AS label, min(lookup_id) AS id
          FROM code_lookups WHERE domain = 'state' AND lookup_id IS NOT NULL GROUP BY 1)
SELECT c.raw_value, coalesce(x.label, m.label) AS state_label, CAST(coalesce(x.id, m.id) AS INTEGER) AS state_id,
  CASE WHEN x.id IS NOT NULL THEN 'exact' WHEN m.id IS NOT NULL THEN 'synonym'
       WHEN {q.match_key_sql('c.raw_value')} = '' THEN 'blank' ELSE 'unmapped' END AS resolution,
  c.n_addresses
FROM c LEFT JOIN exact x ON upper({q.strip_sql('c.raw_value')}) = x.k {_st[0]}
"""


def _mapped_union_sql(with_policy: bool) -> str:
    parts = []
    for i, (table, column, domain, policy) in enumerate(MAPPED_COLUMNS):
        blank = policy.blank_label if with_policy else None
        unmapped = policy.unmapped_label if with_policy else None
        j, label, ident, res = q.resolved_sql(domain, "c.raw_value", blank, unmapped, m=f"m{i}")
        parts.append(f"""SELECT '{table}.{column}' AS source, c.raw_value, '{domain}' AS domain, {label} AS label,
  {res} AS resolution, c.n_rows
FROM (SELECT {column} AS raw_value, count(*) AS n_rows FROM {table} GROUP BY 1) c {j}""")
    return "\nUNION ALL\n".join(parts)


UNMAPPED_CODES_SQL = f"""
SELECT source, raw_value, domain, n_rows FROM ({_mapped_union_sql(False)}) WHERE resolution = 'unmapped'
"""

REWRITE_COUNTS_SQL = f"""
SELECT source, sum(n_rows)::BIGINT AS n_rows,
  coalesce(sum(n_rows) FILTER (WHERE resolution IN ('direct', 'alias') AND label = raw_value), 0)::BIGINT AS n_unchanged,
  coalesce(sum(n_rows) FILTER (WHERE resolution IN ('direct', 'alias') AND label IS DISTINCT FROM raw_value), 0)::BIGINT
    AS n_rewritten,
  coalesce(sum(n_rows) FILTER (WHERE resolution IN ('default', 'fallback')), 0)::BIGINT AS n_defaulted,
  coalesce(sum(n_rows) FILTER (WHERE resolution = 'blank'), 0)::BIGINT AS n_blank,
  coalesce(sum(n_rows) FILTER (WHERE resolution = 'unmapped'), 0)::BIGINT AS n_unmapped
FROM ({_mapped_union_sql(True)}) GROUP BY source
"""

_OPERATOR_CODES_SQL = f"""
  SELECT 'a' AS source, {q.clean_sql('operator')} AS code FROM debt_accounts
  UNION ALL SELECT 'p', {q.clean_sql('payment_operator')} FROM payments
  UNION ALL SELECT 'n', {q.clean_sql('operator')} FROM note_lines
  UNION ALL SELECT 'h', {q.clean_sql('item')} FROM (SELECT unnest(string_split(stat_code_hist_op, '|')) AS item
                                                   FROM debt_accounts)
"""

CODE_FREQUENCIES_SQL = f"""
SELECT code, count(*) AS n_rows, CAST(count(DISTINCT source) AS INTEGER) AS n_sources
FROM ({_OPERATOR_CODES_SQL}) WHERE code IS NOT NULL AND code <> '' GROUP BY code
"""

_top = q.operator_resolution_sql("f.code")
TOP_UNRESOLVED_OPERATORS_SQL = f"""
WITH f AS (SELECT code, count(*) AS n_rows FROM ({_OPERATOR_CODES_SQL}) WHERE code IS NOT NULL AND code <> ''
           GROUP BY code),
r AS (SELECT f.code, f.n_rows, {_top[2]} AS resolution FROM f {_top[0]})
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, code) AS INTEGER) AS rank, code, n_rows
FROM r WHERE resolution = 'default' ORDER BY n_rows DESC, code LIMIT 20
"""

AMBIGUOUS_LOOKUPS_SQL = f"""
SELECT domain, {q.match_key_sql('label')} AS match_key, count(*) AS n_rows,
  array_to_string(list_sort(list_distinct(list(label))), '|') AS labels, CAST(min(lookup_id) AS INTEGER) AS chosen_id
FROM code_lookups WHERE lookup_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

CHECK_LABEL_WIDTHS_SQL = """
WITH spec(source, domain, width) AS (VALUES
  ('debt_accounts.ma_status', 'account_status', 50), ('arrangements.frequency', 'frequency', 10),
  ('arrangements.arrangement_type', 'arrangement_type', 20), ('payments.payment_method', 'payment_method', 20),
  ('related_parties.related_party_type_code', 'relationship', 20), ('debt_accounts.reason_closed', 'closure_reason', 50),
  ('complaints.cmp_source', 'complainant', 20)),
l AS (SELECT domain, arg_min(label, (-length(label), label)) AS longest FROM code_lookups
      WHERE lookup_id IS NOT NULL GROUP BY domain)
SELECT s.source, s.domain, CAST(s.width AS INTEGER) AS width, l.longest, CAST(length(l.longest) AS INTEGER) AS longest_length
FROM spec s JOIN l USING (domain) WHERE s.width <> -1 AND s.width < length(l.longest)
"""

_CHARGES_SQL = """
  SELECT debtor_code, column_name, upper(substr(column_name, 5)) AS code, amount
  FROM (UNPIVOT (SELECT debtor_code, COLUMNS('^chg_') FROM debt_costs) ON COLUMNS('^chg_') INTO NAME column_name VALUE amount)
"""

_PAID_SQL = """
  SELECT upper(substr(column_name, 6)) AS code, sum(amount) AS total_paid
  FROM (UNPIVOT (SELECT COLUMNS('^paid_') FROM debt_costs) ON COLUMNS('^paid_') INTO NAME column_name VALUE amount)
  GROUP BY 1
"""

_CHARGE_COLUMNS_SQL = """
  SELECT column_name, upper(substr(column_name, 5)) AS code FROM (DESCRIBE debt_costs) WHERE column_name LIKE 'chg\\_%' ESCAPE '\\'
"""

PROFILE_CHARGES_SQL = f"""
WITH c AS ({_CHARGES_SQL}), cols AS ({_CHARGE_COLUMNS_SQL}), p AS ({_PAID_SQL})
SELECT cols.code,
  (SELECT count(*) FROM c WHERE c.code = cols.code AND c.amount <> 0) AS n_nonzero,
  (SELECT count(*) FROM c WHERE c.code = cols.code AND c.amount < 0) AS n_negative,
  CAST(coalesce((SELECT sum(amount) FROM c WHERE c.code = cols.code), 0) AS DECIMAL(38,2)) AS total_charged,
  CAST(coalesce(p.total_paid, 0) AS DECIMAL(38,2)) AS total_paid
FROM cols LEFT JOIN p USING (code)
"""

_COST_MAP_SQL = f"""
  SELECT {q.match_key_sql('alias')} AS alias_key,
    arg_min(label, (lookup_id, label, pos)) AS cost_type, arg_min(lookup_id, (lookup_id, label, pos)) AS cost_type_id,
    arg_min(parent_id, (lookup_id, label, pos)) AS master_cost_id
  FROM (SELECT lookup_id, label, parent_id, unnest(aliases) AS alias, generate_subscripts(aliases, 1) AS pos
        FROM code_lookups WHERE domain = 'cost_code' AND lookup_id IS NOT NULL)
  WHERE {q.match_key_sql('alias')} <> '' GROUP BY 1
"""

_EXCLUDED_SQL = f"""
  SELECT DISTINCT {q.match_key_sql('alias')} AS alias_key
  FROM (SELECT unnest(aliases) AS alias FROM code_lookups WHERE domain = 'cost_code_excluded')
  WHERE {q.match_key_sql('alias')} <> ''
"""

MAP_COST_CODES_SQL = f"""
WITH c AS ({_CHARGES_SQL}), cols AS ({_CHARGE_COLUMNS_SQL}), m AS ({_COST_MAP_SQL}), x AS ({_EXCLUDED_SQL}),
money AS (SELECT cols.column_name, cols.code,
  EXISTS (SELECT 1 FROM c WHERE c.column_name = cols.column_name AND c.amount <> 0) AS carries_money FROM cols)
SELECT money.column_name, money.code, m.cost_type, CAST(m.cost_type_id AS INTEGER) AS cost_type_id,
  CAST(m.master_cost_id AS INTEGER) AS master_cost_id, money.carries_money,
  CASE WHEN m.cost_type_id IS NOT NULL THEN 'mapped' WHEN x.alias_key IS NOT NULL THEN 'excluded'
       WHEN money.carries_money THEN 'fatal' ELSE 'idle' END AS status
FROM money LEFT JOIN m ON {q.match_key_sql('money.code')} = m.alias_key
LEFT JOIN x ON {q.match_key_sql('money.code')} = x.alias_key
"""

UNMAPPED_CHARGES_SQL = f"""
WITH s AS ({MAP_COST_CODES_SQL}), c AS ({_CHARGES_SQL})
SELECT c.code, count(*) AS n_rows, CAST(sum(c.amount) AS DECIMAL(38,2)) AS total
FROM c JOIN s ON c.column_name = s.column_name WHERE s.status = 'fatal' AND c.amount <> 0 GROUP BY c.code
"""

COST_CODE_SET_DIFF_SQL = f"""
WITH cat AS (SELECT DISTINCT upper(unnest(aliases)) AS code FROM code_lookups WHERE domain = 'cost_code'),
exc AS (SELECT DISTINCT upper(unnest(aliases)) AS code FROM code_lookups WHERE domain = 'cost_code_excluded'),
pre AS (SELECT code, carries_money FROM ({MAP_COST_CODES_SQL})),
codes AS (SELECT code FROM cat UNION SELECT code FROM exc UNION SELECT code FROM pre)
SELECT codes.code, cat.code IS NOT NULL AS catalogued, exc.code IS NOT NULL AS excluded, pre.code IS NOT NULL AS present,
  coalesce(pre.carries_money, false) AS carries_money,
  CASE WHEN cat.code IS NOT NULL AND exc.code IS NOT NULL THEN 'overridden'
       WHEN pre.code IS NOT NULL AND cat.code IS NULL AND exc.code IS NULL THEN 'uncatalogued'
       WHEN pre.code IS NULL THEN 'no_column' ELSE 'ok' END AS category
FROM codes LEFT JOIN cat USING (code) LEFT JOIN exc USING (code) LEFT JOIN pre USING (code)
"""

"""Contact jobs: debtors, representatives, related parties and their phones, emails and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_legacy_datetime, wall_clock
from ..functions.lists import split_list
from ..functions.text import is_blank, strip_ws, yes_flag
from ..operators.codes import CodeBook, Policy
from ..operators.reshape import address_parts, explode_aligned, explode_multivalue
from ..session import fresh_path
from ..sources.snapshots import append_snapshot, current_snapshot
from ..sources.tables import Tables
from . import sql_parts as q
from .accounts import retained_accounts
from .codes import resolve_states
from .context import DEFAULT_CONTEXT, RunContext

DEBTOR, RELATED = "debtor", "related_party"
PHONE_TYPES = {"M": "Mobile", "W": "Work", "H": "Home"}
DEBTOR_ADDRESSES = (("street_address", "Street"), ("mailing_address", "Mail"), ("legal_address", "Legal"))
RELATED_ADDRESSES = (("street_address", "Street"), ("mailing_address", "Mail"))


def retained_keys(t: Tables) -> DataFrame:
    return retained_accounts(t.debt_accounts, t.payments).select("full_debt_code")


def migrated_debtors(t: Tables) -> DataFrame:
    """Debtor rows of retained accounts, keyed by full_debt_code."""
    debtors = t.debtors.withColumnRenamed("debt_code", "full_debt_code")
    return debtors.join(retained_keys(t), "full_debt_code", "left_semi")


def migrated_related(t: Tables) -> DataFrame:
    rel = t.related_parties.withColumnRenamed("extended_debt_code", "full_debt_code")
    return rel.join(retained_keys(t), "full_debt_code", "left_semi")


def party_names(is_org, first, last, org) -> dict:
    """Person or organisation naming of a contact."""
    return {
        "contact_kind": F.when(is_org, "organisation").otherwise("person"),
        "first_name": F.when(~is_org, strip_ws(first)),
        "last_name": F.when(~is_org, strip_ws(last)),
        "organisation_name": F.when(is_org, strip_ws(org)),
    }


def build_debtor_contacts(debtors: DataFrame, book: CodeBook) -> DataFrame:
    is_org = ~is_blank("abn")
    names = party_names(is_org, "first_name", "company_surname", "company_surname")
    return debtors.select(
        "full_debt_code", "debtor_code", *[v.alias(k) for k, v in names.items()], "abn", "birth_date",
        book.label_id("relationship", "Primary Debtor").cast("int").alias("relationship_id"))


def debtor_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """A person or organisation contact for every debtor of a migrated account."""
    t = Tables(spark, source_dir)
    return build_debtor_contacts(migrated_debtors(t), CodeBook(t.code_lookups))


def build_representatives(debtors: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    reps = debtors.filter(~is_blank("representative_name"))
    end = parse_legacy_datetime("rep_end_dte")
    active = ~F.coalesce(end <= wall_clock(ctx.as_of), F.lit(False))
    return reps.select("full_debt_code", "debtor_code", strip_ws("representative_name").alias("rep_name"),
                       parse_legacy_datetime("rep_start_dte").alias("start_date"), end.alias("end_date"),
                       active.alias("active"), "contact_rep_first", "mail_rep_first")


def representatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """A contact per named representative, with a link inactive once its end date has passed."""
    reps = build_representatives(migrated_debtors(Tables(spark, source_dir)))
    return reps.select("full_debt_code", "debtor_code", "rep_name", "start_date", "end_date", "active")


def representative_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether contact goes to the representative first, from the debtor's flags."""
    reps = build_representatives(migrated_debtors(Tables(spark, source_dir)))
    rep_first = (yes_flag("contact_rep_first") | yes_flag("mail_rep_first")) & F.col("active")
    return reps.select("debtor_code", "contact_rep_first", "mail_rep_first", F.col("active").alias("rep_active"),
                       F.when(rep_first, "representative").otherwise("debtor").alias("contact_first"))


def related_party_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contacts of related parties of migrated accounts with a mapped relationship."""
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    rel = book.resolve(migrated_related(t), "related_party_type_code", "relationship", "rel",
                       Policy(unmapped_label="Secondary Contact"))
    rel = rel.filter(F.col("rel_id").isNotNull())
    names = party_names(~is_blank("a_b_n"), "first_name", "last_name", "last_name")
    return rel.select("full_debt_code", "zid", *[v.alias(k) for k, v in names.items()],
                      F.col("rel_id").alias("relationship_id"))


def phone_type_of(code: str) -> F.Column:
    """The phone type of a one-letter code; anything unknown is a mobile."""
    ptype = F.upper(strip_ws(code))
    return F.coalesce(*[F.when(ptype == k, F.lit(v)) for k, v in PHONE_TYPES.items()], F.lit("Mobile"))


def build_debtor_phones(debtors: DataFrame) -> DataFrame:
    """Aligned phone lists to typed phone details, merged per owner, type and number."""
    rows = explode_aligned(debtors, "phone_number", ["ph_type", "rep", "phone_preferred_flag"],
                           keep=["full_debt_code", "debtor_code", "representative_name"])
    rows = rows.withColumn("number", strip_ws("phone_number")).filter(F.col("number") != "")
    owner = F.when(yes_flag("rep", ("Y",)) & ~is_blank("representative_name"), "representative").otherwise("debtor")
    rows = rows.withColumns({"phone_type": phone_type_of("ph_type"), "owner": owner,
                             "__pref": yes_flag("phone_preferred_flag", ("Y",))})
    return rows.groupBy("debtor_code", "owner", "phone_type", "number").agg(
        F.min_by("full_debt_code", "position").alias("full_debt_code"),
        F.max("__pref").alias("is_primary"),
        F.min("position").cast("int").alias("position"))


def debtor_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone details of debtors; representative numbers go to the representative."""
    return build_debtor_phones(migrated_debtors(Tables(spark, source_dir)))


def related_party_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone details of related parties of retained accounts, one per party, type and number."""
    related = migrated_related(Tables(spark, source_dir)).filter(F.col("zid").isNotNull())
    rows = explode_aligned(related, "phone_no", ["phone_type", "phone_preferred_flag"], keep=["full_debt_code", "zid"])
    rows = rows.withColumns({"number": strip_ws("phone_no"), "phone_type": phone_type_of("phone_type"),
                             "preferred": yes_flag("phone_preferred_flag", ("Y", "1"))}).filter(F.col("number") != "")
    return rows.groupBy("full_debt_code", "zid", "phone_type", "number").agg(
        F.max("preferred").alias("is_primary"), F.min("position").cast("int").alias("position"))


def build_contact_emails(debtors: DataFrame, related: DataFrame) -> DataFrame:
    debtor_items = explode_multivalue(debtors, "email_addr", "email", keep=["full_debt_code", "debtor_code"])
    debtor_items = debtor_items.select(F.lit(DEBTOR).alias("owner_kind"), F.col("debtor_code").alias("owner_key"),
                                       "email", "full_debt_code", "position")
    rel_items = related.filter(F.col("zid").isNotNull()).select(
        F.lit(RELATED).alias("owner_kind"), F.col("zid").alias("owner_key"),
        strip_ws("email_address").alias("email"), "full_debt_code", F.lit(0).alias("position"))
    rel_items = rel_items.filter(F.col("email") != "")
    both = debtor_items.unionByName(rel_items)
    return both.groupBy("owner_kind", "owner_key", "email").agg(
        F.min_by("full_debt_code", F.struct("position", "full_debt_code")).alias("full_debt_code"),
        F.min("position").cast("int").alias("position"))


def contact_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """One email detail per contact and address, from debtor lists and related parties."""
    t = Tables(spark, source_dir)
    return build_contact_emails(migrated_debtors(t), migrated_related(t))


def build_contact_addresses(debtors: DataFrame, related: DataFrame, book: CodeBook) -> DataFrame:
    parts = []
    for df, kind, key, lists in ((debtors, DEBTOR, "debtor_code", DEBTOR_ADDRESSES),
                                 (related.filter(F.col("zid").isNotNull()), RELATED, "zid", RELATED_ADDRESSES)):
        for column, address_type in lists:
            items = split_list(column)
            p = address_parts(items)
            all_empty = F.size(F.filter(items, lambda x: strip_ws(x) != "")) == 0
            parts.append(df.filter(F.col(column).isNotNull() & ~all_empty).select(
                F.lit(kind).alias("owner_kind"), F.col(key).alias("owner_key"), F.lit(address_type).alias("address_type"),
                "full_debt_code", *[v.alias(k) for k, v in p.items()], F.get(items, 4).alias("__state_raw")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.groupBy("owner_kind", "owner_key", "address_type").agg(
        F.min_by(F.struct("full_debt_code", "street", "suburb", "state", "postcode", "__state_raw"),
                 "full_debt_code").alias("a")).select("owner_kind", "owner_key", "address_type", "a.*")
    out = resolve_states(out, "__state_raw", book)
    return out.select("owner_kind", "owner_key", "address_type", "full_debt_code", "street", "suburb", "state",
                      "state_id", "postcode")


def contact_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-position address lists split into street, suburb, state and postcode, with state id."""
    t = Tables(spark, source_dir)
    return build_contact_addresses(migrated_debtors(t), migrated_related(t), CodeBook(t.code_lookups))


def primary_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each debtor contact's primary phone, email and address type, chosen independently."""
    t = Tables(spark, source_dir)
    debtors = migrated_debtors(t)
    related = migrated_related(t)
    phones = build_debtor_phones(debtors).filter(F.col("owner") == DEBTOR).groupBy("debtor_code").agg(
        F.min_by("number", F.struct(~F.col("is_primary"), F.col("position"), F.col("number"))).alias("primary_phone"))
    emails = build_contact_emails(debtors, related).filter(F.col("owner_kind") == DEBTOR).groupBy(
        F.col("owner_key").alias("debtor_code")).agg(
        F.min_by("email", F.struct("position", "email")).alias("primary_email"))
    rank = F.when(F.col("address_type") == "Street", 1).when(F.col("address_type") == "Mail", 2).otherwise(3)
    addresses = build_contact_addresses(debtors, related, CodeBook(t.code_lookups)).filter(
        F.col("owner_kind") == DEBTOR).groupBy(F.col("owner_key").alias("debtor_code")).agg(
        F.min_by("address_type", rank).alias("primary_address_type"))
    base = debtors.select("debtor_code")
    return (base.join(phones, "debtor_code", "left").join(emails, "debtor_code", "left")
            .join(addresses, "debtor_code", "left"))


def police_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main police report and the aligned other reports with their stations."""
    debtors = migrated_debtors(Tables(spark, source_dir))
    main = debtors.filter(~is_blank("police_report")).select(
        "debtor_code", F.lit(0).alias("seq"), "full_debt_code", strip_ws("police_report").alias("report_no"),
        F.lit(None).cast("string").alias("station"))
    others = explode_aligned(debtors, "other_police_report", ["other_police_stations"],
                             keep=["debtor_code", "full_debt_code"])
    others = others.withColumn("report_no", strip_ws("other_police_report")).filter(F.col("report_no") != "")
    station = strip_ws("other_police_stations")
    others = others.select("debtor_code", (F.col("position") + 1).alias("seq"), "full_debt_code", "report_no",
                           F.when(station != "", station).alias("station"))
    return main.unionByName(others).withColumn("seq", F.col("seq").cast("int"))


def audit_snapshots(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT, path: str | None = None) -> DataFrame:
    """Write load-stamped audit copies of debtor contacts, their phones and emails, and their addresses.

    One long table at ``path`` (a new one by default): each record carries its kind (contact, phone, email,
    address), the debtor key, the detail's type and value, and the load and snapshot time. A later load
    writes only what changed. Returns the records that hold now.
    """
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    debtors, related = migrated_debtors(t), migrated_related(t)
    contacts = build_debtor_contacts(debtors, book).select(
        F.lit("contact").alias("record_type"), "debtor_code", "full_debt_code", F.col("contact_kind").alias("detail_type"),
        F.coalesce("organisation_name", F.concat_ws(" ", "first_name", "last_name")).alias("detail_value"))
    phones = build_debtor_phones(debtors).filter(F.col("owner") == DEBTOR).select(
        F.lit("phone").alias("record_type"), "debtor_code", "full_debt_code", F.col("phone_type").alias("detail_type"),
        F.col("number").alias("detail_value"))
    emails = build_contact_emails(debtors, related).filter(F.col("owner_kind") == DEBTOR).select(
        F.lit("email").alias("record_type"), F.col("owner_key").alias("debtor_code"), "full_debt_code",
        F.lit("Email").alias("detail_type"), F.col("email").alias("detail_value"))
    addresses = build_contact_addresses(debtors, related, book).filter(F.col("owner_kind") == DEBTOR).select(
        F.lit("address").alias("record_type"), F.col("owner_key").alias("debtor_code"), "full_debt_code",
        F.col("address_type").alias("detail_type"),
        F.concat_ws(", ", "street", "suburb", "state", "postcode").alias("detail_value"))
    out = contacts.unionByName(phones).unionByName(emails).unionByName(addresses)
    path = path or fresh_path(spark, "audit")
    append_snapshot(out, path, {"audited_at": wall_clock(ctx.as_of)}, ctx.load_id)
    held = current_snapshot(spark, path)
    return held.select(*out.columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"), "load_id", "audited_at").drop("copy")


# --- cross-check SQL ------------------------------------------------------------------

_RETAINED = "(SELECT full_debt_code FROM ({}))"


def _with_retained(sql_retained: str) -> str:
    return _RETAINED.format(sql_retained)


def _debtors_sql(retained_sql: str) -> str:
    return (f"(SELECT d.* RENAME (debt_code AS full_debt_code) FROM debtors d "
            f"WHERE d.debt_code IN {_with_retained(retained_sql)})")


def _related_sql(retained_sql: str) -> str:
    return (f"(SELECT r.* RENAME (extended_debt_code AS full_debt_code) FROM related_parties r "
            f"WHERE r.extended_debt_code IN {_with_retained(retained_sql)})")


def _blank_sql(e: str) -> str:
    return f"coalesce({q.strip_sql(e)} = '', true)"


def _yes_sql(e: str) -> str:
    return f"coalesce(upper({q.strip_sql(e)}) IN ('Y', 'YES'), false)"


def _address_item_sql(n: int) -> str:
    return f"coalesce({q.strip_sql(f'string_split(x, chr(124))[{n}]')}, '')"


def contact_sql(retained_sql: str) -> dict[str, str]:
    """Cross-check SQL of the contact jobs, given the SQL of the retained accounts."""
    deb = _debtors_sql(retained_sql)
    rel = _related_sql(retained_sql)
    s, blank, yes = q.strip_sql, _blank_sql, _yes_sql
    out = {}
    out["debtor_contacts"] = f"""
SELECT full_debt_code, debtor_code,
  CASE WHEN NOT {blank('abn')} THEN 'organisation' ELSE 'person' END AS contact_kind,
  CASE WHEN {blank('abn')} THEN {s('first_name')} END AS first_name,
  CASE WHEN {blank('abn')} THEN {s('company_surname')} END AS last_name,
  CASE WHEN NOT {blank('abn')} THEN {s('company_surname')} END AS organisation_name,
  abn, birth_date, {q.label_id_sql('relationship', 'Primary Debtor')}::INTEGER AS relationship_id
FROM {deb}"""
    rep_end = q.legacy_datetime_sql("rep_end_dte")
    reps = f"""
SELECT full_debt_code, debtor_code, {s('representative_name')} AS rep_name,
  {q.legacy_datetime_sql('rep_start_dte')} AS start_date, {rep_end} AS end_date,
  NOT coalesce({rep_end} <= TIMESTAMP '2024-06-30 12:00:00', false) AS active, contact_rep_first, mail_rep_first
FROM {deb} WHERE NOT {blank('representative_name')}"""
    out["representatives"] = f"SELECT full_debt_code, debtor_code, rep_name, start_date, end_date, active FROM ({reps})"
    out["representative_priority"] = f"""
SELECT debtor_code, contact_rep_first, mail_rep_first, active AS rep_active,
  CASE WHEN ({yes('contact_rep_first')} OR {yes('mail_rep_first')}) AND active THEN 'representative' ELSE 'debtor' END
    AS contact_first
FROM ({reps})"""
    j, _, ident, _ = q.resolved_sql("relationship", "r.related_party_type_code", unmapped_label="Secondary Contact")
    out["related_party_contacts"] = f"""
SELECT full_debt_code, zid,
  CASE WHEN NOT {blank('a_b_n')} THEN 'organisation' ELSE 'person' END AS contact_kind,
  CASE WHEN {blank('a_b_n')} THEN {s('first_name')} END AS first_name,
  CASE WHEN {blank('a_b_n')} THEN {s('last_name')} END AS last_name,
  CASE WHEN NOT {blank('a_b_n')} THEN {s('last_name')} END AS organisation_name,
  {ident} AS relationship_id
FROM {rel} r {j} WHERE {ident} IS NOT NULL"""
    phones = f"""
SELECT debtor_code, owner, phone_type, number, arg_min(full_debt_code, position) AS full_debt_code,
  bool_or(pref) AS is_primary, CAST(min(position) AS INTEGER) AS position FROM (
  SELECT d.debtor_code, d.full_debt_code, i - 1 AS position, {s('p.nums[i]')} AS number,
    CASE upper({s('p.types[i]')}) WHEN 'M' THEN 'Mobile' WHEN 'W' THEN 'Work' WHEN 'H' THEN 'Home' ELSE 'Mobile' END
      AS phone_type,
    CASE WHEN coalesce(upper({s('p.reps[i]')}) = 'Y', false) AND NOT {blank('d.representative_name')}
         THEN 'representative' ELSE 'debtor' END AS owner,
    coalesce(upper({s('p.prefs[i]')}) = 'Y', false) AS pref
  FROM {deb} d,
  LATERAL (SELECT string_split(d.phone_number, '|') AS nums, string_split(d.ph_type, '|') AS types,
                  string_split(d.rep, '|') AS reps, string_split(d.phone_preferred_flag, '|') AS prefs) p,
  LATERAL (SELECT unnest(range(1, len(p.nums) + 1)) AS i) g
  WHERE d.phone_number IS NOT NULL) x
WHERE number <> ''
GROUP BY debtor_code, owner, phone_type, number"""
    out["debtor_phones"] = phones
    out["related_party_phones"] = f"""
SELECT full_debt_code, zid, phone_type, number, bool_or(pref) AS is_primary, CAST(min(position) AS INTEGER) AS position
FROM (
  SELECT full_debt_code, zid, i - 1 AS position, {s("string_split(phone_no, '|')[i]")} AS number,
    CASE upper({s("string_split(phone_type, '|')[i]")}) WHEN 'W' THEN 'Work' WHEN 'H' THEN 'Home' ELSE 'Mobile' END AS phone_type,
    coalesce(upper({s("string_split(phone_preferred_flag, '|')[i]")}) IN ('Y', '1'), false) AS pref
  FROM (SELECT r.*, unnest(range(1, len(string_split(phone_no, '|')) + 1)) AS i FROM {rel} r WHERE zid IS NOT NULL)) x
WHERE number <> '' GROUP BY ALL"""
    emails = f"""
SELECT owner_kind, owner_key, email, arg_min(full_debt_code, (position, full_debt_code)) AS full_debt_code,
  CAST(min(position) AS INTEGER) AS position FROM (
  SELECT 'debtor' AS owner_kind, d.debtor_code AS owner_key, {s('e.item')} AS email, d.full_debt_code,
    e.pos - 1 AS position
  FROM {deb} d, LATERAL (SELECT unnest(string_split(d.email_addr, '|')) AS item,
                                generate_subscripts(string_split(d.email_addr, '|'), 1) AS pos) e
  UNION ALL
  SELECT 'related_party', zid, {s('email_address')}, full_debt_code, 0 FROM {rel} WHERE zid IS NOT NULL) x
WHERE email IS NOT NULL AND email <> ''
GROUP BY owner_kind, owner_key, email"""
    out["contact_emails"] = emails
    item = _address_item_sql
    addr_parts = []
    for src, kind, key, lists in ((deb, "debtor", "debtor_code", DEBTOR_ADDRESSES),
                                  (f"(SELECT * FROM {rel} WHERE zid IS NOT NULL)", "related_party", "zid",
                                   RELATED_ADDRESSES)):
        for column, address_type in lists:
            addr_parts.append(f"SELECT '{kind}' AS owner_kind, {key} AS owner_key, '{address_type}' AS address_type, "
                              f"full_debt_code, {column} AS x FROM {src}")
    addresses = f"""
WITH lists AS ({' UNION ALL '.join(addr_parts)}),
parts AS (
  SELECT owner_kind, owner_key, address_type, full_debt_code,
    concat_ws(chr(13) || chr(10), {item(1)}, nullif({item(2)}, ''), nullif({item(3)}, '')) AS street,
    {item(4)} AS suburb, {item(5)} AS state, {item(6)} AS postcode, string_split(x, '|')[5] AS state_raw
  FROM lists WHERE x IS NOT NULL AND len(list_filter(string_split(x, '|'), lambda v: {s('v')} <> '')) > 0),
one AS (SELECT owner_kind, owner_key, address_type,
          arg_min((full_debt_code, street, suburb, state, postcode, state_raw), full_debt_code) AS a
        FROM parts GROUP BY ALL),
st AS ({MAP_STATE_LOOKUP_SQL})
SELECT owner_kind, owner_key, address_type, a[1] AS full_debt_code, a[2] AS street, a[3] AS suburb, a[4] AS state,
  (SELECT state_id FROM st WHERE st.raw_value IS NOT DISTINCT FROM a[6]) AS state_id, a[5] AS postcode
FROM one"""
    out["contact_addresses"] = addresses
    out["primary_details"] = f"""
WITH ph AS (SELECT debtor_code, arg_min(number, (NOT is_primary, position, number)) AS primary_phone
            FROM ({phones}) WHERE owner = 'debtor' GROUP BY 1),
em AS (SELECT owner_key AS debtor_code, arg_min(email, (position, email)) AS primary_email
       FROM ({emails}) WHERE owner_kind = 'debtor' GROUP BY 1),
ad AS (SELECT owner_key AS debtor_code,
         arg_min(address_type, CASE address_type WHEN 'Street' THEN 1 WHEN 'Mail' THEN 2 ELSE 3 END)
           AS primary_address_type
       FROM ({addresses}) WHERE owner_kind = 'debtor' GROUP BY 1)
SELECT d.debtor_code, ph.primary_phone, em.primary_email, ad.primary_address_type
FROM {deb} d LEFT JOIN ph USING (debtor_code) LEFT JOIN em USING (debtor_code) LEFT JOIN ad USING (debtor_code)"""
    out["police_reports"] = f"""
SELECT debtor_code, 0 AS seq, full_debt_code, {s('police_report')} AS report_no, NULL::VARCHAR AS station
FROM {deb} WHERE NOT {blank('police_report')}
UNION ALL
SELECT debtor_code, CAST(pos AS INTEGER) AS seq, full_debt_code, {s('item')} AS report_no,
  nullif({s("string_split(other_police_stations, '|')[pos]")}, '') AS station
FROM (SELECT d.*, unnest(string_split(other_police_report, '|')) AS item,
             generate_subscripts(string_split(other_police_report, '|'), 1) AS pos FROM {deb} d)
WHERE {s('item')} <> ''"""
    return out


MAP_STATE_LOOKUP_SQL = f"""
  WITH exact AS (SELECT upper(label) AS k, min(lookup_id) AS id FROM code_lookups
                 WHERE domain = 'state' AND lookup_id IS NOT NULL GROUP BY 1),
  toks AS (SELECT DISTINCT string_split(x, '|')[5] AS raw_value FROM (
    SELECT street_address AS x FROM debtors UNION ALL SELECT mailing_address FROM debtors
    UNION ALL SELECT legal_address FROM debtors UNION ALL SELECT street_address FROM related_parties
    UNION ALL SELECT mailing_address FROM related_parties))
  SELECT t.raw_value, CAST(coalesce(x.id, m.id) AS INTEGER) AS state_id
  FROM toks t LEFT JOIN exact x ON upper({q.strip_sql('t.raw_value')}) = x.k
  {q.resolved_sql('state', 't.raw_value')[0]}
"""

"""Shared fragments of the cross-check SQL (DuckDB dialect) that the jobs are tested against."""

from ..functions.text import DASH_VARIANTS, WHITE_SPACE_CLASS

WS = WHITE_SPACE_CLASS


def strip_sql(expr: str) -> str:
    """SQL: remove surrounding white space of any kind."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def clean_sql(expr: str) -> str:
    """SQL: no-break spaces to spaces, then strip."""
    return strip_sql(f"replace({expr}, chr(160), ' ')")


def match_key_sql(expr: str) -> str:
    return f"regexp_replace(upper(coalesce({expr}, '')), '[^A-Z0-9]', '', 'g')"


def legacy_datetime_sql(expr: str) -> str:
    """SQL: the free-text close-date parse (ISO, or day-first with optional HH:mm)."""
    t = strip_sql(expr)
    return f"""(CASE
      WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d')
      WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({t}, '%d/%m/%Y %H:%M')
      WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%d/%m/%Y')
    END)"""


def resolution_map_sql(domain: str) -> str:
    """SQL: per match key of a domain, the direct or alias resolution (direct wins)."""
    return f"""(
      WITH rows_ AS (SELECT * FROM code_lookups WHERE domain = '{domain}'),
      direct AS (
        SELECT {match_key_sql('label')} AS key, arg_min(label, lookup_id) AS label, min(lookup_id) AS id,
               'direct' AS resolution
        FROM rows_ WHERE lookup_id IS NOT NULL AND {match_key_sql('label')} <> '' GROUP BY 1),
      entries AS (
        SELECT lookup_id, label, {match_key_sql('alias')} AS alias_key, pos
        FROM (SELECT lookup_id, label, unnest(aliases) AS alias, generate_subscripts(aliases, 1) AS pos
              FROM rows_)),
      firsts AS (
        SELECT alias_key, label FROM (
          SELECT alias_key, label, row_number() OVER (PARTITION BY alias_key
                 ORDER BY lookup_id ASC NULLS LAST, label, pos) AS rn
          FROM entries WHERE alias_key <> '') WHERE rn = 1),
      ids AS (SELECT label, min(lookup_id) AS id FROM rows_ WHERE lookup_id IS NOT NULL GROUP BY label),
      alias AS (SELECT f.alias_key AS key, f.label, i.id, 'alias' AS resolution
                FROM firsts f JOIN ids i ON f.label = i.label)
      SELECT * FROM direct
      UNION ALL SELECT * FROM alias WHERE key NOT IN (SELECT key FROM direct)
    )"""


def label_id_sql(domain: str, label: str) -> str:
    return (f"(SELECT min(lookup_id) FROM code_lookups WHERE domain = '{domain}' "
            f"AND label = '{label}' AND lookup_id IS NOT NULL)")


def resolved_sql(domain: str, value: str, blank_label: str | None = None,
                 unmapped_label: str | None = None, m: str = "m") -> tuple[str, str, str, str]:
    """SQL pieces resolving ``value``: (join clause with alias ``m``, label, id, resolution)."""
    key = match_key_sql(value)
    join = f"LEFT JOIN {resolution_map_sql(domain)} {m} ON {key} = {m}.key"
    if blank_label:
        b_label, b_id, b_res = f"'{blank_label}'", label_id_sql(domain, blank_label), "'default'"
    else:
        b_label, b_id, b_res = "NULL", "NULL", "'blank'"
    if unmapped_label:
        u_label, u_id, u_res = f"'{unmapped_label}'", label_id_sql(domain, unmapped_label), "'fallback'"
    else:
        u_label, u_id, u_res = "NULL", "NULL", "'unmapped'"
    label = f"CASE WHEN {key} = '' THEN {b_label} WHEN {m}.resolution IS NOT NULL THEN {m}.label ELSE {u_label} END"
    ident = (f"CAST(CASE WHEN {key} = '' THEN {b_id} WHEN {m}.resolution IS NOT NULL THEN {m}.id "
             f"ELSE {u_id} END AS INTEGER)")
    res = f"CASE WHEN {key} = '' THEN {b_res} WHEN {m}.resolution IS NOT NULL THEN {m}.resolution ELSE {u_res} END"
    return join, label, ident, res


def operator_resolution_sql(cleaned: str, ua: str = "ua", uc: str = "uc") -> tuple[str, str, str]:
    """SQL pieces resolving a cleaned operator: (join clauses, contact_id, resolution)."""
    users = "(SELECT * FROM code_lookups WHERE domain = 'user')"
    aliases = f"""(SELECT alias_key, user_name FROM (
        SELECT lower(trim(alias)) AS alias_key, label AS user_name,
               row_number() OVER (PARTITION BY lower(trim(alias)) ORDER BY lookup_id ASC NULLS LAST, label, pos) rn
        FROM (SELECT lookup_id, label, unnest(aliases) AS alias, generate_subscripts(aliases, 1) AS pos
              FROM {users}))
        WHERE rn = 1 AND alias_key <> '')"""
    contacts = f"""(SELECT lower(label) AS name_key,
        arg_min(lookup_id, (CASE WHEN status_id = 1 THEN 0 ELSE 1 END, lookup_id)) AS contact_id
        FROM {users} WHERE lookup_id IS NOT NULL GROUP BY 1)"""
    default_id = f"(SELECT contact_id FROM {contacts} WHERE name_key = 'default contact')"
    join = (f"LEFT JOIN {aliases} {ua} ON lower({cleaned}) = {ua}.alias_key "
            f"LEFT JOIN {contacts} {uc} ON lower(coalesce({ua}.user_name, {cleaned})) = {uc}.name_key")
    blank = f"({cleaned} IS NULL OR {cleaned} = '')"
    contact = f"CAST(CASE WHEN {blank} THEN {default_id} ELSE coalesce({uc}.contact_id, {default_id}) END AS INTEGER)"
    res = (f"CASE WHEN {blank} THEN 'blank' WHEN {uc}.contact_id IS NULL THEN 'default' "
           f"WHEN {ua}.user_name IS NOT NULL THEN 'alias' ELSE 'direct' END")
    return join, contact, res


def normalize_label_sql(expr: str) -> str:
    """SQL: repair dashes, strip, upper-case, collapse white-space runs."""
    out = expr
    for dash in DASH_VARIANTS:
        out = f"replace({out}, '{dash}', '-')"
    return f"regexp_replace(upper({strip_sql(out)}), '{WS}+', ' ', 'g')"

"""Code mapping: alias maps, label resolution with blank and unmapped policies, keyword rules.

A domain's lookup rows are (lookup_id, label, aliases). Legacy values are compared by match
key. A direct label match beats an alias; an alias counts only when its label has a lookup
row with an id. Maps are built from the lookup table alone, so they stay small and are
broadcast to the fact tables; fact rows are never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_value, col_of, match_key, normalize_label
from .joins import bounded_broadcast

BLANK, DIRECT, ALIAS, UNMAPPED, DEFAULT, FALLBACK = (
    "blank", "direct", "alias", "unmapped", "default", "fallback",
)

# Sort key giving build order within a domain: lookup_id ascending with NULL last, then
# label, then position of the alias in its list.
def _build_order() -> Column:
    return F.struct(F.col("lookup_id").isNull(), F.col("lookup_id"), F.col("label"), F.col("pos"))


@dataclass(frozen=True)
class Policy:
    """What a blank or unmapped value resolves to (None keeps it unresolved)."""

    blank_label: str | None = None
    unmapped_label: str | None = None


class CodeBook:
    """Code maps of all domains, derived from the lookup table.

    The lookup table is fixed reference data; its size is checked once per application and
    set of files, and the maps built from it are broadcast only within that bound.
    """

    _known: dict = {}

    def __init__(self, lookups: DataFrame, row_limit: int = 1_000_000):
        self.lookups = lookups
        self._small, self._built = self._state(row_limit)

    def _state(self, row_limit: int) -> tuple[bool, dict[str, DataFrame]]:
        """Whether the lookup table is within bounds, and the maps built from it; kept while its files stay the same."""
        session = self.lookups.sparkSession
        key = None
        if self.lookups.inputFiles():
            files = self.lookups.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
            key = (session.sparkContext.applicationId, row_limit, *sorted(map(tuple, files.collect())))
            if key in CodeBook._known:
                return CodeBook._known[key]
        counts = self.lookups.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.size("aliases")), F.lit(0)).alias("aliases")).first()
        state = counts["rows"] + counts["aliases"] <= row_limit, {}
        if key:
            CodeBook._known[key] = state
        return state

    def built(self, name: str, df: DataFrame) -> DataFrame:
        """A map worked out once per run and then held in the plan, if the lookup table is within bounds.

        So jobs that resolve many columns don't read the lookup table for each of them.
        """
        if not self._small:
            return df
        if name not in self._built:
            self._built[name] = df.sparkSession.createDataFrame(df.toArrow(), df.schema)
        return self._built[name]

    def small(self, df: DataFrame) -> DataFrame:
        """Broadcast a map derived from the lookup table when the table is within bounds."""
        return bounded_broadcast(df, known_rows=0 if self._small else 1 << 62)

    def domain(self, domain: str) -> DataFrame:
        return self.lookups.filter(F.col("domain") == domain)

    def entries(self) -> DataFrame:
        """Every (domain, label, alias) entry with its build position; blank aliases skipped."""
        return (
            self.lookups.select("domain", "lookup_id", "label",
                                F.posexplode("aliases").alias("pos", "alias"))
            .withColumn("alias_key", match_key("alias"))
            .filter(F.col("alias_key") != "")
        )

    def alias_map(self) -> DataFrame:
        """One row per (domain, alias_key): first label in build order, entry and label counts."""
        return (
            self.entries()
            .groupBy("domain", "alias_key")
            .agg(
                F.min_by("label", _build_order()).alias("label"),
                F.count(F.lit(1)).alias("n_entries"),
                F.count_distinct("label").alias("n_labels"),
            )
        )

    def label_ids(self, domain: str) -> DataFrame:
        """Lowest lookup_id per exact label, over rows with an id."""
        return self.built("label_ids", self.all_label_ids()).filter(F.col("domain") == domain).drop("domain")

    def label_id(self, domain: str, label: str) -> Column:
        """Scalar subquery: the lowest lookup_id of one label in a domain."""
        return self.label_ids(domain).filter(F.col("label") == label).agg(F.min("lookup_id")).scalar()

    def resolution_map(self, domain: str) -> DataFrame:
        """Per match key: (key, label, id, resolution), a direct label match beating an alias."""
        return self.built_maps().filter(F.col("domain") == domain).drop("domain")

    def resolve(self, df: DataFrame, value: str | Column, domain: str, prefix: str,
                policy: Policy = Policy()) -> DataFrame:
        """Add ``<prefix>_label``, ``<prefix>_id`` and ``<prefix>_resolution`` for a value column.

        Resolution is blank (match key ''), direct, alias or unmapped; the policy turns blank
        into 'default' and unmapped into 'fallback' with a configured label.
        """
        cmap = self.small(self.resolution_map(domain)).select(
            F.col("key").alias(f"__{prefix}_key"),
            F.col("label").alias(f"__{prefix}_label"),
            F.col("id").alias(f"__{prefix}_id"),
            F.col("resolution").alias(f"__{prefix}_res"),
        )
        key = match_key(col_of(value))
        out = df.withColumn(f"__{prefix}_k", key)
        out = out.join(cmap, F.col(f"__{prefix}_k") == F.col(f"__{prefix}_key"), "left")
        is_blank = F.col(f"__{prefix}_k") == ""
        found = F.col(f"__{prefix}_res").isNotNull()
        label, ident, res = F.col(f"__{prefix}_label"), F.col(f"__{prefix}_id"), F.col(f"__{prefix}_res")
        none = F.lit(None)
        if policy.blank_label is not None:
            blank_label, blank_id, blank_res = F.lit(policy.blank_label), self.label_id(domain, policy.blank_label), F.lit(DEFAULT)
        else:
            blank_label, blank_id, blank_res = none, none, F.lit(BLANK)
        if policy.unmapped_label is not None:
            miss_label, miss_id, miss_res = F.lit(policy.unmapped_label), self.label_id(domain, policy.unmapped_label), F.lit(FALLBACK)
        else:
            miss_label, miss_id, miss_res = none, none, F.lit(UNMAPPED)
        out = out.withColumns({
            f"{prefix}_label": F.when(is_blank, blank_label).when(found, label).otherwise(miss_label).cast("string"),
            f"{prefix}_id": F.when(is_blank, blank_id).when(found, ident).otherwise(miss_id).cast("int"),
            f"{prefix}_resolution": F.when(is_blank, blank_res).when(found, res).otherwise(miss_res),
        })
        return out.drop(f"__{prefix}_k", f"__{prefix}_key", f"__{prefix}_label", f"__{prefix}_id", f"__{prefix}_res")

    def built_maps(self) -> DataFrame:
        return self.built("maps", self.all_resolution_maps())

    def all_label_ids(self) -> DataFrame:
        """Lowest lookup_id per (domain, exact label), over rows with an id."""
        return (self.lookups.filter(F.col("lookup_id").isNotNull())
                .groupBy("domain", "label").agg(F.min("lookup_id").alias("lookup_id")))

    def all_resolution_maps(self) -> DataFrame:
        """(domain, key, label, id, resolution) for every domain at once; direct beats alias."""
        rows = self.lookups.filter(F.col("lookup_id").isNotNull())
        direct = (
            rows.withColumn("key", match_key("label")).filter(F.col("key") != "")
            .groupBy("domain", "key")
            .agg(F.min_by("label", "lookup_id").alias("label"), F.min("lookup_id").alias("id"))
            .withColumn("resolution", F.lit(DIRECT))
        )
        aliases = (
            self.alias_map().join(self.all_label_ids(), ["domain", "label"], "inner")
            .select("domain", F.col("alias_key").alias("key"), "label", F.col("lookup_id").alias("id"),
                    F.lit(ALIAS).alias("resolution"))
        )
        return direct.unionByName(aliases.join(direct.select("domain", "key"), ["domain", "key"], "left_anti"))

    def resolve_many(self, df: DataFrame, value: str, domain: str, blank_label: str, unmapped_label: str,
                     prefix: str) -> DataFrame:
        """Resolve values of several domains in one pass; the domain and the blank and unmapped
        labels of each row come from columns, so one broadcast map serves every mapped column."""
        cmap = self.small(self.built_maps()).select(
            F.col("domain").alias("__m_domain"), F.col("key").alias("__m_key"), F.col("label").alias("__m_label"),
            F.col("id").alias("__m_id"), F.col("resolution").alias("__m_res"))
        ids = self.small(self.built("label_ids", self.all_label_ids()))
        out = df.withColumn("__k", match_key(value))
        out = out.join(cmap, (F.col(domain) == F.col("__m_domain")) & (F.col("__k") == F.col("__m_key")), "left")
        for tag, label_col in (("b", blank_label), ("u", unmapped_label)):
            out = out.join(ids.select(F.col("domain").alias(f"__{tag}_domain"), F.col("label").alias(f"__{tag}_label"),
                                      F.col("lookup_id").alias(f"__{tag}_id")),
                           (F.col(domain) == F.col(f"__{tag}_domain")) & (F.col(label_col) == F.col(f"__{tag}_label")),
                           "left")
        is_blank, found = F.col("__k") == "", F.col("__m_res").isNotNull()
        has_b, has_u = F.col(blank_label).isNotNull(), F.col(unmapped_label).isNotNull()
        out = out.withColumns({
            f"{prefix}_label": F.when(is_blank, F.col(blank_label)).when(found, F.col("__m_label"))
            .otherwise(F.col(unmapped_label)),
            f"{prefix}_id": F.when(is_blank, F.col("__b_id")).when(found, F.col("__m_id"))
            .otherwise(F.col("__u_id")).cast("int"),
            f"{prefix}_resolution": F.when(is_blank, F.when(has_b, F.lit(DEFAULT)).otherwise(F.lit(BLANK)))
            .when(found, F.col("__m_res")).otherwise(F.when(has_u, F.lit(FALLBACK)).otherwise(F.lit(UNMAPPED))),
        })
        return out.drop("__k", "__m_domain", "__m_key", "__m_label", "__m_id", "__m_res", "__b_domain", "__b_label",
                        "__b_id", "__u_domain", "__u_label", "__u_id")

    # --- users -----------------------------------------------------------------------

    def user_contacts(self) -> DataFrame:
        """Per case-folded user name: the contact id (active first, then lowest id)."""
        users = self.domain("user").filter(F.col("lookup_id").isNotNull())
        return (
            users.groupBy(F.lower("label").alias("name_key"))
            .agg(F.min_by("lookup_id", F.struct(F.coalesce(F.col("status_id") != 1, F.lit(True)), F.col("lookup_id")).alias("o")).alias("contact_id"))
        )

    def user_aliases(self) -> DataFrame:
        """Per trimmed, case-folded alias of a user row: the user name it stands for."""
        return (
            self.domain("user")
            .select("lookup_id", "label", F.posexplode("aliases").alias("pos", "alias"))
            .withColumn("alias_key", F.lower(F.trim("alias")))
            .filter(F.col("alias_key") != "")
            .groupBy("alias_key")
            .agg(F.min_by("label", _build_order()).alias("user_name"))
        )

    def resolve_operator(self, df: DataFrame, cleaned: str, prefix: str = "operator") -> DataFrame:
        """Resolve a cleaned operator code to a user contact; alias matches beat direct ones.

        Adds ``<prefix>_contact_id`` and ``<prefix>_resolution`` (alias, direct, blank, default).
        """
        aliases = self.small(self.built("user_aliases", self.user_aliases())).select(
            F.col("alias_key").alias("__ua_key"), F.col("user_name").alias("__ua_name"))
        contacts = self.small(self.built("user_contacts", self.user_contacts()))
        default_id = self.built("user_contacts", self.user_contacts()).filter(F.col("name_key") == "default contact").agg(F.min("contact_id")).scalar()
        c = F.col(cleaned)
        out = df.join(aliases, F.lower(c) == F.col("__ua_key"), "left")
        name = F.coalesce(F.col("__ua_name"), c)
        out = out.withColumn("__u_name_key", F.lower(name))
        out = out.join(contacts.select(F.col("name_key").alias("__uc_key"), F.col("contact_id").alias("__uc_id")),
                       F.col("__u_name_key") == F.col("__uc_key"), "left")
        blank = c.isNull() | (c == "")
        out = out.withColumns({
            f"{prefix}_contact_id": F.when(blank, default_id).otherwise(F.coalesce(F.col("__uc_id"), default_id)).cast("int"),
            f"{prefix}_resolution": F.when(blank, F.lit(BLANK))
            .when(F.col("__uc_id").isNull(), F.lit(DEFAULT))
            .when(F.col("__ua_name").isNotNull(), F.lit(ALIAS))
            .otherwise(F.lit(DIRECT)),
        })
        return out.drop("__ua_key", "__ua_name", "__u_name_key", "__uc_key", "__uc_id")


def clean_operator(c: str | Column) -> Column:
    """Operator codes: no-break spaces become spaces, then trimmed."""
    return clean_value(c)


def classify_keywords(text: str | Column, rules: list[tuple[str, str]], default: str) -> Column:
    """The label of the first rule whose keyword occurs in the normalised text, else default."""
    norm = normalize_label(text)
    out = None
    for keyword, label in rules:
        cond = F.coalesce(norm.contains(keyword), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))

"""Reference data: the classifier risk register, tenant classifier names and the
user directory.

All of these are small, slowly changing tables.  They are cleaned with plain
DataFrame operations (first/last-wins rules become ``min_by``/``max_by`` over
an explicit order column) and later joined to the large activity tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataward.functions.text import GUID_PATTERN, blank_to_null, norm, strip

# Register fields a slug row may fill in on the GUID row that shares its name.
REGISTER_FIELDS = (
    "category", "risk_description", "risk_rating", "reference_url", "protective_marking",
    "label_code", "classifier_type", "jurisdictions", "confidence", "classification_tier",
    "generic_classification",
)


def risk_band(rating: Column) -> Column:
    """Band of a 1-10 rating: >=9 Critical, >=7 High, >=4 Medium, else Low; null Unrated."""
    return (F.when(rating.isNull(), "Unrated").when(rating >= 9, "Critical")
            .when(rating >= 7, "High").when(rating >= 4, "Medium").otherwise("Low"))


def _non_blank(c: Column) -> Column:
    return c.isNotNull() & (strip(c.cast("string")) != "")


def risk_register_full(register: DataFrame) -> DataFrame:
    """Cleaned register with every field plus ``sit_key``, ids, band and ``ord``.

    Nameless rows are dropped.  For each GUID row, the first slug row (by
    ``row_no``) with exactly the same trimmed name fills in every field it has a
    non-blank value for; such slug rows are then dropped.  GUID rows precede the
    remaining slug rows; the first row per ``sit_key`` wins.
    """
    fields = [f for f in REGISTER_FIELDS if f in register.columns]
    base = (register
            .withColumn("sit_name", strip(F.col("sit_name")))
            .where(F.col("sit_name").isNotNull() & (F.col("sit_name") != ""))
            .withColumn("_id", strip(F.col("guid_or_slug")))
            .withColumn("_is_guid", F.coalesce(F.col("_id").rlike(GUID_PATTERN), F.lit(False))))
    guids = base.where("_is_guid")
    slugs = base.where(~F.col("_is_guid"))
    first_slug = (slugs.groupBy("sit_name")
                  .agg(F.min_by(F.struct(*[F.col(f).alias(f) for f in fields] + [F.col("row_no")]),
                                F.col("row_no")).alias("_slug")))
    merged = guids.join(first_slug, "sit_name", "left").select(
        "sit_name", "_id", "_is_guid", "row_no",
        *[F.when(_non_blank(F.col(f"_slug.{f}")), F.col(f"_slug.{f}")).otherwise(F.col(f)).alias(f)
          for f in fields])
    guid_names = guids.select("sit_name").distinct()
    rest = slugs.join(guid_names, "sit_name", "left_anti").select(
        "sit_name", "_id", "_is_guid", "row_no", *fields)
    rows = merged.unionByName(rest)
    id_lower = F.lower(F.col("_id"))
    rows = (rows
            .withColumn("sit_key", F.when(F.col("_id") != "", id_lower)
                        .otherwise(F.concat(F.lit("name:"), norm(F.col("sit_name")))))
            .withColumn("sit_id", F.when(F.col("_is_guid"), id_lower))
            .withColumn("sit_slug", F.when(~F.col("_is_guid") & (F.col("_id") != ""), id_lower))
            .withColumn("ord", F.struct((~F.col("_is_guid")).cast("int").alias("slug"),
                                        F.col("row_no").alias("row_no"))))
    cols = ["sit_key", "sit_id", "sit_slug", "sit_name", *fields, "row_no", "ord"]
    first = rows.groupBy("sit_key").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols if c != "sit_key"]), F.col("ord")).alias("r"))
    out = first.select("sit_key", "r.*")
    rating = F.col("risk_rating").cast("bigint")
    return (out.withColumn("risk_rating", rating)
            .withColumn("risk_band", risk_band(rating))
            .withColumn("is_unrated", rating.isNull()))


def risk_register_clean(register: DataFrame) -> DataFrame:
    """The normalised register, one row per ``sit_key``."""
    return risk_register_full(register).select(
        "sit_key", "sit_id", "sit_slug", "sit_name", "category", "risk_rating", "risk_band",
        "is_unrated", "row_no")


def register_by_name(register_full: DataFrame) -> DataFrame:
    """First register row per normalised name (GUID rows before slugs, then row_no)."""
    return (register_full.withColumn("name_norm", norm(F.col("sit_name")))
            .groupBy("name_norm")
            .agg(F.min_by(F.struct("sit_key", "sit_name", "risk_rating"), F.col("ord")).alias("r"))
            .select("name_norm", F.col("r.sit_key").alias("sit_key"),
                    F.col("r.sit_name").alias("sit_name"), F.col("r.risk_rating").alias("risk_rating")))


def register_by_id(register_full: DataFrame) -> DataFrame:
    """Register rows that carry a GUID id, keyed by the lower-cased id."""
    return register_full.where(F.col("sit_id").isNotNull()).select(
        "sit_id", "sit_key", "sit_name", "risk_rating")


def sit_name_map(pairs: DataFrame, strip_prefixes: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One clean name per tenant GUID; the most trusted source wins.

    Pairs need a GUID-shaped id and a name that is neither empty nor
    GUID-shaped once white space is collapsed and the first matching prefix is
    removed.  Order is ``source_rank`` then ``pair_no``.
    """
    usable = usable_name_pairs(pairs, strip_prefixes)
    best = usable.groupBy("guid").agg(
        F.min_by(F.struct("name", "source"), F.struct("source_rank", "pair_no")).alias("r"))
    return best.select("guid", "r.name", "r.source")


def usable_name_pairs(pairs: DataFrame, strip_prefixes=()) -> DataFrame:
    """Valid (guid, name) pairs with white space collapsed and one prefix removed."""
    guid = strip(F.col("guid"))
    name = F.trim(F.regexp_replace(F.coalesce(F.col("name"), F.lit("")), r"\s+", " "))
    cleaned = None
    for prefix in strip_prefixes:  # the first listed prefix that matches is removed once
        removed = F.trim(F.substring(name, len(prefix) + 1, 1 << 30))
        cleaned = (F.when(name.startswith(prefix), removed) if cleaned is None
                   else cleaned.when(name.startswith(prefix), removed))
    cleaned = name if cleaned is None else cleaned.otherwise(name)
    return (pairs.where(guid.rlike(GUID_PATTERN))
            .withColumn("guid", F.lower(guid))
            .withColumn("name", cleaned)
            .where((F.col("name") != "") & ~F.col("name").rlike(GUID_PATTERN))
            .select("guid", "name", "source", "source_rank", "pair_no"))


def name_map_report(pairs: DataFrame, strip_prefixes=()) -> DataFrame:
    """Per source: usable pairs, and pairs that added a GUID not held by a better source."""
    usable = usable_name_pairs(pairs, strip_prefixes)
    winners = usable.groupBy("guid").agg(
        F.min_by("source", F.struct("source_rank", "pair_no")).alias("winner"))
    return (usable.groupBy("source").agg(F.count(F.lit(1)).alias("usable_pairs"))
            .join(winners.groupBy(F.col("winner").alias("source"))
                  .agg(F.count(F.lit(1)).alias("added_pairs")), "source", "left")
            .fillna(0, ["added_pairs"]))


def excluded_names(excluded: DataFrame) -> DataFrame:
    """Distinct normalised names of the exclusion list."""
    return (excluded.select(norm(F.col("sit_name")).alias("name_norm"))
            .where(F.col("name_norm").isNotNull() & (F.col("name_norm") != "")).distinct())


# ---------------------------------------------------------------------------
# Directory

def _directory_keys(directory: DataFrame) -> DataFrame:
    upn = F.upper(blank_to_null(F.col("user_principal_name")))
    mail = F.upper(blank_to_null(F.col("mail")))
    return (directory.withColumn("_upn", upn).withColumn("_mail", mail)
            .withColumn("primary_address", F.coalesce("_upn", "_mail"))
            .where(F.col("primary_address").isNotNull()))


_DIRECTORY_FIELDS = ("department", "display_name", "on_premises_dn", "row_no")


def directory_primaries(directory: DataFrame) -> DataFrame:
    """One row per primary address: the last directory row (by row_no) wins."""
    keyed = _directory_keys(directory)
    fields = [c for c in keyed.columns if c not in ("primary_address",)]
    last = keyed.groupBy("primary_address").agg(
        F.max_by(F.struct(*fields), F.col("row_no")).alias("r"))
    return last.select("primary_address", "r.*")


def directory_aliases(directory: DataFrame) -> DataFrame:
    """Address mapping: each primary address, plus mail aliases of other rows.

    A row's upper-cased mail that is not itself a primary address becomes an
    alias of that row's primary address; the first row (by row_no) claiming an
    alias wins.
    """
    keyed = _directory_keys(directory)
    primaries = directory_primaries(directory)
    prim = primaries.select(
        F.col("primary_address").alias("address"), "primary_address",
        F.lit(False).alias("is_alias"), *_DIRECTORY_FIELDS)
    claims = (keyed.where(F.col("_mail").isNotNull())
              .join(primaries.select(F.col("primary_address").alias("_mail")), "_mail", "left_anti")
              .groupBy(F.col("_mail").alias("address"))
              .agg(F.min_by(F.struct("primary_address", *_DIRECTORY_FIELDS), F.col("row_no")).alias("r")))
    alias = claims.select("address", "r.primary_address", F.lit(True).alias("is_alias"),
                          *[F.col(f"r.{f}").alias(f) for f in _DIRECTORY_FIELDS])
    return prim.unionByName(alias)


def canonical_casing(primaries: DataFrame, column: str = "department") -> DataFrame:
    """Most frequent trimmed spelling per lower-cased value; ties to the first seen."""
    value = blank_to_null(F.col(column))
    spellings = (primaries.select(value.alias("v"), "row_no").where(F.col("v").isNotNull())
                 .groupBy(F.lower("v").alias("lower"), F.col("v"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("row_no").alias("first_row")))
    return (spellings.groupBy("lower")
            .agg(F.max_by("v", F.struct(F.col("n"), -F.col("first_row"))).alias("canonical"),
                 F.sum("n").alias("n_rows"))
            .select(F.col("lower").alias(f"{column}_lower"), "canonical", "n_rows"))


def dn_units(dn: Column) -> Column:
    """Organisational-unit names of a distinguished name, in order.

    The name is split on commas that are not escaped with a backslash; only
    ``OU=`` parts are kept, trimmed.
    """
    parts = F.split(F.coalesce(dn, F.lit("")), r"(?<!\\),")
    parts = F.transform(parts, lambda p: strip(p))
    ous = F.filter(parts, lambda p: F.upper(p).startswith("OU="))
    return F.transform(ous, lambda p: strip(F.substring(p, 4, 1 << 30)))


def map_org_fields(directory: DataFrame, division_parent: str = "Divisions",
                   leaver_units=("Leavers",), generic_units=("Shared Mailboxes", "Service Accounts")
                   ) -> DataFrame:
    """Department, division and account flags per primary address.

    The department takes its canonical spelling ('Unmapped' when missing).  The
    division is the organisational unit just before the first unit named
    ``division_parent`` ('Unknown' when absent); leaver and generic flags test
    whether any unit has one of the given names.  Unit names compare ignoring case.
    """
    primaries = directory_primaries(directory)
    casing = canonical_casing(primaries)
    units = F.transform(dn_units(F.col("on_premises_dn")), lambda u: F.lower(u))
    pos = F.array_position(units, division_parent.lower())
    division = F.when(pos > 1, F.element_at(dn_units(F.col("on_premises_dn")), (pos - 1).cast("int")))
    leaver = F.arrays_overlap(units, F.array(*[F.lit(u.lower()) for u in leaver_units]))
    generic = F.arrays_overlap(units, F.array(*[F.lit(u.lower()) for u in generic_units]))
    return (primaries
            .withColumn("department_lower", F.lower(blank_to_null(F.col("department"))))
            .join(casing.select("department_lower", "canonical"), "department_lower", "left")
            .select(F.col("primary_address").alias("address"),
                    F.coalesce(F.col("canonical"), F.lit("Unmapped")).alias("department"),
                    F.coalesce(division, F.lit("Unknown")).alias("division"),
                    F.coalesce(leaver, F.lit(False)).alias("is_leaver"),
                    F.coalesce(generic, F.lit(False)).alias("is_generic")))


def user_mapping(directory: DataFrame) -> DataFrame:
    """Every known address (primary or alias) with its primary row's org fields."""
    aliases = directory_aliases(directory).select("address", "primary_address", "is_alias")
    org = map_org_fields(directory).withColumnRenamed("address", "primary_address")
    return aliases.join(org, "primary_address", "left")

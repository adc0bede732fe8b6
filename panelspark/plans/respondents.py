"""Respondent-level split steps: ids, test and unsubmitted rows, recodes, routing,
linkage and demographic decoding.

Every query reads the raw respondents table with delivered-twice rows counted once
(one exchange on ``sub_id``) and joins configuration tables (exports, codebook,
translations) as checked broadcasts. All recodes are built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark import config as C
from panelspark.functions.text import (
    digits_to_long,
    free_text_age,
    normalize_text,
    number_as_text,
    parse_decimal,
    trim_ws,
)
from panelspark.operators.lookups import decode, label_map, lookup, with_export_info
from panelspark.operators.screens import duration_seconds, is_test_respondent, unsubmitted
from panelspark.sources.tables import Tables


def _map(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def _of(t: Tables, *exports: str) -> DataFrame:
    return t.respondents_once(F.col("export_name").isin(*exports))


# ---------------------------------------------------------------- ids and provenance


def respondent_id(raw_id: Column, prefix: Column, offset: Column) -> Column:
    """Corpus-wide id: the export prefix followed by the trimmed raw id; an all-digit
    id is first read as an integer and shifted by the export's offset."""
    n = digits_to_long(raw_id)
    body = F.when(n.isNotNull(), (n + F.coalesce(offset, F.lit(0))).cast("string")).otherwise(trim_ws(raw_id))
    return F.concat(prefix, body)


def namespace_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = with_export_info(t.respondents_once(), t.exports, ["id_prefix", "id_offset"])
    return r.select(
        "sub_id", "export_name", respondent_id(F.col("raw_id"), F.col("id_prefix"), F.col("id_offset")).alias("respondent_id")
    )


def tag_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Wave (the export's stage) and whether the form was printed (typed-in paper)."""
    t = Tables(spark, root)
    r = with_export_info(t.respondents_once(), t.exports, ["stage", "file_format"])
    return r.select(
        "sub_id",
        F.col("export_name").alias("dataset"),
        F.col("stage").alias("strategy"),
        F.when(F.col("file_format") == "xlsx", 1).otherwise(0).cast("int").alias("printed"),
    )


def rename_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """The gender question's name by stage: its wording changed after the first stage."""
    t = Tables(spark, root)
    r = with_export_info(t.respondents_once(), t.exports, ["stage"])
    col_name = F.when(F.col("stage").isin(*C.EARLY_STAGES), F.lit("Gender_v1")).otherwise(F.lit("Gender_v2"))
    return r.select("sub_id", "export_name", col_name.alias("gender_column"), "gender_code")


def sequential_ids(df: DataFrame, group: str, order: str, start: Column, bucket_width: int = 1 << 16) -> DataFrame:
    """Number the distinct ``order`` values of each group consecutively from ``start``.

    No window spans a whole group: rows are numbered within fixed-width ranges of the
    (integer) ordering key, and each range is shifted by the count of all earlier
    ranges, taken from a small per-range count table.
    """
    keyed = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    counts = keyed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w_row = Window.partitionBy(group, "_bucket").orderBy(order)
    return (
        keyed.join(offsets, [group, "_bucket"], "inner")
        .withColumn("seq", (F.row_number().over(w_row) + F.col("_offset") + start - 1).cast("long"))
        .drop("_bucket", "_offset")
    )


def assign_sequential_ids(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive ids in file order for exports typed in from paper forms."""
    t = Tables(spark, root)
    paper = t.exports.filter(F.col("file_format") == "xlsx").select("export_name", "id_prefix")
    ids = t.respondents.select("sub_id", "export_name").join(paper, "export_name", "inner").distinct()
    start = F.coalesce(F.try_element_at(_map(C.SEQUENTIAL_ID_START), F.col("export_name")), F.lit(1))
    out = sequential_ids(ids, "export_name", "sub_id", start)
    return out.select("sub_id", "export_name", "seq", F.concat("id_prefix", F.col("seq").cast("string")).alias("new_id"))


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Append the batches of one survey by column name, keeping every delivered row."""
    t = Tables(spark, root)
    parts = []
    for name in C.BATCH_EXPORTS:
        parts.append(t.respondents.filter(F.col("export_name") == name))
    batches = parts[0]
    for p in parts[1:]:
        batches = batches.unionByName(p, allowMissingColumns=True)
    r = with_export_info(batches, t.exports, ["id_offset"])
    return r.select(
        "sub_id",
        F.col("export_name").alias("batch"),
        respondent_id(F.col("raw_id"), F.lit(C.BATCH_PREFIX), F.col("id_offset")).alias("respondent_id"),
    )


# ---------------------------------------------------------------- row filters


def drop_test_respondents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return t.respondents_once(~is_test_respondent()).select("sub_id", "export_name", "ref", "name")


def drop_unsubmitted(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = with_export_info(t.respondents_once(), t.exports, ["filter_unsubmitted"])
    keep = ~F.coalesce(F.col("filter_unsubmitted"), F.lit(False)) | ~unsubmitted()
    return r.filter(keep).select("sub_id", "export_name", "lastpage")


def drop_speeders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    secs = duration_seconds("startdate", "submitdate")
    return _of(t, *C.SPEEDING_EXPORTS).select(
        "sub_id",
        "export_name",
        secs.alias("seconds"),
        F.coalesce(secs < C.SPEEDING_SECONDS, F.lit(True)).alias("dropped"),
    )


def apply_id_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Exclusive id ceilings per cohort (start language) of the second multi-country
    export; a non-integer id is not kept."""
    t = Tables(spark, root)
    ceilings = _map(C.GLOBAL_ID_CEILINGS)
    ceiling = F.try_element_at(ceilings, F.col("startlanguage"))
    n = digits_to_long("raw_id")
    return (
        _of(t, C.GLOBAL_EXPORT)
        .filter(ceiling.isNotNull())
        .select(
            "sub_id",
            "startlanguage",
            n.alias("raw_number"),
            F.coalesce(n < ceiling, F.lit(False)).alias("kept"),
        )
    )


def filter_nationality(spark: SparkSession, root: str, code: float = 46) -> DataFrame:
    t = Tables(spark, root)
    return t.respondents_once(F.col("nationality_code") == code).select(
        "sub_id", "export_name", "nationality_code"
    )


def keep_ids(
    spark: SparkSession, root: str, allowed: Sequence[str] | DataFrame = C.EXAMPLE_ALLOWED_IDS
) -> DataFrame:
    """Keep respondents whose normalised id is in an allowed list (case-sensitive).

    A short list is a literal set test; a list given as a DataFrame (its first column
    holds the ids) is a semi join, so an allow-list of any size stays distributed.
    """
    t = Tables(spark, root)
    norm = normalize_text("raw_id")
    ids = t.respondents_once().select("sub_id", norm.alias("raw_id_normalized"))
    if isinstance(allowed, DataFrame):
        keys = allowed.select(F.col(allowed.columns[0]).cast("string").alias("raw_id_normalized")).distinct()
        return ids.join(keys, "raw_id_normalized", "left_semi").select("sub_id", "raw_id_normalized")
    return ids.filter(F.col("raw_id_normalized").isin(*allowed))


def exclude_listed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Drop known duplicate people; the list stores raw ids shifted by a fixed offset."""
    t = Tables(spark, root)
    r = _of(t, C.INTL_EXPORT).withColumn("listed_key", digits_to_long("raw_id") + F.lit(C.LISTED_ID_OFFSET))
    listed = t.listed_duplicates.select(F.col("listed_id").alias("listed_key")).distinct()
    return r.join(listed, "listed_key", "left_anti").select("sub_id", "raw_id")


def age_years(t: Tables) -> DataFrame:
    r = with_export_info(t.respondents_once(), t.exports, ["submission_year"])
    return r.withColumn("age", free_text_age("age_text", "submission_year"))


def clean_free_text_age(spark: SparkSession, root: str) -> DataFrame:
    return age_years(Tables(spark, root)).select("sub_id", "age_text", "age")


def filter_age(spark: SparkSession, root: str, min_age: int = 18, max_age: int = 65, keep_na: bool = True) -> DataFrame:
    a = age_years(Tables(spark, root))
    kept = F.coalesce(F.col("age").between(min_age, max_age), F.lit(False)) | (
        F.col("age").isNull() & F.lit(keep_na)
    )
    return a.select("sub_id", "age", kept.alias("kept"))


# ---------------------------------------------------------------- recodes


def normalize_text_fields(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return t.respondents_once().select(
        "sub_id",
        normalize_text("occupation_other").alias("occupation_other"),
        normalize_text("origin").alias("origin"),
        normalize_text("caste").alias("caste"),
    )


def fill_unchecked(spark: SparkSession, root: str) -> DataFrame:
    """Unticked boxes become 0 and empty other-occupation text ''."""
    t = Tables(spark, root)
    return t.respondents_once().select(
        "sub_id",
        F.coalesce("occupation_worker", F.lit(0.0)).alias("occupation_worker"),
        F.coalesce("occupation_student", F.lit(0.0)).alias("occupation_student"),
        F.coalesce("occupation_other", F.lit("")).alias("occupation_other"),
    )


def null_invalid(c: Column, allow: Sequence[float] | None = None, deny: Sequence[float] = ()) -> Column:
    """Null a code in ``deny`` or outside ``allow``; null stays null."""
    bad = F.lit(False)
    if allow is not None:
        bad = bad | ~c.isin(*allow)
    if deny:
        bad = bad | c.isin(*deny)
    return F.when(~F.coalesce(bad, F.lit(False)), c)


def null_invalid_codes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return t.respondents_once().select(
        "sub_id",
        null_invalid(F.col("gender_code"), allow=[1, 2, 3]).alias("gender_code"),
        null_invalid(F.col("education_code"), deny=[999]).alias("education_code"),
    )


def remap(c: Column, mapping: dict[float, float]) -> Column:
    """Apply a code mapping simultaneously; unmapped values and null are kept."""
    expr = None
    for k, v in mapping.items():
        expr = (F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v)))
    return expr.otherwise(c) if expr is not None else c


def remap_codes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _of(t, C.LETTER_CODED_EXPORT).select(
        "sub_id", remap(F.col("gender_code"), {1.0: 0.0, 2.0: 1.0}).alias("gender_code")
    )


def three_valued_or(*flags: Column) -> Column:
    """OR of 1/0 boxes in three-valued logic: any 1 gives 1, all 0 give 0, else null."""
    expr = None
    for f in flags:
        b = f == 1
        expr = b if expr is None else (expr | b)
    return expr.cast("double")


def combine_checkboxes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _of(t, C.CHECKBOX_EXPORT).select(
        "sub_id", three_valued_or(F.col("occupation_box_1"), F.col("occupation_box_2")).alias("occupation_flag")
    )


def text_to_flag(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    flag = F.when(F.length("occupation_other") > 0, 1).otherwise(0).cast("int")
    return t.respondents_once().select("sub_id", flag.alias("occupation_other_flag"))


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """Replace education's label set and declare its missing codes; values unchanged."""
    t = Tables(spark, root)
    labels = {str(int(k)): v for k, v in C.EDUCATION_LABELS.items()}
    labels.update({str(k): v for k, v in C.MISSING_LABELS.items()})
    meta = {"labels": labels, "na_values": list(C.MISSING_CODES)}
    return t.respondents_once().select("sub_id", F.col("education_code").alias("education_code", metadata=meta))


def derive_source_country(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return t.exports.select("export_name", F.substring_index("export_name", "_", 1).alias("source_country"))


def scan_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Respondents of the datasets being cleaned, stamped with the cleaned dataset name."""
    t = Tables(spark, root)
    cleaned = t.exports.filter(~F.col("excluded_from_cleaning")).select("export_name")
    return (
        t.respondents_once()
        .join(cleaned, "export_name", "left_semi")
        .select("sub_id", F.concat("export_name", F.lit("_clean")).alias("source_dataset"))
    )


# ---------------------------------------------------------------- routing


def route_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Country dataset of each respondent of the second multi-country export by start
    language; a null language drops the row."""
    t = Tables(spark, root)
    lang = F.col("startlanguage")
    country = F.coalesce(F.try_element_at(_map(C.LANGUAGE_COUNTRY), lang), F.upper(lang))
    return (
        _of(t, C.GLOBAL_EXPORT)
        .filter(lang.isNotNull() & ~lang.isin(*C.EVIDENCE_LANGUAGES))
        .select("sub_id", "startlanguage", country.alias("country"))
    )


# ---------------------------------------------------------------- linkage


def latest_corrections(corrections: DataFrame, column: str) -> DataFrame:
    """The latest non-empty correction of a column for each ``prefixed_id``, as ``new_value``."""
    given = corrections.filter((F.col("column_name") == column) & (F.col("new_value") != ""))
    latest = given.groupBy("prefixed_id").agg(F.max(F.struct("entered_at", "corr_id", "new_value")).alias("w"))
    return latest.select("prefixed_id", F.col("w.new_value").alias("new_value"))


def override_join(spark: SparkSession, root: str, column: str = "origin") -> DataFrame:
    """Apply manual corrections: per prefixed id, the latest non-empty correction of the
    column (ties to the largest correction id) replaces the row's own value."""
    t = Tables(spark, root)
    r = with_export_info(_of(t, C.INTL_EXPORT), t.exports, ["id_prefix"]).withColumn(
        "prefixed_id", F.concat("id_prefix", trim_ws("raw_id"))
    )
    fixes = latest_corrections(t.corrections, column)
    return r.join(fixes, "prefixed_id", "left").select(
        "sub_id",
        "prefixed_id",
        F.coalesce("new_value", column).alias(column),
        F.col("new_value").isNotNull().alias("corrected"),
    )


def enrich_left(spark: SparkSession, root: str) -> DataFrame:
    """The pilot's respondents with what a second file holds about them; null where it holds
    nothing. That file codes jobs 1 for no and 2 for yes, which become 0 and 1."""
    t = Tables(spark, root)
    r = _of(t, C.LETTER_CODED_EXPORT).select("sub_id", (digits_to_long("raw_id") + F.lit(C.PILOT_PROFILE_OFFSET)).alias("profile_id"))
    jobs = {c: F.when(F.col(c).isin(1, 2), F.col(c) - 1).otherwise(F.col(c)) for c in t.pilot_profiles.columns if c.startswith("job_")}
    profiles = t.pilot_profiles.withColumns(jobs).withColumnRenamed("profile_id", "found_id")
    columns = ["sex_code", "religion", "household_adults", *jobs, *[f"lps_pilot_{n}" for n in range(1, 22)]]
    return r.join(profiles, F.col("profile_id") == F.col("found_id"), "left").select("sub_id", F.col("found_id").alias("profile_id"), *columns)


def _key_part(c: Column) -> Column:
    t = F.upper(trim_ws(c))
    return F.when(t != "", t)


def linkage_key(a: Column, b: Column, c: Column, age: Column) -> Column:
    """Self-generated code pieces and age, trimmed and upper-cased, joined by '_'. Any
    missing or empty piece makes the key null (``concat`` propagates null)."""
    return F.concat(_key_part(a), F.lit("_"), _key_part(b), F.lit("_"), _key_part(c), F.lit("_"), _key_part(age))


def roster_keys(roster: DataFrame) -> DataFrame:
    """Non-null linkage keys of the external roster (repeats kept; use in semi joins)."""
    roster_age = parse_decimal("age").try_cast("long").cast("string")
    return roster.select(
        linkage_key(F.col("id_code_1"), F.col("id_code_2"), F.col("id_code_3"), roster_age).alias("match_key")
    ).filter(F.col("match_key").isNotNull())


def _respondent_keys(t: Tables) -> DataFrame:
    r = age_years(t).filter(F.col("export_name").isin(*C.ROSTER_EXPORTS))
    return r.withColumn(
        "match_key",
        linkage_key(F.col("id_code_1"), F.col("id_code_2"), F.col("id_code_3"), F.col("age").cast("string")),
    )


def keep_by_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """Keep respondents whose code and age occur in the external roster (semi join, so
    several respondents sharing a key are all kept)."""
    t = Tables(spark, root)
    return _respondent_keys(t).join(roster_keys(t.roster), "match_key", "left_semi").select("sub_id", "export_name", "match_key")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (
        _respondent_keys(t)
        .filter(F.col("match_key").isNotNull())
        .groupBy("export_name", "match_key")
        .agg(F.countDistinct("sub_id").alias("n"))
        .filter(F.col("n") > 1)
    )


# ---------------------------------------------------------------- labels and citizenship


def with_labels(df: DataFrame, codebook: DataFrame, *columns: str) -> DataFrame:
    """Attach, per export, the code-to-label map of each column (one row per export, so
    the maps are broadcast after a size check)."""
    for c in columns:
        df = lookup(df, label_map(codebook, c), "export_name", "left")
    return df


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = with_labels(t.respondents_once(), t.codebook, "gender_code", "education_code")
    return r.select(
        "sub_id",
        decode(F.col("gender_code"), F.col("labels_gender_code")).alias("gender_text"),
        decode(F.col("education_code"), F.col("labels_education_code")).alias("education_text"),
    )


def categorical_text(code: Column, labels: Column) -> Column:
    """Labelled column as text for the merged table: missing codes print as digits,
    other codes decode, null becomes '999'."""
    sentinel = code.isin(*C.MISSING_CODES)
    return (
        F.when(code.isNull(), F.lit(str(C.NO_ANSWER)))
        .when(sentinel, number_as_text(code))
        .otherwise(decode(code, labels))
    )


def plain_text(c: Column) -> Column:
    """Plain text column for the merged table: null and '' become '999'."""
    return F.when(c.isNull() | (c == ""), F.lit(str(C.NO_ANSWER))).otherwise(c)


def categorical_to_text(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = with_labels(t.respondents_once(), t.codebook, "gender_code")
    return r.select(
        "sub_id",
        categorical_text(F.col("gender_code"), F.col("labels_gender_code")).alias("gender"),
        plain_text(F.col("origin")).alias("origin"),
    )


def citizen_patterns(country_token: Column) -> Column:
    return F.try_element_at(_map(C.CITIZEN_COUNTRY_PATTERNS), country_token)


def citizen_by_country(text: Column, pattern: Column) -> Column:
    """1 when the decoded nationality matches the home-country pattern (any case, any
    script), 0 otherwise; null when unknown ('999') or there is no pattern."""
    hit = F.regexp_like(text, F.concat(F.lit("(?iu)"), pattern))
    return F.when((text == str(C.NO_ANSWER)) | pattern.isNull() | text.isNull(), None).otherwise(
        F.when(hit, 1).otherwise(0)
    ).cast("int")


def citizen_by_yes_no(answer: Column) -> Column:
    """1 when the trimmed answer starts with a word for yes in a surveyed language."""
    t = trim_ws(answer)
    return F.when(t.isNull(), None).otherwise(
        F.when(t.rlike("(?iu)" + C.CITIZEN_YES_PATTERN), 1).otherwise(0)
    ).cast("int")


def _nationality_text(t: Tables) -> DataFrame:
    r = with_export_info(t.respondents_once(), t.exports, ["stage", "country_token"])
    r = with_labels(r, t.codebook, "nationality_code")
    text = F.coalesce(decode(F.col("nationality_code"), F.col("labels_nationality_code")), F.lit(str(C.NO_ANSWER)))
    return r.withColumn("nationality_text", text)


def citizen_from_country(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = _nationality_text(t).filter(F.col("stage").isin(*C.EARLY_STAGES))
    return r.select(
        "sub_id",
        "nationality_text",
        citizen_by_country(F.col("nationality_text"), citizen_patterns(F.col("country_token"))).alias("citizen"),
    )


def citizen_from_yes_no(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = with_export_info(t.respondents_once(), t.exports, ["stage"]).filter(~F.col("stage").isin(*C.EARLY_STAGES))
    return r.select("sub_id", citizen_by_yes_no(F.col("citizen_answer")).alias("citizen"))


def citizen_column(t: Tables) -> DataFrame:
    """Citizen for every respondent: by nationality for early stages, else by answer."""
    r = _nationality_text(t)
    early = F.col("stage").isin(*C.EARLY_STAGES)
    pattern = citizen_patterns(F.col("country_token"))
    citizen = F.when(early, citizen_by_country(F.col("nationality_text"), pattern)).otherwise(
        citizen_by_yes_no(F.col("citizen_answer"))
    )
    return r.withColumn("citizen", citizen).withColumn("no_pattern", early & pattern.isNull())


def check_derived_column(spark: SparkSession, root: str) -> DataFrame:
    """Datasets where the derived citizenship is null for every respondent."""
    t = Tables(spark, root)
    c = citizen_column(t)
    per = c.groupBy("export_name").agg(
        F.count("citizen").alias("n_values"),
        F.countDistinct("sub_id").alias("n_rows"),
        F.max(F.col("no_pattern").cast("int")).alias("no_pattern"),
    )
    return per.filter((F.col("n_values") == 0) & (F.col("n_rows") > 0)).select(
        F.col("export_name").alias("dataset"),
        F.when(F.col("no_pattern") == 1, F.lit("no_pattern")).otherwise(F.lit("all_null")).alias("reason"),
        "n_rows",
    )


def translate_column(df: DataFrame, translations: DataFrame, domain: str, source: Column, out: str) -> DataFrame:
    """Translate ``source`` by exact, case-sensitive lookup in one dictionary domain
    (an equi-join against the checked-size dictionary); misses and missing codes pass
    through unchanged and null stays null."""
    d = translations.filter(F.col("domain") == domain).select(
        F.col("source_text").alias(f"_src_{out}"), F.col("target_text").alias(f"_tgt_{out}")
    )
    joined = df.withColumn(f"_key_{out}", source).join(
        d, F.col(f"_key_{out}") == F.col(f"_src_{out}"), "left"
    )
    return joined.withColumn(out, F.coalesce(F.col(f"_tgt_{out}"), F.col(f"_key_{out}"))).drop(
        f"_src_{out}", f"_tgt_{out}", f"_key_{out}"
    )


def translate_categories(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = with_labels(t.respondents_once(), t.codebook, "gender_code")
    gender_orig = F.coalesce(decode(F.col("gender_code"), F.col("labels_gender_code")), F.lit(str(C.NO_ANSWER)))
    r = r.withColumn("gender_original", gender_orig).withColumn("origin_original", F.col("origin"))
    r = translate_column(r, t.translations, C.TRANSLATION_DOMAINS["gender"], F.col("gender_original"), "gender_t")
    r = translate_column(r, t.translations, C.TRANSLATION_DOMAINS["origin"], F.col("origin_original"), "origin_t")
    return r.select(
        "sub_id",
        F.col("gender_t").alias("gender"),
        "gender_original",
        F.col("origin_t").alias("origin"),
        "origin_original",
    )

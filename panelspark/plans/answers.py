"""Queries on the long answer table: deduplication, canonical names, validation,
recodes, per-block screens, cohort signals, missing-value coding and reshaping.

The answer table is shuffled once by ``sub_id`` (in ``current_answers``); everything
per respondent is then an aggregate or a generator on that partitioning. Per-dataset
models (held items, modes, label ranks, means) are small aggregates joined back as
broadcasts whose size is bounded by the questionnaires, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelspark import config as C
from panelspark.functions.names import interleaved_item, item_number
from panelspark.functions.text import answer_number, digits_to_long, is_blank, number_as_text, parse_decimal, trim_ws
from panelspark.functions.validity import invalid_reason, is_scale_item
from panelspark.operators import answers as A
from panelspark.operators.profiles import scale_profiles
from panelspark.operators.screens import modal_values, straight_line, zigzag
from panelspark.sources.tables import Tables, new_run_dir, stored

# Raw FTOS block items: FTOS_n or FTOS_FTOSn.
RAW_FTOS = r"^FTOS_(?:FTOS)?([0-9]+)$"
CURRENT_COLUMNS = ["sub_id", "export_name", "item", "value", "value_label", "answered_at", "n_versions"]


def _current(t: Tables, *exports: str) -> DataFrame:
    """Deduplicated answers, optionally of some exports only; the export filter is
    applied before the shuffle, where it reaches the Parquet scan."""
    answers = t.answers if not exports else t.answers.filter(F.col("export_name").isin(*exports))
    return A.current_answers(answers)


def _canonical(t: Tables) -> DataFrame:
    return A.with_canonical_items(_current(t), t.exports)


# ---------------------------------------------------------------- deduplication


def current_answers_frame(spark: SparkSession, root: str) -> DataFrame:
    return _current(Tables(spark, root)).select(*CURRENT_COLUMNS)


def current_answers(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated answers, written partitioned by export and read back."""
    out = new_run_dir(spark, "current_answers")
    current_answers_frame(spark, root).write.partitionBy("export_name").parquet(out)
    return spark.read.parquet(out).select(*CURRENT_COLUMNS)


def coerce_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every answer as a number: the value, else the label read leniently as a decimal."""
    cur = _current(Tables(spark, root))
    return cur.select("sub_id", "item", F.coalesce("value", parse_decimal("value_label")).alias("numeric"))


# ---------------------------------------------------------------- names


def normalize_item_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pairs = t.answers.select("export_name", "item").distinct()
    named = A.with_canonical_items(pairs, t.exports)
    return named.select(
        "export_name", "item", "canonical_item", (F.col("canonical_item") != F.col("item")).alias("changed")
    )


def split_interleaved_scale(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (
        t.answers.select("sub_id", "item", interleaved_item("item").alias("new_item"))
        .filter(F.col("new_item").isNotNull())
    )


def renumber_items(
    spark: SparkSession,
    root: str,
    export: str = C.GAPPED_EXPORT,
    prefix: str = C.GAPPED_PREFIX,
    gap: int = C.GAP_AT,
) -> DataFrame:
    """Close a numbering gap: items above ``gap`` shift down by one, all at once."""
    t = Tables(spark, root)
    n = item_number("item", "^" + prefix + "([0-9]+)$")
    rows = t.answers.filter(F.col("export_name") == export).withColumn("n", n).filter(F.col("n").isNotNull())
    new_item = F.when(F.col("n") > gap, F.concat(F.lit(prefix), (F.col("n") - 1).cast("string"))).otherwise(F.col("item"))
    return rows.select("sub_id", "item", new_item.alias("new_item"), "value")


def select_by_pattern(
    spark: SparkSession,
    root: str,
    keep: Sequence[str] = ("FTOS", "LPS", "MLQ", "MiLQ"),
    drop: Sequence[str] = ("LPSgoal",),
) -> DataFrame:
    """Keep questions whose name starts with a keep-prefix and with no drop-prefix
    (prefix tests ignore case)."""
    t = Tables(spark, root)
    low = F.lower("item")
    kept = F.lit(False)
    for p in keep:
        kept = kept | low.startswith(p.lower())
    for p in drop:
        kept = kept & ~low.startswith(p.lower())
    return t.answers.filter(kept).select(*A.ANSWER_COLUMNS)


def registered(c: Column) -> Column:
    return c.rlike(C.REGISTERED_ITEM_PATTERN)


def select_registered(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = A.with_canonical_items(t.answers.select(*A.ANSWER_COLUMNS).dropDuplicates(), t.exports)
    return rows.filter(registered(F.col("canonical_item"))).select(
        "sub_id", "export_name", "canonical_item", "value", "value_label"
    )


def harmonize_types(spark: SparkSession, root: str) -> DataFrame:
    """Registered answers as numbers; text that is not a number becomes null."""
    cur = _canonical(Tables(spark, root))
    return cur.filter(registered(F.col("canonical_item"))).select(
        "sub_id", "item", F.coalesce("value", parse_decimal("value_label")).alias("number")
    )


# ---------------------------------------------------------------- validation


def quarantine_frame(answers: DataFrame) -> DataFrame:
    reason = F.when(is_scale_item("item"), invalid_reason())
    return answers.select(*A.ANSWER_COLUMNS, reason.alias("reason"))


def quarantine_invalid_answers(spark: SparkSession, root: str) -> DataFrame:
    """Validate every answer row against its item's range; valid rows are written
    onward and invalid rows to a quarantine table with the reason, in one pass."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "quarantine_invalid_answers")
    checked = quarantine_frame(t.answers).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    )
    checked.write.partitionBy("outcome").parquet(out)
    return spark.read.parquet(out).filter(F.col("outcome") == "quarantine").select(
        "sub_id", "export_name", "item", "value", "value_label", "reason"
    )


# ---------------------------------------------------------------- recodes


def label_ranks(cur: DataFrame) -> DataFrame:
    """Per question, each distinct non-empty text answer with its dense rank in
    code-point order (so A10 sorts before A2). The table is bounded by questions x
    distinct codes, not by respondents."""
    labels = cur.filter(~is_blank("value_label")).select("item", "value_label").distinct()
    return labels.withColumn(
        "code", F.dense_rank().over(Window.partitionBy("item").orderBy(F.col("value_label").cast("binary")))
    )


def recode_dense(spark: SparkSession, root: str, export: str = C.LETTER_CODED_EXPORT) -> DataFrame:
    """Letter codes ranked densely per question among the distinct observed codes, in
    code-point order (so A10 sorts before A2)."""
    cur = _current(Tables(spark, root), export)
    return cur.join(label_ranks(cur), ["item", "value_label"], "left").select(
        "sub_id", "item", F.col("code").cast("int").alias("code"), F.col("value_label").alias("label")
    )


# ---------------------------------------------------------------- block screens


def _ftos_profiles(t: Tables, number: Column) -> DataFrame:
    return scale_profiles(stored(_canonical(t)), [C.FTOS], number)


def drop_empty_block(spark: SparkSession, root: str) -> DataFrame:
    """Respondents who left the whole FTOS block unanswered (value null and label null
    or ''), in exports that hold the block."""
    cur = _current(Tables(spark, root))
    in_block = F.col("item").rlike(RAW_FTOS)
    per = cur.groupBy("sub_id", "export_name").agg(
        F.count(F.when(in_block & A.answered(), F.lit(1))).alias("answered"),
        F.max(in_block.cast("int")).alias("has_block"),
    )
    holding = per.groupBy("export_name").agg(F.max("has_block").alias("holds")).filter("holds = 1")
    return per.join(F.broadcast(holding.select("export_name")), "export_name", "left_semi").select(
        "sub_id", "export_name", F.col("answered").cast("long"), (F.col("answered") == 0).alias("dropped")
    )


def drop_straightliners(spark: SparkSession, root: str) -> DataFrame:
    prof = _ftos_profiles(Tables(spark, root), answer_number("value", "value_label"))
    return prof.filter(F.col("p_FTOS.k") >= 2).select("sub_id", "export_name", straight_line("p_FTOS").alias("dropped"))


def drop_zigzag(spark: SparkSession, root: str, require_adjacent: bool = True) -> DataFrame:
    prof = _ftos_profiles(Tables(spark, root), answer_number("value", "value_label"))
    return prof.filter(F.col("p_FTOS.k") >= 2).select(
        "sub_id", "export_name", zigzag("p_FTOS", require_adjacent).alias("dropped")
    )


def _controls(cur: DataFrame, items: Sequence[str]) -> DataFrame:
    return cur.filter(F.col("item").isin(*items)).select("sub_id", "export_name", "item", "value")


def modal_answer(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent answer to each attention-control item per dataset."""
    ctl = _controls(_current(Tables(spark, root)), C.ALL_CONTROL_ITEMS)
    m = modal_values(ctl.withColumnRenamed("export_name", "dataset"), ["dataset", "item"], "value")
    return m.select("dataset", "item", "mode", F.col("n_mode").cast("long"), F.col("n_answered").cast("long"))


def drop_failed_attention(spark: SparkSession, root: str) -> DataFrame:
    """Respondents whose control answer differs from their dataset's modal answer."""
    cur = _current(Tables(spark, root))
    per = cur.groupBy("sub_id", "export_name").agg(
        F.max(F.when(F.col("item").isin(*C.CONTROL_ITEMS), F.col("value"))).alias("control_value")
    )
    modes = modal_values(per, ["export_name"], "control_value").select("export_name", "mode")
    return per.join(F.broadcast(modes), "export_name", "inner").select(
        "sub_id",
        "export_name",
        "control_value",
        "mode",
        F.coalesce(F.col("control_value") != F.col("mode"), F.lit(False)).alias("dropped"),
    )


def drop_wrong_version(spark: SparkSession, root: str) -> DataFrame:
    """Chinese-cohort respondents who answered items their questionnaire never showed."""
    t = Tables(spark, root)
    cohort = t.respondents_once(
        (F.col("export_name") == C.INTL_EXPORT) & F.col("startlanguage").isin(*C.CN_LANGUAGES)
    ).select("sub_id")
    hits = (
        _current(t, C.INTL_EXPORT)
        .filter(F.col("item").isin(*C.CN_FORBIDDEN_ITEMS) & A.answered())
        .select("sub_id")
        .distinct()
    )
    return cohort.join(hits.withColumn("hit", F.lit(True)), "sub_id", "left").select(
        "sub_id", F.coalesce("hit", F.lit(False)).alias("dropped")
    )


# ---------------------------------------------------------------- cohorts


def cohort_signals(t: Tables) -> DataFrame:
    """The five signals that place a respondent of the first multi-country export in
    the Chinese cohort; each is false when its input is null."""
    r = t.respondents_once(F.col("export_name") == C.INTL_EXPORT)
    strings = [f.name for f in r.schema.fields if isinstance(f.dataType, StringType)]
    han = F.concat_ws("\u0001", *[F.col(c) for c in strings]).rlike("[\\x{4E00}-\\x{9FFF}]")
    items = (
        _current(t, C.INTL_EXPORT)
        .filter(F.col("item").isin(*C.CN_ONLY_ITEMS) & A.answered())
        .select("sub_id")
        .distinct()
        .withColumn("item_hit", F.lit(True))
    )
    false = F.lit(False)
    return r.join(items, "sub_id", "left").select(
        "sub_id",
        "startlanguage",
        F.coalesce(F.col("startlanguage").isin(*C.CN_LANGUAGES), false).alias("lang"),
        F.coalesce(F.lower("name").startswith(C.CN_NICK_PREFIX), false).alias("nick"),
        F.coalesce("item_hit", false).alias("item"),
        F.coalesce(han, false).alias("han"),
        F.coalesce(F.col("nationality_code").isin(*C.CN_NATIONALITY_CODES), false).alias("nat"),
    ).withColumn("cn", F.col("lang") | F.col("nick") | F.col("item") | F.col("han") | F.col("nat"))


def detect_cohort(spark: SparkSession, root: str) -> DataFrame:
    return cohort_signals(Tables(spark, root)).select("sub_id", "lang", "nick", "item", "han", "nat", "cn")


def _routes(signals: DataFrame) -> DataFrame:
    lang = F.col("startlanguage")
    cohorts = [F.when(F.col("cn"), F.lit("CN"))] + [
        F.when(F.coalesce(lang == code, F.lit(False)), F.lit(name)) for name, code in C.INTL_LANGUAGE_ROUTES
    ]
    return signals.withColumn("routes", F.array_compact(F.array(*cohorts)))


def route_overlapping(spark: SparkSession, root: str) -> DataFrame:
    """Fan the multi-country export out to cohorts in one scan; a respondent may land
    in two cohorts, and one matching no route lands in the residual cohort."""
    r = _routes(cohort_signals(Tables(spark, root)))
    cohorts = F.when(F.size("routes") > 0, F.col("routes")).otherwise(F.array(F.lit(C.RESIDUAL_COHORT)))
    return r.select("sub_id", F.explode(cohorts).alias("cohort"))


def residual_cohort(spark: SparkSession, root: str) -> DataFrame:
    r = _routes(cohort_signals(Tables(spark, root)))
    return r.filter(F.size("routes") == 0).select("sub_id", "startlanguage")


def most_complete(t: Tables, *exports: str) -> DataFrame:
    """One submission per export and trimmed respondent id, of some exports or all: complete
    first, then most FTOS and LPS items answered, longest duration, latest recording, smallest
    sub_id. A maximum over a struct per id, so no window or sort spans a dataset."""
    scale_item = F.col("item").rlike(r"^(FTOS_(FTOS)?|LPS_(LPS)?)[0-9]+$")
    n = _current(t, *exports).filter(scale_item & A.answered()).groupBy("sub_id").agg(F.count("*").alias("n_answered"))
    r = t.respondents_once(F.col("export_name").isin(*exports) if exports else None).join(n, "sub_id", "left")
    best = F.max(
        F.struct(
            F.coalesce(F.col("status") == "complete", F.lit(False)).alias("c"),
            F.coalesce("n_answered", F.lit(0)).cast("long").alias("n_answered"),
            "duration_secs",
            "recorded_date",
            (-F.col("sub_id")).alias("neg_sub"),
        )
    )
    kept = r.groupBy("export_name", trim_ws("raw_id").alias("raw_id")).agg(best.alias("b"), F.count("*").alias("n_submissions"))
    return kept.select(
        "export_name", "raw_id", (-F.col("b.neg_sub")).alias("sub_id"), F.col("b.n_answered").alias("n_answered"), "n_submissions"
    )


def keep_most_complete(spark: SparkSession, root: str, export: str = "SK_AUTO") -> DataFrame:
    """The most complete submission of each respondent of one export."""
    return most_complete(Tables(spark, root), export).select("raw_id", "sub_id", "n_answered")


def keep_most_complete_all(spark: SparkSession, root: str) -> DataFrame:
    """The most complete submission of each respondent of every export."""
    return most_complete(Tables(spark, root))


# ---------------------------------------------------------------- missing-value coding


def coded_answers(t: Tables, cur: DataFrame | None = None) -> DataFrame:
    """Per respondent and collected item of its export: the numeric answer, 999 when
    unanswered, 991 for the known faulty range. Items a dataset never collected get no
    row. Built per respondent as a generator over the export's (bounded) item list.
    ``cur`` is the deduplicated answer table with canonical names, if already built."""
    cur = cur if cur is not None else _canonical(t)
    held = A.held_items(cur, "canonical_item")
    per_export = held.groupBy("export_name").agg(F.array_sort(F.collect_list("canonical_item")).alias("items"))
    numeric = F.coalesce("value", parse_decimal("value_label"))
    # Two raw names of one respondent can share a canonical name; the larger answer
    # wins, so the map below never sees a repeated key.
    per_item = cur.groupBy("sub_id", "canonical_item").agg(F.max(numeric).alias("x"))
    per_resp = per_item.groupBy("sub_id").agg(
        F.map_from_entries(F.collect_list(F.struct("canonical_item", "x"))).alias("answers")
    )
    r = t.respondents_once().select("sub_id", "export_name", "raw_id")
    r = r.join(per_resp, "sub_id", "left").join(F.broadcast(per_export), "export_name", "inner")
    rows = r.select("sub_id", "export_name", "raw_id", "answers", F.explode("items").alias("canonical_item"))
    coded = F.coalesce(F.try_element_at(F.col("answers"), F.col("canonical_item")), F.lit(float(C.NO_ANSWER)))
    faulty = (
        F.col("export_name").startswith(C.TECHNICAL_ERROR_PREFIX)
        & (F.col("canonical_item") == C.TECHNICAL_ERROR_ITEM)
        & F.coalesce(digits_to_long("raw_id") <= C.TECHNICAL_ERROR_MAX_ID, F.lit(False))
    )
    return rows.select(
        "sub_id",
        "export_name",
        "canonical_item",
        coded.alias("nonresponse"),
        F.when(faulty, F.lit(float(C.TECHNICAL_ERROR))).otherwise(coded).alias("coded"),
    )


def code_nonresponse(spark: SparkSession, root: str) -> DataFrame:
    return coded_answers(Tables(spark, root)).select("sub_id", "canonical_item", F.col("nonresponse").alias("coded"))


def code_technical_error(spark: SparkSession, root: str) -> DataFrame:
    return coded_answers(Tables(spark, root)).select("sub_id", "canonical_item", "coded")


def item_catalogue(df: DataFrame, column: str) -> list[str]:
    """Distinct question names, collected like a pivot's column list. Their number is
    fixed by the questionnaires."""
    names = [r[0] for r in df.select(column).distinct().collect()]
    return sorted(n for n in names if n is not None)


def union_by_design(spark: SparkSession, root: str) -> DataFrame:
    """Every respondent over every registered item; items its dataset never collected
    are coded 990, so no value is null."""
    t = Tables(spark, root)
    reg = A.with_canonical_items(t.answers.select("export_name", "item").distinct(), t.exports).filter(
        registered(F.col("canonical_item"))
    )
    items = item_catalogue(reg, "canonical_item")
    coded = coded_answers(t).filter(registered(F.col("canonical_item")))
    per_resp = coded.groupBy("sub_id").agg(
        F.map_from_entries(F.collect_list(F.struct("canonical_item", "coded"))).alias("m")
    )
    r = t.respondents_once().select("sub_id").join(per_resp, "sub_id", "left")
    rows = r.select("sub_id", "m", F.explode(F.array(*[F.lit(i) for i in items])).alias("canonical_item"))
    return rows.select(
        "sub_id",
        "canonical_item",
        F.coalesce(F.try_element_at(F.col("m"), F.col("canonical_item")), F.lit(float(C.BY_DESIGN))).alias("coded"),
    )


# ---------------------------------------------------------------- goals and manifest


def goals_table(t: Tables, cur: DataFrame | None = None, people: DataFrame | None = None) -> DataFrame:
    """The personal goals of ``people`` (``sub_id``, ``export_name``; default all respondents) in the
    datasets that asked for goals, from the current answers ``cur``."""
    people = people if people is not None else t.respondents_once().select("sub_id", "export_name")
    cur = cur if cur is not None else _canonical(t)
    goal = F.col("canonical_item").rlike(r"^LPSgoal[0-9]+_(content|age)$")
    exports_with_goals = cur.filter(goal).select("export_name").distinct()
    content = F.coalesce("value_label", number_as_text("value"))
    age = F.coalesce("value", parse_decimal("value_label"))
    aggs = []
    for n in range(1, C.MAX_GOALS + 1):
        aggs.append(F.max(F.when(F.col("canonical_item") == f"LPSgoal{n}_content", content)).alias(f"goal{n}_content"))
        aggs.append(F.max(F.when(F.col("canonical_item") == f"LPSgoal{n}_age", age)).alias(f"goal{n}_age"))
    per = cur.filter(goal).groupBy("sub_id").agg(*aggs)
    r = people.join(F.broadcast(exports_with_goals), "export_name", "left_semi")
    cols = [c for n in range(1, C.MAX_GOALS + 1) for c in (f"goal{n}_content", f"goal{n}_age")]
    return r.join(per, "sub_id", "left").select("sub_id", F.col("export_name").alias("source_dataset"), *cols)


def extract_goals(spark: SparkSession, root: str) -> DataFrame:
    return goals_table(Tables(spark, root))


def column_manifest(t: Tables) -> DataFrame:
    """Per dataset: which respondent columns and questions hold a value in some row."""
    r = t.respondents
    cols = [c for c in r.columns if c not in ("sub_id", "export_name")]
    counts = r.groupBy("export_name").agg(*[F.count(F.col(c)).alias(c) for c in cols])
    resp = counts.unpivot("export_name", cols, "column_name", "n_values")
    items = t.answers.groupBy("export_name", F.col("item").alias("column_name")).agg(
        F.count(F.when(F.col("value").isNotNull() | F.col("value_label").isNotNull(), F.lit(1))).alias("n_values")
    )
    both = resp.unionByName(items)
    return both.select(
        F.col("export_name").alias("dataset"),
        "column_name",
        (F.col("n_values") > 0).alias("collected"),
        F.col("n_values").cast("long").alias("n_values"),
    )


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    return column_manifest(Tables(spark, root))


# ---------------------------------------------------------------- reshaping


def pivot_answers_wide(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per respondent with one column per canonical question: numbers for
    scale items, text for goal contents. The column list is the question catalogue.

    Plan: two pivots on the ``sub_id`` partitioning of the deduplicated answers, one for
    numbers (Spark places each value by a hash lookup of its question, so the cost is
    linear in rows, not rows x questions) and one for the few text questions, joined on
    ``sub_id`` without another exchange.
    """
    t = Tables(spark, root)
    cur = _canonical(t)
    items = item_catalogue(A.with_canonical_items(t.answers.select("export_name", "item").distinct(), t.exports), "canonical_item")
    text_items = [i for i in items if i.endswith("_content")]
    num_items = [i for i in items if not i.endswith("_content")]
    is_text = F.col("canonical_item").endswith("_content")
    numbers = (
        cur.filter(~is_text)
        .groupBy("sub_id")
        .pivot("canonical_item", num_items)
        .agg(F.max(F.coalesce("value", parse_answer_lenient())))
    )
    texts = (
        cur.filter(is_text)
        .groupBy("sub_id")
        .pivot("canonical_item", text_items)
        .agg(F.max(F.coalesce("value_label", number_as_text("value"))))
    )
    owner = cur.groupBy("sub_id").agg(F.min("export_name").alias("export_name"))
    wide = owner.join(numbers, "sub_id", "left").join(texts, "sub_id", "left")
    return wide.select("sub_id", "export_name", *[F.col(f"`{i}`") for i in items])


def parse_answer_lenient() -> Column:
    from panelspark.functions.text import parse_answer

    return parse_answer("value_label")


# ---------------------------------------------------------------- scores


def zscore_flags(spark: SparkSession, root: str, threshold: float = 2.0) -> DataFrame:
    """Mean FTOS answer per respondent, standardised within its dataset."""
    cur = _canonical(Tables(spark, root))
    x = answer_number("value", "value_label")
    n = item_number("canonical_item", C.FTOS.pattern)
    score = (
        cur.filter(n.isNotNull() & (n <= C.FTOS.max_item))
        .groupBy("sub_id", "export_name")
        .agg(F.avg(x).alias("score"))
        .filter(F.col("score").isNotNull())
    )
    from panelspark.operators.personfit import standardize

    z = standardize(score, "export_name", "score", threshold)
    return z.select("sub_id", F.col("export_name").alias("dataset"), "score", "z", "flagged")


# ---------------------------------------------------------------- streaming


def stream_answers_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the answers table as a stream into a keyed current-answer table."""
    import os

    from panelspark.streaming.ingest import ingest_answers

    run = new_run_dir(spark, "stream_answers_ingest")
    return ingest_answers(
        spark, os.path.join(root, "answers.parquet"), os.path.join(run, "target"), os.path.join(run, "checkpoint")
    )

"""Country datasets: every submission routed, then screened by the configured rules.

``submission_routes`` splits all exports, late deliveries included, into country datasets and says
why a submission reaches none. ``clean_by_cohort`` reads the datasets that it wrote and runs the
rules of the table ``screen_rules`` over them. A submission is known by ``late`` and ``sub_id``.
"""

from __future__ import annotations

import os
import time
import warnings
from dataclasses import dataclass
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelspark import config as C
from panelspark.functions.text import answer_number, digits_to_long, free_text_age
from panelspark.operators import answers as A
from panelspark.operators.lookups import with_export_info
from panelspark.operators.screens import duration_seconds, is_test_respondent, unsubmitted
from panelspark.plans.personfit import scale_flags
from panelspark.plans.respondents import linkage_key, roster_keys
from panelspark.sources.tables import Tables, new_run_dir, record_run, stored, written

SUBMISSION = ["late", "sub_id"]
MEMBER = ["dataset", *SUBMISSION]


def deliveries(t: Tables, name: str) -> DataFrame:
    """Both deliveries of ``respondents`` or ``answers``, told apart by ``late``."""
    first, late = getattr(t, name), getattr(t, f"late_{name}")
    return first.withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))


# ---------------------------------------------------------------- routes


def _evidence(t: Tables) -> DataFrame:
    """Per submission, whether it answered any of the questions that decide its route."""
    item = F.col("item")
    asked = {
        "cn_item": item.isin(*C.CN_ONLY_ITEMS),
        "grit": item.startswith("GRIT_") & item.rlike("^GRIT_[0-9]+$"),
        "ftos": item.startswith("FTOS_"),
    }
    some = asked["cn_item"] | asked["grit"] | asked["ftos"]
    answers = deliveries(t, "answers")
    current = A.current_answers(answers.filter(some), ["late"], answers.count()).filter(A.answered())
    return current.groupBy(*SUBMISSION).agg(*[F.bool_or(c).alias(name) for name, c in asked.items()])


def _place(dataset: Column | str, reason: str = "", barred: Column | None = None) -> Column:
    """A dataset that a submission reaches, or the reason why it is barred from it."""
    dataset = F.lit(dataset) if isinstance(dataset, str) else dataset
    barred = F.lit(False) if barred is None else F.coalesce(barred, F.lit(False))
    return F.struct(F.when(~barred, dataset).alias("dataset"), F.when(barred, F.lit(reason)).alias("reason"))


def _nowhere(reason: str) -> Column:
    return _place("", reason, F.lit(True))


def _overlapping_places(language: Column) -> Column:
    """Cohorts of the first multi-country export; a submission may reach two."""
    survey = C.MULTI_COUNTRY_SURVEY[C.INTL_EXPORT]
    signals = [
        language.isin(*C.CN_LANGUAGES),
        F.lower("name").startswith(C.CN_NICK_PREFIX),
        F.col("cn_item"),
        F.col("han"),
        F.col("nationality_code").isin(*C.CN_NATIONALITY_CODES),
    ]
    chinese = F.greatest(*[F.coalesce(s, F.lit(False)) for s in signals])
    places = [F.when(chinese, _place(f"CN_{survey}", "wrong_version", F.col("grit")))]
    for cohort, code in C.INTL_LANGUAGE_ROUTES:
        places.append(F.when(language == code, _nowhere("no_country") if cohort == "EN" else _place(f"{cohort}_{survey}")))
    places = F.array_compact(F.array(*places))
    rest = _place(f"{C.RESIDUAL_COHORT}_{survey}", "listed_duplicate", F.col("listed"))
    return F.when(F.size(places) > 0, places).otherwise(F.array(rest))


def _language_place(language: Column) -> Column:
    """The cohort of the second multi-country export, by language and by what was answered."""
    survey = C.MULTI_COUNTRY_SURVEY[C.GLOBAL_EXPORT]
    number, (low, high) = digits_to_long("raw_id"), C.INDIAN_EN_ID_RANGE
    caste = F.coalesce(F.col("caste") != "", F.lit(False))
    english, hindi = language == "en", language == "hi"
    elsewhere = english & F.coalesce(F.col("origin").isin(*C.NON_INDIAN_ORIGINS), F.lit(False))
    indian = (number > low) & (number < high) & (number != C.INDIAN_EN_EXCLUDED_ID) & ~elsewhere
    country, ceiling = F.upper(language), F.lit(None).cast("long")
    for code, name in C.LANGUAGE_COUNTRY.items():
        country = F.when(language == code, F.lit(name)).otherwise(country)
    for code, value in C.GLOBAL_ID_CEILINGS.items():
        ceiling = F.when(language == code, F.lit(value)).otherwise(ceiling)
    late_id = ceiling.isNotNull() & ~F.coalesce(number < ceiling, F.lit(False))
    return (
        F.when(language.isNull(), _nowhere("no_language"))
        .when((english & caste) | (hindi & (caste | ~F.col("ftos"))), _place(f"IN_HI_{survey}"))
        .when(hindi & F.col("sh1").isNotNull(), _nowhere("conflicting"))
        .when((english | hindi) & indian, _place(f"IN_EN_{survey}"))
        .when(english | hindi, _nowhere("no_country"))
        .otherwise(_place(F.concat(country, F.lit(f"_{survey}")), "id_cutoff", late_id))
    )


def route_submissions(t: Tables) -> DataFrame:
    """Every submission once for each dataset that it reaches, or once with a ``reason``.

    Adds ``dataset``, ``country``, ``reason``, ``strategy`` and ``printed`` to the respondent columns.
    Known duplicates are looked up before the flags are joined by submission, so that the many ids
    that are not numbers never meet in one partition.
    """
    r = deliveries(t, "respondents")
    texts = [f.name for f in r.schema.fields if isinstance(f.dataType, StringType)]
    keys = r.filter(F.col("export_name") == C.INTL_EXPORT).select(
        *SUBMISSION, (digits_to_long("raw_id") + F.lit(C.LISTED_ID_OFFSET)).alias("listed_id")
    )
    listed = keys.filter("listed_id is not null").join(t.listed_duplicates, "listed_id", "left_semi")
    listed = listed.select(*SUBMISSION, F.lit(True).alias("listed")).distinct()
    r = r.dropDuplicates(SUBMISSION).join(_evidence(t), SUBMISSION, "left").join(listed, SUBMISSION, "left")
    r = r.fillna(False, ["cn_item", "grit", "ftos", "listed"])
    r = r.withColumn("han", F.concat_ws("\u0001", *texts).rlike("[\\x{4E00}-\\x{9FFF}]"))
    r = with_export_info(r, t.exports, ["country_token", "filter_unsubmitted", "stage", "file_format"])

    language = F.when(F.col("startlanguage") != "", F.col("startlanguage"))
    places = (
        F.when(is_test_respondent(), F.array(_nowhere("test")))
        .when(F.col("filter_unsubmitted") & unsubmitted(), F.array(_nowhere("unsubmitted")))
        .when(F.col("country_token").isNotNull(), F.array(_place(F.col("export_name"))))
        .when(F.col("export_name") == C.INTL_EXPORT, _overlapping_places(language))
        .when(F.col("export_name") == C.GLOBAL_EXPORT, F.array(_language_place(language)))
        .otherwise(F.array(_nowhere("no_country")))
    )
    reached = F.filter("places", lambda p: p["dataset"].isNotNull())
    r = r.withColumn("places", places)
    r = r.withColumn("place", F.explode(F.when(F.size(reached) > 0, reached).otherwise(F.slice("places", 1, 1))))
    return r.select(
        *SUBMISSION,
        *[c for c in t.respondents.columns if c != "sub_id"],
        F.col("place.reason").alias("reason"),
        F.col("stage").alias("strategy"),
        (F.col("file_format") == "xlsx").cast("int").alias("printed"),
        F.split_part("place.dataset", F.lit("_"), F.lit(1)).alias("country"),
        F.col("place.dataset").alias("dataset"),
    )


def split_submissions(t: Tables, out: str) -> DataFrame:
    """Write ``datasets``, by country and dataset, and ``unrouted`` under ``out``; returns both.
    The rebalancing hint keeps files few, and splits a dataset that holds a third of all rows."""
    routed = route_submissions(t).hint("rebalance", "country", "dataset")
    routed = written(routed, os.path.join(out, "datasets"), "country", "dataset")
    routed.filter("dataset is null").drop("country", "dataset").write.parquet(os.path.join(out, "unrouted"))
    return routed


def submission_routes(spark: SparkSession, root: str) -> DataFrame:
    """The datasets that each submission reaches, or why it reaches none."""
    routed = split_submissions(Tables(spark, root), new_run_dir(spark, "submission_routes"))
    return routed.select(*SUBMISSION, "dataset", "reason", "strategy", "printed")


# ---------------------------------------------------------------- screen


def member_answers(t: Tables, members: DataFrame, *keep: str) -> DataFrame:
    """The current answer of each dataset member to each canonical item: ``value``, ``value_label``,
    the raw item and export it came from, and ``x``, the answer as a number. Columns of ``members``
    named by ``keep`` stay."""
    answers = deliveries(t, "answers")
    named = answers.join(A.canonical_names(answers, t.exports), ["export_name", "item"], "left")
    named = named.withColumn("item", F.coalesce("canonical_item", "item"))
    current = A.current_answers(named, ["late"], answers.count()).drop("n_versions", "answered_at")
    return members.select(*MEMBER, *keep).join(current, SUBMISSION).withColumn("x", answer_number("value", "value_label"))


def item_patterns(rules: list[Row]) -> list[str]:
    """The item patterns of all rules. A scale is known by the place of its pattern in this list."""
    return sorted({p for r in rules for p in r["items"] or []})


def matched_scales(items: DataFrame, patterns: list[str]) -> DataFrame:
    """Each item once for every pattern that it matches, with the pattern's number as ``scale``."""
    hits = [F.when(F.col("item").rlike(f"^(?:{p})$"), F.lit(i)) for i, p in enumerate(patterns)]
    return items.withColumn("scale", F.explode(F.array_compact(F.array(*hits))))


def scale_items(answers: DataFrame, patterns: list[str]) -> DataFrame:
    """Per dataset, the items that some member answered, with their scales."""
    return matched_scales(answers.filter(A.answered()).select("dataset", "item").distinct(), patterns)


def scale_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy("dataset", "scale").agg(F.count("*").cast("int").alias("size"))


def scale_answers(answers: DataFrame, items: DataFrame) -> DataFrame:
    """One record for each member and scale that it was asked: how many answers were ``given``, their
    numbers ``xs`` in item order with the item numbers ``ns``, the greatest stored value as ``control``,
    and the ``size`` of the scale in the dataset.

    Each item has a place in its scale, and a member's record has a column for each place, filled where
    the answers are read. So a record for each member and scale is shuffled, and no answer.
    """
    place = F.row_number().over(Window.partitionBy("dataset", "scale").orderBy("n", "item"))
    items = items.withColumn("n", F.regexp_extract("item", "([0-9]+)$", 1).try_cast("int")).withColumn("place", place)
    longest = items.agg(F.max("place")).first()[0] or 1
    scales = items.groupBy("dataset", "scale").agg(
        F.count("*").cast("int").alias("size"), F.array_sort(F.collect_list(F.struct("place", "n"))).alias("of")
    )
    answer = [F.max(F.when(F.col("place") == i, F.col("x"))).alias(f"x{i}") for i in range(1, longest + 1)]
    records = answers.join(items, ["dataset", "item"]).groupBy(*MEMBER, "scale").agg(
        F.count_if(A.answered()).alias("given"), F.max("value").alias("control"), *answer
    )
    records = records.withColumn("by_place", F.array(*[f"x{i}" for i in range(1, longest + 1)])).join(scales, ["dataset", "scale"])
    ns = F.filter("of.n", lambda n, i: F.get("by_place", i).isNotNull())
    return records.select(*MEMBER, "scale", "size", "given", F.array_compact("by_place").alias("xs"), ns.alias("ns"), "control")


def _alternates(xs: Column) -> Column:
    """Whether the answers go back and forth between two neighbouring values."""
    first, second = F.get(xs, F.lit(0)), F.get(xs, F.lit(1))
    turns = F.transform(xs, lambda x, i: x == F.when(i % 2 == 0, first).otherwise(second))
    return (F.abs(first - second) == 1) & F.forall(turns, lambda ok: ok)


#: Per dataset, the rules about whole members. ``blocks`` and ``checks`` name the scales they look at.
DATASET_RULES = (
    "dataset string, speeds array<struct<rule:long, seconds:double>>, blocks array<struct<rule:long, scale:int>>, "
    "checks array<array<int>>, roster array<long>"
)
#: Per dataset and scale, the first rule that drops equal answers and the first that drops zigzags.
SCALE_RULES = "dataset string, scale int, constant long, zigzag long"


def rules_by_dataset(spark: SparkSession, rules: list[Row], scales: dict[int, list[int]], asked: dict[str, list[int]]) -> tuple[DataFrame, DataFrame]:
    """The configured rules as rows: what each dataset, and each scale that it ``asked``, is held
    against. There are as many rows as datasets and scales, whatever the number of rules."""
    whole, single = [], []
    for dataset, own in asked.items():
        there = [r for r in rules if covers(r, dataset)]
        orders = {kind: [r.rule_order for r in there if r.kind == kind] for kind in ("constant", "zigzag", "missing", "roster")}
        speeds = [(r.rule_order, r.min_seconds) for r in there if r.kind == "speed"]
        blocks = [(o, k) for o in orders["missing"] for k in scales[o] if k in own]
        checks = [scales[r.rule_order] if r in there else [] for r in rules if r.kind == "attention"]
        whole.append((dataset, speeds, blocks, checks, orders["roster"]))
        single += [(dataset, k, *[min((o for o in orders[kind] if k in scales[o]), default=None) for kind in ("constant", "zigzag")]) for k in own]
    return spark.createDataFrame(whole, DATASET_RULES), spark.createDataFrame(single, SCALE_RULES)


def covers(rule: Row, dataset: str) -> bool:
    """Whether a rule applies to a dataset."""
    return (rule.only_datasets is None or dataset in rule.only_datasets) and dataset not in (rule.except_datasets or [])


def _failed_alone(people: DataFrame, records: DataFrame, whole: DataFrame, single: DataFrame, passed: int) -> DataFrame:
    """Per member, ``failed``: the first rule failed among those that look at nobody else, or ``passed``;
    and its ``controls``, the answers to the attention checks in order."""
    xs, of = F.col("xs"), F.broadcast  # the rules have a row for each dataset and scale
    complete = (F.col("size") >= 2) & (F.size(xs) == F.col("size"))
    constant = F.when(complete & (F.array_min(xs) == F.array_max(xs)), F.col("constant"))
    per = records.join(of(single), ["dataset", "scale"], "left").groupBy(*MEMBER).agg(
        F.min(F.least(constant, F.when(complete & _alternates(xs), F.col("zigzag")))).alias("pattern"),
        F.collect_set(F.when(F.col("given") > 0, F.col("scale"))).alias("filled"),
        F.map_from_entries(F.collect_list(F.struct("scale", "control"))).alias("control"),
    )
    state = people.join(per, MEMBER, "left").join(of(whole), "dataset")
    filled = F.coalesce("filled", F.array().cast("array<int>"))
    fast = F.filter("speeds", lambda r: F.coalesce(F.col("seconds") < r["seconds"], F.lit(True)))
    empty = F.filter("blocks", lambda r: ~F.array_contains(filled, r["scale"]))
    found = [F.col("pattern"), F.array_min(fast["rule"]), F.array_min(empty["rule"]), F.when(~F.col("on_roster"), F.array_min("roster"))]
    controls = F.transform("checks", lambda scales: F.array_max(F.transform(scales, lambda k: F.try_element_at("control", k))))
    return state.select(*MEMBER, F.least(F.lit(passed), *found).cast("long").alias("failed"), controls.alias("controls"))


def usual_controls(checks: list[tuple[int, int]]):
    """The most frequent answer to each attention check, from a dataset's counts of answer patterns.

    ``checks`` holds the place of each check among the controls, and its rule. They run in order: who
    fails one is not counted for the next. Ties go to the smallest answer.
    """

    def find(counts: pd.DataFrame) -> pd.DataFrame:
        dataset, usual = counts["dataset"].iloc[0], []
        for k, order in checks:
            answer = counts["controls"].map(lambda c, k=k: c[k]).astype(float)
            there = counts[(counts["failed"] > order) & answer.notna()]
            sums = there["n"].groupby(answer[there.index]).sum()
            usual.append(None if sums.empty else float(sums.idxmax()))
            if usual[-1] is not None:
                counts = counts[answer.isna() | (answer == usual[-1]) | (counts["failed"] <= order)]
        return pd.DataFrame({"dataset": [dataset], "usual": [usual]})

    return find


def _failed_checks(state: DataFrame, checks: list[tuple[int, int]], path: str) -> DataFrame:
    """Update ``failed`` by attention checks that follow each other."""
    counts = state.groupBy("dataset", "failed", "controls").agg(F.count("*").alias("n"))
    usual = counts.groupBy("dataset").applyInPandas(usual_controls(checks), "dataset string, usual array<double>")
    state = state.join(written(usual, path), "dataset", "left")
    listed = F.array(*[F.struct(F.lit(k).alias("at"), F.lit(order).alias("rule")) for k, order in checks])
    wrong = F.filter(listed, lambda c, i: F.get("controls", c["at"]) != F.get("usual", i))
    return state.withColumn("failed", F.least("failed", F.array_min(wrong["rule"]))).drop("usual")


def _atypical(state: DataFrame, records: DataFrame, rule: Row, scales: list[int]) -> DataFrame:
    """Members still there whose answer patterns are atypical on several scales."""
    only = F.lit(True) if rule.only_datasets is None else F.col("dataset").isin(*rule.only_datasets)
    there = state.filter(only & ~F.col("dataset").isin(*(rule.except_datasets or [])) & (F.col("failed") > rule.rule_order))
    rows = records.filter(F.col("scale").isin(*scales) & (F.col("size") >= 2) & (F.size("xs") == F.col("size")))
    rows = rows.join(there.select(*MEMBER), MEMBER).select("dataset", F.struct(*SUBMISSION).alias("sub_id"), F.col("scale").cast("string").alias("scale"), "xs", "ns")
    rows = stored(rows.withColumn("grp", F.concat_ws("|", "dataset", "scale")))
    by_share = rule.kind == "atypical_ratio"
    flags = scale_flags(rows, ratio=4.0 if by_share else None)
    flags = flags.groupBy("dataset", "sub_id").agg(F.count_if(F.col("md_flag") | F.col("g_flag")).alias("hits"), F.count("*").alias("usable"))
    enough = (F.col("hits") >= 2) & (F.col("hits") / F.col("usable") > 0.5 if by_share else F.lit(True))
    return flags.filter(enough).select("dataset", "sub_id.*", F.lit(rule.rule_order).alias("atypical"))


def member_facts(t: Tables, members: DataFrame, *keep: str) -> DataFrame:
    """What the rules ask about members beside their answers: the ``seconds`` they took and whether they
    are ``on_roster``. Columns of ``members`` named by ``keep`` stay."""
    m = with_export_info(members, t.exports, ["submission_year"])
    age = free_text_age("age_text", "submission_year").cast("string")
    m = m.select(*MEMBER, *keep, duration_seconds("startdate", "submitdate").alias("seconds"), linkage_key(*map(F.col, ("id_code_1", "id_code_2", "id_code_3")), age).alias("match_key"))
    found = m.filter("match_key is not null").join(roster_keys(t.roster), "match_key", "left_semi")
    return m.drop("match_key").join(found.select(*MEMBER, F.lit(True).alias("on_roster")), MEMBER, "left").fillna(False, ["on_roster"])


def screen_members(t: Tables, members: DataFrame, answers: DataFrame, rules: list[Row], out: str) -> DataFrame:
    """``failed_rule``, the first rule that each member of a dataset fails, or null. ``out`` takes what is
    read again."""
    items = written(scale_items(answers, item_patterns(rules)), os.path.join(out, "scale_items"))
    records = written(scale_answers(answers, items), os.path.join(out, "scale_answers"))
    datasets = [r.dataset for r in members.select("dataset").distinct().collect()]  # datasets are few
    return first_failures(member_facts(t, members), datasets, items, records, rules, out)


def first_failures(people: DataFrame, datasets: list[str], items: DataFrame, records: DataFrame, rules: list[Row], out: str) -> DataFrame:
    """The first rule that each of ``people`` (see :func:`member_facts`) fails, by their ``records`` (see
    :func:`scale_answers`).

    Most rules look at one member alone and are settled in one pass, in which rules are rows and not
    expressions, so that the plan does not grow with them. The others are fitted on the members who
    are still there, in rule order: attention checks, which follow each other, on one small table of
    answer counts, and each vote on atypical patterns by itself.
    """
    patterns = item_patterns(rules)
    scales = {r.rule_order: [patterns.index(p) for p in r["items"] or []] for r in rules}
    asked = {dataset: [] for dataset in datasets}
    for r in items.select("dataset", "scale").distinct().collect():
        asked.setdefault(r.dataset, []).append(r.scale)
    whole, single = rules_by_dataset(people.sparkSession, rules, scales, asked)
    passed = 1 + max([r.rule_order for r in rules], default=0)
    state = stored(_failed_alone(people, records, whole, single, passed))

    places = {r.rule_order: k for k, r in enumerate(r for r in rules if r.kind == "attention")}
    fitted = [r for r in sorted(rules, key=lambda r: r.rule_order) if r.kind in ("attention", "atypical_count", "atypical_ratio")]
    for checks, run in groupby(fitted, key=lambda r: r.kind == "attention"):
        run = list(run)
        if checks:
            state = _failed_checks(state, [(places[r.rule_order], r.rule_order) for r in run], os.path.join(out, f"usual_controls-{run[0].rule_order}"))
            continue
        for rule in run:
            state = state.join(_atypical(state, records, rule, scales[rule.rule_order]), MEMBER, "left")
            state = stored(state.withColumn("failed", F.least("failed", "atypical")).drop("atypical"))
    return state.select(*MEMBER, F.when(F.col("failed") < passed, F.col("failed")).cast("long").alias("failed_rule"))


def rule_counts(flagged: DataFrame, rules: list[Row]) -> DataFrame:
    """Per dataset and rule, the members ``removed`` and ``remaining``, zero counts included."""
    counts = flagged.groupBy("dataset", "failed_rule").agg(F.count("*").alias("n"))
    per = counts.groupBy("dataset").agg(
        F.sum("n").alias("initial_n"),
        F.map_from_entries(F.collect_list(F.when(F.col("failed_rule").isNotNull(), F.struct("failed_rule", "n")))).alias("by_rule"),
    )
    listed = F.array(*[F.struct(F.lit(r.rule_order).alias("rule_order"), F.lit(r.rule_name).alias("rule_name")) for r in rules])
    grid = per.select("dataset", "initial_n", "by_rule", F.explode(listed).alias("r")).select("dataset", "initial_n", "by_rule", "r.*")
    grid = grid.withColumn("removed", F.coalesce(F.try_element_at("by_rule", "rule_order"), F.lit(0))).drop("by_rule")
    so_far = F.sum("removed").over(Window.partitionBy("dataset").orderBy("rule_order"))
    return grid.withColumn("remaining", F.col("initial_n") - so_far)


@dataclass
class Cleaned:
    """The members of the country datasets with their respondent columns, their current answers,
    ``flagged``, the first rule that each member failed, and the ``summary`` of the run by dataset."""

    members: DataFrame
    answers: DataFrame
    flagged: DataFrame
    summary: DataFrame


def dataset_members(t: Tables, out: str) -> DataFrame:
    """The members of all country datasets but those of exports excluded from cleaning. Writes the split
    datasets under ``out``."""
    cleaned = t.exports.filter(~F.col("excluded_from_cleaning"))
    return split_submissions(t, out).filter("dataset is not null").join(cleaned, "export_name", "left_semi")


def clean_datasets(t: Tables, out: str) -> Cleaned:
    """Split all exports and screen their datasets.

    Writes under ``out`` the split datasets, their ``answers``, ``flagged``, ``survivors`` by ``source_dataset``
    (``<dataset>_clean``) and ``rule_counts``. Last, one row per dataset, with the time and folder of the
    run, is appended to the table ``cohort_summary`` that all runs share: a run that stopped halfway is
    not in it (see :func:`~panelspark.sources.tables.last_run`). Warns of rules that name a dataset that
    is not there.
    """
    members = dataset_members(t, out)
    rules = t.screen_rules.orderBy("rule_order").collect()  # the configured rules, a few dozen
    answers = written(member_answers(t, members), os.path.join(out, "answers"))
    flagged = written(screen_members(t, members, answers, rules, out), os.path.join(out, "flagged"))
    kept = members.join(flagged.filter("failed_rule is null"), MEMBER, "left_semi")
    kept = kept.withColumn("source_dataset", F.concat("dataset", F.lit("_clean"))).hint("rebalance", "source_dataset")
    kept.write.partitionBy("source_dataset").parquet(os.path.join(out, "survivors"))

    counts = written(rule_counts(flagged, rules), os.path.join(out, "rule_counts"))
    summary = counts.groupBy("dataset").agg(
        F.first("initial_n").alias("initial_n"),
        F.array_sort(F.collect_list(F.struct("rule_order", "rule_name", "removed"))).alias("steps"),
        F.min("remaining").alias("final_n"),
    )
    share = 100 * (F.col("initial_n") - F.col("final_n")) / F.col("initial_n")
    summary = summary.withColumn("percentage_removed", share).withColumn("run_ts", F.timestamp_micros(F.lit(time.time_ns() // 1000)))
    summary = written(summary, os.path.join(out, "summary"))

    named = {d for r in rules for d in [*(r.only_datasets or []), *(r.except_datasets or [])]}
    there = {r.dataset for r in counts.filter(F.col("dataset").isin(*named)).select("dataset").distinct().collect()}
    for name in sorted(named - there):
        warnings.warn(f"a screening rule names the dataset {name!r}, which is not there", stacklevel=2)
    record_run(summary, "cohort_summary", out)
    return Cleaned(members, answers, flagged, summary)


def clean_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Each member of each country dataset with the first screening rule it fails, or null."""
    return clean_datasets(Tables(spark, root), new_run_dir(spark, "clean_by_cohort")).flagged

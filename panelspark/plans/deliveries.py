"""Standardising single-country sources at once, each with steps of its own.

A source is read, gets corpus-wide respondent ids, runs its first steps, has its scale items named by
questionnaire version, runs its later steps and loses test and unsubmitted respondents, in this order.
Steps are functions from one :class:`Delivery` to another. They only build a plan, so a step that breaks
its promise about columns is found before any data is read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import config as C
from panelspark.functions.names import canonical_item
from panelspark.operators import answers as A
from panelspark.operators.lookups import with_export_info
from panelspark.operators.screens import is_test_respondent, unsubmitted
from panelspark.plans.answers import most_complete
from panelspark.plans.respondents import null_invalid, respondent_id, sequential_ids, three_valued_or
from panelspark.plans.split import write_by_country
from panelspark.sources.tables import Tables, new_run_dir

#: Columns that every step must leave in place.
KEYS = {"sub_id", "export_name", "respondent_id", "ref", "name", "lastpage"}


@dataclass(frozen=True)
class Delivery:
    """One row per submission, and one per submission and answered question."""

    respondents: DataFrame
    answers: DataFrame


@dataclass(frozen=True)
class Step:
    """A change to a source, with the respondent columns that it needs and those that it adds."""

    run: Callable[[Delivery], Delivery]
    needs: tuple[str, ...] = ()
    adds: tuple[str, ...] = ()


def read_exports(t: Tables, exports: Sequence[str]) -> Delivery:
    """The submissions of some exports, each once, and their current answers."""
    of = F.col("export_name").isin(*exports)
    return Delivery(t.respondents_once(of), A.current_answers(t.answers.filter(of)))


@dataclass(frozen=True)
class Source:
    """Exports that share their steps before and after scale items get their version, and a reader."""

    exports: tuple[str, ...]
    before: tuple[Step, ...] = ()
    after: tuple[Step, ...] = ()
    reader: Callable[[Tables, Sequence[str]], Delivery] = read_exports


def apply_step(delivery: Delivery, step: Step) -> Delivery:
    """Run a step and hold it to its promise."""
    if missing := set(step.needs) - set(delivery.respondents.columns):
        raise ValueError(f"a step needs columns that are not there: {sorted(missing)}")
    out = step.run(delivery)
    if missing := (KEYS | set(step.adds)) - set(out.respondents.columns):
        raise ValueError(f"a step left out columns: {sorted(missing)}")
    return out


def standardize(t: Tables, source: Source) -> Delivery:
    """One source with its steps applied; adds ``dataset``, ``country`` and ``respondent_id``."""
    read = source.reader(t, source.exports)
    r = with_export_info(read.respondents, t.exports, ["country_token", "id_prefix", "id_offset", "filter_unsubmitted"])
    r = r.withColumn("respondent_id", respondent_id(F.col("raw_id"), F.col("id_prefix"), F.col("id_offset")))
    delivery = reduce(apply_step, source.before, Delivery(r, read.answers))
    answers = with_export_info(delivery.answers, t.exports, ["scale_version"])
    answers = answers.withColumn("item", F.coalesce(canonical_item("item", "scale_version"), "item")).drop("scale_version")
    delivery = reduce(apply_step, source.after, Delivery(delivery.respondents, answers))
    r = delivery.respondents.filter(~is_test_respondent() & ~(F.col("filter_unsubmitted") & unsubmitted()))
    r = r.withColumn("dataset", F.col("export_name")).withColumnRenamed("country_token", "country")
    r = r.drop("id_prefix", "id_offset", "filter_unsubmitted")
    return Delivery(r, delivery.answers.join(r.select("sub_id"), "sub_id", "left_semi"))


def standardize_sources(t: Tables, sources: Sequence[Source]) -> Delivery:
    """All sources under each other; columns that a source does not have are null there."""
    parts = [standardize(t, s) for s in sources]
    tables = ([getattr(p, name) for p in parts] for name in ("respondents", "answers"))
    return Delivery(*[reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows) for rows in tables])


# ---------------------------------------------------------------- steps


def change(needs: Sequence[str] = (), **columns: Column) -> Step:
    """Set respondent columns, all at once."""
    return Step(lambda d: Delivery(d.respondents.withColumns(columns), d.answers), tuple(needs), tuple(columns))


def rename(old: str, new: str) -> Step:
    """Keep a question apart that cannot be compared with that of other sources."""
    return Step(lambda d: Delivery(d.respondents.withColumnRenamed(old, new), d.answers), (old,), (new,))


def number_in_file_order(start: int) -> Step:
    """Number the respondents from ``start``, for forms that carry no usable id. Submissions that a
    later filter drops keep their number."""

    def run(d: Delivery) -> Delivery:
        ids = sequential_ids(d.respondents.select("sub_id", "export_name"), "export_name", "sub_id", F.lit(start)).select("sub_id", "seq")
        numbered = d.respondents.join(ids, "sub_id")
        return Delivery(numbered.withColumn("respondent_id", F.concat("id_prefix", F.col("seq").cast("string"))).drop("seq"), d.answers)

    return Step(run, ("id_prefix",))


def keep_best_submission(t: Tables, export: str) -> Step:
    """Keep the most complete submission of each respondent id."""
    return Step(lambda d: Delivery(d.respondents.join(most_complete(t, export).select("sub_id"), "sub_id", "left_semi"), d.answers))


def configured_sources(t: Tables) -> list[Source]:
    """The single-country exports with their steps. Exports without steps are read together."""
    boxes = ["occupation_worker", "occupation_student"]
    fill = change(boxes, **{c: F.coalesce(c, F.lit(0.0)) for c in boxes})
    ticks = change(boxes, **{c: null_invalid(F.col(c), allow=[0, 1]) for c in boxes})
    folded = three_valued_or(F.col("occupation_box_1"), F.col("occupation_box_2"))
    before = {"SK_AUTO": (keep_best_submission(t, "SK_AUTO"),), "IL_AR_AUTO": (number_in_file_order(101), ticks)}
    after = {
        "NL_AUTO": (rename("education_code", "education_nl"), fill),
        "SK_AUTO": (rename("education_code", "education_sk"),),
        "ZA_AUTO": (change(["occupation_box_1", "occupation_box_2"], occupation_worker=folded),),
        "IL_AR_AUTO": (fill,),
        "RU_AUTO_1": (fill,),
    }
    sources, plain = [], []
    for e in t.exports.filter("country_token is not null").orderBy("export_name").collect():  # a row for each file
        name = e.export_name
        typed = (number_in_file_order(C.SEQUENTIAL_ID_START.get(name, 1)),) if e.file_format == "xlsx" else ()
        if typed or name in before or name in after:
            sources.append(Source((name,), typed + before.get(name, ()), after.get(name, ())))
        else:
            plain.append(name)
    return sources + ([Source(tuple(plain))] if plain else [])


def standardize_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Standardise all single-country sources, each with its own steps, and write them by country."""
    t = Tables(spark, root)
    r = standardize_sources(t, configured_sources(t)).respondents.withColumnRenamed("education_code", "education")
    for name in {"education", "education_nl", "education_sk"} - set(r.columns):
        r = r.withColumn(name, F.lit(None).cast("double"))
    rows, _ = write_by_country(r, new_run_dir(spark, "standardize_all_sources"))
    education = ["education", "education_nl", "education_sk"]
    return rows.select("sub_id", "dataset", "country", "respondent_id", *education, "occupation_worker", "occupation_student")

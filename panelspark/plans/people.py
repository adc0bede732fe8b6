"""Which submissions come from one person, over all exports and both deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import config as C
from panelspark.functions.text import free_text_age, trim_ws
from panelspark.operators.links import linked_classes
from panelspark.operators.lookups import with_export_info
from panelspark.plans.cohorts import SUBMISSION, deliveries
from panelspark.plans.respondents import linkage_key
from panelspark.sources.tables import Tables, reliable_checkpoint


def find_people(submissions: DataFrame) -> DataFrame:
    """Name each submission's person by their first submission, and count the person's submissions.

    ``submissions`` has ``keys``, a list of texts; two that share a key come from one person, and so do
    all that are connected this way. Each is linked to the first with its key, not to all others, so
    a key that many share costs one link each.
    """
    rows = reliable_checkpoint(submissions.select(F.struct(*SUBMISSION).alias("me"), "keys"))
    keyed = rows.select("me", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("me").alias("first"), F.count("*").alias("n")).filter("n > 1")
    links = keyed.join(shared, "key").filter("me != first").select(F.col("first").alias("a"), F.col("me").alias("b"))
    classes = linked_classes(links).withColumnRenamed("id", "me")
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("n"))
    rows = rows.join(classes.join(sizes, "class_id"), "me", "left").withColumn("first", F.coalesce("class_id", "me"))
    return rows.select("me.*", F.col("first.late").alias("first_late"), F.col("first.sub_id").alias("first_sub_id"), F.coalesce("n", F.lit(1)).alias("n_submissions"))


def link_people(spark: SparkSession, root: str) -> DataFrame:
    """Link submissions with one respondent id in an export, or with one self-made code and age in any of
    the exports that ask for it."""
    t = Tables(spark, root)
    r = with_export_info(deliveries(t, "respondents").dropDuplicates(SUBMISSION), t.exports, ["submission_year"])
    raw_id = trim_ws("raw_id")
    own = F.when(raw_id != "", F.to_json(F.array("export_name", raw_id)))
    code = linkage_key(*map(F.col, ("id_code_1", "id_code_2", "id_code_3")), free_text_age("age_text", "submission_year").cast("string"))
    code = F.when(F.col("export_name").isin(*C.ROSTER_EXPORTS), F.concat(F.lit("code "), code))
    return find_people(r.withColumn("keys", F.array_compact(F.array(own, code))))

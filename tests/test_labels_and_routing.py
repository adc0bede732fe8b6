"""The merged codebook, rule coverage and the evidence-based cohort moves on small
hand-built tables."""

import warnings

from pyspark.sql import functions as F
from panelspark.plans.split import evidence_routes


RESP = "sub_id long, raw_id string, startlanguage string, caste string, sh1 double, nationality_code double, origin string"


def test_evidence_decision_table(spark):
    rows = [
        (1, "2000", "en", "OBC", None, 5.0, "Kenya"),  # en with caste: Hindi cohort, overwritten
        (2, "2000", "en", None, None, 5.0, "Kenya"),  # en pool, inside the range: Indian English
        (3, "2000", "en", None, None, 5.0, "Malaysia"),  # en pool, listed origin: dropped
        (4, "900", "en", None, None, 5.0, None),  # en pool, below the range: dropped
        (5, "3729", "en", None, None, 5.0, None),  # the excluded id: dropped
        (6, "2000", "hi", None, None, 5.0, "Kenya"),  # hi without FTOS answers: Hindi cohort
        (7, "2000", "hi", None, None, 5.0, "Malaysia"),  # hi, FTOS, no SH1: overwritten, pool, English
        (8, "2000", "hi", None, 2.0, 5.0, "Kenya"),  # hi, FTOS, SH1 answered: neither
        (9, "2000", "hi", "SC", 2.0, 5.0, "Kenya"),  # hi with caste: Hindi cohort
    ]
    r = spark.createDataFrame(rows, RESP)
    ftos = spark.createDataFrame([(7,), (8,), (9,)], "sub_id long").withColumn("ftos", F.lit(True))
    got = {x["sub_id"]: (x["cohort"], x["nationality_code"], x["origin"]) for x in evidence_routes(r, ftos).collect()}
    assert got == {
        1: ("IN_HI", 1.0, None),
        2: ("IN_EN", 1.0, None),
        6: ("IN_HI", 5.0, "Kenya"),
        7: ("IN_EN", 1.0, None),
        9: ("IN_HI", 5.0, "Kenya"),
    }


def test_keep_ids_by_list_and_by_table(spark, data_dir):
    import os

    from panelspark.plans.respondents import keep_ids

    root = os.path.join(data_dir, "sf0.001")
    by_list = {tuple(r) for r in keep_ids(spark, root, ["1", "2", "3"]).collect()}
    table = spark.createDataFrame([("1",), ("2",), ("3",), ("3",)], "id string")
    by_table = {tuple(r) for r in keep_ids(spark, root, table).collect()}
    assert by_list == by_table

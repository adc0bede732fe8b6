"""Careless-response screens and the ordered, gated rule engine on small hand-built
respondent tables."""

from pyspark.sql import functions as F
from panelspark.operators.screens import  straight_line, too_fast, zigzag

PROFILE = "id string, dataset string, xs array<double>, control double"


def _profiles(spark, rows):
    df = spark.createDataFrame(rows, PROFILE)
    answered = F.filter("xs", lambda x: x.isNotNull())
    return df.withColumn(
        "p",
        F.struct(
            F.size("xs").alias("k"),
            F.col("xs").alias("xs"),
            F.size(answered).alias("n_answered"),
            F.array_min(answered).alias("x_min"),
            F.array_max(answered).alias("x_max"),
        ),
    )




def test_straight_line_and_zigzag_boundaries(spark):
    rows = [
        ("a", "D", [3.0, 3.0, 3.0], 7.0),
        ("b", "D", [3.0, 3.0, None], 7.0),
        ("c", "D", [4.0, 3.0, 4.0, 3.0], 7.0),
        ("d", "D", [3.0, 4.0, 3.0, None], 7.0),
        ("e", "D", [3.0, 4.0, 4.0, 3.0], 7.0),
        ("f", "D", [1.0, 7.0, 1.0, 7.0], 7.0),
    ]
    df = _profiles(spark, rows).select(
        "id",
        straight_line("p").alias("sl"),
        zigzag("p").alias("zz"),
        zigzag("p", require_adjacent=False).alias("zz_any"),
    )
    got = {r["id"]: (r["sl"], r["zz"], r["zz_any"]) for r in df.collect()}
    assert got["a"][0] is True and got["b"][0] is False
    assert got["c"][1] is True and got["d"][1] is False and got["e"][1] is False
    assert got["f"] == (False, False, True)


def test_speeding_threshold_and_unknown_end(spark):
    df = spark.createDataFrame(
        [("a", 600), ("b", 599), ("c", None)], "id string, secs int"
    ).select(
        "id",
        F.timestamp_seconds(F.lit(0)).alias("start"),
        F.timestamp_seconds(F.col("secs")).alias("end"),
    )
    got = {r["id"]: r["fast"] for r in df.select("id", too_fast("start", "end", 600).alias("fast")).collect()}
    assert got == {"a": False, "b": True, "c": True}

"""Column expressions: question names, free-text ages, text repair, recodes."""

from pyspark.sql import functions as F

from panelspark.functions.names import canonical_item, interleaved_item
from panelspark.functions.text import free_text_age, normalize_text, number_as_text, repair_mojibake
from panelspark.plans.respondents import citizen_by_yes_no, three_valued_or


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_canonical_item_names(spark):
    names = ["CAAS_SQ001", "CAAS_SQ010", "MiLQ_5", "LS_BRS6", "FTOS_X", "LPSgoals2_age",
             "LPSgoals_goal3_content", "FTOS_FTOS3", "FTOS_7", "DASS21_DASS7", "ESS_ES2", "IPIP_9"]
    got = _one(spark, names, lambda c: canonical_item(c, F.lit("v1")))
    assert got == ["CAAS_1", "CAAS_SQ010", "MLQ_5", "BRS_6", "FTOS_x", "LPSgoal2_age",
                   "LPSgoal3_content", "FTOS_v1_3", "FTOS_v1_7", "DASS_7", "ES_2", "IPIP_9"]


def test_interleaved_block_splits_into_two_scales(spark):
    names = [f"LoTeDGI_SQ{n:03d}" for n in range(1, 14)]
    got = _one(spark, names, interleaved_item)
    assert got == [f"Psy_DGI{i}" if n % 2 else f"Psy_LOT{i}"
                   for n, i in zip(range(1, 14), [(n + 1) // 2 if n % 2 else n // 2 for n in range(1, 14)])]


def test_free_text_age(spark):
    texts = ["20.", "40god", "Imam 61 god.", "1973", "2003 / 20. godine", "19p", "mnogo", "5", "7o",
             "1990 / 25 god", "1990 / 25", "2020", None]
    got = _one(spark, texts, lambda c: free_text_age(c, F.lit(2023)))
    assert got == [20, 40, 61, 50, 20, 19, None, None, None, 25, 33, None, None]


def test_repair_mojibake(spark):
    # Made up for the test: the Arabic word for "male" mis-decoded as Windows-1256.
    broken = "ذكر".encode("utf-8").decode("cp1256")
    got = _one(spark, [broken, "other", None], repair_mojibake)
    assert got == ["ذكر", "other", None]


def test_normalize_text_trims_ordinary_whitespace_only(spark):
    got = _one(spark, ["  a\t", "", "NA", "<NA>", " b", None], normalize_text)
    assert got == ["a", None, None, None, " b", None]


def test_numbers_print_as_people_write_them(spark):
    got = _one(spark, [25.0, 1.5, 11100001.0, None], number_as_text, "v double")
    assert got == ["25", "1.5", "11100001", None]


def test_citizen_yes_words_in_many_scripts(spark):
    got = _one(spark, ["Sim", "ДА", "Não", None, " yes "], citizen_by_yes_no)
    assert got == [1, 1, 0, None, 1]


def test_three_valued_or_of_boxes(spark):
    df = spark.createDataFrame([(1.0, None), (0.0, None), (0.0, 0.0)], "a double, b double")
    got = [r[0] for r in df.select(three_valued_or(F.col("a"), F.col("b"))).collect()]
    assert got == [1.0, None, 0.0]

"""Steps of single sources: their order, and what happens if one breaks its promise."""

import os

import pytest
from pyspark.sql import functions as F

from panelspark.plans.deliveries import Delivery, Source, Step, change, configured_sources, read_exports, standardize, standardize_sources
from panelspark.sources.tables import Tables


@pytest.fixture()
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


def test_order_of_steps(tables):
    """Ids come first, then the version of scale items, then the filters."""
    seen = []

    def look(when):
        def run(d: Delivery) -> Delivery:
            versioned = d.answers.filter(F.col("item").startswith("FTOS_v2_")).count() > 0
            seen.append((when, d.respondents.filter("respondent_id not like 'IT2_%'").count(), versioned, d.respondents.count()))
            return d

        return Step(run)

    def reader(t, exports):
        seen.append(("reader", *exports))
        return read_exports(t, exports)

    out = standardize(tables, Source(("IT_518863",), (look("before"),), (look("after"),), reader))
    total = tables.respondents_once(F.col("export_name") == "IT_518863").count()
    assert seen == [("reader", "IT_518863"), ("before", 0, False, total), ("after", 0, True, total)]
    assert out.respondents.filter("lower(ref) = 'test' or lastpage = -1").count() == 0 < out.respondents.count()
    assert out.answers.join(out.respondents, "sub_id", "left_anti").count() == 0


def test_steps_are_held_to_their_promise(tables):
    for step, message in (
        (Step(lambda d: d, needs=("shoe_size",)), "needs columns"),
        (Step(lambda d: d, adds=("shoe_size",)), "left out columns"),
        (Step(lambda d: Delivery(d.respondents.drop("lastpage"), d.answers)), "left out columns"),
    ):
        with pytest.raises(ValueError, match=message):
            standardize(tables, Source(("IT_518863",), after=(step,)))


def test_sources_do_not_change_each_other(tables):
    sources = configured_sources(tables)
    sources[0] = Source(sources[0].exports, sources[0].before, (*sources[0].after, change(wave=F.lit(1))))
    everything = standardize_sources(tables, sources).respondents
    alone = standardize_sources(tables, sources[1:]).respondents
    rest = everything.filter("wave is null").select(*alone.columns)
    assert sorted(map(str, rest.collect())) == sorted(map(str, alone.collect()))
    assert everything.filter("wave = 1").select("dataset").distinct().count() == 1

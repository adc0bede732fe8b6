import os

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture()
def docs(spark):
    """Rows made up for the tests, with a column that operators may use as a name too."""

    def make(*rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bucket string")

    return make


@pytest.fixture()
def many_tasks(spark):
    """Small tables stay spread over several tasks, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)

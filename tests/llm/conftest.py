import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def documents(spark: SparkSession):
    """Builds a documents table from (doc_id, text) pairs, with columns that clash with results."""

    def build(rows):
        full = [(i, t, "en", None, 1.5, "mine") for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, score double, row string")

    return build

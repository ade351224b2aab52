import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Builds a documents table from texts, with extra columns whose names operators also use."""
    def build(rows):
        return spark.createDataFrame([(i, text, "n", "x") for i, text in enumerate(rows)],
                                     "doc_id long, text string, words string, node string")

    return build

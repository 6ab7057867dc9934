import pytest


@pytest.fixture(scope="session")
def spark(spark, tmp_path_factory):
    """The shared session with a folder for checkpoints, which the test session sets late."""
    spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return spark


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with columns whose names clash with results, from texts made up for a test."""
    def make(texts, first=0):
        rows = [(first + i, t, "en", "made-up", 0, 0.5, 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_words long, score double, id long"
        ).repartition(3)

    return make

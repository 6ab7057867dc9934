"""Quality and language on rows that weren't learned from, and nearest vectors against brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import jobs, language_mixture, quality_crf
from revlens.llm.collision_search import nearest_vectors


@pytest.fixture(scope="session")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_quality(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = jobs.score_quality(spark, folder).where("held_out").join(labels, "doc_id").where("quality IS NOT NULL")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_held_out_language(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.identify_languages(spark, folder).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_mixed_and_odd_texts(spark, make_docs):
    # Made up for the test: two languages that share no words.
    one, two = "abba cadabra dacca ", "moto lomi noli "
    learned = make_docs([one * 30] * 3).unionByName(make_docs([two * 30] * 3, 9).withColumn("lang", F.lit("xx")))
    model = language_mixture.learn_languages(learned)
    texts = [None, "", "123 !?", one * 5, (one * 3 + two) * 10, "abba"]
    rows = {r["doc_id"]: r for r in language_mixture.identify_languages(make_docs(texts), model).collect()}
    assert [rows[i]["lang_pred"] for i in range(5)] == ["und", "und", "und", "en", "en"]
    assert rows[3]["languages"] == ["en"] and rows[4]["languages"] == ["en", "xx"]
    assert rows[4]["shares"][1] == pytest.approx(0.25, abs=0.05)
    nothing = language_mixture.learn_languages(learned.where("false"))
    assert {r["lang_pred"] for r in language_mixture.identify_languages(make_docs(texts), nothing).collect()} == {"und"}


def test_line_labels_follow_their_neighbours():
    alone = quality_crf.good_probabilities([0.5], 0.1)[0]
    assert alone == pytest.approx(1 / (1 + np.exp(-0.5)))
    # Against the sum over all labellings of three lines.
    evidence, change = [1.0, -0.5, 2.0], 0.2
    weight = {y: np.exp(sum(e for e, v in zip(evidence, y) if v)) * change ** ((y[0] != y[1]) + (y[1] != y[2])) for y in np.ndindex(2, 2, 2)}
    want = [sum(w for y, w in weight.items() if y[i]) / sum(weight.values()) for i in range(3)]
    assert quality_crf.good_probabilities(evidence, change) == pytest.approx(want)


def test_quality_without_labels_or_text(spark, make_docs):
    docs = make_docs([None, "", "\n\n", "a" * 10_000])
    model = quality_crf.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(0 <= r["score"] <= 1 for r in quality_crf.score_quality(docs, model).collect())


def test_nearest_vectors(spark):
    random = np.random.default_rng(2)
    data = random.standard_normal((1500, 16)) * random.uniform(0.5, 2, (1500, 1))
    data[7] = data[8]
    rows = [(i, v) for i, v in enumerate(data.tolist())]
    # Made up for the test: vectors that take no part.
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [None] + [1.0] * 15), (2004, [float("nan")] * 16), (2005, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 1500, 20))
    hits = 0
    for q, found in got.items():
        scores = data @ data[q]
        scores[q] = -np.inf
        assert len(found) == 20 and all(s == pytest.approx(scores[i]) for i, s in found)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        hits += len({i for i, _ in found} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * len(got)
    assert nearest_vectors(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2
    assert nearest_vectors(table.where("false"), table).count() == 0


def test_a_longer_vector_does_not_replace_the_others(spark):
    rows = [(i, [1.0, float(i)]) for i in range(5)] + [(5, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id = 1"), neighbours=2).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 4, 5.0), (2, 3, 4.0)]

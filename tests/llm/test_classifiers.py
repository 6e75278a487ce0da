"""Quality and toxicity on held-out labels, and on odd tables."""

import pytest
from pyspark.sql import functions as F

from spendweave.llm import quality, toxicity
from spendweave.sources.tables import read_table


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = read_table(spark, folder, "documents").join(read_table(spark, folder, "labels"), "doc_id")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return rows.where(~held), rows.where(held)


def rates(scored, held, label, chosen):
    rows = scored.join(held.select("doc_id", label), "doc_id").groupBy(label).agg(F.avg(chosen.cast("int")))
    return dict(rows.collect())


def test_quality(labelled):
    known, held = labelled
    scored = quality.score_quality(held, quality.train(known, known), F.col("source"), F.col("lang"))
    kept = rates(scored, held, "quality", F.col("kept"))
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_toxicity(labelled):
    known, held = labelled
    chosen = rates(toxicity.score(held, toxicity.train(known, known)), held, "toxic", F.col("score") >= 0.3)
    assert chosen[1] > 0.65 and chosen[0] < 0.01


def test_toxicity_of_words_with_accents(labelled):
    known, held = labelled
    french = held.where("lang = 'fr'")
    chosen = rates(toxicity.score(french, toxicity.train(known, known)), french, "toxic", F.col("score") >= 0.3)
    assert chosen[1] > 0.8 and chosen[0] < 0.05


def test_odd_tables(spark, documents):
    rows = documents([(None, None), (1, ""), (1, "a b c"), (2, "x" * 50_000)]).withColumnRenamed("lang", "p")
    none = spark.createDataFrame([], "doc_id long, text string, quality int, toxic int")
    weights, model = quality.train(none, none), toxicity.train(none, none)
    assert quality.score_quality(rows, weights, F.lit(None), F.col("source")).where("kept").count() == 4
    assert toxicity.score(rows, model).where("score BETWEEN 0 AND 1").count() == 4
    assert quality.score_quality(documents([]), weights, F.col("source"), F.col("lang")).collect() == []
    assert toxicity.score(documents([]), model).collect() == []


def test_columns_named_like_the_labels(spark, documents):
    """Made-up texts in a table that has columns `quality` and `toxic` of its own."""
    docs = documents([(i, "good words of a kind " * 9 if i % 2 else "$$$ ### !!! " * 9) for i in range(40)])
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality", "int(doc_id % 3 = 0) AS toxic")
    clashing = docs.selectExpr("*", "'x' AS quality", "'y' AS toxic")
    weights = quality.train(clashing, labels)
    assert (weights == quality.train(docs, labels)).all()
    assert quality.score_quality(clashing, weights, F.col("source"), F.col("lang")).where("kept").count() == 20
    assert toxicity.score(clashing, toxicity.train(clashing, labels)).count() == 40

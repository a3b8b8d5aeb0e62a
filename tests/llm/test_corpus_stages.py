"""The steps from documents to packed sequences, on small made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

_WORDS = {
    "en": "the of and house river market people water morning letter school garden".split(),
    "fr": "le des et maison rivière marché gens eau matin lettre école jardin".split(),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents whose columns share names with those that the operators add."""
    numbers, rows, labels = random.Random(8), [], []
    for i in range(240):
        lang = ("en", "fr")[i % 2]
        good = i % 4 < 2
        words = [numbers.choice(_WORDS[lang]) + numbers.choice(["", "s", "ly", "er"]) for _ in range(80)]
        text = " ".join(words).capitalize() + "." if good else "$$$ !!! ".join(words).upper()
        rows.append((i, text, lang, "web", len(text)))
        labels.append((i, int(good)))
    rows += [(300, None, None, None, None), (301, "", "en", None, 0), (302, rows[0][1], "en", "copy", rows[0][4])]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("score", F.lit("x")).withColumn("row", F.lit(1)).withColumn("_text", F.lit("y"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_columns_and_good_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, tables)
        assert kept.columns == docs.columns
        kept = spark.createDataFrame(kept.collect(), docs.schema)
    ids = {r.doc_id for r in kept.collect()}
    good = {i for i in range(240) if i % 4 < 2}
    assert 302 not in ids and 300 not in ids
    assert len(ids & good) >= 0.95 * len(good) and len(ids - good) <= 0.05 * len(good)
    assert {(r["score"], r["row"], r["_text"]) for r in kept.collect()} == {("x", 1, "y")}

"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept and the folder of tables, and returns documents with the
same columns; the last returns the sequences, with their token ids.
``run`` writes every step's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm import language_filters, packing, quality_model, repeated_spans, similar_texts
from rentwise.sources.tables import read_table
from rentwise.workspace import materialize


def _with_row(docs: DataFrame) -> DataFrame:
    """The texts, each with its whole row in one column, so that added columns can't clash with those of the row."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, doesn't reject.

    Null and empty texts are scored like a text without words.
    """
    model = quality_model.learn_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = quality_model.score_quality(_with_row(docs), model, "text")
    return scored.where("score >= 0.3").select("row.*")


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach.

    Leaves out texts without a letter, null ones included, and those whose
    letter sequences mostly belong to none of the languages.
    """
    filters = language_filters.learn_filters(docs)
    named = language_filters.identify_languages(_with_row(docs), filters, "text")
    return named.where((F.col("lang_pred") != language_filters.UNDETERMINED) & (F.col("score") >= 0.3)).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies (five words, 0.8).

    Of repeated rows one stays. Rows without an id leave, since no group names them.
    """
    groups = similar_texts.group_similar(docs, width=5, percent=80)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the strings of 50 bytes or more that an earlier one holds."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = repeated_spans.remove_repeats(docs, carry=others, as_text=True).withColumnRenamed("kept", "text")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of up to 2048 token ids that hold all documents, and which piece stands where."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_sequences(docs, tokenizer, end_id=0, capacity=2048)


STAGES = [
    ("quality", keep_quality),
    ("languages", keep_languages),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""The corpus operators applied to a folder of tables, each to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm import (
    byte_bpe,
    language_filters,
    line_rules,
    merkle_manifest,
    minhash_groups,
    packing,
    page_text,
    phrases,
    quality_model,
    repeated_spans,
    similar_texts,
    token_store,
    vector_search,
)
from rentwise.sources.tables import read_table
from rentwise.workspace import fresh_dir


def _remainder(divisor: int) -> F.Column:
    """A stable remainder of the document id, which splits documents for learning and testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, the verdict of the line rules and a digest of the lines that pass."""
    cleaned = line_rules.clean_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.withColumn("clean_sha256", F.sha2("clean_text", 256)).drop("clean_text")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents teaches nothing (``held_out``)."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", _remainder(3) == 1)
    filters = language_filters.learn_filters(documents.where(~F.col("held_out")))
    return language_filters.identify_languages(documents.select("doc_id", "held_out", "text"), filters)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels teaches nothing (``held_out``)."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_remainder(5) != 0)
    model = quality_model.learn_quality(documents, labels)
    rows = documents.select("doc_id", (_remainder(5) == 0).alias("held_out"), "text")
    return quality_model.score_quality(rows, model).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the strings that an earlier document holds."""
    found = repeated_spans.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.zip_with("removed_starts", "removed_ends", lambda start, end: end - start)
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate(removed, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed_starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def group_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts.group_similar(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def _tokenizer(name: str) -> str:
    """A file of the folder that holds the public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def store_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the compressed store."""
    path = fresh_dir(spark, "tokens")
    documents = read_table(spark, tables_dir, "documents")
    token_store.write_tokens(documents, path, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, their places in sequences of 2048 tokens and checksums of what stands there."""
    documents = read_table(spark, tables_dir, "documents")
    sequences = packing.pack_sequences(documents, _tokenizer("word_bpe_49k.json"), end_id=0, capacity=2048)

    def described(piece: F.Column) -> F.Column:
        ids = F.substring("ids", (4 * piece["offset"] + 1).cast("int"), (4 * piece["length"]).cast("int"))
        return F.struct(
            *[piece[name].alias(name) for name in ("doc_id", "piece", "start", "length")],
            F.crc32(ids).alias("ids_crc32"),
            F.col("sequence_id").alias("sequence_id"),
            piece["offset"].alias("offset"),
            F.col("certified").alias("certified"),
        )

    return sequences.select(F.inline(F.transform("pieces", described)))


def encode_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again; both as digests."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(read_table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).drop("decoded")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(read_table(spark, tables_dir, "pages"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0)


def prove_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, tried against a copy in which a fifth of the texts lost their capitals.

    ``verified`` tells whether the copy's row still leads to the root.
    """
    documents = read_table(spark, tables_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = documents.select(
        "doc_id",
        "source",
        merkle_manifest.row_digest(*fields, F.col("text")).alias("leaf"),
        F.when(_remainder(5) == 0, merkle_manifest.row_digest(*fields, small)).alias("altered"),
    )
    proved = merkle_manifest.prove_leaves(merkle_manifest.build_manifest(rows))
    folded = merkle_manifest.fold_proof(F.coalesce("altered", "leaf"), F.col("proof"))
    proved = proved.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words hold together most."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"))


def keep_one_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among the documents, of which the one with the smallest id is kept."""
    return minhash_groups.group_near_copies(read_table(spark, tables_dir, "documents"), width=5, percent=85)

"""The operators applied to the tables of a folder: each takes (spark, tables_dir)."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.collocations import collocations
from ledgerline.llm.jaccard import near_duplicates
from ledgerline.llm.language_model import fit_language_model, score_texts
from ledgerline.llm.line_dedup import drop_repeated_lines
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.neighbours import nearest
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality import fit_quality_model, score_quality
from ledgerline.llm.repeated_text import remove_repeated_text
from ledgerline.llm.simhash import near_fingerprints
from ledgerline.sources.tables import read_table

#: Texts scoring below this are rejected.
GOOD = 0.7


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def tokenizer_file(folder: str | None = None) -> str:
    """Content of the word-level tokenizer in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out from learning."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "n_chars")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_quality_model(docs, read_table(spark, tables, "labels").where(~held_out))
    return score_quality(docs, model).select(
        F.col("document.doc_id").alias("doc_id"),
        in_fold(F.col("document.doc_id"), 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    packed = pack_documents(read_table(spark, tables, "documents").select("doc_id", "text"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    return nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What dropping lines found in five or more documents leaves of every text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word runs."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return near_duplicates(docs, width=4, similarity=Fraction(85, 100))


def documents_without_repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What removing passages of 13 or more words that an earlier document has leaves."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated_text(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from counting."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    model = fit_language_model(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_texts(F.col("text"), model).alias("scores"))
    return scored.select(
        "doc_id", "held_out", "scores.n_tokens", "scores.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "scores.base_score", "scores.score",
    )


def similar_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash of every document, and the component of those within three bits of each other."""
    found = near_fingerprints(read_table(spark, tables, "documents").select("doc_id", "text"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def common_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables, "documents").select("lang", "text"))

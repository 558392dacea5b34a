"""Turn raw documents into packed training sequences.

Each stage is a function of (spark, docs, tables_dir) and works on what the stage before kept.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.jaccard import without_near_duplicates
from ledgerline.llm.line_dedup import without_repeated_lines
from ledgerline.llm.mixing import mixed_documents
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality import fit_quality_model, score_quality
from ledgerline.llm.queries import GOOD, tokenizer_file
from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality model, learned from the folder's labels, scores low."""
    model = fit_quality_model(docs, read_table(spark, tables, "labels"))
    return score_quality(docs, model).where(F.col("score") >= GOOD).select("document.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines of 40 characters or more that five or more documents share."""
    return without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs."""
    return without_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their target shares."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4096."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored before the next."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name)
    return STAGES[-1][1](spark, docs, tables)

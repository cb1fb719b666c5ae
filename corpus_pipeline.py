"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and its result, written as Parquet and
read again, is the next stage's docs. All but the last return the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.llm import bpe, minhash, packing, passages, secrets, toxicity
from tokodata.llm.batches import read_table
from tokodata.sources.files import new_run_dir, write_table

NEAR = 80  # percent of their five-word runs that near duplicates share


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below one half."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.where("score < 0.5").select("document.*")


def _quoted(columns: list[str]) -> list[str]:
    return [f"`{c}`" for c in columns]


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates, and one row of a repeated one."""
    if docs.groupBy("doc_id").count().where("count > 1").take(1):
        docs = spark.read.parquet(write_table(docs.dropDuplicates(["doc_id", "text"]), new_run_dir(spark, "distinct-documents")))
    groups = minhash.group_near_duplicates(docs, new_run_dir(spark, "near-duplicates"), percent=NEAR)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*_quoted(docs.columns))


def _with_length(cleaned: DataFrame, columns: list[str]) -> DataFrame:
    """Bring n_chars, where there is one, into line with a changed text."""
    return cleaned.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else f"`{c}`" for c in columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of 35 words and more that occur again out of all texts."""
    return _with_length(passages.remove_repeated_passages(docs, new_run_dir(spark, "passages")), docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of credentials."""
    return _with_length(secrets.redact_secrets(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences."""
    pieces = packing.cut_documents(docs, bpe.read_vocabulary(packing.VOCABULARY))
    return packing.pack(pieces, new_run_dir(spark, "packing"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; their results are kept in a new folder for the run."""
    run_dir = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_table(stage(spark, docs, sf_dir), f"{run_dir}/{name.replace(' ', '-')}"))
    return docs

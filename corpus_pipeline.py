"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those that it keeps;
the last one returns the packed pieces. Stages are written as Parquet in between.

A document without text or words fails the quality rules and goes there. Repeated rows of one
document count as copies, so one stays. Documents without an id pass all filters, but neither lose
repeated passages nor keep others from losing theirs; each is packed. Further columns are carried along
until packing, whatever their names. Without documents there are no pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletflow.llm import language, packing, passages, quality, simhash
from walletflow.llm.corpus import materialize, read_table
from walletflow.llm.tokens import tokenizer_file
from walletflow.session import apply_defaults

LEAST_LANGUAGE_SCORE = 0.5


def _filtered(docs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``keep(docs)`` with all columns but the text numbered meanwhile, so that none meets one that a stage adds."""
    names = [c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)]
    return keep(docs.toDF(*names)).select(names).toDF(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return _filtered(docs, lambda texts: quality.rule_ledger(texts).where(quality.passes()))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; the model learns from the stated languages."""
    model = language.train(docs)
    known = (F.col("language.lang_pred") != language.UNKNOWN) & (F.col("language.score") >= LEAST_LANGUAGE_SCORE)
    return _filtered(docs, lambda texts: language.predict(texts, model).where(known))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages that occur in an earlier one."""
    return passages.remove_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, packed into sequences of fixed length."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("SimHash near-dedup", simhash_near_dedup),
    ("suffix-array dedup", suffix_array_dedup),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a corpus folder."""
    apply_defaults(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

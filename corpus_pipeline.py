"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes the documents that the one before kept, and its decisions hold for the rest:
documents of poor quality go, one document of each group of near duplicates stays, passages that
repeat are cut out, sources are mixed to their target weights (a document may then appear twice),
and what is left is encoded.

Defined results: null and empty texts have no words and go in the first stage; of repeated rows one
stays; an empty table gives an empty result; further columns pass through to the last stage but one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from towerlens.llm.bpe import encoded_documents
from towerlens.llm.mixing import mixed_documents
from towerlens.llm.near_duplicates import without_near_duplicates
from towerlens.llm.quality import good_documents
from towerlens.llm.repeats import PASSAGE_LENGTH, without_repeats
from towerlens.llm.tables import read_corpus, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return good_documents(docs, read_corpus(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_repeats(docs, PASSAGE_LENGTH)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encoded_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

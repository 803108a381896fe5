"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept, stored as Parquet, and all
but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.llm import toxicity
from patronage.llm.jaccard_join import keep_one_of_each
from patronage.llm.jobs import END_ID, tokenizer_file
from patronage.llm.mixing import mix_documents
from patronage.llm.packing import pack_documents
from patronage.llm.secrets import redact_secrets
from patronage.session import new_output_path
from patronage.sources.tables import read_table, write_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic, learned from the stored labels."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, sf_dir, "labels")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; all documents stay."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_output_path(spark, f"corpus-{name}"))
    return docs

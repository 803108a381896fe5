"""Training-data jobs over stored tables, each ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import toxicity
from patronage.llm.jaccard_join import jaccard_components
from patronage.llm.mixing import mix_plan
from patronage.llm.packing import pack_documents
from patronage.llm.secrets import secret_report
from patronage.llm.sharding import shard_rows
from patronage.llm.token_files import read_token_files, write_token_files
from patronage.llm.vector_dedup import near_vectors
from patronage.llm.vector_search import nearest_vectors
from patronage.session import new_output_path
from patronage.sources.tables import read_table

# The id that ends each document, as in the vocabularies' usual layout.
END_ID = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's path in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, in mixing order."""
    return mix_plan(read_table(spark, base_dir, "documents")).orderBy("finish", "doc_id")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return jaccard_components(read_table(spark, base_dir, "documents"), width=4, percent=85)


def nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth id, among all vectors."""
    table = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(table, table.where("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out fifth of the ids."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_file_index(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids to packed files, and list what the files hold."""
    path = new_output_path(spark, "token-files")
    docs = read_table(spark, base_dir, "documents")
    write_token_files(docs, path, tokenizer or tokenizer_file("byte_bpe_50k.json"), END_ID)
    return read_token_files(spark, path)


def packed_pieces(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens, with a checksum of its ids."""
    docs = read_table(spark, base_dir, "documents")
    pieces = pack_documents(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_equal_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors of equal label with a cosine of at least 0.93."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))


def secrets_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, by kind and position."""
    return secret_report(read_table(spark, base_dir, "documents"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document among 40, its slot there, and its shard among 41."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(rows, 40).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")

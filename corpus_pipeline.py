"""From raw documents to training tokens, in five stages.

Toxic documents go, one document of each near-duplicate group stays, documents
that hold benchmark passages go, secrets are masked, and what is left is
tokenized. Every stage takes all rows that the one before it kept; all but the
last return the columns of the documents. Between stages the documents are
written to the session's shared folder, so a stage never repeats earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.bpe import RANKS_FILE, Vocabulary, encode_documents
from llm.corpus import read_table, stored
from llm.decontamination import drop_contaminated
from llm.secrets import redact_secrets
from llm.similarity import group_similar
from llm.toxicity import drop_toxic, learned_weights


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the folder's labels rejects."""
    return drop_toxic(docs, learned_weights(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and of repeated rows one."""
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    groups = group_similar(docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "text"))
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id.key").alias("key")).distinct()
    return docs.select(F.struct("*").alias("row"), key.alias("key")).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the folder's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with its token count and checksums."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_documents(docs, Vocabulary.load(path), with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the stored tokens."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

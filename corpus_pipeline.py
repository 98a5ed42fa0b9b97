"""Clean a document corpus for language-model training and turn it into tokens.

The stages run in order, each on all documents that the one before kept:
toxic documents go, one document of each near-duplicate group stays, documents
that hold benchmark items go, credentials are blotted out, and what is left is
encoded.  Each stage's result is written once to the shared folder, so a lost
executor repeats at most the stage it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.llm import decontaminate, pieces, secret_scan, simhash, toxicity
from delaymart.workspace import run_folder, store


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, does not find toxic."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials replaced and lengths brought up to date."""
    clean = secret_scan.redact_column(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in clean.columns else clean


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; returns the last stage's result."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, root), f"{folder}/{number}-{name}")
    return docs

"""Clean a corpus of documents and turn it into token ids, stage by stage.

Every stage takes the documents that the stage before it left, written as
Parquet and read again, and returns those it keeps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmatch.llm import bpe, linededup, mixing, queries, simhash, toxicity
from spinmatch.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    scored = toxicity.with_scores(docs, queries.learned_toxicity(spark, sf_dir), score="__toxicity")
    return scored.filter("__toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier one has; lengths are adjusted."""
    kept = linededup.without_repeated_runs(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group; documents without an id stay."""
    groups = simhash.near_duplicate_groups(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_DISTANCE
    )
    repeated = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that gives every stretch the sources' target weights."""
    return mixing.with_mix_position(docs).orderBy("mix_position").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in place of their texts, and their places in the mixture.

    Tables of several files are not read in the order they were written in, so readers
    sort by ``mix_position``.
    """
    return bpe.with_tokens(spark, mixing.with_mix_position(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``sf_dir``.

    Intermediate tables go to a new folder under the session's checkpoint folder.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

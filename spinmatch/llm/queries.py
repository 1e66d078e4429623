"""The operators applied to whole tables under a folder of Parquet tables.

Every function takes the session and that folder, and returns one row per
document, or per query and neighbour for the vector search.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, filteraudit, linededup, lm, mixing, nearest, packing, phrasededup, simhash, toxicity

#: Shares of documents kept out of training, by the CRC-32 of the id as text.
TOXICITY_FOLDS, LM_FOLDS, LM_HELD_FOLD = 5, 7, 2
SHINGLE_WORDS, MAX_DISTANCE = 3, 2
PASSAGE_WORDS = 50
NEIGHBOURS, QUERY_STEP = 20, 20
SEQUENCE_TOKENS, END_TOKEN = 4096, 1
#: What separates words: a space, or one of the characters from tab to carriage return.
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(id: Column, folds: int) -> Column:
    return F.pmod(F.crc32(id.cast("string")), F.lit(folds))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    tokens = bpe.with_tokens(spark, docs, decoded="decoded")
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        _table(spark, root, "documents"), shingle_words=SHINGLE_WORDS, max_distance=MAX_DISTANCE
    )
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", shown.alias("fingerprint"), "component_id")


def learned_toxicity(spark: SparkSession, root: str) -> toxicity.Lexicon:
    labels = _table(spark, root, "labels").filter(fold(F.col("doc_id"), TOXICITY_FOLDS) != 0)
    return toxicity.learn_lexicon(toxicity.training_sample(_table(spark, root, "documents"), labels))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learned without the held-out ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return toxicity.with_scores(docs, learned_toxicity(spark, root)).select(
        "doc_id", (fold(F.col("doc_id"), TOXICITY_FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in a mixture in which small sources are lifted."""
    docs = _table(spark, root, "documents").select("doc_id", "source")
    return mixing.with_mix_position(docs)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document an earlier one already has, and a digest of the rest."""
    kept = phrasededup.without_repeated_passages(
        _table(spark, root, "documents"), window_words=PASSAGE_WORDS
    )
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents with later repeats of runs of lines deleted."""
    return linededup.without_repeated_runs(_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log10 probability under a model trained without the held-out ones."""
    docs = _table(spark, root, "documents")
    held = fold(F.col("doc_id"), LM_FOLDS) == LM_HELD_FOLD
    model, shards = lm.train(docs.filter(~held))
    return lm.scores(docs, model, shards).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n).cast("long").alias("train_tokens"), "base_score", "score",
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest rows of every twentieth vector."""
    vectors = _table(spark, root, "embeddings")
    return nearest.nearest(vectors, F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of equal length."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, root, "documents").select("doc_id", "text")
    pieces = packing.tokenized_pieces(spark, docs, tokenizer, SEQUENCE_TOKENS, END_TOKEN).select(
        "doc_id", "piece", "start", F.size("token_ids").cast("long").alias("length"),
        packing.checksum_column(F.col("token_ids")).alias("ids_crc32"),
    )
    return packing.with_places(pieces, SEQUENCE_TOKENS)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove per language, for every order they may run in.

    A: few words.  B: words repeat often.  C: many capitals.  D: symbols.  E: the
    text is a copy of an earlier document's.  Lost documents are those that labels
    call good, and those they call toxic.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, BETWEEN_WORDS), "")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    docs = _table(spark, root, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"), F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"),
    ).select(
        "doc_id", "part", "digest",
        filteraudit.failure_mask([
            F.col("words") < 100, 100 * F.col("distinct") < 80 * F.col("words"),
            100 * capitals > 10 * F.length("text"), F.col("text").rlike("[#$%&*|]"),
        ]).alias("failures"),
    )
    labels = _table(spark, root, "labels").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    marks = ["good", "toxic"]
    labelled = docs.join(labels, "doc_id", "left").fillna(False, marks)
    counts = filteraudit.count_masks(labelled, "doc_id", "digest", "failures", "part", marks, copy_bit=16)
    return filteraudit.order_steps(counts, "ABCDE", "part", "failures", marks)

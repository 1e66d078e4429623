"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters, full-width forms, hidden
characters and digits standing for letters do not hide a word.  One
Aho-Corasick automaton then finds every lexicon entry at a word's beginning.
The weights found are divided by the text's length, matches inside an exception
phrase do not count, and a logistic curve turns the rate into a score.

Lexicon, exceptions and curve are learned from a bounded sample of labelled
documents.  Defined results: null and empty texts hold no match and get the
score of a clean text.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .._shipping import ship_by_value
from ..session import checkpoint_dir

ship_by_value(__name__)

# Cyrillic and Greek letters that look like a Latin one; both lines match by position.
LOOK_ALIKES = str.maketrans(
    "авекмнорстухіјѕԁԛԝɡαβεικνορτυχ",
    "abekmhopctyxijsdqwgabeiknoptux",
    "​‌‍⁠﻿­",  # hidden characters are dropped
)
# Digits and signs that stand for letters inside a word.
LETTER_DIGITS = str.maketrans("0134578@$!|", "oieastbasil")
DIGIT_WORD = re.compile(r"\S*[0-9@$!|]\S*")
NOT_WORD = re.compile(r"\W+")
PREFIX_LENGTHS = (4, 5, 6, 8)
MAX_SAMPLE = 20_000
MAX_ENTRIES = 5_000


def _digits_to_letters(match: re.Match) -> str:
    word = match[0]
    body = word.rstrip("!|")
    return body.translate(LETTER_DIGITS) if any(c.isalpha() for c in body) else word


def fold(text: str | None) -> str:
    """Lower-case words joined and surrounded by single spaces, disguises undone."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    text = text.lower()
    if not text.isascii():
        text = text.translate(LOOK_ALIKES)
    return " " + NOT_WORD.sub(" ", DIGIT_WORD.sub(_digits_to_letters, text)).strip() + " "


@dataclass
class Lexicon:
    """Entries match where a word begins; exceptions are phrases of whole words."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry) + 1, weight))
        if len(found):
            found.make_automaton()
        return found

    def score(self, rate: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * rate + self.offset, -30, 30)))


def matches(found: ahocorasick.Automaton, folded: str) -> dict[int, float]:
    """The largest weight at each word's beginning, outside exception phrases."""
    if not len(found):
        return {}
    best: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (length, weight) in found.iter(folded):
        begin = end - length + 1
        if weight is None:
            spared.append((begin, end))
        elif weight > best.get(begin, 0.0):
            best[begin] = weight
    return {
        at: w for at, w in best.items() if not any(b <= at < e for b, e in spared)
    } if spared else best


def rate(found: ahocorasick.Automaton, text: str | None) -> float:
    """Logarithm of the weight found per hundred words; short texts count as longer ones."""
    folded = fold(text)
    weight = sum(matches(found, folded).values())
    return math.log1p(100 * weight / (100 + folded.count(" "))) if weight else 0.0


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "toxic") -> Lexicon:
    """Learn from labelled rows, such as ``training_sample`` picks.

    Equal texts count once, as toxic if any copy is labelled so.  An entry is the beginning of a word.  Its weight is the logarithm of how
    much more often toxic documents hold it.  Rows without a label are ignored.
    """
    checkpoint_dir(labelled.sparkSession)
    rows = (
        labelled.filter(F.col(label).isNotNull()).groupBy(F.col(text).alias("text"))
        .agg((F.max(label) == 1).alias("toxic")).checkpoint()
    )
    size = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic_docs, clean_docs = size.get(True, 0), size.get(False, 0)
    if not toxic_docs or not clean_docs:
        return Lexicon({}, offset=30.0 if toxic_docs else -30.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for body, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(fold(body).split())
                counts[toxic].update({w[:n] for w in words for n in PREFIX_LENGTHS if len(w) >= n})
            entries = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_pydict({
                "entry": pa.array(entries, pa.string()),
                "clean": pa.array([counts[0][e] for e in entries], pa.int64()),
                "toxic": pa.array([counts[1][e] for e in entries], pa.int64()),
            })

    odds = F.log((F.col("toxic") + 0.5) / (toxic_docs + 1)) - F.log((F.col("clean") + 0.5) / (clean_docs + 1))
    top = (
        rows.mapInArrow(count, "entry string, clean long, toxic long")
        .groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") >= max(2, toxic_docs // 200))
        .filter(F.col("clean") * 20 * toxic_docs <= F.col("toxic") * clean_docs)
        .select("entry", odds.alias("weight"))
        .orderBy(F.desc("weight"), "entry").limit(MAX_ENTRIES).collect()
    )
    weights: dict[str, float] = {}
    for r in sorted(top, key=lambda r: len(r.entry)):
        # A longer entry is only kept if it says clearly more than its beginning.
        known = max((weights.get(r.entry[:n], 0.0) for n in range(len(r.entry))), default=0.0)
        if r.weight > known + 0.7:
            weights[r.entry] = r.weight
    lexicon = Lexicon(weights)
    lexicon.exceptions = _learn_exceptions(rows, lexicon)
    lexicon.slope, lexicon.offset = _fit(rows, lexicon)
    return lexicon


def _learn_exceptions(rows: DataFrame, lexicon: Lexicon) -> list[str]:
    """Two-word phrases around a match that several clean and no toxic documents hold."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = lexicon.automaton()
        for batch in batches:
            out, toxics = [], []
            for body, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                folded, seen = fold(body), set()
                for at in matches(found, folded):
                    before, after = folded[:at].rsplit(" ", 1)[-1], folded[at + 1 :].split(" ", 2)
                    seen.add(f"{before} {after[0]}".strip())
                    seen.add(" ".join(after[:2]).strip())
                out += seen
                toxics += [int(toxic)] * len(seen)
            yield pa.RecordBatch.from_pydict({"phrase": pa.array(out, pa.string()), "toxic": pa.array(toxics, pa.int64())})

    kept = (
        rows.mapInArrow(phrases, "phrase string, toxic long").filter("phrase like '% %'")
        .groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .filter("toxic = 0 and n >= 3").orderBy(F.desc("n"), "phrase").limit(MAX_ENTRIES)
    )
    return [r.phrase for r in kept.collect()]


def _fit(rows: DataFrame, lexicon: Lexicon) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton's method with a weak prior."""
    scored = with_rates(rows, lexicon).select("__rate", "toxic").collect()
    x = np.array([[r["__rate"], 1.0] for r in scored])
    y = np.array([float(r["toxic"]) for r in scored])
    beta, prior = np.zeros(2), np.array([0.05, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve(
            (x.T * (p * (1 - p))) @ x + np.diag(prior), x.T @ (y - p) - prior * beta
        )
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def with_rates(docs: DataFrame, lexicon: Lexicon, text: str = "text", rate_column: str = "__rate") -> DataFrame:
    """``docs`` with the weighted match rate of every whole text."""
    kept = [c for c in docs.columns if c != rate_column]
    docs = docs.select(*[f"`{c}`" for c in kept])
    at = kept.index(text)
    schema = StructType([docs.schema[c] for c in kept] + [StructField(rate_column, DoubleType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = lexicon.automaton()
        for batch in batches:
            rates = [rate(found, t) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates, pa.float64())], names=schema.names)

    return docs.mapInArrow(run, schema)


def with_scores(docs: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1; 0.5 and above means toxic."""
    raised = F.lit(lexicon.slope) * F.col("__rate") + F.lit(lexicon.offset)
    value = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), raised))))
    return with_rates(docs, lexicon, text).withColumn(score, value).drop("__rate")


def training_sample(docs: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "toxic") -> DataFrame:
    """At most ``MAX_SAMPLE`` labelled documents, chosen by a hash of their ids."""
    picked = (
        labels.filter(F.col(label).isNotNull() & F.col(id).isNotNull()).select(id, label)
        .orderBy(F.xxhash64(id), id).limit(MAX_SAMPLE)
    )
    return docs.select(id, "text").join(F.broadcast(picked), id)

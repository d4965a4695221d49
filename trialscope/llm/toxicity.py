"""Toxicity scores from a tagger of offending words.

A linear-chain conditional random field tags each word of a text as offending
or not. Its features are the word and its first letters, so unseen forms of a
known stem count too, and its transitions let neighbouring words support each
other. Forward and backward passes give each word's probability; the largest
and the summed probability of a text make its score, and stretches of probable
words are reported as character offsets.

Training needs labelled words. Where only whole documents are labelled, a word
of a toxic document counts as offending if the word or its stem is found far
more often in toxic than in clean documents than chance allows.

Training reads a bounded sample of the labelled documents: at most
``SAMPLE_DOCS`` of each label, none longer than ``SAMPLE_CHARS``. Scoring reads
every text whole, in time proportional to its length.

Defined results: null and empty texts get the score of a text without offending
words; labels that are null are ignored; with no toxic or no clean labelled
document every score is 0.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.texts import with_text_results

SAMPLE_DOCS = 1200
SAMPLE_CHARS = 10_000
STEM_LETTERS = range(3, 9)
# How surprising a word's share of toxic documents must be (log-likelihood ratio), and how many times the clean share.
SURPRISE, EXCESS = 24.0, 8.0
REMEMBERED_WORDS = 500_000
REJECTED = 0.7
WORD = re.compile(r"[^\W_]+")
RESULTS = "score double, spans array<struct<start: long, stop: long>>"


def lower_words(text: str) -> list[str]:
    """The words of a text, each in lower case; lower-casing the whole text first could split a word."""
    return list(map(str.lower, WORD.findall(text)))


def features(word: str) -> list[str]:
    """The word itself and its stems, which end in a star."""
    return [word, *(word[:n] + "*" for n in STEM_LETTERS if len(word) >= n)]


def _chain(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """All r[t] = (c[t] + d[t] r[t-1]) / (a[t] + b[t] r[t-1]), from r[-1] = 0.

    Cut into about sqrt(n) stretches that are walked side by side: first to
    find what each does to any value that enters it, then with the real values.
    """
    n = len(a)
    steps = max(1, math.isqrt(n))
    lanes = -(-n // steps)
    spare = np.zeros(steps * lanes - n)
    a, b, c, d = (
        np.ascontiguousarray(np.concatenate([x, spare + rest]).reshape(lanes, steps).T)
        for x, rest in ((a, 1), (b, 0), (c, 0), (d, 1))
    )
    low, high = np.array([[1.0], [0.0]]) + np.zeros(lanes), np.array([[0.0], [1.0]]) + np.zeros(lanes)
    for t in range(steps):
        low, high = a[t] * low + b[t] * high, c[t] * low + d[t] * high
        size = low.sum(0) + high.sum(0)
        low /= size
        high /= size
    r, value = np.empty(lanes), 0.0
    for lane, (x0, x1, y0, y1) in enumerate(zip(*low.tolist(), *high.tolist(), strict=True)):
        r[lane] = value
        value = (y0 + y1 * value) / (x0 + x1 * value)
    out = np.empty((steps, lanes))
    for t in range(steps):
        r = out[t] = (c[t] + d[t] * r) / (a[t] + b[t] * r)
    return out.T.reshape(-1)[:n]


@dataclass
class Tagger:
    """Weights of the random field over two tags, and of the document score."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    # Potentials of (clean, clean), (clean, offending), (offending, clean), (offending, offending).
    steps: tuple[float, float, float, float] = (0.0, 0.0, 0.0, 0.0)
    document: tuple[float, float, float] | None = None

    def word_score(self, word: str) -> float:
        return self.bias + sum(self.weights.get(name, 0.0) for name in features(word))


def passes(scores: np.ndarray, lengths: np.ndarray, steps) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward ratios, backward ratios and probabilities of the offending tag, for texts laid end to end."""
    e = np.exp(np.clip(scores, -30, 30))
    a00, a01, a10, a11 = np.exp(steps)
    ends = np.cumsum(lengths)
    first, last = np.zeros(len(e), bool), np.zeros(len(e), bool)
    first[ends[lengths > 0] - lengths[lengths > 0]] = True
    last[ends[lengths > 0] - 1] = True
    forward = _chain(
        np.where(first, 1, a00), np.where(first, 0, a10), np.where(first, e, e * a01), np.where(first, 0, e * a11)
    )
    following = np.append(e[1:], 1.0)
    backward = _chain(
        *(
            np.where(last, rest, x)[::-1]
            for x, rest in ((a00 + 0 * e, 1), (a01 * following, 0), (a10 + 0 * e, 1), (a11 * following, 0))
        )
    )[::-1]
    odds = forward * backward
    return forward, backward, odds / (1 + odds)


def _evidence(probability: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per text: the largest probability and the logarithm of their sum."""
    out = np.zeros((len(lengths), 2))
    filled = lengths > 0
    if filled.any():
        starts = (np.cumsum(lengths) - lengths)[filled]
        out[filled, 0] = np.maximum.reduceat(probability, starts)
        out[filled, 1] = np.log1p(np.add.reduceat(probability, starts))
    return out


def label_words(texts: list[list[str]], toxic: list[bool]) -> tuple[list[np.ndarray], list[str]]:
    """Tags (True: offending) for the words of each labelled document, and the features that set them."""
    # A feature counts once per document and once per following word, so that
    # copies of one document don't make its rare words look telling.
    counts = {True: Counter(), False: Counter()}
    neighbours: set[tuple[str, str]] = set()
    for words, label in zip(texts, toxic, strict=True):
        fresh = {pair for pair in zip(words, [*words[1:], ""], strict=True) if pair not in neighbours}
        neighbours |= fresh
        counts[label].update({name for word in {pair[0] for pair in fresh} for name in features(word)})
    share = sum(toxic) / len(toxic)
    telling = []
    for name, hits in counts[True].items():
        misses = counts[False][name]
        expected = (hits + misses) * share
        surprise = 2 * hits * math.log(hits / expected)
        if misses:
            surprise += 2 * misses * math.log(misses / (hits + misses - expected))
        if surprise >= SURPRISE and hits * (1 - share) >= EXCESS * misses * share:
            telling.append(name)
    known = set(telling)
    marked = {word: not known.isdisjoint(features(word)) for word in set().union(*texts)}
    tags = [
        np.array([label and marked[word] for word in words], bool) for words, label in zip(texts, toxic, strict=True)
    ]
    return tags, telling


def train_tagger(texts: list[list[str]], tags: list[np.ndarray], names: list[str], rounds: int = 60) -> Tagger:
    """Fit the random field to tagged words by gradient ascent on its likelihood, with a small penalty."""
    order = {name: at for at, name in enumerate(names)}
    lengths = np.array([len(words) for words in texts])
    rows, columns = [], []
    at = 0
    for words in texts:
        for word in words:
            for name in features(word):
                if name in order:
                    rows.append(at)
                    columns.append(order[name])
            at += 1
    rows, columns = np.array(rows, int), np.array(columns, int)
    truth = np.concatenate(tags).astype(float)
    inner = np.ones(len(truth), bool)
    inner[np.cumsum(lengths)[lengths > 0] - 1] = False
    inner = np.flatnonzero(inner)
    seen = np.array([np.sum((truth[inner] == i) & (truth[inner + 1] == j)) for i in (0, 1) for j in (0, 1)], float)
    parameters = np.zeros(len(names) + 5)
    parameters[-5] = -3.0
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for turn in range(1, rounds + 1):
        scores = parameters[-5] + np.bincount(rows, parameters[columns], len(truth))
        forward, backward, probability = passes(scores, lengths, parameters[-4:])
        left, right = forward[inner], np.exp(np.clip(scores[inner + 1], -30, 30)) * backward[inner + 1]
        joint = np.exp(parameters[-4:])[:, None] * np.stack([np.ones(len(left)), right, left, left * right])
        gap = truth - probability
        gradient = np.concatenate(
            [np.bincount(columns, gap[rows], len(names)), [gap.sum()], seen - (joint / joint.sum(0)).sum(1)]
        )
        gradient -= 0.1 * parameters
        mean = 0.8 * mean + 0.2 * gradient
        spread = 0.95 * spread + 0.05 * gradient**2
        parameters += 0.3 * (mean / (1 - 0.8**turn)) / (np.sqrt(spread / (1 - 0.95**turn)) + 1e-6)
    weights = {name: float(value) for name, value in zip(names, parameters, strict=False)}
    return Tagger(weights, float(parameters[-5]), tuple(parameters[-4:].tolist()))


def _fit_document_score(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression from a text's evidence to its label."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        pull = np.array([1e-6, 0.05, 0.05])
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag(pull)
        beta += np.linalg.solve(curvature, x.T @ (toxic - p) - pull * beta)
    return tuple(beta.tolist())


def train(texts: list[str], toxic: list[bool]) -> Tagger:
    """A tagger and document score learnt from labelled documents."""
    if not any(toxic) or all(toxic):
        return Tagger()
    split = [list(map(sys.intern, lower_words(text))) for text in texts]
    tags, telling = label_words(split, toxic)
    if not telling:
        return Tagger()
    tagger = train_tagger(split, tags, telling)
    scores = np.array([tagger.word_score(word) for words in split for word in words])
    lengths = np.array([len(words) for words in split])
    evidence = _evidence(passes(scores, lengths, tagger.steps)[2], lengths)
    tagger.document = _fit_document_score(evidence, np.array(toxic, float))
    return tagger


class Scorer:
    """Scores texts with a trained tagger, remembering the scores of words."""

    def __init__(self, tagger: Tagger):
        self.tagger, self.known = tagger, {}

    def __call__(self, texts: list[str]) -> dict[str, list]:
        if self.tagger.document is None:
            return {"score": [0.0] * len(texts), "spans": [[] for _ in texts]}
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        known, plain = self.known, self.tagger.bias
        scores, lengths = [], []
        for text in texts:
            words = lower_words(text)
            found = list(map(known.get, words))
            if None in found:
                for word, score in zip(words, found, strict=True):
                    if score is None:
                        score = self.tagger.word_score(word)
                        known[word] = plain if score == plain else score
                found = list(map(known.__getitem__, words))
            scores += found
            lengths.append(len(words))
        lengths = np.array(lengths)
        probability = passes(np.array(scores), lengths, self.tagger.steps)[2] if scores else np.empty(0)
        evidence = _evidence(probability, lengths)
        start, largest, summed = self.tagger.document
        score = 1 / (1 + np.exp(-np.clip(start + evidence @ np.array([largest, summed]), -30, 30)))
        spans, at = [], 0
        for text, n, most in zip(texts, lengths.tolist(), evidence[:, 0].tolist(), strict=True):
            spans.append(_stretches(text, probability[at : at + n] >= 0.5) if most >= 0.5 else [])
            at += n
        return {"score": score.tolist(), "spans": spans}


def _stretches(text: str, offending: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of runs of offending words."""
    places = [match.span() for match in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], offending.astype(np.int8), [0]))))
    return [
        {"start": places[first][0], "stop": places[after - 1][1]}
        for first, after in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)
    ]


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_DOCS) -> tuple[list[str], list[bool]]:
    """Texts and labels of at most ``per_label`` documents of each label, chosen by a hash of the id.

    Ids are chosen first, so only the chosen texts are moved. A document with
    several labels is toxic if one of them says so; of several texts with one
    id the first in order is taken.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") == 1).alias("is_toxic"))
    usable = docs.where(F.length("text") <= SAMPLE_CHARS)
    labelled = known.join(usable.select("doc_id"), "doc_id", "left_semi")
    in_order = [F.xxhash64("doc_id"), "doc_id"]
    toxic, clean = (labelled.where(F.col("is_toxic") == label).orderBy(*in_order).limit(per_label) for label in (True, False))
    chosen = F.broadcast(toxic.union(clean))  # at most twice ``per_label`` ids
    rows = usable.join(chosen, "doc_id").groupBy("doc_id", "is_toxic").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda row: row["doc_id"])
    return [row["text"] for row in rows], [row["is_toxic"] for row in rows]


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure the scores on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def score_toxicity(docs: DataFrame, tagger: Tagger, carry: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``spans`` of offending text to every document (``text``)."""
    scorer = Scorer(tagger)
    return with_text_results(docs, RESULTS, scorer, carry=carry)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Tagger:
    """A tagger learnt from the labels that are not held out."""
    return train(*labelled_sample(docs, labels.where(~held_out(F.col("doc_id")))))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    tagger = learn_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, tagger, carry=["doc_id"]).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= REJECTED).cast("int").alias("predicted"),
        "spans",
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected as toxic, with the columns they came with."""
    tagger = learn_toxicity(docs, labels)
    scored = score_toxicity(docs.withColumn("_doc", F.struct(*docs.columns)), tagger, carry=["_doc"])
    return scored.where(F.col("score") < REJECTED).select("_doc.*")

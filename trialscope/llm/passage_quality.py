"""Document quality from attention over passages.

Only whole documents are labelled, but often a single table or a page of shouting
makes one bad. So a text is cut into passages of ``PASSAGE_WORDS`` words, and each
passage is encoded by itself: how kinds of characters follow each other, how often
characters and words repeat, and how long it is, passed through a learnt layer. A
gated attention network weighs the passages, and the document's score comes from
their weighted mean. Encoder, attention and score are learnt together from the
document labels.

Training reads a bounded sample of the labelled documents: at most ``SAMPLE_DOCS``,
none longer than ``SAMPLE_CHARS``, collected on the driver. Scoring reads every text
whole, in time proportional to its length.

Defined results: a null text is scored as an empty one, which is one passage
without words. Labels that are null are ignored; a document with several is good if
all say so. Without labels of both kinds every score is the share of good ones,
or 0.5 without any label. Repeated rows are scored alike, and no documents give no
rows. Only the columns named in ``carry`` are returned; one named like a result is
replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.shingles import mixed
from trialscope.llm.texts import with_text_results
from trialscope.llm.toxicity import held_out

PASSAGE_WORDS = 100
SAMPLE_DOCS = 3000
SAMPLE_CHARS = 20_000
ACCEPTED = 0.5
# Words at which a passage's own features count half.
TRUSTED_WORDS = 10
ENCODED, GATES = 24, 12
RESULTS = "score double, attention array<double>"

# Kinds of bytes: lower case, capital, digit, beyond ASCII, blank, line break, mark of a sentence, any other.
KINDS = 8
_KIND = np.full(256, 7)
for _kind, _bytes in enumerate(
    (range(97, 123), range(65, 91), range(48, 58), range(128, 256), b" \t", b"\n\v\f\r", b".,;:!?'\"()-")
):
    _KIND[list(_bytes)] = _kind
FEATURES = KINDS * KINDS + 3


def passage_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``FEATURES`` numbers for each passage, texts end to end, and the number of passages per text."""
    data = [text.encode() + b"\n" for text in texts]
    letters = np.frombuffer(b"".join(data), np.uint8)
    kind = _KIND[letters]
    inside = (kind != 4) & (kind != 5)
    word_starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    text_stops = np.cumsum([len(one) for one in data])
    text_words = np.diff(np.searchsorted(word_starts, text_stops), prepend=0)
    counts = np.maximum(1, -(-text_words // PASSAGE_WORDS))

    # A text's first passage begins with the text, each other one with its first word.
    passages = counts.sum()
    text = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(passages) - np.repeat(np.cumsum(counts) - counts, counts)
    first_word = (np.cumsum(text_words) - text_words)[text] + nth * PASSAGE_WORDS
    starts = np.where(nth > 0, np.append(word_starts, 0)[np.minimum(first_word, len(word_starts))], np.append(0, text_stops)[text])
    sizes = np.diff(np.append(starts, len(letters)))
    passage = np.repeat(np.arange(passages), sizes)

    following = np.append(kind[1:], 5)
    following[text_stops - 1] = 5
    pairs = np.bincount((passage * KINDS + kind) * KINDS + following, minlength=passages * KINDS * KINDS).reshape(passages, -1)
    repeated = inside & (letters == np.append(letters[1:], 0))
    n_words = np.clip(text_words[text] - nth * PASSAGE_WORDS, 0, PASSAGE_WORDS)
    distinct = np.zeros(passages)
    if len(word_starts):
        # Words are told apart by a hash of their letters and places.
        place = np.arange(len(letters)) - np.repeat(np.append(0, word_starts), np.diff(np.concatenate(([0], word_starts, [len(letters)]))))
        seeds = mixed(np.where(inside, letters.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)), np.uint64(0)))
        words = np.add.reduceat(np.where(inside, seeds, np.uint64(0)), word_starts)
        owner = passage[word_starts]
        _, own = np.unique(mixed(words + mixed(owner.astype(np.uint64) + np.uint64(1))), return_index=True)
        distinct = np.bincount(owner[own], minlength=passages)
    features = np.column_stack(
        [
            np.sqrt(pairs / sizes[:, None]),
            np.bincount(passage, repeated, passages) / sizes,
            distinct / np.maximum(n_words, 1),
            np.log1p(n_words),
        ]
    )
    return features, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of the encoder, the attention and the score; without any, every score is ``share``."""

    share: float
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: dict[str, np.ndarray] | None = None

    def forward(self, features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores per document, and the steps on the way to them."""
        w = self.weights
        starts = np.cumsum(counts) - counts
        # Shares measured on a few words say little, so short passages count as more usual than they look.
        n_words = np.expm1(features[:, -1:])
        x = np.clip((features - self.centre) / self.spread, -8, 8) * (n_words / (n_words + TRUSTED_WORDS))
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(encoded @ w["content"]), _sigmoid(encoded @ w["gate"])
        weight = (content * gate) @ w["attend"]
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), counts))
        attention = weight / np.repeat(np.add.reduceat(weight, starts), counts)
        document = np.add.reduceat(attention[:, None] * encoded, starts)
        score = _sigmoid(document @ w["score"] + w["score_bias"])
        return {"x": x, "encoded": encoded, "content": content, "gate": gate, "attention": attention, "document": document, "score": score}

    def gradients(self, features: np.ndarray, counts: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logarithmic loss by each weight."""
        w, step = self.weights, self.forward(features, counts)
        starts = np.cumsum(counts) - counts
        encoded, content, gate, attention = (step[name] for name in ("encoded", "content", "gate", "attention"))
        miss = (step["score"] - good) / len(good)
        own_miss = np.repeat(miss, counts)
        by_attention = own_miss * (encoded @ w["score"])
        mean = np.repeat(np.add.reduceat(attention * by_attention, starts), counts)
        by_weight = attention * (by_attention - mean)
        by_mix = by_weight[:, None] * w["attend"]
        by_content, by_gate = by_mix * gate * (1 - content**2), by_mix * content * gate * (1 - gate)
        by_encoded = (attention * own_miss)[:, None] * w["score"] + by_content @ w["content"].T + by_gate @ w["gate"].T
        by_sum = by_encoded * (1 - encoded**2)
        return {
            "encode": step["x"].T @ by_sum,
            "encode_bias": by_sum.sum(0),
            "content": encoded.T @ by_content,
            "gate": encoded.T @ by_gate,
            "attend": (content * gate).T @ by_weight,
            "score": step["document"].T @ miss,
            "score_bias": np.array(miss.sum()),
        }

    def __call__(self, texts: list[str]) -> dict[str, list]:
        features, counts = passage_features(texts)
        if self.weights is None:
            return {"score": [self.share] * len(texts), "attention": [[1 / n] * n for n in counts.tolist()]}
        found = self.forward(features, counts)
        return {"score": found["score"].tolist(), "attention": np.split(found["attention"], np.cumsum(counts)[:-1])}


def train_quality(texts: list[str], good: list[bool], rounds: int = 400, pull: float = 1e-4) -> QualityModel:
    """Learn from labelled documents by gradient descent (Adam) from a fixed start."""
    share = sum(good) / len(good) if good else 0.5
    if share in (0, 1) or not good:
        return QualityModel(share)
    features, counts = passage_features(texts)
    random = np.random.default_rng(7)
    shapes = {"encode": (FEATURES, ENCODED), "content": (ENCODED, GATES), "gate": (ENCODED, GATES), "attend": (GATES,), "score": (ENCODED,)}
    weights = {name: random.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()}
    weights |= {"encode_bias": np.zeros(ENCODED), "score_bias": np.array(0.0)}
    model = QualityModel(share, features.mean(0), features.std(0) + 1e-3, weights)
    labels = np.array(good, float)
    mean, square = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))
    for turn in range(1, rounds + 1):
        for name, gradient in model.gradients(features, counts, labels).items():
            gradient = gradient + pull * weights[name]
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            square[name] = 0.99 * square[name] + 0.01 * gradient**2
            weights[name] = weights[name] - 0.01 * (mean[name] / (1 - 0.9**turn)) / (np.sqrt(square[name] / (1 - 0.99**turn)) + 1e-8)
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCS) -> tuple[list[str], list[bool]]:
    """Texts of at most ``most`` labelled documents, and which are good.

    They are chosen by a hash of the id, before any text is moved. Of several texts with one
    id the first in order is taken.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    usable = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
    labelled = known.join(usable.select("doc_id"), "doc_id", "left_semi")
    chosen = F.broadcast(labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))  # at most ``most`` ids
    rows = usable.join(chosen, "doc_id").groupBy("doc_id", "good").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda row: row["doc_id"])
    return [row["text"] for row in rows], [row["good"] for row in rows]


def score_quality(docs: DataFrame, model: QualityModel, carry: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and the ``attention`` each passage of a ``text`` gets."""
    return with_text_results(docs, RESULTS, model, carry=carry)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = train_quality(*labelled_texts(docs, labels))
    return score_quality(docs, model, carry=["doc_id"]).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
        "attention",
    )

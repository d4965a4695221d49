"""Lexical search, whitening and quality scores against plain versions. All texts and vectors are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from trialscope.llm import lexical_search, passage_quality, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, queries, k):
    """Every document scored for every query, by the formula alone."""
    counted = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    counted = [(doc_id, counts) for doc_id, counts in counted if counts]
    n, total = len(counted), sum(counts.total() for _, counts in counted)
    df = Counter(term for _, counts in counted for term in counts)
    asked = {}
    for query, text in queries:
        asked.setdefault(query, set()).update(TERM.findall((text or "").translate(LOWER)))
    rows = []
    for query, terms in asked.items():
        scores = []
        for doc_id, counts in counted:
            m = 10 + 90 * counts.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
                for term in terms & counts.keys()
            )
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        rows += [(query, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def made_up_texts(n, seed):
    random = np.random.default_rng(seed)
    vocabulary = ["the", "The", "of", "été", "x1", "İ", *(f"w{at}" for at in range(60))]
    share = 1 / np.arange(1, len(vocabulary) + 1)
    return [" ".join(random.choice(vocabulary, int(random.integers(0, 40)), p=share / share.sum())) for _ in range(n)]


@pytest.mark.parametrize("small_shards", [False, True])
def test_search_equals_scoring_every_document(spark, monkeypatch, small_shards):
    if small_shards:
        monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 7)
        monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 25)
    texts = made_up_texts(300, 1)
    docs = [*enumerate(texts), (5, texts[5]), (900, texts[5]), (901, None), (902, "  ,. "), (903, "the " * 5000 + "w9")]
    queries = [*enumerate(made_up_texts(12, 2)), (3, "w7 w8"), (None, "w9 w10"), (50, None), (51, "unheard"), (0, "")]
    found = lexical_search.search_documents(
        spark.createDataFrame([(*row, "old") for row in docs], "doc_id long, text string, score string"),
        spark.createDataFrame([(*row, 1) for row in queries], "item_id long, text string, rank int"),
        k=4,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(docs, queries, 4)


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert lexical_search.search_documents(docs.limit(0), queries).collect() == []
    assert lexical_search.search_documents(docs, queries.limit(0)).collect() == []


def test_product_sums_are_exact():
    random = np.random.default_rng(3)
    for top in (2, 300, 1 << 40, (1 << 62)):
        x = random.integers(-top, top, (130, 5))
        x[:, 2] = 7
        expected = x.astype(object).T @ x.astype(object)
        assert (whitening.product_sums(x) == expected).all()


def test_whitening_equals_plain_covariance(spark):
    random = np.random.default_rng(4)
    vectors = (random.normal(0, 1, (60, 6)) @ random.normal(0, 1, (6, 6)) + 3).astype(np.float32).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], []]
    rows = [*enumerate([*vectors, vectors[0], vectors[0], *odd]), (1, vectors[1])]
    found = whitening.whiten_vectors(
        spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<float>, component int")
    ).collect()
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(np.int64)
    n, sums = len(x), x.sum(0)
    covariance = np.cov(x.T.astype(float), bias=True)
    e, directions = np.linalg.eigh(covariance)
    assert len(found) == 4 * (60 + 2 + 1)
    for row in found:
        own = x[row["vec_id"] if row["vec_id"] < 60 else 0]
        which = -row["component"]
        expected = (own - sums / n) @ directions[:, which] / np.sqrt(e[which])
        assert abs(abs(row["whitened"]) - abs(expected)) < 1e-9
        assert row["deviation"] == ((n * own - sums) ** 2).sum() and row["n"] == n
        assert abs(row["explained"] - e[which] / e.sum()) < 1e-9 and row["identity_error"] < 1e-9


def test_whitening_without_variance_or_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    rows = whitening.whiten_vectors(same).collect()
    assert len(rows) == 4 and all(row["whitened"] is None and row["deviation"] == 0 for row in rows)
    assert whitening.whiten_vectors(same.limit(0)).collect() == []
    huge = spark.createDataFrame([(1, [1e15, 2.0]), (2, [-1e15, 2.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    rows = whitening.whiten_vectors(huge).collect()
    assert {row["vec_id"]: row["deviation"] for row in rows}[1] is None
    assert rows[0]["identity_error"] < 1e-9


def test_quality_gradients_equal_differences():
    texts = ["ab Cd!! 1 2", "x " * 250, "", "zz zz # # #\n" * 40]
    features, counts = passage_quality.passage_features(texts)
    assert counts.tolist() == [1, 3, 1, 2]
    model = passage_quality.train_quality(texts, [True, False, True, False], rounds=3)
    good = np.array([1.0, 0, 1, 0])

    def loss():
        score = model.forward(features, counts)["score"]
        return -np.mean(good * np.log(score) + (1 - good) * np.log(1 - score))

    for name, gradient in model.gradients(features, counts, good).items():
        plain = model.weights[name]
        moved = np.random.default_rng(5).normal(0, 1, plain.shape)
        losses = []
        for step in (1e-5, -1e-5):
            model.weights[name] = plain + step * moved
            losses.append(loss())
        model.weights[name] = plain
        assert abs((losses[0] - losses[1]) / 2e-5 - (gradient * moved).sum()) < 1e-6, name


def test_passages_do_not_depend_on_other_texts():
    texts = ["One two. " * 130, "", "été 12 " * 30, "\n\n a"]
    together, counts = passage_quality.passage_features(texts)
    alone = np.concatenate([passage_quality.passage_features([text])[0] for text in texts])
    assert np.allclose(together, alone)


def test_quality_of_held_out_documents(spark, sf001):
    rows = passage_quality.document_quality(spark, sf001).collect()
    labels = {row["doc_id"]: row["quality"] for row in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    held = [(row["predicted"], labels[row["doc_id"]]) for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert sum(predicted == label for predicted, label in held) >= 0.95 * len(held)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "a"), (1, None, "a"), (None, "", "b"), (3, "word " * 200_000, None)], "doc_id long, text string, score string"
    )
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0)], "doc_id long, quality int")
    model = passage_quality.train_quality(*passage_quality.labelled_texts(docs, labels))
    found = passage_quality.score_quality(docs, model)
    assert found.columns == ["doc_id", "text", "score", "attention"]
    assert [row["score"] for row in found.collect()] == [0.5] * 4
    assert passage_quality.score_quality(docs.limit(0), model).collect() == []

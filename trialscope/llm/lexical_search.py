"""Ranked lexical search: the documents that share the rarest terms with a query, exact to the last place.

The texts are read once. Each task turns its documents into shards: how often
each document holds each term that some query asks for, and its length. A fixed
bit map of term hashes tells which terms to keep, so its size doesn't depend on
the queries; a term that passes it by chance is never looked up.

A document's normaliser depends on its length and on the whole collection, so a
shard is put in order when it is searched. Documents with equal normalisers form
a stratum, and a term's postings lie by stratum and then by frequency. All
documents of a stratum that hold a term equally often gain the same from it, which
is computed once. The most that a query's terms can gain in a stratum bounds the
scores in it: strata are visited by falling bound, until none can reach the best
documents found so far. A task keeps those from one shard to the next.

Queries are searched in groups of bounded size; the shards are read once a group.

Defined results: a term is a run of ASCII letters and digits and any non-ASCII
characters, A-Z lower-cased. Null and empty texts have none and are not counted
as documents. Equal scores are ranked by doc_id, null first; repeated rows are
documents of their own. Rows of queries that share an id, null included, are one
query with the terms of all. Queries without a match have no rows. Other columns
of the inputs are ignored.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.decontaminate import WORD, words
from trialscope.session import stored

BEST = 10
# Weight of the length in the normaliser, in percent.
LENGTH_SHARE = 90
HASH_BITS = 24
SHARD_POSTINGS = 2_000_000
SHARD_DOCUMENTS = 200_000
# Query terms sent to the tasks at a time.
TERMS_AT_ONCE = 1_000_000
REMEMBERED_WORDS = 500_000

SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, n_terms long, terms array<string>, holders array<long>, "
    "documents binary, counts binary"
)


def text_terms(text: Column) -> Column:
    """The distinct terms of a text."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(lowered, F.lit(WORD.pattern), F.lit(0)))


def _asked_terms(query_terms: DataFrame) -> bytes:
    """A bit for each hash that a ``term`` has; 2 MB at most."""
    place = F.crc32("term").bitwiseAND(F.lit((1 << HASH_BITS) - 1)) + 1
    rows = (
        query_terms.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    found = {row["bucket"]: bytes(row["bits"]) for row in rows}
    return b"".join(found.get(1 + at, bytes(4096)) for at in range((1 << HASH_BITS) // 32768))


class _ShardWriter:
    """Collects documents into shards."""

    def __init__(self, asked: bytes):
        self.asked = asked
        self.known: dict[bytes, bool] = {}
        self.clear()

    def clear(self) -> None:
        self.doc_ids: list = []
        self.lengths: list[int] = []
        self.numbers: dict[bytes, int] = {}
        self.term, self.document, self.count = array("i"), array("i"), array("i")

    def is_asked(self, word: bytes) -> bool:
        place = crc32(word) & ((1 << HASH_BITS) - 1)
        return bool(self.asked[place >> 3] >> (place & 7) & 1)

    def add(self, doc_id, text: str) -> None:
        counts = Counter(words(text))
        if not counts:
            return
        known, numbers, at = self.known, self.numbers, len(self.doc_ids)
        for word, count in counts.items():
            asked = known.get(word)
            if asked is None:
                asked = known[word] = self.is_asked(word)
            if asked:
                self.term.append(numbers.setdefault(word, len(numbers)))
                self.document.append(at)
                self.count.append(count)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        self.doc_ids.append(doc_id)
        self.lengths.append(counts.total())

    @property
    def is_full(self) -> bool:
        return len(self.term) >= SHARD_POSTINGS or len(self.doc_ids) >= SHARD_DOCUMENTS

    def shard(self) -> dict:
        term, document, count = (np.array(x, np.int32) for x in (self.term, self.document, self.count))
        order = np.argsort(term, kind="stable")
        return {
            "doc_ids": self.doc_ids,
            "lengths": self.lengths,
            "n_terms": sum(self.lengths),
            "terms": [word.decode() for word in self.numbers],
            "holders": np.bincount(term, minlength=len(self.numbers)).tolist(),
            "documents": document[order].tobytes(),
            "counts": count[order].tobytes(),
        }


def index_documents(docs: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Shards (``SHARD_SCHEMA``) of all documents (``doc_id, text``) for the terms in ``term``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))
    asked = _asked_terms(query_terms)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _ShardWriter(asked)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                writer.add(doc_id, text.as_py())
                if writer.is_full:
                    yield pa.RecordBatch.from_pylist([writer.shard()], schema)
                    writer.clear()
        if writer.doc_ids:
            yield pa.RecordBatch.from_pylist([writer.shard()], schema)

    return stored(docs.where("text IS NOT NULL").select("doc_id", "text").mapInArrow(build, SHARD_SCHEMA))


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its stop, one range after the other."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class StratifiedIndex:
    """One shard in search order.

    A run is the postings of one term in one stratum with one frequency; runs lie
    by term, stratum and falling frequency.
    """

    def __init__(self, shard: dict, n_documents: int, n_terms: int):
        self.numbers = {term: at for at, term in enumerate(shard["terms"])}
        # An id that is null sorts before all others.
        self.doc_ids = shard["doc_ids"]
        self.id_order = np.empty(len(self.doc_ids), np.int64)
        in_order = sorted(range(len(self.doc_ids)), key=lambda at: (self.doc_ids[at] is not None, self.doc_ids[at] or 0))
        self.id_order[in_order] = np.arange(len(self.doc_ids))

        lengths, of_document = np.unique(shard["lengths"], return_inverse=True)
        normalisers = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_documents // n_terms for n in lengths.tolist()])
        normalisers, merged = np.unique(normalisers, return_inverse=True)
        stratum = merged[of_document]
        self.stratum_sizes = np.bincount(stratum, minlength=len(normalisers))

        term = np.repeat(np.arange(len(self.numbers)), shard["holders"])
        document = np.frombuffer(shard["documents"], np.int32)
        count = np.frombuffer(shard["counts"], np.int32).astype(np.int64)
        order = np.lexsort((-count, stratum[document], term))
        self.documents = document[order]
        keys = np.stack([term[order], stratum[self.documents], count[order]])
        starts = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(0)))) if len(order) else np.empty(0, int)
        self.run_starts, self.run_stops = starts, np.append(starts[1:], len(order))[: len(starts)]
        run_term, self.run_stratum, frequency = keys[:, starts]
        self.gains = 1_000_000_000 * frequency // (1000 * frequency + 8 * normalisers[self.run_stratum])
        self.is_most = np.ones(len(starts), bool)
        self.is_most[1:] = (run_term[1:] != run_term[:-1]) | (self.run_stratum[1:] != self.run_stratum[:-1])
        self.term_runs = np.searchsorted(run_term, np.arange(len(self.numbers) + 1))

    def search(self, terms: list[tuple[str, int]], best: list[tuple[int, int]], k: int = BEST) -> list[tuple[int, int]]:
        """The ``k`` best of ``best`` and this shard's documents, as (score, doc_id), for weighted terms."""
        found = [(self.numbers[term], weight) for term, weight in terms if weight and term in self.numbers]
        if not found:
            return best
        number, weight = np.array(found).T
        first, last = self.term_runs[number], self.term_runs[number + 1]
        runs = _ranges(first, last)
        gains = np.repeat(weight, last - first) * self.gains[runs]
        stratum, most = self.run_stratum[runs], self.is_most[runs]
        bounds = np.zeros(len(self.stratum_sizes), np.int64)
        np.add.at(bounds, stratum[most], gains[most])

        # Strata are visited in steps, each about as large as all before it.
        order = np.argsort(-bounds, kind="stable")
        before = np.cumsum(self.stratum_sizes[order]) - self.stratum_sizes[order]
        step = np.empty(len(order), np.int64)
        step[order] = np.log2(1 + before // (8 * k)).astype(np.int64)
        for now in range(int(step.max()) + 1):
            least = best[-1][0] if len(best) == k else 1
            highest = bounds[step == now].max(initial=0)
            if highest < least:
                if (step == now).any():
                    break
                continue
            own = np.flatnonzero(step[stratum] == now)
            starts, stops = self.run_starts[runs[own]], self.run_stops[runs[own]]
            scores = np.zeros(len(self.doc_ids), np.int64)
            np.add.at(scores, self.documents[_ranges(starts, stops)], np.repeat(gains[own], stops - starts))
            good = np.flatnonzero(scores >= least)
            if len(good) > k:
                good = good[scores[good] >= np.partition(scores[good], -k)[-k]]
                good = good[np.lexsort((self.id_order[good], -scores[good]))[:k]]
            best = ranked([*best, *((int(scores[at]), self.doc_ids[at]) for at in good)], k)
        return best


def ranked(found: list[tuple[int, int | None]], k: int) -> list[tuple[int, int | None]]:
    """The ``k`` highest (score, doc_id), equal scores by doc_id, null first."""
    return sorted(found, key=lambda one: (-one[0], one[1] is not None, one[1] or 0))[:k]


def search_documents(docs: DataFrame, queries: DataFrame, query_id: str = "item_id", k: int = BEST) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` best documents (``doc_id, text``) for each query (``text``).

    With N documents of L terms in all, a term that df documents hold weighs
    floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms that holds it tf
    times gains that weight times 10^9 tf / (1000 tf + 8m), where m is 10 + 90 nN / L;
    divisions round down.
    """
    query_terms = stored(queries.select(query_id, F.explode(text_terms(F.col("text"))).alias("term")).distinct())
    index = index_documents(docs, query_terms)
    n_documents, n_terms = index.agg(F.sum(F.size("doc_ids")), F.sum("n_terms")).first()
    holders = (
        index.select(F.explode(F.arrays_zip("terms", "holders")).alias("one"))
        .groupBy("one.terms")
        .agg(F.sum("one.holders").alias("df"))
        .withColumnRenamed("terms", "term")
    )
    weight = F.floor(1000 * F.log(F.lit(2.0 * (n_documents or 0) + 2) / (2 * F.col("df") + 1)))
    weighted = stored(query_terms.join(holders, "term").select(query_id, F.struct("term", weight.alias("weight")).alias("one")))
    groups = 1 + weighted.count() // TERMS_AT_ONCE
    id_type = queries.schema[query_id].dataType
    result = f"`{query_id}` {id_type.simpleString()}, doc_id long, score long"

    def search_group(group: int) -> DataFrame:
        from pyspark.sql.pandas.types import to_arrow_type

        own = weighted.where(F.pmod(F.xxhash64(query_id), F.lit(groups)) == group)
        asked = [
            (row[0], [(one["term"], one["weight"]) for one in row[1]])
            for row in own.groupBy(query_id).agg(F.collect_list("one")).collect()
        ]
        arrow_id = to_arrow_type(id_type)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: list[list] = [[] for _ in asked]
            for batch in batches:
                for shard in (batch.slice(at, 1).to_pylist()[0] for at in range(batch.num_rows)):
                    one = StratifiedIndex(shard, n_documents, n_terms)
                    best = [one.search(terms, found, k) for (_, terms), found in zip(asked, best, strict=True)]
            rows = [(query, doc_id, score) for (query, _), found in zip(asked, best, strict=True) for score, doc_id in found]
            if rows:
                ids, doc_ids, scores = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, arrow_id), pa.array(doc_ids, pa.int64()), pa.array(scores, pa.int64())],
                    names=[query_id, "doc_id", "score"],
                )

        return index.mapInArrow(search, result)

    found = search_group(0)
    for group in range(1, groups):
        found = found.union(search_group(group))
    in_order = Window.partitionBy(query_id).orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return found.select(query_id, F.row_number().over(in_order).alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that are lexically closest to each benchmark item."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search_documents(docs, items)

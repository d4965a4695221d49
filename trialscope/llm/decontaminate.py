"""Finding benchmark passages in training documents.

A window is ten consecutive words of a benchmark item; an item of fewer words
is one window. All windows go into one Aho-Corasick automaton over word
numbers, and each document is scanned once, however many windows there are.
Words that lie in any occurrence are hit, and the hit stretches are mapped back
to character offsets of the original text.

Words are runs of ASCII letters and digits and of any other non-ASCII
characters, with A-Z lower-cased.

Defined results: null and empty texts have no words, so such documents are
never hit and such items match nothing; items that share a window are all
reported; an item whose id is null still marks words but is not named or
counted. Without benchmark items nothing is hit.

The items travel to the tasks inside the job. A benchmark larger than
``AUTOMATON_BYTES`` is split by hash and the documents are scanned once for
each part, so the automaton held in memory stays bounded.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import repeat

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.texts import with_text_results
from trialscope.session import stored

WINDOW_WORDS = 10
AUTOMATON_BYTES = 1_000_000
# The same words in a text that still has its capitals.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_NORMAL = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS, string.ascii_lowercase.encode() + b" " * len(_SEPARATORS)
)

RESULTS = (
    "n_words long, n_hit long, n_items long, item_ids array<string>, "
    "spans array<struct<first_word: long, last_word: long, start: long, stop: long>>"
)


def words(text: str) -> list[bytes]:
    """The normalised words of a text, in order, as UTF-8."""
    return text.encode().translate(_NORMAL).split()


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str | None, str], ...], window: int):
    """The automaton over word numbers, and the number of each word that occurs in an item."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str | None]] = {}
    for item_id, text in items:
        item = tuple(numbers.setdefault(word, len(numbers) + 1) for word in words(text))
        for at in range(max(1, len(item) - window + 1) if item else 0):
            owners.setdefault(item[at : at + window], set()).add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for pattern, ids in owners.items():
        automaton.add_word(pattern, (len(pattern), ids))
    automaton.make_automaton()
    return automaton, numbers


def _merged(stretches: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches of words (first, last), with those that touch or overlap joined."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(stretches):
        if joined and first <= joined[-1][1] + 1:
            joined[-1] = (joined[-1][0], max(joined[-1][1], last))
        else:
            joined.append((first, last))
    return joined


def scan_texts(texts: list[str], items: tuple[tuple[str | None, str], ...], window: int = WINDOW_WORDS) -> dict:
    """What ``RESULTS`` lists, for each text."""
    automaton, numbers = _automaton(items, window)
    out: dict[str, list] = {name: [] for name in ("n_words", "n_hit", "n_items", "item_ids", "spans")}
    for text in texts:
        text_words = words(text)
        found: set[str | None] = set()
        stretches = []
        if len(automaton) and text_words:
            for last, (length, ids) in automaton.iter(tuple(map(numbers.get, text_words, repeat(0)))):
                stretches.append((last - length + 1, last))
                found |= ids
        hit = _merged(stretches)
        offsets = [match.span() for match in WORD.finditer(text)] if hit else []
        named = sorted(item_id for item_id in found if item_id is not None)
        out["n_words"].append(len(text_words))
        out["n_hit"].append(sum(last - first + 1 for first, last in hit))
        out["n_items"].append(len(named))
        out["item_ids"].append(named)
        out["spans"].append(
            [
                {"first_word": first, "last_word": last, "start": offsets[first][0], "stop": offsets[last][1]}
                for first, last in hit
            ]
        )
    return out


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, carry: list[str] | None = None, window: int = WINDOW_WORDS
) -> DataFrame:
    """Add the columns of ``RESULTS`` to every document (``text``), given items (``item_id, text``)."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // AUTOMATON_BYTES
    if parts == 1:
        return _scan(docs, items, carry, window)

    names = [name for name in (carry or docs.columns) if name not in ("n_words", "n_hit", "n_items", "item_ids", "spans")]
    carried = docs.select(*names, F.col("text").alias("_text"), F.array().cast(_SPANS).alias("_spans"), F.array().cast("array<string>").alias("_ids"))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        scanned = _scan(carried.withColumn("text", F.col("_text")), own, [*names, "_text", "_spans", "_ids"], window)
        carried = stored(
            scanned.withColumn("_spans", F.concat("_spans", "spans")).withColumn("_ids", F.array_union("_ids", "item_ids"))
        )
    return carried.select(*names, "n_words", *_joined_spans())


_SPANS = "array<struct<first_word: long, last_word: long, start: long, stop: long>>"


def _joined_spans() -> list:
    """Counts, ids and stretches after several scans, overlapping stretches joined."""
    joined = F.expr(
        f"""aggregate(array_sort(_spans), cast(array() AS {_SPANS}), (done, s) -> CASE
              WHEN size(done) > 0 AND s.first_word <= element_at(done, -1).last_word + 1
              THEN concat(slice(done, 1, size(done) - 1), array(named_struct(
                     'first_word', element_at(done, -1).first_word,
                     'last_word', greatest(element_at(done, -1).last_word, s.last_word),
                     'start', element_at(done, -1).start,
                     'stop', greatest(element_at(done, -1).stop, s.stop))))
              ELSE concat(done, array(s)) END)"""
    )
    hit = F.aggregate(joined, F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return [
        hit.alias("n_hit"),
        F.size("_ids").cast("long").alias("n_items"),
        F.array_sort("_ids").alias("item_ids"),
        joined.alias("spans"),
    ]


def _scan(docs: DataFrame, items: DataFrame, carry: list[str] | None, window: int) -> DataFrame:
    """One pass with one automaton; the number of bytes in ``items`` is bounded by the caller."""
    listed = tuple(sorted(((row["item_id"], row["text"]) for row in items.collect()), key=repr))
    return with_text_results(docs, RESULTS, lambda texts: scan_texts(texts, listed, window), carry=carry)


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), carry=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with the columns they came with, whatever those are named."""
    given = docs.select("text", F.struct(*docs.columns).alias("_doc"))
    return find_contamination(given, benchmark, carry=["_doc"]).where("n_hit = 0").select("_doc.*")

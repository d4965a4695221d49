"""Token ids on disk, compressed by grammar and readable at random.

Documents are encoded in order of doc_id and packed into blocks. Each block is
compressed by Re-Pair: the most frequent pairs of neighbouring symbols are
replaced by new symbols, again and again. A block stores the rules, how many
ids each new symbol stands for, and the remaining sequence; with those lengths
any stretch of ids can be found and expanded without decoding the rest.

The file format is a Parquet dataset with one row per block, so it is written
by atomic commits, lies in any store Spark can reach, and survives lost tasks:

    part, block        position in document order
    n_tokens           ids in the block
    doc_ids, doc_ends  the documents and where each ends, in ids
    rules              pairs (left, right), the k-th defining symbol first_symbol + k
    lengths            ids that each rule stands for
    sequence           the compressed ids
    first_symbol, width  the first new symbol; bytes per symbol (2 or 4)

Defined results: a null text counts as empty and is stored as its end id alone;
documents that share an id follow each other in order of text; a null doc_id
sorts first. A document is never split over blocks.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.texts import chunks
from trialscope.session import new_run_folder

BLOCK_TOKENS = 1_000_000
END_ID = 2
PAIRS_PER_ROUND = 3000
LEAST_COUNT = 8
# Pieces of text whose ids a task remembers; the table is emptied when it grows beyond this.
REMEMBERED_PIECES = 500_000
# Characters encoded at a time, so that each piece is looked up once for many places.
ENCODED_CHARS = 4_000_000
# Latin letters, digits and marks that no tokenizer gives a meaning of their own, and the runs in words of them.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"""!"#$%&()*+,\-./:;=?@"""
PLAIN_WORD = re.compile(f"[{_LETTERS}0-9{_MARKS}]+")
PLAIN_RUN = re.compile(f"[{_LETTERS}]+|[0-9]|[{_MARKS}]+")
# What a byte of UTF-8 text belongs to.
SPACE, LETTER, DIGIT, MARK, OTHER = range(5)

BLOCK_SCHEMA = (
    "part int, block int, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    "rules binary, lengths binary, sequence binary, first_symbol long, width int"
)


class _Spellings:
    """Stretches of ids, to be written out in any order."""

    def __init__(self, stretches: list[bytes]):
        self.ids = np.frombuffer(b"".join(stretches), "<u4")
        self.sizes = np.fromiter(map(len, stretches), np.int64, len(stretches)) // 4
        self.ends = np.cumsum(self.sizes)

    def write(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered stretches one after another, and where each stretch ends."""
        sizes = self.sizes[which]
        ends = np.cumsum(sizes)
        shift = (self.ends[which] - ends).repeat(sizes)
        return self.ids[shift + np.arange(len(shift))], ends


class Encoder:
    """Encodes texts with a tokenizer file, remembering the ids of their pieces.

    Where the tokenizer drops white space, the ids of a text are those of its
    words in a row. Where it also splits words into runs of letters, digits and
    runs of marks, these are the pieces; words with any other character are pieces as
    a whole. Texts are cut by array operations, and each distinct piece is encoded once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.by_word = self._ids(" a \n b ") == self._ids("a") + self._ids("b")
        self.written = self._written_letters() if self.by_word else {}
        self.model = self.tokenizer.model
        self.kinds = self._byte_kinds()
        self.pieces: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's model is given for a text."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _written_letters(self) -> dict[int, str]:
        """How the model is given each plain character; empty if words don't split into plain runs."""
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        if self.tokenizer.pre_tokenizer is None or any(map(PLAIN_WORD.fullmatch, special.split())):
            return {}
        characters = [chr(code) for code in range(33, 256) if PLAIN_WORD.fullmatch(chr(code))]
        written = {ord(one): "".join(self._pieces(one)) for one in characters}
        letters = "".join(one for one in characters if one.isalpha())
        marks = "".join(one for one in characters if not one.isalnum())
        sample = f"{letters}{marks}12{marks[::-1]}3{letters[::-1]}4"
        return written if self._pieces(sample) == [run.translate(written) for run in PLAIN_RUN.findall(sample)] else {}

    def _byte_kinds(self) -> np.ndarray:
        """The kind of each byte. Plain letters beyond ASCII are written as 0xC3 and a byte from 0x80 to 0xBF."""
        kinds = np.full(256, OTHER, np.uint8)
        kinds[[ord(" "), ord("\n")]] = SPACE
        for code in self.written:
            if code < 128:
                kinds[code] = LETTER if chr(code).isalpha() else DIGIT if chr(code).isdigit() else MARK
        if self.written:
            kinds[0x80:0xC0] = kinds[0xC3] = LETTER
        return kinds

    def _piece_starts(self, data: np.ndarray) -> np.ndarray:
        """Where the pieces of UTF-8 text begin, white space included."""
        kinds = self.kinds[data]
        # The signs for times and divided by lie among the letters.
        kinds[1:][(data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))] = OTHER
        begins = np.ones(len(data), bool)
        begins[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        others = np.flatnonzero(kinds == OTHER)
        if len(others):
            space = kinds == SPACE
            edges = np.flatnonzero(np.concatenate(([True], space[1:] != space[:-1], [True])))
            whole = np.unique(np.searchsorted(edges, others, "right"))
            inside = np.zeros(len(data) + 1, np.int8)
            inside[edges[whole - 1] + 1] += 1
            inside[edges[whole]] -= 1
            begins &= np.cumsum(inside[:-1], dtype=np.int8) == 0
        return np.flatnonzero(begins)

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces; runs go straight to the tokenizer's model."""
        runs = list(filter(PLAIN_RUN.fullmatch, pieces)) if self.written else []
        if runs:
            tokens = map(self.model.tokenize, " ".join(runs).translate(self.written).split(" "))
            found = [[token.id for token in one] for one in tokens]
            ids = np.fromiter(itertools.chain.from_iterable(found), "<u4").tobytes()
            stops = itertools.accumulate((4 * len(one) for one in found), initial=0)
            self.pieces.update(zip(runs, [ids[start:stop] for start, stop in itertools.pairwise(stops)], strict=True))
        for piece in pieces:
            if piece not in self.pieces:
                self.pieces[piece] = self._ids(piece) if piece.strip(" \n") else b""

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(one.ids, "<u4").tobytes() for one in found]
        if not texts:
            return []
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        lines = [text.encode() + b"\n" for text in texts]
        data = b"".join(lines)
        starts = self._piece_starts(np.frombuffer(data, np.uint8))
        offsets = np.append(starts, len(data))
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([piece for piece in distinct if piece not in self.pieces])
        known = [self.pieces[piece] for piece in distinct]
        ids, ends = _Spellings(known).write(pieces.indices.to_numpy())
        # A text ends in the piece that holds its last byte, which is white space and has no ids.
        last = np.searchsorted(starts, np.cumsum([len(line) for line in lines]) - 1, "right") - 1
        stops = [0, *(4 * ends[last]).tolist()]
        found = ids.tobytes()
        return [found[start:stop] for start, stop in itertools.pairwise(stops)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    return Encoder(path)


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``rules, lengths, sequence`` of a Re-Pair grammar for ``ids``, all below ``first_symbol``.

    Each round replaces the most frequent pairs at once instead of one alone;
    where two chosen pairs overlap, the first is replaced. Rounds go on until no
    pair occurs ``LEAST_COUNT`` times.
    """
    sequence = ids.astype(np.uint32)
    lengths = np.ones(first_symbol, np.uint32)
    rules = np.empty((0, 2), np.uint32)
    # Pairs of old symbols can only be frequent if they were so before; the rest isn't counted again.
    newest, frequent = 0, np.zeros(1 << 20, bool)
    while len(sequence) >= 2 * LEAST_COUNT:
        pairs = (sequence[:-1].astype(np.uint64) << np.uint64(32)) | sequence[1:]
        hashed = _hashed(pairs)
        is_new = sequence >= newest
        ordered = np.sort(pairs[is_new[:-1] | is_new[1:] | frequent[hashed]])
        if not len(ordered):
            break
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        counts = np.diff(np.append(starts, len(ordered)))
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(often):
            break
        newest = len(lengths)
        frequent[:] = False
        frequent[_hashed(ordered[starts[often]])] = True
        often = often[np.argsort(-counts[often], kind="stable")[:PAIRS_PER_ROUND]]
        chosen = ordered[starts[often]]
        # A table of 2^16 places finds a pair's symbol; of pairs that share a place the most frequent keeps it.
        places = _hashed(chosen) >> 4
        _, own = np.unique(places, return_index=True)
        chosen, places = chosen[own], places[own]
        table = np.full(1 << 16, np.iinfo(np.uint64).max, np.uint64)
        table[places] = chosen
        symbols = np.zeros(1 << 16, np.uint32)
        symbols[places] = len(lengths) + np.arange(len(chosen), dtype=np.uint32)
        at = hashed >> 4
        match = table[at] == pairs
        index = np.arange(len(match))
        before = np.maximum.accumulate(np.where(match, -1, index))
        match &= ((index - before) & 1).astype(bool)
        sequence[:-1][match] = symbols[at[match]]
        keep = np.ones(len(sequence), bool)
        keep[1:] = ~match
        sequence = sequence[keep]
        new = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        lengths = np.concatenate([lengths, lengths[new[:, 0]] + lengths[new[:, 1]]])
        rules = np.concatenate([rules, new])
    return rules, lengths[first_symbol:], sequence


def _hashed(pairs: np.ndarray) -> np.ndarray:
    """A number of 20 bits for each pair."""
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).view(np.int64)


class BlockReader:
    """Reads the ids of one stored block, whole or in part."""

    def __init__(self, rules: bytes, lengths: bytes, sequence: bytes, first_symbol: int, width: int):
        kind = f"<u{width}"
        self.first = first_symbol
        self.rules = np.frombuffer(rules, kind).reshape(-1, 2).tolist()
        self.sequence = np.frombuffer(sequence, kind).astype(np.int64)
        self.rule_lengths = np.frombuffer(lengths, "<u4")
        expansions = list(_terminals(first_symbol))
        for left, right in self.rules:
            expansions.append(expansions[left] + expansions[right])
        self.expansions = _Spellings(expansions)

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block; only the symbols that cover them are expanded."""
        first, last, skipped = 0, len(self.sequence), 0
        if start or stop is not None:
            lengths = np.concatenate([np.ones(self.first, np.uint32), self.rule_lengths])
            ends = np.cumsum(lengths[self.sequence], dtype=np.int64)
            first = int(np.searchsorted(ends, start, "right"))
            last = len(ends) if stop is None else min(len(ends), int(np.searchsorted(ends, stop, "left")) + 1)
            skipped = int(ends[first - 1]) if first else 0
        ids, _ = self.expansions.write(self.sequence[first:last])
        return ids[start - skipped : None if stop is None else max(stop, start) - skipped]


@lru_cache(maxsize=2)
def _terminals(n: int) -> tuple[bytes, ...]:
    data = np.arange(n, dtype="<u4").tobytes()
    return tuple(data[at : at + 4] for at in range(0, len(data), 4))


def _stored(part: int, block: int, doc_ids: list, encoded: list[bytes], first_symbol: int) -> dict:
    ids = np.frombuffer(b"".join(encoded), "<u4")
    rules, lengths, sequence = compress(ids, first_symbol)
    width = 2 if first_symbol + len(rules) <= 1 << 16 else 4
    return {
        "part": part,
        "block": block,
        "n_tokens": len(ids),
        "doc_ids": doc_ids,
        "doc_ends": np.cumsum([len(one) // 4 for one in encoded]).tolist(),
        "rules": rules.astype(f"<u{width}").tobytes(),
        "lengths": lengths.astype("<u4").tobytes(),
        "sequence": sequence.astype(f"<u{width}").tobytes(),
        "first_symbol": first_symbol,
        "width": width,
    }


def write_token_blocks(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Encode every whole text (``doc_id, text``), append ``end_id``, and write the blocks under ``folder``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        one = encoder(tokenizer)
        first_symbol = max(one.vocabulary, end_id + 1)
        ids: list = []
        encoded: list[bytes] = []
        held = 0
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, stop in chunks(texts, ENCODED_CHARS):
                for doc_id, data in zip(doc_ids[start:stop], one.encode(texts[start:stop]), strict=True):
                    ids.append(doc_id)
                    encoded.append(data + end)
                    held += len(data) // 4 + 1
                    if held >= block_tokens:
                        yield pa.RecordBatch.from_pylist([_stored(part, block, ids, encoded, first_symbol)], schema)
                        ids, encoded, held, block = [], [], 0, block + 1
        if ids:
            yield pa.RecordBatch.from_pylist([_stored(part, block, ids, encoded, first_symbol)], schema)

    (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(blocks, BLOCK_SCHEMA)
        .write.parquet(folder)
    )


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the blocks.

    ``start`` counts the ids of all documents before it. The prefix sum runs
    within each part; only one total per part is summed across parts.
    """
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(folder)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                reader = BlockReader(*(row[name] for name in ("rules", "lengths", "sequence", "first_symbol", "width")))
                data = memoryview(reader.read().tobytes())
                ends = row["doc_ends"]
                starts = [0, *ends[:-1]]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * n, pa.int32()),
                        pa.array([row["block"]] * n, pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array([end - start for start, end in zip(starts, ends, strict=True)], pa.int64()),
                        pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                    ],
                    names=["part", "block", "doc_id", "at", "n_tokens", "ids_crc32"],
                )

    read = stored.mapInArrow(documents, "part int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    part_starts = parts.select("part", F.sum("ids").over(before.orderBy("part")).alias("part_start"))
    block_starts = stored.select(
        "part", "block", F.sum("n_tokens").over(before.partitionBy("part").orderBy("block")).alias("block_start")
    )
    offsets = block_starts.join(part_starts, "part").select(
        "part",
        "block",
        (F.coalesce("part_start", F.lit(0)) + F.coalesce("block_start", F.lit(0))).alias("offset"),
    )
    return read.join(offsets, ["part", "block"]).select(
        "doc_id", (F.col("offset") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_index(docs: DataFrame, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token blocks and return what the files hold for each document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = folder or new_run_folder(docs.sparkSession, "token_blocks")
    write_token_blocks(docs, tokenizer, folder)
    return read_token_index(docs.sparkSession, folder)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids, written as token blocks and read back."""
    return token_index(spark.read.parquet(f"{tables_dir}/documents.parquet"))

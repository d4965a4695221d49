"""Each corpus operator against a brute-force version, over small rows that hold odd cases.

All texts, URLs and chat turns here are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from trialscope.llm import chat_format, decontaminate, exact_dedup, license_scan, mixing, near_dedup, token_blocks
from trialscope.llm import token_counts, toxicity, url_filter

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, buckets string, copies string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeéö", k=rng.randint(2, 6))) for _ in range(words)]


def frame(spark, texts: list[tuple], schema: str = DOCS):
    """Documents with extra columns whose names are those of intermediate results."""
    rows = [(doc_id, text, "en", source, None, "x", "y", None) for doc_id, text, source in texts]
    return spark.createDataFrame(rows, schema)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base = prose(1, 120)
    rows = [(1, " ".join(base), "b"), (2, " ".join(base).upper(), "b"), (3, " ".join(base[:-2]), "a")]
    # Near copies of one text, each with its own edits: some are similar to each other, some aren't.
    for doc_id in range(10, 40):
        rng, edited = random.Random(doc_id), list(base)
        for _ in range(doc_id % 4):
            edited[rng.randrange(len(edited))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(edited), "b"))
    rows += [(50, None, None), (51, "", "a"), (52, "?!", "c"), (None, "no id", "c"), (53, "one", None), (54, "one", "c")]
    rows += [(60, " ".join(prose(2, 30_000)), "a"), (61, "la " * 400, "c"), (62, "la " * 399, "c"), (63, "la " * 200, "c")]
    return rows + [(1, " ".join(base), "b"), (60, "other text, same id", "a")]


def test_conversations_read_back_exactly(spark):
    marked = r"</s> <\/s> [INST] [\\INST] <|im_start|>user <<SYS>> <|im_end|>" + "\n"
    events = [
        (1, 2, "message", "assistant", "Hel"), (1, 3, "delta", "assistant", "lo"), (1, 1, "message", "user", marked),
        (1, 4, "message", "assistant", "wrong"), (1, 5, "regenerate", "assistant", ""), (1, 6, "delta", None, marked),
        (2, 1, "message", "user", "typo"), (2, 2, "edit", "user", "mended"), (2, 3, None, None, None),
        (None, 1, "delta", "a<b\n", "opens by itself"),
    ]
    rows = spark.createDataFrame(events, "conv_id int, seq int, kind string, role string, text string")
    formatted = chat_format.format_conversations(rows).select(
        "conv_id", chat_format.read_turns("formatted").alias("turns"), chat_format.read_learned_text("segments").alias("learned"), "formatted"
    )
    found = {row["conv_id"]: row for row in formatted.collect()}
    turns = {conv_id: [tuple(turn) for turn in row["turns"]] for conv_id, row in found.items()}
    assert turns == {
        1: [("user", marked), ("assistant", "Hello"), ("assistant", marked)],
        2: [("user", "mended"), ("", "")],
        None: [("a<b\n", "opens by itself")],
    }
    assert found[1]["learned"] == "Hello" + marked
    assert found[1]["formatted"].count(chat_format.TURN_START) == 3
    assert chat_format.format_conversations(rows.limit(0)).count() == 0


def test_url_rules_match_a_scan_of_all_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("a.b", "", "block"),
             ("a.b", "", "allow"), (None, "/", "block")]
    urls = [None, "", "no scheme", "http://", "http://EXAMPLE.net/en/x?q", "http://a.EXAMPLE.net/en/", "ftp://net/", "x://net",
            "http://notexample.net/en/", "http://a.b", "http://c.a.b/p#f", "http://xa.b/", "http://a.b.c/://net/", "http://example.net/en/"]
    rows = spark.createDataFrame([(at, url, "old") for at, url in enumerate([*urls, urls[4]])], "page_id int, url string, host string")
    rule_rows = spark.createDataFrame(rules, "host string, path string, verdict string")

    def expected(url):
        match = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2])
        host, path = match[1].translate(LOWER), match[2]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(rows, rule_rows).collect()}
    assert got == {at: expected(url) for at, url in enumerate([*urls, urls[4]])}
    assert {r["verdict"] for r in url_filter.judge_urls(rows, rule_rows.limit(0)).collect()} == {"allow"}


def test_licenses_are_found_anywhere_in_a_text(spark):
    notice = license_scan.NOTICES[1][1]
    filler = " ".join(prose(3, 3000))
    most = " ".join(notice.split()[:-2])
    rows = [(1, notice, "a"), (2, f"{filler} {notice.upper()} {filler}", "a"), (3, filler, "a"), (4, None, "a"),
            (5, " ".join(notice.split()[:9]), "a"), (6, f"{most} {filler} Licensed under CC BY-NC 4.0.", "a")]
    found = {r["doc_id"]: [one["license"] for one in r["licenses"]] for r in license_scan.find_licenses(frame(spark, rows)).collect()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["CC-BY-NC-4.0", "MIT"]}
    assert license_scan.find_licenses(frame(spark, rows), []).where("size(licenses) > 0").count() == 0


def test_license_tags_are_read_as_they_stand(spark):
    rows = [
        (1, "# SPDX-License-Identifier: Apache-2.0\n# SPDX-License-Identifier: MIT.\nx = 1 /* SPDX-License-Identifier: MIT */"),
        (2, "// SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR MIT or so"), (3, None), (4, "SPDX-License-Identifier: "),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", license_scan.license_tags(F.col("text")).alias("tags")).collect()
    assert {row["doc_id"]: row["tags"] for row in found} == {
        1: ["Apache-2.0", "MIT"], 2: ["(GPL-2.0+ WITH Classpath-exception-2.0) OR MIT"], 3: [], 4: []
    }


def test_similar_licenses_are_told_apart():
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
              "option) any later version.")
    whole = dict(license_scan.whole_licenses())
    cases = {header.format("General", 2): "GPL-2.0-or-later", header.format("General", 3): "GPL-3.0-or-later",
             header.format("Lesser General", "2.1"): "LGPL-2.1-or-later", "It is licensed under the MIT License, see there.": "MIT",
             **{f"Some words before. {text} And after.": name for name, text in whole.items()}}
    scan = license_scan.Notices(license_scan.NOTICES + license_scan.whole_licenses())
    found = scan(list(cases))["licenses"]
    assert [[one["license"] for one in each] for each in found] == [[name] for name in cases.values()]
    both = scan([f"{whole['MIT']} {' '.join(prose(4, 300))} {whole['BSD-2-Clause']}"])["licenses"][0]
    assert [one["license"] for one in both] == ["BSD-2-Clause", "MIT"]


def test_notices_of_any_length_are_checked_whole():
    # An invented license, longer than any real one, and texts that hold nine or seven tenths of it.
    words = prose(8, 20_000)
    scan = license_scan.Notices([("long", " ".join(words)), ("short", " ".join(words[:9]))])
    filler = " ".join(prose(9, 5000))
    found = scan([filler, f"{filler} {' '.join(words[2000:])} {filler}", " ".join(words[6000:])])
    assert [[one["license"] for one in each] for each in found["licenses"]] == [[], ["long"], []]


def test_mix_reaches_its_targets(spark, texts):
    docs = frame(spark, texts)
    sizes = mixing.document_sizes(docs)
    mixed = mixing.mix(sizes, mixing.shared_targets(sizes)).collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text, _ in texts]
    assert Counter((r["doc_id"], r["size"]) for r in mixed) == Counter(
        (doc_id, size) for (doc_id, _, _), size in zip(texts, words, strict=True)
    )
    taken, targets = Counter(), {}
    for row in mixed:
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[row["source_size"]] += row["taken"]
        targets[row["source_size"]] = row["target"]
    assert taken == {size: round(target) for size, target in targets.items()}
    assert sum(targets.values()) == pytest.approx(min(sum(words), 3 * sum(targets)))
    again = mixing.mix(sizes, mixing.shared_targets(sizes)).collect()
    assert Counter(map(tuple, mixed)) == Counter(map(tuple, again))
    kept = mixing.mixed_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == {doc_id for doc_id, _, _ in texts}
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_mixed_blocks_hold_the_texts_of_their_shards(spark, texts):
    docs = frame(spark, [*texts, (80, "  odd\t white\n\nspace " * 700, "a")])
    sizes = mixing.document_sizes(docs)
    targets = mixing.shared_targets(sizes)
    blocks = mixing.mixed_blocks(docs, targets, shard_words=10_000).collect()
    assert len({r["shard"] for r in blocks}) > 1
    assert len({(r["source"], r["slot"]) for r in blocks}) == len(blocks)
    originals = defaultdict(list)
    for row in docs.collect():
        originals[row["doc_id"]].append(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
    taken = Counter()
    for row in blocks:
        assert row["words"] == sum(one["words"] for one in row["passages"]) <= mixing.BLOCK_WORDS
        for one in row["passages"]:
            words = re.findall(r"[^\x20\x09-\x0D]+", one["text"])
            first = one["first_word"]
            assert len(words) == one["words"] and words in [text[first : first + len(words)] for text in originals[one["doc_id"]]]
            taken[one["doc_id"]] += len(words)
    counted = Counter()
    for row in mixing.mix(sizes, targets).collect():
        counted[row["doc_id"]] += row["taken"]
    assert +taken == +counted


def test_block_order_is_a_permutation():
    for n in (1, 2, 3, 100, 4097):
        index, size, seed = np.arange(n), np.full(n, n), np.full(n, 7 * n)
        there = mixing.permuted(index, size, seed)
        assert sorted(there.tolist()) == index.tolist()
        assert mixing.permuted(there, size, seed, inverse=True).tolist() == index.tolist()


def test_tokens_are_counted_across_blocks(spark):
    files = {"a": [5, 0, 0, 7, 8, 9, 1, 1, 0, 4], "b": [0], "c": [3, 3, 3, 3, 3, 3, 3]}
    rows = []
    for name, ids in files.items():
        data = np.array(ids, "<u2").tobytes()
        rows += [(name, at // 6, data[at : at + 6]) for at in range(0, len(data), 6)]
    counted = token_counts.count_tokens(spark.createDataFrame(rows, "file string, block int, data binary"), 0, id_bytes=2)
    expected = []
    for name, ids in files.items():
        start = 0
        for number, end in enumerate([at + 1 for at, one in enumerate(ids) if one == 0] + [len(ids)]):
            if end > start:
                expected.append((name, number, start, end - start, ids[end - 1] == 0))
            start = end
    assert sorted(map(tuple, counted.collect())) == sorted(expected)


def test_token_files_may_be_larger_than_a_value(spark, scratch):
    folder = os.path.join(scratch, "large token files")
    os.makedirs(folder)
    for name, zeros in (("a", 2**30 + 5), ("b", 3)):
        with open(f"{folder}/{name}", "wb") as file:
            file.seek(2 * zeros)  # leaves a hole that reads as zeros and takes no space
            file.write(np.array([7, 1, 7], "<u2").tobytes())
    blocks = token_counts.read_token_files(spark, folder)
    found = {(r["file"][-1], r["start"], r["n_tokens"], r["complete"]) for r in token_counts.count_tokens(blocks, 7, id_bytes=2).collect()}
    assert found == {("a", 0, 2**30 + 6, True), ("a", 2**30 + 6, 2, True), ("b", 0, 4, True), ("b", 4, 2, True)}


def test_exact_duplicates_and_later_batches(spark, texts):
    table = f"digests_{uuid.uuid4().hex[:8]}"
    groups = defaultdict(list)
    for doc_id, text, _ in texts:
        groups[(text or "").translate(LOWER)].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((one for one in ids if one is not None), default=None)
        left = [*ids]
        left.remove(keep)
        expected.update([(keep, keep, len(ids), True, sha(text)), *((one, keep, len(ids), False, sha(text)) for one in left)])
    assert Counter(map(tuple, exact_dedup.deduplicate(frame(spark, texts), table).collect())) == expected
    later = exact_dedup.deduplicate(frame(spark, [(900, "ONE", "a"), (901, "new", "a")]), table).collect()
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in later} == {(900, 54, False), (901, 901, True)}


def test_near_duplicate_classes_match_all_pairs(spark, texts):
    shingles = []
    for _, text, _ in texts:
        words = WORD.findall((text or "").translate(LOWER))
        shingles.append(Counter(tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))) if words else Counter())
    root = list(range(len(texts)))

    def find(at: int) -> int:
        while root[at] != at:
            at = root[at]
        return at

    for one in range(len(texts)):
        for other in range(one):
            both, either = (shingles[one] & shingles[other]).total(), (shingles[one] | shingles[other]).total()
            if both >= near_dedup.SIMILARITY * either:
                root[find(one)] = find(other)
    classes = defaultdict(list)
    for at, (doc_id, _, _) in enumerate(texts):
        classes[find(at)].append(doc_id)
    expected = Counter()
    for ids in classes.values():
        first = None if None in ids else min(ids)
        expected.update((doc_id, first, len(ids)) for doc_id in ids)
    docs = frame(spark, texts)
    found = Counter()
    for row in near_dedup.near_duplicates(docs).collect():
        found[row["doc_id"], row["class_id"], row["class_size"]] += row["copies"]
    assert found == expected
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(classes)
    assert near_dedup.without_near_duplicates(docs.limit(0)).count() == 0


def test_toxicity_separates_held_out_documents(spark):
    # Invented insults; each toxic text holds a few of them.
    rows, labels = [], []
    for doc_id in range(600):
        words, toxic = prose(1000 + doc_id, 60), doc_id % 3 == 0
        if toxic:
            words[10:10] = random.Random(doc_id).sample(["zorgle", "blimpkin", "snarfhead", "grubwit"], 2)
        rows.append((doc_id, " ".join(words), "a"))
        labels.append((doc_id, int(toxic)))
    labels += [(None, 1), (3, None), (5000, 1)]
    docs = frame(spark, [*rows, (700, None, "a"), (701, "", "a"), (702, "fine " * 20_000 + "zorgle blimpkin", "a")])
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labelled)).collect()
    score = {row["doc_id"]: row["score"] for row in scored}
    held = {row["doc_id"] for row in docs.where(toxicity.held_out(docs["doc_id"])).collect()}
    assert held == {doc_id for doc_id in score if zlib.crc32(str(doc_id).encode()) % 3 == 1}
    assert all((score[doc_id] >= toxicity.REJECTED) == (doc_id % 3 == 0) for doc_id in held if doc_id < 600)
    assert score[700] == score[701] < toxicity.REJECTED <= score[702]
    spans = next(row for row in scored if row["doc_id"] == 702)["spans"]
    assert "zorgle" in ("fine " * 20_000 + "zorgle blimpkin")[spans[0]["start"] : spans[0]["stop"]]
    kept = toxicity.without_toxic(docs, labelled)
    assert kept.columns == docs.columns and 0 not in {row["doc_id"] for row in kept.collect()}
    assert toxicity.without_toxic(docs, labelled.limit(0)).count() == len(scored)


def test_offsets_hold_where_lower_case_is_longer():
    # An invented insult. In lower case, the first letter of the city is two characters.
    tagger = toxicity.Tagger({"zorgle": 20.0}, bias=-5.0, document=(-3.0, 6.0, 0.0))
    text = "İstanbul, you ZORGLE İİ"
    found = toxicity.Scorer(tagger)([text])
    assert [text[span["start"] : span["stop"]] for span in found["spans"][0]] == ["ZORGLE"]


def test_forward_backward_matches_enumeration():
    scores, steps = np.array([0.5, -1.0, 2.0, 0.3]), (0.1, -0.4, 0.2, 0.9)
    total, on = 0.0, np.zeros(4)
    for tags in np.ndindex(2, 2, 2, 2):
        weight = np.exp(np.dot(scores, tags) + sum(steps[2 * a + b] for a, b in zip(tags, tags[1:], strict=False)))
        total += weight
        on += weight * np.array(tags)
    probability = toxicity.passes(np.tile(scores, 2), np.array([4, 0, 4]), steps)[2]
    assert np.allclose(probability, np.tile(on / total, 2))


@pytest.mark.parametrize("automaton_bytes", [decontaminate.AUTOMATON_BYTES, 200])
def test_benchmark_passages_match_a_window_search(spark, monkeypatch, automaton_bytes):
    monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", automaton_bytes)
    long, other = prose(5, 25), prose(6, 12)
    items = [("q1", " ".join(long)), ("q2", "Two words"), ("q10", " ".join(other)), ("q3", " ".join(other)), ("q4", None), ("q5", "?"), (None, "no name")]
    passage = "-".join(long[3:16]).translate(UPPER)
    texts = [(1, f"{' '.join(prose(7, 9000))} {passage} end", "a"), (2, "two, WORDS two words", "a"), (3, " ".join(long[:9]), "a"),
             (4, None, "a"), (5, "", "a"), (6, " ".join(other) + " no name", "a"), (6, " ".join(other) + " no name", "a")]
    windows = defaultdict(set)
    for item_id, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        for at in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[at : at + 10])].add(item_id)
    expected = Counter()
    for doc_id, text, _ in texts:
        words = WORD.findall((text or "").translate(LOWER))
        hit, ids = set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= {*range(at, at + len(window))}
                    ids |= names
        expected[doc_id, len(words), len(hit), tuple(sorted(ids - {None}))] += 1
    docs, benchmark = frame(spark, texts), spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.find_contamination(docs, benchmark).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in found) == expected
    span = next(r for r in found if r["doc_id"] == 1)["spans"][0]
    assert texts[0][1][span["start"] : span["stop"]].startswith(passage[: len(passage) // 2])
    clean = decontaminate.without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 5]


def test_token_blocks_return_the_tokenizers_ids(spark, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [*texts, (70, "a~b ~ ~~\tc\u00a0d\x00e\r\n<|endoftext|> don't  123", "a")]
    expected, start = [], 0
    for doc_id, text in sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert Counter(map(tuple, token_blocks.token_index(frame(spark, rows)).collect())) == Counter(expected)
    assert token_blocks.token_index(frame(spark, rows).limit(0)).count() == 0


def test_runs_shared_by_new_words_are_encoded_once():
    one = token_blocks.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert one.encode(["vale,mar vale;mar\nvale×mar", "", " mar,vale"])[1] == b""
    # A word with any other character is a piece of its own.
    assert {piece for piece, ids in one.pieces.items() if ids} == {"vale", "mar", ",", ";", "vale×mar"}


def test_words_made_of_known_runs_have_the_tokenizers_ids():
    files = sorted(one for one in os.listdir(os.environ["TOKENIZER_DIR"]) if one.endswith(".json"))
    words = ["Word", "word,", "WORD", "don't", "I'LL", "a1b22", "x--y?!", "ÑRRUE.HLOA!!", "Über", "u\u0308ber", "İstanbul", "ΟΔΟΣ", "ß", "×", "",
             "<|endoftext|>", "<|ENDOFTEXT|>", "a|b", "\t", "tab\tbed", "\u00a0", "日本語", "a\u0301", "...", "#1", "½", "e\r", "\x00", "it's,", "''", "`"]
    random = np.random.default_rng(5)
    texts = [" ".join(random.choice(words, 40)) for _ in range(60)] + ["\n".join(words), "".join(words), *words]
    for file in files:
        one = token_blocks.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], file))
        expected = [np.array(one.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
        assert one.encode(texts) == expected, file


def test_long_repeated_passages_become_few_symbols():
    ids = np.tile(np.random.default_rng(5).permutation(1000).astype("<u4"), 64)
    rules, lengths, sequence = token_blocks.compress(ids, 1000)
    assert len(sequence) < 1000 and lengths.max() > 32
    stored = [part.astype("<u4").tobytes() for part in (rules, lengths, sequence)]
    assert np.array_equal(token_blocks.BlockReader(*stored, 1000, 4).read(), ids)


def test_any_stretch_of_a_compressed_block_can_be_read():
    ids = np.random.default_rng(4).zipf(1.3, 40_000).clip(max=999).astype("<u4")
    rules, lengths, sequence = token_blocks.compress(ids, 1000)
    assert len(rules) and len(sequence) < len(ids)
    reader = token_blocks.BlockReader(
        rules.astype("<u4").tobytes(), lengths.astype("<u4").tobytes(), sequence.astype("<u4").tobytes(), 1000, 4
    )
    assert np.array_equal(reader.read(), ids)
    for start, stop in ((0, 1), (17, 17), (12_345, 23_456), (39_999, None)):
        assert np.array_equal(reader.read(start, stop), ids[start:stop])

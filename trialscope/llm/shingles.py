"""Multisets of word shingles, and their weighted-Jaccard signatures, for many texts at a time."""

from __future__ import annotations

import numpy as np

from trialscope.llm.decontaminate import _NORMAL

SHINGLE_WORDS = 5
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all normalised words, texts end to end, and the number of words per text."""
    data = [text.encode() for text in texts]
    letters = np.frombuffer(b" ".join(data).translate(_NORMAL) + b" ", np.uint8)
    inside = letters != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], np.diff(edges)[::2]
    ends_of_texts = np.cumsum([len(one) + 1 for one in data])
    counts = np.diff(np.searchsorted(starts, ends_of_texts), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    powers = np.cumprod(np.full(lengths.max(), 0x100000001B3, np.uint64))
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    return mixed(np.add.reduceat(letters[inside] * powers[place], first)), counts


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, texts end to end, and the number per text.

    A text of fewer than ``SHINGLE_WORDS`` words is one shingle; one without words has none.
    """
    words, counts = word_hashes(texts)
    sizes = np.where(counts > 0, np.maximum(1, counts - SHINGLE_WORDS + 1), 0)
    text_starts = np.cumsum(counts) - counts
    at = np.arange(sizes.sum()) + np.repeat(text_starts - (np.cumsum(sizes) - sizes), sizes)
    stops = np.repeat(text_starts + counts, sizes)
    padded = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        total = (total + np.where(at + k < stops, padded[at + k], np.uint64(0))) * np.uint64(0x100000001B3)
    return mixed(total), sizes


def _grouped(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order in which equal shingles of one text are neighbours, where each group starts, and group sizes."""
    key = mixed(hashes + text.astype(np.uint64) * _GOLD)
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.empty(0, int)
    return order, starts, np.diff(np.append(starts, len(key)))


def fingerprints(hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """16 bytes per text that are equal for equal multisets of shingles."""
    out = np.zeros((len(sizes), 2), np.uint64)
    filled = sizes > 0
    if filled.any():
        starts = (np.cumsum(sizes) - sizes)[filled]
        out[filled, 0] = np.add.reduceat(hashes, starts)
        out[filled, 1] = np.add.reduceat(mixed(hashes + _GOLD), starts)
    data = out.tobytes()
    return [data[at : at + 16] for at in range(0, len(data), 16)]


def numbered_shingles(texts: list[str]) -> list[np.ndarray]:
    """Per text a set of hashes, the k-th repeat of a shingle hashed with k.

    The overlap of two such sets is the overlap of the multisets.
    """
    hashes, sizes = shingle_hashes(texts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    order, starts, counts = _grouped(hashes, text)
    repeat = np.arange(len(order)) - np.repeat(starts, counts)
    numbered = np.empty_like(hashes)
    numbered[order] = mixed(hashes[order] + repeat.astype(np.uint64) * _GOLD)
    return np.split(numbered.view(np.int64), np.cumsum(sizes)[:-1])


def weighted_signatures(hashes: np.ndarray, sizes: np.ndarray, registers: int) -> np.ndarray:
    """BagMinHash signatures: two texts agree in a register with the probability of their weighted Jaccard similarity.

    Every shingle owns Poisson processes over the weights it can have. The
    weights are cut into stretches that double in width: 0 to 1, 1 to 2, 2 to
    4 and so on, so a shingle that occurs w times needs about log2(w) processes
    and not w. Each point has a time, a weight and a register; points above the
    shingle's own weight don't count, and a register keeps its earliest time.
    Points are drawn up to a time by which a text's registers are likely full;
    texts with an empty register draw on.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    order, starts, counts = _grouped(hashes, text)
    chosen = order[starts]
    seeds, owners = [hashes[chosen]], [text[chosen]]
    lows, widths, weights = [np.zeros(len(chosen), np.int64)], [np.ones(len(chosen), np.int64)], [counts]
    low = 1
    while (more := counts > low).any():
        seeds.append(mixed(hashes[chosen[more]] + np.uint64(low)))
        owners.append(text[chosen[more]])
        lows.append(np.full(more.sum(), low))
        widths.append(np.full(more.sum(), low))
        weights.append(counts[more])
        low *= 2
    seeds, owners, lows, widths, weights = (np.concatenate(x) for x in (seeds, owners, lows, widths, weights))

    times = np.full(len(sizes) * registers, np.inf)
    until = registers * (np.log(registers) + 3) / np.maximum(sizes, 1)
    unfinished = sizes > 0
    while unfinished.any():
        own = unfinished[owners]
        _draw(times, registers, until, *(x[own] for x in (seeds, owners, lows, widths, weights)))
        unfinished &= np.isinf(times.reshape(-1, registers)).any(1)
        until[unfinished] *= 2
    return times.reshape(-1, registers)


def _draw(times, registers, until, seeds, owners, lows, widths, weights) -> None:
    now, drawn, step = np.zeros(len(seeds)), 0, 1
    while len(seeds):
        points = np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64) * _GOLD
        random = mixed(seeds[:, None] + points)
        gaps = -np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / widths[:, None]
        at = now[:, None] + np.cumsum(gaps, 1)
        inside = at <= until[owners][:, None]
        row, column = np.nonzero(inside)
        second = mixed(random[row, column])
        weight = lows[row] + (((second >> np.uint64(32)) * widths[row].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        counts = weight < weights[row]
        register = (second & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
        place = owners[row] * registers + register.astype(np.int64)
        np.minimum.at(times, place[counts], at[row, column][counts])
        alive = inside[:, -1]
        now, drawn, step = at[alive, -1], drawn + step, min(64, 2 * step)
        seeds, owners, lows, widths, weights = (x[alive] for x in (seeds, owners, lows, widths, weights))

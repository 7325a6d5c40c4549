"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

A text's words are its runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, after A-Z are lower-cased.  A shingle is
``width`` consecutive words; a text with fewer words has its whole sequence as its
only shingle, and a text without words (or NULL) has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

U64 = np.uint64
#: Texts are hashed together until they hold this many bytes; one longer text is a batch of its own.
BATCH_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x ^= x >> U64(33)
    x *= U64(0xC4CEB9FE1A85EC53)
    x ^= x >> U64(33)
    return x


#: One value for each byte; in ``FOLDED_VALUES``, A-Z share those of a-z.
EXACT_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(0xD6E8FEB86659FD93))
FOLDED_VALUES = EXACT_VALUES.copy()
FOLDED_VALUES[ord("A"): ord("Z") + 1] = FOLDED_VALUES[ord("a"): ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        size = max(length, BATCH_BYTES + (1 << 17))
        steps = np.full(size, U64(base))
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= 4 * BATCH_BYTES:
            _powers[base] = table
    return table


def word_spans(data: np.ndarray, outside: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offset of every maximal run of bytes that ``outside`` doesn't mark."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~outside[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = FOLDED_VALUES) -> np.ndarray:
    """Hash of the bytes of each span; bytes with equal ``values`` count as the same."""
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(values[data] * _power_table(_MULTIPLIER, len(data))[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts]
    return mix(hashes + (ends - starts).astype(U64))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word of a byte array."""
    starts, ends = word_spans(data)
    return starts, span_hashes(data, starts, ends)


def text_batches(texts: Iterable[str | bytes | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, as many at a time as are hashed together."""
    batch: list[bytes] = []
    size = 0
    for text in texts:
        data = text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")
        if batch and size + len(data) > BATCH_BYTES:
            yield batch
            batch, size = [], 0
        batch.append(data)
        size += len(data) + 1
    if batch:
        yield batch


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for batch in text_batches(texts):
        lengths = np.fromiter((len(x) + 1 for x in batch), np.int64, len(batch))
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        starts, words = word_hashes(np.frombuffer(b"\n".join(batch) + b"\n", np.uint8))
        firsts = np.searchsorted(starts, bounds)
        rolled = np.zeros(len(words), U64)
        for k in range(width):
            rolled[: len(words) - k] += mix(words[k:] + U64(k + 1)) * U64(2 * k + 1)
        rolled = mix(rolled)
        for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            count = last - first
            if count >= width:
                yield np.unique(rolled[first: last - width + 1])
            elif count:
                short = U64(count)
                for k in range(count):
                    short = mix(words[first + k: first + k + 1] + short)[0]
                yield np.array([short], U64)
            else:
                yield np.zeros(0, U64)

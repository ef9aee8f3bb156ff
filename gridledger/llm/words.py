"""Words of whole batches of texts as numpy arrays: bounds, hashes, window hashes and content-chosen samples.

A word is a longest run of bytes other than space and the controls 9 to 13 (``[^\\x20\\x09-\\x0D]+``).
Everything works on the flat byte buffer of an Arrow string column, so no Python object is made for a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
HIGHEST = np.uint64(2**64 - 1)


def flat_texts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offsets of each text (one more than texts); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):  # no chunk at all
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two hashes in their order."""
    x = (left * _A + right) * _B
    return (x ^ (x >> np.uint64(32))) * _C


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each text the number of words before it (one more than texts)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    word = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(SPACE[data], out=word[:-1])
    new = np.ones(len(data) + 1, dtype=bool)  # a word may start here: after a space or at the start of a text
    np.logical_not(word[:-1], out=new[1:])
    new[offsets] = True
    starts = np.flatnonzero(word & new)
    stops = np.zeros(len(data) + 1, dtype=bool)  # a word ends before this byte
    np.logical_and(word[:-1], ~word[1:], out=stops[1:])
    cut = offsets[1:][offsets[1:] > 0]
    stops[cut] |= word[cut - 1]
    return starts, np.flatnonzero(stops), np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight at a time."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    keep = HIGHEST >> ((8 - np.minimum(left, 8)) * 8).astype(np.uint64)
    out = mix((eights[starts] & keep) + left.astype(np.uint64) * _A)
    more = np.flatnonzero(left > 8)
    at, left = starts[more] + 8, left[more] - 8
    while len(more):
        keep = HIGHEST >> ((8 - np.minimum(left, 8)) * 8).astype(np.uint64)
        out[more] = pair(out[more], eights[at] & keep)
        on = left > 8
        more, at, left = more[on], at[on] + 8, left[on] - 8
    return out


def longer(hashes: np.ndarray, length: int, more: np.ndarray) -> np.ndarray:
    """Hashes of windows of ``length`` units extended by the windows that follow them directly."""
    return pair(hashes[: max(0, len(more) - length)], more[length:])


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of ``length`` units (len(units) - length + 1 of them), by doubling shorter windows."""
    if len(units) < length:
        return np.zeros(0, np.uint64)
    out, have, power, size = None, 0, units, 1
    while True:
        if length & size:
            out = power if out is None else pair(out[: len(power) - have], power[have:])
            have += size
        if have == length:
            return out[: len(units) - length + 1]
        power = pair(power[: len(power) - size], power[size:])
        size *= 2


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def whole_windows(firsts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Whether the window of ``length`` units at each start lies within one text; ``firsts`` bounds the texts."""
    inside = np.ones(max(0, total - length + 1), dtype=bool)
    change = np.zeros(len(inside) + 1, np.int32)
    begin = np.clip(firsts[1:-1] - length + 1, 0, len(inside))
    np.add.at(change, begin, 1)
    np.add.at(change, np.clip(firsts[1:-1], 0, len(inside)), -1)
    if len(inside):
        inside &= np.cumsum(change[:-1]) == 0
    return inside


def chosen(hashes: np.ndarray, whole: np.ndarray, width: int) -> np.ndarray:
    """Starts of short windows so chosen by content alone that every long window holds one.

    ``hashes`` are those of the short windows, ``width`` of which start in a long window; ``whole`` says for
    each start of a long window whether it lies within one text. A short window is chosen if its hash is the
    smallest of a whole long window, so equal long windows hold equal chosen short windows.
    """
    if not len(whole):
        return np.zeros(0, np.int64)
    least = np.where(whole, _sliding(hashes, width, np.minimum), np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    most = _sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    return np.flatnonzero((most == hashes) & (most > 0))

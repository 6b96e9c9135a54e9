"""Splitting Arrow batches of text into words, and hashing words, without a loop per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: A run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a batch end to end; text ``i`` owns ``ends[i-1]:ends[i]``."""

    values: pa.Array
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)


def split_words(texts: pa.Array, strip: str = "") -> Words:
    """White-space separated words with A-Z in lower case; null texts have none.

    ``strip`` names characters to remove from both ends of each word; words that consist of
    nothing else disappear.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    values, ends = lists.flatten(), lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
    if strip:
        values = pc.ascii_trim(values, characters=strip)
    filled = pc.greater(pc.binary_length(values), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return Words(values.filter(filled), before[ends])


def coded_words(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the distinct words, and for every word its place among them."""
    coded = values.dictionary_encode()
    distinct = np.fromiter(
        map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary)
    )
    return distinct, coded.indices.to_numpy()


def word_hashes(values: pa.Array) -> np.ndarray:
    """64-bit hash of every word; each distinct word of the batch is hashed once."""
    distinct, codes = coded_words(values)
    return distinct[codes]


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20, max_rows: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of bounded text size, so that arrays made from them stay small.

    A text is never cut; one that is larger than ``max_bytes`` has a slice of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    start = held = 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and (held + size > max_bytes or row - start == max_rows):
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if len(batch) > start:
        yield batch.slice(start)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _GOLDEN
    return hashes ^ (hashes >> np.uint64(29))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each position, over text borders too."""
    total = max(0, len(hashes) - length + 1)
    grams = np.zeros(total, np.uint64)
    for k in range(length):
        grams = mixed(grams + hashes[k : k + total])
    return grams

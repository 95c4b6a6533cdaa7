"""Word tokenization on ASCII whitespace, both as a column expression and on arrays inside tasks."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, regexp_replace, split

from lurescan.llm.kernels import lengths_to_offsets, lengths_to_run_ids, concat_ranges

SPACE_BYTE = 0x20


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with at most ``max_bytes`` of ``text``; an oversized text gets its own batch."""
    buffer, free_bytes = [], max_bytes
    for batch in batches:
        # Add a per-row overhead, since even empty texts use memory in arrays with one element per row.
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 16)
        start = 0
        while start < len(batch):
            end = (
                int(np.searchsorted(offsets, offsets[start] + free_bytes, "right")) - 1
            )
            end = max(end, start if buffer else start + 1)
            buffer.append(batch.slice(start, end - start))
            free_bytes = free_bytes - (offsets[end] - offsets[start])
            start = end
            if start < len(batch):
                yield pa.concat_batches(buffer)
                buffer, free_bytes = [], max_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets of an Arrow array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a byte buffer as an Arrow binary array split at ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    ``data`` holds the texts' bytes, each text followed by a space, and ``text_starts``, ``starts`` and ``ends`` are
    byte offsets into it. Text ``t`` has ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, *, lower_case: bool = False):
        texts = pc.ascii_lower(texts) if lower_case else texts
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        self.data, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts, empty, space)
        )
        self.in_word = (self.data != SPACE_BYTE) & (
            self.data - np.uint8(0x09) > 0x0D - 0x09
        )
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.text_starts = text_offsets[:-1]
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all words, each followed by exactly one space, and the word offsets including that space."""
        keep_mask = self.in_word.copy()
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = SPACE_BYTE
        return data, offsets

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return split_at_offsets(*self.spaced).dictionary_encode()

    @property
    def codes(self) -> np.ndarray:
        """The dictionary code of each word. Codes are only comparable within this batch."""
        return self._encoded.indices.to_numpy()

    def vocabulary(self) -> np.ndarray:
        """Return the bytes of the distinct words in code order, each followed by a space."""
        return get_bytes_and_offsets(self._encoded.dictionary)[0]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        unique_words = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``width`` words within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return lengths_to_run_ids(window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

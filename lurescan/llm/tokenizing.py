"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from lurescan.llm.kernels import lengths_to_offsets, concat_ranges
from lurescan.llm.words import get_bytes_and_offsets, split_at_offsets

_MOST_REMEMBERED = 600_000
_PIECES_PER_CALL = 512
_WHITE_SPACE, _PUNCTUATION = " \t\n\r", ".,;:!?"


class BatchEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges a visible character with following whitespace, or a letter with following
    punctuation. Texts are split at these boundaries, and each distinct piece is encoded once and cached, which is
    several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = self._byte_lengths() if self._splits_at_spaces() else None
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            ids_per_text = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(ids_per_text), np.uint32
            ), lengths_to_offsets(np.array([len(ids) for ids in ids_per_text]))
        data, text_bounds = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _token_boundary_mask(data)
        is_boundary[text_bounds] = True
        piece_bounds = np.flatnonzero(is_boundary)
        pieces = split_at_offsets(data, piece_bounds).dictionary_encode()
        cache_idx = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False))[
            pieces.indices.to_numpy()
        ]
        starts = self._bounds[cache_idx]
        lengths = self._bounds[cache_idx + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(piece_bounds, text_bounds)],
        )

    def _splits_at_spaces(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        model = self._tokenizer.model
        delimiters = _WHITE_SPACE + _PUNCTUATION
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not getattr(model, "continuing_subword_prefix", None)
            and not getattr(model, "end_of_word_suffix", None)
            and all(
                model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
            )
            and all(
                token.content.isascii() and set(token.content).isdisjoint(delimiters)
                for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )

    def _byte_lengths(self) -> np.ndarray:
        """Return the byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _forget(self) -> None:
        self._entries: dict[bytes, int] = {}
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _look_up(self, pieces: np.ndarray) -> np.ndarray:
        """Return the cache index of each piece, encoding any cache misses. ``pieces`` must be distinct."""
        if len(self._entries) > _MOST_REMEMBERED:
            self._forget()
        cache = self._entries
        num_cached = len(self._entries)
        cache_idx = np.array(
            [cache.setdefault(piece, len(cache)) for piece in pieces], np.int64
        )
        cache_misses = pieces[cache_idx >= num_cached].tolist()
        ids = []
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            batch = [
                piece.decode()
                for piece in cache_misses[start : start + _PIECES_PER_CALL]
            ]
            ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            np.cumsum(list(map(len, cache_misses)), dtype=np.int64),
        )
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        return cache_idx


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return, for each byte except the last, whether a token boundary is guaranteed to follow it."""

    def is_followed_by(characters: str) -> np.ndarray:
        return np.logical_or.reduce([data[1:] == byte for byte in characters.encode()])

    # Visible characters are printable ASCII other than space, plus the two-byte range U+00C0 to U+07FF.
    is_visible = (data > 0x20) & (data < 0x7F) | np.roll(
        (data >= 0xC3) & (data <= 0xDF), 1
    )
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    return is_visible[:-1] & is_followed_by(_WHITE_SPACE) | is_letter[
        :-1
    ] & is_followed_by(_PUNCTUATION)

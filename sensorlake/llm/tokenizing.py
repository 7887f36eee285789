"""Tokenization from a `tokenizers` JSON definition, with a word cache to avoid re-encoding."""

from collections.abc import Sequence
from itertools import batched, filterfalse, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from sensorlake.llm.arrays import counts_to_offsets, unflatten_bytes, flatten_bytes
from sensorlake.llm.words import SPACE, between

CACHE_BYTES = 1 << 22
# UTF-8 lead bytes of all non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Encodes full texts without adding special tokens. Any in the input count as plain text."""

    def __init__(self, tokenizer_json: str, id_type: str):
        self._id_type = id_type
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level_bpe(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as `id_type`."""
        if not self._by_word:
            return [self._ids([text]).tobytes() for text in texts.to_pylist()]
        data, offsets = flatten_bytes(texts)
        split_points = _find_split_points(data, offsets)
        words = unflatten_bytes(data, split_points).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return unflatten_bytes(
            ids, id_offsets[np.searchsorted(split_points, offsets)]
        ).to_pylist()

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if self._known_bytes > CACHE_BYTES:
            # Evict the newer half of the cache: words seen first tend to be the frequent ones.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._known_bytes = sum(map(len, self._known))
        words = distinct_words.to_numpy(zero_copy_only=False)
        self._learn(list(filterfalse(self._known.__contains__, words)))
        return pa.array(map(self._known.__getitem__, words), pa.large_binary())

    def _learn(self, words: list[bytes]) -> None:
        """Batch-encode and cache words, using token byte lengths to split the ids per word."""
        if not words:
            return
        ids = np.concatenate(
            [self._ids(batch) for batch in batched(map(bytes.decode, words), 4096)]
        )
        word_offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64))
        id_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), word_offsets
        )
        packed = unflatten_bytes(ids.view(np.uint8), id_offsets * ids.itemsize)
        self._known.update(zip(words, packed.to_numpy(zero_copy_only=False)))
        self._known_bytes += word_offsets[-1]

    def _ids(self, pieces: Sequence[str]) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [list(pieces)], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type)


def narrowest_id_type(tokenizer_json: str, eos_token_id: int) -> str:
    """Return the smallest little-endian NumPy dtype (16 or 32 bits) that fits every token id."""
    max_id = max(eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    return "<u2" if max_id < 1 << 16 else "<u4"


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets at which the byte-level pre-tokenizer always starts a new piece.

    These are the space before a word, and a non-letter ASCII character that follows a letter.
    """
    is_letter = between(data | 0x20, "a", "z")
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero((data[:-1] == SPACE) & (data[1:] > SPACE))
    is_split_point[spaces[~np.isin(data[spaces + 1], WHITESPACE_LEAD_BYTES)]] = True
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, where splitting at `_find_split_points` preserves the ids."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )

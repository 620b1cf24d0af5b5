"""Tokenize text blocks with the ``tokenizers`` library, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from changefold.llm.arrays import lengths_to_offsets, from_binary, to_binary
from changefold.llm.texts import TextBlock

_PIECES_PER_TEXT = 128


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER_MASK = _byte_mask(string.ascii_letters.encode())
# In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three starting with one of these lead bytes.
_UNICODE_SPACE_LEAD_MASK = _byte_mask(b"\xe1\xe2\xe3")


class BlockTokenizer:
    """A caching tokenizer that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE never merges across word boundaries, so texts are split there and the token ids of up to
    ``cache_pieces`` pieces are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, cache_pieces: int = 1_000_000) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_lengths(self._tokenizer)
            if _is_plain_byte_level(self._tokenizer)
            else None
        )
        self._cache_pieces = cache_pieces
        self._pieces = self._piece_ids = pa.array([], pa.binary())

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the bounds of each text. Texts must be valid UTF-8."""
        if self._token_bytes is None:
            return self._encode_each(to_binary(block.data, block.bounds))
        split_points = _word_ends(block)
        pieces = to_binary(block.data, split_points).dictionary_encode()
        ids, bounds = from_binary(
            self._ids_of(pieces.dictionary).take(pieces.indices), np.uint32
        )
        return ids, bounds[np.searchsorted(split_points, block.bounds)]

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        uncached_pieces = pieces.take(misses)
        piece_ids = pa.concat_arrays(
            [self._piece_ids, self._encode_pieces(uncached_pieces)]
        )
        # Frequent pieces appear early, so a full cache stops growing instead of evicting entries.
        if max(len(piece_ids), piece_ids.nbytes // 32) <= self._cache_pieces:
            self._pieces, self._piece_ids = (
                pa.concat_arrays([self._pieces, uncached_pieces]),
                piece_ids,
            )
        return piece_ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in batches joined at word boundaries, then split the ids per piece by token byte length."""
        data, bounds = from_binary(pieces, np.uint8)
        inner_bounds = bounds[1:-1]
        is_split = ~_ends_word(data, inner_bounds) | (
            np.arange(len(inner_bounds)) % _PIECES_PER_TEXT == 0
        )
        ids, _ = self._encode_each(
            to_binary(
                data, np.concatenate([bounds[:1], inner_bounds[is_split], bounds[-1:]])
            )
        )
        return to_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        strings = texts.cast(pa.string()).to_pylist()
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in strings
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )


def _word_ends(block: TextBlock) -> np.ndarray:
    """Return the offsets where a block can be split without changing its tokenization, including text boundaries."""
    data = block.data
    candidates = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord(","))
        | (data == ord("."))
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates[_ends_word(data, candidates)]] = True
    is_split[block.bounds] = True
    return np.flatnonzero(is_split)


def _ends_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check each position for a space or newline after definite non-whitespace, or a comma or period after a letter."""
    byte, prev1, prev2, prev3 = (
        data.take(positions - lag, mode="clip") for lag in range(4)
    )
    follows_non_space = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ~_UNICODE_SPACE_LEAD_MASK[prev3]
    )
    is_space = (byte == ord(" ")) | (byte == ord("\n"))
    is_punctuation = (byte == ord(",")) | (byte == ord("."))
    return (is_space & follows_non_space) | (is_punctuation & _LETTER_MASK[prev1])


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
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
            model.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(set(token.content) & set(" \n,.") for token in added_tokens)
    )


def _token_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    table = np.zeros(max(lengths) + 1, np.int64)
    table[list(lengths)] = list(lengths.values())
    return table

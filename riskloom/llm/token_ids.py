"""Batch byte-level BPE encoding, with a cache so that each distinct word is tokenized only once."""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_CACHE_BYTES = 32 << 20

_BYTES = np.arange(256)
_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
_OTHER_ASCII = ~_LETTER & (_BYTES < 0x80)
# UTF-8 continuation bytes of the letters from U+00C0 to U+00FF, whose lead byte is 0xC3.
_ENDS_LETTER = np.array(
    [bytes([0xC3, byte]).decode(errors="replace").isalpha() for byte in _BYTES]
)
# Lead bytes of characters that cannot be whitespace: printable ASCII, and U+00C0 to U+0FFF.
_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F) | (_BYTES >= 0xC3) & (_BYTES <= 0xE0)
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = np.array(
    [byte == 0x20 or not chr(byte).isprintable() for byte in _BYTES]
)
_BYTE_TO_UNICODE = np.where(_UNPRINTABLE, 255 + _UNPRINTABLE.cumsum(), _BYTES).astype(
    "<u2"
)
_SINGLE_PRETOKEN_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"
_IDS = pa.large_list(pa.uint32())


class CachingTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, many times faster.

    The standard byte-level pre-tokenizer always splits between a letter and a non-letter ASCII character,
    and before a space followed by a visible character. Texts can therefore be split there into words that
    are encoded independently. Splitting is skipped for other tokenizers and for texts with special tokens.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._may_cut = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        )
        self._special = [
            token["content"].encode() for token in config.get("added_tokens", [])
        ]
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must not be null."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        splittable = [
            self._may_cut and not any(token in text for token in self._special)
            for text in raw_texts
        ]
        token_ids = self._encode_by_words(
            [
                text if can_split else b""
                for text, can_split in zip(raw_texts, splittable)
            ]
        )
        return [
            ids if can_split else np.array(self._encode_whole(text), np.uint32)
            for text, can_split, ids in zip(raw_texts, splittable, token_ids)
        ]

    def _encode_by_words(self, texts: list[bytes]) -> list[np.ndarray]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        ends_letter = _LETTER.take(data)
        ends_letter[1:] |= (data[:-1] == 0xC3) & _ENDS_LETTER.take(data[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ends_letter[:-1] & _OTHER_ASCII.take(data[1:])
        is_boundary[:-2] |= (data[:-1] == 0x20) & _VISIBLE.take(data[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        flat_ids = ids.values.to_numpy()
        id_offsets = ids.offsets.to_numpy()[word_offsets.searchsorted(text_offsets)]
        return [flat_ids[start:end] for start, end in pairwise(id_offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding and storing any cache misses first."""
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(misses))]
        )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. A run of Latin letters is always one pre-token, so it skips the pre-tokenizer."""
        single_pretoken_mask = pc.match_substring_regex(
            words.view(pa.large_string()), _SINGLE_PRETOKEN_PATTERN
        ).to_numpy(False)
        raw_words = words.to_numpy(False)
        tokenize = self._tokenizer.model.tokenize
        mapped_text = (
            _BYTE_TO_UNICODE.take(np.frombuffer(b"".join(raw_words), np.uint8))
            .tobytes()
            .decode("utf-16-le")
        )
        spans = pairwise(np.cumsum([0, *map(len, raw_words)]).tolist())
        ids = [
            (
                [token.id for token in tokenize(mapped_text[start:end])]
                if is_single
                else self._encode_whole(word)
            )
            for word, is_single, (start, end) in zip(
                raw_words, single_pretoken_mask, spans
            )
        ]
        return pa.array(ids, _IDS)

    def _encode_whole(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array([], _IDS)

"""Tokenizers whose tokens map to known bytes, so that two tokenizations of the same text can be aligned.

Texts are encoded with a leading space, and special token strings are treated as plain text. Tokenizer files are read
at construction time, so executors do not need access to them.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tripleshard.llm.batches import TokenizedTexts, as_list, sizes_to_offsets
from tripleshard.llm.encoders import WordCache, encode_texts, to_token_id_array

_CACHE_BYTES = 24 << 20

_SPACE = ord(" ")

# Matches a token that would span a word boundary produced by ``pretokenize``.
_CROSSES_WORD_BOUNDARY = re.compile(rb"[^\x00- ] ")

# Bytes that a byte-level vocabulary represents as themselves. The rest map to characters starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {
    0x100 + n: byte for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


class ByteTokenizer(ABC):
    """Base byte tokenizer. ``by_word`` means no token or segmentation decision spans a ``pretokenize`` boundary."""

    def __init__(self, token_bytes: list[bytes], by_word: bool):
        self.by_word = by_word
        self.token_sizes = np.array([len(token) for token in token_bytes], np.int32)
        self._token_bytes = pa.array(token_bytes, pa.binary())
        self._cache = WordCache(_CACHE_BYTES)

    @abstractmethod
    def _encode_each(self, texts: list[str]) -> Iterable[list[int]]:
        """Return the token ids of each text. Texts must start with a space."""

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct, space-prefixed texts. A text whose tokens do not reproduce its bytes gets an empty list."""
        return self._cache.recall(words, self._encode_afresh)

    def _encode_afresh(self, words: pa.Array) -> pa.ListArray:
        ids = to_token_id_array(
            self._encode_each(
                [word.decode(errors="replace") for word in as_list(words)]
            )
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self._token_bytes.take(ids.values)),
            b"",
        )
        return pc.if_else(pc.equal(decoded, words), ids, pa.scalar([], ids.type))


class ByteLevelTokenizer(ByteTokenizer):
    """A byte-level BPE tokenizer loaded from a tokenizers library file."""

    def __init__(self, path: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for entry, token_id in vocabulary.items():
            is_added = token_id in added_tokens
            token_bytes[token_id] = (
                entry.encode()
                if is_added
                else entry.translate(_CHAR_TO_BYTE).encode("latin-1")
            )
        pre_tokenizer = tokenizer.pre_tokenizer
        uses_default_regex = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        only_pretokenizes = tokenizer.normalizer is None and all(
            token.special for token in added_tokens.values()
        )
        super().__init__(token_bytes, uses_default_regex and only_pretokenizes)

    def _encode_each(self, texts: list[str]) -> Iterable[list[int]]:
        # This setting is lost when the tokenizer is pickled.
        self._tokenizer.encode_special_tokens = True
        return encode_texts(self._tokenizer, texts)


class SentencePieceTokenizer(ByteTokenizer):
    """A tokenizer backed by a SentencePiece model that adds the leading space itself."""

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(
                map(model.id_to_piece, range(model.get_piece_size()))
            )
        ]
        preserves_spaces = model.normalize(" a  b ") == "  a  b ".replace(" ", "▁")
        super().__init__(
            token_bytes,
            preserves_spaces
            and not any(map(_CROSSES_WORD_BOUNDARY.search, token_bytes)),
        )

    def _encode_each(self, texts: list[str]) -> Iterable[list[int]]:
        return (
            self._model.encode([text[1:] for text in texts], num_threads=1)
            if texts
            else []
        )


def pretokenize(texts: pa.Array, *, at_spaces: bool = True) -> TokenizedTexts:
    """Prefix each text with a space, then split before every space that follows a word and does not end the text.

    Most of the resulting words repeat, and each is encoded only once. Texts are never split after a character in
    U+0080 to U+00BF or U+1000 to U+3FFF, since some of those are whitespace.
    """
    data = b" ".join([b"", *as_list(texts.cast(pa.large_binary()))])
    values = np.frombuffer(data, np.uint8)
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    is_boundary = np.zeros(values.size + 1, bool)
    is_boundary[text_offsets] = True
    if at_spaces:
        spaces = np.flatnonzero(values == _SPACE)
        prev1, prev2, prev3 = (
            values.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
        )
        after_word = (
            (prev1 > _SPACE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        is_boundary[spaces[after_word & ~is_boundary[spaces + 1]]] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), boundaries.size - 1, buffers
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary.cast(pa.binary()),
        words.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )

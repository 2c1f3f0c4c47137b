"""Encode batches of texts as token ids within a Spark task, encoding each distinct word only once."""

import os
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from string import ascii_letters, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripleshard.llm.batches import WHITE_SPACE, as_list, sizes_to_offsets, split_words

TOKEN_IDS = pa.list_(pa.int32())

# Encoders use a larger slice size than the default because each slice requires a full scan of the cache.
ENCODER_SLICE_BYTES = 3 << 20

_CACHE_BYTES = 40 << 20

_PUNCTUATION = ".,;:!?"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def get_token_ids_type(packed: bool) -> str:
    """Return the Spark type for token ids: an int array, or binary (little-endian uint32 values) if ``packed``."""
    return "binary" if packed else "array<int>"


def pack_token_ids(ids: pa.ListArray) -> pa.Array:
    offsets = ids.offsets.to_numpy().astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(4 * (offsets - offsets[0])),
        pa.py_buffer(ids.flatten().to_numpy().astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.binary())


def to_token_id_array(sequences: Iterable[list[int]]) -> pa.ListArray:
    ids, offsets = array("i"), array("i", [0])
    for sequence in sequences:
        ids.fromlist(sequence)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.array(offsets), np.array(ids))


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    # Default to a single thread, since Spark allocates the other cores to other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for start in range(0, len(texts), 64):
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + 64], add_special_tokens=False
        ):
            yield encoding.ids


class WordCache:
    """An LRU cache of token ids by word, limited to ``size`` bytes."""

    def __init__(self, size: int):
        self._size = size
        self._known = pa.record_batch(
            {"word": pa.array([], pa.binary()), "ids": pa.array([], TOKEN_IDS)}
        )

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return token ids for distinct ``words``, encoding cache misses and evicting least recently used entries."""
        indices = pc.index_in(self._known["word"], words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        ids = pa.concat_arrays(
            [self._known["ids"].filter(indices.is_valid()), encode(words.take(misses))]
        )
        ids = ids.take(np.argsort(np.concatenate([hits, misses])))

        cache = pa.concat_batches(
            [
                pa.record_batch({"word": words, "ids": ids}),
                self._known.filter(indices.is_null()),
            ]
        )
        entry_sizes = (
            pc.binary_length(cache["word"]).to_numpy()
            + 4 * cache["ids"].value_lengths().to_numpy()
            + 8
        )
        self._known = cache[: int(np.searchsorted(np.cumsum(entry_sizes), self._size))]
        pa.default_memory_pool().release_unused()
        return ids


class TextEncoder(ABC):
    """Base encoder backed by a ``tokenizers`` file, without truncation, padding or added special tokens.

    The file is loaded when the encoder is constructed, so executors do not need access to it.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._by_word = _splits_on_whitespace(self._tokenizer)
        self._by_plain_word = self._by_word and _supports_word_normalization(
            self._tokenizer
        )
        self._cache = WordCache(_CACHE_BYTES)

    @abstractmethod
    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        """Yield the token ids of each text."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text in an array of non-null UTF-8 texts."""
        if not self._by_word:
            return self._encode_afresh(texts)
        words = split_words(
            _normalize_case_and_punctuation(texts) if self._by_plain_word else texts,
            WHITE_SPACE,
            fold_case=False,
        )
        ids = self._cache.recall(
            words.distinct.cast(pa.binary()), self._encode_afresh
        ).take(words.codes)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _encode_afresh(self, texts: pa.Array) -> pa.ListArray:
        return to_token_id_array(
            self._encode_each(
                [text.decode(errors="replace") for text in as_list(texts)]
            )
        )


class LibraryEncoder(TextEncoder):
    """Delegates encoding to the ``tokenizers`` library, so it supports all of that library's models."""

    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        return encode_texts(self._tokenizer, texts)


def _normalize_case_and_punctuation(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial capitals and split punctuation from words, roughly halving the distinct word count.

    A capital followed by a non-ASCII character is left unchanged, since its lowercase form might combine differently.
    """
    data = b"".join(as_list(texts.cast(pa.large_binary())))
    values = np.frombuffer(data, np.uint8).copy()

    def char_mask(characters: str, buffer: bytes | np.ndarray) -> np.ndarray:
        return np.frombuffer(
            bytes(buffer).translate(
                bytes(chr(byte) in characters for byte in range(256))
            ),
            bool,
        )

    upper_idx = np.flatnonzero(char_mask(ascii_uppercase, data)[1:-1]) + 1
    values[
        upper_idx[
            char_mask(WHITE_SPACE.decode(), values[upper_idx - 1])
            & (values[upper_idx + 1] < 128)
        ]
    ] |= 0x20
    punct_idx = np.flatnonzero(char_mask(_PUNCTUATION, data)[1:]) + 1
    punct_idx = punct_idx[char_mask(ascii_letters, values[punct_idx - 1])]
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    buffers = offsets + np.searchsorted(punct_idx, offsets), np.insert(
        values, punct_idx, ord(" ")
    )
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )


def _supports_word_normalization(tokenizer: Tokenizer) -> bool:
    """Check that ``_normalize_case_and_punctuation`` cannot alter pre-tokenized words or added-token matches."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(
        content[0] in ascii_letters or set(content) & set(_PUNCTUATION)
        for content in added_tokens
    ):
        return False
    sample = " ".join(
        f"{cap}b{punct}c {cap}{punct}{punct} {cap}'s"
        for cap in ascii_uppercase
        for punct in _PUNCTUATION
    )
    return _words(tokenizer, sample) == _words(
        tokenizer,
        _normalize_case_and_punctuation(pa.array([sample]))[0].as_py().decode(),
    )


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Check that ASCII whitespace acts only as a word delimiter, so that words can be encoded independently."""
    added_tokens = (
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        content.split() != [content] for content in added_tokens
    ):
        return False
    samples = ["Ab", "é", "1", "?!"]
    return all(
        _words(tokenizer, left + space + right)
        == _words(tokenizer, left) + _words(tokenizer, right)
        for space in WHITE_SPACE.decode()
        for left in samples
        for right in samples
    )


def _words(tokenizer: Tokenizer, text: str) -> list[str]:
    normalized = (
        text
        if tokenizer.normalizer is None
        else tokenizer.normalizer.normalize_str(text)
    )
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]

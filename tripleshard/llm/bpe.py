"""BPE encoding and decoding with a tokenization automaton.

Texts are encoded within their partition, without a shuffle. All rows, including duplicates, and all columns are
preserved; an input column with the same name as an output column is overwritten. Null and empty texts produce no
tokens, and long texts are never truncated.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.llm.automaton import TokenAutomaton
from tripleshard.llm.batches import sizes_to_offsets, broadcast_model
from tripleshard.llm.documents import map_texts
from tripleshard.llm.encoders import (
    ENCODER_SLICE_BYTES,
    TextEncoder,
    get_token_ids_type,
    pack_token_ids,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class BpeCodec(TextEncoder):
    """A BPE tokenizer file compiled into an automaton. Produces the same ids and texts as the tokenizers library.

    When encoding, the library is used only for normalisation and pre-tokenization. Options that the automaton
    cannot express are rejected.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__(tokenizer_path)
        config = json.loads(self._tokenizer.to_str())
        _check_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""

        inner_ids = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        final_ids = {
            token[0]: token_id
            for token, token_id in vocabulary.items()
            if token and token[1:] == suffix
        }
        symbols = {
            token_id: chr(code)
            for code, token_id in enumerate(
                sorted({*inner_ids.values(), *final_ids.values()})
            )
        }
        self._inner_symbols = defaultdict(
            str, {ord(char): symbols[token_id] for char, token_id in inner_ids.items()}
        )
        self._final_symbols = {
            char: symbols[token_id] for char, token_id in final_ids.items()
        }
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in model["merges"]
        ]
        self.automaton = TokenAutomaton(symbols, merges)

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})")
        self._labels = pa.array(
            map(self._tokenizer.id_to_token, range(self.vocabulary_size)), pa.string()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids by looking up its tokens and joining them as the tokenizer file specifies."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._labels.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.vocabulary_size))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens)
        if self._tokenizer.decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            map(self._tokenizer.decoder.decode, token_lists.to_pylist()), pa.string()
        )

    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for text in texts:
            ids = []
            for segment in filter(None, self._around_added.split(text)):
                if segment in self._added:
                    ids.append(self._added[segment])
                    continue
                normalized = (
                    segment if normalizer is None else normalizer.normalize_str(segment)
                )
                for word, _ in pre_tokenizer.pre_tokenize_str(normalized):
                    symbols = word[:-1].translate(
                        self._inner_symbols
                    ) + self._final_symbols.get(word[-1], "")
                    ids += self.automaton.path(symbols)
            yield ids


def encode_texts(
    docs: DataFrame,
    encoder: TextEncoder,
    *,
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column: an array or, if ``packed``, a binary of little-endian unsigned 32-bit integers."""
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def encode(texts: pa.Array) -> pa.Array:
        ids = broadcast_encoder.value.encode(texts)
        return pack_token_ids(ids) if packed else ids

    return docs.withColumn(
        "token_ids",
        map_texts(text_col, encode, get_token_ids_type(packed), ENCODER_SLICE_BYTES),
    )


def decode_ids(
    docs: DataFrame, codec: BpeCodec, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each id array into a ``decoded`` column. Null arrays count as empty; null and unknown ids are skipped."""
    broadcast_codec = broadcast_model(docs.sparkSession, codec)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return docs.withColumn("decoded", decode(ids_col))


def round_trip(
    docs: DataFrame, codec: BpeCodec, *, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` columns in one pass, to inspect each text as a model would receive it.

    Rows are encoded independently and without truncation. Null text is treated as empty; empty input gives empty output.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, codec)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [pack_token_ids(ids) if packed else ids, broadcast_codec.value.decode(ids)],
            ["ids", "text"],
        )

    result = map_texts(
        text_col,
        encode_and_decode,
        f"struct<ids: {get_token_ids_type(packed)}, text: string>",
        ENCODER_SLICE_BYTES,
    )
    return docs.withColumns({"token_ids": result["ids"], "decoded": result["text"]})


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model["type"] != "BPE" or config["pre_tokenizer"] is None:
        raise ValueError(
            "the automaton needs a BPE model and a rule that splits texts into words"
        )
    token_options = _UNSUPPORTED_TOKEN_OPTIONS + (
        ("normalized",) if config["normalizer"] else ()
    )
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in token_options
        if any(token[option] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(
            f"the automaton does not support these options: {', '.join(unsupported)}"
        )

"""Array helpers for vectorised, memory-bounded processing within a Spark task."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts are processed in slices of roughly this size, regardless of Spark's Arrow batch size.
SLICE_BYTES = 1 << 20

_RECORDS_PER_BATCH = 64

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words of a batch of texts. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes, *, fold_case: bool
) -> TokenizedTexts:
    """Split non-null texts on ASCII ``separators``. ``fold_case`` lowercases A-Z only."""
    joined, starts, sizes, offsets = _find_word_spans(texts, separators, fold_case)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes)),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), starts.size, buffers
    ).dictionary_encode()
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)


def hash_words(
    texts: pa.Array, separators: bytes, *, fold_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text offsets, splitting as ``split_words`` does but without copying words."""
    joined, starts, sizes, offsets = _find_word_spans(texts, separators, fold_case)
    byte_windows = np.ndarray(len(joined) - 7, "V8", joined, strides=1)

    def update_hash(
        state: np.ndarray, positions: np.ndarray, n_bytes: np.ndarray
    ) -> np.ndarray:
        state ^= byte_windows[positions].view("<u8") & _LOW_BYTE_MASKS.take(
            n_bytes, mode="clip"
        )
        for _ in range(2):
            state *= _GOLDEN_RATIO
            state ^= state >> 32
        return state

    hashes = update_hash(sizes.view(np.uint64) * _GOLDEN_RATIO, starts, sizes)
    pending = np.flatnonzero(sizes > 8)
    for n_hashed in (8, 16, 24):
        hashes[pending] = update_hash(
            hashes[pending], starts[pending] + n_hashed, sizes[pending] - n_hashed
        )
        pending = pending[sizes[pending] > n_hashed + 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            joined[starts[word_idx] : starts[word_idx] + sizes[word_idx]]
        )
    return hashes, offsets


def _find_word_spans(
    texts: pa.Array, separators: bytes, fold_case: bool
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the joined, padded texts, each word's start and size in that buffer, and each text's first word index."""
    texts = texts.cast(pa.large_binary())
    delimiter = separators[:1]
    joined = delimiter.join([b"", *as_list(texts), 8 * delimiter])
    if fold_case:
        joined = joined.lower()
    in_word = np.frombuffer(
        joined.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return (
        joined,
        starts,
        edges[1::2] - edges[::2],
        np.searchsorted(starts, text_starts),
    )


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one element of a binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), offsets.size - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_array(
    packed: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``pack_binary_array``, returning a zero-copy view of the values and their offsets."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        (offsets - offsets[0]) // dtype.itemsize,
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the value of every element in every range."""
    range_ids = np.repeat(np.arange(sizes.size), sizes)
    return (
        range_ids,
        np.arange(range_ids.size) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), limit)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    starts = np.ones(columns[0].size, bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans two batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        last_start = int(
            np.flatnonzero(run_start_mask(*(rows[key].to_numpy() for key in keys)))[-1]
        )
        if last_start:
            yield rows[:last_start]
        pending = rows[last_start:]
    if pending is not None:
        yield pending


def iter_grouped_columns(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the numeric columns of each ``rebatch_by_key`` batch as NumPy arrays, plus a ``group`` index."""
    for batch in rebatch_by_key(batches, keys):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        yield columns | {
            "group": np.cumsum(run_start_mask(*(columns[key] for key in keys))) - 1
        }


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as dicts. Suited to nested rows that are costly to process."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _RECORDS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _RECORDS_PER_BATCH)
        )
        results = iter(func(record for batch in chunks for record in batch.to_pylist()))
        while records := list(islice(results, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(model)))


class _PickledByValue:
    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self._pickled,)

"""Store token ids in flat binary files that a trainer can memory-map.

A dataset is a directory. Each task writes a range of document ids as size-bounded shards::

    shards/NAME.tokens    the documents' concatenated token ids, as little-endian unsigned integers
    shards/NAME.offsets   each document's start offset, plus the final end offset, as little-endian uint64
    shards/NAME.docs      the document ids, as an Arrow file
    manifest/             Parquet, one row per shard: name, width, sizes, and prefix sums of the sizes

Each task attempt writes under unique file names. The manifest is written last and lists only shards from attempts
that Spark committed, so a lost executor may leave orphaned files but never a partially written dataset.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripleshard.execution import files
from tripleshard.llm.batches import (
    bounded_slices,
    sizes_to_offsets,
    broadcast_model,
    text_slices,
)
from tripleshard.llm.documents import select_keyed_texts
from tripleshard.llm.encoders import (
    ENCODER_SLICE_BYTES,
    TextEncoder,
    get_token_ids_type,
    pack_token_ids,
)

_OFFSET_DTYPE = np.dtype("<u8")
_TOKENS_PER_READ = 1 << 20

SHARD_BYTES = 512 << 20

# Per-document overhead in a shard, in addition to the text: the document id and its offset.
_BYTES_PER_DOCUMENT = 16


@dataclass(frozen=True)
class TokenFiles:
    """A tokenized dataset. Its directory must be accessible to both Spark and PyArrow on every executor."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encoder: TextEncoder,
        *,
        end_id: int | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
        shard_bytes: int = SHARD_BYTES,
    ) -> "TokenFiles":
        """Encode every row into a new dataset in ascending id order, appending ``end_id`` to each text if given.

        Each shard holds up to roughly ``shard_bytes`` of text, so the shard count scales with the corpus size.
        Token ids use two bytes if the vocabulary fits, and four otherwise. Null text is treated as empty, and a text
        is never split across shards. Null ids sort last, different texts with the same id are ordered by hash, and
        duplicate rows are preserved. Other columns are ignored. Empty input produces no shards.
        """
        if end_id is not None and not 0 <= end_id < 2**31:
            raise ValueError("end_id must be from 0 to 2^31 - 1")
        spark = docs.sparkSession
        shard_dir = files.qualify_path(spark, f"{path}/shards")
        broadcast_encoder = broadcast_model(spark, encoder)
        width = 2 if max(encoder.vocabulary_size - 1, end_id or 0) < 2**16 else 4

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id, shard_batches in groupby(
                _split_into_shards(batches, shard_bytes), itemgetter(0)
            ):
                yield _write_shard(
                    shard_id,
                    map(itemgetter(1), shard_batches),
                    shard_dir,
                    broadcast_encoder.value,
                    width,
                    end_id,
                )

        # Include the source partition in the range key so that duplicates of one document can span multiple tasks.
        texts_df = select_keyed_texts(docs, id_col, text_col).withColumn(
            "origin", F.spark_partition_id()
        )
        sorted_df = texts_df.repartitionByRange("doc", "origin").sortWithinPartitions(
            "doc"
        )
        sorted_df = sorted_df.select("doc.id", F.col("text").cast("binary"))
        id_type = sorted_df.schema["id"].dataType.simpleString()
        shards_df = sorted_df.mapInArrow(
            write_shards,
            f"shard bigint, name string, width bigint, n_docs bigint, n_tokens bigint, first_id {id_type}",
        )
        base_offsets = {
            "doc_base": _sum_preceding_shards("n_docs"),
            "token_base": _sum_preceding_shards("n_tokens"),
        }
        shards_df.withColumns(base_offsets).write.parquet(f"{path}/manifest")
        return cls(spark, path)

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/manifest")

    def read(self, *, id_col: str = "doc_id", packed: bool = False) -> DataFrame:
        """Return (id, start, n_tokens, token_ids) per document, where ``start`` is its global token offset."""
        shard_dir = files.qualify_path(self.spark, f"{self.path}/shards")
        manifest_df = self.manifest()

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield from _read_shard(shard_dir, shard, id_col, packed)

        id_type = manifest_df.schema["first_id"].dataType.simpleString()
        return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
            read_shards,
            f"`{id_col}` {id_type}, start bigint, n_tokens bigint, token_ids {get_token_ids_type(packed)}",
        )


def _sum_preceding_shards(column: str) -> Column:
    """Sum ``column`` over preceding shards. The unpartitioned window has only one row per shard, not per document."""
    return F.sum(column).over(Window.orderBy("shard")) - F.col(column)


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition where its cumulative size crosses a multiple of ``shard_bytes``.

    Shard ids increase monotonically across partitions.
    """
    first_shard_id = TaskContext.get().partitionId() << 32
    bytes_written = 0
    for batch in batches:
        offsets = bytes_written + sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_DOCUMENT
        )
        shard_indices, starts, sizes = np.unique(
            offsets[:-1] // shard_bytes, return_index=True, return_counts=True
        )
        yield from (
            (first_shard_id + int(index), batch.slice(*slice_args))
            for index, *slice_args in zip(shard_indices, starts, sizes)
        )
        bytes_written = offsets[-1]


def _write_shard(
    shard_id: int,
    batches: Iterator[pa.RecordBatch],
    shard_dir: str,
    encoder: TextEncoder,
    width: int,
    end_id: int | None,
) -> pa.RecordBatch:
    """Encode and stream (id, text) rows into a shard's files, and return its manifest row."""
    first_batch = next(batches)
    name = f"{shard_id:016x}-{uuid.uuid4().hex}"
    filesystem, dir_path = _open_folder(shard_dir)
    filesystem.create_dir(dir_path)
    n_docs = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{dir_path}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{dir_path}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{dir_path}/{name}.docs") as doc_file,
        pa.ipc.new_file(doc_file, first_batch.select(["id"]).schema) as doc_writer,
    ):
        offset_file.write(np.zeros(1, _OFFSET_DTYPE))
        for batch in chain([first_batch], batches):
            doc_writer.write(batch.select(["id"]))
            n_docs += len(batch)
            for row_slice in text_slices(batch["text"], ENCODER_SLICE_BYTES):
                token_ids = encoder.encode(batch["text"][row_slice])
                tokens, sizes = (
                    token_ids.flatten().to_numpy(),
                    token_ids.value_lengths().to_numpy(),
                )
                if end_id is not None:
                    tokens, sizes = (
                        np.insert(tokens, np.cumsum(sizes), end_id),
                        sizes + 1,
                    )
                token_file.write(tokens.astype(f"<u{width}"))
                offset_file.write(
                    (n_tokens + sizes_to_offsets(sizes)[1:]).astype(_OFFSET_DTYPE)
                )
                n_tokens += tokens.size
    manifest_row = {
        "shard": [shard_id],
        "name": [name],
        "width": [width],
        "n_docs": [n_docs],
        "n_tokens": [n_tokens],
    }
    return pa.record_batch(manifest_row | {"first_id": first_batch["id"][:1]})


def _read_shard(
    shard_dir: str, shard: dict, id_col: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, dir_path = _open_folder(shard_dir)
    stem = f"{dir_path}/{shard['name']}"
    width = shard["width"]
    with (
        filesystem.open_input_file(f"{stem}.tokens") as token_file,
        filesystem.open_input_file(f"{stem}.offsets") as offset_file,
        filesystem.open_input_file(f"{stem}.docs") as doc_file,
    ):
        expected_sizes = (
            shard["n_tokens"] * width,
            (shard["n_docs"] + 1) * _OFFSET_DTYPE.itemsize,
        )
        if (token_file.size(), offset_file.size()) != expected_sizes:
            raise ValueError(
                f"the files of {stem} do not have the sizes that the manifest records"
            )
        doc_ids = pa.ipc.open_file(doc_file).read_all()["id"]
        offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET_DTYPE).astype(
            np.int64
        )
        for row_slice in bounded_slices(np.diff(offsets), _TOKENS_PER_READ):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            tokens = np.frombuffer(
                token_file.read_buffer(int(bounds[-1] - bounds[0]) * width),
                f"<u{width}",
            )
            token_ids = pa.ListArray.from_arrays(
                bounds - bounds[0], tokens.astype(np.int32)
            )
            yield pa.record_batch(
                {
                    id_col: doc_ids[row_slice].combine_chunks(),
                    "start": shard["token_base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": pack_token_ids(token_ids) if packed else token_ids,
                }
            )


def _open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URI to (filesystem, path). Local files are memory-mapped, and remote files use range reads."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(uri)

"""Write and read a corpus as bit-packed token files sorted by document id.

A folder holds one file per id range and a Parquet table ``manifest`` with each file's range and its
offset in the global token stream. The manifest is written last and is the readers' source of truth.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.arrays import lengths_to_offsets, slice_by_bytes
from sparkmart.llm.bitpacking import PackedReader, PackedWriter, bits_for
from sparkmart.llm.encoding import DEFAULT_TOKENIZER, BatchEncoder, load_tokenizer
from sparkmart.llm.frames import column, get_shuffle_partitions, text_of
from sparkmart.llm.task_files import (
    create_file,
    prepare_output_folder,
    open_file,
    get_part_file_name,
)
from sparkmart.operators.ranking import with_running_sum
from sparkmart.operators.sizing import estimate_size_bytes
from sparkmart.sources.files import qualify_path
from sparkmart.sources.scratch import stage

_FILE_STATS_SCHEMA = (
    "file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
)
_INPUT_BYTES_PER_FILE = 32 << 20
_TOKENS_PER_READ = 1 << 20


def _write_file(
    batches, folder, tokenizer, bits, end_id, block_ids
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = get_part_file_name(".tokens")
    encoder = BatchEncoder(tokenizer.value)
    file_stats = {
        "file": file_name,
        "first_id": first_batch["doc_id"][0].as_py(),
        "last_id": None,
    }
    num_documents = num_tokens = 0
    with create_file(f"{folder}/{file_name}") as stream:
        writer = PackedWriter(stream, bits, block_ids)
        for batch in chain([first_batch], batches):
            for row_slice in slice_by_bytes(batch["text"]):
                token_ids, offsets = encoder.encode(batch["text"][row_slice])
                token_ids = np.insert(token_ids, offsets[1:], end_id)
                writer.add(
                    batch["doc_id"][row_slice].to_numpy(),
                    np.diff(offsets) + 1,
                    token_ids,
                )
                num_tokens += len(token_ids)
            num_documents += len(batch)
            file_stats["last_id"] = batch["doc_id"][-1].as_py()
        writer.finish()
    yield pa.RecordBatch.from_pylist(
        [file_stats | {"n_documents": num_documents, "n_tokens": num_tokens}]
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    *,
    end_id: int,
    tokenizer: str = DEFAULT_TOKENIZER,
    files: int | None = None,
    block_ids: int = 1 << 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each whole text, append ``end_id`` and write bit-packed files. Return the manifest.

    ``folder`` must be new or empty. The default is one file per 32 MB of input, capped at the
    shuffle partition count but no fewer than the default parallelism. A null or empty text is
    stored as just ``end_id``, and a long text spans blocks. Rows with duplicate ids are all written,
    sorted by text. Rows with a null id cannot be ordered and are dropped. Empty input gives an
    empty manifest.
    """
    spark = docs.sparkSession
    loaded_tokenizer = load_tokenizer(tokenizer)
    folder = prepare_output_folder(spark, folder)
    write_partition = partial(
        _write_file,
        folder=folder,
        tokenizer=spark.sparkContext.broadcast(loaded_tokenizer),
        bits=bits_for(max(end_id, *loaded_tokenizer.get_vocab().values())),
        end_id=end_id,
        block_ids=block_ids,
    )
    if files is None:
        files_by_size = min(
            estimate_size_bytes(docs) // _INPUT_BYTES_PER_FILE,
            get_shuffle_partitions(docs),
        )
        files = max(files_by_size, spark.sparkContext.defaultParallelism)
    sorted_docs = (
        docs.select(column(id_column).cast("bigint"), text_of(text_column))
        .toDF("doc_id", "text")
        .filter("doc_id IS NOT NULL")
        .repartitionByRange(files, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    file_stats = stage(sorted_docs.mapInArrow(write_partition, _FILE_STATS_SCHEMA))
    running_totals = with_running_sum(
        file_stats, ["first_id"], "n_tokens", "through", "overall"
    )
    manifest = running_totals.selectExpr(
        *file_stats.columns, "through - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _plan_reads(reader: PackedReader, doc_ids: list[int] | None) -> list[np.ndarray]:
    """Split the requested documents' indices within a file into contiguous runs, one per read."""
    if doc_ids is not None:
        return list(np.flatnonzero(np.isin(reader.doc_ids, doc_ids)).reshape(-1, 1))
    run_ids = reader.starts[:-1] // _TOKENS_PER_READ
    return np.split(np.arange(len(run_ids)), np.flatnonzero(np.diff(run_ids)) + 1)


def _build_token_id_array(
    token_ids: np.ndarray, lengths: np.ndarray, as_bytes: bool
) -> pa.Array:
    if not as_bytes:
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(lengths), pa.int32()), token_ids.view(np.int32)
        )
    offsets = pa.array(
        lengths_to_offsets(lengths) * token_ids.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(token_ids)]
    )


def _read_files(batches, folder, doc_ids, as_bytes) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as file:
            reader = PackedReader(file)
            for doc_indices in _plan_reads(reader, doc_ids):
                starts, stops = (
                    reader.starts[doc_indices],
                    reader.starts[doc_indices + 1],
                )
                token_ids = _build_token_id_array(
                    reader.tokens(starts[0], stops[-1]), stops - starts, as_bytes
                )
                columns = [
                    reader.doc_ids[doc_indices],
                    entry["start"] + starts,
                    stops - starts,
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(
    spark: SparkSession,
    folder: str,
    *,
    doc_ids: Collection[int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``doc_ids`` is given, only the files and blocks containing those documents are read. ``ids``
    is an array, or a binary value of little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    if doc_ids is not None:
        doc_ids = list(doc_ids)
        requested_ids = F.lit(doc_ids).cast("array<bigint>")
        in_range = F.exists(
            requested_ids,
            lambda doc_id: doc_id.between(F.col("first_id"), F.col("last_id")),
        )
        manifest = manifest.filter(in_range)
    read_partition = partial(
        _read_files,
        folder=qualify_path(spark, folder),
        doc_ids=doc_ids,
        as_bytes=as_bytes,
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return (
        manifest.select("file", "start")
        .repartition(max(manifest.count(), 1))
        .mapInArrow(
            read_partition,
            f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
        )
    )

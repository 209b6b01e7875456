"""Read and write a corpus as binary files of Simple-8b encoded token ids.

A file consists of little-endian 64-bit words:

    magic | encoded ids | block words | block starts | document ids | document starts | counts

``block words`` and ``block starts`` hold the word offset and token offset of each block, and
``document starts`` holds the token offset of each document; all three end with the total.
``counts`` holds the number of encoded words, blocks and documents.

Documents with a null id come last and have no entry in ``document ids``. A file that contains any
has two extra words after ``counts``: the number of such documents and ``NO_DOC_IDS_MARKER``.

Each task attempt writes to unique file names. The Parquet table ``manifest``, which Spark commits
last, lists the valid files, so failed and retried tasks cannot corrupt the output.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, lit, when, xxhash64

from shiftline.functions.numbers import zero_if_null
from shiftline.functions.windows import preceding_rows_window
from shiftline.llm import simple8b
from shiftline.llm.runtime import to_binary_array, repartition_groups, text_chunks
from shiftline.llm.tokenizing import ID_TYPE, get_worker_encoder
from shiftline.sources.shipping import distribute_package
from shiftline.sources.task_folder import TaskFolder

MAGIC = b"SIMPLE8B"
NO_DOC_IDS_MARKER = b"NODOCIDS"
FILE_BYTES = 256 << 20

_MANIFEST_SCHEMA = "task int, file_no int, name string, n_docs bigint, n_ids bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TEXT_CHUNK_BYTES = 2 << 20
_TOKEN_BATCH_SIZE = 1 << 19

EncodedChunk = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the token ids ordered by ``id_col``.

    Files roll over at a document boundary after roughly ``file_bytes``. Null texts are treated as
    empty, duplicate rows are all written, and rows with a null id come last, ordered by a hash of
    their text. Fails if ``folder`` already contains a manifest.
    """
    distribute_package(docs.sparkSession)
    output_folder = TaskFolder.of(docs.sparkSession, folder)
    texts = docs.select(col(id_col).cast("bigint"), text_col).toDF("doc_id", "text")
    (
        texts.orderBy(
            asc_nulls_last("doc_id"), when(isnull("doc_id"), xxhash64("text"))
        )
        .mapInArrow(
            partial(_write_files, output_folder, tokenizer_path, end_id, file_bytes),
            _MANIFEST_SCHEMA,
        )
        .write.parquet(f"{folder}/manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for each document written to ``folder``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian 32-bit token ids.
    """
    distribute_package(spark)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    token_offset = F.sum("n_ids").over(
        preceding_rows_window([lit(0)], ["task", "file_no"])
    )
    files = repartition_groups(
        manifest.select("name", zero_if_null(token_offset).alias("start")),
        manifest.count(),
    )
    return files.mapInArrow(
        partial(_read_files, TaskFolder.of(spark, folder)), _DOCUMENTS_SCHEMA
    )


class TokenFile:
    """Random-access reader for an open token file that reads only the requested blocks.

    Documents beyond the end of ``doc_ids`` have a null id.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        if file.size() < 32 or file.read_at(8, 0) != MAGIC:
            raise ValueError("not a token file")
        count, marker = struct.unpack("<q8s", file.read_at(16, file.size() - 16))
        n_null_ids, end = (
            (count, file.size() - 16)
            if marker == NO_DOC_IDS_MARKER
            else (0, file.size())
        )
        n_words, n_blocks, n_docs = struct.unpack("<3q", file.read_at(24, end - 24))
        sizes = [n_blocks + 1, n_blocks + 1, n_docs - n_null_ids, n_docs + 1]
        if end != 8 * (1 + n_words + sum(sizes) + 3):
            raise ValueError("the token file is incomplete")
        index = np.split(
            self._words(n_words, n_words + sum(sizes)).view("<i8"), np.cumsum(sizes)
        )
        self._block_words, self._block_starts, self.doc_ids, self.doc_starts, _ = index

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)`` of this file."""
        start_block = np.searchsorted(self._block_starts, start, "right") - 1
        end_block = np.searchsorted(self._block_starts, end)
        token_ids = simple8b.decode(
            self._words(self._block_words[start_block], self._block_words[end_block])
        )
        return token_ids[start - self._block_starts[start_block] :][
            : end - start
        ].astype(ID_TYPE)

    def _words(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(8 * (end - start), 8 * (1 + start)), "<u8"
        )


def _write_files(
    folder: TaskFolder,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    encoder = get_worker_encoder(tokenizer_path)
    encoded_chunks = (
        (
            chunk["doc_id"].drop_null().to_numpy().copy(),
            *encoder.encode(chunk["text"], end_id),
        )
        for chunk in text_chunks(
            batches, chunk_bytes=min(_TEXT_CHUNK_BYTES, file_bytes)
        )
    )
    for file_no, first_chunk in enumerate(encoded_chunks):
        name = f"tokens-{partition_id:06d}-{file_no:03d}-{uuid.uuid4().hex}.s8b"
        with folder.create(name) as file:
            n_docs, n_tokens = _write_token_file(
                file, chain([first_chunk], encoded_chunks), file_bytes
            )
        sort_keys = {
            "task": pa.array([partition_id], pa.int32()),
            "file_no": pa.array([file_no], pa.int32()),
        }
        yield pa.record_batch(
            {**sort_keys, "name": [name], "n_docs": [n_docs], "n_ids": [n_tokens]}
        )


def _write_token_file(
    file: pa.NativeFile, chunks: Iterator[EncodedChunk], file_bytes: int
) -> tuple[int, int]:
    """Write ``chunks`` until the file is full, and return its document and token counts."""
    file.write(MAGIC)
    n_words = n_tokens = 0
    index_parts = []
    for doc_ids, token_ids, offsets in chunks:
        words, block_words = simple8b.encode(token_ids)
        file.write(words.astype("<u8", copy=False))
        block_starts = np.arange(0, len(token_ids), simple8b.BLOCK_VALUES)
        index_parts.append(
            (
                n_words + block_words,
                n_tokens + block_starts,
                doc_ids,
                n_tokens + offsets[:-1],
            )
        )
        n_words = n_words + len(words)
        n_tokens = n_tokens + len(token_ids)
        if 8 * n_words >= file_bytes:
            break
    block_words, block_starts, doc_ids, doc_starts = map(
        np.concatenate, zip(*index_parts)
    )
    counts = [n_words, len(block_words), len(doc_starts)]
    index = [
        block_words,
        [n_words],
        block_starts,
        [n_tokens],
        doc_ids,
        doc_starts,
        [n_tokens],
        counts,
    ]
    file.write(np.concatenate(index, dtype="<i8"))
    if n_null_ids := len(doc_starts) - len(doc_ids):
        file.write(struct.pack("<q8s", n_null_ids, NO_DOC_IDS_MARKER))
    return len(doc_starts), n_tokens


def _read_files(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with folder.open(entry["name"]) as file:
            reader = TokenFile(file)
            batch_starts = np.flatnonzero(
                np.diff(reader.doc_starts[:-1] // _TOKEN_BATCH_SIZE, prepend=-1)
            )
            null_ids = pa.nulls(
                len(reader.doc_starts) - 1 - len(reader.doc_ids), pa.int64()
            )
            doc_ids = pa.concat_arrays([pa.array(reader.doc_ids), null_ids])
            for start_doc, end_doc in zip(
                batch_starts, [*batch_starts[1:], len(doc_ids)]
            ):
                offsets = reader.doc_starts[start_doc : end_doc + 1]
                token_ids = to_binary_array(
                    reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start_doc:end_doc],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": token_ids.cast(pa.binary()),
                    }
                )

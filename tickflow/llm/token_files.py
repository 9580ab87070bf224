"""Store token ids as fixed-length sequences in Arrow IPC files, which a trainer can memory-map for zero-copy reads.

Documents are concatenated in ``doc_id`` order, each terminated by an EOS token, and split into sequences. A row holds
one sequence's ``input_ids`` and ``attention_mask`` as fixed-size lists, and the ``documents`` that start in it. Each
task writes one file for its range partition, and only the file's last sequence is padded. A Parquet manifest lists the
files in order. It is committed last, so orphan files from failed or retried tasks are never read.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from tickflow import storage
from tickflow.llm.arrays import from_lists, lengths_to_offsets, to_lists, to_structs
from tickflow.llm.frames import broadcast_with_worker_cache, split_batches, store
from tickflow.llm.pretokens import TextEncoder, WordSplitter, pack_ids

_SLICE_BYTES = 2**20
_WORDS_PER_CALL = 512
_MANIFEST_SCHEMA = "part int, file string, n_tokens long, n_sequences long"
_DOC_START_TYPE = pa.struct({"doc_id": pa.int64(), "offset": pa.int32()})


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence packing settings. ``end_id`` is both the EOS token after each document and the padding token."""

    sequence_length: int = 2048
    batch_sequences: int = 256
    end_id: int = 0


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow filesystem and path. Local files are memory-mapped."""
    filesystem, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem
    ), path


def _open_ipc_file(folder: str, filename: str) -> pa.ipc.RecordBatchFileReader:
    filesystem, path = _resolve_filesystem(folder)
    return pa.ipc.open_file(filesystem.open_input_file(f"{path}/{filename}"))


class _LibraryEncoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, column: pa.Array) -> pa.ListArray:
        ids = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in column.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def _encode_words(
    tokenizer: Tokenizer, words: pa.BinaryArray
) -> tuple[np.ndarray, np.ndarray]:
    word_strings = words.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
    token_ids = []
    lengths = []
    for start in range(0, len(word_strings), _WORDS_PER_CALL):
        chunk = word_strings[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        token_ids += encoding.ids
        lengths.append(np.bincount(encoding.word_ids, minlength=len(chunk)))
    return np.array(token_ids), lengths_to_offsets(np.concatenate(lengths))


def _make_text_encoder(tokenizer: Tokenizer) -> TextEncoder | _LibraryEncoder:
    """Build an encoder. Plain byte-level tokenizers encode words independently, so each distinct word is encoded once."""
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    splitter = tokenizer.pre_tokenizer
    uses_byte_level_regex = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    has_added_tokens = any(
        not token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not uses_byte_level_regex
        or has_added_tokens
        or tokenizer.normalizer is not None
    ):
        return _LibraryEncoder(tokenizer)
    word_tokenizer = Tokenizer(tokenizer.model)
    word_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return TextEncoder(
        WordSplitter(splitter.pre_tokenize_str), partial(_encode_words, word_tokenizer)
    )


class _SequenceWriter:
    """Packs documents into record batches with a fixed number of sequences; only the last batch may have fewer."""

    def __init__(self, sink: pa.NativeFile, layout: SequenceLayout, id_type: type):
        self._layout = layout
        self._id_type = id_type
        self.n_tokens = 0
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(id_type), layout.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
                "documents": pa.list_(_DOC_START_TYPE),
            }
        )
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._ids = np.empty(0, id_type)
        self._starts = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        ids, offsets = from_lists(token_ids)
        self._starts = np.append(
            self._starts, len(self._ids) + offsets[:-1] + np.arange(len(doc_ids))
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ids = np.append(
            self._ids,
            np.insert(ids.astype(self._id_type), offsets[1:], self._layout.end_id),
        )
        batch_tokens = self._layout.sequence_length * self._layout.batch_sequences
        while len(self._ids) >= batch_tokens:
            self._write(batch_tokens)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._writer.close()

    def _write(self, n_tokens: int) -> None:
        length = self._layout.sequence_length
        ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % length),
            constant_values=self._layout.end_id,
        )
        mask = np.arange(len(ids)) < n_tokens
        doc_offsets = np.searchsorted(self._starts, np.arange(0, len(ids) + 1, length))
        n_docs = doc_offsets[-1]
        documents = to_structs(
            doc_id=self._doc_ids[:n_docs],
            offset=np.int32(self._starts[:n_docs] % length),
        )
        sequences = [
            pa.FixedSizeListArray.from_arrays(values, length) for values in (ids, mask)
        ]
        self._writer.write_batch(
            pa.record_batch(
                [*sequences, to_lists(documents, doc_offsets)], self._schema
            )
        )
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_docs:]
        self._starts = self._starts[n_docs:] - n_tokens
        self.n_tokens += n_tokens


def _load_tokenizer(definition: str) -> tuple[TextEncoder | _LibraryEncoder, int]:
    """Load a tokenizer from JSON and return its encoder and maximum token id."""
    tokenizer = Tokenizer.from_str(definition)
    return _make_text_encoder(tokenizer), max(tokenizer.get_vocab().values())


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Callable[[], tuple],
    layout: SequenceLayout,
) -> Iterator[pa.RecordBatch]:
    chunks = split_batches(batches, "text", _SLICE_BYTES)
    if (docs := next(chunks, None)) is None:
        return
    (encoder, max_token_id), task = tokenizer(), TaskContext.get()
    id_type = np.uint16 if max(max_token_id, layout.end_id) < 2**16 else np.uint32
    filesystem, path = _resolve_filesystem(folder)
    filename = f"sequences-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
    with filesystem.open_output_stream(f"{path}/{filename}") as sink:
        writer = _SequenceWriter(sink, layout, id_type)
        while docs is not None:
            writer.add(docs["doc_id"], encoder.encode(docs["text"]))
            docs = next(chunks, None)
        writer.close()
    counts = {
        "n_tokens": [writer.n_tokens],
        "n_sequences": [-(-writer.n_tokens // layout.sequence_length)],
    }
    yield pa.record_batch(
        {"part": np.int32([task.partitionId()]), "file": [filename], **counts}
    )


def write_sequences(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    layout: SequenceLayout = SequenceLayout(),
) -> None:
    """Tokenize whole texts with a ``tokenizers`` file and write them to a shared ``folder`` that has no manifest yet.

    ``folder`` is an absolute path or a URI. Token ids use 16 bits if the vocabulary fits, otherwise 32. The tokenizer
    adds no special tokens and encodes special-token strings as ordinary text. A null or empty text produces only the
    EOS token, and a long text spans as many sequences as needed. Null document ids sort last. Duplicate rows are all
    written, with ties on id broken by text hash. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds sequences")
    storage.make_directory(spark, folder)
    tokenizer = broadcast_with_worker_cache(
        spark, _load_tokenizer, Path(tokenizer_file).read_text(encoding="utf-8")
    )
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    texts = sorted_docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    manifest = store(
        texts.mapInArrow(
            partial(_write_file, folder=folder, tokenizer=tokenizer, layout=layout),
            _MANIFEST_SCHEMA,
        )
    )
    cumulative_window = Window.orderBy("part")
    start_offsets = {
        "first_token": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
        "first_sequence": F.sum("n_sequences").over(cumulative_window)
        - col("n_sequences"),
    }
    manifest.withColumns(start_offsets).write.parquet(f"{folder}/manifest")
    storage.release(manifest)


def _read_file_documents(
    reader: pa.ipc.RecordBatchFileReader, token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents of a file starting at global ``token_offset``, carrying each batch's last one into the next."""
    ids = np.empty(0, np.int32)
    starts = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch_index in range(reader.num_record_batches):
        batch = reader.get_batch(batch_index)
        documents = batch["documents"].flatten()
        row_indices = batch["documents"].value_parent_indices().to_numpy()
        row_starts = len(ids) + row_indices * batch["input_ids"].type.list_size
        starts = np.append(starts, row_starts + documents.field("offset").to_numpy())
        doc_ids = pa.concat_arrays([doc_ids, documents.field("doc_id")])
        ids = np.append(
            ids,
            np.int32(
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            ),
        )
        if batch_index == reader.num_record_batches - 1:
            starts = np.append(starts, len(ids))
        n_complete, end = len(starts) - 1, starts[-1]
        complete_docs = {
            "doc_id": doc_ids[:n_complete],
            "start": token_offset + starts[:-1],
            "token_ids": to_lists(ids[:end], starts),
        }
        yield pa.record_batch(complete_docs)
        ids = ids[end:]
        starts = starts[-1:] - end
        doc_ids = doc_ids[n_complete:]
        token_offset = token_offset + end


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            for docs in _read_file_documents(
                _open_ipc_file(folder, entry["file"]), entry["first_token"]
            ):
                yield (
                    docs.set_column(2, "packed_ids", pack_ids(docs["token_ids"]))
                    if packed
                    else docs
                )


def read_documents(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and ``token_ids``, including the EOS token.

    If ``packed`` is set, return the ids as ``packed_ids`` (little-endian 32-bit integers), which Spark ingests faster.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "first_token")
    by_file = manifest.repartition(max(manifest.count(), 1))
    ids_field = "packed_ids binary" if packed else "token_ids array<int>"
    return by_file.mapInArrow(
        partial(_read_files, folder=folder, packed=packed),
        f"doc_id long, start long, {ids_field}",
    )


class SequenceFiles:
    """Random-access training dataset: ``files[i]`` returns sequence ``i``'s token ids and mask as zero-copy views."""

    def __init__(self, folder: str):
        filesystem, path = _resolve_filesystem(folder)
        self._folder, self._readers = folder, {}
        self._manifest = (
            ds.dataset(f"{path}/manifest", filesystem=filesystem)
            .to_table()
            .sort_by("part")
        )
        self._offsets = lengths_to_offsets(self._manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_index = int(np.searchsorted(self._offsets, index, side="right")) - 1
        if file_index not in self._readers:
            self._readers[file_index] = _open_ipc_file(
                self._folder, self._manifest["file"][file_index].as_py()
            )
        reader = self._readers[file_index]
        batch_index, row = divmod(
            index - int(self._offsets[file_index]), reader.get_batch(0).num_rows
        )
        batch = reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

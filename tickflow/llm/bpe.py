"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark task.

Each word is stored as one row per token. A recursive query joins these rows to the merge table and merges each
word's leftmost lowest-rank pair until no mergeable pairs remain. Decoding joins the token ids to the vocabulary
and concatenates their bytes in order. There is no shuffle; only the vocabulary is broadcast.
"""

import base64
from collections.abc import Callable, Sequence
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tickflow.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_lists,
)
from tickflow.llm.frames import (
    BatchCompute,
    with_struct_fields,
    broadcast_with_worker_cache,
    get_row_sizes,
    slice_by_size,
    make_task_udf,
)
from tickflow.llm.pretokens import SPLIT_PATTERN, TextEncoder, WordSplitter, pack_ids

# Each row is a token covering bytes [start, stop) of the word at byte offset `word`. Token ids are ranks, so the
# minimum of (merged, start, stop), packed into one integer, identifies the pair to merge. The pair's right row
# becomes the merged token, its left row is dropped, and the preceding row's `next_token` is updated.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, stop, token, next_token, false AS settled FROM word_bytes
    UNION ALL
    SELECT
        word,
        CASE WHEN start = pair_middle THEN pair_start ELSE start END,
        stop,
        CASE WHEN start = pair_middle THEN merged ELSE token END,
        CASE WHEN stop = pair_start THEN merged ELSE next_token END,
        merged IS NULL
    FROM (SELECT * FROM tokens WHERE NOT settled)
    LEFT JOIN (
        SELECT word, (best >> 32)::INT AS merged, (best >> 16 & 65535)::INT AS pair_start,
            (best & 65535)::INT AS pair_middle
        FROM (
            SELECT word, min(merged * 4294967296 + start::BIGINT * 65536 + stop) AS best
            FROM tokens JOIN merges ON pair = token * 4294967296 + next_token
            WHERE NOT settled
            GROUP BY word
        )
    ) USING (word)
    WHERE start IS DISTINCT FROM pair_start
)
SELECT word + start AS place, token FROM tokens WHERE settled
"""

# Two tokens can merge if their concatenated bytes are in the vocabulary.
CREATE_MERGES_SQL = """
CREATE TABLE merges AS
SELECT head.token * 4294967296 + tail.token AS pair, whole.token::BIGINT AS merged
FROM (SELECT token, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = whole.hex[:cut]
JOIN vocabulary AS tail ON tail.hex = whole.hex[cut + 1:]
"""

LOOKUP_WHOLE_WORDS_SQL = (
    "SELECT word, token FROM words JOIN vocabulary ON spelling = unhex(hex)"
)

CONCATENATE_TOKENS_SQL = """
SELECT text, CASE WHEN count(hex) = count(*) THEN unhex(string_agg(hex, '' ORDER BY place)) END AS decoded
FROM text_tokens LEFT JOIN vocabulary USING (token)
GROUP BY text
"""

_OUTPUT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "binary"}
_ROWS_PER_QUERY = 2**17
_PIECE_BYTES = 64
_MAX_PIECE_BYTES = 2**16 - 1
_BOUNDARY_TOKENS = 4


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: it lacks a token for some bytes")
    return ranks


class MergeTable:
    """A BPE vocabulary and merge table in an in-process DuckDB, single-threaded because each task has one core."""

    def __init__(self, ranks: dict[bytes, int]):
        self._spellings = {
            token_id: token_bytes for token_bytes, token_id in ranks.items()
        }
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        # Disable join reordering: DuckDB cannot estimate the cardinality of recursive CTEs or Arrow tables.
        self._db = duckdb.connect(
            config={
                "threads": 1,
                "disabled_optimizers": "join_order,build_side_probe_side",
            }
        )
        vocabulary = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "hex": [token.hex() for token in ranks],
            }
        )
        self._db.from_arrow(vocabulary).create("vocabulary")
        self._db.execute(CREATE_MERGES_SQL)

    def _query(
        self, sql: str, table_name: str, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        self._db.register(table_name, pa.table(columns))
        return self._db.sql(sql).to_arrow_table()

    def _contract_at_once(self, words: pa.BinaryArray) -> pa.ListArray:
        data, offsets = from_binary(words)
        lengths = np.diff(offsets)
        if lengths.max() > _MAX_PIECE_BYTES:
            raise ValueError(
                f"the vocabulary's merges reach over more than {_MAX_PIECE_BYTES} bytes"
            )
        tokens = self._byte_tokens[data]
        starts = concat_ranges(0, lengths).astype(np.int32)
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "start": starts,
            "stop": starts + 1,
            "token": tokens,
            "next_token": next_tokens,
        }
        result = self._query(
            MERGE_PAIRS_SQL,
            "word_bytes",
            word=np.repeat(np.int32(offsets[:-1]), lengths),
            **columns,
        )
        token_by_offset = np.full(len(data), -1, np.int32)
        token_by_offset[result["place"].to_numpy()] = result["token"].to_numpy()
        return to_lists(
            token_by_offset[token_by_offset >= 0],
            lengths_to_offsets(token_by_offset >= 0)[offsets],
        )

    def _contract(self, words: pa.BinaryArray) -> pa.ListArray:
        batches = slice_by_size(get_row_sizes(words), _ROWS_PER_QUERY)
        return pa.concat_arrays(
            [self._contract_at_once(words[batch]) for batch in batches]
        )

    def _spell(self, tokens: list[int]) -> bytes:
        return b"".join(map(self._spellings.get, tokens))

    def _contract_long(self, words: list[bytes]) -> pa.ListArray:
        """Encode long words in pieces and re-encode the boundaries, since query cost is quadratic in word length."""
        cache: dict[bytes, list[int]] = {}

        def encode_cached(pieces: list[bytes]) -> list[list[int]]:
            if uncached := list(set(pieces).difference(cache)):
                cache.update(
                    zip(
                        uncached,
                        self._contract(pa.array(uncached, pa.binary())).to_pylist(),
                    )
                )
            return [cache[piece] for piece in pieces]

        word_pieces = [
            [
                word[start : start + _PIECE_BYTES]
                for start in range(0, len(word), _PIECE_BYTES)
            ]
            for word in words
        ]
        encodings = encode_cached([piece for pieces in word_pieces for piece in pieces])
        encode_cached(
            [
                self._spell(left[-_BOUNDARY_TOKENS:] + right[:_BOUNDARY_TOKENS])
                for left, right in zip(encodings, encodings[1:])
            ]
        )
        merged = [
            _merge_piece_encodings(
                encode_cached(pieces),
                lambda boundary: encode_cached([self._spell(boundary)])[0],
            )
            for pieces in word_pieces
        ]
        return pa.array(merged, pa.list_(pa.int32()))

    def encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words into flat token ids and per-word offsets. A word in the vocabulary maps to one token."""
        is_long = get_row_sizes(words) > _PIECE_BYTES
        short_idx = np.flatnonzero(~is_long)
        long_idx = np.flatnonzero(is_long)
        vocab_matches = self._query(
            LOOKUP_WHOLE_WORDS_SQL, "words", word=np.arange(len(words)), spelling=words
        )
        encodings = [self._contract(words.take(short_idx))] if len(short_idx) else []
        encodings.append(self._contract_long(words.take(long_idx).to_pylist()))
        encodings.append(
            to_lists(
                vocab_matches["token"].to_numpy(), np.arange(len(vocab_matches) + 1)
            )
        )
        encoding_idx = np.argsort(np.append(short_idx, long_idx))
        encoding_idx[vocab_matches["word"].to_numpy()] = len(words) + np.arange(
            len(vocab_matches)
        )
        return from_lists(pa.concat_arrays(encodings).take(encoding_idx))

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, or null if any id is not in the vocabulary."""
        text_indices = offsets_to_parent_indices(
            lengths_to_offsets(get_row_sizes(token_ids))
        ).astype(np.int32)
        positions = np.arange(len(text_indices), dtype=np.int32)
        result = self._query(
            CONCATENATE_TOKENS_SQL,
            "text_tokens",
            text=text_indices,
            place=positions,
            token=token_ids.flatten(),
        )
        decoded = dict(zip(result["text"].to_pylist(), result["decoded"].to_pylist()))
        return pa.array(
            [decoded.get(i, b"") for i in range(len(token_ids))], pa.binary()
        )


def _merge_piece_encodings(
    encodings: list[list[int]], reencode: Callable[[list[int]], list[int]]
) -> list[int]:
    """Combine the encodings of a word's consecutive pieces into the encoding of the whole word.

    A token sequence is a word's encoding if and only if each adjacent pair is the encoding of its own bytes.
    A boundary is therefore resolved once re-encoding the window around it leaves the first and last tokens unchanged.
    """
    tokens = list(encodings[0])
    for piece in encodings[1:]:
        radius = _BOUNDARY_TOKENS
        while True:
            boundary = tokens[-radius:] + piece[:radius]
            reencoded = reencode(boundary)
            if (len(tokens) <= radius or reencoded[0] == boundary[0]) and (
                len(piece) <= radius or reencoded[-1] == boundary[-1]
            ):
                break
            radius *= 2
        tokens[-radius:] = reencoded + piece[radius:]
    return tokens


def _make_encoder(ranks: dict[bytes, int], outputs: Sequence[str]) -> BatchCompute:
    table = MergeTable(ranks)
    encoder = TextEncoder(
        WordSplitter(regex.compile(SPLIT_PATTERN).findall), table.encode_words
    )
    converters = {
        "token_ids": lambda token_ids: token_ids,
        "packed_ids": pack_ids,
        "decoded": table.decode,
    }

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = encoder.encode(texts)
        return [converters[name](token_ids) for name in outputs]

    return encode_batch


def _make_decoder(ranks: dict[bytes, int]) -> BatchCompute:
    table = MergeTable(ranks)
    return lambda token_ids: [table.decode(token_ids)]


def encode(
    docs: DataFrame, rank_file: str, outputs: Sequence[str] = ("token_ids",)
) -> DataFrame:
    """Encode the full text of each document and add the columns listed in ``outputs``.

    The options are ``token_ids`` (an array of ids), ``packed_ids`` (the same ids as little-endian 32-bit integers) and
    ``decoded`` (the ids decoded back to bytes in the same task).

    Each ``SPLIT_PATTERN`` match is encoded separately, without special tokens; rank ties go to the leftmost pair.
    Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Texts and words may have any
    length. Only ``text`` is read, so rows with a null ``doc_id`` and duplicate rows are encoded like any others.
    Output columns replace existing columns of the same name, and empty input produces empty output.
    """
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession,
        partial(_make_encoder, outputs=outputs),
        read_ranks(rank_file),
    )
    schema = ", ".join(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs)
    return with_struct_fields(
        docs, schema, make_task_udf(schema, get_encoder)(make_valid_utf8("text"))
    )


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column: empty for a null or empty list, null if any id is unknown."""
    get_decoder = broadcast_with_worker_cache(
        df.sparkSession, _make_decoder, read_ranks(rank_file)
    )
    return with_struct_fields(
        df,
        "decoded binary",
        make_task_udf("decoded binary", get_decoder, _ROWS_PER_QUERY)("token_ids"),
    )

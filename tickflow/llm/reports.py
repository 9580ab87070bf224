"""Report jobs that run each operator on a data folder with production settings, giving one summary row per document.

Texts and token ids are reported as checksums, so that runs can be compared without keeping their output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tickflow.llm import (
    bpe,
    decontamination,
    doubling,
    hilbert,
    line_templates,
    repetition,
    simhash,
    suffix_dedup,
    token_files,
    toxicity,
)
from tickflow.llm.pretokens import get_vocabulary_path
from tickflow.sources.tables import table_path
from tickflow.storage import create_temp_directory

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
N_SHARDS = 24
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _n_tokens() -> Column:
    return (octet_length("packed_ids") / 4).cast("long").alias("n_tokens")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hexadecimal and the minimum id of its near-duplicate group."""
    clustered = simhash.find_near_duplicates(read_corpus_table(spark, data_dir))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clustered.select("doc_id", fingerprint, "component_id", "is_representative")


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and size.

    A document's size is its UTF-8 byte length plus eight for its id. Changing the shard count requires a full
    reshard, so ``grown_shard`` is always null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata_columns = {
        "size": octet_length(text_bytes).cast("long") + 8,
        "text_crc32": crc32(text_bytes),
    }
    docs = read_corpus_table(spark, data_dir).withColumns(metadata_columns)
    sharded = hilbert.assign_shards(docs, ["lang", "source", "size"], N_SHARDS)
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    metrics = repetition.judge_repetition(read_corpus_table(spark, data_dir))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return metrics.select(
        "doc_id", *count_columns, "base_failed", "kept", "dup_line_chars", failed_rules
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the ids are marked ``held_out`` and excluded from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    model = toxicity.fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model, TOXICITY_THRESHOLD).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("offending").alias("n_offending"),
        get("offending.sentence", 0).alias("first_offending"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with checksums of the token ids and the decoded bytes."""
    docs = read_corpus_table(spark, data_dir)
    return bpe.encode(
        docs, get_vocabulary_path(RANK_FILE, tokenizer_dir), ["packed_ids", "decoded"]
    ).select(
        "doc_id",
        _n_tokens(),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings that occur more than once in the corpus."""
    cleaned = suffix_dedup.remove_repeated_bytes(read_corpus_table(spark, data_dir))
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 20-word windows that duplicate an earlier occurrence."""
    cleaned = doubling.remove_repeated_windows(read_corpus_table(spark, data_dir))
    kept_sha256 = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_words", "n_removed", kept_sha256, "longest_repeat"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the item id, word count and edits of its longest match."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    lengths = transform("matches", lambda match: match["stop"] - match["start"])
    longest_match = get(
        "matches", array_position(lengths, array_max(lengths)).cast("int") - 1
    )
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "contaminated",
        size(array_distinct("matches.item_id")).alias("n_items"),
        coalesce(array_max(lengths), lit(0)).alias("matched_words"),
        longest_match["item_id"].alias("item_id"),
        longest_match["edits"].alias("edits"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as Arrow files to ``output`` or a temporary directory, then read the documents back."""
    output_dir = output or create_temp_directory(spark)
    docs = read_corpus_table(spark, data_dir)
    token_files.write_sequences(
        docs, output_dir, get_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return token_files.read_documents(spark, output_dir, packed=True).select(
        "doc_id", "start", _n_tokens(), crc32("packed_ids").alias("ids_crc32")
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines whose template recurs across documents."""
    cleaned = line_templates.drop_template_lines(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "kept_text")


JOBS = (
    near_duplicate_groups,
    hilbert_shards,
    repetition_quality,
    toxicity_scores,
    bpe_round_trip,
    repeated_bytes,
    repeated_windows,
    benchmark_leaks,
    token_file_round_trip,
    boilerplate_lines,
)

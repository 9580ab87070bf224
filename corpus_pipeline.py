"""Pipeline from raw documents to token ids: quality filtering, line dedup, near dedup, decontamination and BPE.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
returns the same columns as its input, regardless of their names. All stages accept an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tickflow.llm import bpe
from tickflow.llm.decontamination import find_contamination
from tickflow.llm.frames import store
from tickflow.llm.line_templates import TemplateRules, drop_template_lines
from tickflow.llm.pretokens import get_vocabulary_path
from tickflow.llm.repetition import judge_repetition
from tickflow.llm.reports import RANK_FILE, read_corpus_table
from tickflow.llm.simhash import find_near_duplicates
from tickflow.storage import release


def _run_preserving_input_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform to ``doc_id`` and ``text``, temporarily aliasing other columns to avoid name collisions."""
    passthrough_columns = [
        name for name in docs.columns if name not in ("doc_id", "text")
    ]
    aliases = [
        (
            f"other_{passthrough_columns.index(name)}"
            if name in passthrough_columns
            else name
        )
        for name in docs.columns
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short or too repetitive. Each row is evaluated independently."""
    return _run_preserving_input_columns(
        docs, lambda df: judge_repetition(df).filter("kept")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that match a recurring template and recompute ``n_chars``.

    Each template is retained in the first document that contains it, so one copy of a text with many near duplicates
    is preserved and identical texts stay identical. Rows are kept even if all their lines are dropped; nulls stay null.
    """

    def remove_templates(df: DataFrame) -> DataFrame:
        return drop_template_lines(df, TemplateRules(keep_first=True)).withColumn(
            "text", col("kept_text")
        )

    cleaned_df = _run_preserving_input_columns(docs, remove_templates)
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near duplicates.

    Exact duplicate rows are grouped together, and all null and empty texts form a single group.
    """
    return _run_preserving_input_columns(
        docs,
        lambda df: find_near_duplicates(df, shingle_words=4, radius=4).filter(
            "is_representative"
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` table item. Rows are evaluated independently; null texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return _run_preserving_input_columns(
        docs,
        lambda df: find_contamination(df, benchmark_df).filter(~col("contaminated")),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the text).

    Null text is treated as empty. Existing columns with these names are overwritten, and ``decoded`` is dropped.
    """
    encoded_df = bpe.encode(
        docs, get_vocabulary_path(RANK_FILE), ["token_ids", "decoded"]
    )
    round_trips = col("decoded") == coalesce("text", lit("")).cast("binary")
    n_tokens = size("token_ids").cast("long")
    return encoded_df.withColumns(
        {"n_tokens": n_tokens, "round_trips": round_trips}
    ).drop("decoded")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_df)
    return docs

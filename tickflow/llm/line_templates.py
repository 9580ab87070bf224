"""Remove boilerplate lines using log template mining.

As in Drain (He et al., 2017), tokens that look like values are masked, and a fixed-depth tree routes each line to a
leaf by its token count and leading tokens. Drain then merges a leaf's lines sequentially, so its templates depend
on input order and a leaf cannot be partitioned. Here a leaf only counts each token at each position, which is a
plain aggregation. A line's template keeps the tokens with the highest support and replaces the rest with wildcards.
"""

import operator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickflow.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
    to_structs,
)
from tickflow.llm.frames import (
    make_batch_udf,
    with_row_key,
    store,
    restore_input_columns,
)
from tickflow.llm.texts import RollingHash, Spans, split_lines, split_words
from tickflow.storage import release

WILDCARD = "<*>"
# In addition to digits, these characters mark a token as a value: an email address, a URL or a path.
_VALUE_MARKERS = b"@/"

_DROPPED_LINES_TYPE = "array<struct<line: int, template: string>>"
_RESULT_SCHEMA = f"n_lines long, n_dropped long, dropped_lines {_DROPPED_LINES_TYPE}, kept_text string"
_LINES_SCHEMA = "lines array<struct<line: int, leaf: long, shape: long>>"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for extracting templates and dropping the lines that match them.

    Lines are routed by their first ``depth`` tokens, and at least ``min_constant_percent`` of a line's tokens stay in
    its template. A template is frequent if at least ``min_texts`` distinct texts contain it; duplicate texts count
    once and are left to document deduplication. With ``keep_first``, the first document containing a template keeps
    the matching lines, as do its duplicates.
    """

    depth: int = 2
    min_constant_percent: int = 70
    min_texts: int = 10
    keep_first: bool = False


def _is_value(tokens: Spans) -> np.ndarray:
    """Flag the tokens to mask in each line. A line of only values would have no template, so it is left unmasked."""
    is_marker = reduce(
        operator.or_,
        (tokens.data == marker for marker in _VALUE_MARKERS),
        tokens.data - ord("0") < 10,
    )
    is_value = tokens.count_inside(is_marker) > 0
    n_values = np.diff(lengths_to_offsets(is_value)[tokens.offsets])
    return is_value & np.repeat(n_values < tokens.counts, tokens.counts)


def _route_lines(column: pa.Array, depth: int) -> list[pa.Array]:
    """Return each non-blank line's number, ``leaf`` and ``shape`` (a hash of all its tokens after masking)."""
    words = split_words(column)
    lines = split_lines(column)
    line_nums = concat_ranges(0, lines.counts)
    line_offsets = np.searchsorted(words.starts, np.append(0, lines.stops))
    tokens = Spans(words.data, words.starts, words.stops, line_offsets)
    hasher = RollingHash(np.where(_is_value(tokens), GOLDEN_RATIO_64, tokens.hashes()))
    has_tokens = tokens.counts > 0
    starts = line_offsets[:-1][has_tokens]
    counts = tokens.counts[has_tokens]
    leaves = hasher.of(starts, np.minimum(counts, depth)) + mix64(counts)
    shapes = hasher.of(starts, counts)
    routed = to_structs(
        line=line_nums[has_tokens],
        leaf=leaves.view(np.int64),
        shape=shapes.view(np.int64),
    )
    return [to_lists(routed, lines.select(has_tokens).offsets)]


def _mask_tokens(lines: pa.Array) -> list[pa.Array]:
    tokens = split_words(lines)
    return [
        to_lists(
            pc.if_else(_is_value(tokens), WILDCARD, tokens.strings()), tokens.offsets
        )
    ]


def _find_candidate_shapes(
    keyed_docs: DataFrame, lines: DataFrame, min_texts: int
) -> DataFrame:
    """Return ``tokens`` and ``n_texts`` for each distinct shape in leaves large enough to yield a template."""
    example = F.min(struct("row", "line")).alias("example")
    by_text = lines.groupBy("leaf", "shape", "text_hash").agg(example)
    shapes = store(
        by_text.groupBy("leaf", "shape").agg(
            count("*").alias("n_texts"), F.min("example").alias("at")
        )
    )
    large_leaves = store(
        shapes.groupBy("leaf")
        .agg(F.sum("n_texts").alias("total"))
        .filter(col("total") >= min_texts)
    )
    examples = shapes.join(large_leaves, "leaf", "semi").select(
        "at.row", struct("leaf", "shape", "n_texts", "at.line")
    )
    by_row = (
        examples.toDF("row", "wanted")
        .groupBy("row")
        .agg(collect_list("wanted").alias("wanted"))
    )
    with_lines = keyed_docs.join(by_row, "row").select(
        "wanted", split("doc.text", "\n").alias("lines")
    )
    shapes_with_text = transform(
        "wanted", lambda shape: shape.withField("text", get("lines", shape["line"]))
    )
    tokens = make_batch_udf("tokens array<string>", _mask_tokens)("text")[
        "tokens"
    ].alias("tokens")
    candidates = store(
        with_lines.select(inline(shapes_with_text)).select(
            "leaf", "shape", "n_texts", tokens
        )
    )
    release(shapes, large_leaves)
    return candidates


def _extract_templates(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``template`` of each shape that has enough tokens meeting the minimum support."""
    token_keys = ["leaf", "position", "token"]
    fields = shapes.select(
        "leaf", "shape", "n_texts", posexplode("tokens").alias("position", "token")
    )
    token_support = fields.groupBy(*token_keys).agg(F.sum("n_texts").alias("support"))
    token_support = store(token_support.filter(col("support") >= rules.min_texts))
    field = struct("position", "token", coalesce("support", lit(0)).alias("support"))
    grouped = fields.join(token_support, token_keys, "left").groupBy("leaf", "shape")
    by_shape = grouped.agg(sort_array(collect_list(field)).alias("fields"))

    n_variable = floor(
        size("fields").cast("long") * (100 - rules.min_constant_percent) / 100
    ).cast("int")
    with_threshold = by_shape.withColumn(
        "level", get(sort_array("fields.support"), n_variable)
    )
    tokens = transform(
        "fields",
        lambda f: when(f["support"] >= col("level"), f["token"]).otherwise(WILDCARD),
    )
    template = array_join(tokens, " ").alias("template")
    templates = store(
        with_threshold.filter(col("level") >= rules.min_texts).select(
            "leaf", "shape", template
        )
    )
    release(token_support)
    return templates


def _find_template_lines(keyed_docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``row``, ``line`` and ``template`` of every line to drop."""
    route_udf = make_batch_udf(_LINES_SCHEMA, partial(_route_lines, depth=rules.depth))
    routed = keyed_docs.select(
        "row",
        xxhash64("doc.text").alias("text_hash"),
        route_udf("doc.text").alias("routed"),
    )
    lines = store(routed.select("row", "text_hash", inline("routed.lines")))
    shapes = _find_candidate_shapes(keyed_docs, lines, rules.min_texts)
    templates = _extract_templates(shapes, rules)
    parsed = store(
        lines.join(templates, ["leaf", "shape"]).select(
            "row", "line", "text_hash", "template"
        )
    )
    release(lines, shapes, templates)
    by_text = parsed.groupBy("template", "text_hash").agg(F.min("row").alias("row"))
    counts = by_text.groupBy("template").agg(
        count("*").alias("n_texts"), min_by("text_hash", "row").alias("first")
    )
    to_drop = parsed.join(
        store(counts.filter(col("n_texts") >= rules.min_texts)), "template"
    )
    return (
        to_drop.filter(col("text_hash") != col("first"))
        if rules.keep_first
        else to_drop
    )


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Drop the lines whose template recurs across documents.

    Adds ``n_lines``, ``n_dropped``, ``dropped_lines`` (zero-based line numbers and their templates) and
    ``kept_text`` (the remaining lines, unchanged).

    A null text has no lines and stays null. Blank lines are always kept, and long lines are not truncated. Tokens
    tied with the lowest-support constant token are also constant. Duplicate rows count as one text and are all
    returned; for ``keep_first``, null ids sort last. Existing columns with the output names are replaced, and
    empty input gives an empty result.
    """
    if (
        not 0 < rules.min_constant_percent <= 100
        or rules.min_texts < 2
        or rules.depth < 0
    ):
        raise ValueError(
            "min_constant_percent must be 1 to 100, min_texts at least 2, and depth not negative"
        )
    keyed_docs = with_row_key(docs, _RESULT_SCHEMA)
    dropped = sort_array(collect_list(struct("line", "template"))).alias("dropped")
    joined = keyed_docs.join(
        _find_template_lines(keyed_docs, rules).groupBy("row").agg(dropped),
        "row",
        "left",
    ).select(
        "doc",
        coalesce("dropped", array().cast(_DROPPED_LINES_TYPE)).alias("dropped_lines"),
        split("doc.text", "\n").alias("lines"),
    )
    kept_line_nums = array_except(
        sequence(lit(0), array_size("lines") - 1), col("dropped_lines.line")
    )
    results = struct(
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        array_size("dropped_lines").cast("long").alias("n_dropped"),
        "dropped_lines",
        array_join(
            transform(kept_line_nums, lambda line_num: get("lines", line_num)), "\n"
        ).alias("kept_text"),
    )
    return restore_input_columns(joined, results)

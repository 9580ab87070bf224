"""Helpers for building small test corpora. All texts, benchmark items and toxic examples are synthetic."""

import random

import pyarrow as pa

SYLLABLES = "ka lo mi ne su ta vé ro pü zha 語 bi do fe gu".split()
# Edge cases that tend to break operators: null, blank, irregular whitespace and non-ASCII text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE two",
    "\n\nA  B\tC\r\nD \n",
    "İstanbul STRAßE Ǆ   no break \U0001f600\x00 # <b> |",
    "x " * 300,
]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def create_docs_df(spark, texts, ids=None, id_name="doc_id", **extra_columns):
    """Create a multi-partition DataFrame of texts. ``ids`` defaults to sequential integers starting at 0."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table(
        {id_name: ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).repartition(3)


def collect_by_doc_id(df, *columns):
    """Collect the given columns sorted by ``doc_id``: tuples for multiple columns, plain values for one."""
    table = df.toArrow().sort_by("doc_id")
    values = [table[name].to_pylist(maps_as_pydicts="strict") for name in columns]
    return values[0] if len(values) == 1 else list(zip(*values))


def spans_to_tuples(spans):
    return [(span["start"], span["stop"]) for span in spans]

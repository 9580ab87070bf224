from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from tickflow.llm import token_files
from tickflow.llm.pretokens import get_vocabulary_path


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_written_token_ids_match_reference_tokenizer_in_order(
    spark, rng, tmp_path, as_if_large, name
):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "! ! <|endoftext|>!",
        corpus.random_text(rng, 5_000),
    ]
    texts += [corpus.random_text(rng, rng.randrange(9)) for _ in range(90)]
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]

    output_dir = str(tmp_path)
    docs_df = corpus.create_docs_df(
        spark, texts, ids=range(-50 * 2**40, 50 * 2**40, 2**40)
    )
    token_files.write_sequences(
        docs_df,
        output_dir,
        get_vocabulary_path(name),
        token_files.SequenceLayout(16, batch_sequences=3),
    )
    # A failed task may leave a partially written file.
    (tmp_path / "sequences-000000-lost.arrow").write_bytes(b"ARROW1")
    start_offsets = accumulate(map(len, expected), initial=0)
    assert corpus.collect_by_doc_id(
        token_files.read_documents(spark, output_dir), "token_ids", "start"
    ) == list(zip(expected, start_offsets))

    files = token_files.SequenceFiles(output_dir)
    allocated_before = pa.total_allocated_bytes()
    sequences = list(files)
    assert pa.total_allocated_bytes() - allocated_before < 1_000
    assert {(ids.shape, ids.dtype, len(mask)) for ids, mask in sequences} == {
        ((16,), np.dtype(np.uint16), 16)
    }
    assert np.concatenate(
        [ids[np.array(mask)] for ids, mask in sequences]
    ).tolist() == sum(expected, [])
    assert (
        sum(mask.false_count > 0 for _, mask in sequences)
        <= 3
        < len(list(tmp_path.glob("*.arrow")))
    )

    with pytest.raises(FileExistsError):
        token_files.write_sequences(docs_df, output_dir, get_vocabulary_path(name))

"""Exact round trips of token files and the wavelet matrix inside them."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skein.llm.token_files import read_token_files, write_token_files
from skein.llm.wavelet import WaveletMatrix

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 40), max_size=1500), st.integers(6, 16))
def test_wavelet_matrix_answers_like_a_list(values, bits):
    w = WaveletMatrix.from_bytes(WaveletMatrix.build(np.array(values, np.uint16), bits).to_bytes())
    assert w.values().tolist() == values
    for at in range(0, len(values), 97):
        assert w[at] == values[at]
        assert w.count(values[at], at) == values[:at].count(values[at])
        assert w.find(values[at], values[:at].count(values[at])) == at
    assert w.count(41) == 0 and w.find(41) == -1


def test_files_hold_what_the_tokenizer_gives(spark, scratch_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(PATH)
    texts = ["", None, "Hello, World!", "a b\x1cc d e\x85f", "x<|endoftext|> y", "it's  I'M\n\t42 naïve é İ ΟΔΟΣ.", "日本 語", "word " * 3000,
             "same", "same", " <|startoftext|>a", "퟿ ​ z", "…„“ 'tis"]
    docs = spark.createDataFrame([(100 - i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, tokens int").repartition(3)
    files = write_token_files(docs, f"{scratch_dir}/t", PATH, end_id=2, file_tokens=50)
    assert files.count() > 0
    got = sorted(read_token_files(files).collect())
    start = 0
    for row, (i, text) in zip(got, sorted((100 - i, t) for i, t in enumerate(texts)), strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(want))
        assert np.frombuffer(row.tokens, "<u4").tolist() == want
        start += len(want)


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, f"{scratch_dir}/t", PATH, end_id=2)).collect() == []

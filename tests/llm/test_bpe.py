import os
from pathlib import Path

import numpy as np
import pytest

from periodscope.llm import bpe


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return (Path(folder) / "word_bpe_49k.json").read_text()


# Made-up texts with odd white space, marks, case and special-token strings.
TEXTS = [
    None,
    "",
    " \n\t ",
    "The cat's hat, isn't it?  42 cats and dogs",
    "été ́x İstanbul ΣΙΣ \x1c\x85 ok\x0bok",
    "a <|endoftext|> b<|startoftext|>c <|endoftext|",
    "你好世界 \U0001f600\U0001f600 ...!!!",
    "word " * 3000,
    "x" * 20000,
    "The cat's hat, isn't it?",
]


@pytest.mark.parametrize("table_words", [0, 5, 1000])
def test_equals_the_tokenizer_on_whole_texts(spark, definition, scratch, table_words):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id here", "x"), (3, TEXTS[3], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    got = bpe.encode_documents(docs, definition, table_words=table_words, sample=1.0).collect()
    tokenizer = bpe.load_tokenizer(definition)
    expected = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, len(ids), tokenizer.decode(ids, skip_special_tokens=False)))
    found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.n_tokens, r.decoded) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encoding_digests(bpe.encode_documents(docs, definition)).collect() == []

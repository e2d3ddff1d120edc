"""The whole corpus pipeline on made-up documents with planted copies, benchmark text, repeated lines and junk."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = "the of river stone light house green slow bird winter morning paper road with and to a in garden window".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept_text int, row_hash int, document int"
FOOTER = "Please read our terms before you use this page."
CLEAN, JUNK = range(200), range(1000, 1200)


def sentence(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n)).capitalize() + "."


ITEM = sentence(9000, 30)


def stored(spark, folder, docs: list[tuple]) -> str:
    """The tables of the pipeline; other columns of the documents have the names of columns used on the way."""
    rows = [(i, text, "en", "made up", None if text is None else len(text), 1, 2, 3) for i, text in docs]
    labels = [(i, int(i in CLEAN)) for i in [*CLEAN, *JUNK]]
    for name, data, schema in (("documents", rows, COLUMNS), ("labels", labels, "doc_id long, quality int"),
                               ("benchmark", [(1, ITEM), (2, None)], "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_planted_cases_are_caught_and_clean_text_stays(spark, tmp_path):
    docs = {i: sentence(i) for i in CLEAN} | {i: " ".join(f"{w}%%#{i}" for w in sentence(i).split()) for i in JUNK}
    docs |= {i: f"{docs[i]}\n{FOOTER}" for i in (10, 11, 12)}
    docs |= {2000: docs[3], 2001: f"{sentence(5000)} {ITEM} {sentence(5001)}"}
    found = {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, stored(spark, tmp_path, [*docs.items(), (3, docs[3])])).collect()}
    assert set(found) == set(CLEAN)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = {i: library.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False) for i, ids in found.items()}
    assert text == {i: docs[i] if i == 12 else sentence(i) for i in CLEAN}


@pytest.mark.parametrize("docs", [[], [(None, None), (None, None), (1, ""), (1, "")]])
def test_odd_tables_pass_all_stages(spark, tmp_path, docs):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path, docs)).count() <= len(docs)

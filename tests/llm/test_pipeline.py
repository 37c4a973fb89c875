"""The whole pipeline over made-up documents, each stage with something to do."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from emporion.llm.encoding import Encoder
from emporion.llm.pieces import Pieces, default_model


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer's vocabulary")
def test_documents_become_token_ids(spark, tmp_path):
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rnd.choices(words, k=n))
    texts = {i: prose(80) for i in range(200)}
    shared, item = prose(15), prose(20)
    texts[200] = "%$ #| " * 80
    texts[201] = texts[7]
    texts[202], texts[203] = f"{prose(60)} {shared} {prose(60)}", f"{prose(60)} {shared} {prose(60)}"
    texts[204] = f"{prose(60)} {item} {prose(60)}"
    rows = [(i, t, "xx", "web", len(t)) for i, t in texts.items()]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    decode = Encoder(Pieces(default_model())).decode
    found = {r.doc_id: decode(np.array(r.token_ids, int)) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 200 not in found and 201 not in found
    assert shared in found[202] and shared not in found[203]
    assert item not in found[204] and found[204].split() == texts[204].replace(item, "").split()
    unchanged = [i for i in range(200) if i in found]
    assert len(unchanged) >= 180 and all(found[i] == texts[i] for i in unchanged)

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chorus.llm.token_counts import with_token_counts
from chorus.llm.tokenizing import PieceEncoder, byte_level_encoder, id_bytes, json_encoder, vocabulary_text

tokenizers = pytest.importorskip("tokenizers")
FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts: odd spaces, special tokens' strings, combining marks, other scripts, no spaces at all.
ODD = ["", " ", "  a  b ", " \n x", "a   b\t c", "<|endoftext|> x <|endoftext|>y <|startoftext|>", "é ̈ a", " x　 y", "it's 'll  x 12 345", "x" * 5000, "Σ ΣΑΣ straße"]


def odd_texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choice("ab1 \n\t'é<|̈ 漢Σ") for _ in range(40)) for _ in range(2000)] + ["Some more words, " * 3000]


@pytest.mark.parametrize("file,encoder", [("word_bpe_49k.json", json_encoder), ("byte_bpe_50k.json", json_encoder), ("byte_bpe_50k.json", byte_level_encoder)])
def test_pieces_give_the_whole_texts_ids(file, encoder):
    path = os.path.join(FOLDER, file)
    whole = tokenizers.Tokenizer.from_file(path)
    texts = odd_texts()
    want = [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]
    got = [np.frombuffer(b"".join(x), "<u4").tolist() for x in PieceEncoder(encoder(vocabulary_text(path)), id_bytes)(texts)]
    assert got == want


def test_counts_of_odd_rows(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    texts = [None, *ODD, ODD[4]]
    docs = spark.createDataFrame([(i if i else None, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    whole = tokenizers.Tokenizer.from_file(path)
    got = with_token_counts(docs, path, limit=4).collect()
    want = [len(whole.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert sorted((r.text or "", r.n_tokens, r.n_bytes, r.over_limit) for r in got) == sorted(
        (t or "", n, len((t or "").encode()), n > 4) for t, n in zip(texts, want)
    )
    assert with_token_counts(docs.filter(F.lit(False)), path).count() == 0



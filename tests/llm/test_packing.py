import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chorus.llm.cutting_stock import plan
from chorus.llm.packing import pack_documents, sequences

tokenizers = pytest.importorskip("tokenizers")
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_plan_holds_every_piece_once_with_little_waste():
    rng = np.random.default_rng(5)
    for counts in (rng.integers(0, 500, 64), np.eye(64, dtype=int)[63] * 9, np.eye(64, dtype=int)[0] * 1000, rng.integers(0, 2, 64)):
        rolls = plan(counts, 64)
        widths = np.arange(1, 65)
        assert (sum(n * p for n, p in rolls) == counts).all()
        assert all((p * widths).sum() <= 64 for _, p in rolls)
    many = np.concatenate([rng.integers(100, 900, 32), np.zeros(32, int)])
    assert sum(n for n, _ in plan(many, 64)) <= 1.01 * (many * np.arange(1, 65)).sum() / 64 + 1


def test_round_trip_of_all_ids(spark):
    # Made-up texts: nulls, a special token's string, long texts, exact multiples and a repeated row.
    texts = [None, "", "a", "<|endoftext|> b", "word " * 700, "é漢 " * 5000] + [f"some text {i} " * (i % 90) for i in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5])]
    pieces, layout = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), FILE, length=256)
    packed = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(pieces, layout).collect()}
    assert max(map(len, packed.values())) <= 256
    assert sum(map(len, packed.values())) > 0.97 * 256 * len(packed)
    whole, got = tokenizers.Tokenizer.from_file(FILE), {}
    for r in layout.orderBy("piece_id").collect():
        ids = packed[r.sequence_id][r.offset : r.offset + r.length]
        assert zlib.crc32(ids.tobytes()) == r.ids_crc32
        got.setdefault(r.doc_id, {}).setdefault(r.start, []).append(ids)
    for i, text in enumerate(texts):
        want = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.concatenate([x[0] for _, x in sorted(got[i].items())]).tolist() == want
    assert all(len(x) == 1 + (i == 5) for i, parts in got.items() for x in parts.values())


def test_no_documents(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string").filter(F.lit(False))
    assert pack_documents(docs, FILE)[1].count() == 0

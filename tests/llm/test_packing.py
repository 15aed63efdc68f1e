import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tracestats.llm.packing import balance, pack_documents


def test_every_piece_has_one_place_and_little_stays_empty():
    lengths = np.random.default_rng(1).integers(1, 5000, 400)
    taken, filled = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in balance(lengths, 2048, 1 / 2048):
        taken[doc].append((start, length))
        filled[sequence].append((offset, length))
    for pieces, total in [(sorted(taken[d]), n) for d, n in enumerate(lengths)] + [(sorted(f), None) for f in filled.values()]:
        ends = np.cumsum([length for _, length in pieces])
        assert [start for start, _ in pieces] == [0, *ends[:-1]]
        assert ends[-1] == total if total is not None else ends[-1] <= 2048
    assert len(filled) == -(-lengths.sum() // 2048)


def test_costs_are_more_even_than_in_document_order():
    lengths = np.random.default_rng(2).choice([20, 150, 1000], 600, p=[0.5, 0.4, 0.1])
    cost = defaultdict(float)
    for _, _, length, sequence, _ in balance(lengths, 2048, 1 / 100):
        cost[sequence] += length + length**2 / 100
    in_order = np.zeros(-(-lengths.sum() // 2048))
    np.add.at(in_order, (np.cumsum(lengths) - 1) // 2048, lengths + lengths**2 / 100)
    assert np.std(list(cost.values())) < np.std(in_order)


@pytest.mark.parametrize("block_tokens", [10**6, 300])
def test_ids_equal_those_of_the_tokenizer_file(spark, block_tokens):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [
        "It's  we'll\n\n go\t ", "Épée — 東京 😀 12,345", "<|endoftext|> x", "", None, "a" * 5000, " \n \n", "word " * 3000,
        "don't  stop\r\n", "word " * 3000, "x  ",
    ]
    docs = spark.createDataFrame([(k // 2, text, 1) for k, text in enumerate(texts)], "doc_id int, text string, length int")
    pieces = pack_documents(docs.coalesce(1), folder, block_tokens=block_tokens).collect()
    want = [np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4") for text in texts]
    assert sum(p["length"] for p in pieces) == sum(map(len, want))
    for p in pieces:
        own = [ids for k, ids in enumerate(want) if k // 2 == p["doc_id"] and len(ids) == p["doc_tokens"]]
        assert p["ids_crc32"] in {zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) for ids in own}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert pack_documents(docs, os.environ["TOKENIZER_DIR"]).collect() == []

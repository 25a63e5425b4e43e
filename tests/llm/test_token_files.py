"""Token files: exact round trips, and the encoder against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pollstar.llm import token_files
from pollstar.llm.token_files import Encoder, encoded_documents, pack, read_tokens, unpack, write_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder():
    return Encoder(VOCABULARY)


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(VOCABULARY)


def test_parts_give_the_ids_of_whole_texts(encoder, plain):
    rng = random.Random(5)
    parts = ["a", "b ", "  ", " ", "\n", "\t", "1", "é", ".", "'s", "　", "\xa0", "\x1f", "\x85", "\0", "<|endoftext|>", "B", "'", "_", "²", "日本", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(10)))
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_an_added_token_in_a_text_is_one_id(encoder):
    ids = np.frombuffer(encoder.encode("see <|endoftext|> here"), "<u4")
    assert len(ids) == 4 and 50256 in ids


def test_ranks_of_every_width_come_back():
    ranks = np.array([0, 255, 256, 65_535, 65_536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1, 7])
    for n in range(len(ranks) + 1):
        control, data = pack(ranks[:n])
        assert len(control) == (n + 3) // 4
        assert unpack(control, data, n).tolist() == ranks[:n].tolist()


def ids_of(plain, text):
    return np.array(plain.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() + bytes(4)


def test_documents_come_back_in_order(spark, plain, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    at = 0
    result = {r["doc_id"]: r for r in encoded_documents(documents, VOCABULARY).collect()}
    for doc_id, text in sorted(documents.select("doc_id", "text").collect()):
        ids = ids_of(plain, text)
        assert tuple(result.pop(doc_id)) == (doc_id, at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4
    assert not result


def test_odd_rows_small_blocks_and_an_empty_table(spark, plain, tmp_path):
    rows = [(5, "b"), (1, None), (1, None), (3, ""), (None, "no id"), (9, "word " * 5000), (7, "é\n\n x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as ids", "1 as shard")
    write_tokens(documents, f"{tmp_path}/a", VOCABULARY, block_tokens=3)
    result = read_tokens(spark, f"{tmp_path}/a").orderBy("start").collect()
    assert [r["doc_id"] for r in result] == [None, 1, 1, 3, 5, 7, 9]
    assert [bytes(r["ids"]) for r in result] == [ids_of(plain, x) for x in ("no id", "", "", "", "b", "é\n\n x", "word " * 5000)]
    assert [r["start"] for r in result] == np.cumsum([0, *(r["n_tokens"] for r in result[:-1])]).tolist()
    write_tokens(documents.limit(0), f"{tmp_path}/b", VOCABULARY)
    assert read_tokens(spark, f"{tmp_path}/b").count() == 0


def test_ids_of_many_documents_are_counted_together(monkeypatch):
    counted, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda ids: counted.append(len(ids)) or count(ids))
    ids = [np.array([1, 2, 2], "<u2").tobytes(), np.array([2, 70_000], "<u4").tobytes()] * 50
    batch = pa.RecordBatch.from_arrays([pa.array([2, 4] * 50, pa.int32()), pa.array(ids, pa.binary())], names=["width", "ids"])
    [counts] = token_files._count([batch])
    assert counts.to_pydict() == {"id": [1, 2, 70_000], "n": [50, 150, 50]}
    assert sorted(counted) == [100, 150]


def test_long_runs_without_spaces_keep_their_ids(encoder):
    for before in (0, 1, 199, 200):
        for length in (199, 200, 399, 400, 401):
            text = "x" * before + " " + "ab-" * (length // 3) + "c" * (length % 3) + " end"
            assert encoder.encode(text) == encoder.whole(text)

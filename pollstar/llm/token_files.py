"""Token ids of all documents as compact files, and the way back.

Layout of a token folder:

* ``ids``: one row per distinct id with its ``rank``; rank 0 is the most frequent id.
* ``blocks``: one row per block of consecutive documents. ``shard`` and ``block`` give the
  order; ``first_token`` counts the tokens of the shard before the block. ``doc_ids`` and
  ``lengths`` list the block's documents. ``control`` holds two bits per token, the number
  of bytes of its rank less one, four tokens to a byte, lowest bits first. ``ranks`` holds the
  ranks themselves, least significant byte first, without leading zero bytes.

Shards and the documents in them ascend by doc_id. Control bytes stand apart from the
data, so a reader finds the place of every token by one table lookup per four tokens.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollstar.llm.texts import pieces
from pollstar.session import shared_folder

END_ID = 0
BLOCK_TOKENS = 1 << 19
# Bytes of ids that are counted at once.
COUNTED = 1 << 20
VOCABULARY_FILE = "byte_bpe_50k.json"

#: Bytes of each of the four ranks under a control byte.
WIDTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1


def _byte_characters() -> str:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, for the
    characters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


class _Parts(dict):
    """Ids by part of a text; ``before`` stands before each part."""

    LIMIT = 800_000
    # Longer ones that hold more than letters are put together each time: few come again.
    SHORT = 7
    # Between a letter or digit and an ASCII mark, and after a single line break.
    CUT = re.compile(r"(?<=[^\W_])(?=[\x01-\x1f!-/:-@\[-`{-\x7f])|(?<=\S\n)(?=\w)")
    # The same place in a part that begins with letters or digits, found without a search.
    WORD = re.compile(r"[^\W_]+(?=[\x01-\x1f!-/:-@\[-`{-\x7f])")
    CHARACTERS = dict(enumerate(_byte_characters()))

    def __init__(self, encoder: Encoder, before: str):
        self.encoder, self.before, self.model = encoder, before, encoder.tokenizer.model
        self.start = before.translate(self.CHARACTERS)

    def __missing__(self, part: str) -> bytes:
        if part.isalpha():
            # ASCII letters stand for themselves.
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.CHARACTERS)
            ids = array("I", [x.id for x in self.model.tokenize(self.start + letters)]).tobytes()
        elif word := self.WORD.match(part):
            ids = self[word[0]] + self.encoder.first[part[word.end() :]]
        elif cut := self.CUT.search(part):
            ids = self[part[: cut.start()]] + self.encoder.first[part[cut.start() :]]
        else:
            ids = self.encoder.whole(self.before + part)
        if len(part) < (64 if part.isalpha() else self.SHORT):
            if len(self) >= self.LIMIT:
                self.clear()
            self[part] = ids
        return ids


class Encoder:
    """Ids of texts, as little-endian unsigned 32-bit integers, by a byte-level BPE vocabulary.

    Such a vocabulary never joins characters across a space with another character on
    either side, nor across the end of a run of letters. So a text is encoded part by
    part, and each part only once.
    """

    # White space with a space amid it, or two at the text's end: those spaces aren't parted.
    # Nor are parts cut one by one if there could be very many.
    UNSAFE = re.compile(r"\0|\s \s|\s\s\Z|[^ ]{400}")
    # What most texts lack, and is quicker to look for.
    SUSPECT = re.compile(r" \s")
    # 400 characters without a space fill one of these stretches, wherever they begin.
    STRETCH = 200

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        # Their strings in a text are one id each, wherever they stand.
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.first, self.later = _Parts(self, ""), _Parts(self, " ")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        spaced = all(" " in text[k : k + self.STRETCH] for k in range(0, len(text) - self.STRETCH + 1, self.STRETCH))
        plain = spaced and "\0" not in text and not text[-2:].isspace() and not self.SUSPECT.search(text)
        if not plain and self.UNSAFE.search(text) or any(x in text for x in self.added):
            return self.whole(text)
        first, *later = text.split(" ")
        known = self.later
        return (self.first[first] if first else b"") + b"".join([known[x] for x in later])


_encoders: dict[str, Encoder] = {}


def _encode(file: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(file) or _encoders.setdefault(file, Encoder(file))
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for piece in pieces(batch):
                ids = [encoder.encode(x or "") + end for x in piece["text"].to_pylist()]
                short = [np.frombuffer(x, "<u4")for x in ids]
                short = [x.astype("<u2") if x.max() < 1 << 16 else x for x in short]
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array([x.itemsize for x in short], pa.int32()), pa.array([x.tobytes() for x in short], pa.binary())],
                    names=["doc_id", "width", "ids"],
                )

    return run


def _numbers(width: int, ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, f"<u{width}")


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, np.int64)
    for batch in batches:
        # Many documents at once: a count has a place for every id of the vocabulary, and most documents have fewer tokens.
        for piece in pieces(batch, "ids", COUNTED):
            for width in pc.unique(piece["width"]).to_pylist():
                ids = piece["ids"].filter(pc.equal(piece["width"], width))
                new = np.bincount(_numbers(width, b"".join(ids.to_pylist())))
                if len(new) > len(counts):
                    counts = np.pad(counts, (0, len(new) - len(counts)))
                counts[: len(new)] += new
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())], names=["id", "n"])


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of ``ranks``."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros((len(ranks) + 3) // 4 * 4, np.uint8)
    padded[: len(ranks)] = extra
    control = padded.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.sum(axis=1, dtype=np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that :func:`pack` was given."""
    widths = WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < widths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


BLOCKS = T.StructType([
    T.StructField("shard", T.IntegerType()), T.StructField("block", T.IntegerType()), T.StructField("first_token", T.LongType()),
    T.StructField("n_tokens", T.LongType()), T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("control", T.BinaryType()), T.StructField("ranks", T.BinaryType()),
])


def _blocks(rank_of, size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = block = first = held = 0
        documents: list[tuple[int | None, np.ndarray]] = []

        def row() -> pa.RecordBatch:
            control, data = pack(rank_of.value[np.concatenate([x for _, x in documents])])
            values = [shard, block, first, held, [d for d, _ in documents], [len(x) for _, x in documents], control, data]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=BLOCKS.names)

        for batch in batches:
            for k in range(batch.num_rows):
                shard = batch["shard"][k].as_py()
                documents.append((batch["doc_id"][k].as_py(), _numbers(batch["width"][k].as_py(), batch["ids"][k].as_buffer())))
                held += len(documents[-1][1])
                if held >= size:
                    yield row()
                    block, first, held, documents = block + 1, first + held, 0, []
        if documents:
            yield row()

    return run


def write_tokens(documents: DataFrame, folder: str, vocabulary: str, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encodes every whole text of ``documents`` (doc_id, text) and writes a token folder.

    ``vocabulary`` is a file of the tokenizers library. Each document ends with id 0; a null
    or empty text is that id alone. Repeated rows are written each time, next to each
    other; rows without doc_id come first. An empty table gives a folder without blocks.
    """
    spark = documents.sparkSession
    encoded = shared_folder(spark, "encoded")
    documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode(vocabulary), "doc_id long, width int, ids binary").write.parquet(encoded)
    tokens = spark.read.parquet(encoded)
    # At most one row for each entry of the vocabulary.
    counts = tokens.mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    by_rank = counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.int64)
    rank_of = np.zeros(by_rank.max(initial=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    spark.createDataFrame([(int(x), k) for k, x in enumerate(by_rank)], "id long, rank long").coalesce(1).write.parquet(f"{folder}/ids")
    # The hash only makes the order of rows with one doc_id definite.
    (
        tokens.repartitionByRange("doc_id", F.xxhash64("ids")).sortWithinPartitions("doc_id", F.xxhash64("ids"))
        .withColumn("shard", F.spark_partition_id()).mapInArrow(_blocks(spark.sparkContext.broadcast(rank_of), block_tokens), BLOCKS)
        .write.parquet(f"{folder}/blocks")
    )


def _read(id_of):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ids = id_of.value[unpack(row["control"], row["ranks"], int(lengths.sum()))]
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(lengths), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["first_token"] + ends - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends - lengths, ends, strict=True)], pa.binary())],
                    names=["shard", "doc_id", "start", "n_tokens", "ids"],
                )

    return run


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder: doc_id, start, n_tokens and ids.

    ``start`` counts the tokens of all documents before; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    id_of = np.array([x[0] for x in spark.read.parquet(f"{folder}/ids").orderBy("rank").select("id").collect()], "<u4")
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # One row for each shard.
    sizes = sorted(blocks.groupBy("shard").agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    shards = spark.createDataFrame([(k, n) for (k, _), n in zip(sizes, before, strict=False)], "shard int, before long")
    rows = blocks.mapInArrow(_read(spark.sparkContext.broadcast(id_of)), "shard int, doc_id long, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(shards), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in a token folder."""
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Writes ``documents`` to a new token folder and returns the digests of what it holds.

    ``vocabulary`` defaults to the file :data:`VOCABULARY_FILE` in the folder that TOKENIZER_DIR names.
    """
    folder = shared_folder(documents.sparkSession, "tokens")
    write_tokens(documents, folder, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return token_digests(documents.sparkSession, folder)

"""Where two tokenizers cut the same text at the same place.

Each text is encoded twice: with a space before it by a byte-level vocabulary (A), and as it is
by a vocabulary of pieces (B), which adds that space itself. Places where tokens of both
end cut the text into groups, in which the tokens of A and of B spell the same bytes. The
last tokens of a group end together; such a pair is a link. How often a pair is linked
over all texts tells which ids of the vocabularies correspond.

The cuts are found by divide and conquer. The ends of A's tokens are halved; from the middle on, the first end
that B shares is located by bisection, and what lies on both sides of it is searched in
the same way. An interval without a cut belongs to one group. All intervals of one depth are searched at once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.llm.storage import stored
from pollstar.llm.texts import pieces

BYTE_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"

# How the byte-level vocabulary splits a text before it joins bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Vocabulary:
    """Ids of texts and the bytes that each id stands for."""

    def __init__(self, tokens: list[bytes], encode):
        self.tokens, self.encode = tokens, encode
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        # Each id as right-aligned decimal digits, with room for a separator.
        digits = len(str(len(tokens)))
        text = "".join(f"{k:>{digits}} " for k in range(len(tokens))).encode()
        self.decimal = np.frombuffer(text, np.uint8).reshape(-1, digits + 1)


def byte_vocabulary(file: str) -> Vocabulary:
    """A byte-level vocabulary from a file of base64 tokens and ranks."""
    import tiktoken

    with open(file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(tokens, lambda texts: [encoding.encode_ordinary(" " + x) for x in texts])


def piece_vocabulary(file: str) -> Vocabulary:
    """A sentencepiece model; its byte pieces stand for single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=file)

    def spelled(k: int) -> bytes:
        piece = model.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()

    return Vocabulary([spelled(k) for k in range(model.get_piece_size())], lambda texts: model.encode(texts, num_threads=1))


_loaded: dict[str, Vocabulary] = {}


def _vocabularies(byte_file: str, piece_file: str) -> tuple[Vocabulary, Vocabulary]:
    for file, load in (byte_file, byte_vocabulary), (piece_file, piece_vocabulary):
        if file not in _loaded:
            _loaded[file] = load(file)
    return _loaded[byte_file], _loaded[piece_file]


def _code_type(byte_file: str, piece_file: str) -> tuple[type, int]:
    """A pair of ids is stored as id of A times the size of B plus id of B: that number's type, and the size of B."""
    a, b = _vocabularies(byte_file, piece_file)
    return (np.uint32 if len(a.tokens) * len(b.tokens) < 1 << 32 else np.uint64), len(b.tokens)


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` whose values ``b`` has too; both ascend without repeats, and their last values are equal."""
    shared = np.zeros(len(a), bool)
    low, high = np.array([0]), np.array([len(a)])
    while len(low):
        middle = (low + high) // 2
        # The first shared end from the middle on, by turns the next end of B and of A.
        at, open_ = middle.copy(), np.arange(len(low))
        while len(open_):
            other = b[np.searchsorted(b, a[at[open_]])]
            apart = other != a[at[open_]]
            open_ = open_[apart]
            at[open_] = np.searchsorted(a, other[apart])
            open_ = open_[at[open_] < high[open_]]
        found = at < high
        shared[at[found]] = True
        # Nothing is shared between the middle and the end that was found.
        low, high = np.concatenate([low, at[found] + 1]), np.concatenate([middle, high[found]])
        rest = low < high
        low, high = low[rest], high[rest]
    return np.flatnonzero(shared)


def _groups_text(a: Vocabulary, b: Vocabulary, ids_a, ids_b, cuts_a, cuts_b) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each group's text ends."""
    sizes_a, sizes_b = np.diff(cuts_a, prepend=-1), np.diff(cuts_b, prepend=-1)
    place_a = np.arange(len(ids_a)) + np.repeat(cuts_b + 1 - sizes_b, sizes_a)
    place_b = np.arange(len(ids_b)) + np.repeat(cuts_a + 1, sizes_b)
    width = max(a.decimal.shape[1], b.decimal.shape[1])
    text = np.full((len(ids_a) + len(ids_b), width), ord(" "), np.uint8)
    for vocabulary, ids, place, cuts, mark in (a, ids_a, place_a, cuts_a, "|"), (b, ids_b, place_b, cuts_b, ";"):
        text[place, width - vocabulary.decimal.shape[1] :] = vocabulary.decimal[ids]
        text[place, -1] = ord(",")
        text[place[cuts], -1] = ord(mark)
    used = text != ord(" ")
    ends = np.cumsum(used.sum(axis=1))[place_b[cuts_b]]
    return text[used], ends


def _aligned_batches(byte_file: str, piece_file: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _vocabularies(byte_file, piece_file)
        code, size = _code_type(byte_file, piece_file)
        for batch in batches:
            for piece in pieces(batch, limit=1 << 20):
                texts = piece["text"].to_pylist()
                used = [k for k, x in enumerate(texts) if x]
                encoded = []
                for k, x, y in zip(used, a.encode([texts[k] for k in used]), b.encode([texts[k] for k in used]), strict=True):
                    whole = b" " + texts[k].encode()
                    if b"".join([a.tokens[i] for i in x]) == whole == b"".join([b.tokens[i] for i in y]):
                        encoded.append((k, x, y))
                n_a, n_b, n_groups = np.zeros((3, len(texts)), np.int64)
                groups, links = [""] * len(texts), [b""] * len(texts)
                if encoded:
                    rows = [k for k, _, _ in encoded]
                    n_a[rows], n_b[rows] = [len(x) for _, x, _ in encoded], [len(y) for _, _, y in encoded]
                    ids_a = np.concatenate([np.array(x, np.uint32) for _, x, _ in encoded])
                    ids_b = np.concatenate([np.array(y, np.uint32) for _, _, y in encoded])
                    # All texts end to end: each ends with a cut.
                    ends_a, ends_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
                    cuts_a = shared_ends(ends_a, ends_b)
                    cuts_b = np.searchsorted(ends_b, ends_a[cuts_a])
                    text, ends = _groups_text(a, b, ids_a, ids_b, cuts_a, cuts_b)
                    codes = ids_a[cuts_a].astype(code) * code(size) + ids_b[cuts_b].astype(code)
                    last = np.searchsorted(cuts_a, np.cumsum(n_a[rows]))
                    first = np.concatenate([[0], last[:-1]])
                    n_groups[rows] = last - first
                    for k, i, j in zip(rows, first, last, strict=True):
                        # Without the mark after the last group.
                        groups[k] = text[ends[i - 1] if i else 0 : ends[j - 1] - 1].tobytes().decode("ascii")
                        links[k] = codes[i:j].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()), pa.array(links, pa.binary())],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"],
                )

    return run


def aligned_tokens(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, links) of each row of ``documents`` (doc_id, text).

    ``groups`` lists the ids of A and B between cuts, as ``a1,a2|b1;a3|b2,b3``. ``links`` holds
    one number for each cut, by which :func:`link_counts` knows the pair. Null and empty texts, and
    those that either vocabulary doesn't give back exactly, have no tokens. Repeated rows
    are aligned each time.
    """
    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        _aligned_batches(byte_file, piece_file), f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links binary"
    )


def link_counts(aligned: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(id_a, id_b, n): how many links of all texts of ``aligned`` hold each pair of ids.

    Tokens that end together in one text are the same bytes, but for the longer one's
    beginning. So a pair is a token and one of its endings: there can't be more pairs
    than bytes in both vocabularies, however large the corpus is.
    """
    kind, size = _code_type(byte_file, piece_file)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "links", 16 << 20):
                codes, n = np.unique(np.frombuffer(b"".join(piece["links"].to_pylist()), kind), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes // size, pa.int64()), pa.array(codes % size, pa.int64()), pa.array(n, pa.int64())], names=["id_a", "id_b", "n"]
                )

    return aligned.select("links").mapInArrow(count, "id_a long, id_b long, n long").groupBy("id_a", "id_b").agg(F.sum("n").alias("n"))


def linked_tokens(documents: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Each document's alignment, measured by how often its links occur in all documents.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best (links that are the most frequent ones of their
    id of B, ties included), count_sum (the links' counts added up), groups_sha256 (of the
    groups' text; empty without tokens). The files default to those in the folder that TOKENIZER_DIR names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_file, piece_file = byte_file or os.path.join(folder, BYTE_FILE), piece_file or os.path.join(folder, PIECE_FILE)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stored(
        aligned_tokens(documents, byte_file, piece_file).select("doc_id", "n_a", "n_b", "n_groups", "links", digest), "aligned"
    )
    kind, size = _code_type(byte_file, piece_file)
    # No more rows than link_counts can have.
    pairs = link_counts(aligned, byte_file, piece_file).toPandas()
    codes = (pairs["id_a"].to_numpy(np.uint64) * np.uint64(size) + pairs["id_b"].to_numpy(np.uint64)).astype(kind)
    order = np.argsort(codes)
    best = (pairs["n"] == pairs.groupby("id_b")["n"].transform("max")).to_numpy(bool)
    table = documents.sparkSession.sparkContext.broadcast((codes[order], pairs["n"].to_numpy(np.int64)[order], best[order]))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, best = table.value
        for batch in batches:
            for piece in pieces(batch, "links", 16 << 20):
                found = np.searchsorted(codes, np.frombuffer(b"".join(piece["links"].to_pylist()), kind))
                ends = np.cumsum(piece["n_groups"].to_numpy())
                sums = [np.concatenate([[0], np.cumsum(x[found], dtype=np.int64)]) for x in (best, counts)] if len(codes) else [np.zeros(1, np.int64)] * 2
                n_best, count_sum = (pa.array(np.diff(x[ends], prepend=0)) for x in sums)
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], piece["n_a"], piece["n_b"], piece["n_groups"], piece["n_groups"], n_best, count_sum, piece["groups_sha256"]],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
                )

    kind_of_id = aligned.schema["doc_id"].dataType.simpleString()
    return aligned.mapInArrow(
        measure, f"doc_id {kind_of_id}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )

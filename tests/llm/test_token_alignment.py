"""Alignment of two tokenizers, against a plain walk over both. The texts are made up for these tests."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pollstar.llm.token_alignment import aligned_tokens, linked_tokens, shared_ends
from pollstar.llm.token_files import _byte_characters

TEXTS = [
    "The cat sat on the mat.", "Überfluß  und naïveté, 12345 mal!", "", None, "a", " leading", "line one\nline two\n\n",
    "see <|endoftext|> and <s> here", "你好 🙂 text", "▁ is a mark", "x" * 5000, "word " * 3000, "The cat sat on the mat.", "tab\tand space", "\n", "ﬁ ligature",
]


def _plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = {c: bytes([k]) for k, c in enumerate(_byte_characters())}
    results, links = [], []
    for text in texts:
        groups = []
        if text:
            x, y = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            x_bytes = [b"".join(byte_of[c] for c in a.id_to_token(i)) for i in x]
            y_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in y for p in [b.id_to_piece(i)]]
            if b"".join(x_bytes) == b"".join(y_bytes) == b" " + text.encode():
                ends_x, ends_y = np.cumsum([len(t) for t in x_bytes]).tolist(), np.cumsum([len(t) for t in y_bytes]).tolist()
                before = 0
                for end in sorted({*ends_x} & {*ends_y}):
                    groups.append(([i for i, e in zip(x, ends_x) if before < e <= end], [i for i, e in zip(y, ends_y) if before < e <= end]))
                    before = end
        results.append(groups)
        links += [(g[0][-1], g[1][-1]) for g in groups]
    counts, highest = Counter(links), defaultdict(int)
    for (_, i), n in counts.items():
        highest[i] = max(highest[i], n)
    rows = []
    for groups in results:
        pairs = [(g[0][-1], g[1][-1]) for g in groups]
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        rows.append((
            sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), len(groups),
            sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return rows


def test_alignment_equals_a_plain_walk(spark):
    documents = spark.createDataFrame([(k, x, "en") for k, x in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    got = [tuple(r)[1:] for r in linked_tokens(documents).orderBy("doc_id").collect()]
    assert got == _plain(TEXTS)


def test_empty_table(spark):
    assert linked_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    nothing = linked_tokens(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in nothing] == [(1, 0, 0, 0, 0, 0, 0, "")]


def test_groups_name_the_ids(spark):
    folder = os.environ["TOKENIZER_DIR"]
    documents = spark.createDataFrame([(1, "The cat")], "doc_id long, text string")
    row = aligned_tokens(documents, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").first()
    assert row.groups.count("|") == row.n_groups == 2


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_shared_ends(a, b):
    a, b = np.array(sorted({*a, 61})), np.array(sorted({*b, 61}))
    assert a[shared_ends(a, b)].tolist() == np.intersect1d(a, b).tolist()

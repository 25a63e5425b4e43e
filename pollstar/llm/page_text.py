"""The readable text of web pages."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollstar.llm.texts import pieces

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|head|nav|aside|footer)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
ARTICLE = re.compile(r"<article\b[^<>]*>(.*?)(?:</article\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"<[/!?a-z][^<>]*(?:>|(?=<))", re.I)  # one that isn't closed ends at the next


def readable(page: str) -> str:
    """What a reader sees of a page: its articles, or without any, all but menus and footers."""
    shown = HIDDEN.sub(" ", page)
    return html.unescape(TAG.sub(" ", " ".join(ARTICLE.findall(shown)) or shown)).strip()


def page_texts(pages: DataFrame) -> DataFrame:
    """(doc_id, text) of every row of ``pages`` (page_id, html); the page's id is the document's."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "html"):
                texts = [readable(x or "") for x in piece["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return pages.select(F.col("page_id").cast("long").alias("doc_id"), F.col("html").cast("string")).mapInArrow(run, "doc_id long, text string")

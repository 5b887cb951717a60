"""Cutting documents into overlapping passages of bounded length."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's functions with the task, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Where a passage may end, best first: after a paragraph, a line, a sentence, a word.
ENDS = ("\n\n", "\n", ". ", " ")
_SPACE = re.compile(r"\s")


def passages(text: str, size: int, overlap: int) -> Iterator[tuple[int, int]]:
    """Start and end of each passage. One ends at the best place in the second half of the
    ``size`` characters it may take, or is cut there if it has none. The next one starts at a
    word within its last ``overlap`` characters, or where it ends."""
    start = 0
    while len(text) - start > size:
        last = start + size
        places = (text.rfind(mark, start + size // 2, last) + len(mark) for mark in ENDS if mark in text[start + size // 2 : last])
        end = next(places, last)
        yield start, end
        word = _SPACE.search(text, max(end - overlap, start), end - 1) if overlap else None
        start = word.end() if word else end
    yield start, len(text)


def split_text(text: str | None, size: int = 500, overlap: int = 50) -> list[str]:
    """Passages of at most ``size`` characters that cover the whole text, without white space
    around them. ``overlap`` is under half of ``size``. A blank text has none."""
    found = (text[start:end].strip() for start, end in passages(text or "", size, overlap)) if text else ()
    return [passage for passage in found if passage]


CHUNK_SCHEMA = "source string, chunk_no int, text string"


def chunk_documents(docs: DataFrame, size: int = 500, overlap: int = 50) -> DataFrame:
    """(source, chunk_no, text) for every passage of every ``(source, content)``
    document. Documents are processed where they lie, in Arrow batches."""

    def chunk_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(source, i, chunk) for source, text in zip(batch["source"], batch["content"]) for i, chunk in enumerate(split_text(text, size, overlap))]
            yield pd.DataFrame(rows, columns=["source", "chunk_no", "text"])

    return docs.select("source", "content").mapInPandas(chunk_batches, CHUNK_SCHEMA)

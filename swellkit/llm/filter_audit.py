"""What each document filter removes, in every order of the filters."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellkit.llm.tries import Trie, beginnings, range_of
from swellkit.llm.words import blocks

#: The filters, each the next bit of ``fails``. A: under 100 words. B: distinct words are under 80%
#: of all. C: over 10% of the characters are A-Z. D: holds a mark of code or tables. E: repeats
#: the text of a smaller id.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
CAPITALS = bytes(range(0x41, 0x5B))
MARKS = b"#$%&*|"
#: Stands for a missing id: it comes after all others.
NO_ID = 1 << 63
_FAILS = pa.schema([("id", pa.int64()), ("part", pa.string()), ("fails", pa.int32())])


def failures(text: bytes) -> int:
    """The filters from A to D that a text fails, as bits."""
    n, distinct = 0, set()
    for _, block in blocks(text):
        words = block.split()
        n += len(words)
        distinct.update(words)
    characters = len(text.decode("utf-8", "replace"))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    marked = len(text.translate(None, MARKS)) < len(text)
    return (n < 100) | (100 * len(distinct) < 80 * n) << 1 | (100 * capitals > 10 * characters) << 2 | marked << 3


def _ids(batch: pa.RecordBatch) -> list[int]:
    return [NO_ID if i is None else i for i in batch.column("id").to_pylist()]


def _emit(rows: Iterator[tuple[tuple, int]], repeated: int, size: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Batches of (id, part, fails) rows, each as often as it was given."""
    columns: list[list] = [[], [], []]
    for (i, part, fails), n in rows:
        while n:
            few = min(n, size)
            for column, value in zip(columns, (None if i == NO_ID else i, part, fails | repeated)):
                column.extend([value] * few)
            n -= few
            if len(columns[0]) >= size:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _FAILS.types)], schema=_FAILS)
                columns = [[], [], []]
    if columns[0]:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _FAILS.types)], schema=_FAILS)


def failed_filters(documents: DataFrame, key: str = "doc_id", part: str = "lang", text: str = "text", range_bytes: int = 1 << 26) -> DataFrame:
    """One row per row of ``documents``: ``id``, ``part`` and ``fails``, the failed filters as bits.

    Texts are shuffled by ranges of their beginnings, and each range is inserted into a radix
    tree whose ends hold the smallest id. Before that each batch goes through a tree of its own,
    so of many copies only one per batch is sent. A range holds about ``range_bytes`` of text;
    a very large table may take larger ones.

    A null text is an empty one; empty texts repeat each other. Rows without an id come last,
    so they repeat any equal text with an id, and no other. Rows of the same id do not repeat
    each other. An empty table gives no rows.
    """
    cuts = beginnings(documents, text, range_bytes)
    ranges = len(cuts) + 1

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            trie, repeats = Trie(), np.zeros(len(texts), bool)
            for at, (i, value) in enumerate(zip(_ids(batch), texts)):
                for _, other in trie.add(value, (i, at)):
                    repeats[other] = True
            fails = np.fromiter(map(failures, texts), np.int32, len(texts)) | np.where(repeats, REPEATED, 0).astype(np.int32)
            place = [at % ranges if known else range_of(cuts, value) for at, (known, value) in enumerate(zip(repeats, texts))]
            unsure = pc.if_else(pa.array(repeats), pa.scalar(None, pa.binary()), pc.fill_null(batch.column("text"), b""))
            yield pa.record_batch([batch.column("id"), batch.column("part"), pa.array(fails), unsure, pa.array(place, pa.int32())], ["id", "part", "fails", "text", "range"])

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for batch in batches:
            known = pc.is_null(batch.column("text"))
            yield batch.filter(known).select(_FAILS.names)
            batch = batch.filter(pc.invert(known))
            for i, where, fails, value in zip(_ids(batch), *[batch.column(c).to_pylist() for c in ("part", "fails", "text")]):
                yield from _emit(iter(trie.add(value, (i, where, fails)).items()), REPEATED)
        yield from _emit(trie.rows(), 0)

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(part).cast("string").alias("part"), F.col(text).cast("binary").alias("text"))
    judged = rows.mapInArrow(judge, "id long, part string, fails int, text binary, range int")
    return judged.repartitionById(ranges, F.col("range")).mapInArrow(insert, "id long, part string, fails int")


def order_steps(filters: str = FILTERS) -> str:
    """Every step of every order of the filters as JSON: its filter and the ones before it as bits."""
    steps = []
    for order in permutations(filters):
        bits = [1 << filters.index(f) for f in order]
        steps += [{"filter_order": "".join(order), "step": i + 1, "own": bits[i], "before": sum(bits[:i])} for i in range(len(order))]
    return json.dumps(steps)


def audit_orders(failed: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each ``part`` (null: empty).

    ``failed`` has part, fails and the booleans ``good`` and ``toxic``. Rows are first counted by
    part and failed filters, so the 120 orders only meet 32 rows of each part. Of the documents
    that fail j filters, each of these removes them in one j-th of the orders: that gives
    ``shapley``, a filter's removals over all orders, without looking at them.
    """
    part = F.coalesce("part", F.lit("")).alias("part")
    n = F.count(F.lit(1)).alias("n")
    counts = failed.groupBy(part, "fails").agg(n, F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = F.from_json(F.lit(order_steps()), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    steps = counts.select("*", F.inline(orders))
    fails_own = F.col("fails").bitwiseAND(F.col("own")) != 0
    arrives = F.col("fails").bitwiseAND(F.col("before")) == 0

    def total(rows, value="n"):
        return F.sum(F.when(rows, F.col(value)).otherwise(0)).cast("long")

    turns = F.floor(F.lit(factorial(len(FILTERS))) / F.greatest(F.bit_count("fails"), F.lit(1))) * F.col("n")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(arrives & ~fails_own).alias("kept"),
        total(arrives & fails_own).alias("removed"),
        total(~arrives & fails_own).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"),
        total(arrives & fails_own, "good").alias("good_lost"),
        total(arrives & fails_own, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails_own, turns).otherwise(0)).cast("long").alias("shapley"),
    )

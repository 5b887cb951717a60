"""Packing tokenised documents into sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellkit.llm.totals import even_slice, running_total
from swellkit.llm.word_ids import word_ids
from swellkit.llm.words import batches
from swellkit.session import cut_lineage

#: Characters of text encoded at a time.
TEXT_SIZE = 1 << 20


@dataclass(frozen=True)
class Group:
    """``count`` sequences that hold the same lengths, as (length, times) pairs."""

    content: tuple[tuple[int, int], ...]
    count: int


def best_configuration(prices: np.ndarray) -> dict[int, int]:
    """The lengths, with repeats, that fit a sequence at the highest total price.

    ``prices[n]`` is the price of a document of n tokens, n up to the capacity. The best
    value of each capacity follows from all smaller ones.
    """
    capacity = len(prices) - 1
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    backwards = prices[::-1]
    for room in range(1, capacity + 1):
        # value[room - n] + prices[n] for n = room..1; a length without a price leaves room free.
        sums = value[:room] + backwards[capacity - room : capacity]
        i = int(sums.argmax())
        value[room], last[room] = sums[i], room - i
    found: dict[int, int] = defaultdict(int)
    room = capacity
    while room > 0:
        n = int(last[room])
        if prices[n] > 0:
            found[n] += 1
        room -= n
    return dict(found)


def configurations(counts: np.ndarray, rounds: int) -> list[tuple[dict[int, int], float]]:
    """A fractional packing: configurations of lengths and how many sequences use each.

    The least number of sequences that cover all documents is a linear program with a
    variable for each way to fill a sequence. Multiplicative weights solve it roughly: in
    each round every length has a price that falls exponentially with the share of its
    documents covered so far, the dearest configuration is found by dynamic programming,
    and it takes an equal part of the sequences that the total length needs.
    """
    lengths = np.flatnonzero(counts)
    capacity = len(counts) - 1
    each = max(1.0, float(counts @ np.arange(capacity + 1)) / capacity / rounds)
    covered = np.zeros(capacity + 1)
    found = []
    for _ in range(2 * rounds):
        prices = np.zeros(capacity + 1)
        # Dear are lengths that take much room and are still uncovered. The last few documents
        # of a length would only hold up those that share their configuration.
        uncovered = counts[lengths] - covered[lengths]
        prices[lengths] = lengths * np.exp(-4 * covered[lengths] / counts[lengths]) * (uncovered >= max(1, each / 4))
        if not prices.any():
            break
        chosen = best_configuration(prices)
        amount = min([each, *((counts[n] - covered[n]) / k for n, k in chosen.items())])
        amount = max(amount, 1.0)
        for n, k in chosen.items():
            covered[n] += amount * k
        found.append((chosen, amount))
    return found


def size_classes(capacity: int) -> np.ndarray:
    """For each length the largest length of its class. Classes are at most 1/128 wide, so a
    configuration of classes serves many documents and wastes little room."""
    lengths = np.arange(capacity + 1)
    width = 1 << np.maximum(np.frexp(lengths)[1] - 8, 0)
    return np.minimum(-(-lengths // width) * width, capacity)


def planned_sequences(left: np.ndarray, rounds: int) -> list[Group]:
    """Whole sequences from the fractional packing. Their documents are taken from ``left``.

    The program is solved for classes of similar lengths. Each sequence of a configuration then
    takes the longest documents left of its classes; sequences of the same lengths form a group.
    """
    capacity, groups = len(left) - 1, []
    if left[capacity]:  # these fill a sequence by themselves
        groups.append(Group(((capacity, 1),), int(left[capacity])))
        left[capacity] = 0
    classes = size_classes(capacity)
    counts = np.bincount(classes, left, capacity + 1).astype(np.int64)
    members = {top: np.flatnonzero((classes == top) & (left > 0)).tolist() for top in np.flatnonzero(counts).tolist()}
    for chosen, amount in configurations(counts, rounds):
        copies = min([round(amount), *(int(counts[c]) // k for c, k in chosen.items())])
        for c, k in chosen.items():
            counts[c] -= copies * k
        while copies > 0:
            content: dict[int, int] = {}
            for c, k in chosen.items():
                lengths = members[c]
                while not left[lengths[-1]]:
                    lengths.pop()
                at = -1
                while k:
                    content[lengths[at]] = min(k, int(left[lengths[at]]))
                    k -= content[lengths[at]]
                    at -= 1
            same = min([copies, *(int(left[n]) // k for n, k in content.items())])
            for n, k in content.items():
                left[n] -= same * k
            groups.append(Group(tuple(content.items()), same))
            copies -= same
    return groups


def best_fit(left: np.ndarray, started: list[Group]) -> list[Group]:
    """All sequences once the documents in ``left`` are packed too: longest first, into the
    started sequence with the least room that is enough, or into a new one."""
    capacity, left = len(left) - 1, left.copy()
    groups: dict[int, list[Group]] = defaultdict(list)  # by free room
    for group in started:
        groups[capacity - sum(n * k for n, k in group.content)].append(group)
    for n in np.flatnonzero(left)[::-1].tolist():
        while left[n]:
            room = next((r for r in range(n, capacity) if groups.get(r)), None)
            if room is None:
                k = min(capacity // n, int(left[n]))
                groups[capacity - n * k].append(Group(((n, k),), int(left[n]) // k))
                left[n] %= k
                continue
            group = groups[room].pop()
            k = min(room // n, int(left[n]))
            used = min(group.count, int(left[n]) // k)
            if used < group.count:
                groups[room].append(Group(group.content, group.count - used))
            groups[room - n * k].append(Group((*group.content, (n, k)), used))
            left[n] -= used * k
    return [g for room in sorted(groups) for g in groups[room]]


def plan_sequences(counts: np.ndarray, rounds: int = 200) -> list[Group]:
    """Sequences for ``counts[n]`` documents of n tokens each, n up to the capacity.

    Most sequences come from the fractional packing, rounded to whole ones; best fit packs what
    rounding leaves. Where most documents fill over half a sequence, few can be combined and the
    rough solution may be poor: if best fit alone needs over 1% fewer sequences, its plan is
    taken. All of it works on counts of equal lengths, so the time depends on the capacity,
    not on the documents.
    """
    counts = np.append(0, counts[1:]).astype(np.int64)
    left = counts.copy()
    mixed = best_fit(left, planned_sequences(left, rounds))
    plain = best_fit(counts, [])
    return plain if sum(g.count for g in plain) < 0.99 * sum(g.count for g in mixed) else mixed


def places(groups: list[Group]) -> pd.DataFrame:
    """Where the documents of each length go: those numbered from ``first`` on fill
    ``times`` places of each sequence from ``sequence`` on, at ``offset``."""
    rows, used, sequence = [], defaultdict(int), 0
    for g in groups:
        offset = 0
        for n, k in g.content:
            rows.append((n, used[n], k, sequence, offset))
            used[n] += k * g.count
            offset += n * k
        sequence += g.count
    table = pd.DataFrame(rows, columns=["length", "first", "times", "sequence", "offset"]).astype("int64")
    return table.sort_values(["length", "first"], ignore_index=True)


def _some_texts(frames: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    for frame in frames:
        doc_ids, texts = frame.column("doc_id").to_pylist(), [t or "" for t in frame.column("text").to_pylist()]
        for begin, end in batches(map(len, texts), TEXT_SIZE):
            yield doc_ids[begin:end], texts[begin:end]


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every (doc_id, text), with the end token."""
    end = np.array([end_id], "<u4").tobytes()

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_path)
        for doc_ids, texts in _some_texts(frames):
            rows = []
            for doc_id, ids in zip(doc_ids, encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row for each piece of ``documents`` (doc_id, text): doc_id, piece, start, length,
    ids_crc32, ``sequence_id`` and ``offset``, its place in the sequence.

    A document is its tokens and the end token; only longer ones than ``capacity`` are cut.
    The plan needs only the number of pieces of each length, so the driver holds at most
    ``capacity`` counts. The pieces of each length are then numbered in parallel, and a
    piece's number gives its sequence and offset.

    A null or empty text is the end token alone. Repeated rows are packed as often as they
    occur. An empty table gives no rows.
    """
    pieces = cut_lineage(token_pieces(documents, tokenizer_path, capacity, end_id))
    counts = np.zeros(capacity + 1, np.int64)
    for n, k in pieces.groupBy("length").count().collect():
        counts[n] = k
    table = places(plan_sequences(counts))
    numbered = pieces.withColumns({"_order": F.xxhash64("doc_id", "piece"), "_one": F.lit(1).cast("long")})
    numbered = numbered.withColumn("_slice", even_slice(F.col("_order"), int(counts.sum())))
    numbered = running_total(numbered, ["length"], "_slice", ["_order", "doc_id", "piece"], "_one", "_number", ties=False)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    shared = documents.sparkSession.sparkContext.broadcast(table)  # its size depends on the capacity alone

    def put(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = {c: shared.value[c].to_numpy() for c in shared.value}
        keys = t["length"] << 48 | t["first"]
        for frame in frames:
            length, number = frame.column("length").to_numpy(), frame.column("_number").to_numpy() - 1
            row = np.searchsorted(keys, length << 48 | number, "right") - 1
            ahead = number - t["first"][row]
            found = t["sequence"][row] + ahead // t["times"][row], t["offset"][row] + ahead % t["times"][row] * length
            yield pa.record_batch([*map(frame.column, columns), *map(pa.array, found)], [*columns, "sequence_id", "offset"])

    return numbered.select(*columns, "_number").mapInArrow(
        put, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )

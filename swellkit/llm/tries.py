"""Finding equal texts in compressed prefix trees."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shared(edge: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``edge`` are found in ``text`` from ``at`` on."""
    low, high = 0, min(len(edge), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(edge[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A radix tree of whole texts. The end of each text holds the rows with the smallest id.

    A node is a list: the bytes on the edge to it, its children by first byte, and the rows that
    end there with their numbers. Chains without a branch are one edge, so a text adds at most
    two nodes and shares its beginning with its neighbours.
    """

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]

    def add(self, text: bytes, row: tuple, n: int = 1) -> dict[tuple, int]:
        """Insert a text for ``n`` equal rows whose first item is their id. Returns the rows
        that turn out to repeat a smaller id's text: these, the ones held so far, or none."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = [text[at:], {}, {row: n}]
                return {}
            edge = child[0]
            if not text.startswith(edge, at):
                shared = _shared(edge, text, at)
                fork = [edge[:shared], {edge[shared]: child}, None]
                child[0] = edge[shared:]
                node[1][text[at]] = child = fork
            node, at = child, at + len(child[0])
        held = node[2]
        if held:
            smallest = next(iter(held))[0]
            if row[0] > smallest:
                return {row: n}
            if row[0] == smallest:
                held[row] = held.get(row, 0) + n
                return {}
        node[2] = {row: n}
        return held or {}

    def rows(self) -> Iterator[tuple[tuple, int]]:
        """The rows held at the ends of the texts, with their numbers."""
        stack = [self.root]
        while stack:
            _, children, held = stack.pop()
            yield from (held or {}).items()
            stack.extend(children.values())


def beginnings(texts: DataFrame, text: str, range_bytes: int, per_range: int = 20, most_bytes: int = 1 << 26) -> list[bytes]:
    """Text beginnings that cut the texts, in byte order, into ranges of about ``range_bytes``.

    They come from a sample of ``per_range`` texts for each range. Where more than a range's
    share begins alike, the sample is drawn again there with beginnings four times as long,
    and so on, so texts that share a long passage are still told apart. Repeated texts count
    once. The sample only balances the ranges: any cuts leave equal texts in the same range.
    At most about ``most_bytes`` of beginnings come to the driver at a time.
    """
    rows = texts.select(F.col(text).alias("text")).where("text <> ''")
    total, size = rows.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    ranges = -(-(size or 0) // range_bytes)
    cuts: set[bytes] = set()
    alike, share, length = [], 1.0, 32
    while ranges * share > 1:
        part = rows.where(F.left("text", F.lit(length // 4)).isin(alike)) if alike else rows
        wanted = min(per_range * ranges * share, most_bytes / length)
        drawn = part.sample(min(1.0, wanted / (total * share)), seed=7)
        found = drawn.select(F.left("text", F.lit(length)).alias("begin"), F.xxhash64("text").alias("hash"), (F.length("text") > length).alias("more"))
        sample = sorted({(r.begin.encode("utf-8", "surrogatepass"), r.hash, r.more) for r in found.collect()})
        if not sample:
            break
        step = max(1.0, len(sample) / (ranges * share))
        cuts.update(sample[int(i * step)][0] for i in range(1, int(len(sample) / step)))
        counts: dict[bytes, int] = {}
        for begin, _, more in sample:
            counts[begin] = counts.get(begin, 0) + more
        heavy = {b: n for b, n in counts.items() if n > max(2, 2 * step)}
        share *= sum(heavy.values()) / len(sample)
        alike, length = [b.decode("utf-8", "surrogatepass") for b in heavy], length * 4
    return sorted(cuts)


def range_of(cuts: list[bytes], text: bytes) -> int:
    """The range of a text; equal texts share one."""
    return bisect_right(cuts, text)

"""Rejecting low-quality texts by fixed rules and by how unusual their statistics are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellkit.llm.isolation import ROWS_AT_ONCE, Forest, Reached, calibrate, grow_over
from swellkit.llm.rule_statistics import STATISTICS, rule_statistics
from swellkit.llm.words import batches
from swellkit.session import cut_lineage

#: Characters of text measured at a time; a longer text is measured on its own.
TEXT_SIZE = 1 << 22
#: Labelled texts that one task sums up, so that its sums are few beside its texts.
LEARNED_ROWS = 20_000
#: The counts that the forest looks at, for each word of the text.
SHARES = ("word_chars", "n_symbols", "n_doubled_words")


def measure(texts: pa.Array) -> np.ndarray:
    """The rule statistics of a column of texts; a null text is empty."""
    texts = [t or "" for t in texts.to_pylist()]
    parts = [rule_statistics(texts[begin:end]) for begin, end in batches(map(len, texts), TEXT_SIZE)]
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)), np.int64)


def fails_rules(statistics: np.ndarray) -> np.ndarray:
    """Whether texts have under 20 words, or over 30% of their words in repeated passages."""
    words, repeated = statistics[:, STATISTICS.index("n_words")], statistics[:, STATISTICS.index("n_repeat_words")]
    return (words < 20) | (100 * repeated > 30 * words)


def shares(statistics: np.ndarray) -> np.ndarray:
    """What the forest looks at: characters, symbols and doubled words per word, on a log scale.
    Good texts repeat whole lines and passages too; that is left to the fixed rule."""
    chosen = [STATISTICS.index(name) for name in SHARES]
    words = np.maximum(statistics[:, [STATISTICS.index("n_words")]], 1)
    return np.log2(1e-3 + statistics[:, chosen] / words)


def _anomaly(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Scores to four decimals, so those of any number of texts can be counted by value."""
    parts = [forest.anomaly(x[start : start + ROWS_AT_ONCE]) for start in range(0, len(x), ROWS_AT_ONCE)]
    return np.round(np.concatenate(parts), 4) if parts else np.zeros(0)


def _rows(frame: pa.RecordBatch, names: tuple[str, ...]) -> np.ndarray:
    return np.stack([frame.column(name).to_numpy(zero_copy_only=False) for name in names], axis=1)


def learn_forest(learned: DataFrame) -> tuple[Forest, float]:
    """A forest grown over all rows of ``learned`` (bad, and the columns ``SHARES``), and the score
    from which it rejects. Each split needs the ranges at its place over all rows; they are
    gathered once for each level of the trees."""
    sides = {"low": F.min, "high": F.max}

    def reach(forest: Forest, depth: int) -> Reached:
        def part(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = Reached.nowhere(len(forest.features), depth, len(SHARES))
            for frame in frames:
                found.add(forest, depth, _rows(frame, SHARES), frame.column("bad").to_numpy(zero_copy_only=False))
            place = np.flatnonzero(found.usual + found.unusual)
            columns = [place, found.usual[place], found.unusual[place], *found.low[:, place], *found.high[:, place]]
            yield pa.record_batch([pa.array(c) for c in columns], ["place", "usual", "unusual", *ranges])

        ranges = {f"{side}_{name}": smallest for side, smallest in sides.items() for name in SHARES}
        parts = learned.mapInArrow(part, "place long, usual long, unusual long, " + ", ".join(f"{name} double" for name in ranges))
        rows = parts.groupBy("place").agg(F.sum("usual").alias("usual"), F.sum("unusual").alias("unusual"), *[f(name).alias(name) for name, f in ranges.items()]).toPandas()
        whole, place = Reached.nowhere(len(forest.features), depth, len(SHARES)), rows["place"].to_numpy(np.int64)
        whole.usual[place], whole.unusual[place] = rows["usual"], rows["unusual"]
        for side in sides:
            getattr(whole, side)[:, place] = rows[[f"{side}_{name}" for name in SHARES]].to_numpy(float).T
        return whole

    forest = grow_over(reach)

    def score(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            yield pa.record_batch([frame.column("bad"), pa.array(_anomaly(forest, _rows(frame, SHARES)))], ["bad", "anomaly"])

    scores = learned.mapInArrow(score, "bad boolean, anomaly double").groupBy("anomaly", "bad").count().toPandas()
    return forest, calibrate(scores["anomaly"].to_numpy(float), scores["bad"].to_numpy(bool), scores["count"].to_numpy(np.int64))


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, the counts of ``STATISTICS``,
    ``base_failed`` for the fixed rules, ``anomaly``, and ``kept``.

    An isolation forest scores each text by how few random splits part it from other texts.
    It is grown on all labelled texts that pass the fixed rules, mostly good ones; the score from
    which texts are rejected loses at most 1% of the good ones. ``labels`` has doc_id and
    ``good``. Of a repeated doc_id, one text and the worse label count. Without labels of both
    kinds only the fixed rules reject. All counts read whole texts, each text once. A null text is
    empty and fails the rules. Repeated rows come back as often as given; an empty table gives no
    rows.
    """
    counts = ", ".join(f"{name} long" for name in STATISTICS)

    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            yield pa.record_batch([frame.column("doc_id"), *map(pa.array, measure(frame.column("text")).T)], ["doc_id", *STATISTICS])

    def passing(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            found, good = _rows(frame, STATISTICS), frame.column("good").to_numpy(zero_copy_only=False)
            passed = ~fails_rules(found)
            yield pa.record_batch([pa.array(~good[passed]), *map(pa.array, shares(found[passed]).T)], ["bad", *SHARES])

    measured = cut_lineage(documents.select("doc_id", "text").mapInArrow(count, f"doc_id long, {counts}"))
    known = labels.dropna(subset=["doc_id", "good"]).groupBy("doc_id").agg(F.min("good").alias("good"))
    labelled = measured.join(known, "doc_id").groupBy("doc_id").agg(F.min(F.struct("good", *STATISTICS)).alias("row")).select("row.*")
    learned = cut_lineage(labelled.mapInArrow(passing, "bad boolean, " + ", ".join(f"{name} double" for name in SHARES)))
    sizes = [r["count"] for r in learned.groupBy("bad").count().collect()]
    forest, cut = learn_forest(learned.coalesce(sum(sizes) // LEARNED_ROWS + 1)) if len(sizes) == 2 else (None, np.inf)

    def judge(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            found = _rows(frame, STATISTICS)
            failed = fails_rules(found)
            anomaly = _anomaly(forest, shares(found)) if forest else np.zeros(len(found))
            yield pa.record_batch([*frame.columns, *map(pa.array, (failed, anomaly, ~failed & (anomaly <= cut)))], ["doc_id", *STATISTICS, "base_failed", "anomaly", "kept"])

    return measured.mapInArrow(judge, f"doc_id long, {counts}, base_failed boolean, anomaly double, kept boolean")

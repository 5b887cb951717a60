"""Counting the tokens of a unigram tokenizer without building them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for a space in the vocabulary
#: Characters of segments whose counts a task remembers before it starts anew.
REMEMBERED = 16_000_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, in the order of their ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Number of pieces in the best segmentation of a text, by the sum of piece scores.

    An Aho-Corasick automaton finds every vocabulary piece that ends at each character. For
    each character only the best score up to it and that path's number of pieces are kept.
    Of equal scores the longest last piece wins, as in the Viterbi search of common unigram
    tokenizers. A character that is no piece itself may stand for its UTF-8 bytes, at 10
    below the lowest score, and counts as many pieces.

    A text is cut where no piece can reach across, so each segment is counted once and then
    looked up. With whole-number scores the sums are exact and cutting changes no tie.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - 10
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        pieces = [piece for piece, _ in vocabulary]
        self.breaks_at_space = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.breaks_at_line = not any("\n" in p and p != "\n" for p in pieces)
        self.line = self.best("\n")
        self.known: dict[str, int] = {}
        self.remembered = 0

    def best(self, segment: str) -> int:
        """Pieces of a segment, with spaces already replaced."""
        n = len(segment)
        score, count = [0.0] * (n + 1), [0] * (n + 1)
        matches = self.automaton.iter(segment)
        end, found = next(matches, (n, None))
        for i in range(n):
            top, pieces = None, 0
            while end == i:
                length, s = found
                s += score[i + 1 - length]
                if top is None or s > top:
                    top, pieces = s, count[i + 1 - length] + 1
                end, found = next(matches, (n, None))
            if segment[i] not in self.single:
                s = score[i] + self.unknown
                if top is None or s > top:
                    top, pieces = s, count[i] + len(segment[i].encode("utf-8", "replace"))
            score[i + 1], count[i + 1] = top, pieces
        return count[n]

    def __call__(self, text: str) -> int:
        """Pieces of a text, which is taken to begin with a space. An empty text has none."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        lines = text.split("\n") if self.breaks_at_line else [text]
        total = self.line * (len(lines) - 1)
        if self.remembered > REMEMBERED:
            self.known.clear()
            self.remembered = 0
        known = self.known
        for line in lines:
            for segment in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", line) if self.breaks_at_space else [line]:
                n = known.get(segment)
                if n is None:
                    n = known[segment] = self.best(segment) if segment else 0
                    self.remembered += len(segment) + 50  # what a short entry takes by itself
                total += n
        return total


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(read_vocabulary(path))


def count_tokens(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every (doc_id, text). Null and empty texts have none;
    repeated rows come back as often as given; an empty table gives no rows."""

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(vocabulary_path)
        for frame in frames:
            counts = pa.array([count(t or "") for t in frame.column("text").to_pylist()], pa.int64())
            yield pa.record_batch([frame.column("doc_id"), counts], ["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")

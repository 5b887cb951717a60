"""Finding and masking personal data with a skip-chain random field."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellkit.llm.totals import first_by_hash
from swellkit.llm.words import batches

KINDS = ("email", "ip", "card", "phone")
#: What the random field adds: other mentions of private data.
ADDED = "mention"
Span = tuple[int, int, int]  # number of the kind, start, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[0-9][0-9 ().-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@][^ \t-\r]*")
_WORD = re.compile(r"[^ \t-\r]+")
_SPACE = frozenset(" \t\n\v\f\r")
_EDGE = "\"'`.,;:!?()[]{}<>|*#$%&=/\\-+_"
#: Mailbox names that stand for a task and not for a person (RFC 2142, and the usual ones beside it).
TASKS = frozenset("abuse admin contact help hostmaster info mail marketing news noc office postmaster sales security support team webmaster".split())
TEXT_SIZE = 1 << 21
#: Least weight of a link between mentions. The sure spans that the field learns from hardly show
#: other forms of the same data, so their words alone would teach too small a weight.
CONSISTENCY = 4.0


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * d - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def sure_spans(text: str) -> list[Span]:
    """E-mail addresses, IPv4 addresses, card numbers that pass the Luhn test and
    international phone numbers, by kind and start.

    Each search starts at a character that only its kind must have, so a long text costs time
    in proportion to its length whatever it holds.
    """
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    for zone in _NUMERIC.finditer(text):
        start, end = zone.span()
        if end - start < 7:
            continue
        for m in _IP.finditer(text, start, end):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text, start, end):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
        if start and text[start - 1] == "+" and (m := _PHONE.match(text, start - 1)):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((3, *m.span()))
    return sorted(found)


class Tokens:
    """The words of some texts that hold a digit or an @, as nodes of a graph.

    ``chain`` links words that follow each other in the text. ``keys`` numbers the words' keys
    in each document: letters and digits in lower case, of an e-mail address those before the @,
    of a long number the last seven digits. Words with a shorter key than four characters have
    a number of their own. ``known`` tells for each number whether a whole sure span has that key.
    """

    def __init__(self, texts: list[str], sure: list[list[Span]]):
        self.rows, self.spans, shapes, private, chain, keys, known_keys = [], [], [], [], [], [], []
        for row, text in enumerate(texts):
            numbers: dict[str, int] = {}
            for _, start, end in sure[row]:
                key = self.key(text[start:end])
                if len(key) > 3 and key not in numbers:
                    numbers[key] = len(known_keys)
                    known_keys.append(True)
            known, k = sorted((s[1], s[2]) for s in sure[row]), 0
            reach = 0  # end of the sure spans passed so far
            before = -10  # far from the first word
            for m in _MARKED.finditer(text):
                start, end = m.span()
                while start and text[start - 1] not in _SPACE:
                    start -= 1
                word = text[start:end]
                core = word.strip(_EDGE)
                if not core:
                    continue
                node = len(self.rows)
                start += word.index(core)
                end = start + len(core)
                while k < len(known) and known[k][0] < end:
                    reach = max(reach, known[k][1])
                    k += 1
                self.rows.append(row)
                self.spans.append((start, end))
                private.append(reach > start)
                shapes.append(self.shape(core))
                if start - before <= 3:
                    chain.append((node - 1, node))
                before = end
                key = self.key(core)
                number = numbers.get(key, len(known_keys))
                if number == len(known_keys):
                    known_keys.append(False)
                if len(key) > 3:
                    numbers[key] = number
                keys.append(number)
        self.private = np.array(private, bool)
        self.shapes = np.array(shapes, np.int64).reshape(-1, 4)
        self.chain = np.array(chain, np.int64).reshape(-1, 2)
        self.keys = np.array(keys, np.int64)
        self.known = np.array(known_keys, bool)

    @staticmethod
    def shape(core: str) -> tuple[int, int, int, int]:
        """Groups of digits, letters, marks and length, coarse enough to learn from a few words."""
        digits = sum(map(core.count, "0123456789"))
        letters = sum(map(str.isalpha, core))
        return min(digits, 20) // 2, min(letters, 9) // 3, min(core.count("."), 3) * 2 + ("@" in core), min(len(core), 40) // 8

    @staticmethod
    def key(core: str) -> str:
        name = re.sub(r"[^0-9a-z]", "", core.partition("@")[0].lower())
        return name[-7:] if name.isdigit() else name

    def repeats(self) -> np.ndarray:
        """Links of each word to the next one with the same key."""
        order = np.argsort(self.keys, kind="stable")
        same = self.keys[order[1:]] == self.keys[order[:-1]]
        return np.column_stack([order[:-1][same], order[1:][same]])

    def neighbours(self, edges: np.ndarray) -> np.ndarray:
        """Private minus other neighbours of each node over some edges."""
        sign = np.where(self.private, 1, -1)
        total = np.zeros(len(sign), np.int64)
        np.add.at(total, edges[:, 0], sign[edges[:, 1]])
        np.add.at(total, edges[:, 1], sign[edges[:, 0]])
        return total


def features(shapes: np.ndarray) -> np.ndarray:
    """One indicator for each value of each part of a shape, and a constant."""
    sizes = (11, 4, 8, 6)
    out = np.zeros((len(shapes), sum(sizes) + 1))
    out[:, -1] = 1
    at = 0
    for i, size in enumerate(sizes):
        out[np.arange(len(shapes)), at + shapes[:, i]] = 1
        at += size
    return out


def learn_field(documents: DataFrame, sample: int = 5000) -> np.ndarray:
    """Weights of the field: one for each feature, then those of chain and skip links.

    The words inside sure spans are the private ones. Each word's label is predicted from its
    shape and its neighbours' labels (pseudo-likelihood) over the ``sample`` documents that
    come first in a hash order. Words of equal shape and neighbours are counted in parallel,
    so only the distinct ones, a few thousand at most, reach the driver.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t or "" for t in frame["text"]]
            tokens = Tokens(texts, [sure_spans(t) for t in texts])
            rows = pd.DataFrame(tokens.shapes, columns=list("abcd"))
            rows["chain"], rows["skip"] = tokens.neighbours(tokens.chain), np.clip(tokens.neighbours(tokens.repeats()), -2, 2)
            rows["private"] = tokens.private.astype(int)
            yield rows

    names = ["a", "b", "c", "d", "chain", "skip", "private"]
    chosen = first_by_hash(documents.select("doc_id", "text"), F.xxhash64("doc_id", "text"), sample)
    counts = chosen.repartition("doc_id").mapInPandas(run, ", ".join(f"{n} long" for n in names)).groupBy(*names).count().toPandas()
    counts = counts.sort_values(names)
    x = np.column_stack([features(counts[list("abcd")].to_numpy(np.int64)), counts[["chain", "skip"]].to_numpy(float)])
    y, n = counts["private"].to_numpy(float), counts["count"].to_numpy(float)
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - 0.1 * weights
        curve = (x.T * (n * p * (1 - p))) @ x + 0.1 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -3, 3)
    # Labels are +1 and -1 here, so a link of weight w favours equal labels by 2w. Links never favour unlike labels.
    weights[-2:] = np.maximum(weights[-2:], [0.0, CONSISTENCY])
    return weights


def infer(tokens: Tokens, weights: np.ndarray) -> np.ndarray:
    """Probability that each word is private, by message passing along all links at once.

    All words of a key are linked to one node for the key, so evidence gets from each to any
    other in two steps. Words in sure spans and keys of whole sure spans are observed as
    private. A message is the log-odds that one node's belief, without what the other told it,
    lends the other; half of each new message is kept from the last round, as the links form
    loops. Links never favour unlike labels, so the messages settle; only those that may still
    change are worked out again.
    """
    words = len(tokens.rows)
    belief = np.concatenate([features(tokens.shapes) @ weights[:-2], np.zeros(len(tokens.known))])
    observed = np.concatenate([tokens.private, tokens.known])
    belief[observed] = 30.0
    shared = np.flatnonzero((np.bincount(tokens.keys, minlength=len(tokens.known)) + tokens.known)[tokens.keys] > 1)
    links = np.concatenate([tokens.chain, np.column_stack([shared, words + tokens.keys[shared]])])
    strength = np.tile(np.repeat(2 * weights[-2:], [len(tokens.chain), len(shared)]), 2)
    source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
    told, active = np.zeros(len(source)), np.arange(len(source))
    while len(active):
        rest = belief[source[active]] - told[(active + len(links)) % len(told)]
        power = strength[active]
        new = np.where(observed[source[active]], power, np.logaddexp(power + rest, 0) - np.logaddexp(rest, power))
        step = (new - told[active]) / 2
        told[active] += step
        belief += np.bincount(target[active], step, len(belief))
        moved = active[np.abs(step) > 1e-6]
        heard = np.zeros(len(belief), bool)
        heard[target[moved]] = True
        again = (heard & ~observed)[source]
        again[moved] = True
        active = np.flatnonzero(again)
    return 1 / (1 + np.exp(-np.clip(belief[:words], -30, 30)))


def repeated_names(text: str, sure: list[Span]) -> list[Span]:
    """Words without digits or @ that repeat the name in one of the text's e-mail addresses.

    The field learns shapes only from words with a digit or an @, so the shape of a name says
    nothing for or against it. Its link to the address decides alone, and always in favour.
    """
    names = {Tokens.key(text[a:b]) for kind, a, b in sure if kind == 0}
    names = {n for n in names if len(n) > 3 and n not in TASKS}
    if not names:
        return []
    again = {w for w in set(_WORD.findall(text)) if not _MARKED.search(w) and Tokens.key(w) in names}
    found = []
    for m in _WORD.finditer(text) if again else ():
        if m[0] in again:
            start = m.start() + len(m[0]) - len(m[0].lstrip(_EDGE))
            found.append((len(KINDS), start, start + len(m[0].strip(_EDGE))))
    return found


def all_spans(texts: list[str], weights: np.ndarray) -> list[list[Span]]:
    """The sure spans of each text, then by place the words outside them that the field finds
    private or that repeat the name of an e-mail address."""
    spans = [sure_spans(t) for t in texts]
    tokens = Tokens(texts, spans)
    sure = list(map(len, spans))
    for text, found in zip(texts, spans):
        found += repeated_names(text, found)
    for i in np.flatnonzero((infer(tokens, weights) > 0.5) & ~tokens.private).tolist():
        spans[tokens.rows[i]].append((len(KINDS), *tokens.spans[i]))
    return [found[:n] + sorted(found[n:]) for n, found in zip(sure, spans)]


def _some_texts(frame: pa.RecordBatch) -> Iterator[tuple[int, int, list[str]]]:
    texts = [t or "" for t in frame.column("text").to_pylist()]
    for begin, end in batches(map(len, texts), TEXT_SIZE):
        yield begin, end, texts[begin:end]


def find_personal_data(documents: DataFrame, sample: int = 5000) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, the number of sure spans of
    each kind, ``base_sha256`` (hash of the sure spans) and ``spans``, all of them as
    kind:start:end joined by commas, in characters with exclusive ends.

    Sure spans are found by their form and always stay. The random field runs on every text,
    with or without sure spans, and adds words that repeat private ones of the document or look
    like private ones in general, as kind ``mention``; so are words that repeat the name in an
    e-mail address, unless it names a task such as ``info``. A text's spans don't depend on the
    texts around it.

    Null and empty texts have no spans. Repeated rows come back as often as given, and an
    empty table gives no rows.
    """
    weights = learn_field(documents, sample)

    found = [*[f"n_{k}" for k in KINDS], "base_sha256", "spans"]

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (*KINDS, ADDED)
        for frame in frames:
            for begin, end, texts in _some_texts(frame):
                rows = []
                for spans in all_spans(texts, weights):
                    told = [f"{names[k]}:{a}:{b}" for k, a, b in spans]
                    sure = [s[0] for s in spans if s[0] < len(KINDS)]
                    digest = hashlib.sha256(",".join(told[: len(sure)]).encode()).hexdigest()
                    rows.append((*[sure.count(k) for k in range(len(KINDS))], digest, ",".join(told)))
                yield pa.record_batch([frame.column("doc_id")[begin:end], *map(pa.array, zip(*rows))], ["doc_id", *found])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id long, {counts}, base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each stretch of overlapping spans replaced by its first kind in brackets."""
    out, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= at:
            out += [text[at:start], f"[{(*KINDS, ADDED)[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(documents: DataFrame, sample: int = 5000) -> DataFrame:
    """``documents`` with all personal data in ``text`` replaced by its kind. All columns and
    rows stay; null texts stay null."""
    weights = learn_field(documents, sample)

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            clean = [masked(t, s) for _, _, texts in _some_texts(frame) for t, s in zip(texts, all_spans(texts, weights))]
            missing = frame.column("text").is_null().to_numpy(zero_copy_only=False)
            yield frame.set_column(frame.schema.get_field_index("text"), "text", pa.array(clean, pa.string(), mask=missing))

    return documents.mapInArrow(run, documents.schema)

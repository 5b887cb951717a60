"""Near-duplicate texts by fast similarity sketches, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellkit.llm.components import connected_components
from swellkit.llm.words import SPACES, batches, hash_words, lower_ascii, mix, shingles
from swellkit.session import cut_lineage, stored_meanwhile

#: A sketch has BANDS bands of ROWS places. Two sets of similarity 0.8 share no band once in 150,000 times.
BANDS, ROWS = 30, 5
PLACES = BANDS * ROWS
#: Of the places' lowest bits, sets of similarity 0.8 share 0.9; this many standard deviations below are still looked at.
DEVIATIONS = 5
TABLE = lower_ascii(SPACES)
TEXT_BYTES = 1 << 20
#: Texts of a block on the side of those still apart, and on the side of all others.
BLOCKS = 128, 512


def sketch(sets: np.ndarray, offsets: np.ndarray, places: int = PLACES) -> np.ndarray:
    """A sketch of each set of hashes: one row of ``places`` values.

    In round i every element is thrown into a random place with the value i plus a random
    fraction; a place keeps its smallest value. After ``places`` rounds, round ``places + j``
    throws everything into place j, so each place of a set that isn't empty is filled.
    A set stops after the round that fills its last place. Two sets agree in each place with
    the probability of their Jaccard similarity, and the share of places that agree is at
    least as concentrated around it as with independent hash functions.
    """
    counts = np.diff(offsets)
    full = np.full(len(counts) * places, np.iinfo(np.uint64).max, np.uint64)
    rows = np.repeat(np.arange(len(counts)), counts)
    for i in range(2 * places):
        if not len(sets):
            break
        h = mix(sets + np.uint64((i + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
        place = ((h >> np.uint64(48)) * np.uint64(places) >> np.uint64(16)).astype(np.int64) if i < places else i - places
        value = (np.uint64(i) << np.uint64(48)) | (h & np.uint64((1 << 48) - 1))
        np.minimum.at(full, rows * places + place, value)
        open_ = (full.reshape(-1, places) == np.iinfo(np.uint64).max).any(axis=1)[rows]
        sets, rows = sets[open_], rows[open_]
    return full.reshape(-1, places)


def _text_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The shingle sets of texts, some texts at a time."""
    values = texts.to_pylist()
    for begin, end in batches((len(t or "") for t in values), TEXT_BYTES):
        yield begin, end, *shingles(hash_words(values[begin:end], TABLE), size)


def sketch_texts(documents: DataFrame, size: int) -> DataFrame:
    """For each (doc_id, text): set size, a 128-bit hash of the set, a key for each band and
    the lowest bits of the sketch."""

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for begin, end, sets, offsets in _text_sets(frame.column("text"), size):
                counts = np.diff(offsets)
                places = sketch(sets, offsets)
                keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(counts), axis=0)
                for r in range(ROWS):
                    keys = mix(keys * np.uint64(31) + places[:, r::ROWS])
                bits = np.zeros((len(counts), 192), np.uint8)
                bits[:, :PLACES] = mix(places) & np.uint64(1)
                bits = np.packbits(bits, axis=1).view(np.int64)
                sums = [np.concatenate([[0], np.cumsum(mix(sets + np.uint64(s)))]).astype(np.uint64) for s in (1, 2)]
                found = {
                    "doc_id": frame.column("doc_id")[begin:end],
                    "n_shingles": counts,
                    **{c: (s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for c, s in zip(("set_a", "set_b"), sums)},
                    "bands": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                    **{f"bits{i}": bits[:, i] for i in range(3)},
                }
                yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in found.values()], list(found))

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits0 long, bits1 long, bits2 long"
    )


def _alike(a: str, b: str) -> Column:
    """Whether the sketches' bits leave room for a similarity of 0.8."""
    different = sum((F.bit_count(F.col(f"{a}.bits{i}").bitwiseXOR(F.col(f"{b}.bits{i}"))) for i in range(3)), F.lit(0))
    return different <= F.lit(int(PLACES * 0.1 + DEVIATIONS * (PLACES * 0.09) ** 0.5))


def _sets_of(ids: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """The whole shingle sets (id, shingles) of the documents named in ``ids`` (id)."""

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for begin, end, sets, offsets in _text_sets(frame.column("text"), size):
                shingles = pa.array(np.split(sets.view(np.int64), offsets[1:-1]), pa.list_(pa.int64()))
                yield pa.record_batch([frame.column("doc_id")[begin:end], shingles], ["id", "shingles"])

    wanted = ids.select(F.col("id").alias("doc_id")).distinct()
    return documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(run, "id long, shingles array<long>")


def verified(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    with stored_meanwhile(_sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), documents, size)) as sets:
        both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
        both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
        common = F.size(F.array_intersect("sa", "sb"))
        return cut_lineage(both.where(common * 100 >= (F.size("sa") + F.size("sb") - common) * percent).select("a", "b"))


def common_counts(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of x shares with each non-empty set of y."""
    sizes = np.array([len(s) for s in y])
    values, at = np.unique(np.concatenate(y), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    out, stripe = np.zeros((len(x), len(y)), np.int64), max(1, 4_000_000 // len(at))
    for i in range(0, len(x), stripe):
        part = x[i : i + stripe]
        has = np.zeros((len(part), len(values)), np.int32)
        for row, s in zip(has, part):
            found = np.searchsorted(values, s)
            found[found == len(values)] = 0
            row[found[values[found] == s]] = 1
        out[i : i + stripe] = np.add.reduceat(has[:, at], starts, axis=1)
    return out


def remaining_links(groups: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between different components of each group. ``groups`` has group, id and
    component.

    Texts outside a group's largest component meet all its texts, in blocks that bring the
    whole sets along. A block returns one link for each text and component it reaches, never
    the pairs it compared.
    """
    parts = groups.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.groupBy("group").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most")
    ).where("all > most")
    rows = cut_lineage(groups.join(parts, "group"))
    cuts = {"x": F.ceil((F.col("all") - F.col("most")) / BLOCKS[0]), "y": F.ceil(F.col("all") / BLOCKS[1])}
    sides = []
    for side, other in (("x", "y"), ("y", "x")):
        own = F.pmod(F.xxhash64("id"), cuts[side]).cast("int")
        every = F.explode(F.sequence(F.lit(0), (cuts[other] - 1).cast("int")))
        part = rows.where("component <> main") if side == "x" else rows
        sides.append(part.select("group", "id", "component", own.alias(side), every.alias(other), F.lit(side == "x").alias("seeks")))
    members = sides[0].unionByName(sides[1])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.zeros((2, 0), np.int64)]
            for row in frame.itertuples():
                seeks, ids, components = np.array(row.seeks, bool), np.array(row.id), np.array(row.component)
                x, y = np.flatnonzero(seeks), np.flatnonzero(~seeks)
                if not len(x) or not len(y):
                    continue
                sets = list(row.shingles)
                sizes = np.array([len(s) for s in sets])
                common = common_counts([sets[i] for i in x], [sets[i] for i in y])
                linked = (common * 100 >= (sizes[x][:, None] + sizes[y] - common) * percent) & (components[x][:, None] != components[y])
                i, j = np.nonzero(linked)
                _, first = np.unique(np.stack([i, components[y][j]]), axis=1, return_index=True)
                found.append(np.stack([ids[x][i[first]], ids[y][j[first]]]))
            yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=["a", "b"])

    with stored_meanwhile(_sets_of(rows, documents, size)) as sets:
        tiles = members.join(sets, "id").groupBy("group", "x", "y")
        tiles = tiles.agg(*[F.collect_list(c).alias(c) for c in ("seeks", "id", "component", "shingles")])
        return cut_lineage(tiles.select("seeks", "id", "component", "shingles").mapInPandas(compare, "a long, b long"))


def near_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, ``n_shingles`` (distinct runs
    of ``size`` words), ``component_id`` (smallest doc_id reachable over links) and ``kept``.

    Texts are linked when their shingle sets have a Jaccard similarity of ``percent`` / 100
    or more. Equal sets count as one text. Texts that share a band of their sketches are
    candidates, and every link is confirmed on whole sets. A group of many near copies is not
    compared pair by pair: first each text meets the one text of its band that shares most
    bands with others, which sits in the middle of its group; then only texts around the same
    middle that are still in different components meet, since a link inside a component
    changes nothing.

    Null texts and texts without words have no shingles and link with nothing; repeated rows
    come back as often as given, and rows that share a doc_id are one node. Rows without a
    doc_id belong to their text's group, but can't stand for it: if no row has one, their
    ``component_id`` and ``kept`` are null. An empty table gives no rows.
    """
    sketches = cut_lineage(sketch_texts(documents, size))
    one_set = ["n_shingles", "set_a", "set_b"]
    groups = cut_lineage(sketches.where("n_shingles > 0").groupBy(*one_set).agg(F.min("doc_id").alias("first_id")))
    firsts = sketches.join(groups.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")

    banded = firsts.select(F.explode("bands").alias("band"), F.col("doc_id").alias("id"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = cut_lineage(banded.join(shared, "band"))
    central = members.groupBy("id").agg(F.sum("n").alias("score"))
    hubs = members.join(central, "id").groupBy("band").agg(F.max_by("id", F.struct("score", "id")).alias("hub"))
    stars = cut_lineage(members.join(hubs, "band").select(F.col("hub").alias("a"), F.col("id").alias("b")).where("a <> b").distinct())
    bits = firsts.select("doc_id", "bits0", "bits1", "bits2")
    close = (
        stars.join(bits.alias("x"), F.col("a") == F.col("x.doc_id")).join(bits.alias("y"), F.col("b") == F.col("y.doc_id"))
        .where(_alike("x", "y")).select("a", "b")
    )
    links = verified(cut_lineage(close), documents, size, percent)
    joined = cut_lineage(connected_components(links))

    # Texts that share a band also share its middle text, so each group has one middle.
    around = stars.select(F.col("a").alias("group"), F.col("b").alias("id")).join(joined, "id", "left")
    more = remaining_links(around.withColumn("component", F.coalesce("component", "id")), documents, size, percent)
    whole = connected_components(links.union(more))

    rep = groups.join(whole, groups["first_id"] == whole["id"], "left").select(*one_set, F.coalesce("component", "first_id").alias("component_id"))
    return sketches.join(rep, one_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )

"""The Merkle manifest against a plain recursive version, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

from swellkit.llm import merkle, queries


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over a list of digests and the steps from each of them to it."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(above):
            first = at - at % 8
            paths[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 8])))
        nodes, above = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], [at // 8 for at in above]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    """(subroot, root, steps) by row id, for rows of (id, group, leaf)."""
    groups = {}
    for i, group, leaf in sorted(rows, key=lambda r: (r[0], r[2])):
        groups.setdefault(group, []).append((i, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    within = [climb([leaf for _, leaf in groups[g]]) for g in names]
    root, ways = climb([subroot for subroot, _ in within])
    return {i: (subroot, root, path + way) for g, (subroot, paths), way in zip(names, within, ways) for (i, _), path in zip(groups[g], paths)}


def check(spark, rows: list[tuple], **options) -> None:
    found = merkle.add_proofs(spark.createDataFrame(rows, "id long, kind string, leaf string"), "kind", "id", **options).collect()
    want = expected(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, r.root, [tuple(s) for s in r.proof]) == want[r.id]


def test_proofs_match_a_plain_tree(spark):
    draw = random.Random(1)
    # One large group, one of a full run, one just beyond it, single leaves and a null group.
    sizes = {"en": 700, "de": 8, "fr": 9, None: 65, "": 1, "é": 1, "z": 2, "a": 64, "b": 1, "c": 3}
    ids = iter(draw.sample(range(10_000), 2_000))
    rows = [(i, g, sha(str(i))) for g, n in sizes.items() for i in [next(ids) for _ in range(n)]]
    draw.shuffle(rows)
    check(spark, rows)
    check(spark, rows, broadcast_rows=0)


def test_small_tables(spark):
    check(spark, [(1, "en", sha("x"))])
    check(spark, [(1, "en", sha("x")), (2, None, sha("y"))])
    check(spark, [(i, "en", sha(str(i))) for i in range(9)])
    empty = merkle.add_proofs(spark.createDataFrame([], "id long, kind string, leaf string"), "kind", "id")
    assert empty.columns == ["id", "kind", "leaf", "subroot", "root", "proof"]
    assert empty.count() == 0


def test_repeated_rows_and_clashing_names(spark):
    rows = [(None, "a", sha("n"), 1, 2), (3, "a", sha("x"), 1, 2), (3, "a", sha("x"), 1, 2), (4, "b", sha("y"), 1, 2)]
    table = spark.createDataFrame(rows, "id long, kind string, leaf string, root int, tree int")
    found = merkle.add_proofs(table, "kind", "id")
    assert found.columns == ["id", "kind", "leaf", "tree", "subroot", "root", "proof"]
    folded = found.select("root", merkle.fold(found.leaf, found.proof).alias("folded")).collect()
    assert len(folded) == 4 and all(r.root == r.folded for r in folded)


def test_changed_row_does_not_lead_to_the_root(spark):
    table = spark.createDataFrame([(i, "en", f"Text {i}") for i in range(20)], "id long, kind string, text string")
    leaf = merkle.leaf_digest(table.id, table.text)
    found = merkle.add_proofs(table.withColumn("leaf", leaf), "kind", "id")
    other = merkle.leaf_digest(found.id, merkle.F.lower(found.text))
    assert found.where(merkle.fold(found.leaf, found.proof) == found.root).count() == 20
    assert found.where(merkle.fold(other, found.proof) == found.root).count() == 0


def test_leaf_digest_marks_nulls_and_counts_bytes(spark):
    row = spark.createDataFrame([(12, None, "né")], "a long, b string, c string")
    assert row.select(merkle.leaf_digest(row.a, row.b, row.c)).first()[0] == sha("2:12-3:né")


def test_manifest_of_documents_finds_changed_texts(spark, tmp_path):
    draw = random.Random(4)
    rows = [(i, draw.choice([None, "s1"]), draw.choice(["en", "dé", None]), draw.choice([None, 7]), draw.choice([None, "ÉTÉ", "Big", "small"])) for i in range(150)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, source, lang, n, text: sha("".join(map(field, (i, source, lang, n, text))))
    want = expected([(r[0], r[2], leaf(*r)) for r in rows])
    found = queries.prove_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and {r.verified for r in found} == {True, False}
    for r in found:
        i, source, lang, n, text = rows[r.doc_id]
        subroot, root, steps = want[i]
        if text and zlib.crc32(str(i).encode()) % 3 == 0:
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        node = leaf(i, source, lang, n, text)
        for left, right in steps:
            node = sha(left + node + right)
        siblings = sha("".join(left + right for left, right in steps))
        assert tuple(r) == (i, leaf(*rows[i]), subroot, root, siblings, node, node == root)

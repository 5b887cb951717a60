"""Text operators against plain versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from swellkit.llm import chat, mixing, near_copies, packing, personal_data, sharding, token_counts, toxicity

DOCS = "doc_id long, text string, source string"


def made_up_texts(n: int, seed: int = 0) -> list[str]:
    """Sentences of invented words; about half are near copies of another one."""
    draw = random.Random(seed)
    words = ["".join(draw.choice(["ka", "lo", "mi", "ru", "te", "són"]) for _ in range(draw.randint(1, 4))) for _ in range(400)]
    texts = [[draw.choice(words) for _ in range(draw.randint(1, 120))] for _ in range(n)]
    for i in range(1, n, 2):
        copy = list(draw.choice(texts))
        for _ in range(draw.randint(0, 4)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts[i] = copy
    return [draw.choice([" ", "  ", "\n"]).join(t) for t in texts]


def components(nodes, links) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_copies_match_all_pairs(spark):
    texts = [*made_up_texts(160), None, "", " \t\n", "one", "ONE", "one two", "a b\x1cc"]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    sets = {}
    for i, t, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(sets, links)
    got = near_copies.near_copies(spark.createDataFrame([*rows, rows[0]], DOCS), size=2).collect()
    assert len(got) == len(rows) + 1
    assert len(links) > 20
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_large_group_of_near_copies_is_found_without_pairs(spark):
    draw = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(300):
        copy = list(base)
        for _ in range(draw.randint(0, 12)):
            copy[draw.randrange(150)] = f"x{draw.randrange(10**6)}"
        texts.append(copy)
    sets = [set(zip(t, t[1:])) for t in texts]
    links = [(a, b) for a, b in combinations(range(300), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(range(300), links)
    got = near_copies.near_copies(spark.createDataFrame([(i, " ".join(t), "s") for i, t in enumerate(texts)], DOCS), size=2).collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_sketch_fills_every_place_and_agrees_like_the_sets():
    draw = np.random.default_rng(1)
    common, a, b = (draw.integers(0, 2**63, n).astype(np.uint64) for n in (300, 50, 50))
    sets = [np.concatenate([common, a]), np.concatenate([common, b]), common[:1]]
    sketches = near_copies.sketch(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), places=2000)
    assert (sketches < np.iinfo(np.uint64).max).all()
    assert abs((sketches[0] == sketches[1]).mean() - 300 / 400) < 0.05


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_shard(spark):
    tree = sharding.even_tree(2, 3, 4)
    rows = spark.range(6000).selectExpr("id AS doc_id", "'x' AS slot").union(spark.sql("SELECT CAST(NULL AS LONG), 'y'"))
    got = sharding.shard_rows(rows, "doc_id", tree, sharding.with_new_region(tree, 24)).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(180 < len(s) < 330 for s in slots.values())
    moved = [r for r in got if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {24} and 150 < len(moved) < 340
    assert sharding.shard_rows(rows.limit(0), "doc_id", tree, tree).count() == 0


def test_heavier_rack_takes_rows_from_outside_it_only(spark):
    tree = sharding.even_tree(2, 2, 2)
    rack = tree[0].children[0]
    heavier = sharding.Node(rack.name, tuple(sharding.Node(s.name, shard=s.shard, own_weight=3.0) for s in rack.children))
    grown = (sharding.Node(tree[0].name, (heavier, tree[0].children[1])), tree[1])
    moved = sharding.shard_rows(spark.range(3000).toDF("k"), "k", tree, grown).where("shard <> grown_shard").collect()
    assert moved and all(r.grown_shard < 4 for r in moved)


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(5)
    sizes = [(i, draw.choice(["a", "b", "b", "b", "c", None]), draw.randint(0, 60)) for i in range(3000)] + [(3000, "d", 7), (3001, "b", None)]
    df = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    got = mixing.mix_sources(df, "doc_id", "source", "size").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(df, "doc_id", "source", "size").collect()), key=str)
    total, taken, target = Counter(), Counter(), {}
    for r in got:
        total[r.source] += r.size or 0
        taken[r.source] += (r.size or 0) * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    # Sharing the budget again until no source is above twice its size.
    order, budget, want = ["a", "b", "c", "d", None], 1.5 * sum(total.values()), {}
    weights = dict(zip(order, [3, 1, 2, 3, 1]))
    while True:
        level = budget / sum(weights[s] for s in order if s not in want)
        full = [s for s in order if s not in want and level * weights[s] > 2 * total[s]]
        if not full:
            break
        for s in full:
            want[s] = 2 * total[s]
            budget -= want[s]
    want |= {s: level * weights[s] for s in order if s not in want}
    for s in order:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 120
    assert mixing.mix_sources(df.limit(0), "doc_id", "source", "size").count() == 0


def test_only_maximal_conversations_stay(spark):
    # Chat turns made up for the test.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", None)]
    logged = {1: talk[:1], 2: talk[:3], 3: talk, 4: talk, 5: talk[:2] + [("user", "else")], 6: [("user", "hello")], 7: [(None, "hi")]}
    rows = [(c, i, r, t) for c, turns in logged.items() for i, (r, t) in enumerate(turns)]
    got = {r.conv_id: r for r in chat.maximal_conversations(spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {3, 5, 6}
    assert got[3].snapshots == 2 and got[3].n_turns == 4
    assert got[5].text == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\nelse\n"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ODD_TEXTS = ["", None, "it's 12 don't ÉCOLE", "<|endoftext|>x <|STARTOFTEXT|>", "é ́a 日本 😀", "a\x00b\x85c \x1cd", "½² ß Ÿ µ"]


def test_packed_pieces_hold_the_tokenizer_ids(spark):
    import zlib

    from tokenizers import Tokenizer

    path, texts = tokenizer_file("word_bpe_49k.json"), [*made_up_texts(60), *ODD_TEXTS]
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, capacity=128).toPandas()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = got[got.doc_id == i].sort_values("piece")
        assert pieces.start.tolist() == list(range(0, len(ids), 128))
        assert pieces.ids_crc32.tolist() == [zlib.crc32(np.array(ids[k : k + 128], "<u4").tobytes()) for k in range(0, len(ids), 128)]
    for _, row in got.sort_values("offset").groupby("sequence_id"):
        assert row.offset.tolist() == [0, *row.length.cumsum()[:-1]]
        assert row.length.sum() <= 128
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 128) * 1.05 + 1


def test_plan_covers_all_lengths_near_the_least_number():
    counts = np.bincount(np.random.default_rng(2).integers(1, 400, 5000), minlength=1001)
    groups = packing.plan_sequences(counts)
    placed = Counter()
    for g in groups:
        assert sum(n * k for n, k in g.content) <= 1000
        for n, k in g.content:
            placed[n] += k * g.count
    assert placed == {n: c for n, c in enumerate(counts.tolist()) if c}
    assert sum(g.count for g in groups) <= counts @ np.arange(1001) / 1000 * 1.01 + 1


def test_token_counts_match_the_unigram_tokenizer(spark):
    from tokenizers import Tokenizer, models, normalizers

    path, texts = tokenizer_file("piece_bpe_32k.model"), [*made_up_texts(60), *ODD_TEXTS, "  two   spaces \n\n x", "<s> <0x41> ▁x"]
    whole = Tokenizer(models.Unigram(token_counts.read_vocabulary(path), 0, True))
    whole.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    got = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_sure_spans_match_plain_patterns():
    draw = random.Random(7)
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    card, phone = r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"
    digits = lambda m: re.sub(r"\D", "", m[0])
    for _ in range(20_000):
        text = "".join(draw.choice("0123456789..  --++@@aB()%\n5") for _ in range(draw.randint(1, 60)))
        want = [(0, *m.span()) for m in re.finditer(email, text)]
        want += [(1, *m.span()) for m in re.finditer(ip, text) if all(int(p) <= 255 for p in m[0].split("."))]
        want += [(2, *m.span()) for m in re.finditer(card, text) if 16 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
        want += [(3, *m.span()) for m in re.finditer(phone, text) if 8 <= len(digits(m)) <= 15]
        assert personal_data.sure_spans(text) == want


def test_private_words_are_found_again_and_masked(spark):
    # Addresses and numbers made up for the test.
    rows = [(i, f"ask kim.{i}99x@example.com now and count {i} boats, or 4 more") for i in range(60)]
    rows += [(100, "write to lee.42x@example.com today. Later lee.42x said 7 words"), (101, None), (102, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(df).collect()}
    assert got[100].n_email == 1 and got[100].spans == "email:9:28,mention:42:49"
    assert got[101].spans == got[102].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert masked[100] == "write to [email] today. Later [mention] said 7 words"
    assert masked[101] is None and masked[5] == "ask [email] now and count 5 boats, or 4 more"


def test_names_of_addresses_are_found_again(spark):
    # Names and addresses made up for the test.
    text = "Ann.Reedly wrote. Mail ann.reedly@example.com or info@example.com; (annreedly) has info, ann.reedly. too"
    df = spark.createDataFrame([(1, text), (2, "annreedly has no address here")], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert masked[1] == "[mention] wrote. Mail [email] or [email]; ([mention]) has info, [mention]. too"
    assert masked[2] == "annreedly has no address here"


def test_spans_do_not_depend_on_other_texts():
    # Card number and address made up for the test; the number's check digit is wrong.
    texts = ["paid with 4000-1234-5678-9011 today", "mail kim.7@example.com", "", "4 boats"]
    weights = np.zeros(sum((11, 4, 8, 6)) + 3)
    weights[[8, -3, -2, -1]] = 6, -3, 1, 4  # many digits speak for private data
    alone = [personal_data.all_spans([t], weights)[0] for t in texts]
    assert alone[0] == [(4, 10, 29)] and alone[2] == alone[3] == []
    assert personal_data.all_spans(texts, weights) == alone


@pytest.mark.parametrize("own", [0, -0.05, -0.2, -2])
def test_evidence_reaches_all_repeats(own):
    # Address made up for the test.
    text = "mail kim.7@example.com" + " and then kim.7" * 200
    weights = np.zeros(sum((11, 4, 8, 6)) + 3)
    weights[[-3, -1]] = own, 4
    (spans,) = personal_data.all_spans([text], weights)
    assert [text[a:b] for _, a, b in spans] == ["kim.7@example.com"] + ["kim.7"] * 200


def test_toxicity_chain_on_held_out_documents(spark):
    # Insults are invented stems with changing endings.
    draw, texts = random.Random(9), made_up_texts(900, seed=9)
    rows, labels = [], []
    for i, text in enumerate(texts):
        toxic = i % 5 == 0
        words = text.split()
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words) + 1), draw.choice(["grobb", "snuff"]) + draw.choice(["", "ka", "lo", "te"]))
        rows.append((i, " ".join(words)))
        if i < 600:
            labels.append((i, 0, int(toxic)))
    df, known = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, junk int, toxic int")
    got = {r.doc_id: r.rejected for r in toxicity.score_toxicity(df, known).collect()}
    held_out = range(600, 900)
    assert sum(got[i] == (i % 5 == 0) for i in held_out) >= 297
    assert not got[1000] and not got[1001]
    assert toxicity.without_toxic(df, known).count() == sum(not r for r in got.values())
    assert not any(r.rejected for r in toxicity.score_toxicity(df, known.limit(0)).collect())


def test_most_sequences_come_from_the_packing_program():
    counts = np.bincount(np.minimum(np.random.default_rng(1).lognormal(6, 1, 200_000).astype(int) + 1, 4096), minlength=4097)
    left = counts.copy()
    planned = sum(g.count for g in packing.planned_sequences(left, rounds=200))
    groups = packing.plan_sequences(counts)
    total, used = sum(g.count for g in groups), np.zeros_like(counts)
    for g in groups:
        assert sum(n * k for n, k in g.content) <= 4096
        for n, k in g.content:
            used[n] += k * g.count
    assert (used == counts).all()
    assert planned > 0.7 * total
    assert total < 1.01 * (counts @ np.arange(4097)) / 4096

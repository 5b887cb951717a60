"""A Merkle tree over the rows of a dataset, with a proof for every row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellkit.functions.ordinal import ordinal_within
from swellkit.session import cut_lineage
from swellkit.sources.tables import bounded_broadcast

#: The nodes that share a parent.
FANOUT = 8
#: One step of a proof: the digests before and after the node's own, joined.
PATH = "array<struct<left:string,right:string>>"
#: Trees count from 1; tree 0 has their roots as leaves. Levels count up from the leaves.
NODE = "struct<tree:long,level:int,place:long>"


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the value; ``-`` for null."""
    values = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return digest(F.concat(*values))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def path_digest(path: Column) -> Column:
    """The digest of all siblings of a proof, from the leaf up and left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def _node(tree: Column | str, level: Column, place: Column) -> Column:
    return F.struct(tree, level, place).cast(NODE)


def _step(run: Column, index: Column) -> Column:
    """The way from the node at ``index`` of a run to its parent: one step."""
    left = F.array_join(F.slice(run, F.lit(1), index), "")
    right = F.array_join(F.slice(run, index + 2, F.lit(FANOUT)), "")
    return F.array(F.struct(left.alias("left"), right.alias("right")))


def _runs(leaves: DataFrame, most: int) -> list[DataFrame]:
    """The inner nodes of all trees, level by level: tree, level, place, ``run`` (the digests
    below), their own ``digest`` and ``n``, the nodes of the tree on that level.

    ``leaves`` has tree, place, digest and n. ``most`` is the largest n; each level has an
    eighth of the nodes of the one below, so they are few and soon small.
    """
    levels, nodes = [], leaves
    while most > 1:
        run = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
        above = (
            nodes.where("n > 1")
            .groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("n") / FANOUT).alias("n"))
            .agg(run.alias("run"))
        )
        nodes = cut_lineage(
            above.select("tree", F.lit(len(levels) + 1).alias("level"), "place", "run", digest(F.array_join("run", "")).alias("digest"), "n")
        )
        levels.append(nodes)
        most = -(-most // FANOUT)
    return levels


def _links(levels: list[DataFrame]) -> list[DataFrame]:
    """Each inner node below another one, with the node above (``up``) and the path there."""
    links = []
    for level, runs in enumerate(levels[1:], 1):
        children = runs.select("tree", "place", "run", F.explode(F.sequence(F.lit(0), F.size("run") - 1)).alias("i"))
        links.append(children.select(
            _node("tree", F.lit(level), F.col("place") * FANOUT + F.col("i")).alias("node"),
            _node("tree", F.lit(level + 1), F.col("place")).alias("up"),
            _step(F.col("run"), F.col("i")).alias("path"), F.lit(None).cast("string").alias("subroot"), F.lit(False).alias("top"),
        ))
    return links


def _tops(subroots: DataFrame, upper: list[DataFrame]) -> list[DataFrame]:
    """The subroots as nodes with their way on in the tree above them, and the root of all."""
    here, none = _node("tree", F.col("level"), F.lit(0)), F.lit(None).cast(NODE)
    if not upper:
        return [subroots.select(here.alias("node"), none.alias("up"), F.array().cast(PATH).alias("path"), F.col("digest").alias("subroot"), F.lit(True).alias("top"))]
    places = upper[0].select("place", "run", F.explode(F.sequence(F.lit(0), F.size("run") - 1)).alias("i"))
    places = places.select((F.col("place") * FANOUT + F.col("i") + 1).alias("tree"), F.col("place").alias("above"), _step(F.col("run"), F.col("i")).alias("path"))
    tops = subroots.join(places, "tree").select(
        here.alias("node"), _node(F.lit(0), F.lit(1), F.col("above")).alias("up"), "path", F.col("digest").alias("subroot"), F.lit(True).alias("top")
    )
    root = upper[-1].select(
        _node("tree", F.lit(len(upper)), F.lit(0)).alias("node"), none.alias("up"), F.array().cast(PATH).alias("path"),
        F.lit(None).cast("string").alias("subroot"), F.lit(True).alias("top"),
    )
    return [tops, root]


def _jump(nodes: DataFrame, depth: int, broadcast_rows: int) -> DataFrame:
    """Paths of all nodes to the root, by pointer jumping.

    Each node knows a node above it (``up``) and the path there. Joining the table to itself
    doubles the distance: a node takes over what the node above it knows. ``depth`` levels
    need about log2(depth) joins. Nodes that have arrived (``up`` is null) stay as they are. After k
    rounds only nodes more than 2**k levels up can be met, so the side to be met shrinks fast
    and is broadcast once its counted rows are few; up to then no node is met by more than
    a few thousand others.
    """
    distance = 1
    while distance < depth:
        above = nodes.where((F.col("node.tree") == 0) | F.col("top") | (F.col("node.level") > distance)).select(
            *[F.col(c).alias(f"_{c}") for c in ("node", "up", "path", "subroot")]
        )
        met = nodes.join(bounded_broadcast(above, broadcast_rows), F.col("up") == F.col("_node"), "left")
        nodes = cut_lineage(met.select(
            "node", F.col("_up").alias("up"), F.concat("path", F.coalesce("_path", F.array().cast(PATH))).alias("path"),
            F.coalesce("subroot", "_subroot").alias("subroot"), "top",
        ))
        distance *= 2
    return nodes


def add_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf", broadcast_rows: int = 20_000) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry the digest ``leaf``.

    The rows of each ``group`` (null is one) are the leaves of a tree, in ascending ``order``,
    then by digest; null comes first. Every eight nodes in a row have a parent, the digest of
    theirs joined; the last run of a level may be shorter. What remains is the group's subroot,
    and the subroots, ordered by group, are the leaves of the tree that ends in ``root``. A lone
    leaf is its own root. ``proof`` holds the siblings on the way up: ``fold(leaf, proof)`` gives
    the root exactly if the row is unchanged.

    Leaves are numbered over ranges of the order, so a group of any size spreads over many
    tasks. Inner nodes, an eighth of the leaves at most, first find their paths to the root
    by pointer jumping; each leaf then makes the last jump, over its parent. Equal rows are
    leaves of their own. An empty table stays empty; columns named like an added one are replaced.
    """
    rows = rows.drop("subroot", "root", "proof")
    columns = rows.columns
    held = cut_lineage(rows.select(
        F.struct(*columns).alias("row"), F.struct(F.col(group).alias("group")).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest")
    ))
    groups = held.groupBy("group").agg(F.count(F.lit(1)).alias("n")).withColumn("all", F.lit(0))
    groups = cut_lineage(ordinal_within(groups, ["all"], [F.col("group").asc()], "tree").select("group", "n", "tree"))
    count, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    leaves = ordinal_within(held.join(groups, "group"), ["tree"], [F.col("order").asc(), F.col("digest").asc()], "place")
    leaves = leaves.withColumn("place", F.col("place") - 1)

    levels = _runs(leaves.select("tree", "place", "digest", "n"), largest)
    single = groups.where("n = 1").select("tree").join(leaves.select("tree", "digest"), "tree")
    tops = [single.select("tree", F.lit(0).alias("level"), "digest"), *[runs.where("n = 1").select("tree", "level", "digest") for runs in levels]]
    subroots = cut_lineage(reduce(DataFrame.unionByName, tops))
    upper = _runs(subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), "digest", F.lit(count).alias("n")), count)
    top = (upper[-1] if upper else subroots).select("digest").first()
    root = top[0] if top else None

    nodes = reduce(DataFrame.unionByName, [*_links(levels), *_links(upper), *_tops(subroots, upper)])
    nodes = cut_lineage(nodes.repartition("node"))
    nodes = _jump(nodes, len(levels) + len(upper), broadcast_rows)
    # A tree's lowest known nodes are the parents of its leaves, or its only leaf itself.
    parents = nodes.where("node.tree > 0 and node.level <= 1").select("node.tree", F.col("node.place").alias("parent"), "path", "subroot")
    if levels:
        parents = parents.join(levels[0].select("tree", F.col("place").alias("parent"), "run"), ["tree", "parent"], "left")
    else:
        parents = parents.withColumn("run", F.lit(None).cast("array<string>"))
    first = F.when(F.col("run").isNull(), F.array().cast(PATH)).otherwise(_step(F.col("run"), (F.col("place") % FANOUT).cast("int")))
    return leaves.withColumn("parent", F.floor(F.col("place") / FANOUT)).join(parents, ["tree", "parent"]).select(
        "row.*", "subroot", F.lit(root).cast("string").alias("root"), F.concat(first, "path").alias("proof")
    )

"""Placing rows on shards through a tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellkit.llm.totals import even_slice, running_total


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. A shard has a number and no children; a node's weight
    is its own if given, else the sum of its children's."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def even_tree(regions: int, racks: int, shards: int) -> tuple[Node, ...]:
    """Regions of equal racks of equal shards, numbered from 0."""
    return tuple(
        Node(f"region{g}", tuple(
            Node(f"rack{g}.{k}", tuple(
                Node(f"shard{n}", shard=n) for n in range((g * racks + k) * shards, (g * racks + k + 1) * shards)
            )) for k in range(racks)
        )) for g in range(regions)
    )


def with_new_region(tree: tuple[Node, ...], shard: int) -> tuple[Node, ...]:
    """The tree with one more shard, in a region of its own. No weight inside the other
    regions changes, so rows move only to the new shard."""
    return (*tree, Node(f"region-of-{shard}", (Node(f"rack-of-{shard}", (Node(f"shard{shard}", shard=shard),)),)))


def place(key: Column, tree: tuple[Node, ...]) -> Column:
    """The shard of a key: from the root down, always the child with the smallest draw.

    A child's draw is -ln(u) / weight, where u in (0, 1) is a hash of the key and the
    child's name. Each child wins in proportion to its weight, and a changed weight moves
    rows only into or out of that child. All shards lie at the same depth.
    """
    below, numbers, level, depth = {"": tree}, {}, list(tree), 0
    while level:
        below |= {n.name: n.children for n in level if n.children}
        numbers |= {n.name: n.shard for n in level if not n.children}
        level, depth = [c for n in level for c in n.children], depth + 1
    child = lambda n: F.struct(F.lit(n.name).alias("name"), F.lit(float(n.weight)).alias("weight"))
    children = F.create_map(*[x for name, nodes in below.items() for x in (F.lit(name), F.array(*[child(n) for n in nodes if n.weight > 0]))])

    def draw(c: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, c["name"]), 11).cast("double") + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) / c["weight"]).alias("draw"), c["name"].alias("name"))

    node = F.lit("")
    for _ in range(depth):
        node = F.array_min(F.transform(F.element_at(children, node), draw))["name"]
    return F.element_at(F.create_map(*[x for name, shard in numbers.items() for x in (F.lit(name), F.lit(shard))]), node)


def shard_rows(rows: DataFrame, key: str, tree: tuple[Node, ...], grown: tuple[Node, ...]) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (its shard in the ``grown`` tree) and ``slot``, its
    place in the shard, gapless from 0.

    The key alone decides the shard: equal keys share one, a null key counts as a value,
    and an empty table stays empty. Slots follow a hash of the key, then the other
    columns' hash, so equal rows take neighbouring slots. Columns of the input named like
    an added one are replaced.
    """
    rows = rows.drop("shard", "grown_shard", "slot")
    columns = rows.columns
    placed = rows.withColumns({
        "shard": place(F.col(key), tree).cast("int"),
        "grown_shard": place(F.col(key), grown).cast("int"),
        "_order": F.xxhash64(F.col(key), F.lit("slot")),
        "_tie": F.xxhash64(*[F.col(c) for c in columns]),
        "_one": F.lit(1).cast("long"),
    })
    shards = max(1, len(leaves(tree)))
    placed = placed.withColumn("_slice", even_slice(F.col("_order"), -(-rows.count() // shards)))
    numbered = running_total(placed, ["shard"], "_slice", ["_order", "_tie"], "_one", "slot", ties=False)
    return numbered.select(*columns, "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")


def leaves(tree: tuple[Node, ...]) -> list[int]:
    """The shard numbers of a tree."""
    return [s for n in tree for s in (leaves(n.children) if n.children else [n.shard])]

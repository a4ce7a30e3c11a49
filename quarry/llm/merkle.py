"""A Merkle manifest: one digest for a whole table, and for every row a proof that it is in it.

Rows are leaves of one tree per group (a language, say), in the order of their
ids.  Every eight consecutive nodes have a parent, the digest of theirs, until
one node is left; the groups' last nodes are the leaves of a tree above them.

A leaf's rank, in digits to the base of eight, is its way through the tree.
The last three digits lie within a block of 512 leaves: grouping by one digit
fewer at a time nests the leaves in structs, up to one row per block.  The
blocks are leaves of the same procedure, until nothing is left to group.  On
the way back, a block's row is opened digit by digit, and each opened node
gets its siblings along: a proof needs no search for other nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.windows import running_totals
from quarry.session import reliable_checkpoint

FAN = 8
DIGITS = 3
BLOCK = FAN**DIGITS
PATH = "ARRAY<STRUCT<left: STRING, right: STRING>>"


def digest(text: Column) -> Column:
    """SHA-256 as lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, ``:`` and itself, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold_proof(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda own, level: digest(F.concat(level["left"], own, level["right"])))


def proof_digest(path: Column) -> Column:
    """Digest of a proof's siblings, from the leaf's level to the root's, left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))


def _nest(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes: (tree, size, block, digest, kids), nodes nested by digit.

    ``nodes`` has tree, size (nodes of the tree), place (from 0), digest and
    load.  A node that is alone in its tree is its own parent.
    """
    digits = {f"d{k}": F.floor(F.col("place") / FAN**k) % FAN for k in range(DIGITS)}
    rows = nodes.withColumns(digits | {"block": F.floor(F.col("place") / BLOCK)}).repartition("tree", "block")
    below = "load"
    for k in range(DIGITS):
        keys = ["tree", "size", "block", *[f"d{j}" for j in range(DIGITS - 1, k, -1)]]
        kids = F.sort_array(F.collect_list(F.struct(f"d{k}", "digest", below)))
        parent = F.when(F.col("size") > FAN**k, digest(F.array_join("kids.digest", ""))).otherwise(F.col("kids.digest")[0])
        rows = rows.groupBy(*keys).agg(kids.alias("kids")).withColumn("digest", parent)
        below = "kids"
    return rows


def _open(blocks: DataFrame) -> DataFrame:
    """Undo :func:`_nest`: (load, path, found) of every node, its siblings put before the block's path."""
    rows = blocks
    for k in range(DIGITS - 1, -1, -1):
        below = "load" if k == 0 else "kids"
        rows = rows.select("size", "path", "found", "kids", F.explode("kids").alias("kid"))
        beside = lambda keep: F.array_join(F.transform(F.filter("kids", keep), lambda x: x["digest"]), "")
        level = F.struct(beside(lambda x: x[f"d{k}"] < F.col(f"kid.d{k}")).alias("left"), beside(lambda x: x[f"d{k}"] > F.col(f"kid.d{k}")).alias("right"))
        path = F.when(F.col("size") > FAN**k, F.concat(F.array(level), "path")).otherwise(F.col("path"))
        rows = rows.select("size", path.alias("path"), "found", F.col(f"kid.{below}").alias(below))
    return rows.select("load", "path", "found")


def _prove(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(load, path, found) of every node.

    ``finish`` is given the last node of every tree, as (tree, digest, load),
    and returns its load, the path above it and what was found there.
    """
    blocks = reliable_checkpoint(_nest(nodes))
    upper = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), "digest", F.struct("tree", "block").alias("load"))
    many = (blocks.agg(F.max("size")).first()[0] or 0) > BLOCK
    above = _prove(upper, finish) if many else finish(upper)
    # Both sides have one row per block, so grouping brings a block and its path together.
    down = blocks.select("tree", "block", "size", "kids").unionByName(above.select("load.*", "path", "found"), allowMissingColumns=True)
    met = down.groupBy("tree", "block").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("size", "kids", "path", "found")])
    return _open(met)


def _no_path(found: Column) -> list[Column]:
    return [F.array().cast(PATH).alias("path"), found.alias("found")]


def _join_trees(lasts: DataFrame) -> DataFrame:
    """Make the trees' last nodes the leaves of one tree, in the order of their names, NULL first."""
    named = lasts.select(F.struct("load", F.col("digest").alias("subroot")).alias("load"), F.col("tree").alias("name"), "digest")
    placed = running_totals(named, [], [F.col("name").asc_nulls_first()], {"place": F.lit(1)})
    nodes = placed.select(F.lit("").alias("tree"), F.col("place_total").alias("size"), "place", "digest", "load")
    root = _prove(nodes, lambda last: last.select("load", *_no_path(F.col("digest"))))
    return root.select("load.load", "path", F.struct("load.subroot", F.col("found").alias("root")).alias("found"))


def merkle_proofs(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", tree_col: str = "lang", keep: Sequence[str] = ()) -> DataFrame:
    """Digests and proofs of every row: (id, ``keep``, leaf, path, subroot, root).

    A leaf is the digest of ``columns``.  Rows are ordered by id, NULL first,
    rows of one id by their leaves, so repeated rows are leaves of their own.
    ``path`` holds, for each level from the leaf to the root, the joined
    digests of the siblings to the left and to the right; see
    :func:`fold_proof`.  Rows without a ``tree_col`` have a tree of their own,
    the first.  An empty table has no rows and no root.  Other columns are
    ignored; only digests are shuffled, not the values.
    """
    load = F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"kept_{c}") for c in keep])
    leaves = docs.select(F.col(tree_col).cast("string").alias("tree"), F.col(id_col).alias("id"), row_digest([F.col(c) for c in columns]).alias("digest"), load.alias("load"))
    placed = running_totals(leaves, ["tree"], [F.col("id").asc_nulls_first(), F.col("digest")], {"place": F.lit(1)})
    nodes = placed.select("tree", F.col("place_total").alias("size"), "place", "digest", F.struct("load", F.col("digest").alias("leaf")).alias("load"))
    proved = _prove(nodes, _join_trees)
    kept = [F.col(f"load.load.kept_{c}").alias(c) for c in keep]
    return proved.select(F.col("load.load.id").alias(id_col), *kept, "load.leaf", "path", "found.subroot", "found.root")

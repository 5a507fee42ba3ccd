"""A Merkle manifest of a dataset: one digest for all rows, and a witness for each of them.

Leaves of a group stand in order under a tree in which every node has up to ``ARITY`` children; the
groups' roots stand under a last tree. A leaf's witness holds the siblings met on the way to the
root, so anybody can check one document without the others.

Leaves are dealt out in aligned blocks. A block is a stream of appends: a new node takes the
siblings before it as the beginning of its witness, and each later sibling extends the witnesses
of those before it. A block's root is appended to the tree above it in just the same way.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.llm.common import materialise
from storelens.llm.ordering import numbered

ARITY = 8
#: Levels of the tree in one block, which so has up to 8 ** 4 leaves.
LEVELS = 4
BLOCK = ARITY**LEVELS
#: Siblings to the left and to the right on each level, as joined hexadecimal digests.
WITNESS = "array<struct<left:string,right:string>>"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def sha256(text: Column) -> Column:
    """The lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its byte count, a colon and its text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]))


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda digest, step: sha256(F.concat(step["left"], digest, step["right"])))


def siblings(witness: Column) -> Column:
    """All siblings of a witness, from leaf to root and left to right, as one text."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), "")


class Node:
    """A subtree: its digest, its witness on its own level so far, and the node above it."""

    __slots__ = ("above", "digest", "left", "right")

    def __init__(self, digest: str) -> None:
        self.digest, self.left, self.right, self.above = digest, "", "", None


class Appender:
    """A tree of ``levels`` levels that grows by appends and keeps one open run of siblings a level."""

    def __init__(self, levels: int) -> None:
        self.open: list[list[Node]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str, level: int = 0) -> Node:
        node, run = Node(digest), self.open[level]
        if level + 1 < len(self.open):
            node.left = "".join([sibling.digest for sibling in run])
            for sibling in run:
                sibling.right += digest
        run.append(node)
        if len(run) == ARITY and level + 1 < len(self.open):
            self._close(level)
        return node

    def _close(self, level: int) -> None:
        """The open run of a level becomes a node of the next one."""
        run, self.open[level] = self.open[level], []
        above = self.append(hashlib.sha256("".join([node.digest for node in run]).encode()).hexdigest(), level + 1)
        for node in run:
            node.above = above

    def root(self) -> str:
        """Close what is still open; the digest of the only node on the highest level."""
        for level in range(len(self.open) - 1):
            if self.open[level]:
                self._close(level)
        return self.open[-1][0].digest


def _grow(block: pa.Table) -> tuple[list[Node], str]:
    """The nodes appended for a block's rows, in the table's order, and the block's root."""
    tree = Appender(block["__levels"][0].as_py())
    order = block["__place"].to_numpy().argsort(kind="stable").tolist()
    digests, nodes = block["__digest"].to_pylist(), [None] * block.num_rows
    for i in order:
        nodes[i] = tree.append(digests[i])
    return nodes, tree.root()


def _root(block: pa.Table) -> pa.Table:
    first = block.slice(0, 1).select(["__tree", "__block", "__left"])
    return first.append_column("__digest", pa.array([_grow(block)[1]]))


def _witnesses(block: pa.Table, above: pa.Table) -> pa.Table:
    """Add to each row its witness within the block and then the block's own; and the roots."""
    nodes, _ = _grow(block)
    rest = above["__witness"][0].as_py()
    shared: dict[int, list[dict]] = {}

    def steps(node: Node) -> list[dict]:
        if node.above is None:
            return rest
        if id(node.above) not in shared:
            shared[id(node.above)] = steps(node.above)
        return [{"left": node.left, "right": node.right}, *shared[id(node.above)]]

    kept = block.drop_columns(["__block", "__levels"])
    kept = kept.append_column("__witness", pa.array([steps(node) for node in nodes], pa.list_(_STEP)))
    for name in ("__subroot", "__root"):
        kept = kept.append_column(name, pa.repeat(above[name][0], block.num_rows))
    return kept


def _climb(nodes: DataFrame, last: bool = False) -> DataFrame:
    """``nodes`` with ``__witness`` up to the root of all trees, that ``__root`` and ``__subroot``.

    ``__tree`` and ``__place`` tell where a node stands, ``__left`` how many nodes its tree has on
    this level. Each round leaves one node of up to 4096. When every tree has a single one, these
    are the nodes of the ``last`` tree.
    """
    levels = sum((F.when(F.col("__left") > ARITY**i, 1).otherwise(0) for i in range(LEVELS)), F.lit(0))
    nodes = nodes.withColumns({"__block": F.floor(F.col("__place") / BLOCK), "__levels": levels})
    keys = ["__tree", "__block"]
    roots = nodes.select(*keys, "__place", "__left", "__levels", "__digest").groupBy(*keys).applyInArrow(
        _root, "__tree bigint, __block bigint, __left bigint, __digest string"
    )
    up = F.ceil(F.col("__left") / BLOCK).alias("__left")
    roots = materialise(roots.select("__tree", F.col("__block").alias("__place"), up, "__digest"), "roots")
    if not roots.where("__left > 1").isEmpty():
        above = _climb(roots, last)
    elif last:
        digest = F.col("__digest")
        above = roots.withColumns({"__witness": F.array().cast(WITNESS), "__subroot": digest, "__root": digest})
    else:
        top = F.lit(0).cast("bigint").alias("__tree")
        trees = F.lit(roots.count()).cast("bigint").alias("__left")
        found = _climb(roots.select(top, F.col("__tree").alias("__place"), trees, "__digest"), last=True)
        above = found.select(
            F.col("__place").alias("__tree"), top.alias("__place"), "__witness", F.col("__digest").alias("__subroot"), "__root"
        )
    above = above.select("__tree", F.col("__place").alias("__block"), "__witness", "__subroot", "__root")
    kept = [field for field in nodes.schema if field.name not in ("__block", "__levels")]
    return nodes.groupBy(*keys).cogroup(above.groupBy(*keys)).applyInArrow(_witnesses, StructType(kept + above.schema.fields[2:]))


def build(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``witness``.

    ``leaves`` has ``lang``, ``doc_id`` and ``leaf``, a hexadecimal digest. Each ``lang`` has a tree
    of its own, with its leaves by ascending ``doc_id``; the trees' roots are ordered by ``lang``,
    null first. Every eight consecutive nodes, the last ones of a level fewer, become one until a
    single one is left. A lone leaf is its own root, with an empty witness.

    Leaves without an id come first. Those that repeat an id follow each other by digest, so the
    root never depends on how rows are stored. Other columns pass through, but for those named
    like an added one, which are replaced. No leaves give no rows.
    """
    row = F.struct(*leaves.drop("subroot", "root", "witness").columns).alias("__row")
    order = F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), F.asc("__digest")
    placed = numbered(leaves.select("lang", "doc_id", F.col("leaf").alias("__digest"), row), "__at", *order)
    placed = materialise(placed.drop("doc_id"), "leaves")
    groups = placed.groupBy(F.col("lang").alias("__lang")).agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__left"))
    groups = materialise(numbered(groups, "__tree", F.asc_nulls_first("__lang")), "groups")
    rows = placed.join(groups, F.col("lang").eqNullSafe(F.col("__lang")))
    found = _climb(rows.select("__tree", (F.col("__at") - F.col("__first")).alias("__place"), "__left", "__digest", "__row"))
    return found.select("__row.*", F.col("__subroot").alias("subroot"), F.col("__root").alias("root"), F.col("__witness").alias("witness"))

"""A manifest that proves what a dataset holds: hash trees over its rows, and a version per altered row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of a last tree.  Two neighbouring nodes hash to their parent; a node without a
neighbour hashes alone.  A tree is kept in aligned blocks of leaves, whose roots
are the leaves of the next tier's blocks, so no task holds more than one block.

An altered row makes a new version of the tree.  The version copies only the
ancestors of its leaf and shares all other nodes: within the leaf's block as a
persistent tree, above it along the path that all leaves of the block share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramline.plans.storage import checkpoint_root
from tramline.sources.tables import read_table

#: Levels of a tree in one block: a task builds blocks of 1,024 leaves.
LEVELS = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def joined_hash(digests: Sequence[str]) -> str:
    """SHA-256 of hexadecimal digests put together, in lower-case hexadecimal."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class PersistentTree:
    """A hash tree over at least one leaf; replacing a leaf adds nodes and changes none.

    The tree ends at a single root or, as a block of a larger tree, after ``levels`` levels.
    """

    def __init__(self, leaves: Sequence[str], levels: int | None = None):
        self.digests, self.children = list(leaves), [()] * len(leaves)
        row, self.height = range(len(leaves)), 0
        while len(row) > 1 if levels is None else self.height < levels:
            row = [self._add(tuple(row[i:i + 2])) for i in range(0, len(row), 2)]
            self.height += 1
        self.root = row[0]

    def _add(self, children: tuple[int, ...]) -> int:
        self.digests.append(joined_hash([self.digests[c] for c in children]))
        self.children.append(children)
        return len(self.digests) - 1

    def path(self, leaf: int) -> list[tuple[int, int]]:
        """The ancestors of a leaf from the root down, each with the side on which the leaf lies."""
        node, found = self.root, []
        for level in reversed(range(self.height)):
            side = leaf >> level & 1
            found.append((node, side))
            node = self.children[node][side]
        return found

    def siblings(self, leaf: int) -> list[str]:
        """From the leaf up, ``<`` or ``>`` for the side of each neighbour and its digest; ``=`` where there is none."""
        out = []
        for node, side in reversed(self.path(leaf)):
            pair = self.children[node]
            out.append("=" if len(pair) == 1 else ("<" if side else ">") + self.digests[pair[1 - side]])
        return out

    def replaced(self, leaf: int, digest: str) -> int:
        """Root of a new version in which one leaf has another digest; only its ancestors are copied."""
        self.digests.append(digest)
        self.children.append(())
        node = len(self.digests) - 1
        for old, side in reversed(self.path(leaf)):
            pair = list(self.children[old])
            pair[side] = node
            node = self._add(tuple(pair))
        return node


def climb(digest: str, siblings: Sequence[str]) -> str:
    """The digest reached from a node by hashing it with its siblings, as ``PersistentTree.siblings`` gives them."""
    for s in siblings:
        digest = joined_hash([s[1:], digest] if s[0] == "<" else [digest, s[1:]])
    return digest


def _block_tree(block: pd.DataFrame) -> PersistentTree:
    """The tree of one block's nodes in order; only a tree that ends in this block is built to its root."""
    return PersistentTree(block["digest"].tolist(), LEVELS if block["size"].iloc[0] > 1 << LEVELS else None)


def _block_roots(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("position")
    first, tree = block.iloc[0], _block_tree(block)
    return pd.DataFrame([(first["tree"], int(first["position"]) >> LEVELS, -(-int(first["size"]) >> LEVELS),
                          tree.digests[tree.root])], columns=["tree", "position", "size", "digest"])


def _block_paths(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("position")
    tree, path = _block_tree(block), above["path"].iloc[0].tolist()
    return pd.DataFrame({"tree": block["tree"], "position": block["position"],
                         "path": [tree.siblings(i) + path for i in range(len(block))]})


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's ``position`` in its ``tree``, from 0 in the given order, and the ``size`` of the tree.

    Rows are sorted over all tasks, so a tree that holds most rows is spread like any other.
    """
    placed = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("at", F.monotonically_increasing_id())
              .withColumn("task", F.shiftright("at", 33)).checkpoint())
    runs = placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("size"))
    return (placed.join(runs, ["tree", "task"])
            .withColumn("position", F.col("at") + F.col("shift")).drop("at", "task", "shift"))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """These nodes (tree, position, size, digest) and those of every tier above, the roots of the trees last."""
    tiers, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while largest > 1 or len(tiers) == 1:
        tiers.append(tiers[-1].groupBy("tree", F.shiftright("position", LEVELS)).applyInPandas(
            _block_roots, "tree string, position long, size long, digest string").checkpoint())
        largest = -(-largest >> LEVELS)
    return tiers


def _paths(tiers: list[DataFrame]) -> DataFrame:
    """For every node of the lowest tier (tree, position), its siblings from there up to the root of its tree."""
    paths = tiers[-1].select("tree", "position", F.array().cast("array<string>").alias("path"))
    for tier in reversed(tiers[:-1]):
        paths = (tier.groupBy("tree", F.shiftright("position", LEVELS).alias("block"))
                 .cogroup(paths.groupBy("tree", F.col("position").alias("block")))
                 .applyInPandas(_block_paths, "tree string, position long, path array<string>"))
    return paths


def _leaf_rows(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Proofs of a block's leaves, and the root of the version that each altered leaf makes."""
    block = block.sort_values("position")
    tree = _block_tree(block)
    path, upper = above["path"].iloc[0].tolist(), above["upper"].iloc[0].tolist()
    subroot = climb(tree.digests[tree.root], path)
    root = climb(subroot, upper)
    proofs, versions = [], []
    for i, altered in enumerate(block["altered"]):
        proofs.append([s[1:] for s in tree.siblings(i) + path + upper if s != "="])
        versions.append(root if pd.isna(altered) else
                        climb(climb(tree.digests[tree.replaced(i, altered)], path), upper))
    return pd.DataFrame({"key": block["key"], "leaf": block["digest"], "subroot": subroot, "root": root,
                         "proof": proofs, "version_root": versions})


def manifest(leaves: DataFrame, spark: SparkSession) -> DataFrame:
    """Roots, proofs and versions for rows (tree, key, digest, altered).

    Every distinct ``tree`` text gets a tree over its digests in the order of
    ``key``; the trees' roots, in the order of their texts' bytes, make the last
    tree.  Returns for each row its key, leaf (its digest), subroot (root of its
    tree), root (of the last tree), proof (digests of the siblings from the leaf
    up to that root) and version_root: the root when only this leaf's digest is
    replaced by ``altered``, and the untouched root where that is NULL.  Rows
    with equal keys are ordered by their digests.  No rows give no rows.
    """
    checkpoint_root(spark)
    rows = _numbered(leaves, ["key", "digest", "altered"])
    tiers = _tiers(rows.select("tree", "position", "size", "digest"))
    roots = _numbered(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"])
    upper = (roots.join(_paths(_tiers(roots)), ["tree", "position"])
             .select(F.col("of").alias("tree"), F.col("path").alias("upper")))
    above = _paths(tiers[1:]).join(upper, "tree")
    # keys pass through pandas as text, which keeps large and missing integers as they are
    found = (rows.withColumn("key", F.col("key").cast("string"))
             .groupBy("tree", F.shiftright("position", LEVELS).alias("block"))
             .cogroup(above.groupBy("tree", F.col("position").alias("block")))
             .applyInPandas(_leaf_rows, "key string, leaf string, subroot string, root string,"
                                        " proof array<string>, version_root string"))
    return found.withColumn("key", F.col("key").cast(leaves.schema["key"].dataType))


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values: ``-`` for NULL, else the length in UTF-8 bytes, a colon and the value as text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def audited_manifest(documents: DataFrame, spark: SparkSession, tampered: Column,
                     change: Callable[[str], Column]) -> DataFrame:
    """Manifest of documents with one tree per language, NULL first, where ``tampered`` rows have changed since.

    ``change`` gives a column's value after the change, by its name.
    """
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").alias("key"),
        row_digest([F.col(c) for c in FIELDS]).alias("digest"),
        F.when(tampered, row_digest([change(c) for c in FIELDS])).alias("altered"))
    return manifest(leaves.checkpoint(), spark)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every document: would the manifest notice if one row in seven reported one character more?

    Returns doc_id, leaf, subroot, root, the digest of the row's proof, and the
    root recomputed from the row as it is after the change; ``verified`` says
    whether it still is the root.  Unchanged rows, and changed ones without a
    length, verify.
    """
    checkpoint_root(spark)
    longer = lambda name: F.col(name).cast("decimal(20,0)") + 1 if name == "n_chars" else F.col(name)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    rows = audited_manifest(read_table(spark, data_dir, "documents"), spark, chosen, longer)
    return rows.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root",
                       F.sha2(F.concat_ws("", "proof"), 256).alias("proof_sha256"),
                       F.col("version_root").alias("folded_root"),
                       (F.col("version_root") == F.col("root")).alias("verified"))

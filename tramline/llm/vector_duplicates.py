"""Groups of nearly equal embedding vectors, by a pigeonhole join over subspaces.

Unit vectors are rotated and split into blocks of coordinates.  If two vectors
are close, some block holds at most its share of their squared distance.  So
each block is joined by range on its own, and a pair found in any block is then
checked exactly.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.forest import Forest
from tramline.operators.components import connected_components
from tramline.plans.storage import checkpoint_root
from tramline.sources.tables import read_table

BLOCKS = 4
#: Vectors at home in a cell that one comparison task holds; it holds four times as many visitors.
#: Larger tasks compare more pairs but copy each vector to fewer of them, which costs more than comparing.
TASK_ROWS = 16_000
#: Rows that a task hands on at a time while it lists cells.
LOT_ROWS = 8192


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads any difference over all coordinates."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def unit_vectors(vectors: pd.Series | np.ndarray) -> np.ndarray:
    """Rows of unit length in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def block_edges(size: int) -> list[int]:
    """Where the blocks of a vector of ``size`` coordinates begin and end."""
    blocks = min(BLOCKS, size)
    return [size * k // blocks for k in range(blocks + 1)]


def _placed(similarity: float, axes: int):
    """Function that lists the grid cells, per block, in which a vector takes part.

    ``space`` numbers the size of the vector and the block.  A cell is as wide as
    the range of a search, so a vector takes part in one or two per axis.  Rows
    leave in lots of a few vectors, as each one takes part in many cells.
    """
    def cells(turned: np.ndarray, size: int):
        edges = block_edges(size)
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            reach = math.sqrt((2 - 2 * similarity) * (b - a) / size) + 1e-6
            radix = 2 * math.ceil(1 / (2 * reach) + 1) + 1
            used = min(axes, b - a, int(62 / math.log2(radix)))  # so that a cell's number fits into 64 bits
            at, weights = turned[:, a:a + used] / (2 * reach), radix ** np.arange(used)
            home, low = np.floor(at), np.floor(at - 0.5)
            high = np.minimum(np.floor(at + 0.5), low + 1)
            for corner in itertools.product((False, True), repeat=used):
                rows = np.flatnonzero(~((low == high) & corner).any(axis=1))
                cell = np.where(corner, high, low)[rows]
                yield (rows, np.full(len(rows), size * BLOCKS + k), ((cell + radix // 2).astype(np.int64) * weights).sum(axis=1),
                       (cell == home[rows]).all(axis=1))

    def place(batches):
        lot = max(1, LOT_ROWS // (BLOCKS << axes))
        for batch in batches:
            sizes = pc.list_value_length(batch.column("embedding")).to_numpy()
            for size in np.unique(sizes).tolist():
                of_size = np.flatnonzero(sizes == size)
                for k in range(0, len(of_size), lot):
                    part = batch.take(pa.array(of_size[k:k + lot]))
                    flat = part.column("embedding").flatten().to_numpy().reshape(-1, size)
                    rows, space, cell, home = map(np.concatenate, zip(*cells(unit_vectors(flat) @ rotation(size), size)))
                    copied = part.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([pa.array(space), pa.array(cell), pa.array(home), *copied.columns],
                                                     ["space", "cell", "home", *copied.schema.names])
    return place


def _linked(similarity: float):
    """Function that counts the links of the vectors in a task and returns a tree that joins them."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        part = rows.sort_values("rep", ignore_index=True)
        size, block = divmod(int(part["space"].iloc[0]), BLOCKS)
        edges = block_edges(size)
        unit = unit_vectors(part["embedding"])
        turned = unit @ rotation(size)
        budgets = [(2 - 2 * similarity) * (b - a) / size + 1e-9 for a, b in zip(edges, edges[1:])]
        rep, copies = part["rep"].to_numpy(), part["copies"].to_numpy()
        at_home, visits = np.flatnonzero(part["at_home"]), np.flatnonzero(part["visits"])
        forest, count = Forest(len(part)), np.zeros(len(part), np.int64)
        here = turned[:, edges[block]:edges[block + 1]].astype(np.float32)  # exact enough to leave out far pairs
        length = (here ** 2).sum(axis=1)
        for k in range(0, len(at_home), 100):
            some = at_home[k:k + 100]
            later = visits[np.searchsorted(visits, some[0], side="right"):]  # rows are in order of rep
            gap = length[some, None] + length[later] - 2 * here[some] @ here[later].T
            i, j = np.nonzero(gap <= budgets[block] + 1e-5)
            i, j = some[i], later[j]
            i, j = i[i < j], j[i < j]
            for c in range(0, len(i), 20_000):
                a, b = i[c:c + 20_000], j[c:c + 20_000]
                shares = np.add.reduceat((turned[a] - turned[b]) ** 2, edges[:-1], axis=1) <= budgets
                first = shares[:, block] & ~shares[:, :block].any(axis=1)
                a, b = a[first], b[first]
                near = (unit[a] * unit[b]).sum(axis=1) >= similarity
                a, b = a[near], b[near]
                np.add.at(count, a, copies[b])
                np.add.at(count, b, copies[a])
                for x, y in zip(a.tolist(), b.tolist()):
                    if forest.root(x) != forest.root(y):
                        forest.join(x, y)
        found = [(rep[x], rep[forest.root(x)], count[x]) for x in np.flatnonzero(count).tolist()]
        return pd.DataFrame(found, columns=["src", "dst", "links"]).astype("int64")
    return links


def similar_vectors(vectors: DataFrame, spark: SparkSession, similarity: float = 0.95) -> DataFrame:
    """Links between vectors (vec_id, embedding) with a cosine of at least ``similarity``.

    Returns vec_id, n_links, and component_id, the smallest vec_id that chains of
    links reach.  Vectors that are NULL, empty or zero, or hold a NULL or
    non-finite component, and vectors of different sizes, are not linked.

    Equal vectors are compared once.  A crowded cell is cut into parts and each
    pair of parts compared in a task of its own.  A pair counts in the first
    block that finds it, so tasks return counts and trees rather than pairs.
    """
    checkpoint_root(spark)
    vector = F.col("embedding")
    good = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    element = vectors.schema["embedding"].dataType.elementType
    valid = vectors.where(good).select("vec_id", F.transform(vector, lambda x: x + F.lit(0).cast(element)).alias("embedding"))
    equal = (valid.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
             .checkpoint())
    axes = max(1, math.ceil(math.log(max(1, equal.count() / TASK_ROWS), 3)))
    cells = equal.select("rep", "copies", "embedding").mapInArrow(
        _placed(similarity, axes), "space long, cell long, home boolean, rep long, copies long, embedding " + valid.schema["embedding"].dataType.simpleString())
    sizes = (cells.groupBy("space", "cell").agg(F.count(F.lit(1)).alias("rows"), F.count_if("home").alias("homes"))
             .where("rows > 1 AND homes > 0")
             .select("space", "cell", F.ceil(F.col("homes") / TASK_ROWS).cast("int").alias("home_parts"),
                     F.ceil(F.col("rows") / (4 * TASK_ROWS)).cast("int").alias("visit_parts")))
    part = lambda parts: F.pmod(F.xxhash64("rep"), F.col(parts)).cast("int")
    every = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    as_home = F.transform(every("visit_parts"), lambda o: pair(F.col("home_part"), o))
    as_visitor = F.transform(every("home_parts"), lambda o: pair(o, F.col("visit_part")))
    placed = (cells.join(sizes, ["space", "cell"])
              .withColumns({"home_part": part("home_parts"), "visit_part": part("visit_parts")})
              .withColumn("pair", F.explode(F.when(F.col("home"), F.array_union(as_home, as_visitor)).otherwise(as_visitor)))
              .select("space", "cell", "pair", "rep", "copies", "embedding",
                      (F.col("home") & (F.col("pair.a") == F.col("home_part"))).alias("at_home"),
                      (F.col("pair.b") == F.col("visit_part")).alias("visits")))
    links = placed.groupBy("space", "cell", "pair").applyInPandas(_linked(similarity), "src long, dst long, links long").checkpoint()
    groups = connected_components(links.select("src", "dst"), spark)
    counts = links.groupBy(F.col("src").alias("rep")).agg(F.sum("links").alias("links"))
    classes = (equal.join(counts, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
               .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    linked = valid.join(classes, "embedding").select("vec_id", "n_links", "component_id")
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every vector: vec_id, n_links, component_id, and kept for one of each group."""
    groups = similar_vectors(read_table(spark, data_dir, "embeddings"), spark)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))

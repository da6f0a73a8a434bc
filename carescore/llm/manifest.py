"""A manifest that shows whether a dataset, or any row of it, is still what it was.

Each row is hashed.  The hashes of a group (such as a language), in order of document id,
are the leaves of a tree in which every eight neighbours are hashed into one, up to the
group's root; the groups' roots are joined in the same way into the root of all.  One root
vouches for the whole dataset, and a row is checked with a few hashes instead of all rows.

Rows aren't sorted to find their leaf.  Ids become bits: one 64-bit word for every 64
neighbouring ids that has some, merged over all tasks.  A directory counts the bits before
each word, level by level, with at most 65,536 entries under one parent.  An id's rank, the
place of its leaf, is the directory's count plus the bits before it in its word.

Hashes then go into blocks of 4,096 places, keyed by place.  A block makes up four levels
of the tree by itself, and the hashes that are left go into blocks again.

H is SHA-256 as lower-case hexadecimal text, over texts joined without a separator.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carescore.llm.tasks import ship_package, write_once

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
DEPTH = 4  # levels in a block
BLOCK_BITS = 12  # places in a block: FANOUT ** DEPTH
_WORD_BITS = 6
_DIRECTORY = (0, 10, 26, 42, None)  # bits of a word's number below the nodes of each directory level, and above all
_NO_ID = -(1 << 63)


def row_hash(columns: tuple[str, ...] = COLUMNS) -> Column:
    """H of some columns: ``-`` for null, else the number of UTF-8 bytes, a colon and the value as text."""
    value = lambda c: F.col(f"`{c}`").cast("string")
    return F.sha2(F.concat(*[F.when(value(c).isNull(), "-").otherwise(F.concat(F.octet_length(value(c)).cast("string"), F.lit(":"), value(c))) for c in columns]), 256)


def _rows(docs: DataFrame, id_col: str, group_col: str) -> list[Column]:
    """A row's group as text that sorts null first, its id, and the number of the id's bitmap word."""
    key = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("")).alias("key")
    row_id = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(_NO_ID))
    return [key, row_id.alias("id"), F.shiftright(row_id, _WORD_BITS).alias("word")]


def _bit() -> Column:
    return F.col("id").bitwiseAND(F.lit((1 << _WORD_BITS) - 1)).cast("int")


def _shifted(number: int) -> Column:
    return F.call_function("shiftleft", F.lit(number).cast("long"), _bit())


def _leaves(docs: DataFrame, id_col: str, group_col: str, columns: tuple[str, ...]) -> DataFrame:
    """One leaf per group and id.  Rows that differ but share an id have one leaf for all of them."""
    rows = docs.select(*_rows(docs, id_col, group_col), F.unhex(row_hash(columns)).alias("leaf")).repartition("key", "word")
    several = F.unhex(F.sha2(F.concat(F.min("leaf"), F.max("leaf"), F.sum(F.xxhash64("leaf").cast("decimal(38,0)")).cast("string").cast("binary")), 256))
    return rows.groupBy("key", "word", "id").agg(F.when(F.min("leaf") == F.max("leaf"), F.min("leaf")).otherwise(several).alias("leaf"))


def bitmap_index(docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """``key``, ``word``, ``bits`` and ``before``: the ids of each group as bitmap words, and how many smaller ids it has."""
    words = write_once(docs.select(*_rows(docs, id_col, group_col)).groupBy("key", "word").agg(F.bit_or(_shifted(1)).alias("bits")), "bitmaps")
    found = words.withColumn("before", F.lit(0).cast("long"))
    for low, high in zip(_DIRECTORY, _DIRECTORY[1:]):
        node, parent = F.shiftright("word", low), F.shiftright("word", high) if high else F.lit(0)
        nodes = words.groupBy("key", node.alias("node"), parent.alias("parent")).agg(F.sum(F.bit_count("bits")).alias("n"))
        earlier = Window.partitionBy("key", "parent").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
        counted = nodes.select("key", "node", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"))
        found = found.withColumn("node", node).join(counted, ["key", "node"]).withColumn("before", F.col("before") + F.col("n")).drop("node", "n")
    return found


def _placed(leaves: DataFrame, index: DataFrame, how: str = "inner") -> DataFrame:
    """The leaves with ``at``, the rank of their id in its group; null where the index lacks the id."""
    smaller = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(_shifted(-1))))
    known = F.col("bits").bitwiseAND(_shifted(1)) != 0
    return leaves.join(index, ["key", "word"], how).select("key", "id", "leaf", F.when(known, F.col("before") + smaller).alias("at"))


def _h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: bytes, whole: bool) -> list[list[str]]:
    """The nodes of a block and all levels above them: up to one node, or ``DEPTH`` levels if the tree has more blocks."""
    levels = [[nodes[i:i + 32].hex() for i in range(0, len(nodes), 32)]]
    while len(levels[-1]) > 1 if whole else len(levels) <= DEPTH:
        levels.append([_h("".join(levels[-1][i:i + FANOUT])) for i in range(0, len(levels[-1]), FANOUT)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What stands left and right of a node and of each node above it, among the up to eight hashed together."""
    left, right = [], []
    for level in levels[:-1]:
        start, own = place - place % FANOUT, place % FANOUT
        left.append("".join(level[start:place]))
        right.append("".join(level[place + 1:start + FANOUT]))
        place = (start + own) // FANOUT
    return left, right


_BLOCK = "key string, block long, whole boolean, nodes binary, top binary"
_ABOVE = "key string, at long, left array<string>, right array<string>"


def _write_tree(nodes: DataFrame, path: str) -> int:
    """Writes the blocks of the trees over ``nodes`` (key, at, node), one table per height; returns their number.

    The last table's ``top`` is the root of each key.
    """
    spark = nodes.sparkSession
    ship_package(spark)

    def reduce(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        whole = rows["n"][0].as_py() <= 1 << BLOCK_BITS
        content = b"".join(rows["node"].to_pylist())
        top = bytes.fromhex(_levels(content, whole)[-1][0])
        return pa.table({"key": rows["key"][:1], "block": rows["block"][:1], "whole": [whole], "nodes": pa.array([content], pa.binary()), "top": pa.array([top], pa.binary())})

    height = 0
    while True:
        sizes = nodes.groupBy("key").agg((F.max("at") + 1).alias("n"))
        dealt = nodes.join(sizes, "key").withColumn("block", F.shiftright("at", BLOCK_BITS))
        # The join deals by key, which may be one for most rows.
        dealt.repartition("key", "block").groupBy("key", "block").applyInArrow(reduce, _BLOCK).write.parquet(f"{path}/{height}")
        blocks = spark.read.parquet(f"{path}/{height}")
        height += 1
        if blocks.where("not whole").isEmpty():
            return height
        nodes = blocks.select("key", F.col("block").alias("at"), F.col("top").alias("node"))


def _descend(rows: pa.Table) -> pa.Table:
    """For each node of a block, the hashes beside its way up to the root of all."""
    row = rows.to_pylist()[0]
    levels = _levels(row["nodes"], row["whole"])
    found = [_siblings(levels, i) for i in range(len(levels[0]))]
    first = row["block"] << BLOCK_BITS
    columns = [[row["key"]] * len(found), range(first, first + len(found)), [a + row["left"] for a, _ in found], [b + row["right"] for _, b in found]]
    types = [pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string())]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "at", "left", "right"])


def _above_leaves(spark: SparkSession, path: str, height: int, above: DataFrame) -> DataFrame:
    """``above`` (key, at, left, right; of the trees' roots) carried down to the blocks that hold the leaves."""

    for level in range(height - 1, 0, -1):
        blocks = spark.read.parquet(f"{path}/{level}").join(above.withColumnRenamed("at", "block"), ["key", "block"])
        above = blocks.groupBy("key", "block").applyInArrow(_descend, _ABOVE)
    return spark.read.parquet(f"{path}/0").join(above.withColumnRenamed("at", "block"), ["key", "block"])


def _numbered(groups: DataFrame) -> DataFrame:
    """The groups with ``number``, their place in the order of keys."""
    placed = write_once(groups.orderBy("key").withColumn("place", F.monotonically_increasing_id()), "groups")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per partition
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("part", part).join(starts, "part").withColumn("number", F.col("before") + inside).drop("part", "place", "before")


def write_manifest(docs: DataFrame, path: str, id_col: str = "doc_id", group_col: str = "lang", columns: tuple[str, ...] = COLUMNS) -> str | None:
    """Writes the manifest of a dataset below ``path`` and returns its root; None for an empty dataset.

    ``columns`` are what a row's hash covers, in this order.  Repeated rows are one leaf, and so
    are rows that share an id within a group; rows without an id share a leaf before all others.
    """
    spark = docs.sparkSession
    bitmap_index(docs, id_col, group_col).write.parquet(f"{path}/index")
    leaves = _placed(_leaves(docs, id_col, group_col, columns), spark.read.parquet(f"{path}/index"))
    if spark.read.parquet(f"{path}/index").isEmpty():
        return None
    height = _write_tree(leaves.select("key", "at", F.col("leaf").alias("node")), f"{path}/rows")
    roots = spark.read.parquet(f"{path}/rows/{height - 1}").select("key", F.col("top").alias("subroot"))
    _numbered(roots).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups").select(F.lit("").alias("key"), F.col("number").alias("at"), F.col("subroot").alias("node"))
    top = _write_tree(groups, f"{path}/roots")
    root = spark.read.parquet(f"{path}/roots/{top - 1}").first()["top"].hex()
    spark.createDataFrame([(root, height, top)], "root string, height int, top int").write.parquet(f"{path}/root")
    return root


_CHECKED = "key string, doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def check_rows(docs: DataFrame, path: str, id_col: str = "doc_id", group_col: str = "lang", columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Checks rows, all or some of a dataset, against its manifest: one result per group and id.

    ``leaf``, ``subroot`` and ``root`` are what the manifest holds, ``proof_sha256`` is H of the
    hashes that lead from the leaf to the root, and ``folded_root`` is the root that these give
    for the row as it is now; the row is ``verified`` if both roots are equal.  For rows that the
    manifest doesn't know, all but the id is null and ``verified`` false.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = _placed(_leaves(docs, id_col, group_col, columns), spark.read.parquet(f"{path}/index"), "left")
    if spark.read.parquet(f"{path}/index").isEmpty():
        return rows.select("key", F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), *[F.lit(None).cast("string").alias(c.split()[0]) for c in _CHECKED.split(", ")[2:7]], F.lit(False).alias("verified"))
    ship_package(spark)
    root, height, top = spark.read.parquet(f"{path}/root").first()

    none = F.array().cast("array<string>")
    start = spark.range(1).select(F.lit("").alias("key"), F.lit(0).cast("long").alias("at"), none.alias("left"), none.alias("right"))
    tops = _above_leaves(spark, f"{path}/roots", top, start)
    groups = spark.read.parquet(f"{path}/groups")
    above = tops.groupBy("key", "block").applyInArrow(_descend, _ABOVE).drop("key").join(groups, F.col("at") == F.col("number"))
    blocks = _above_leaves(spark, f"{path}/rows", height, above.select("key", F.lit(0).cast("long").alias("at"), "left", "right"))
    blocks = blocks.join(groups.select("key", "subroot"), "key")

    def check(blocks: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for block in blocks.to_pylist():
            levels = _levels(block["nodes"], block["whole"])
            for row_id, at, leaf in zip(rows["id"].to_pylist(), rows["at"].to_pylist(), rows["leaf"].to_pylist()):
                left, right = _siblings(levels, at - (block["block"] << BLOCK_BITS))
                left, right = left + block["left"], right + block["right"]
                folded = leaf.hex()
                for a, b in zip(left, right):
                    folded = _h(a + folded + b)
                proof = _h("".join(a + b for a, b in zip(left, right)))
                own = levels[0][at - (block["block"] << BLOCK_BITS)]
                found.append((block["key"], None if row_id == _NO_ID else row_id, own, block["subroot"].hex(), root, proof, folded, folded == root))
        if not blocks.num_rows:
            found = [(k, None if i == _NO_ID else i, None, None, None, None, None, False) for k, i in zip(rows["key"].to_pylist(), rows["id"].to_pylist())]
        fields = [x.split() for x in _CHECKED.split(", ")]
        types = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
        return pa.table([pa.array(c, types[t]) for c, (_, t) in zip(list(zip(*found)) or [()] * len(fields), fields)], names=[n for n, _ in fields])

    # Unknown rows have no block; their ids spread them.
    dealt = rows.withColumn("block", F.coalesce(F.shiftright("at", BLOCK_BITS), -1 - F.pmod("id", F.lit(1 << BLOCK_BITS))))
    return blocks.groupBy("key", "block").cogroup(dealt.groupBy("key", "block")).applyInArrow(check, _CHECKED)

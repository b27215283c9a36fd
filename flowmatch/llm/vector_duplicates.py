"""Link vectors of one label that point almost the same way, without comparing all pairs.

Each vector is turned at random and kept as the signs of its components, with the factor that makes the
products of such a code with other vectors unbiased estimates of their cosine. Signs of further random turns
are its keys: vectors within the wanted angle agree on at least one whole key, but for a share ``MISSED`` of
the pairs. The work then goes in two steps:

1. Vectors that share a key meet in cells of bounded size, as codes only. An estimate, and how far it can
   lie off for a pair that links, tells which pairs may link.
2. Vectors of such pairs, and no others, are sent to their cells in full, and their cosines computed.

A pair that shares several keys counts under the first of them. Equal vectors are one from the start.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmatch.llm.batches import stored
from flowmatch.llm.near_duplicates import BROADCAST_ROWS, connected_components
from flowmatch.llm.vectors import matrix_of, usable
from flowmatch.workers import ship_package

#: Vectors of one cell block; a cell compares one or two blocks. Keys are made for a quarter as many.
CELL = 1024
#: Share of pairs just within the threshold that may have no key in common.
MISSED = 1e-5
#: Standard deviations that an estimate may lie off.
DOUBT = 5.0
#: Parts of a group of rows that share one key of a join.
SALTS = 16


@lru_cache(maxsize=4)
def random_turns(width: int, count: int) -> np.ndarray:
    """Rows of as many random rotations of ``width`` dimensions as hold ``count`` directions, after a first one."""
    random = np.random.default_rng(width)
    return np.concatenate([np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(1 + -(-count // width))])


def unit_rows(column: pa.Array) -> np.ndarray:
    rows = matrix_of(column)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def key_plan(largest: int, threshold: float) -> tuple[int, int]:
    """Bits of a key and number of keys for groups of up to ``largest`` vectors."""
    bits = max(0, round(np.log2(max(largest, 1) / (CELL / 4))))
    agree = (1 - np.arccos(threshold) / np.pi) ** bits
    return bits, 1 if agree == 1 else int(np.ceil(np.log(MISSED) / np.log(1 - agree)))


def encode(units: np.ndarray, bits: int, keys: int) -> tuple[np.ndarray, ...]:
    """Of each unit vector: packed signs, components in steps, step size, correction factor, and keys."""
    width = units.shape[1]
    turned = units @ random_turns(width, bits * keys)[:width + bits * keys].T
    own, more = turned[:, :width], turned[:, width:].reshape(len(units), keys, bits)
    step = np.abs(own).max(1) / 127
    return (np.packbits(own > 0, axis=1), np.rint(own / step[:, None]).astype(np.int8), step,
            np.abs(own).sum(1) / np.sqrt(width), (more > 0) @ (1 << np.arange(bits, dtype=np.int64)))


def estimated_cosines(signs: np.ndarray, steps: np.ndarray, step: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Estimates of the cosine of every code (rows) with every stepped vector (columns)."""
    width = steps.shape[1]
    codes = np.unpackbits(signs, axis=1, count=width).astype(np.float32) * 2 - 1
    return codes @ steps.T.astype(np.float32) * step / (np.sqrt(width) * factor[:, None])


def may_link(signs: np.ndarray, steps: np.ndarray, step: np.ndarray, factor: np.ndarray, threshold: float) -> np.ndarray:
    """Pairs whose estimates do not rule out a cosine of ``threshold``, from either side.

    A code's error is in a random direction across its vector, so it only touches the part of the other
    vector that lies across, too, and that part is short where the cosine is high.
    """
    width = steps.shape[1]
    across = np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor * np.sqrt(1 - threshold ** 2)
    off = across * min(1.0, DOUBT / np.sqrt(max(width - 1, 1)))
    rounded = np.sqrt(width) * step.max(initial=0) / 2 / factor
    able = estimated_cosines(signs, steps, step, factor) >= (threshold - off - rounded - 1e-5)[:, None]
    return able & able.T


def _new_pairs(cell: pa.Table) -> np.ndarray:
    """Pairs of a cell that meet in it for the first time: in no earlier key, and across its two blocks if it has two."""
    n, place = cell.num_rows, cell.column("place")[0].as_py()
    keys = np.frombuffer(b"".join(cell.column("keys").to_pylist()), np.int64).reshape(n, -1)
    new = ~np.eye(n, dtype=bool)
    for earlier in range(place):
        new &= keys[:, earlier, None] != keys[:, earlier]
    if cell.column("low")[0] != cell.column("high")[0]:
        part = cell.column("part").to_numpy()
        new &= part[:, None] != part
    return new


def _looked_up(rows: DataFrame, table: DataFrame, keys: list[str], spread: str) -> DataFrame:
    """Left join to a table with one row a key; rows with one key are spread by the hash of another column."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    return (rows.withColumn("salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
            .join(table.withColumn("salt", salts), [*keys, "salt"], "left").drop("salt"))


def _cells(codes: DataFrame) -> DataFrame:
    """A row for each code and cell that it is in; a large bucket has a cell for every two of its blocks."""
    met = codes.select("*", F.posexplode("buckets").alias("place", "key")).withColumn(
        "bucket", F.xxhash64("label", "size", "place", "key")).drop("buckets", "key", "label", "size")
    large = stored(met.groupBy("bucket").count().filter(F.col("count") > CELL)
                   .select("bucket", F.ceil(F.col("count") / CELL).alias("parts")), "large-buckets")
    parts = F.coalesce("parts", F.lit(1))
    met = met.join(F.broadcast(large) if large.count() <= BROADCAST_ROWS else large, "bucket", "left")
    met = met.withColumn("part", F.pmod(F.xxhash64("node"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return met.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("parts", "other")


def link_near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row.

    Reads vec_id, label and embedding. Rows with equal labels link if the cosine of their vectors, in double
    precision, is at least ``threshold`` (above 0). n_links counts a row's direct links, component_id is the
    smallest vec_id reachable by links, itself included, and kept tells whether that is the row's own. No link
    is made below the threshold; about ``MISSED`` of those just above it may be missed.

    Rows with a null label or a null, empty or zero vector, or one with null or non-finite components, link
    with nothing. Vectors of different lengths never link. Repeated rows each count; a null vec_id is no
    component's smallest unless it has no other. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"),
                          F.col("embedding").cast("array<double>"))
    able = F.col("label").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    one, two = F.xxhash64("label", "embedding"), F.xxhash64(F.lit(7), "embedding", "label")  # 128 bits name a vector
    rows = rows.select("*", F.when(able, one).alias("one"), F.when(able, two).alias("two"))
    classes = stored(rows.filter("one is not null").groupBy("one", "two").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"),
        F.min("vec_id").alias("first")).select("*", F.size("embedding").alias("size"),
                                               F.monotonically_increasing_id().alias("node")), "distinct-vectors")
    largest = classes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    bits, keys = key_plan(largest, threshold)

    def code(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                signs, steps, step, factor, found = encode(unit_rows(own.column("embedding")), bits, keys)
                yield pa.RecordBatch.from_arrays(
                    [own.column("node"), own.column("label"), own.column("size"), *[
                        pa.array([row.tobytes() for row in part], pa.binary()) for part in (signs, steps)],
                     pa.array(step), pa.array(factor), pa.array([row.tobytes() for row in found], pa.binary()),
                     pa.array(list(found), pa.list_(pa.int64()))],
                    names=["node", "label", "size", "signs", "steps", "step", "factor", "keys", "buckets"])

    codes = stored(classes.select("node", "label", "size", "embedding").mapInArrow(
        code, "node bigint, label string, size int, signs binary, steps binary, step double, factor double, keys binary, "
              "buckets array<bigint>"), "codes")
    place = ["bucket", "low", "high"]

    def promising(cell: pa.Table) -> pa.Table:
        signs, steps = (np.frombuffer(b"".join(cell.column(name).to_pylist()), kind).reshape(cell.num_rows, -1)
                        for name, kind in (("signs", np.uint8), ("steps", np.int8)))
        able = may_link(signs, steps, cell.column("step").to_numpy(), cell.column("factor").to_numpy(), threshold)
        return cell.select([*place, "part", "place", "keys", "node"]).filter(pa.array((able & _new_pairs(cell)).any(1)))

    def exact(cell: pa.Table) -> pa.Table:
        units, node = unit_rows(cell.column("embedding")), cell.column("node").to_numpy()
        linked = (units @ units.T >= threshold) & _new_pairs(cell)
        root = node
        while True:  # until all members of a component have its smallest node
            lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
            if (lower == root).all():
                break
            root = lower
        found = pa.table([cell.column("node"), pa.array(linked @ cell.column("copies").to_numpy()), pa.array(root)],
                         names=["node", "links", "root"])
        return found.filter(pa.array(linked.any(1)))

    near = stored(_cells(codes).groupBy(*place).applyInArrow(
        promising, "bucket bigint, low bigint, high bigint, part bigint, place int, keys binary, node bigint"), "promising")
    found = stored(near.join(classes.select("node", "embedding", "copies"), "node").groupBy(*place).applyInArrow(
        exact, "node bigint, links bigint, root bigint"), "links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = (classes.select("node", "one", "two", "copies", "first")
              .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")
              .filter("copies > 1 or links > 0").withColumn("root", F.coalesce("root", "node")))
    linked = stored(linked, "linked")
    least = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = _looked_up(linked, least, ["root"], "node").select(
        "one", "two", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    component: Column = F.coalesce("component_id", "vec_id")
    return _looked_up(rows.select("vec_id", "one", "two"), linked, ["one", "two"], "vec_id").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))

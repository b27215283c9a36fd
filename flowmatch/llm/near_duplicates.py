"""Link documents whose word-shingle sets overlap by a given share, without comparing all pairs.

Two sets that overlap by 75 % share one of the first quarter of their shingles, in whatever common
order the shingles are put. Rare shingles come first in that order, so passages that many documents
share bring hardly any candidates. The work then goes in two steps:

1. Each set is compared with one likely relative: of those that share minimum hashes, one with many
   frequent shingles, which is the text that the others of a large group were made from. This links
   nearly all copies of large groups by one comparison each.
2. All remaining links lie between different groups of step 1. Leading shingles that they share, and the
   places of these, give the pairs of groups.

Groups meet as tiles: blocks of up to some hundred sets of similar size, with a bitmap for each set. The
bitmaps bound the overlap of every two sets from above inside the task, and only pairs that may link
leave it, to be decided by the real overlap of their sorted sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmatch.llm.batches import stored, text_slices, values_of
from flowmatch.llm.shingles import shingle_sets
from flowmatch.llm.words import mixed
from flowmatch.workers import ship_package

#: Minimum hashes of each set by which step 1 finds a relative.
ANCHORS = 8
#: Frequent shingles that the common order knows; the order only matters for speed.
FREQUENT = 1 << 18
#: Sets in a tile, on average, where a group has more.
TILE = 512
#: Rows of (id, id) that may be broadcast; larger tables are joined by shuffle.
BROADCAST_ROWS = 2_000_000
#: Bits of a leading shingle that hold its set's size band (the highest stands for all above, too).
BANDS = 63
_SEEDS = np.random.default_rng(77).integers(1, 2**63, ANCHORS, dtype=np.uint64)


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for the nodes of (a, b) ``edges``.

    Every round links each node's larger neighbours, then its smaller ones, to the smallest; a component
    becomes a star after a number of rounds that grows with the logarithm of its size.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(least).distinct(), "edges")


def _bounded(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _frequent(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and how often texts hold them (about, for rarer ones)."""
    def count(batches):
        held, counts, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

        def merged():
            both = np.concatenate([held, *waiting])
            each = np.concatenate([counts, np.ones(len(both) - len(held), np.int64)])
            order = np.argsort(both, kind="stable")
            both, each = both[order], each[order]
            first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else order
            each = np.add.reduceat(each, first) if len(both) else each
            return both[first][each > 1], each[each > 1]

        for part in text_slices(batches):
            waiting += shingle_sets(part.column("text"), width)
            size += sum(map(len, waiting[-part.num_rows:]))
            if size > 2_000_000:
                held, counts = merged()
                waiting, size = [], 0
        held, counts = merged()
        often = counts > 1
        yield pa.RecordBatch.from_arrays([pa.array(held[often].view(np.int64)), pa.array(counts[often])],
                                         names=["shingle", "n"])

    found = (docs.select(F.col("text").cast("string")).mapInArrow(count, "shingle bigint, n bigint")
             .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow())
    shingles = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found.column("n").to_numpy()[order]


def size_band(n: int, percent: int) -> int:
    """Number of the band of a set size; sets that can link lie in the same or in neighbouring bands."""
    return int(np.log(n) / np.log(100 / percent) + 1e-9)


def bitmap(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Bits hit by the shingles' hashes, as 64-bit words; equally many for all sets of a band."""
    most = (100 / percent) ** (size_band(len(shingles), percent) + 1)
    width = 64 << max(0, int(np.ceil(np.log2(most / 32))))
    bits = np.zeros(width, bool)
    bits[(shingles % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def overlap_bounds(one: np.ndarray, n_one: int, others: np.ndarray, n_others: np.ndarray) -> np.ndarray:
    """The most shingles that a set can share with each of some others, by their bitmaps.

    A bit that only one set hits stands for at least one shingle that the other lacks. Wider bitmaps are
    folded to the width of the narrower ones.
    """
    width = min(len(one), others.shape[1])
    one = np.bitwise_or.reduce(one.reshape(-1, width), axis=0)
    others = np.bitwise_or.reduce(others.reshape(len(others), -1, width), axis=1)
    return np.minimum(n_one - np.bitwise_count(one & ~others).sum(1, dtype=np.int64),
                      n_others - np.bitwise_count(others & ~one).sum(1, dtype=np.int64))


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: its text_key, set_id (a hash of its whole set), set size and band, how many of its shingles are
    frequent, minimum hashes, leading shingles and bitmap."""
    known = docs.sparkSession.sparkContext.broadcast(_frequent(docs, width))

    def profile(batches):
        often, counts = known.value
        for part in text_slices(batches):
            rows = []
            for own in shingle_sets(part.column("text"), width):
                n = len(own)
                if not n:
                    rows.append((0, 0, 0, 0, [], b"", b""))
                    continue
                anchors = [int(mixed(own ^ seed).min().view(np.int64)) for seed in _SEEDS]
                uses = np.zeros(n, np.int64)
                if len(often):
                    at = np.minimum(np.searchsorted(often, own), len(often) - 1)
                    uses = np.where(often[at] == own, counts[at], 0)
                ordered = own[np.argsort(uses, kind="stable")]
                lead = n - -(-percent * n // 100) + 1
                identity = mixed(np.array([mixed(own).sum(dtype=np.uint64) ^ np.uint64(n)]))[0]
                rows.append((int(identity.view(np.int64)), n, size_band(n, percent), int((uses > 0).sum()), anchors,
                             ordered[:lead].tobytes(), bitmap(own, percent).tobytes()))
            kinds = (*[pa.int64()] * 4, pa.list_(pa.int64()), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), *[pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]],
                names=["doc_id", "text_key", "set_id", "n", "band", "frequent", "anchors", "lead", "bits"])

    return stored(docs.mapInArrow(profile, "doc_id bigint, text_key bigint, set_id bigint, n bigint, band bigint, "
                                           "frequent bigint, anchors array<bigint>, lead binary, bits binary"), "profiles")


def _source() -> Column:
    """Names a row's text; the smallest one of a set has its smallest doc_id, null last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text_key")


def _tiles(sets: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Blocks of sets of one group and band: group, band, ids, sizes and bitmaps."""
    if groups is None:
        sets = sets.select(F.col("set_id").alias("group"), F.lit(0).alias("block"), "band", "set_id", "n", "bits")
    else:
        sizes = stored(groups.groupBy("root").agg(F.ceil(F.count("*") / TILE).alias("blocks")), "group-sizes")
        numbered = stored(groups.join(sizes, "root").select(
            "node", "root", F.pmod(F.xxhash64("node"), "blocks").alias("block")), "blocks")
        sets = sets.join(numbered, sets.set_id == numbered.node, "left").select(
            F.coalesce("root", "set_id").alias("group"), F.coalesce("block", F.lit(0)).alias("block"), "band", "set_id",
            "n", "bits")
    return (sets.groupBy("group", "block", "band").agg(F.collect_list(F.struct("set_id", "n", "bits")).alias("sets"))
            .select("group", "band", "sets.set_id", "sets.n", "sets.bits"))


def _links(pairs: DataFrame, tiles: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of set ids whose sets overlap by ``percent`` of their union, between the (a, b) groups of ``pairs``."""
    def bounded(batches):
        for batch in batches:
            found = [], []
            for row in range(batch.num_rows):
                (ids_a, n_a, bits_a), (ids_b, n_b, bits_b) = (
                    (batch.column(f"set_id_{side}")[row].values.to_numpy(), batch.column(f"n_{side}")[row].values.to_numpy(),
                     values_of(batch.column(f"bits_{side}")[row].values, np.uint64)[0]) for side in ("a", "b"))
                bits_a, bits_b = bits_a.reshape(len(ids_a), -1), bits_b.reshape(len(ids_b), -1)
                if len(ids_a) > len(ids_b):
                    ids_a, n_a, bits_a, ids_b, n_b, bits_b = ids_b, n_b, bits_b, ids_a, n_a, bits_a
                for one, n_one, own in zip(ids_a, n_a, bits_a):
                    shared = overlap_bounds(own, n_one, bits_b, n_b)
                    able = ids_b[100 * shared >= percent * (n_one + n_b - shared)]
                    found[0].append(np.full(len(able), one))
                    found[1].append(able)
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], names=["a", "b"])

    def side(name: str) -> DataFrame:
        return tiles.toDF(*[f"{column}_{name}" for column in tiles.columns])

    near = stored(pairs.toDF("group_a", "group_b").join(side("a"), "group_a").join(side("b"), "group_b")
                  .filter(F.abs(F.col("band_a") - F.col("band_b")) <= 1)
                  .select("set_id_a", "n_a", "bits_a", "set_id_b", "n_b", "bits_b")
                  .mapInArrow(bounded, "a bigint, b bigint"), "pairs")
    wanted = near.select(F.col("a").alias("set_id")).union(near.select("b")).distinct()
    wanted = stored(sets.join(wanted, "set_id").select("source", "set_id"), "wanted")

    def whole(batches):
        for part in text_slices(batches):
            rows = pa.array([own.tobytes() for own in shingle_sets(part.column("text"), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("set_id"), rows], names=["set_id", "shingles"])

    # ids may be null or stand for several texts, so a set's text is found by id and text together
    full = stored(docs.withColumn("source", _source()).join(_bounded(wanted), "source").select("set_id", "text").dropDuplicates(["set_id"])
                  .mapInArrow(whole, "set_id bigint, shingles binary"), "sets")

    def overlapping(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(near.join(full.select(F.col("set_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
                  .join(full.select(F.col("set_id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
                  .select("a", "b", "shingles_a", "shingles_b").mapInArrow(overlapping, "a bigint, b bigint"), "links")


def _relatives(sets: DataFrame) -> DataFrame:
    """Each set with the one that most of its minimum hashes lead to, if there is another."""
    anchors = sets.select("set_id", "frequent", F.posexplode("anchors").alias("place", "anchor"))
    heads = stored(anchors.groupBy("place", "anchor")
                   .agg(F.max(F.struct("frequent", "set_id")).alias("head"), F.min("set_id").alias("first"),
                        F.max("set_id").alias("last"))
                   .filter("first != last").select("place", "anchor", F.col("head.set_id").alias("head")), "heads")
    votes = (anchors.join(heads, ["place", "anchor"]).filter("head != set_id")
             .groupBy("set_id", "head").count())
    return (votes.groupBy("set_id").agg(F.max(F.struct("count", "head")).alias("best"))
            .select(F.col("set_id").alias("a"), F.col("best.head").alias("b")))


def _merged(rows: np.ndarray) -> np.ndarray:
    """Rows of (shingle and band, group, least size, reach) with one row for each shingle, band and group."""
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    first = np.flatnonzero(np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(1)])[:len(rows)])
    if len(first) < len(rows):
        sizes, reach = np.minimum.reduceat(rows[:, 2], first), np.maximum.reduceat(rows[:, 3], first)
        rows = rows[first]
        rows[:, 2], rows[:, 3] = sizes, reach
    return rows


def _group_pairs(profiles: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of groups of which members may link, judged by a shared leading shingle.

    The first shingle that two sets share bounds their overlap: none of those before it is shared. So the
    shingle's place gives each set a reach, the size of the largest set that it can still link with, and
    sets pair up only within each other's reach. Sets that drifted from one text, each in its own way,
    share only shingles that come too late for that. Members of one group and size band count as one row,
    with the least size and the farthest reach among them.
    """
    names = ["shingle", "group", "least", "reach"]

    def leading(batches):
        for batch in batches:
            lengths = pc.binary_length(batch.column("lead")).to_numpy() // 8
            n = np.repeat(batch.column("n").to_numpy(), lengths)
            place = np.arange(len(n)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            rows = np.empty((len(n), 4), np.int64)
            # the last bits of a shingle give way to the size band
            rows[:, 0] = np.frombuffer(b"".join(batch.column("lead").to_pylist()), np.int64) & ~BANDS
            rows[:, 0] |= np.repeat(np.minimum(batch.column("band").to_numpy(), BANDS), lengths)
            rows[:, 1] = np.repeat(batch.column("group").to_numpy(), lengths)
            rows[:, 2] = n
            rows[:, 3] = (100 + percent) * (n - place) // percent - n
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _merged(rows).T], names=names)

    def pairs_of(rows):
        rows = _merged(rows)
        # of two sets that link, the smaller one reaches its own size: such rows come first and look for the others
        short = rows[:, 3] < rows[:, 2]
        order = np.lexsort((short, rows[:, 0] & ~BANDS))
        (shingle, group, least, reach), at = rows[order].T, np.flatnonzero(~short[order])
        shingle, step = shingle & ~BANDS, 1
        while len(at):  # rows that have another one of the same shingle ``step`` rows on
            at = at[at + step < len(group)]
            at = at[shingle[at] == shingle[at + step]]
            to = at + step
            near = (group[at] != group[to]) & (least[at] <= reach[to]) & (least[to] <= reach[at])
            if near.any():
                ends = np.sort(np.stack([group[at[near]], group[to[near]]]), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], names=["a", "b"])
            step += 1

    def meeting(batches):
        rows = np.zeros((0, 4), np.int64)
        for batch in batches:
            rows = np.concatenate([rows, np.stack([batch.column(name).to_numpy() for name in names], axis=1)])
            whole = int(np.searchsorted(rows[:, 0], rows[-1, 0] & ~BANDS)) if len(rows) else 0
            if whole:  # the last shingle may go on in the next batch
                yield from pairs_of(rows[:whole])
                rows = rows[whole:]
        if len(rows):
            yield from pairs_of(rows)

    own = profiles.filter("n > 0").join(_bounded(groups), profiles.set_id == groups.node, "left").select(
        F.coalesce("root", "set_id").alias("group"), "band", "n", "lead")
    return (own.mapInArrow(leading, "shingle bigint, group bigint, least bigint, reach bigint")
            .repartition(F.col("shingle").bitwiseAND(F.lit(~BANDS))).sortWithinPartitions("shingle")
            .mapInArrow(meeting, "a bigint, b bigint").distinct())


def link_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document.

    Words are runs of anything but blanks, A-Z counted as a-z. Documents link when their sets of
    ``width``-word shingles share at least ``percent`` of their union. A text of fewer words is one
    shingle; null texts and those without words have none and link with nothing. Equal sets are one
    node from the start, and repeated rows each get their row. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    profiles = _profiles(docs, width, percent)
    sets = (profiles.filter("n > 0").groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"), F.min(_source()).alias("source"), F.count("*").alias("copies"), F.first("n").alias("n"),
                 F.first("band").alias("band"), F.first("frequent").alias("frequent"), F.first("bits").alias("bits"),
                 F.first("anchors").alias("anchors")))
    sets = stored(sets, "distinct-sets")
    links = _links(_relatives(sets), _tiles(sets, None), sets, docs, width, percent)
    groups = connected_components(links)
    more = _links(_group_pairs(profiles, groups, percent), stored(_tiles(sets, groups), "tiles"), sets, docs, width, percent)
    roots = connected_components(links.union(more))
    joined = sets.join(roots, sets.set_id == roots.node, "left").select(
        "set_id", "doc_id", "copies", "root", F.coalesce("root", "set_id").alias("group"))
    first = joined.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = stored(joined.filter("root is not null or copies > 1").join(first, "group")
                   .select("set_id", "component_id"), "components")
    return (profiles.select("doc_id", "n", "set_id").join(found, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))

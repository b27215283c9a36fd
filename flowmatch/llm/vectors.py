"""Vector search: approximate nearest neighbours by inner product, and exact integer top-k."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from flowmatch.llm.batches import stored
from flowmatch.workers import ship_package

#: Vectors that the cluster centres are fitted on.
CENTRE_SAMPLE = 20_000
#: Vectors that a cluster holds on average, unless that takes more than the most clusters.
LIST_SIZE, MOST_LISTS = 128, 4096
#: Rows of one posting list, or candidates of an exact search, that are compared at once; queries likewise.
BLOCK, QUERY_BLOCK = 4096, 512
#: Bytes of query vectors that are broadcast at once in an exact search; more of them take another scan.
BROADCAST_BYTES = 32 << 20
#: Queries compared with all vectors, to learn how many lists a query has to read.
TRIALS = 256


def usable(vector: Column) -> Column:
    """Whether a vector is not empty and has finite components only."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix_of(column: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1 if len(column) else 0)


def balanced_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Centres of clusters of about equal size: each cluster is halved along its two poles."""
    parts, random = [points], np.random.default_rng(3)
    while len(parts) < count:
        part = parts.pop(0)
        if len(part) < 2:
            parts.append(part)
            break
        poles = part[random.choice(len(part), 2, replace=False)]
        for _ in range(6):
            lean = part @ (poles[1] - poles[0])
            upper = lean > np.median(lean)
            if upper.all() or not upper.any():
                upper = np.arange(len(part)) % 2 == 0
            poles = np.stack([part[~upper].mean(0), part[upper].mean(0)])
        parts += [part[~upper], part[upper]]
    return np.stack([part.mean(0) for part in parts if len(part)])


class CentreGraph:
    """Cluster centres linked to their nearest ones and a few far ones, searched by walking."""

    def __init__(self, centres: np.ndarray, near: int = 16, far: int = 4):
        self.centres = centres
        n, random = len(centres), np.random.default_rng(5)
        links = []
        for i in range(0, n, 512):
            away = ((centres[i:i + 512, None] - centres) ** 2).sum(2) if n <= 64 else (
                (centres ** 2).sum(1) - 2 * centres[i:i + 512] @ centres.T)
            links.append(np.argsort(away, axis=1)[:, :near + 1])
        self.links = np.concatenate([np.concatenate(links), random.integers(0, n, (n, far))], 1)
        self.entries = random.choice(n, min(n, 32), replace=False)

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each point the ids of about the nearest ``width`` centres, nearest first, and distances."""
        n, rows = len(self.centres), np.arange(len(points))[:, None]
        width = min(width, n)
        pool = max(width, 32)
        seen = np.zeros((len(points), n), bool)
        ids = np.broadcast_to(self.entries, (len(points), len(self.entries)))
        seen[:, self.entries] = True
        away = np.sqrt(((points[:, None] - self.centres[self.entries]) ** 2).sum(2))
        open_ = np.ones(ids.shape, bool)
        while True:
            order = np.argsort(np.where(np.isfinite(away), away, np.inf), axis=1, kind="stable")[:, :pool]
            ids, away, open_ = ids[rows, order], away[rows, order], open_[rows, order]
            step = np.argsort(~open_, axis=1, kind="stable")[:, :4]  # the nearest not yet left
            moving = open_[rows, step]
            if not moving.any():
                return ids[:, :width], away[:, :width]
            open_[rows, step] = False
            found = np.where(moving[:, :, None], self.links[ids[rows, step]], 0).reshape(len(points), -1)
            found = np.sort(found, axis=1)
            new = ~seen[rows, found]
            new[:, 1:] &= found[:, 1:] != found[:, :-1]
            seen[np.broadcast_to(rows, found.shape)[new], found[new]] = True
            gap = np.full(found.shape, np.inf)
            at = np.nonzero(new)
            gap[at] = np.sqrt(((points[at[0]] - self.centres[found[at]]) ** 2).sum(1))
            ids, away = np.concatenate([ids, found], 1), np.concatenate([away, gap], 1)
            open_ = np.concatenate([open_, new], 1)


def _lifted(vectors: np.ndarray, longest: float | None) -> np.ndarray:
    """Points whose distances order candidates by inner product.

    Candidates get one more component that makes them all as long as the longest; queries are
    scaled to that length.
    """
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    if longest is None:
        return np.concatenate([vectors / size, np.zeros_like(size)], 1)
    return np.concatenate([vectors / longest, np.sqrt(np.maximum(1 - (size / longest) ** 2, 0))], 1)


def _top(found: DataFrame, k: int, *query: str) -> DataFrame:
    best = W.partitionBy(*query).orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, lists: int = 96, ratio: float = 1.35,
                    copies: int = 4, copy_ratio: float = 1.1, recall: float = 0.95) -> DataFrame:
    """For each row that ``queries`` selects, its ``k`` nearest other rows by inner product.

    Reads vec_id and embedding; returns query_id, rank (from 1), vec_id and score (the inner product in
    double precision), ties to the smaller vec_id. Null, empty or zero vectors and those with null or
    non-finite components take no part; vectors of another length than the query's are no candidates.

    Candidates lie in balanced posting lists; one near a border is in up to ``copies`` lists whose
    centres are at most ``copy_ratio`` times as far as the nearest. A query reads up to ``lists`` lists
    within ``ratio`` times the distance of its nearest centre, and more if they hold too few rows. Both
    limits are raised as far as some queries, compared with all vectors, need to find the share ``recall``
    of their true neighbours: the more lists there are, the more of them hold neighbours.
    Of equal vectors only the ``k + 1`` smallest ids can ever be answers, so only they are listed. Ids that
    ask with equal vectors share one search. An id with several vectors gets ``k`` rows for each of them.
    """
    ship_package(vectors.sparkSession)
    rows = (vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"),
                           F.coalesce(queries, F.lit(False)).alias("asks"))
            .filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .filter(F.exists("embedding", lambda x: x != 0))
            .withColumn("size", F.size("embedding")))
    same = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    listed = stored(rows.drop("asks").distinct().withColumn("copy", same).filter(F.col("copy") <= k + 1).drop("copy"),
                    "vectors")
    asking = rows.filter("asks").select("vec_id", "size", "embedding").distinct()
    searched = stored(asking.groupBy("size", "embedding").agg(F.min("vec_id").alias("vec_id"))
                      .withColumn("query", F.monotonically_increasing_id()), "queries")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    found = None
    for size, count, longest in listed.groupBy("size").agg(F.count("*"), F.max(length)).collect():
        own = listed.filter(F.col("size") == size)
        result = _nearest(own, searched.filter(F.col("size") == size), count, longest, k, lists,
                          ratio, copies, copy_ratio, recall)
        found = result if found is None else found.unionByName(result)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    near = W.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.distinct().withColumn("rank", F.row_number().over(near)).filter(F.col("rank") <= k + 1).drop("rank")
    askers = (asking.withColumnRenamed("vec_id", "query_id")
              .join(searched.select("query", "size", "embedding"), ["size", "embedding"]).select("query", "query_id"))
    return _top(askers.join(found, "query").filter("vec_id != query_id"), k, "query_id", "query")


def _true_neighbours(listed: DataFrame, trials: pa.Table, k: int) -> pa.Table:
    """trial (a row of ``trials``) and embedding of the ``k`` nearest other rows of each, by comparing all."""
    known = listed.sparkSession.sparkContext.broadcast(
        (trials.column("vec_id").to_numpy(), matrix_of(trials.column("embedding"))))

    def best(batches):
        askers, queries = known.value
        score, held = np.zeros((len(askers), 0)), np.zeros((len(askers), 0, queries.shape[1]))
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                points = matrix_of(part.column("embedding"))
                new = queries @ points.T
                new[askers[:, None] == part.column("vec_id").to_numpy()] = -np.inf
                top = np.argpartition(-new, min(k, len(points)) - 1, axis=1)[:, :k]
                score = np.concatenate([score, np.take_along_axis(new, top, 1)], 1)
                held = np.concatenate([held, points[top]], 1)
                top = np.argsort(-score, axis=1)[:, :k]
                score, held = np.take_along_axis(score, top, 1), np.take_along_axis(held, top[:, :, None], 1)
        trial, place = np.nonzero(np.isfinite(score))
        yield pa.RecordBatch.from_arrays(
            [pa.array(trial.astype(np.int32)), pa.array(score[trial, place]),
             pa.array(list(held[trial, place]), pa.list_(pa.float64()))], names=["trial", "score", "embedding"])

    near = W.partitionBy("trial").orderBy(F.desc("score"))
    return (listed.select("vec_id", "embedding").mapInArrow(best, "trial int, score double, embedding array<double>")
            .withColumn("rank", F.row_number().over(near)).filter(F.col("rank") <= k)
            .select("trial", "embedding").toArrow())


def _limits(centres: np.ndarray, queries: np.ndarray, trial: np.ndarray, homes: np.ndarray, lists: int,
            ratio: float, recall: float) -> tuple[int, float]:
    """``lists`` and ``ratio``, raised until queries meet the share ``recall`` of their neighbours.

    Neighbour i of query ``trial[i]`` lies in the lists ``homes[i]`` (-1 for none). Each limit may miss
    half of what both may.
    """
    away = np.sqrt(np.maximum((queries ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * queries @ centres.T, 0))
    gap = np.where(homes >= 0, away[trial[:, None], homes], np.inf).min(1)
    place = (away[trial] < gap[:, None] - 1e-9).sum(1) + 1
    share = (1 + recall) / 2
    far = gap / np.maximum(away.min(1)[trial], 1e-12)
    return (max(lists, int(np.quantile(place, share, method="higher"))),
            max(ratio, float(np.quantile(far, share, method="higher")) + 1e-9))


def _nearest(listed, asking, count, longest, k, lists, ratio, copies, copy_ratio, recall) -> DataFrame:
    """query, vec_id and score of at least the ``k + 1`` nearest rows found, the query's own among them."""
    spark = listed.sparkSession
    sample = listed.orderBy(F.xxhash64("vec_id")).limit(CENTRE_SAMPLE).select("embedding").toArrow()
    points = _lifted(matrix_of(sample.column(0)), longest)
    graph = spark.sparkContext.broadcast(
        CentreGraph(balanced_centres(points, max(1, min(MOST_LISTS, count // LIST_SIZE)))))

    def homes(embeddings):
        at, away = graph.value.search(_lifted(matrix_of(embeddings), longest), copies)
        return np.where(away <= away[:, :1] * copy_ratio + 1e-12, at, -1)

    def post(batches):
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                at = homes(part.column("embedding"))
                row, place = np.nonzero(at >= 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at[row, place].astype(np.int32)), part.column("vec_id").take(pa.array(row)),
                     part.column("embedding").take(pa.array(row))], names=["list", "vec_id", "embedding"])

    postings = stored(listed.select("vec_id", "embedding")
                      .mapInArrow(post, "list int, vec_id bigint, embedding array<double>"), "postings")
    held = np.zeros(len(graph.value.centres), np.int64)
    for row in postings.groupBy("list").count().collect():  # one row for each centre at most
        held[row["list"]] = row["count"]
    blocks = -(-held // BLOCK)
    if len(held) > 1:
        trials = asking.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id")).limit(TRIALS).toArrow()
        true = _true_neighbours(listed, trials, k) if trials.num_rows else trials
        if trials.num_rows and true.num_rows:
            lists, ratio = _limits(graph.value.centres, _lifted(matrix_of(trials.column("embedding")), None),
                                   true.column("trial").to_numpy(), homes(true.column("embedding")), lists, ratio, recall)

    def ask(batches):
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                at, away = graph.value.search(_lifted(matrix_of(part.column("embedding")), None), lists)
                before = np.cumsum(held[at], axis=1) - held[at]
                row, place = np.nonzero((away <= away[:, :1] * ratio) | (before < (copies + 1) * (k + 1)))
                own = at[row, place]
                row, own = np.repeat(row, blocks[own]), np.repeat(own, blocks[own])
                first = np.concatenate([[True], (own[1:] != own[:-1]) | (row[1:] != row[:-1])])[:len(own)]
                block = np.arange(len(own)) - np.maximum.accumulate(np.where(first, np.arange(len(own)), 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.astype(np.int32)), pa.array(block.astype(np.int32)),
                     part.column("query").take(pa.array(row)), part.column("embedding").take(pa.array(row))],
                    names=["list", "block", "query", "embedding"])

    asked = (asking.select("query", "embedding")
             .mapInArrow(ask, "list int, block int, query bigint, embedding array<double>"))
    parts = F.array(*[F.lit(int(n)) for n in blocks]) if blocks.max() > 1 else None
    block = F.lit(0) if parts is None else F.pmod(F.xxhash64("vec_id"), F.element_at(parts, F.col("list") + 1))

    def compare(asked: pa.Table, posted: pa.Table) -> pa.Table:
        ids, candidates = posted.column("vec_id").to_numpy(), matrix_of(posted.column("embedding"))
        askers, queries = asked.column("query").to_numpy(), matrix_of(asked.column("embedding"))
        out = []
        for i in range(0, len(askers) if len(ids) else 0, 1024):
            score = queries[i:i + 1024] @ candidates.T
            least = np.partition(score, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids)), None]
            row, place = np.nonzero((score >= least - 1e-9) & np.isfinite(score))
            # one exact sum for each pair, whichever block it is met in
            exact = np.einsum("rd,rd->r", queries[i + row], candidates[place])
            out.append((askers[i + row], ids[place], exact))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(columns, names=["query", "vec_id", "score"])

    return (asked.groupBy("list", "block").cogroup(postings.withColumn("block", block.cast("int")).groupBy("list", "block"))
            .applyInArrow(compare, "query bigint, vec_id bigint, score double"))


def _read_lists(weights: np.ndarray, values: np.ndarray, k: int, reached: np.ndarray) -> list[np.ndarray]:
    """For each query, the rows of ``values`` that may be among its ``k`` highest sums.

    Each component has its values in sorted order, read from the top for a positive weight and from the
    bottom for a negative one, all lists to the same depth. A value read counts in full. One not yet
    read lies between the list's far end and the last value read, which bounds every row's sum from
    both sides. Reading goes deeper for the queries that still have more than ``k`` rows whose upper
    bound reaches the ``k``-th highest lower bound, or the sum that ``reached`` gives for the query.
    """
    order = np.sort(values, axis=0)
    plus, minus = np.maximum(weights, 0), np.minimum(weights, 0)
    chosen: list[np.ndarray] = [np.zeros(0, int)] * len(weights)
    waiting, n = np.arange(len(weights)), len(values)
    for part in (16, 4, 2, 1):
        depth = max(1, n // part)
        top, bottom = order[n - depth], order[depth - 1]  # the last values read from either end
        from_top, from_bottom = values >= top, values <= bottom
        upper = (plus[waiting] @ np.where(from_top, values, top).T
                 + minus[waiting] @ np.where(from_bottom, values, bottom).T)
        lower = (plus[waiting] @ np.where(from_top, values, order[0]).T
                 + minus[waiting] @ np.where(from_bottom, values, order[-1]).T)
        least = np.partition(lower, -min(k, n), axis=1)[:, -min(k, n), None]
        able = upper >= np.maximum(least, reached[waiting, None])
        done = (able.sum(1) <= 4 * k) | (part == 1)
        for i in np.flatnonzero(done):
            chosen[waiting[i]] = np.flatnonzero(able[i])
        waiting = waiting[~done]
        if not len(waiting):
            break
    return chosen


class _Best:
    """The highest sums so far of queries with vectors of one length."""

    def __init__(self, queries: np.ndarray, askers: np.ndarray, weights: np.ndarray, k: int):
        self.queries, self.askers, self.weights, self.k = queries, askers, weights, k
        self.ids = np.zeros((len(askers), k), np.int64)
        self.scores = np.zeros((len(askers), k), np.int64)
        self.held = np.zeros(len(askers), int)

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        most = float(np.abs(values).max()) * float(np.abs(self.weights).max()) * values.shape[1]
        kind = np.float64 if most < 2 ** 53 else np.int64
        values = values.astype(kind)
        for start in range(0, len(self.askers), QUERY_BLOCK):
            part = slice(start, start + QUERY_BLOCK)
            weights = self.weights[part].astype(kind)
            asked = ids[np.isin(ids, self.askers[part])]
            own = int(np.unique(asked, return_counts=True)[1].max(initial=0))  # rows that may not answer
            reached = np.where(self.held[part] == self.k, self.scores[part, -1], np.iinfo(np.int64).min)
            for i, at in enumerate(_read_lists(weights, values, self.k + own, reached), start):
                at = at[ids[at] != self.askers[i]]
                if len(at):
                    held = self.held[i]
                    all_ids = np.concatenate([self.ids[i, :held], ids[at]])
                    scores = np.concatenate([self.scores[i, :held], (values[at] @ weights[i - start]).astype(np.int64)])
                    best = np.lexsort((all_ids, -scores))[:self.k]
                    self.held[i] = len(best)
                    self.ids[i, :len(best)], self.scores[i, :len(best)] = all_ids[best], scores[best]

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero(np.arange(self.k) < self.held[:, None])
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (self.queries[query], self.askers[query], self.ids[query, place], self.scores[query, place])],
            names=["query", "query_id", "vec_id", "score"])


def highest_sums(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each row that ``queries`` selects, the ``k`` other rows of highest integer inner product.

    Reads vec_id and embedding and turns each component x into floor(scale * x), x as double. Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id. Null or empty vectors and those
    with null or non-finite components take no part; vectors of another length than the query's are no
    candidates. Rows that repeat a vec_id count each for itself as candidates, but never answer their own id.
    Equal rows ask once; an id with several vectors gets ``k`` rows for each of them.

    Queries are broadcast in groups of about ``BROADCAST_BYTES``. For each group the tasks go through the
    candidates where they lie, block by block, and read a block's sorted component lists only as deep as its
    queries need. Only the ``k`` best rows that a task finds for a query are shuffled. Sums are exact below 2^63.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("bigint"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                  .select(F.col("vec_id").cast("bigint"), whole.alias("values"), F.coalesce(queries, F.lit(False)).alias("asks"))
                  .repartition(tasks), "candidates")
    asking = stored(rows.filter("asks").select("vec_id", "values").distinct()
                    .withColumn("query", F.monotonically_increasing_id()), "queries")
    groups = -(-8 * (asking.agg(F.sum(F.size("values"))).first()[0] or 0) // BROADCAST_BYTES)
    found = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    for group in range(groups):
        asked = asking.filter(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).toArrow()
        known = spark.sparkContext.broadcast(_by_length(asked, "query", "vec_id"))

        def search(batches, known=known):
            best = {size: _Best(*asked, k) for size, asked in known.value.items()}
            for batch in batches:
                for part in (batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)):
                    for size, candidates in _by_length(part, "vec_id").items():
                        if size in best:
                            best[size].add(*candidates)
            yield from (one.rows() for one in best.values())

        top = _top(rows.select("vec_id", "values").mapInArrow(search, "query bigint, query_id bigint, vec_id bigint, score bigint"),
                   k, "query")
        found = found.unionByName(stored(top, "sums"))
        known.destroy()
    return found


def _by_length(rows: pa.Table | pa.RecordBatch, *ids: str) -> dict[int, tuple[np.ndarray, ...]]:
    """The columns ``ids`` and the matrix of ``values``, for each length that these have."""
    sizes = pc.list_value_length(rows.column("values")).to_numpy()
    parts = {int(size): rows.take(pa.array(np.flatnonzero(sizes == size))) for size in np.unique(sizes)}
    return {size: (*(part.column(name).to_numpy() for name in ids), matrix_of(part.column("values"), np.int64))
            for size, part in parts.items()}

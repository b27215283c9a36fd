"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length decides how well they pack, and there are at most as many
lengths as a sequence has tokens. So the search runs over that histogram, a few kilobytes at any
corpus size, and yields a list of sequence patterns with repeat counts; Spark then deals the pieces
of each length out to the patterns that want them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from flowmatch.llm.batches import stored
from flowmatch.llm.token_files import tokenized

#: Breadth of the search, narrow first: fillings kept for a sequence, tries to find them, and steps.
WIDTHS = ((4, 400, 6000), (40, 1500, 3000))

#: A pattern: its piece lengths with how often each occurs, and the number of sequences like it.
Pattern = tuple[dict[int, int], int]


def fillings(space: int, counts: dict[int, int], keep: int, tries: int) -> list[dict[int, int]]:
    """Undominated ways to fill ``space``, least waste first.

    Longer pieces are tried first, because a filling with a longer piece leaves shorter, more
    flexible ones for later; a filling that still has room for an available piece is dominated.
    ``tries`` bounds the search; the first try is always the greedy filling.
    """
    lengths = sorted(length for length, n in counts.items() if n and length <= space)
    found: list[tuple[int, dict[int, int]]] = []
    left = tries

    def extend(room: int, upto: int, chosen: list[int]) -> None:
        nonlocal left
        at = min(upto, bisect_right(lengths, room))
        tried = False
        while at > 0 and (left > 0 or not found):
            length = lengths[at - 1]
            if len(found) >= keep and found[0][0] == 0:
                return
            if chosen.count(length) < counts[length]:
                tried = True
                left -= 1
                extend(room - length, at, [*chosen, length])
            at -= 1
            worst = found[-1][0] if len(found) >= keep else None
            if worst is not None and at and lengths[at - 1] * (space // lengths[0]) < room - worst:
                return
        if not tried:
            use = {length: chosen.count(length) for length in chosen}
            if all(use != other for _, other in found):
                found.append((room, use))
                found.sort(key=lambda x: x[0])
                del found[keep:]

    extend(space, len(lengths), [])
    return [use for _, use in found]


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence that still has room for it."""
    groups: list[tuple[int, int, dict[int, int]]] = []  # room left, sequences, pieces
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            fits = min((g for g in groups if g[0] >= length), key=lambda g: g[0], default=None)
            if fits is None:
                each = min(capacity // length, n)
                groups.append((capacity - each * length, n // each, {length: each}))
                n %= each
                continue
            room, copies, use = fits
            groups.remove(fits)
            each = min(room // length, n)
            taken = min(copies, n // each)
            groups.append((room - each * length, taken, use | {length: use.get(length, 0) + each}))
            if copies > taken:
                groups.append((room, copies - taken, use))
            n -= each * taken
    return [(use, copies) for _, copies, use in groups]


def _volume(counts: dict[int, int], capacity: int) -> int:
    """Sequences that the pieces need at least."""
    return -(-sum(length * n for length, n in counts.items()) // capacity)


def complete_bins(counts: dict[int, int], capacity: int, fewest: int, keep: int, tries: int,
                  nodes: int) -> list[Pattern] | None:
    """Patterns that hold every counted piece in fewer than ``fewest`` sequences, if the search finds any.

    Each step takes the longest piece left and branches over undominated fillings around it. A
    branch ends when its sequences and the volume still to place cannot beat the best solution so far.
    Only the current branch is held: steps are taken back from ``left`` when it ends.
    """
    best, least, left, used = None, _volume(counts, capacity), dict(counts), 0
    space = sum(length * n for length, n in counts.items())  # that the pieces left take
    plan: list[Pattern] = []

    def choices():
        longest = max(left)
        for use in fillings(capacity - longest, left | {longest: left[longest] - 1}, keep, tries):
            use = use | {longest: use.get(longest, 0) + 1}
            yield use, min(left[length] // n for length, n in use.items())

    def move(use: dict[int, int], copies: int) -> None:
        nonlocal used, space
        used += copies
        for length, n in use.items():
            left[length] = left.get(length, 0) - n * copies
            space -= length * n * copies
            if not left[length]:
                del left[length]

    levels = [iter(list(choices()))]
    while levels and nodes > 0 and fewest > least:
        pattern = next(levels[-1], None)
        if pattern is None:
            levels.pop()
        else:
            nodes -= 1
            plan.append(pattern)
            move(*pattern)
            if left and used - (-space // capacity) < fewest:
                levels.append(iter(list(choices())))
                continue
            if not left and used < fewest:
                fewest, best = used, list(plan)
        if plan:
            use, copies = plan.pop()
            move(use, -copies)
    return best


def _emptiest(patterns: list[Pattern], number: int) -> tuple[list[Pattern], list[Pattern]]:
    """The ``number`` sequences that hold least, and the others."""
    taken, others = [], []
    for use, copies in sorted(patterns, key=lambda p: sum(length * n for length, n in p[0].items())):
        own = min(copies, number)
        number -= own
        taken += [(use, own)] if own else []
        others += [(use, copies - own)] if copies > own else []
    return taken, others


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold every counted piece, by bin completion with branch and bound.

    Best-fit packing is the first solution. Its emptiest sequences are then packed anew by ``complete_bins``, first
    a few and in the end all, until one is saved, and so on until the pieces' volume allows no fewer. ``WIDTHS``
    bounds the search, so the answer is the best one found, always complete and never worse than best fit.
    """
    best = best_fit({length: n for length, n in counts.items() if n}, capacity)
    total, least = sum(copies for _, copies in best), _volume(counts, capacity)
    width, number = 0, 4
    while total > least and width < len(WIDTHS):
        number = min(2 * number, total)
        taken, others = _emptiest(best, number)
        own = Counter()
        for use, copies in taken:
            own.update({length: n * copies for length, n in use.items()})
        better = complete_bins(dict(own), capacity, number, *WIDTHS[width])
        if better is not None:
            best = others + better
            total, number = sum(copies for _, copies in best), 4
        elif number == total:
            width, number = width + 1, 4
    return best


def _slots(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """Which pieces of a length go where: length, first rank, end rank, pieces each, sequence, offset."""
    rows, dealt, sequence = [], {}, 0
    for use, copies in patterns:
        offset = 0
        for length, each in sorted(use.items(), reverse=True):
            rank = dealt.get(length, 0)
            dealt[length] = rank + each * copies
            rows.append((length, rank, rank + each * copies, each, sequence, offset))
            offset += each * length
        sequence += copies
    return rows


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int | None = None,
                   capacity: int = 1024) -> DataFrame:
    """Every document's pieces with their ids and their place in a sequence.

    Returns doc_id, piece (from 0), start (ids of its document before it), length, ids
    (little-endian unsigned 32-bit), sequence_id (from 0) and offset (gapless from 0). Only documents
    over ``capacity`` ids are cut, into full pieces after a first one that may be shorter. A null
    text is an empty one and still has its end id; without an end id, empty documents have no piece.
    Repeated rows are packed each for itself.
    """
    spark = docs.sparkSession
    tokens = stored(tokenized(docs, tokenizer_path, end_id, "<u4")
                    .withColumn("row", F.monotonically_increasing_id()), "tokens")
    n = F.col("n_tokens")
    last = F.ceil(n / capacity).cast("int") - 1
    first = n - last * capacity
    piece = F.col("piece")
    pieces = (tokens.filter(n > 0)
              .select("row", F.explode(F.sequence(F.lit(0), last)).alias("piece"), first.alias("first"))
              .select("row", "piece", F.when(piece == 0, F.col("first")).otherwise(capacity).alias("length"),
                      F.when(piece == 0, 0).otherwise(F.col("first") + (piece - 1) * capacity).alias("start"),
                      F.shiftright("row", 33).alias("part")))
    # ranks within a length: within each part of the stored table first, so no length is one task
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    patterns = pack_lengths({r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()},
                            capacity)
    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    by_part = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = F.row_number().over(W.partitionBy("part", "length").orderBy("row", "piece")) - 1
    ranked = (pieces.withColumn("own", own).join(by_part, ["part", "length"])
              .withColumn("rank", F.col("own") + F.col("earlier")))
    slots = spark.createDataFrame(_slots(patterns), "length bigint, low bigint, high bigint, each bigint, "
                                                    "base bigint, place bigint")
    within = F.col("rank") - F.col("low")
    placed = (ranked.join(F.broadcast(slots), "length")
              .filter((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
              .select("row", "piece", "start", "length",
                      (F.col("base") + F.floor(within / F.col("each"))).alias("sequence_id"),
                      (F.col("place") + within % F.col("each") * F.col("length")).alias("offset")))
    return (placed.join(tokens, "row")
            .select("doc_id", "piece", F.col("start").cast("bigint"), F.col("length").cast("bigint"),
                    F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"),
                    F.col("sequence_id").cast("bigint"), F.col("offset").cast("bigint")))

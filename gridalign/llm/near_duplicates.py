"""Near duplicates: a parity-sketch join on sets of word shingles.

Every shingle flips one position of a wide bit sketch, so two sketches differ in at most as many
positions as the sets have unshared shingles. The sketch is cut into groups of three segments, more
than a pair at the threshold can disturb: similar sets agree on two segments of some group, and an
equality join on such pairs of segments finds them. Sets are joined per band of sizes, because the number of segments depends on the size.
What the join finds is verified exactly on the shingle sets.

Equal sets are one node from the start, a segment shared by many sets links them to one of them
rather than to each other, and verification looks for links between parts that aren't connected
yet. So neither copies nor near copies are ever expanded into all their pairs, and no link that
connects different texts is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import write_table
from .components import connected_components
from .words import mix, shingle_sets

BAND_GROWTH = 1.5  # sizes of a band's sets differ by this factor at most
SPARE_GROUPS = 8  # one more group of segments for so many unshared shingles, to choose from
BLOCK_SHINGLES = 1 << 21  # a task verifies two blocks of about so many shingles
HELD_SEGMENTS = 1 << 21  # segments that a task links on its own before it passes them on


@dataclass(frozen=True)
class Similarity:
    """Two sets are similar when ``most * shared >= least * united`` (90 of 100: Jaccard 0.9)."""

    least: int = 80
    most: int = 100
    words: int = 5

    def __post_init__(self) -> None:
        if not 3 * self.most <= 4 * self.least <= 4 * self.most:
            raise ValueError("the similarity must be from 0.75 to 1")

    def unshared(self, total: np.ndarray | int) -> np.ndarray | int:
        """Most unshared shingles of similar sets whose sizes add up to ``total``."""
        return total * (self.most - self.least) // (self.most + self.least)


def _bands(like: Similarity, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each band up to ``largest``, and its groups of three segments."""
    first = [1]
    while first[-1] <= largest:
        first.append(max(first[-1] + 1, int(first[-1] * BAND_GROWTH)))
    starts = np.array(first, np.int64)
    # The smaller set of a pair is in the band, the larger at most 1 / similarity times as large.
    bearable = (starts[1:] - 1) * (like.most - like.least) // like.least
    return starts[:-1], np.where(bearable == 0, 0, bearable // 2 + 1 + bearable // SPARE_GROUPS)


def _segments(keys: np.ndarray, sizes: np.ndarray, like: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Joinable values of some sets, and the set that each belongs to.

    A value stands for two of the three segments of a group. To disturb all values of a group, a pair
    of sets must differ in two of its segments, so groups for half the unshared shingles suffice.
    Values of few shingles would meet by chance: a set leaves them out as far as the rest still
    suffice. Both sets of a pair rank a value that they share alike, so one of those that the
    stricter set keeps is kept by the other too.
    """
    starts, n_groups = _bands(like, int(sizes.max(initial=1)))
    own = np.searchsorted(starts, sizes, "right") - 1
    # A set also joins the band below if a similar smaller set can be there.
    below = (own > 0) & (sizes * like.least <= (starts[own] - 1) * like.most) & (sizes > 0)
    entries = np.concatenate([np.flatnonzero(sizes > 0), np.flatnonzero(below)])
    band = np.concatenate([own[sizes > 0], own[below] - 1])
    partner = np.concatenate([sizes[sizes > 0] * like.most // like.least, starts[own[below]] - 1])
    some = n_groups[band] > 0  # without groups, only equal sets are similar
    entries, band, partner = entries[some], band[some], partner[some]
    bearable, groups = like.unshared(sizes[entries] + partner), n_groups[band]

    begins, counts = np.cumsum(sizes) - sizes, sizes[entries]
    at = np.repeat(begins[entries] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    offsets = np.cumsum(groups) - groups
    codes = mix(keys[at] + np.uint64(1))
    place = ((codes >> np.uint64(32)) * np.repeat(3 * groups, counts).astype(np.uint64)) >> np.uint64(32)
    slots = np.repeat(3 * offsets, counts) + place.astype(np.int64)
    parity = np.zeros(3 * int(groups.sum()), np.uint64)
    np.bitwise_xor.at(parity, slots, mix(codes))
    held = np.bincount(slots, minlength=len(parity)).reshape(-1, 3)
    entry = np.repeat(np.arange(len(entries)), groups)
    number = np.arange(len(parity)) - np.repeat(3 * offsets, 3 * groups)
    number = number.astype(np.uint64) + (np.repeat(band, 3 * groups).astype(np.uint64) << np.uint64(32))
    parity = mix(parity ^ mix(number + np.uint64(1))).reshape(-1, 3)
    values = mix(parity + np.uint64(3) * parity[:, [1, 2, 0]])
    rank = 4 * (held + held[:, [1, 2, 0]]) + (values & np.uint64(3)).astype(np.int64)
    rank[held + held[:, [1, 2, 0]] == 0] = 0

    # The highest rank from which a set's values still suffice, by bisection; from 0 on all are kept.
    low, high = np.zeros(len(entries), np.int64), np.full(len(entries), int(rank.max(initial=0)) + 1)
    while (high - low > 1).any():
        middle = (low + high) // 2
        left = (rank >= middle[entry][:, None]).sum(axis=1)
        enough = np.bincount(entry, np.array([0, 1, 1, 2])[left], len(entries)) > bearable
        low, high = np.where(enough, middle, low), np.where(enough, high, middle)
    kept = rank >= low[entry][:, None]
    return values[kept], np.repeat(entries[entry], kept.sum(axis=1))


def _set_ids(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit id for each distinct set; 0 for the empty one."""
    ids = np.zeros(len(sizes), np.uint64)
    some = sizes > 0
    if some.any():
        ids[some] = mix(np.add.reduceat(mix(keys ^ np.uint64(0x5BD1E995)), (np.cumsum(sizes) - sizes)[some]))
    return ids.view(np.int64)


def _describe(like: Similarity):
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(_set_ids(k, n), n) for k, n in shingle_sets(_strings(batch.column(1)), like.words)]
            ids, sizes = (np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(ids)], ["doc_id", "n_shingles", "node"])

    return described


def _strings(column: pa.Array) -> Iterator[str | None]:
    return (x.as_py() for x in column)


def _linked(segment: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of rows sorted by segment and node: which are their segment's first, and links of the others to it."""
    first = np.ones(len(segment), bool)
    first[1:] = segment[1:] != segment[:-1]
    head = node[np.maximum.accumulate(np.where(first, np.arange(len(segment)), 0))]
    apart = head != node
    links = np.unique(np.stack([head[apart], node[apart]], axis=1), axis=0) if apart.any() else np.empty((0, 2), np.int64)
    return first, links[:, 0], links[:, 1]


def _segment_rows(like: Similarity):
    """Segments of a partition's sets; those that meet already here leave one row and their links."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for keys, sizes in shingle_sets(_strings(batch.column(0)), like.words):
                values, owners = _segments(keys, sizes, like)
                held.append((values.view(np.int64), _set_ids(keys, sizes)[owners]))
                size += len(values)
                if size >= HELD_SEGMENTS:
                    yield flushed(held)
                    held, size = [], 0
        if held:
            yield flushed(held)

    def flushed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        segment, node = (np.concatenate([h[i] for h in held]) for i in (0, 1))
        order = np.lexsort((node, segment))
        segment, node = segment[order], node[order]
        first, a, b = _linked(segment, node)
        # A link travels under a segment of its own, so that it passes through the join untouched.
        segments = np.concatenate([segment[first], mix(a.view(np.uint64) ^ mix(b.view(np.uint64))).view(np.int64)])
        others = pa.array(np.concatenate([np.zeros(first.sum(), np.int64), b]), mask=np.arange(len(segments)) < first.sum())
        return pa.RecordBatch.from_arrays([pa.array(segments), pa.array(np.concatenate([node[first], a])), others], ["segment", "node", "other"])

    return rows


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the sets of each segment; rows come sorted by segment and node."""
    last: tuple[int, int] | None = None
    for batch in batches:
        done = np.asarray(batch.column(2).is_valid())
        ready = [np.asarray(batch.column(i).filter(pa.array(done))) for i in (1, 2)]
        segment, node = (np.asarray(batch.column(i).filter(pa.array(~done))) for i in (0, 1))
        if last and len(segment) and segment[0] == last[0]:
            segment, node = np.append(last[0], segment), np.append(last[1], node)
        first, a, b = _linked(segment, node)
        if len(segment):
            at = np.flatnonzero(first)[-1]
            last = int(segment[at]), int(node[at])
        yield pa.RecordBatch.from_arrays([pa.array(np.append(ready[0], a)), pa.array(np.append(ready[1], b))], ["a", "b"])


def similar_parts(sets: list[np.ndarray], side: np.ndarray, like: Similarity) -> np.ndarray:
    """A number for each set, the same for sets that links of similar sets connect.

    With two sides, only sets of different sides are compared. The Hamming distance of small parity
    sketches rules most pairs out; the rest are compared exactly, unless they are connected already.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    words = 1 + int(like.unshared(2 * int(sizes.max(initial=1)))) // 16
    sketch = np.zeros((len(order), words), np.uint64)
    for row, i in enumerate(order):
        spot = mix(sets[i] + np.uint64(7))
        np.bitwise_xor.at(sketch[row], (spot >> np.uint64(6)) % np.uint64(words), np.uint64(1) << (spot & np.uint64(63)))
    part, mixed = np.arange(len(order)), len(set(side.tolist())) > 1
    side = side[order]
    ends = np.searchsorted(sizes * like.least, sizes * like.most, "right")
    for i in range(len(order)):
        near = np.arange(i + 1, ends[i])
        near = near[(part[near] != part[i]) & ((side[near] != side[i]) | (not mixed))]
        unlike = np.bitwise_count(sketch[near] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        for j in near[unlike <= like.unshared(sizes[near] + sizes[i])]:
            if part[i] != part[j]:
                shared = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
                if like.most * shared >= like.least * (sizes[i] + sizes[j] - shared):
                    part[part == part[j]] = part[i]
    found = np.empty(len(order), np.int64)
    found[order] = part
    return found


def _verify(like: Similarity):
    def flushed(held: list[tuple]) -> list[tuple[int, int]]:
        nodes, texts, blocks = zip(*held)
        sets: list[np.ndarray] = []
        for keys, sizes in shingle_sets(texts, like.words):
            sets += np.split(keys, np.cumsum(sizes)[:-1])
        parts = similar_parts(sets, np.array(blocks), like).tolist()
        first: dict[int, int] = {}
        for part, node in zip(parts, nodes):
            first[part] = min(node, first.get(part, node))
        return [(first[part], node) for part, node in zip(parts, nodes) if node != first[part]]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            links = []
            for *group, node, block, text in zip(*(_strings(c) for c in batch.columns)):
                if group != key and held:
                    links += flushed(held)
                    held = []
                key = group
                held.append((node, text, block))
            yield _link_batch(links)
        if held:
            yield _link_batch(flushed(held))

    return verify


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def near_duplicate_components(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links of similar documents lead to. Texts
    without words link with nothing. Rows that repeat a ``doc_id`` each get a result. A row without
    one is grouped with equal texts only.
    """
    folder = work_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select("doc_id", "text")
    described = texts.mapInArrow(_describe(like), f"doc_id {dict(texts.dtypes)['doc_id']}, n_shingles long, node long")
    described = write_table(described, f"{folder}/sets")
    nodes = described.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))

    segments = texts.select("text").mapInArrow(_segment_rows(like), "segment long, node long, other long")
    joined = segments.repartition("segment").sortWithinPartitions("segment", "node").mapInArrow(_join_segments, "a long, b long")
    candidates = connected_components(write_table(joined.distinct(), f"{folder}/candidates"))

    members = write_table(candidates.join(nodes, "node"), f"{folder}/members")
    # Similar sets are in the same class of sizes or in neighbouring ones: each class meets itself and the next.
    width = 1.001 * math.log(like.most / like.least) + 0.001
    members = members.withColumn("class", F.floor(F.log("n_shingles") / width))
    members = members.withColumn("step", F.explode(F.array("class", F.col("class") - 1)))
    steps = members.groupBy("component", "step").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"),
        F.count(F.lit(1)).alias("n_sets"),
        F.min("class").alias("bottom"),
    )
    steps = steps.filter("n_sets > 1 and bottom = step").select("component", "step", "n_blocks")
    members = members.join(steps, ["component", "step"]).withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    # Members grow with the documents, so they are never broadcast.
    found = texts.join(members.hint("merge"), "doc_id")
    grouped = found.select("component", "step", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "node", "block", "text")
    by = ("component", "step", "low", "high")
    links = grouped.repartition(*by).sortWithinPartitions(*by, "node").mapInArrow(_verify(like), "a long, b long")
    linked = connected_components(write_table(links, f"{folder}/links"))

    named = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.select("node", "component").join(names, "component").select("node", "component_id")
    placed = described.join(named, "node", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return placed.select("doc_id", "n_shingles", own.alias("component_id"))

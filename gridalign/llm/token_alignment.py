"""Aligning the tokens of two tokenizers over the same texts.

A byte-level BPE (A) and a sentencepiece model (B) cut the same bytes, a blank and the text, into tokens. The
ends of all tokens of a batch are merged in lockstep: one pair of pointers for each stretch of text, all
moved at once. Each step links the two tokens under a pair and moves past whichever ends first; where both
end at the same byte, a group of tokens closes.

An alignment holds the token ids of both sides and one step for each link: 1 moves on to the next A token,
2 to the next B token, 3 to both. They are packed in bytes, ids as little-endian integers of 2 bytes or, for
larger vocabularies, 4, since a corpus has about as many as its texts have words. Links and groups follow from the steps; groups also come as text, with ids
parted by commas, the sides by a bar and the groups by semicolons, as in ``12,7|30;5|8,9``. A text that is missing or empty,
or that a tokenizer doesn't give back byte by byte, has no tokens. Repeated rows count each time; other
columns of the table play no part.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STRETCH_TOKENS = 256  # A tokens that one pair of pointers passes
PART_CHARS = 1 << 18  # longer texts are encoded in parts of about this size
BATCH_BYTES = 1 << 20  # of the texts encoded at once, but for a longer one
BATCH_LINKS = 1 << 20  # links looked at at once, but for those of a longer text
MAX_PAIRS = 8_000_000  # counts that a task holds at once, 16 bytes each
#: How byte-level BPE vocabularies of this family split a text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SAFE_CUT = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")
MAX_BLANKS = 100_000
_MANY_BLANKS = re.compile(r"\s{%d}" % MAX_BLANKS)
_RESULT = "n_a long, n_b long, n_groups long, n_links long, groups string, a_ids binary, b_ids binary, steps binary"


@dataclass(frozen=True)
class Tokenizers:
    """The files' contents, so that tasks need no folder of the machine that started them."""

    a_json: str
    b_model: bytes

    @staticmethod
    def read(folder: str, a_file: str = "byte_bpe_50k.json", b_file: str = "piece_bpe_32k.model") -> Tokenizers:
        with open(os.path.join(folder, a_file), encoding="utf-8") as a, open(os.path.join(folder, b_file), "rb") as b:
            return Tokenizers(a.read(), b.read())


def _byte_letters() -> dict[str, int]:
    """The letters in which byte-level vocabularies write bytes: printable ones as themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Encoders:
    """Both tokenizers and the bytes of each of their tokens."""

    def __init__(self, files: Tokenizers):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        # Ids of a byte-level BPE are in the order of its merges, which is all that encoding needs. Special tokens
        # are left out, so their strings are ordinary text.
        vocabulary = json.loads(files.a_json)
        special = {x["content"] for x in vocabulary["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
        self.a = Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_json = files.a_json
        self.b = SentencePieceProcessor(model_proto=files.b_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.names = [b"%d%s" % (i, mark) for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in (b",", b"|", b";")]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in found]) for found in (self.a_bytes, self.b_bytes))
        # If no piece has a blank after another character, a blank between letters always starts a token of B.
        self.cuts = not any(re.search("[^▁]▁", p) for p in pieces)

    def parts(self, text: str) -> list[str]:
        """A long text cut at blanks between letters, without these blanks. Both tokenizers start a token there."""
        found, at = [], 0
        while self.cuts and len(text) - at > PART_CHARS and (cut := _SAFE_CUT.search(text, at + PART_CHARS)):
            found.append(text[at : cut.start()])
            at = cut.end()
        return [*found, text[at:]]

    def _encode_a(self, part: str) -> list[int]:
        # Splitting overflows the stack at endless white space. The slower encoder gives the same ids.
        if len(part) > MAX_BLANKS and _MANY_BLANKS.search(part):
            return self._slow_a.encode(" " + part, add_special_tokens=False).ids
        return self.a.encode_ordinary(" " + part)

    @cached_property
    def _slow_a(self):
        from tokenizers import Tokenizer

        found = Tokenizer.from_str(self.a_json)
        found.encode_special_tokens = True
        return found

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All token ids of A and of B, and how many of each belong to each text."""
        parts = [self.parts(t) if t else [] for t in texts]
        flat = [p for x in parts for p in x]
        a = [self._encode_a(p) for p in flat]
        b = self.b.encode(flat, num_threads=1)
        at, kept_a, kept_b = 0, [], []
        counts = np.zeros((2, len(texts)), np.int64)
        for i, own in enumerate(parts):
            to = at + len(own)
            if all(self._same(x, y, p) for x, y, p in zip(a[at:to], b[at:to], own)):
                kept_a += a[at:to]
                kept_b += b[at:to]
                counts[:, i] = sum(map(len, a[at:to])), sum(map(len, b[at:to]))
            at = to
        return *(np.fromiter(chain.from_iterable(x), np.int32) for x in (kept_a, kept_b)), *counts

    def _same(self, a: list[int], b: list[int], part: str) -> bool:
        data = b" " + part.encode("utf-8", "surrogatepass")
        return b"".join(map(self.a_bytes.__getitem__, a)) == data == b"".join(map(self.b_bytes.__getitem__, b))


@lru_cache(maxsize=1)
def _encoders(files: Tokenizers) -> Encoders:
    return Encoders(files)


def merge_steps(a_ends: np.ndarray, b_ends: np.ndarray, a_starts_text: np.ndarray) -> np.ndarray:
    """The steps that merge two sorted lists of token ends over the same bytes.

    ``a_starts_text`` marks the A tokens with which a text begins. Stretches start there and after every
    ``STRETCH_TOKENS`` A tokens, each with its own pair of pointers, so one long text takes no longer
    than many short ones.
    """
    n = len(a_ends)
    if not n:
        return np.empty(0, np.int8)
    begins = np.union1d(np.flatnonzero(a_starts_text), np.arange(0, n, STRETCH_TOKENS))
    a_at, a_stop = begins, np.append(begins[1:], n)
    # The B token that holds the first byte of the stretch.
    b_at = np.searchsorted(b_ends, np.where(begins > 0, a_ends[begins - 1], 0), "right")
    room = a_stop - a_at + np.append(b_at[1:], len(b_ends)) - b_at + 1
    to = np.cumsum(room) - room
    steps = np.zeros(room.sum(), np.int8)
    while len(a_at):
        a_end, b_end = a_ends[a_at], b_ends[b_at]
        a_moves, b_moves = a_end <= b_end, b_end <= a_end
        steps[to] = a_moves + 2 * b_moves
        a_at, b_at, to = a_at + a_moves, b_at + b_moves, to + 1
        going = a_at < a_stop
        if not going.all():
            a_at, b_at, to, a_stop = a_at[going], b_at[going], to[going], a_stop[going]
    return steps[steps > 0]


def _packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Each text's values as bytes."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])


def groups_text(a: np.ndarray, b: np.ndarray, steps: np.ndarray, names: list[bytes], sizes: np.ndarray) -> pa.Array:
    """The groups of each text; ``names`` holds every id with a comma, a bar and a semicolon behind it, ``sizes`` the tokens of each text."""
    cut = steps == 3
    a_cuts, b_cuts = np.cumsum(steps & 1)[cut], np.cumsum(steps >> 1)[cut]
    marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    marks_a[a_cuts - 1], marks_b[b_cuts - 1] = 1, 2
    # Each A token stands behind the B tokens of earlier groups, each B token behind the A tokens up to its own group.
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.repeat(np.append(0, b_cuts)[:-1], np.diff(a_cuts, prepend=0))] = 3 * a.astype(np.int64) + marks_a
    order[np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))] = 3 * b.astype(np.int64) + marks_b
    written, at, found = [names[i] for i in order.tolist()], 0, []
    for end in np.cumsum(sizes).tolist():
        found.append(b"".join(written[at:end])[:-1])
        at = end
    return pa.array(found, pa.binary()).cast(pa.string())


def align_batch(encoders: Encoders, texts: list[str | None]) -> pa.StructArray:
    """Token ids, steps and groups of each text."""
    a, b, a_counts, b_counts = encoders.encode(texts)
    a_ends, b_ends = np.cumsum(encoders.a_sizes[a]), np.cumsum(encoders.b_sizes[b])
    begins = np.zeros(len(a), bool)
    begins[(np.cumsum(a_counts) - a_counts)[a_counts > 0]] = True
    steps = merge_steps(a_ends, b_ends, begins)
    # Each text has as many links as it has tokens, less one for each step that ends two at once.
    a_done = np.cumsum(steps & 1)
    step_ends = np.searchsorted(a_done, np.cumsum(a_counts)) + 1
    step_ends[np.cumsum(a_counts) == 0] = 0
    step_counts = np.diff(step_ends, prepend=0)
    done = np.append(0, np.cumsum(steps == 3))[step_ends]
    id_type = np.uint16 if len(encoders.names) <= 3 << 16 else np.uint32
    return pa.StructArray.from_arrays(
        [
            pa.array(a_counts),
            pa.array(b_counts),
            pa.array(np.diff(done, prepend=0)),
            pa.array(step_counts),
            groups_text(a, b, steps, encoders.names, a_counts + b_counts),
            _packed(a.astype(id_type), a_counts),
            _packed(b.astype(id_type), b_counts),
            _packed(steps, step_counts),
        ],
        ["n_a", "n_b", "n_groups", "n_links", "groups", "a_ids", "b_ids", "steps"],
    )


def aligned(text: Column, files: Tokenizers) -> Column:
    """The alignment of ``text`` as a struct: its size, its groups as text, and ``a_ids``, ``b_ids`` and ``steps`` packed."""

    @F.arrow_udf(_RESULT)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = _encoders(files)
        for texts in batches:
            for at, to in _runs(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), BATCH_BYTES):
                yield align_batch(encoders, texts.slice(at, to - at).to_pylist())

    return align(text)


def _runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows with at most ``most`` in all, or one row with more."""
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield at, to
        at = to


def _alignment_runs(a: pa.Array, b: pa.Array, steps: pa.Array) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
    for at, to in _runs(pc.binary_length(steps).to_numpy(zero_copy_only=False), BATCH_LINKS):
        yield tuple(x.slice(at, to - at) for x in (a, b, steps))


def _bytes_of(packed: pa.Array) -> np.ndarray:
    """The bytes of all rows, one after another."""
    packed = packed.cast(pa.large_binary())
    ends = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset : packed.offset + len(packed) + 1]
    return np.frombuffer(packed.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]


def _links(a: pa.Array, b: pa.Array, steps: pa.Array) -> np.ndarray:
    """The id pair of every link as one number, B's id first."""
    moves = _bytes_of(steps)
    sides = []
    for packed, own in ((a, moves & 1), (b, moves >> 1)):
        data, at = _bytes_of(packed), np.cumsum(own, dtype=np.int64)
        ids = data.view(np.uint32 if len(data) and len(data) == 4 * at[-1] else np.uint16)
        sides.append(ids[at - own].astype(np.int64))
    return (sides[1] << 32) | sides[0]


def pair_counts(alignments: DataFrame) -> DataFrame:
    """How many links join each pair of ids, as (b, a, n, best); ``best`` marks the highest of its B id.

    Tasks count their own links first, so a frequent pair costs one row for each batch.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _alignment_runs(*batch.columns):
                pairs, n = np.unique(_links(*run), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counted = alignments.select("a_ids", "b_ids", "steps").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counted = counted.select(F.shiftright("pair", 32).cast("int").alias("b"), F.col("pair").bitwiseAND((1 << 32) - 1).cast("int").alias("a"), "n")
    highest = counted.groupBy("b").agg(F.max("n").alias("highest"))
    return counted.join(highest, "b").select("b", "a", "n", (F.col("n") == F.col("highest")).alias("best"))


def _id_ranges(counts: DataFrame, max_pairs: int) -> list[tuple[int, int]]:
    """Ranges of B ids with about ``max_pairs`` pairs each. The driver sees one row for each id of the vocabulary."""
    sizes = sorted(counts.groupBy("b").count().collect())
    ranges, held = [], 0
    for b, size in sizes:
        if not ranges or held + size > max_pairs:
            ranges.append((b, b))
            held = 0
        ranges[-1] = (ranges[-1][0], b)
        held += size
    return ranges or [(0, 0)]


def link_strength(spark: SparkSession, alignments: DataFrame, counts: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """``alignments`` with, instead of the tokens, ``n_best`` (links of pairs marked best) and ``count_sum``.

    The other columns of ``alignments`` must tell its rows apart, for instance by a row number.
    Counts are sent to the tasks, at most about ``max_pairs`` at once: vocabularies of a usual size have a few
    million pairs, and a larger table is taken in turn by ranges of B ids, whose sums are then added up.
    """
    own = [c for c in alignments.columns if c not in ("a_ids", "b_ids", "steps")]
    found = None
    for low, high in _id_ranges(counts, max_pairs):
        table = counts.filter(F.col("b").between(low, high)).select(F.shiftleft(F.col("b").cast("long"), 32).bitwiseOR(F.col("a").cast("long")).alias("pair"), "n", "best").toArrow()
        pairs, n, best = (table.column(i).to_numpy() for i in range(3))
        order = np.argsort(pairs)
        shared = spark.sparkContext.broadcast((pairs[order], np.where(best, -n, n)[order]))
        part = alignments.select(*own, _strength(shared)(F.col("a_ids"), F.col("b_ids"), F.col("steps")).alias("_found"))
        found = part if found is None else found.unionByName(part)
    sums = [F.sum(f"_found.{c}").alias(c) for c in ("n_best", "count_sum")]
    return found.groupBy(*own).agg(*sums)


def _strength(shared):
    @F.arrow_udf("n_best long, count_sum long")
    def strength(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pairs, counts = shared.value  # negative counts are the best of their B id
        for run in chain.from_iterable(_alignment_runs(*batch) for batch in batches):
            links = _links(*run)
            at = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
            n = np.where(pairs[at] == links, counts[at], 0) if len(pairs) else np.zeros(len(links), np.int64)
            ends = np.cumsum(pc.binary_length(run[2]).to_numpy(zero_copy_only=False), dtype=np.int64)
            sums = [np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[np.append(0, ends)]) for x in (n < 0, np.abs(n))]
            yield pa.StructArray.from_arrays([pa.array(x) for x in sums], ["n_best", "count_sum"])

    return strength

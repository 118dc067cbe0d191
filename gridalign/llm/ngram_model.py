"""Language-model scores from an interpolated modified Kneser-Ney bigram model.

Counts come from all training texts. Tasks sum them in sorted arrays of hashes before anything is
shuffled, and each shard of the model is a few flat files of sorted keys and their counts in the
shared folder. Workers map these files into memory and read only the pages that their texts need,
so the model may outgrow an executor's memory.

Tokens are lower-cased words (see ``words``) and one end mark for each text. The end mark is also
the context of a text's first word, so every token is a context exactly as often as it occurs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import write_table
from .words import mix, word_hashes

SHARD_BYTES = 32 << 20  # text for each shard of the bigrams
RUN_TOKENS = 1 << 20  # tokens looked up together
HELD_KEYS = 1 << 22  # distinct keys that a task sums before it passes them on
END = np.uint64(0xE7D)  # the end mark's hash
_LOW = np.uint64(0xFFFFFFFF)


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array whole or not at all, so that a repeated task does no harm."""
    store, path = pafs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).view(np.uint8).data if len(values) else b"")
    store.move(part, f"{path}/{name}")


def _mapped(folder: str, name: str, kind: type) -> np.ndarray:
    """An array mapped from its file; from storage that can't be mapped, a copy on disk that vanishes when closed."""
    store, path = pafs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{path}/{name}").size == 0:
        return np.empty(0, kind)
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    copy = tempfile.TemporaryFile()
    with store.open_input_stream(f"{path}/{name}") as source:
        while block := source.read(1 << 24):
            copy.write(block)
    copy.flush()
    return np.memmap(copy, kind, "r")


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _tokens(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of runs of texts, end marks included, and each text's number of tokens."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def run() -> tuple[np.ndarray, np.ndarray]:
        words, counts = (np.concatenate([h[i] for h in held]) for i in (0, 1))
        tokens = np.full(len(words) + len(counts), END)
        inside = np.ones(len(tokens), bool)
        inside[np.cumsum(counts + 1) - 1] = False
        tokens[inside] = words
        return tokens, counts + 1

    for words, counts in word_hashes(texts):
        held.append((words, counts))
        size += len(words) + len(counts)
        if size >= RUN_TOKENS:
            yield run()
            held, size = [], 0
    if held:
        yield run()


@dataclass(frozen=True)
class Words:
    """The training words: sorted hashes with counts, in shards by range of the hash. A word's id is its place."""

    folder: str
    sizes: tuple[int, ...]
    total: int

    @property
    def distinct(self) -> int:
        return sum(self.sizes)

    @cached_property
    def begins(self) -> np.ndarray:
        return np.cumsum((0, *self.sizes))

    def array(self, name: str, shard: int, kind: type) -> np.ndarray:
        held = self.__dict__.setdefault("_arrays", {})
        if (name, shard) not in held:
            held[name, shard] = _mapped(self.folder, f"{name}-{shard}", kind)
        return held[name, shard]

    def find(self, hashes: np.ndarray, names: tuple[str, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Ids of sorted hashes, -1 if unknown, and what the named arrays have for them (0 if unknown)."""
        ids, found = np.full(len(hashes), -1, np.int64), [np.zeros(len(hashes), np.int64) for _ in names]
        ends = np.searchsorted(_shard_of(hashes, len(self.sizes)), np.arange(len(self.sizes) + 1))
        for shard in np.flatnonzero(np.diff(ends)):
            part = slice(ends[shard], ends[shard + 1])
            keys = self.array("word", shard, np.uint64)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, hashes[part]), len(keys) - 1)
                known = keys[at] == hashes[part]
                ids[part] = np.where(known, at + self.begins[shard], -1)
                for values, name in zip(found, names):
                    values[part] = np.where(known, self.array(name, shard, np.uint32)[at], 0)
        return ids, found


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards are equal ranges of the hash."""
    return (((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def _discounts(seen: np.ndarray) -> np.ndarray:
    """Discount for counts 0, 1, 2 and more; ``seen[i]`` is how many n-grams occur i + 1 times."""
    if (seen[:4] == 0).any():
        return np.array([0.0, 0.5, 0.75, 0.9])  # too few counts to estimate from
    share = seen[0] / (seen[0] + 2 * seen[1])
    found = [i - (i + 1) * share * seen[i] / seen[i - 1] for i in (1, 2, 3)]
    return np.array([0.0, *np.clip(found, 0.01, (0.99, 1.99, 2.99))])


@dataclass(frozen=True)
class NgramModel:
    """An interpolated modified Kneser-Ney bigram model whose arrays are in the shared folder."""

    words: Words
    shards: int
    bigrams: int
    discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float

    def _pair_counts(self, pairs: np.ndarray, shards: np.ndarray) -> np.ndarray:
        order = np.lexsort((pairs, shards))
        pairs, counts = pairs[order], np.zeros(len(pairs), np.int64)
        ends = np.searchsorted(shards[order], np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(ends)):
            part = slice(ends[shard], ends[shard + 1])
            keys = self.words.array("pair", shard, np.uint64)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, pairs[part]), len(keys) - 1)
                counts[order[part]] = np.where(keys[at] == pairs[part], self.words.array("seen", shard, np.uint32)[at], 0)
        return counts

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's count, its smoothed unigram and its model log10 probability, after the token before it."""
        distinct, place = np.unique(tokens, return_inverse=True)
        ids, found = self.words.find(distinct, ("count", "once", "twice", "more", "before"))
        count, once, twice, more, before = found
        d, e = self.discounts, self.word_discounts
        rest = (d[1] * once + d[2] * twice + d[3] * more) / np.maximum(count, 1)
        lower = np.maximum(before - e[np.minimum(before, 3)], 0) / max(self.bigrams, 1)
        lower += self.word_rest / (self.words.distinct + 1)
        end = int(np.searchsorted(distinct, END))
        context = np.append(end, place[:-1])
        known = (ids[context] >= 0) & (ids[place] >= 0)
        seen = np.zeros(len(tokens), np.int64)
        left, right = context[known], place[known]
        pairs = (ids[left].astype(np.uint64) << np.uint64(32)) | ids[right].astype(np.uint64)
        seen[known] = self._pair_counts(pairs, _pair_shard(pairs, count[left], self.words.total, self.shards))
        high = np.maximum(seen - d[np.minimum(seen, 3)], 0) / np.maximum(count[context], 1)
        chance = np.where(count[context] > 0, high + rest[context] * lower[place], lower[place])
        base = np.log10((count + 1) / (self.words.total + self.words.distinct + 1))
        return count[place], base[place], np.log10(chance)


def _pair_shard(pairs: np.ndarray, context_counts: np.ndarray, total: int, shards: int) -> np.ndarray:
    """A context's pairs share a shard, except for contexts so frequent that they would fill one."""
    frequent = context_counts * (8 * shards) > total
    return _shard_of(mix(np.where(frequent, pairs, pairs >> np.uint64(32)) + np.uint64(1)), shards)


def _emit(keys: np.ndarray, counts: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """One row for each shard: its keys and counts as bytes."""
    order = np.argsort(shards, kind="stable")
    keys, counts, shards = keys[order], counts[order].astype(np.uint32), shards[order]
    present = np.unique(shards)
    ends = np.searchsorted(shards, np.append(present, present.max(initial=0) + 1))
    cut = [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(present, pa.int64()), pa.array([keys[c].tobytes() for c in cut], pa.binary()), pa.array([counts[c].tobytes() for c in cut], pa.binary())],
        ["shard", "keys", "counts"],
    )


def _word_counts(shards: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for tokens, _ in _tokens(x.as_py() for x in batch.column(0)):
                more = np.unique(tokens, return_counts=True)
                keys, counts = _summed(np.append(keys, more[0]), np.append(counts, more[1]))
                if len(keys) > HELD_KEYS:
                    yield _emit(keys, counts, _shard_of(keys, shards))
                    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        yield _emit(keys, counts, _shard_of(keys, shards))

    return counted


def _pair_rows(words: Words, shards: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            for tokens, _ in _tokens(x.as_py() for x in batch.column(0)):
                distinct, place = np.unique(tokens, return_inverse=True)
                ids, (count,) = words.find(distinct, ("count",))
                context = np.append(np.searchsorted(distinct, END), place[:-1])
                pairs, n = np.unique((ids[context].astype(np.uint64) << np.uint64(32)) | ids[place].astype(np.uint64), return_counts=True)
                at = np.searchsorted(ids, (pairs >> np.uint64(32)).astype(np.int64))  # ids ascend with the hashes
                held.append((pairs, n, _pair_shard(pairs, count[at], words.total, shards)))
                if sum(len(h[0]) for h in held) > HELD_KEYS:
                    yield flushed(held)
                    held = []
        if held:
            yield flushed(held)

    def flushed(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        pairs, n, shard = (np.concatenate([h[i] for h in held]) for i in (0, 1, 2))
        order = np.lexsort((pairs, shard))
        pairs, n, shard = pairs[order], n[order], shard[order]
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        return _emit(pairs[first], np.add.reduceat(n, first), shard[first])

    return counted


def _merged(rows: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """A shard's number, its keys and their summed counts."""
    keys = np.frombuffer(b"".join(x.as_py() for x in rows["keys"]), np.uint64)
    counts = np.frombuffer(b"".join(x.as_py() for x in rows["counts"]), np.uint32)
    return rows["shard"][0].as_py(), *_summed(keys, counts.astype(np.int64))


def _save_words(folder: str):
    def saved(rows: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(rows)
        _save(folder, f"word-{shard}", keys)
        _save(folder, f"count-{shard}", counts.astype(np.uint32))
        return pa.table({"shard": pa.array([shard], pa.int64()), "size": pa.array([len(keys)], pa.int64()), "total": pa.array([int(counts.sum())], pa.int64())})

    return saved


def _save_pairs(words: Words):
    """Save a shard's pairs. Returns how many occur 1, 2, 3, 4 times and in all, and what its words need to know."""

    def saved(rows: pa.Table) -> pa.Table:
        shard, pairs, counts = _merged(rows)
        _save(words.folder, f"pair-{shard}", pairs)
        _save(words.folder, f"seen-{shard}", counts.astype(np.uint32))
        left, right = (pairs >> np.uint64(32)).astype(np.int64), (pairs & _LOW).astype(np.int64)
        out = [(-1, 0, np.append(np.bincount(np.minimum(counts, 5), minlength=6)[1:5], len(pairs)))]
        for kind, owners in enumerate((left[counts == 1], left[counts == 2], left[counts > 2], right)):
            ids, n = np.unique(owners, return_counts=True)
            ends = np.searchsorted(ids, words.begins)
            for part in np.flatnonzero(np.diff(ends)):
                cut = slice(ends[part], ends[part + 1])
                packed = ((ids[cut] - words.begins[part]).astype(np.uint64) << np.uint64(32)) | n[cut].astype(np.uint64)
                out.append((int(part), kind, packed))
        return pa.table({
            "part": pa.array([x[0] for x in out], pa.int64()),
            "kind": pa.array([x[1] for x in out], pa.int64()),
            "facts": pa.array([x[2].astype(np.uint64).tobytes() for x in out], pa.binary()),
        })

    return saved


def _save_facts(words: Words):
    """Save for each word of a shard in how many distinct pairs it is, as context by their count and as second word."""

    def saved(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        totals = np.zeros((4, words.sizes[part]), np.int64)
        for kind, facts in zip(rows["kind"].to_pylist(), rows["facts"]):
            packed = np.frombuffer(facts.as_py(), np.uint64)
            totals[kind, (packed >> np.uint64(32)).astype(np.int64)] += (packed & _LOW).astype(np.int64)
        for name, values in zip(("once", "twice", "more", "before"), totals):
            _save(words.folder, f"{name}-{part}", values.astype(np.uint32))
        seen = np.bincount(np.minimum(totals[3], 5), minlength=6)
        return pa.table({"seen": pa.array([seen[1:].tolist()], pa.list_(pa.int64()))})

    return saved


def train(docs: DataFrame) -> NgramModel:
    """Count all texts of ``docs(text)`` into a model in a new folder below the shared one. A missing text is empty."""
    texts = docs.select("text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + n_bytes // SHARD_BYTES
    folder = work_dir(docs.sparkSession, "ngram-model")
    arrays = f"{folder}/arrays"
    word_shards = 1 + shards // 8

    rows = texts.mapInArrow(_word_counts(word_shards), "shard long, keys binary, counts binary")
    saved = rows.groupBy("shard").applyInArrow(_save_words(arrays), "shard long, size long, total long")
    found = {r["shard"]: r for r in write_table(saved, f"{folder}/words").collect()}
    for shard in set(range(word_shards)) - set(found):
        for name in ("word", "count", "once", "twice", "more", "before"):
            _save(arrays, f"{name}-{shard}", np.empty(0, np.uint64))
    words = Words(arrays, tuple(found[i]["size"] if i in found else 0 for i in range(word_shards)), sum(r["total"] for r in found.values()))
    if words.distinct >> 32:
        raise ValueError("more than 4 billion distinct words")

    rows = texts.mapInArrow(_pair_rows(words, shards), "shard long, keys binary, counts binary")
    saved = rows.groupBy("shard").applyInArrow(_save_pairs(words), "part long, kind long, facts binary")
    facts = write_table(saved, f"{folder}/facts")
    # Four counts and a size for each shard, i.e. for each 32 MB of text.
    seen = np.zeros(5, np.int64)
    for row in facts.filter("part < 0").toLocalIterator():
        seen += np.frombuffer(row["facts"], np.int64)
    done = facts.filter("part >= 0").groupBy("part").applyInArrow(_save_facts(words), "seen array<long>")
    before = np.zeros(5, np.int64)
    for row in write_table(done, f"{folder}/contexts").toLocalIterator():
        before += np.array(row["seen"], np.int64)
    lower = _discounts(before[:4])
    rest = (lower[1:] * [before[0], before[1], before[2:].sum()]).sum() / max(seen[4], 1)
    return NgramModel(words, shards, int(seen[4]), _discounts(seen[:4]), lower, float(rest) if seen[4] else 1.0)


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """For every row of ``docs(doc_id, text)``: its tokens, those known from training, and log10 probabilities.

    ``base_score`` is that of an add-one unigram model, ``score`` that of the n-gram model. A missing
    text is empty and has one token, the end mark.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for tokens, counts in _tokens(x.as_py() for x in batch.column(1)):
                count, base, chance = model.score(tokens)
                begins = np.cumsum(counts) - counts
                parts.append([counts, *(np.add.reduceat(x, begins) for x in ((count > 0).astype(np.int64), base, chance))])
            columns = [np.concatenate([p[i] for p in parts]) if parts else np.empty(0) for i in range(4)]
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")

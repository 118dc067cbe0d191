"""Language identification of mixed-language texts, span by span.

Words are runs of letters of one script. The script leaves only the languages that were seen in it, each
of these gets a score from the word's character n-grams, and the best path through all words of a text
(Viterbi) pays a penalty for each change of language. So one odd word doesn't end a span, but a quoted
sentence does.

A missing text, or one without a letter, has no spans and the language ``und`` with score 0. Ties go to
the language first by name. Rows never depend on each other, and other columns of the table play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
MAX_TEXTS = 2000  # texts of each language that the model learns from, about
SWITCH = 20.0  # what a change of language costs
ORDERS = (2, 3, 4)
BUCKETS = 1 << 16
FAINT = 1e-5  # an n-gram with a smaller share of a language says little for it
PRIOR_GRAMS = 1e4  # keeps languages with little text from looking sure
SCRIPT_SHARE = 0.01  # of a language's letters, for a script to count as its own
BATCH_CHARS = 1 << 22  # characters of the texts labelled at once, but for a longer one
PIECE_CHARS = 1 << 18
#: First and last code points of scripts; letters elsewhere are of one other script.
SCRIPT_RANGES = [
    (0x0041, 0x024F),  # Latin
    (0x0250, 0x02AF),  # phonetic letters
    (0x0370, 0x03FF),  # Greek
    (0x0400, 0x052F),  # Cyrillic
    (0x0530, 0x058F),  # Armenian
    (0x0590, 0x05FF),  # Hebrew
    (0x0600, 0x077F),  # Arabic
    (0x0900, 0x097F),  # Devanagari
    (0x0980, 0x09FF),  # Bengali
    (0x0A00, 0x0A7F),  # Gurmukhi
    (0x0A80, 0x0AFF),  # Gujarati
    (0x0B00, 0x0B7F),  # Odia
    (0x0B80, 0x0BFF),  # Tamil
    (0x0C00, 0x0C7F),  # Telugu
    (0x0C80, 0x0CFF),  # Kannada
    (0x0D00, 0x0D7F),  # Malayalam
    (0x0D80, 0x0DFF),  # Sinhala
    (0x0E00, 0x0E7F),  # Thai
    (0x0E80, 0x0EFF),  # Lao
    (0x1000, 0x109F),  # Burmese
    (0x10A0, 0x10FF),  # Georgian
    (0x1200, 0x137F),  # Ethiopic
    (0x1780, 0x17FF),  # Khmer
    (0x3040, 0x30FF),  # Hiragana and Katakana
    (0x3400, 0x9FFF),  # Han
    (0xAC00, 0xD7AF),  # Hangul
]
SCRIPTS = len(SCRIPT_RANGES) + 1
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
_RESULT = "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its script (0 if it is no letter), and itself in lower case."""
    script, lower = np.zeros(0x110000, np.uint8), np.arange(0x110000, dtype=np.uint32)
    letters = [i for i in range(0x110000) if chr(i).isalpha()]
    script[letters] = SCRIPTS
    for number, (first, last) in enumerate(SCRIPT_RANGES, 1):
        part = script[first : last + 1]
        part[part > 0] = number
    for i in letters:
        small = chr(i).lower()
        if len(small) == 1:
            lower[i] = ord(small)
    return script, lower


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, with positions in the texts joined by line feeds."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    script: np.ndarray
    text_starts: np.ndarray
    counts: np.ndarray  # words of each text


def find_words(texts: list[str | None]) -> Words:
    """Cut texts into runs of letters of one script."""
    joined = "\n".join(["", *(t or "" for t in texts), ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    scripts, lower = _characters()
    script = scripts[codes]
    edges = np.flatnonzero(script[1:] != script[:-1]) + 1
    starts, ends = edges[script[edges] > 0], edges[script[edges - 1] > 0]
    text_starts = np.cumsum([1, *(len(t or "") + 1 for t in texts)])
    counts = np.diff(np.searchsorted(starts, text_starts))
    return Words(np.where(script > 0, lower[codes], 0), starts, ends, script[starts], text_starts[:-1], counts)


def _runs(words: Words) -> Iterator[tuple[int, int]]:
    """Ranges of words that span about ``PIECE_CHARS`` characters each."""
    at = 0
    while at < len(words.starts):
        to = max(at + 1, int(np.searchsorted(words.starts, words.starts[at] + PIECE_CHARS)))
        yield at, to
        at = to


def _grams(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: the buckets of all n-grams by first character, and which lie in one word.

    A word's n-grams may include the character before it and the one after it, as a blank.
    """
    codes = codes.astype(np.uint64)
    sums = codes * _FACTORS[0]
    inside = np.ones(len(codes), bool)
    for order in range(2, max(ORDERS) + 1):
        sums = sums[:-1] + codes[order - 1 :] * _FACTORS[order - 1]
        if order > 2:
            inside = inside[:-1] & (codes[order - 2 : -1] > 0)
        else:
            inside = inside[:-1]
        kept = inside if order > 2 else (codes[:-1] > 0) | (codes[1:] > 0)
        if order in ORDERS:
            mixed = (sums ^ (sums >> np.uint64(31))) * (_FACTORS[0] + np.uint64(2 * order))
            yield (mixed >> np.uint64(48)).astype(np.int64) % BUCKETS, kept


@dataclass(frozen=True)
class LanguageModel:
    """What each n-gram bucket says for each language, and which scripts it is written in."""

    languages: list[str]
    evidence: np.ndarray  # bucket x language
    written_in: np.ndarray  # script x language

    @staticmethod
    def of_counts(languages: list[str], counts: np.ndarray) -> LanguageModel:
        """From the counts of n-gram buckets, and below them of letters by script, for each language."""
        grams, letters = counts[:BUCKETS], counts[BUCKETS:]
        share = grams / (grams.sum(axis=0) + PRIOR_GRAMS)
        written_in = letters > SCRIPT_SHARE * letters.sum(axis=0)
        written_in[~written_in.any(axis=1)] = True  # nobody's script rules nobody out
        # The orders see the same letters, so each gives its share of the evidence.
        return LanguageModel(languages, (np.log1p(share / FAINT) / len(ORDERS)).astype(np.float32), written_in)

    def word_scores(self, words: Words) -> np.ndarray:
        """Word x language: the evidence of the word's n-grams, or minus infinity if the script is not the language's."""
        found = np.empty((len(words.starts), len(self.languages)), np.float32)
        for low, high in _runs(words):
            first, last = words.starts[low] - 1, words.ends[high - 1] + 1
            total = np.zeros((last - first, len(self.languages)), np.float32)
            for buckets, kept in _grams(words.codes[first:last]):
                at = np.flatnonzero(kept)
                total[at] += self.evidence[buckets[at]]
            found[low:high] = np.add.reduceat(total, words.starts[low:high] - 1 - first, axis=0)
        found[~self.written_in[words.script]] = -np.inf
        return found


def best_path(scores: np.ndarray, counts: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word on the best path through its text, for all texts side by side."""
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    alive = len(counts) - np.searchsorted(np.sort(counts), np.arange(counts.max(initial=0)), "right")
    value = np.zeros((len(counts), scores.shape[1]), np.float32)
    came_from = np.zeros(len(scores), np.int16)
    switched = np.zeros(scores.shape, bool)
    for step, n in enumerate(alive):
        at, now = first[:n] + step, value[:n]
        top = now.argmax(axis=1)
        best = now[np.arange(n), top][:, None]
        after = best - np.float32(switch)
        came_from[at] = top
        switched[at] = now < after
        # Only differences between languages matter; without the best value they stay exact in long texts.
        value[:n] = np.maximum(now, after) - best + scores[at]
    labels = np.zeros(len(scores), np.int16)
    current = value.argmax(axis=1)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        at, now = first[:n] + step, current[:n]
        labels[at] = now
        current[:n] = np.where(switched[at, now], came_from[at], now)
    return labels


def label_batch(model: LanguageModel, texts: list[str | None]) -> pa.StructArray:
    """Main language, its share of the letters, and the spans of each text."""
    words, n = find_words(texts), len(model.languages)
    if not n or not len(words.starts):
        empty = pa.array([[]] * len(texts), pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "lang": pa.string()})))
        return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array([0.0] * len(texts)), empty], ["lang", "score", "spans"])
    labels = best_path(model.word_scores(words), words.counts)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    letters = np.bincount(owner * n + labels, words.ends - words.starts, len(texts) * n).reshape(-1, n)
    total, main = letters.sum(axis=1), letters.argmax(axis=1)
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    last = np.append(new[1:], len(labels)) - 1
    names = pa.array(model.languages)
    offset = words.text_starts[owner[new]]
    spans = pa.StructArray.from_arrays(
        [
            pa.array((words.starts[new] - offset).astype(np.int32)),
            pa.array((words.ends[last] - offset).astype(np.int32)),
            names.take(pa.array(labels[new])),
        ],
        ["start", "end", "lang"],
    )
    borders = np.searchsorted(owner[new], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            names.take(pa.array(main, mask=total == 0)).fill_null(UNKNOWN),
            pa.array(letters.max(axis=1) / np.maximum(total, 1)),
            pa.ListArray.from_arrays(pa.array(borders), spans),
        ],
        ["lang", "score", "spans"],
    )


def _text_runs(texts: list[str | None]) -> Iterator[list[str | None]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text or "") > BATCH_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text or "")
    if held:
        yield held


def train(docs: DataFrame, max_texts: int = MAX_TEXTS) -> LanguageModel:
    """Learn every value of ``lang`` from the ``text`` of about ``max_texts`` rows that have it.

    The sample takes rows by a hash, so it is spread over the table and every run takes the same one.
    Its n-grams are counted in the tasks; the driver gets at most one count for each bucket and language.
    """
    known = docs.select("lang", "text").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = sorted(known.groupBy("lang").count().collect())
    languages = [r["lang"] for r in sizes]
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.ones((SCRIPTS + 1, 0), bool))
    place = {name: i for i, name in enumerate(languages)}
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], max_texts / r["count"])])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, group in frame.groupby("lang"):
                total = np.zeros(BUCKETS + SCRIPTS + 1, np.int64)
                for texts in _text_runs(group["text"].tolist()):
                    words = find_words(texts)
                    np.add.at(total, BUCKETS + words.script.astype(np.int64), words.ends - words.starts)
                    for low, high in _runs(words):
                        for buckets, kept in _grams(words.codes[words.starts[low] - 1 : words.ends[high - 1] + 1]):
                            total[:BUCKETS] += np.bincount(buckets[kept], minlength=BUCKETS)
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), place[lang], np.int32)), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"])

    found = known.filter(draw < share[F.col("lang")]).mapInArrow(count, "lang int, bucket long, n long")
    rows = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((BUCKETS + SCRIPTS + 1, len(languages)))
    counts[rows["bucket"], rows["lang"]] = rows["n"]
    return LanguageModel.of_counts(languages, counts)


def labelled(model: LanguageModel, text: Column) -> Column:
    """The language of ``text`` as a struct: the main one, its share of the letters, and all spans.

    Spans count characters from 0; the end is the character after the last one.
    """

    @F.arrow_udf(_RESULT)
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [label_batch(model, run) for run in _text_runs(texts.to_pylist())]
            yield pa.concat_arrays(found)

    return label(text)

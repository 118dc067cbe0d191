"""Fill-in-the-middle examples: a text is cut in three and its middle moved to the end.

Texts are cut between units, which are runs of ASCII letters and single other characters. The pieces
of a whole batch of texts are moved at once: differences at their first bytes add up to the distance
that every byte moves, and one scatter writes all outputs. Restoring gathers by the same distances.

Markers stand before the pieces: ``<P>`` the prefix, ``<S>`` the suffix, ``<M>`` the middle. The order
is prefix, suffix, middle (form ``psm``) or suffix, prefix, middle (``spm``). Some texts stay as they
are (``plain``), among them all that hold a marker, so that every output can be undone.

Missing texts count as empty and are plain. Rows never depend on each other, so repeated rows get equal
results, and other columns of the table play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN, PSM, SPM = range(3)
FORMS = ["plain", "psm", "spm"]
PLAIN_PERCENT = 10  # of all texts
SPM_PERCENT = 20  # of the others
BATCH_BYTES = 1 << 22  # texts moved at once, but for a longer one
MOVED_BYTES = 1 << 20  # bytes whose distances are held at once
_MARKS = np.frombuffer(b"PSM", np.uint8)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_STRUCT = "n long, form string, prefix_chars long, middle_chars long, output string"


def text_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts, and where each begins and the last ends. Missing texts are empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + BATCH_BYTES, "right")) - 1)
        yield data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to


def as_strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The inverse of ``text_batches`` for one batch."""
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _marker_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """First bytes of all markers that lie within one text."""
    at = np.flatnonzero(data[:-2] == ord("<")) if len(data) > 2 else np.empty(0, np.int64)
    at = at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], _MARKS)]
    return at[np.searchsorted(ends, at, "right") == np.searchsorted(ends, at + 2, "right")]


def _distances(starts: np.ndarray, distance: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All positions below ``size`` and how far each moves, given where the distance changes."""
    steps = np.diff(distance, prepend=0)
    total = 0
    for low in range(0, size, MOVED_BYTES):
        high = min(low + MOVED_BYTES, size)
        first, last = np.searchsorted(starts, [low, high])
        change = np.zeros(high - low, np.int64)
        np.add.at(change, starts[first:last] - low, steps[first:last])
        change[0] += total
        moved = np.cumsum(change)
        total = moved[-1]
        yield np.arange(low, high), moved


def cut_batch(data: np.ndarray, ends: np.ndarray, draws: np.ndarray, plain_percent: int, spm_percent: int) -> pa.StructArray:
    """Cut and reorder a batch of texts; ``draws`` holds four random 32-bit numbers for each."""
    starts, stops = ends[:-1], ends[1:]
    letter = _LETTER[data]
    opens = (data & 0xC0) != 0x80
    character = np.concatenate([[0], np.cumsum(opens)])
    opens[1:] &= ~(letter[1:] & letter[:-1])
    opens[starts[stops > starts]] = True
    units = np.append(np.flatnonzero(opens), len(data))
    first = np.searchsorted(units, starts)
    n = np.searchsorted(units, stops) - first

    marked = np.searchsorted(ends, _marker_starts(data, ends), "right") - 1
    form = np.where(draws[:, 3] % 100 < spm_percent, SPM, PSM)
    form[(n == 0) | (draws[:, 2] % 100 >= 100 - plain_percent)] = PLAIN
    form[marked] = PLAIN
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    low, high = (np.where(cuts[:, k] < n, units[np.minimum(first + cuts[:, k], len(units) - 1)], stops) for k in (0, 1))

    out_ends = np.concatenate([[0], np.cumsum(stops - starts + 9 * (form != PLAIN))])
    begin, tail = out_ends[:-1], stops - high
    # Where prefix, middle and suffix begin in the output.
    prefix_to = begin + np.choose(form, [0, 3, tail + 6])
    middle_to = np.where(form == PLAIN, begin + low - starts, out_ends[1:] - (high - low))
    suffix_to = begin + np.choose(form, [high - starts, low - starts + 6, 3])
    froms = np.stack([starts, low, high], axis=1).ravel()
    distance = np.stack([prefix_to, middle_to, suffix_to], axis=1).ravel() - froms
    out = np.empty(out_ends[-1], np.uint8)
    for at, moved in _distances(froms, distance, len(data)):
        out[at + moved] = data[at]
    cut = form != PLAIN
    for piece, mark in zip((prefix_to, suffix_to, middle_to), b"PSM"):
        for back, byte in ((3, ord("<")), (2, mark), (1, ord(">"))):
            out[piece[cut] - back] = byte
    return pa.StructArray.from_arrays(
        [
            pa.array(n.astype(np.int64)),
            pa.array(FORMS).take(pa.array(form)),
            pa.array(character[low] - character[starts], mask=~cut),
            pa.array(character[high] - character[low], mask=~cut),
            as_strings(out, out_ends),
        ],
        names=["n", "form", "prefix_chars", "middle_chars", "output"],
    )


def restore_batch(data: np.ndarray, ends: np.ndarray, form: np.ndarray) -> pa.Array:
    """The texts from which a batch of outputs was made. Every output that isn't plain has three markers."""
    marks = _marker_starts(data, ends)
    owner = np.searchsorted(ends, marks, "right") - 1
    marks = marks[form[owner] != PLAIN].reshape(-1, 3)
    cut = form != PLAIN
    starts, stops = ends[:-1], ends[1:]
    back_ends = np.concatenate([[0], np.cumsum(stops - starts - 9 * cut)])
    to = back_ends[:-1]
    # Plain texts are one piece; their other two are empty and stand at the end.
    pieces, froms = np.stack([to, back_ends[1:], back_ends[1:]], axis=1), np.stack([starts, stops, stops], axis=1)
    one, two, three = (marks + 3).T
    sizes = np.stack([marks[:, 1] - one, marks[:, 2] - two, stops[cut] - three], axis=1)
    swapped = form[cut] == SPM
    prefix, suffix = np.where(swapped, two, one), np.where(swapped, one, two)
    prefix_size = np.where(swapped, sizes[:, 1], sizes[:, 0])
    froms[cut] = np.stack([prefix, three, suffix], axis=1)
    pieces[cut] = np.stack([to[cut], to[cut] + prefix_size, to[cut] + prefix_size + sizes[:, 2]], axis=1)
    out = np.empty(back_ends[-1], np.uint8)
    for at, moved in _distances(pieces.ravel(), (froms - pieces).ravel(), len(out)):
        out[at] = data[at + moved]
    return as_strings(out, back_ends)


def draws_of(key: Column, seed: int = 1) -> Column:
    """Random bytes that depend on ``key`` and ``seed`` only, so that every run cuts alike."""
    return F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256))


def fill_middle(text: Column, draws: Column, plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT) -> Column:
    """``text`` rearranged, as a struct of its number of units, its form, the characters of its prefix and middle, and the output.

    ``draws`` holds at least 16 random bytes. The first two 32-bit numbers choose the cuts, the third whether
    the text stays plain, the fourth the order. The two lengths are null for plain texts.
    """

    @F.arrow_udf(_STRUCT)
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, random in batches:
            numbers = np.frombuffer(b"".join(x[:16] for x in random.to_pylist()), ">u4").reshape(-1, 4).astype(np.int64)
            done, found = 0, []
            for data, ends in text_batches(texts):
                found.append(cut_batch(data, ends, numbers[done : done + len(ends) - 1], plain_percent, spm_percent))
                done += len(ends) - 1
            yield pa.concat_arrays(found)

    return cut(text, draws)


def restored(output: Column, form: Column) -> Column:
    """The exact text from which ``fill_middle`` made ``output``."""

    @F.arrow_udf("string")
    def restore(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            codes = np.array([FORMS.index(x) for x in forms.to_pylist()])
            done, found = 0, []
            for data, ends in text_batches(outputs):
                found.append(restore_batch(data, ends, codes[done : done + len(ends) - 1]))
                done += len(ends) - 1
            yield pa.concat_arrays(found)

    return restore(output, form)

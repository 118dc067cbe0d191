"""Exact duplicates by chunk recipes.

A text is cut where its content says so, and each chunk gets a short identifier. Distinct chunks
are compared byte by byte to verify that an identifier stands for one chunk only. Texts are then
equal if their ordered lists of identifiers are: after the chunks, no text moves again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import write_table

MIN_CHUNK, MEAN_CHUNK, MAX_CHUNK = 2048, 8192, 65536
ID_BITS = 64
_CODES = np.array([int.from_bytes(hashlib.blake2b(bytes([i]), digest_size=8).digest()) for i in range(256)], np.uint64)


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def chunk_ends(data: bytes) -> list[int]:
    """Where a text's chunks end. A rolling hash of 32 bytes decides, so an insertion moves only nearby ends."""
    if len(data) <= MIN_CHUNK:
        return [len(data)]
    found: list[np.ndarray] = []
    for at in range(0, len(data), 1 << 20):
        begin = max(at - 31, 0)
        rolled = _CODES[np.frombuffer(data, np.uint8, min(len(data), at + (1 << 20)) - begin, begin)]
        for shift in (1, 2, 4, 8, 16):
            grown = rolled * np.uint64(0x9E3779B97F4A7C15**shift % (1 << 64))
            rolled[shift:] += grown[:-shift]
        cut = np.flatnonzero((rolled >> np.uint64(40)) % np.uint64(MEAN_CHUNK) == 0) + begin + 1
        found.append(cut[cut > at])
    ends, last = [], 0
    for cut in (*np.concatenate(found).tolist(), len(data)):
        while cut - last > MAX_CHUNK:
            last += MAX_CHUNK
            ends.append(last)
        if cut - last >= MIN_CHUNK and cut < len(data):
            ends.append(cut)
            last = cut
    return [*ends, len(data)] if last < len(data) else ends


def _chunks(text: str) -> tuple[bytes, list[bytes]]:
    data = text.encode()
    ends = chunk_ends(data)
    return data, [data[a:b] for a, b in zip([0, *ends], ends)]


def _identifier(chunk: bytes, bits: int) -> int:
    return (xxhash.xxh3_64_intdigest(chunk) >> (64 - bits)) - (1 << 63 if bits == 64 else 0)


def _recipes(bits: int):
    def recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, digests = [], []
            for text in batch.column(1):
                data, chunks = _chunks(text.as_py())
                lists.append([_identifier(c, bits) for c in chunks])
                digests.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int64())), pa.array(digests, pa.string())], ["doc_id", "recipe", "text_sha256"])

    return recipes


def _bodies(bits: int):
    """Each distinct chunk of a batch with its identifier."""

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = list({c for text in batch.column(0) for c in _chunks(text.as_py())[1]})
            yield pa.RecordBatch.from_arrays([pa.array([_identifier(c, bits) for c in distinct], pa.int64()), pa.array(distinct, pa.binary())], ["chunk", "body"])

    return bodies


def exact_duplicates(docs: DataFrame, id_bits: int = ID_BITS) -> DataFrame:
    """For every row of ``docs(doc_id, text)``, the document that stands for its text.

    Returns ``doc_id``, ``keep_id`` (the smallest ``doc_id`` among equal texts), ``group_size`` (their
    rows), ``kept`` (whether this row's document stays) and ``text_sha256`` of the normalised text.
    Texts are equal if they are after ``normalised``. Rows that repeat a ``doc_id`` and its text are
    one document and share the answer; a row without an id stays only if no equal text has one.
    """
    folder = work_dir(docs.sparkSession, "exact-duplicates")
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    recipes = texts.mapInArrow(_recipes(id_bits), f"doc_id {kind}, recipe array<long>, text_sha256 string")
    recipes = write_table(recipes, f"{folder}/recipes")

    distinct = texts.select("text").mapInArrow(_bodies(id_bits), "chunk long, body binary").distinct()
    shared = write_table(distinct.groupBy("chunk").count().filter("count > 1").select("chunk"), f"{folder}/shared-ids")
    # Texts with an identifier that stands for several chunks are told apart by their digest as well.
    if not shared.isEmpty():
        used = recipes.select("text_sha256", F.explode("recipe").alias("chunk")).join(shared, "chunk", "left_semi")
        doubtful = used.select("text_sha256").distinct().withColumn("digest", F.col("text_sha256"))
        recipes = recipes.join(doubtful, "text_sha256", "left")
    else:
        recipes = recipes.withColumn("digest", F.lit(None).cast("string"))
    recipes = recipes.withColumn("digest", F.coalesce("digest", F.lit("")))
    groups = recipes.groupBy("recipe", "digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    found = recipes.join(groups, ["recipe", "digest"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

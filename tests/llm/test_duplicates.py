"""Exact and near duplicates against SQL and brute force, with odd rows made up for the tests."""

import os
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from gridalign.llm import jobs, sql
from gridalign.llm.components import connected_components
from gridalign.llm.exact_duplicates import chunk_ends, exact_duplicates
from gridalign.llm.near_duplicates import Similarity, near_duplicate_components

from ..compare import assert_same_rows

SCHEMA = "doc_id long, text string, keep_id int, node string, component string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows(*texts):
    """Documents with extra columns whose names clash with those that the operators use."""
    return [(i, t, 7, "x", "y") for i, t in enumerate(texts)]


def made_up_texts():
    """Invented families of similar texts, copies, empty and very long ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "one", "One", "one two", "A b\tc", "a  b c"]
    for length in (4, 8, 12, 30, 120, 600):
        base = [rng.choice(words) for _ in range(length)]
        for edits in (0, 0, 1, 1, 2, 3, 6, 12):
            copy = list(base)
            for _ in range(edits * max(1, length // 120)):
                copy[rng.randrange(length)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(words) for _ in range(60_000))] * 2
    return texts


def linked_groups(texts, like):
    """Set size and component of each text, by comparing every pair."""
    sets = {}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(found[k : k + like.words]) for k in range(max(1, len(found) - like.words + 1))} if found else set()
    part = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and like.most * shared >= like.least * len(sets[i] | sets[j]) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = {k: low if v == high else v for k, v in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


@pytest.mark.parametrize("like", [Similarity(), Similarity(90, 100, 3)])
def test_near_duplicates_equal_brute_force(spark, like):
    texts = made_up_texts()
    found = near_duplicate_components(spark.createDataFrame(rows(*texts), SCHEMA), like)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == linked_groups(texts, like)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (60, 61)], "a long, b long")
    found = {r[0]: r[1] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 60: 60, 61: 60}


@pytest.mark.parametrize("id_bits", [64, 2])
def test_exact_duplicates_even_if_chunk_ids_clash(spark, id_bits):
    texts = made_up_texts()
    found = exact_duplicates(spark.createDataFrame(rows(*texts), SCHEMA), id_bits).collect()
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {
        i: (norm.index(t), norm.count(t), norm.index(t) == i) for i, t in enumerate(norm)
    }


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_equal_texts_match_sql(spark, data_root, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(data_root, tables)}/documents.parquet'")
    assert_same_rows(jobs.equal_texts(spark, os.path.join(data_root, tables)), con, sql.EQUAL_TEXTS_SQL)


def test_chunks_follow_the_content():
    rng = random.Random(1)
    text = bytes(rng.randrange(97, 123) for _ in range(300_000))
    ends, moved = chunk_ends(text), chunk_ends(b"inserted" + text)
    assert ends[-1] == len(text) and sorted(set(ends)) == ends
    assert len({e + 8 for e in ends} & set(moved)) > 0.8 * len(ends)


def test_rows_without_an_id_or_repeated(spark):
    docs = spark.createDataFrame([(None, "same text"), (4, "same text"), (4, "same text"), (None, "alone")], "doc_id long, text string")
    found = exact_duplicates(docs).groupBy("doc_id", "keep_id", "kept").agg(F.count("*").alias("n")).collect()
    assert {tuple(r) for r in found} == {(None, 4, False, 1), (4, 4, True, 2), (None, None, True, 1)}

"""Mixing, packing, URL rules, vector search, page text and the pipeline, on small made-up rows and the test tables."""

import itertools
import os
import time

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridalign.llm import jobs, mixing, packing, sql, url_rules, vector_search
from gridalign.llm.html_text import page_text

from ..compare import assert_same_rows


def test_targets_reshare_what_small_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10, 1.0), ("b", 1000, 1.0), ("c", 90, 8.0), (None, 0, 3.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30, "b": 800, "c": 270, None: 0})


def test_mix_meets_its_targets(spark, data_root):
    for tables in ("sf0.01", "odd"):
        found = jobs.source_mix(spark, os.path.join(data_root, tables))
        sums = found.groupBy("source").agg(F.sum("taken"), F.first("target"), F.max(F.col("taken") - 3 * F.col("size"))).collect()
        assert all(abs(taken - target) <= 1 and over <= 0 for _, taken, target, over in sums)


def test_mixed_texts_repeat_and_end_with_the_budget(spark):
    docs = spark.createDataFrame([(1, "a b  c d", "x", 0), (2, "e\tf", "y", 0), (3, None, None, 0), (4, "", "y", 0)], "doc_id long, text string, source string, size int")
    texts = sorted((r.doc_id, r.text) for r in mixing.mixed_texts(docs).collect())
    assert texts == [(1, "a b"), (2, "e\tf"), (2, "e\tf")]
    assert mixing.mixed_texts(docs.filter("doc_id > 9")).count() == 0


def test_buckets_are_optimal():
    lengths, counts = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 1, 7, 2, 9, 1])

    def padded(bounds):
        return sum(min(b for b in bounds if b >= n) * c for n, c in zip(lengths, counts))

    for buckets in (1, 2, 3, 6, 9):
        choices = [c for k in range(1, buckets + 1) for c in itertools.combinations(lengths.tolist(), min(k, 6)) if 30 in c]
        assert padded(packing.bucket_bounds(lengths, counts, buckets)) == min(map(padded, choices))
    assert packing.bucket_bounds(lengths[:0], counts[:0], 4) == []


def test_packing_keeps_every_word_within_the_budget(spark):
    docs = spark.createDataFrame([(i % 50, "w " * (i * 7 % 90), i) for i in range(300)] + [(None, None, 0)], "doc_id long, text string, length int")
    found = packing.packed(docs, max_length=40, buckets=3, batch_tokens=100).toPandas()
    assert found["length"].sum() == sum(i * 7 % 90 for i in range(300)) and (found["length"] <= found["padded_length"]).all()
    for (padded, _), batch in found.groupby(["padded_length", "batch"]):
        assert len(batch) * padded <= 100 and sorted(batch["place"]) == list(range(len(batch)))
    assert packing.packed(docs.filter("doc_id > 99")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_url_verdicts_match_sql(spark, data_root, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{os.path.join(data_root, tables)}/pages.parquet'")
    assert_same_rows(jobs.url_verdicts(spark, os.path.join(data_root, tables)), con, sql.URL_VERDICTS_SQL)


def test_nested_rules(spark):
    urls = [None, "no scheme", "http://", "http://A.b.C/x/y?q#f", "http://b.c/x", "x://ab.c/x/y", "http://c", "http://b.c:80/x/", "a://b.c/x/://d"]
    rules = [("c", "/x/y", "block"), ("b.c", "/x", "allow"), ("B.c", "/x", "block"), ("c", "", "block"), (None, "/", "block")]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_rules.judged(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page_id: r.rule for r in found.collect()} == {
        0: None, 1: None, 2: None, 3: "b.c/x", 4: "b.c/x", 5: "c/x/y", 6: "c", 7: None, 8: "b.c/x",
    }


def test_vector_search_recall(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    found = jobs.nearest_vectors(spark, tables).toPandas()
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").toPandas()
    vectors, ids = np.stack(rows["embedding"]).astype(float), rows["vec_id"].to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[ids == query][0]
        scores[ids == query] = -2
        hits += len(set(ids[np.argsort(-scores)[:5]]) & set(group["vec_id"]))
    assert hits >= 0.95 * 5 * (ids % 50 == 0).sum()


def test_vector_search_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, []), (None, [1.0, 1.0])]
    rows = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<double>, rank int")
    found = sorted(tuple(r) for r in vector_search.nearest(rows, F.col("vec_id").isin(0, 4)).collect())
    assert found == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.0)]
    assert vector_search.nearest(rows.filter("vec_id > 99"), F.lit(True)).count() == 0


def test_equal_vectors_are_found_by_id(spark):
    rows = spark.range(3_000).select(F.col("id").alias("vec_id"), F.array(F.lit(0.3), F.lit(0.4), F.lit(0.7)).alias("embedding"))
    found = vector_search.nearest(rows, F.col("vec_id").isin(0, 3, 2_900)).collect()
    ids = {q: [r.vec_id for r in sorted(found) if r.query_id == q] for q in (0, 3, 2_900)}
    assert ids == {0: [1, 2, 3, 4, 5], 3: [0, 1, 2, 4, 5], 2_900: [0, 1, 2, 3, 4]}


@pytest.mark.parametrize(
    "source, text",
    [
        (None, ""),
        ("plain &amp; simple", "plain & simple"),
        ("<title>t</title><p>one<p>two<script>x('</p>')</script><div hidden>no</div>", "one\n\ntwo"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>end", "- a\n- b\n\n  1. c\n\nend"),
        ("<table><tr><th>name<th>n<tr><td>long name<td>1</table>", "name       n\nlong name  1"),
        ("<pre>\n a\n  b</pre>", " a\n  b"),
        ("a<br>b <b>bold</b>   c<!-- x --><span style='display: none'>no</span>", "a\nb bold c"),
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>long<td>d</table>", "a     b\n      c\nlong  d"),
        ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>", "ab     c\n1   2  3"),
        ('a<img alt="x>y">b<p title=">">c<i "d">e</i> <b cut off', "ab\n\nce"),
        ("<details><summary>more</summary>hidden</details>1 < 2 <", "more\n1 < 2 <"),
    ],
)
def test_page_text(source, text):
    assert page_text(source) == text


def test_deep_and_unclosed_pages_do_not_fail():
    assert page_text("<div>" * 20_000 + "deep") == "deep"
    assert page_text("<table><td>x") == "x"


def test_hidden_text_stays_hidden_at_any_depth():
    for depth in (10, 149, 150, 5_000):
        assert page_text("<div>" * depth + "<div hidden>no<p>no</p><div>no</div></div>yes") == "yes"


@pytest.mark.parametrize("part", ["<a ", '<a b="', "<div>", "<table><td>", "<!--", "<", "</p><p><b>", "<tr><td colspan=1000>"])
def test_time_and_text_grow_with_the_page(part):
    started = time.process_time()
    text = page_text("<table>" + part * (500_000 // len(part)))
    assert time.process_time() - started < 30 and len(text) <= 500_000


def test_a_long_cell_does_not_pad_other_rows():
    text = page_text("<table>" + "<tr><td>a<td>b" * 1_000 + "<tr><td>" + "w" * 10_000 + "<td>c</table>")
    assert text.split("\n") == ["a  b"] * 1_000 + ["w" * 10_000 + "  c"]


def test_documents_without_an_id_are_kept(spark):
    rows = [(None, "one text", 1), (None, "another text", 2), (None, "a third", 3), (7, "one  more", 4), (8, "one more", 5), (8, "one more", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _wanted int")
    for stage, ids in ((corpus_pipeline.drop_copies, [7]), (corpus_pipeline.drop_near_copies, [7])):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r.text for r in kept.collect() if r.doc_id is None) == ["a third", "another text", "one text"]
        assert [r.doc_id for r in kept.collect() if r.doc_id is not None] == ids


def test_pipeline_stages(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_out = stage(spark, docs, tables)
        assert docs_out.columns == docs.columns
        kept.append(docs_out.count())
    assert kept[0] < docs.count() and min(kept) > 0
    assert corpus_pipeline.run(spark, tables).count() > 0

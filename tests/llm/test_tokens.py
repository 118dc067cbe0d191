"""Token alignment, language spans and rearranged texts against plain versions of the same rules, on made-up texts."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridalign.llm import fill_middle, jobs, language_id, token_alignment

PIECES = ["the ", "tion", "é", "你好", "  ", "\n\n", "12", "x", "\t", "'s", " ", "<P>", "<", "P", ">", "\U0001f600"]
ODD_TEXTS = [None, "", " ", "a", "é", "<s> </s> <|endoftext|>", "\x00x", "\r\n", "▁ odd", "x<M>y", "<<P", "ab cd " * 400]


def made_up_texts(n):
    draw = random.Random(5)
    return [*ODD_TEXTS, *("".join(draw.choice(PIECES) for _ in range(draw.randint(0, 60))) for _ in range(n))]


def write_documents(spark, folder, texts):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    rows.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def plain_fill_middle(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    if four % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


@pytest.mark.parametrize("batch, moved", [(1 << 22, 1 << 20), (64, 7)])
def test_fill_middle_and_back(spark, monkeypatch, batch, moved):
    monkeypatch.setattr(fill_middle, "BATCH_BYTES", batch)
    monkeypatch.setattr(fill_middle, "MOVED_BYTES", moved)
    texts = made_up_texts(1500)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", fill_middle.fill_middle(F.col("text"), fill_middle.draws_of(F.col("doc_id"))).alias("m")).select("doc_id", "m.*")
    found = found.withColumn("back", fill_middle.restored(F.col("output"), F.col("form")))
    assert sorted(tuple(r) for r in found.collect()) == [plain_fill_middle(i, t) for i, t in enumerate(texts)]
    assert found.filter("doc_id < 0").count() == 0


def plain_token_links(texts, folder):
    """Every A token against every B token of a text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    sizes = token_alignment.Encoders(token_alignment.Tokenizers.read(folder))
    a_encoder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_encoder.encode_special_tokens = True
    b_encoder = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows, links = [], []
    for doc_id, text in enumerate(texts):
        sides = []
        for ids, names in ((a_encoder.encode(" " + (text or ""), add_special_tokens=False).ids, sizes.a_bytes), (b_encoder.encode(text or ""), sizes.b_bytes)):
            ends, at = [], 0
            for i in ids:
                ends.append((i, at, at := at + len(names[i])))
            sides.append(ends if text and b"".join(names[i] for i in ids) == b" " + text.encode() else None)
        a, b = sides if None not in sides else ([], [])
        own = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        groups, low = [], 0
        for cut in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(x[0]) for x in side if low <= x[1] < cut) for side in (a, b)))
            low = cut
        links.append(own)
        rows.append(((doc_id, len(a), len(b), len(groups), len(own)), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(*sizes, sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), groups) for (sizes, groups), own in zip(rows, links)]


@pytest.mark.parametrize("stretch, part, pairs", [(256, 1 << 18, 8_000_000), (3, 50, 100)])
def test_token_links(spark, monkeypatch, tmp_path, stretch, part, pairs):
    monkeypatch.setattr(token_alignment, "STRETCH_TOKENS", stretch)
    monkeypatch.setattr(token_alignment, "PART_CHARS", part)
    monkeypatch.setattr(token_alignment.link_strength, "__defaults__", (pairs,))
    texts = made_up_texts(200)
    found = jobs.token_links(spark, write_documents(spark, tmp_path, texts))
    assert sorted(tuple(r) for r in found.collect()) == plain_token_links(texts, os.environ["TOKENIZER_DIR"])


def test_token_links_of_no_documents(spark, tmp_path):
    assert jobs.token_links(spark, write_documents(spark, tmp_path, [])).count() == 0


def test_endless_white_space_and_words():
    encoders = token_alignment.Encoders(token_alignment.Tokenizers.read(os.environ["TOKENIZER_DIR"]))
    for text in (" " * 600_000, "a" * 300_000, "x" + "\n" * 300_000 + "y"):
        assert len(token_alignment.align_batch(encoders, [text]).field("steps")[0].as_py()) > 0


def test_languages_of_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = jobs.languages(spark, tables).filter("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


@pytest.fixture(scope="module")
def languages(spark):
    """A model of three made-up languages, one of them in Greek letters."""
    draw = random.Random(2)
    words = {"aa": ["bado", "kel", "ompa", "adi"], "bb": ["thrix", "ngu", "wesh", "oth"], "cc": ["λογο", "και", "μετα", "την"]}
    rows = [(" ".join(draw.choice(own) for _ in range(50)), lang) for lang, own in words.items() for _ in range(20)]
    return language_id.train(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))


def test_language_spans(languages):
    first, second, third = "Bado kel ompa adi.", "thrix ngu wesh oth,", "λογο και μετα"
    texts = [f"{first} {second} {third}", None, "", "12 - !", "bado thrix kel ompa adi kel ompa", "BADO", "你好"]
    found = language_id.label_batch(languages, texts).to_pylist()
    assert [(texts[0][s["start"] : s["end"]], s["lang"]) for s in found[0]["spans"]] == [(first[:-1], "aa"), (second[:-1], "bb"), (third, "cc")]
    assert [r["lang"] for r in found[1:]] == ["und", "und", "und", "aa", "aa", "aa"]
    assert found[1]["score"] == 0 and found[4]["score"] == 1 and len(found[4]["spans"]) == 1


def test_best_path_equals_trying_all_paths():
    import itertools

    import numpy as np

    draw = np.random.default_rng(1)
    counts = np.array([3, 0, 5, 1])
    scores = draw.normal(0, 3, (counts.sum(), 3)).astype(np.float32)
    found, at = language_id.best_path(scores, counts, switch=2.0), 0
    for n in counts:
        own = scores[at : at + n]

        def worth(path):
            return sum(own[i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))

        assert worth(found[at : at + n]) == pytest.approx(max(map(worth, itertools.product(range(3), repeat=n))), abs=1e-4)
        at += n


def test_languages_without_training_texts(spark):
    model = language_id.train(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([("a b", 1), (None, 2), ("a b", 1)], "text string, lang int")
    assert [tuple(r) for r in docs.select(language_id.labelled(model, F.col("text")).alias("m")).select("m.lang", "m.score").collect()] == [("und", 0.0)] * 3

"""The filter audit and its document-term matrix against plain Python."""

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dropstream.llm import term_matrix
from dropstream.llm.filter_audit import audit

DOCS = "doc_id long, text string, source string, shard int"


def made_up_documents():
    """Invented texts that fail each filter alone and together, copies among them."""
    clean = " ".join(f"w{i}" for i in range(220))
    rows = [(i, clean + f" x{i}", "a" if i % 2 else "b", 1) for i in range(6)]
    rows += [(10 + i, clean, ("a", "b", None)[i % 3], 1) for i in range(7)]
    rows += [
        (30, "short", "a", 1), (31, None, "a", 1), (32, "", "b", 1), (33, " \t\n\v\f\r ", "", 1), (34, "SHOUT & more", "b", 1),
        (35, "same " * 300, "a", 1), (36, "same " * 300, "b", 1), (37, "Écu É " * 120 + "#", "a", 1), (38, clean + " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 2, "a", 1),
        (39, "\x1cone\x1ctwo", "a", 1), (36, "same " * 300, "b", 1), (None, clean, "a", 1), (None, clean, "a", 1),
    ]
    return rows


def expected(docs, labels):
    good = {d for d, q, t in labels if q == 1}
    toxic = {d for d, q, t in labels if t == 1}
    least = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    fails = []
    for doc_id, text, source, _ in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails.append((source or "", doc_id, {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and least[text] < doc_id,
        }))
    out, shapley = {}, Counter()
    for part, order in itertools.product({f[0] for f in fails}, map("".join, itertools.permutations("ABCDE"))):
        held = [f for f in fails if f[0] == part]
        gone = []
        for step, letter in enumerate(order, 1):
            lost = [f for f in held if f[2][letter]]
            redundant = sum(f[2][letter] for f in gone)
            held, gone = [f for f in held if not f[2][letter]], gone + lost
            only = sum(f[2][letter] and sum(f[2].values()) == 1 for f in fails if f[0] == part)
            out[part, order, step] = (len(held), len(lost), redundant, only, sum(f[1] in good for f in lost), sum(f[1] in toxic for f in lost))
            shapley[part, letter] += len(lost)
    return {key + value + (shapley[key[0], key[1][key[2] - 1]],) for key, value in out.items()}


@pytest.mark.parametrize("shard_bytes", [1 << 24, 300])
def test_every_order_equals_plain_counting(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(term_matrix, "PIECE_BYTES", shard_bytes // 4)
    docs = made_up_documents()
    labels = [(1, 1, 0), (2, 0, 1), (11, 1, 1), (30, 1, None), (36, None, 1), (36, 1, 0), (None, 1, 1), (99, 1, 1)]
    found = audit(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r) for r in found.collect()} == expected(docs, labels)
    assert found.count() == 600 * 3


def test_an_empty_table_has_no_parts(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(spark.createDataFrame([], DOCS), labels).count() == 0


def test_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(term_matrix, "PIECE_BYTES", 50)
    texts = ["a b a", "", "é" * 300 + " b " + "c\td " * 200, "b"]
    words, ends, columns, counts = term_matrix.compressed_rows(pa.array(texts))
    words = words.to_pylist()
    rows = [dict(zip([words[c] for c in columns[b:e]], counts[b:e].tolist())) for b, e in itertools.pairwise([0, *ends])]
    assert rows == [Counter(t.split()) for t in texts]


def test_columns_are_shared_by_all_shards(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 40)
    texts = [f"every text{i % 7} has some words{i}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    shards = term_matrix.document_term_matrix(docs).collect()
    met = {(r["word"], r["column"]) for r in term_matrix.numbered_words(term_matrix._shards(docs, "text", None, "")).collect()}
    word = {column: word for word, column in met}
    assert len(word) == len(met) == len({w for t in texts for w in t.split()})
    for shard in shards:
        ends = np.frombuffer(shard["ends"], "<u4")
        columns = term_matrix.unpacked(shard["columns"], "<i8", int(ends[-1]))
        for doc, (b, e) in zip(shard["documents"], itertools.pairwise([0, *ends])):
            assert {word[c] for c in columns[b:e]} == set(texts[doc["doc_id"]].split())

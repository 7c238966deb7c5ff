"""Token ids, byte pairs, token files and packing, against the tokenizers library."""

import random
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dropstream.config import run_dir
from dropstream.llm import bpe, packing, token_files, tokenize
from dropstream.llm.tokenize import library_encoder, tokenizer_file

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
PARTS = ["a", "The", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "́", "'s", "'", "1", "<|endoftext|>", ".", "中", "🙂", "\x00", "\r\n", "\x01", "İ", "Σ", "ing"]


def odd_texts(n):
    pick = random.Random(5)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 12))) for _ in range(n)]


def ids_of(name, text, tokenizer={}):
    if name not in tokenizer:
        tokenizer[name] = Tokenizer.from_file(tokenizer_file(name))
    return tokenizer[name].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name,keeps_spaces", [(BYTES, True), (WORDS, False)])
def test_ids_equal_those_of_whole_texts(name, keeps_spaces):
    texts = [*odd_texts(4000), None, "", "word " * 5000]
    found = library_encoder(tokenizer_file(name), keeps_spaces).encode(pa.array(texts, pa.string()))
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == ids_of(name, text), text


@pytest.mark.parametrize("name,keeps_spaces", [(BYTES, True), (WORDS, False)])
def test_long_texts_are_cut_at_words(monkeypatch, name, keeps_spaces):
    monkeypatch.setattr(tokenize, "SLICE", 20)
    monkeypatch.setattr(tokenize, "CALL", 50)
    parts = [*PARTS, ",", "ΑΣ", ";", "12", "²", "word"]
    pick = random.Random(8)
    texts = ["".join(pick.choice(parts) for _ in range(200)) for _ in range(150)]
    texts += [t.replace(" ", "") for t in texts]
    encoder = tokenize.TextEncoder(library_encoder(tokenizer_file(name), keeps_spaces).encode_many, keeps_spaces, remembered=5000)
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == ids_of(name, text), text


def test_a_long_word_is_cut_where_no_token_crosses(monkeypatch):
    monkeypatch.setattr(bpe, "LONG_WORD", 10)
    pairs, pick = bpe.BytePairs(tokenizer_file(BYTES)), random.Random(2)
    for _ in range(50):
        word = "".join(pick.choice("aeinrstqxzjvk中文é") for _ in range(300))
        assert pairs.encode(word) == ids_of(BYTES, word)


@pytest.mark.parametrize("name,keeps_spaces", [(BYTES, True), (WORDS, False)])
def test_memory_for_a_long_text_without_spaces_is_bounded(name, keeps_spaces):
    """24 MB of invented text: a process of its own must stay below 700 MB."""
    code = f"""
import resource, pyarrow as pa
from dropstream.llm.tokenize import library_encoder, tokenizer_file
text = "".join(f"someletters{{i}},withoutspaces.Andmore!" for i in range(650_000))[: 24 << 20]
ids, = library_encoder(tokenizer_file({name!r}), {keeps_spaces}).encode(pa.array([text]))
print(len(ids), resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024)
"""
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout.split()
    assert int(out[0]) > 5_000_000 and int(out[1]) < 700


def test_byte_pairs_equal_the_library_and_decode_to_the_text(spark):
    path = tokenizer_file(BYTES)
    texts = [*odd_texts(600), None, "", "same", "same", "long " * 9000]
    # A clashing extra column is ignored.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert sorted(rows) == sorted(bpe.encode(docs, path, decoded=True).collect())
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids_of(BYTES, text)
        assert row["decoded"] == text


def test_code_lengths_are_best_and_limited():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34])
    free = token_files.code_lengths(counts, 20)
    assert (free * counts).sum() == 220 and free[0] == 0  # 2+4+7+12+20+33+54+88, the tree of these counts
    short = token_files.code_lengths(counts, 4)
    assert short.max() == 4 and sum(2.0 ** -int(b) for b in short if b) <= 1
    assert token_files.code_lengths(np.array([0, 7])).tolist() == [0, 1]


def test_documents_coded_together_decode_alone_and_in_a_row():
    pick = np.random.default_rng(5)
    tokens = np.array([1, 64, 65, 700, 1, 128])
    ids = pick.zipf(1.4, tokens.sum()) % 3000
    lengths = token_files.code_lengths(np.bincount(ids))
    data, sizes, marks = token_files.pack_bits(ids, tokens, token_files.canonical_codes(lengths), lengths)
    decoder, lanes = token_files.Decoder(lengths), [1, 1, 2, 11, 1, 2]
    runs = np.concatenate([np.diff([*range(0, n, token_files.STRIDE), n]) for n in tokens])
    assert len(data) == sizes.sum() and decoder.decode(data, marks, runs).tolist() == ids.tolist()
    byte = lane = first = 0
    for n, size, k in zip(tokens, sizes, lanes):
        alone = decoder.decode(data[byte : byte + size], marks[lane : lane + k] - 8 * byte, runs[lane : lane + k])
        assert alone.tolist() == ids[first : first + n].tolist()
        byte, lane, first = byte + size, lane + k, first + n


def test_token_files_round_trip(spark):
    texts = [*odd_texts(300), None, "", "long text " * 4000]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)][::-1], "doc_id long, text string").repartition(4)
    path = run_dir(spark, "token-file-test")
    token_files.write(docs, path, tokenizer_file(WORDS), end_id=1)
    rows = sorted(token_files.read(spark, path).collect())
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == [*ids_of(WORDS, text), 1]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_plan_uses_each_length_exactly():
    pick = random.Random(1)
    demand = {}
    for _ in range(900):
        length = pick.randint(1, 99)
        demand[length] = demand.get(length, 0) + 1
    used, sequences = {}, 0
    for pattern, times in packing.plan(demand, 100):
        assert sum(k * n for k, n in pattern.items()) <= 100
        sequences += times
        for length, n in pattern.items():
            used[length] = used.get(length, 0) + n * times
    assert used == demand
    # No two pieces longer than half a sequence fit together.
    least = max(sum(k * n for k, n in demand.items()) / 100, sum(n for k, n in demand.items() if k > 50))
    assert sequences <= 1.03 * least + 1


def test_packed_pieces_hold_every_id_once(spark):
    texts = [*odd_texts(200), None, "", *["copy of a text"] * 30, "word " * 7000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack(docs, tokenizer_file(BYTES), room=64).collect()
    filled = {}
    for row in rows:
        filled.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        ids = np.array([*ids_of(BYTES, texts[row["doc_id"]]), 0], "<u4")
        piece = ids[row["start"] : row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(piece.tobytes()) and row["doc_tokens"] == len(ids)
    assert sum(r["length"] for r in rows) == sum(len(ids_of(BYTES, t)) + 1 for t in texts)
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = run_dir(spark, "token-file-test")
    assert packing.pack(docs, tokenizer_file(BYTES)).count() == 0
    assert bpe.encode(docs, tokenizer_file(BYTES)).count() == 0
    token_files.write(docs, path, tokenizer_file(WORDS), end_id=1)
    assert token_files.read(spark, path).count() == 0

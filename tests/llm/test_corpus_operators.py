"""Languages, toxicity, near-duplicates, pseudonyms and scores on small made-up rows."""

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dropstream.llm import language_id, ngram_trie, pseudonyms, simhash, syncmers, toxicity, vector_links

EMPTY = "doc_id long, text string"


def docs_of(spark, texts, columns="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), columns).repartition(3)


def root(parent, i):
    while parent[i] != i:
        i = parent[i]
    return i


# Invented languages: each has syllables of its own.
SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["ção", "nhe", "que"]}


def prose(pick, lang, words=30):
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    pick = random.Random(0)
    rows = [(i, prose(pick, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    labelled = spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    model = language_id.train(labelled)
    truth = {i: lang for i, lang in enumerate(list(SYLLABLES) * 10)}
    texts = {i: prose(pick, lang) for i, lang in truth.items()} | {100: None, 101: "", 102: "12 !!", 103: prose(pick, "bb", 90_000)}
    found = language_id.identify(spark.createDataFrame(list(texts.items()), EMPTY), model).collect()
    truth |= {100: "und", 101: "und", 102: "und", 103: "bb"}
    assert {r["doc_id"]: r["lang_pred"] for r in found} == truth
    assert all(0 <= r["score"] <= 1 for r in found)
    none = language_id.train(labelled.filter("false"))
    assert {r["lang_pred"] for r in language_id.identify(labelled, none).collect()} == {"und"}


def test_texts_in_unlearned_languages_are_dropped(spark):
    pick = random.Random(8)
    rows = [(i, prose(pick, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    others = ["Η γρήγορη καφέ αλεπού πηδάει πάνω από το σκυλί", "敏捷的棕色狐狸跳过了懒狗", "nopea ruskea kettu juoksee", "12 !!"]
    others += [others[0] * 2000]
    docs = spark.createDataFrame([*rows, *((100 + i, t, None) for i, t in enumerate(others))], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(90))


def test_toxic_texts_are_found_and_clean_ones_left(spark):
    pick = random.Random(1)
    # "grumblefoo" and its forms stand for insults; they are made up for the test.
    toxic = lambda: prose(pick, "aa") + " " + pick.choice(["Grumblefoo", "grumblefoos", "grumbler"]) + " " + prose(pick, "aa")
    texts = {i: toxic() if i % 4 == 0 else prose(pick, "aa") for i in range(400)}
    docs = spark.createDataFrame([*texts.items(), (1000, None), (1001, "")], EMPTY)
    labels = spark.createDataFrame([(i, i % 2, int(i % 4 == 0)) for i in range(0, 300)] + [(301, None, None)], "doc_id long, quality int, toxic int")
    model = toxicity.train(docs, labels, ["quality", "toxic"])
    found = {r["doc_id"]: r["toxic_score"] for r in toxicity.classify(docs, model).collect()}
    assert len(found) == 402
    assert all((score > 0.5) == (i < 1000 and i % 4 == 0) for i, score in found.items())
    assert toxicity.classify(docs, toxicity.train(docs, labels.filter("false"), ["quality", "toxic"])).filter("toxic_score > 0.5").count() == 0


def test_simhash_groups_equal_brute_force(spark):
    pick = random.Random(2)
    base = prose(pick, "bb", 300).split()
    near = []
    for _ in range(60):
        words = list(base)
        words[pick.randrange(300)] = "other"
        near.append(" ".join(words))
    texts = [*near, *near[:5], "", None, " \n", "One two", "one TWO", *(prose(pick, "cc", 8) for _ in range(100))]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    prints = np.array([found[i]["simhash"] for i in range(len(texts))], np.int64).view(np.uint64)
    assert prints.tolist() == [simhash.fingerprint(t) for t in texts]
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if int(prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((root(parent, i), root(parent, j)))
                parent[b] = a
    assert [found[i]["component_id"] for i in range(len(texts))] == [root(parent, i) for i in range(len(texts))]
    assert simhash.near_duplicates(spark.createDataFrame([], EMPTY)).count() == 0


def test_vectors_of_another_length_change_no_other_row(spark):
    links = lambda rows: {tuple(r) for r in vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    rows = [(i, [1.0, 0.001 * i, 0.5, 0.2]) for i in range(40)]
    alone = links(rows)
    assert all(n == 39 and component == 0 for _, n, component in alone)
    malformed = [(100 + i, [1.0] * (5 + i % 2)) for i in range(30)]
    assert links([*malformed, *rows]) == alone | {(i, 0, i) for i, _ in malformed}


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    points = np.vstack([centres + 0.05 * draw.normal(size=(40, 16)) for _ in range(6)] + [draw.normal(size=(100, 16))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [None] * 16), (904, [1.0])]
    found = {r["vec_id"]: r for r in vector_links.linked_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")).collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    got = np.array([found[i]["n_links"] for i in range(len(points))])
    assert (got <= linked.sum(1)).all() and got.sum() >= 0.95 * linked.sum()
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i, _ in odd)
    assert vector_links.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_anchors_are_closed_syncmers_and_survive_moves(spark):
    pick = random.Random(4)
    passage = prose(pick, "aa", 60)
    rows = spark.createDataFrame([(passage, prose(pick, "cc", 40) + " " + passage)], "a string, b string")
    a, b, hashes = rows.select(
        syncmers.anchors(F.col("a")), syncmers.anchors(F.col("b")), F.transform(F.split("a", ""), lambda c: F.xxhash64(c))
    ).first()
    reach = syncmers.WINDOW - 1
    closed = [i for i in range(len(passage) - reach) if min(hashes[i], hashes[i + reach]) == min(hashes[i : i + reach + 1])]
    assert len(a) == len(closed) and set(a) <= set(b)


@pytest.mark.parametrize("window", [4, 7, syncmers.WINDOW])
def test_anchors_stand_where_an_end_of_the_run_is_smallest(spark, window):
    """Also with equal hashes, around the length from which texts count as long, and without any text."""
    pick = random.Random(6)
    texts = ["".join(pick.choices(letters, k=n)) for letters in ("a", "ab", "abcdefgh é") for n in (4 * window + 1, 4 * window + 2, 300)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        syncmers.placed_anchors(F.col("text"), window).alias("found"), F.transform(F.split("text", ""), lambda c: F.xxhash64(c)).alias("hashes")
    )
    for r in rows.collect():
        runs = [r["hashes"][i : i + window] for i in range(len(r["hashes"]) - window + 1)]
        assert [a >> 32 for a in r["found"]] == [i for i, run in enumerate(runs) if min(run[0], run[-1]) == min(run)]
    short = spark.createDataFrame([("b" * (4 * window),), ("b",), ("",), (None,)], "text string").select(
        F.size(syncmers.anchors(F.col("text"), window)), F.size(syncmers.placed_anchors(F.col("text"), window, F.lit(False)))
    )
    assert [tuple(r) for r in short.collect()] == [(4 * window, 3 * window + 1), (1, 0), (1, 0), (1, 0)]


def test_anchors_of_an_edited_text_are_those_of_the_whole(spark):
    pick = random.Random(3)
    parts = ["ka", "lo ", " ", "\n\n", "é", "mi. ", "x"]
    rows = [("".join(pick.choices(parts, k=n)), pick.randint(0, n), "".join(pick.choices(parts, k=m))) for n in (0, 3, 20, 60, 300) for m in (0, 1, 9, 80) for _ in range(8)]
    kept = F.substring("text", F.lit(1), F.col("n"))
    pairs = spark.createDataFrame(rows, "text string, n int, new string").select(
        syncmers.edited_anchors(syncmers.placed_anchors(syncmers.plain(F.col("text"))), kept, F.col("new")).alias("found"),
        syncmers.anchors(F.concat(kept, "new")).alias("wanted"),
    )
    assert all(r["found"] == r["wanted"] for r in pairs.collect())


def test_white_space_of_an_edited_text_is_looked_at_once(spark):
    """Once in the kept text, however often its length is needed, and once around the edit; also for texts that are null."""
    found = syncmers.edited_anchors(F.col("own"), F.col("kept"), F.col("new"))
    assert str(found).count("regexp_replace") == 2
    rows = spark.createDataFrame([([], None, "new"), ([], "", ""), ([], None, None)], "own array<long>, kept string, new string")
    wanted = syncmers.anchors(F.concat(F.coalesce("kept", F.lit("")), "new"))
    assert all(r["found"] == r["wanted"] for r in rows.select(found.alias("found"), wanted.alias("wanted")).collect())


def test_edits_take_the_beginning_of_the_next_document(spark):
    pick = random.Random(5)
    texts = [prose(pick, "bb", n) for n in (50, 3, 400, 20)] + ["", None, "é" * 9, "same text", "same text"]
    found = {r["doc_id"]: r for r in syncmers.compare_edits(docs_of(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited"] == text[: len(text) - cut] + after[:cut]
    assert found[2]["near_edited"] > 0.5 > found[2]["near_next"]
    assert found[7]["near_next"] == 1 and found[7]["fingerprint"] == found[8]["fingerprint"]
    assert syncmers.compare_edits(spark.createDataFrame([], EMPTY)).count() == 0


def test_edits_leave_anchors_in_short_texts_and_without_spaces(spark):
    pick = random.Random(9)
    short = [" ".join(pick.choices("a red fox runs over old stones near quiet water".split(), k=n)) for n in range(3, 16)]
    unspaced = ["".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(n)) for n in (12, 40, 60, 3000)]
    unspaced += [prose(pick, "aa", 200).replace(" ", "")]
    # Each text is followed by one that has nothing in common with it.
    texts = [t for text in short + unspaced for t in (text, "Ω" * len(text))]
    found = {r["doc_id"]: r for r in syncmers.compare_edits(docs_of(spark, texts)).collect()}
    assert all(found[i]["near_edited"] > 0.2 > found[i]["near_next"] for i in range(0, len(texts), 2))


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])


def test_pseudonyms_keep_formats_and_links(spark):
    # All values are made up for the test.
    texts = [
        "card 4111111111111111, again 4111 1111 1111 1111.", "mail jo.doe@mail.example.com or 10.20.30.40",
        "born 1984-02-29, not 1985-02-29", "call +1 (212) 555-0187", "none: version 3.0 of 2024", None, "", "ssn 078-05-1120",
        "card 4111111111111111",
    ]
    # A clashing extra column is replaced.
    rows = docs_of(spark, texts).withColumn("n_replaced", F.lit("x"))
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymise(rows, "key").collect()}
    assert [found[i]["n_replaced"] for i in range(9)] == [2, 2, 1, 1, 0, 0, 0, 1, 1]
    assert [found[i]["text"] for i in (4, 5, 6)] == texts[4:7]
    card = found[8]["text"].split()[1]
    assert card != "4111111111111111" and luhn(card) % 10 == 0
    spaced = " ".join(card[i : i + 4] for i in range(0, 16, 4))
    assert found[0]["text"] == f"card {card}, again {spaced}."
    assert "1985-02-29" in found[2]["text"] and "1984-02-29" not in found[2]["text"]
    assert "jo.doe" not in found[1]["text"] and "10.20.30.40" not in found[1]["text"]
    assert found[3]["text"].startswith("call +1 (") and "555-0187" not in found[3]["text"]


def test_phone_numbers_end_before_what_follows(spark):
    # All values are made up for the test.
    phones = ["+1 (826) 555-4081", "+44 20 7946 0958", "+33 1 99 00 12 34", "+49 30 1234567", "(826) 555-4081"]
    after = ["190.137.223.204", "1984-02-29", "42", "2024", "x"]
    texts = [f"{p} {a}" for p in phones for a in after] + phones + after
    found = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(docs_of(spark, texts), "key").collect()}
    alone = {t: found[i] for i, t in enumerate(texts)}
    assert all(alone[v] != v for v in [*phones, *after[:2]]) and all(alone[v] == v for v in after[2:])
    assert all(alone[f"{p} {a}"] == f"{alone[p]} {alone[a]}" for p in phones for a in after)


def test_odd_values_are_replaced_whole_or_left_alone(spark):
    # All values are made up for the test.
    texts = [
        "a@" + "b." * 100_000 + "c", "key " + "0123456789abcdef" * 17 + " end", "at 1740787200123 ms, isbn 9780306406157",
        "+12125550187", "+1 212 555 0187", "+358401234567", "+358 40 123 4567", "key " + "A0B1" * 9,
    ]
    rows = docs_of(spark, texts).withColumn("_rebuilt", F.lit("kept"))
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymise(rows, "key").collect()}
    assert all(r["_rebuilt"] == "kept" for r in found.values())
    text = [found[i]["text"] for i in range(len(texts))]
    assert text[0].endswith("@example.invalid") and len(text[0]) < 40
    assert len(text[1]) == len(texts[1]) and "0123456789abcdef" not in text[1] and text[1].endswith(" end")
    assert text[2] == texts[2] and found[2]["n_replaced"] == 0
    assert text[3] != texts[3] and text[3].startswith("+1") and text[4].replace(" ", "") == text[3]
    assert text[5] != texts[5] and text[5].startswith("+358") and text[6].replace(" ", "") == text[5]
    assert text[7] != texts[7] and text[7] == text[7].replace("key", "KEY").upper().replace("KEY", "key")


def test_digit_permutation_is_one_to_one(spark):
    moved = spark.range(1000).select(pseudonyms.permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "key", "test").alias("m"))
    assert moved.distinct().count() == 1000 and moved.filter("m rlike '^[0-9]{3}$'").count() == 1000


def test_scores_by_single_words_and_pairs(spark):
    pick = random.Random(6)
    texts = [*(" ".join(pick.choices(["red Fox", "blue sky", "old oak"], k=20)) for _ in range(80)), None, "", "unseen words"]
    held = lambda i: i % 5 == 0
    docs = docs_of(spark, texts)
    found = {r["doc_id"]: r for r in ngram_trie.score(docs, F.col("doc_id") % 5 == 0).collect()}
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if not held(i) for w in t)
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert found[i]["train_tokens"] == total
    assert all(found[i]["score"] > found[i]["base_score"] for i in range(80))
    assert ngram_trie.score(spark.createDataFrame([], EMPTY), F.lit(False)).count() == 0


def test_split_contexts_score_like_others(spark, monkeypatch):
    pick = random.Random(10)
    # "same" nearly always has one successor; the held-out texts give it others.
    texts = [" ".join(pick.choices(["same old", "blue sky", "red fox", "one two"], k=20)) for _ in range(80)]
    texts = [t + (" same fox same two same sky same red" if i % 5 == 0 else "") for i, t in enumerate(texts)]
    docs, held = docs_of(spark, texts), F.col("doc_id") % 5 == 0
    whole = {r["doc_id"]: r for r in ngram_trie.score(docs, held).collect()}
    monkeypatch.setattr(ngram_trie, "CROWDED", 20)
    split = {r["doc_id"]: r for r in ngram_trie.score(docs, held).collect()}
    # Probabilities are rounded to 16 bits.
    assert all(split[i]["score"] == pytest.approx(whole[i]["score"], abs=4e-4 * whole[i]["n_tokens"]) for i in whole)
    assert any(split[i]["score"] != whole[i]["score"] for i in whole)


def test_a_crowded_beginning_is_split_too(spark, monkeypatch):
    split, keys = [], ngram_trie._class_keys
    monkeypatch.setattr(ngram_trie, "_class_keys", lambda crowded: split.extend(crowded.tolist()) or keys(crowded))
    monkeypatch.setattr(ngram_trie, "CROWDED", 20)
    ngram_trie.score(docs_of(spark, [f"word{i}" for i in range(40)]), F.lit(False))
    assert split == [ngram_trie.BEGIN]


def test_trie_finds_what_it_holds_and_nothing_else(tmp_path):
    draw = np.random.default_rng(7)
    pairs = np.unique(draw.integers(0, 50, 900).astype(np.uint64) << np.uint64(32) | draw.integers(0, 1 << 32, 900).astype(np.uint64))
    kept, others = pairs[::2], pairs[1::2]
    trie = ngram_trie.PairTrie(kept, np.full(len(kept), 3), {}, str(tmp_path))
    assert (trie.ask(kept)[0] != 65535).all() and (trie.ask(others)[0] == 65535).all()


def test_files_of_text_blocks_hold_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_trie, "BLOCK_BYTES", 300)
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20).alias("text")).coalesce(1)
    blocks = ngram_trie._blocks(docs, "doc_id", "text", F.lit(False))
    held = blocks.groupBy(F.input_file_name()).agg(F.count("*").alias("blocks"), F.sum(F.size("ids")).alias("rows")).collect()
    assert len(held) > 5 and max(r["blocks"] for r in held) <= 2
    assert sum(r["rows"] for r in held) == 60

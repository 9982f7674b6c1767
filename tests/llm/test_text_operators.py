"""Operators on texts against plain Python versions, on small rows with odd cases among them."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenfold.llm import bin_packing, interpolated_lm, minhash_dedup, personal_data, quality_rules, rans_tokens, source_mixing, toxicity
from lumenfold.llm.tokenizing import tokenizer_json

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "a b c d", "x " * 3000, "é　è  ü", "Same text here for two rows now", "Same text here for two rows now"]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice("lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()) + str(draw.randrange(40)) for _ in range(n))


def chain(seed, n):
    """Words that mostly follow from the word before."""
    draw, at, words = random.Random(seed), seed % 50, []
    for _ in range(n):
        at = (3 * at + 1) % 50 if draw.random() < 0.8 else draw.randrange(50)
        words.append(f"w{at}")
    return " ".join(words)


def test_repetition_signals_equal_a_plain_count(spark, documents):
    draw = random.Random(4)
    texts = ODD + [" ".join(draw.choice("abc") for _ in range(draw.randrange(60))) for _ in range(60)] + ["a b\n c\na b\na b\n\n\n"]
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(spark, documents(texts), spark.createDataFrame([], "doc_id long")).select("doc.doc_id", "*").drop("doc").collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = collections.defaultdict(list)
        for k in range(len(words) - 7):
            windows[tuple(words[k : k + 8])].append(k)
        covered = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(words), sum(map(len, words)))
        assert (got[i]["n_repeat_words"], got[i]["n_dup_lines"]) == (len(covered), len(lines) - len(set(lines)))


def test_quality_ratio_separates_trusted_style(spark, documents):
    texts = [prose(i, 80) for i in range(40)] + [" ".join(f"{w[:4]}***" for w in prose(i, 80).split()) for i in range(20)]
    trusted = spark.createDataFrame([(i,) for i in range(30)], "doc_id long")
    kept = {r["doc_id"] for r in quality_rules.judge_documents(spark, documents(texts), trusted).where("kept").select("doc.doc_id").collect()}
    assert kept == set(range(40))


def test_mix_meets_targets_and_repeats_whole_documents(spark, documents):
    texts = [prose(i, 1 + i % 50) for i in range(300)] + [None, ""]
    sources = [("a", "b", None)[min(i % 7, 2)] for i in range(302)]
    docs = documents(texts, source=sources)
    rows = source_mixing.take_words(spark, docs).collect()
    assert len(rows) == 302 and sorted(map(tuple, rows), key=str) == sorted(map(tuple, source_mixing.take_words(spark, docs).collect()), key=str)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert all(r["taken"] <= 3 * r["size"] for r in own)
        assert own[0]["target"] <= 3 * own[0]["source_size"]
    assert abs(sum({r["source"]: r["target"] for r in rows}.values()) - sum(r["size"] for r in rows)) < 1e-6
    mixed = source_mixing.mixed_documents(spark, docs)
    assert mixed.columns == docs.columns
    expected = {(r["doc_id"], texts[r["doc_id"]]): math.floor(r["taken"] / r["size"] + 0.5) for r in rows if 2 * r["taken"] >= r["size"] > 0}
    assert any(r["taken"] % r["size"] for r in rows if r["size"])
    assert collections.Counter((r["doc_id"], r["text"]) for r in mixed.collect()) == expected


def test_language_model_counts_and_probabilities(spark, documents):
    texts = ODD + [chain(i, 60) for i in range(120)]
    held = {i for i in range(len(texts)) if i % 10 == 3}
    got = {r["doc_id"]: r for r in interpolated_lm.score_documents(spark, documents(texts), F.col("doc_id") % 10 != 3).collect()}
    tokens = [[*WORD.findall((t or "").lower()), None] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if i not in held for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (got[i]["held_out"], got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (i in held, len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0
    assert sum(got[i]["score"] for i in held) > sum(got[i]["base_score"] for i in held)


def test_pairs_are_counted_after_rare_contexts_of_a_large_table(spark, documents):
    texts = [chain(i, 300) for i in range(200)] + [f"seldom{i // 3} follower{i // 3}" for i in range(90)]
    counted, total, _ = interpolated_lm.count_tokens(spark, documents(texts), F.lit(True))
    tokens = [[None, *t.split(), None] for t in texts]
    pairs = collections.Counter(p for t in tokens for p in zip(t, t[1:]))
    assert total > 60_000
    for row in counted.collect():
        own = tokens[row["doc_id"]]
        assert interpolated_lm._unpack(row["pairs"]).tolist() == [pairs[p] for p in zip(own, own[1:])]


def test_token_blocks_give_back_every_id(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    texts = [*ODD, "it's <|endoftext|> we'll\n\n  go.", *[prose(i, 200) for i in range(30)]]
    rans_tokens.write_tokens(spark, documents(texts), "byte_bpe_50k.json", 2, str(tmp_path / "tokens"))
    plain, start = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json")), 0
    for row in sorted(rans_tokens.read_tokens(spark, str(tmp_path / "tokens")).collect()):
        ids = [*plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_damaged_token_block_is_refused():
    ids = np.arange(5000) % 70
    table = rans_tokens.frequency_table(np.bincount(ids, minlength=70))
    payload = bytearray(rans_tokens.encode_block(ids, table))
    payload[-9] ^= 1
    with pytest.raises(ValueError):
        rans_tokens.decode_block(bytes(payload), table, np.repeat(np.arange(70), table.astype(int)))


def test_near_duplicates_equal_brute_force(spark, documents):
    texts = list(ODD)
    for i in range(25):
        words = prose(i, 60).split()
        for edits in range(4):
            texts.append(" ".join([*words[: 60 - edits], *(f"new{i}{edits}{k}" for k in range(edits))]))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in range(len(root))):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in minhash_dedup.near_duplicates(spark, documents(texts)).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_packing_is_gapless_and_tight(spark, documents):
    texts = [*ODD, *[prose(i, random.Random(i).randrange(1, 900)) for i in range(200)]]
    rows = bin_packing.pack_documents(spark, documents(texts), "word_bpe_49k.json", 0).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows["offset"] == rows.groupby("sequence_id")["length"].cumsum() - rows["length"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 2048
    assert rows["sequence_id"].nunique() <= math.ceil(rows["length"].sum() / 2048) + 1
    assert set(rows["doc_id"]) == set(range(len(texts)))


def test_thousands_of_empty_texts_share_sequences(spark, documents):
    rows = bin_packing.pack_documents(spark, documents([None, ""] * 2500), "word_bpe_49k.json", 0).toPandas()
    assert len(rows) == 5000 and (rows["length"] == 1).all()
    assert rows["sequence_id"].nunique() == 3 and not rows.duplicated(["sequence_id", "offset"]).any()


def test_a_rare_best_filling_is_found():
    left = np.zeros(2049, int)
    left[60:200:6] = 1
    left[201] = 1
    sums = {0}
    for n in np.flatnonzero(left).tolist():
        sums |= {s + n for s in sums}
    assert sum(bin_packing.complete(1501, left)) == max(s for s in sums if s <= 1501) == 1500


def test_fixed_patterns_equal_plain_expressions():
    draw = random.Random(1)
    plain = {
        "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
    }
    for letters in ("a@.-b1", "12.3 4-", "+1( )2.3-4"):
        for _ in range(4000):
            text = "".join(draw.choice(letters) for _ in range(draw.randrange(28)))
            spans = personal_data.pattern_spans(text)
            expected = [(m.start(), m.end(), "email") for m in plain["email"].finditer(text)]
            expected += [(m.start(), m.end(), "ip") for m in plain["ip"].finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
            expected += [(m.start(), m.end(), "phone") for m in plain["phone"].finditer(text) if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
            assert sorted(s for s in spans if s[2] != "card") == sorted(expected), text


def test_personal_data_is_found_and_redacted(spark, documents):
    # Invented addresses, numbers and keys.
    texts = ["mail jo.doe@mail.example.com now", "call +1 (555) 010-9999", "card 4111 1111 1111 1111.", "see page 12.", None, ""] * 5
    texts += [f"the password={hashlib.md5(str(i).encode()).hexdigest()} leaked" for i in range(10)]
    spans = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in personal_data.find_personal_data(documents(texts)).collect()}
    assert [spans[i] for i in range(6)] == [["email"], ["phone"], ["card"], [], [], []]
    assert all(spans[i] == ["secret"] for i in range(30, 40))
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact_documents(documents(texts)).collect()}
    assert redacted[0] == "mail <EMAIL> now" and redacted[3] == texts[3] and redacted[4] is None


def test_names_streets_and_passwords_of_letters_are_found(spark, documents):
    # Invented persons, addresses and passwords.
    personal = {
        "yesterday Anna Kowalski-Brandt came by": "Anna Kowalski-Brandt",
        "we met Dr. Quillfeather there": "Quillfeather",
        "she moved to 14 Larkspur Street last year": "14 Larkspur Street",
        "er wohnt Lindenblütenstraße 7 im Hof": "Lindenblütenstraße 7",
        "il habite 3 rue de la Clairière depuis": "3 rue de la Clairière",
        "the password: correcthorse was shared": "correcthorse",
        "my password is swordfish, he said": "swordfish",
    }
    plain = ["the password is required here", "In Paris it rained", "The Apache License applies", "Das Haus am Abend", "no names at all"]
    texts = [*personal, *plain] * 5
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(documents(texts)).collect()}
    got = {t: [t[s["start"] : s["end"]] for s in found[i] if s["kind"] == "secret"] for i, t in enumerate(texts)}
    assert got == {t: [s] for t, s in personal.items()} | {t: [] for t in plain}


def test_toxicity_on_held_out_texts(spark, documents):
    texts = [prose(i, 40) + (" you stupid pathetic moron" if i % 4 == 0 else "") for i in range(240)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, label int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(spark, documents(texts), labels).collect()}
    assert all(got[i]["predicted"] == int(i % 4 == 0) for i in range(160, 240))
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[240]["score"] == got[241]["score"]


def test_empty_tables_give_empty_results(spark, documents, tmp_path):
    empty = documents([], source=[])
    labels = spark.createDataFrame([], "doc_id long, label int")
    results = [
        quality_rules.judge_documents(spark, empty, labels),
        source_mixing.mixed_documents(spark, empty),
        interpolated_lm.score_documents(spark, empty, F.lit(True)),
        minhash_dedup.near_duplicates(spark, empty),
        bin_packing.pack_documents(spark, empty, "word_bpe_49k.json", 0),
        personal_data.find_personal_data(empty),
        toxicity.score_toxicity(spark, empty, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    rans_tokens.write_tokens(spark, empty, "byte_bpe_50k.json", 2, os.path.join(tmp_path, "tokens"))
    assert rans_tokens.read_tokens(spark, os.path.join(tmp_path, "tokens")).count() == 0

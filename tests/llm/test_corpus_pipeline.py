"""Stages of the corpus pipeline on rows whose ids repeat or are missing; the texts are made up for the tests."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from lumenfold.llm import bin_packing
from lumenfold.llm.tokenizing import tokenizer_json


def letters(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(n))


def test_every_distinct_document_passes_once(spark):
    rows = [(i, letters(i, 60), "web") for i in range(12)]
    rows += [rows[5]] * 3 + [(None, letters(20, 60), "web")] * 2 + [(None, letters(21, 60), "web"), (7, letters(22, 60), "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = sorted(set(rows), key=str)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.redact_personal_data, corpus_pipeline.mix_sources):
        docs = stage(spark, docs, "")
        assert sorted(((r["doc_id"], " ".join(r["text"].split()), r["source"]) for r in docs.collect()), key=str) == expected


def test_copies_that_share_four_fifths_of_their_shingles_are_dropped(spark):
    rows = []
    for i in range(10):
        words = letters(i, 104).split()  # 100 shingles; 10 new words at the end leave 90 of 110 shared
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:94] + letters(100 + i, 10).split()))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == list(range(0, 20, 2))


def test_the_smallest_id_of_near_copies_stays(spark):
    text = letters(1, 200)
    docs = spark.createDataFrame([(None, text), (9, text + " more"), (4, text), (6, text + " words")], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [4]


def test_all_stages_from_documents_to_token_ids(spark, tmp_path):
    # Made-up corpus: plain sentences in two sources, junk, copies, an address to redact, odd rows and one long text.
    draw = random.Random(6)
    vocabulary = [f"{a}{b}" for a in ("lor", "dol", "sed", "ut", "mag", "ven") for b in ("em", "ore", "is", "an", "ibus", "a")]

    def prose(n):
        return " ".join(draw.choice(vocabulary) for _ in range(n)) + "."

    texts = [prose(draw.randrange(30, 120)) for _ in range(120)]
    texts += [texts[0], texts[0] + " end", "", None, "## $$ %% " * 40, "buy now " * 200, prose(60) + " mail jane.doe@example.org today", prose(6000)]
    rows = [(i, t, "en", "web" if i % 3 else None, len(t or "")) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path))
    sequences = {r.sequence_id: r.ids for r in bin_packing.read_sequences(packed).collect()}
    pieces = packed.orderBy("row", "piece").collect()
    assert max(map(len, sequences.values())) <= 2048
    assert sum(map(len, sequences.values())) == sum(p.length for p in pieces)

    tokenizer = Tokenizer.from_str(tokenizer_json("word_bpe_49k.json"))
    whole = {}
    for p in pieces:
        ids = sequences[p.sequence_id][p.offset : p.offset + p.length]
        assert np.array(ids, "<i4").tobytes() == p.ids
        whole[p.row] = (p.doc_id, whole.get(p.row, (None, []))[1] + ids)
    kept = {doc_id for doc_id, _ in whole.values()}
    junk = {121, 122, 123, 124, 125}
    assert not kept & junk and len(kept & {0, 120}) <= 1 and len(kept) > 40
    for doc_id, ids in whole.values():
        assert ids[-1] == 0
        if doc_id != 126:
            assert ids[:-1] == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        else:
            assert "jane.doe" not in tokenizer.decode(ids[:-1])

"""Operators that compare documents with each other, against brute force on small inputs."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linksign.llm import bpe, hamming_search, jobs, language_model, licenses, near_dedup, packing, repeated_text, suffixes
from linksign.llm.blocks import Block
from tests.conftest import tables
from tests.llm.odd import no_documents, odd_documents


def texts_of(spark, scale):
    rows = spark.read.parquet(tables(scale) + "/documents.parquet").select("doc_id", "text").collect()
    return {row.doc_id: row.text for row in rows}


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicates_against_all_pairs(spark, scale):
    sets = {i: shingles(t) for i, t in texts_of(spark, scale).items()}
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    holders = {}
    for i, own in sets.items():
        for s in own:
            holders.setdefault(s, []).append(i)
    for a, b in {pair for ids in holders.values() for pair in combinations(sorted(ids), 2)}:
        shared = len(sets[a] & sets[b])
        if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((root(a), root(b)))
            least[high] = low
    for row in jobs.near_duplicate_groups(spark, tables(scale)).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), root(row.doc_id))
        assert row.kept == (row.doc_id == row.component_id)


def test_groups_that_share_bands_but_not_their_least_document(spark):
    # A chain: each text is close to the next one only, so no centre reaches all.
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[12 * i : 12 * i + 200])) for i in range(12)] + [(99, "something else entirely here now")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {**dict.fromkeys(range(12), 0), 99: 99}


@pytest.mark.parametrize("crowded", [2_048, 1])
def test_repeated_passages_against_every_string(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    texts = {i: (t or "").encode() for i, t in texts_of(spark, "sf0.001").items()}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    rows = jobs.repeated_passages(spark, tables("sf0.001")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert tuple(row)[1:] == (len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())


def test_suffix_order_equals_plain_sorting():
    rng = random.Random(4)
    for _ in range(300):
        raw = bytes(rng.choice(b"aab\x01c") for _ in range(rng.randrange(1, 80)))
        text = np.frombuffer(raw, np.uint8)
        wanted = np.array([rng.random() < 0.6 for _ in raw])
        order = suffixes.sorted_suffixes(text, wanted, len(raw)).tolist()
        # the end of the text sorts after everything else
        assert order == sorted(np.flatnonzero(wanted).tolist(), key=lambda i: raw[i:] + b"\xff"), raw


def test_nearest_codes_against_all_distances(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 64))
    vectors[100:160] = vectors[0]  # a group of equal codes
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(800, None), (801, [1.0])]
    df = spark.createDataFrame(rows, "id long, vector array<double>").select("id", hamming_search.sign_code("vector").alias("code"))
    found = {}
    for row in hamming_search.nearest_codes(df, df.where("id % 50 = 0"), 7).orderBy("rank").collect():
        found.setdefault(row.query_id, []).append((row.distance, row.neighbour_id))
    bits = vectors > 0
    for q in range(0, 700, 50):
        apart = sorted((int((bits[q] != bits[i]).sum()), i) for i in range(700) if i != q)
        assert found.pop(q) == apart[:7]
    assert not found


def test_packing_loses_nothing(spark):
    pieces = jobs.packed_sequences(spark, tables("sf0.001")).collect()
    coder = bpe.Codec(bpe.default_vocabulary())
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc, text in texts_of(spark, "sf0.001").items():
        ids, at = coder.encode((text or "").encode()) + np.uint32(2).tobytes(), 0
        own = sorted(by_doc.pop(doc), key=lambda p: p.piece)
        for k, p in enumerate(own):
            assert (p.piece, p.start) == (k, at) and p.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + p.length)])
            assert p.length == 1024 or k == 0
            at += p.length
        assert 4 * at == len(ids)
    assert not by_doc
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024
    assert len(by_sequence) <= sum(p.length for p in pieces) / 1024 * 1.02 + 1


def test_local_search_needs_no_more_bins_and_sometimes_fewer():
    rng, fewer = np.random.default_rng(0), 0
    for _ in range(200):
        lengths = rng.integers(20, 60, 40)
        bins = packing.pack(lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(40)) and max(lengths[b].sum() for b in bins) <= 100
        greedy = len(packing._best_fit(lengths, 100))
        assert len(bins) <= greedy
        fewer += len(bins) < greedy
    assert fewer


def test_a_full_cell_of_mid_length_documents_is_packed_tightly():
    lengths = np.random.default_rng(3).integers(200, 601, packing.CELL_TEXTS)
    bins = packing.pack(lengths)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths))) and max(lengths[b].sum() for b in bins) <= 1024
    assert len(bins) <= 1.003 * lengths.sum() / 1024


def test_licenses(spark):
    # invented notices
    texts = {
        "Released UNDER the\n MIT  License. And under the mit license!": (10, 2, 1, 6, "mit", "mit"),
        "Licensed under the Apache License, Version 2.0.": (8, 1, 3, 3, "apache-2", "apache-2"),
        "--CC BY-NC 4.0": (5, 1, 0, 0, "cc-by-nc", "cc-by-nc"),
        "licensed under the GNU General Public License, version 3.": (9, 0, None, None, "", "gpl-3"),
        "accc by nc under the mit licenses": (7, 0, None, None, "", ""),
        "SPDX-License-Identifier: MPL-2.0 é": (7, 0, None, None, "", "mpl-2"),
        "": (0, 0, None, None, "", ""),
        " .. ": (0, 0, None, None, "", ""),
        None: (0, 0, None, None, "", ""),
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in licenses.scan_licenses(df, key="text").collect():
        got = (row.n_words, row.n_phrases, row.first_word, row.last_word, ",".join(row.phrase_labels), ",".join(row.labels))
        assert got == texts[row.text], row.text


def test_licenses_named_without_the_word_license(spark):
    # invented notices
    texts = {
        "Distributed under the GPL v3.": "gpl-3",
        "Released under BSD 3-Clause": "bsd-3-clause",
        "Available under the terms of the Berkeley Software Distribution": "bsd",
        "SPDX-License-Identifier: PSF-2.0": "python-2",
        "Under the terms of the PSF license": "python-2",
        "License: PSF": "python-2",
        "the PSF license": "python-2",
        "Offered with care": "",
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = licenses.scan_licenses(df, key="text").collect()
    assert {r.text: ",".join(r.labels) for r in found} == texts


def test_licenses_known_by_their_texts(spark):
    # invented notices around sentences that the licences prescribe
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in it": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:": "bsd",
        "Neither the name of Some Company nor the names of its contributors may be used to endorse or promote products "
        "derived from this software": "bsd-3-clause",
        "redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or any later one": "gpl-3",
        "Licensed under GPLv3": "gpl-3",
        "Licensed under the LGPLv2.1": "lgpl-2.1",
        "Creative Commons Attribution-ShareAlike 4.0 License": "cc-by-sa",
        "see https://creativecommons.org/licenses/by-nc-sa/3.0/": "cc-by-nc-sa",
        "the board has hereby granted free use of the hall": "",
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = licenses.scan_licenses(df, key="text").collect()
    assert {r.text: ",".join(r.labels) for r in found} == texts


def test_every_license_text_holds_its_keyword():
    for label, keyword, pattern in licenses.TEXTS:
        assert all(" " + keyword in " " + way for way in ways(pattern)), (label, keyword)


def test_covered_detections_against_all_pairs(spark):
    draw = np.random.default_rng(5)
    rows = []
    for n in (0, 1, 40, 300):
        starts = draw.integers(0, 60, n)
        rows.append([(str(i), int(draw.integers(1, 4)), 1.0, int(a), int(a + draw.integers(1, 9))) for i, a in enumerate(starts)])
    kind = "array<struct<label:string,priority:int,confidence:double,start:int,stop:int>>"
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], f"id int, found {kind}")

    def covers(a, b):
        return a[3] <= b[3] and a[4] >= b[4] and (a[1] > b[1] or a[1] == b[1] and a[4] - a[3] > b[4] - b[3])

    for row in df.select("id", licenses._uncovered(F.col("found"), kind, 3).alias("kept")).collect():
        want = [d for d in rows[row.id] if not any(covers(a, d) for a in rows[row.id])]
        assert sorted(map(tuple, row.kept)) == sorted(want)


def ways(pattern):
    """All strings that a pattern of alternatives and optional parts matches."""
    part = re.search(r"\(\?:([^()]*)\)(\??)", pattern) or re.search(r"([^()|])(\?)", pattern)
    if not part:
        return {pattern}
    options = part[1].split("|") + [""] * bool(part[2])
    return {way for o in options for way in ways(pattern[: part.start()] + o + pattern[part.end() :])}


def test_every_way_to_write_a_license_holds_a_keyword():
    for label, keywords, name in licenses.LICENSES:
        for way in ways(name):
            assert any(" " + k in " " + way for k in keywords.split("|")), (label, way)


def test_language_model_is_a_distribution_and_beats_word_counts(spark):
    docs = spark.read.parquet(tables("sf0.01") + "/documents.parquet")
    found = jobs.language_model_scores(spark, tables("sf0.01")).where("held_out")
    base, score, known = found.agg(F.sum("base_score"), F.sum("score"), F.min("n_known")).first()
    assert score > base and known >= 1 and docs.count() > 0
    # Softmaxes over any weights sum to one for every context.
    rng = np.random.default_rng(1)
    weights = language_model.Weights.of(rng.normal(size=language_model.SIZE).astype(np.float32))
    text = np.frombuffer(b"one two three four", np.uint8)
    rows = language_model._features(*language_model.tokens_of(Block(0, 1, text, np.array([0, len(text)]))))
    assert np.allclose(language_model._softmax(weights.classes, rows).sum(1), 1, atol=1e-5)


def test_context_tells_words_of_one_group_apart(spark):
    # Both words begin and end alike, so only their hashes differ.
    others = " ".join(f"w{i}" for i in range(600))
    docs = spark.range(0, 2_000, 1, 1).select(F.lit("one abxcd two abycd " * 20 + others).alias("text"))
    model = language_model.fit_language_model(docs)
    texts = ["one abxcd", "two abycd", "one abycd", "two abxcd"]
    found = language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    score = {texts[r.doc_id]: r.score for r in found.collect()}
    assert score["one abxcd"] + score["two abycd"] > score["one abycd"] + score["two abxcd"] + 1


def test_base_score_by_hand(spark):
    docs = spark.createDataFrame([(1, "A b a"), (2, None)], "doc_id long, text string")
    other = spark.createDataFrame([(3, "a c"), (4, "")], "doc_id long, text string")
    model = language_model.fit_language_model(docs)
    assert (model.tokens, model.words) == (5, 3)  # a, b and the end token
    rows = {r.doc_id: r for r in language_model.score_texts(other, model).collect()}
    parts = np.log10((np.array([2, 0, 2]) + 0.5) / (5 + 0.5 * 4))
    assert (rows[3].n_tokens, rows[3].n_known) == (3, 2) and np.isclose(rows[3].base_score, parts.sum())
    assert (rows[4].n_tokens, rows[4].n_known) == (1, 1) and np.isclose(rows[4].base_score, parts[2])


def test_odd_and_empty_tables(spark):
    vocabulary = bpe.default_vocabulary()
    odd, none = odd_documents(spark), no_documents(spark)
    n = odd.count()
    assert near_dedup.near_duplicates(odd).count() == n and near_dedup.near_duplicates(none).count() == 0
    assert repeated_text.removal_digest(odd).count() == n and repeated_text.removal_digest(none).count() == 0
    assert licenses.scan_licenses(odd).count() == n and licenses.scan_licenses(none).count() == 0
    assert packing.pack_documents(odd, vocabulary).where("piece = 0").count() == n
    assert packing.pack_documents(none, vocabulary).count() == 0
    for learned in (odd, none):
        model = language_model.fit_language_model(learned)
        assert language_model.score_texts(odd, model).count() == n
        assert language_model.score_texts(none, model).count() == 0
    codes = none.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("code"))
    assert hamming_search.nearest_codes(codes, codes, 3).count() == 0


def test_pipeline(spark):
    packed = corpus_pipeline.run(spark, tables("sf0.01"))
    docs = spark.read.parquet(tables("sf0.01") + "/documents.parquet")
    kept = packed.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept < docs.count()
    for table in (odd_documents(spark), no_documents(spark)):
        rows = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, "")
            assert rows.columns == table.columns
            rows.collect()


def test_repeated_rows_and_rows_without_a_key_keep_their_text(spark):
    texts = [" ".join(f"{name}{i}" for i in range(100)) for name in ("once", "twice", "unnamed")]
    rows = [(1, texts[0], 0), (2, texts[1], 0), (2, texts[1], 0), (None, texts[2], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(1, texts[0]), (2, texts[1]), (None, texts[2])}
    assert docs.count() == 3

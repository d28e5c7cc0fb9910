import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.llm import decontamination, jobs, language, licenses, pieces, quality, rules, secrets, sharding, toxicity

ODD = [None, "", " \n\t", "x" * 30_000, "same", "same", "▁ a  b\u00a0 ", "\U0001F600é\r\n"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i else None, t, None, "s", None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, vector string")


def test_ids_and_spans_of_pieces_match_the_library(spark, odd):
    path = jobs.vocabulary_path()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in pieces.encode_documents(odd, path).collect()}
    for i, text in enumerate(ODD):
        row, source = got[i or None], (text or "").encode()
        assert row.ids == model.encode(text or "") and row.decoded == model.decode(row.ids)
        assert b"".join(source[a:b] for a, b in zip(row.starts, row.ends, strict=True)) == source


def test_character_map_gives_the_librarys_normal_form():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nfkc")
    spec = pieces.sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    known = pieces.CharacterMap(spec.precompiled_charsmap)
    for source, normal in (("ﬁ", "fi"), ("①", "1"), ("ｶﾞ", "ガ")):
        assert known.longest(source.encode(), 0) == (len(source.encode()), normal.encode())


def test_minimax_cuts_are_the_best_possible():
    rng = random.Random(3)
    for _ in range(200):
        sizes, shards = [rng.randrange(1, 9) for _ in range(rng.randrange(1, 9))], rng.randrange(1, 5)
        best = {(0, 0): 0}
        for s in range(1, shards + 1):
            for j in range(len(sizes) + 1):
                best[s, j] = min(max(best.get((s - 1, i), math.inf), sum(sizes[i:j])) for i in range(j + 1))
        ends = sharding.minimax_cuts(np.array(sizes), shards)
        assert len(ends) <= shards and max(sum(sizes[a:b]) for a, b in zip([0, *ends], ends)) == best[shards, len(sizes)]


def test_shards_keep_equal_texts_together_and_number_rows_without_gaps(odd):
    rows = sharding.shard_documents(odd, 3).toPandas()
    assert len(rows) == len(ODD) and rows.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard").slot)
    assert sharding.shard_documents(odd.limit(0), 3).count() == 0


def test_secret_spans_and_entropy(spark):
    # All credentials here are made up for the test.
    texts = ['é\U0001F600 Token = "abcdef1" token: abc', "AKIA" + "Z9" * 8, "0123456789abcdef01234567 f", None,
             "key zk9Qw2Lr7Tx4Vb8Nm1Pc6Hd3Jf end"]
    got = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.known + r.random] for r in got}
    first = re.search(r'Token = "abcdef1', texts[0]).span()
    assert spans == {0: [("assign", *first)], 1: [("access", 0, 20)], 2: [("hex", 0, 24)], 3: [], 4: [("random_base64", 4, 30)]}
    candidate = "zk9Qw2Lr7Tx4Vb8Nm1zzzzzzPc6Hd3Jf"
    windows = [Counter(candidate[i:i + 20]) for i in range(len(candidate) - 19)]
    want = max(-sum(c / 20 * math.log2(c / 20) for c in w.values()) for w in windows)
    row = spark.range(1).select(secrets.peak_entropy(F.lit(candidate), secrets.CLASSES[1][1])).first()
    assert row[0] == pytest.approx(want)


def test_secrets_right_after_an_equals_sign(spark):
    # All credentials here are made up for the test.
    mixed, digits = "zk9Qw2Lr7Tx4Vb8Nm1Pc6Hd3JfGs5YtR", "9F3A07C5D1E82B64F09A"
    values = {f"AWS_SECRET_ACCESS_KEY={mixed}": mixed, f"https://host.test/a?sig={mixed}&x=1": mixed, f"export PRIVATE_KEY={digits}": digits,
              f"SIGNING_KEY={mixed[:22]}==": mixed[:22] + "==", f"{mixed}=1": None}
    docs = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.random] for r in secrets.find_secrets(docs).collect()}
    assert found == {i: [(t.index(v), t.index(v) + len(v))] if v else [] for i, (t, v) in enumerate(values.items())}
    assert {r.text for r in secrets.mask_secrets(docs).collect()} == {t.replace(v, secrets.MASK) if v else t for t, v in values.items()}


def test_random_keys_with_letters_of_one_case(spark):
    # All credentials here are made up for the test.
    lower, upper = "q7x2mz9k4tv8w1hp6rj3", "JB5W6YTQ2MZK7XHR4NVC3GLP"
    texts = [f"key {lower} end", f"sk_live_{lower}", f"seed: {upper}", "how-to-install-version-3-on-a-new-machine internationalization2"]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.random] for r in rows} == {
        0: [("random_lower", 4, 24)], 1: [("random_lower", 8, 28)], 2: [("random_upper", 6, 30)], 3: []}
    both = f"/T024Be7/{lower}/x"
    row = secrets.find_secrets(spark.createDataFrame([(1, both)], "doc_id long, text string")).first()
    assert [(s.kind, s.start, s.end) for s in row.random] == [("random_base64", 0, len(both))]


def test_capital_hex_keys_after_their_name(spark):
    # Made up for the test.
    key = "9F3A61C07BD25E84A1F0C3D9"
    texts = [f"KEY_{key}", f"sha256-{key}", f"MD5_{key}", f"x_{key.lower()[:20]}", f"tok_{key} {key}"]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [(s.start, s.end) for s in r.random] for r in rows} == {0: [(4, 28)], 1: [], 2: [], 3: [], 4: [(0, 28), (29, 53)]}


def test_rare_toxic_documents_reach_the_calibration(spark):
    # Made up for the test: a mock insult marks 21 documents among two hundred.
    rows = [(i, f"you are a {'blorpface, blorpface' if i % 10 == 0 else 'good neighbour'} said the {i}th letter of the week", int(i % 10 == 0))
            for i in range(204)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = toxicity.fit_toxicity(docs.drop("label"), docs.drop("text")).score(docs).join(docs, "doc_id").collect()
    assert all((r.score > 0.5) == bool(r.label) for r in scored)


def test_places_of_very_many_secrets_in_one_text(spark):
    # Made up for the test.
    text = "".join(f"\u00e9 token={'ab' if i % 7 else 'abcdef'}{i} " for i in range(3_000))
    row = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.start, s.end) for s in row.known] == [m.span() for m in re.finditer(r"token=(\w+)", text) if len(m[1]) >= 6]


def test_edit_distance_and_leaks(spark):
    rng = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rng.choices("ab ", k=rng.randrange(1, 9))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        assert decontamination.least_edits(a, b) == min(row)
    item = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "So. " + item.upper().replace("WORD7 ", "WORT7, ") + "!"), (2, "clean"), (3, None)],
                                 "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(5, item), (6, None), (7, "?")], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 5, 1)]


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(4)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(40))]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
        assert rules.repeated_words(words) == len(inside)
    assert rules.chance_of_at_most(2, 10, 0.3) == pytest.approx(sum(math.comb(10, k) * .3**k * .7**(10 - k) for k in range(3)))


def test_word_probability_sums_over_segmentations():
    model = language.LanguageModel(["x"], {"▁": 0, "▁a": 1, "a": 2, "b": 3, "ab": 4}, np.log([[.1], [.2], [.3], [.15], [.2], [.05]]))
    assert np.exp(model.word_logs(["ab"]))[0, 0] == pytest.approx(.1 * .3 * .15 + .1 * .2 + .2 * .15)


def test_licences_are_told_apart_by_wording():
    scan = licenses.LicenseScanner().scan
    assert [x["license"] for x in scan("a\nLicensed under CC BY-NC 4.0.\nGNU General Public License, version 2")] == ["CC-BY-NC-4.0", "GPL-2.0"]
    assert scan("My driving license expired.") == [] == scan(None)


def test_every_licence_of_a_line_is_found():
    scan = licenses.LicenseScanner().scan
    line = "Licensed under the Apache License, Version 2.0. Released under the MIT License."
    assert [(x["license"], x["start"], x["end"]) for x in scan("a\n" + line)] == [("Apache-2.0", 2, 2 + len(line)), ("MIT", 2, 2 + len(line))]
    assert [x["license"] for x in scan("GNU General Public License, version 3 or GNU General Public License, version 2, or CC BY 4.0")] == [
        "GPL-3.0", "GPL-2.0", "CC-BY-4.0"]
    assert scan("I showed my driving license at the MIT.") == []


@pytest.mark.parametrize(("name", "lines"), [
    ("MIT", ["Permission is hereby granted, free of charge, to any person obtaining a copy", "of this software and associated documentation"]),
    ("BSD", ["Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that"]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public", "License, v. 2.0. If a copy of the MPL was not"]),
    ("Apache-2.0", ['Licensed under the Apache License, Version 2.0 (the "License");', "you may not use this file except in compliance"]),
    ("GPL-3.0", ["it under the terms of the GNU General Public License as published by", "the Free Software Foundation, either version 3 of the License, or"]),
    ("GPL-2.0", ["it under the terms of the GNU General Public License", "as published by the Free Software Foundation; either version 2", "of the License, or"]),
    ("GPL-2.0", ["under the terms of version 2 of the GNU General Public License as", "published by the Free Software Foundation."]),
    ("LGPL-2.1", ["modify it under the terms of the GNU Lesser General Public", "License as published by the Free Software Foundation; either", "version 2.1 of the License, or"]),
])
def test_wrapped_headers_in_source_files_are_found(name, lines):
    scan = licenses.LicenseScanner().scan
    for mark in ("", " * ", "# ", "//", "--", "dnl ", "C     ", " " * 60):
        before, header = "x = 1\n", "\n".join(mark + line for line in lines)
        found = scan(before + header + "\nend")
        assert [x["license"] for x in found] == [name]
        assert found[0]["start"] == len(before) and lines[0] in (before + header)[found[0]["start"]:found[0]["end"]]
        assert found[0]["end"] == len(before + (header if name != "Apache-2.0" else mark + lines[0]))


@pytest.mark.parametrize(("name", "notice"), [
    ("MIT", "SPDX-License-Identifier: MIT"), ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."), ("Apache-2.0", "licensed under the Apache 2.0 license"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"), ("EPL-2.0", "Eclipse Public License 2.0"),
    ("GPL-3.0", "GPLv3"), ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose\nwith or without fee is hereby granted"),
])
def test_short_and_rare_notices_are_found(name, notice):
    scan = licenses.LicenseScanner().scan
    for text in (notice, f"We wrote this tool last year for fun.\n{notice}\nSee the manual for how to install it on your machine."):
        assert [x["license"] for x in scan(text)] == [name]


def test_only_notices_that_save_most_are_confirmed(monkeypatch):
    text = "Licensed under the Apache License, Version 2.0."
    scanner = licenses.LicenseScanner()
    assert [x["license"] for x in scanner.scan(text)] == ["Apache-2.0"]
    ranked = scanner.ranked
    monkeypatch.setattr(scanner, "ranked", lambda block: [(-saved, i) for saved, i in reversed(ranked(block))])
    assert scanner.scan(text) == []


def test_licences_in_long_texts_and_repeated_rows(spark):
    long = "many plain words " * 100_000 + "\nReleased under the MIT License.\n" + "license " * 5_000
    rows = spark.createDataFrame([(1, long, "x"), (1, long, "x"), (2, None, "y")], "doc_id long, text string, license string")
    found = licenses.find_licenses(rows).collect()
    assert [(r.doc_id, r.license, long[r.start:r.end]) for r in found] == [(1, "MIT", "Released under the MIT License.")] * 2


def test_operators_define_results_for_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, label int")
    vectors = quality.with_statistics(odd)
    model = quality.fit_quality(vectors.join(labels, "doc_id"))
    assert {r[0] for r in vectors.select(model.column(F.col("vector"))).collect()} == {0.5}
    assert {r.score for r in toxicity.fit_toxicity(odd, labels).score(odd).collect()} == {0.0}
    assert rules.measure_documents(odd).count() == licenses.find_licenses(odd).count() + len(ODD)
    languages = language.fit_languages(odd, jobs.vocabulary_path())
    assert {r.lang_pred for r in language.identify_languages(odd, languages).collect()} == {"und"}


def test_held_out_accuracy_and_the_whole_pipeline(spark, data_dir=os.environ["TEST_DATA_DIR"]):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = jobs.predict_languages(spark, folder).join(docs, "doc_id").filter("held_out")
    assert found.filter("lang = lang_pred").count() > 0.95 * found.count()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = jobs.score_quality(spark, folder).join(labels, "doc_id").filter("held_out")
    assert scored.filter("predicted = quality").count() > 0.9 * scored.count()
    assert 0 < corpus_pipeline.run(spark, folder).count() < docs.count()


def test_toxic_documents_are_found_in_every_language(spark, data_dir=os.environ["TEST_DATA_DIR"]):
    folder = f"{data_dir}/sf0.1"
    scored = (jobs.score_toxicity(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
              .join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"))
    rows = scored.groupBy("lang", "toxic").agg(F.avg("predicted").alias("share")).filter("lang is not null").collect()
    assert all(r.share > 0.8 if r.toxic else r.share < 0.05 for r in rows)


def test_only_letters_tell_a_language():
    assert language.words_of("² ½ ① 12_3 हिन्दी Été") == ["हिन्दी", "été"]


def test_long_words_score_like_short_ones(monkeypatch):
    rng = np.random.default_rng(3)
    pieces = {p: i for i, p in enumerate(["▁", "a", "b", "ab", "ba", "▁a", "aba"])}
    model = language.LanguageModel(["x", "y"], pieces, np.log(rng.dirichlet(np.ones(8), 2).T))
    words = ["a", "ab", "abacab", "cabbabab" * 3]
    short = model.word_logs(words)
    monkeypatch.setattr(language, "PLAIN_LENGTH", 0)
    monkeypatch.setattr(language, "LETTERS_AT_ONCE", 5)
    assert np.allclose(model.word_logs(words), short)
    # Twice the word, about twice the logarithm, however small the product.
    one, two = model.word_logs(["abc" * 3_000, "abc" * 6_000])
    assert np.allclose(two, 2 * one, rtol=1e-3) and (one < -1000).all()


def test_short_items_and_repeated_pieces(spark, docs_schema):
    item = "the seven quiet rivers meet below a green hill near the mill"
    rows = [(1, f"Well. {item}!", None, None, 1), (2, "the cat", None, None, 1), (3, "quiet rivers " * 4000, None, None, 1), (4, None, None, None, 1)]
    docs = spark.createDataFrame(rows, docs_schema)
    items = spark.createDataFrame([(5, item), (6, "the")], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [2, 3, 4]
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()) == [(1, 5), (1, 6), (2, 6)]
    assert decontamination.without_leaks(docs, items.limit(0)).count() == 4 and decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_equal_a_search_of_every_place(spark, docs_schema, monkeypatch):
    rng = np.random.default_rng(8)
    words = [f"{a}{b}{c}" for a in "bdk" for b in "aeo" for c in "lmn"]
    items = [(i, " ".join(rng.choice(words, 14))) for i in range(6)]
    texts = []
    for i in range(40):
        letters = list(items[i % 6][1])
        for at in rng.integers(0, len(letters), i // 6):
            letters[at] = rng.choice(["", "q", "zz"])
        texts.append(" ".join([*rng.choice(words, 9), "".join(letters), *rng.choice(words, 5)]))
    want = []
    for doc, text in enumerate(texts):
        for item, wording in items:
            least = decontamination.least_edits(wording, decontamination.plain(text))
            if least <= min(int(0.08 * len(wording)), len(wording) // 12 - 1):
                want.append((doc, item, least))
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 100)
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate(texts)], docs_schema)
    got = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 10


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 0), (3, 0)]])
def test_the_pipeline_drops_nothing_for_want_of_labels(spark, docs_schema, tmp_path, labels):
    import corpus_pipeline
    docs = spark.createDataFrame([(i, f"text {i}", None, None, 6) for i in range(9)], docs_schema)
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path)).count() == 9

"""Corpus operators against brute-force versions, exact round trips and held-out rows."""

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {i: i + 32 for i in range(65, 91)}
#: Every table has columns whose names operators might use themselves.
SCHEMA = "doc_id long, text string, lang string, bucket string, row long, shard int, kept string, node string"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near copies, shared passages and odd texts."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 7))) for _ in range(900)]
    prose = lambda n: [rnd.choice(words) for _ in range(n)]
    passage, docs = prose(45), []
    for i in range(40):
        own = prose(rnd.randint(1, 160))
        docs.append(" ".join(own))
        if i % 4 == 0:
            docs.append(" ".join(own))
        if i % 3 == 0:
            changed = list(own)
            changed[len(own) // 2] = "changed"
            docs.append(" ".join(changed))
        if i % 5 == 0:
            docs.append(" ".join(own + passage + prose(9)).title())
            docs.append("\n".join(own[:7] + [w.title() for w in passage]))
    twice = prose(40)
    return [*docs, None, "", " \t\n", "a", "!", "Ünï — 漢字 😀 don't", "x" * 50_000, " ".join(prose(9000)), " ".join(twice + ["z"] + twice)]


def table(spark, texts, first_id=1):
    rows = [(i * 3 % 1009 + first_id, t, None, "b", 1, 2, "no", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def shingles(text):
    words = WORD.findall((text or "").translate(FOLD))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_shards_are_one_shuffled_order(spark, texts):
    from fleethealth.llm.sharding import shuffled_shards
    docs = table(spark, texts)
    rows = shuffled_shards(docs, 7, bucket_bytes=20_000).collect()
    assert Counter(r.row for r in rows) == Counter(docs.collect())
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    order = [r.row.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert order != sorted(order)
    assert shuffled_shards(docs.limit(0), 7).count() == 0


def test_token_files_hold_the_tokenizers_ids_in_order(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    from fleethealth.llm.token_files import read_token_files, write_token_files
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    docs = table(spark, [*texts, "İstanbul ΣΑΣ <|endoftext|> É*'s", "á \x1c b"])
    write_token_files(docs, str(tmp_path / "ids"), file, end_id=2)
    found, start = by_id(read_token_files(spark, str(tmp_path / "ids"))), 0
    plain.encode_special_tokens = True
    for doc in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*plain.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert (found[doc.doc_id].start, found[doc.doc_id].n_tokens, found[doc.doc_id].ids) == (start, len(ids), ids)
        start += len(ids)
    write_token_files(docs.limit(0), str(tmp_path / "none"), file, end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_benchmark_items_are_found_whole_and_with_a_changed_word(spark):
    from fleethealth.llm.decontamination import benchmark_matches
    rnd = random.Random(8)
    words = ["".join(rnd.choice("klmnopqéøñ") for _ in range(5)) for _ in range(3000)]
    items = [[rnd.choice(words) for _ in range(n)] for n in (5, 8, 14, 23, 37, 44, 59, 120)]
    rows, want = [], set()
    for i, item in enumerate(items):
        around = [rnd.choice(words) for _ in range(60)]
        rows += [around[:30] + item + around[30:], around, [w.upper() for w in item]]
        want |= {(3 * i, i), (3 * i + 2, i)}
    for i in (5, 6, 7):
        changed = list(items[i])
        changed[len(changed) // 3] = "changed"
        want.add((len(rows), i))
        rows.append(["before", *changed, "behind"])
    docs = spark.createDataFrame([(i, " ".join(r), "x", 0.5) for i, r in enumerate(rows)] + [(900, None, "x", 0.5), (901, "", "x", 0.5)],
                                 "doc_id long, text string, item_id string, similarity double")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, "too short")], "item_id long, text string")
    for block in (20_000, 3):
        found = benchmark_matches(docs, benchmark, block_items=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    assert {r.first_word for r in found if r.doc_id == 6} == {30}
    assert benchmark_matches(docs, benchmark.limit(0)).count() == benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_benchmark_items_without_their_first_or_last_words_are_found_at_document_borders(spark):
    from fleethealth.llm.decontamination import benchmark_matches
    rnd = random.Random(9)
    prose = lambda n: ["".join(rnd.choice("klmnopq") for _ in range(6)) for _ in range(n)]
    items = [prose(n) for n in (20, 24, 30, 30, 40)]
    rows = [t for item in items for t in (prose(50), item[2:] + prose(50), prose(50) + item[:-2])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.first_word for r in benchmark_matches(docs, benchmark).collect()}
    assert found == {(3 * i + side, i): place for i in range(len(items)) for side, place in ((1, 0), (2, 50))}


def test_languages_are_told_apart_and_noise_is_rejected(spark):
    from fleethealth.llm.language_id import accepts, identify, learn_languages
    rnd = random.Random(3)
    ends = {"aa": ["ing", "the", "ough", "ly"], "bb": ["ción", "que", "ado", "ñar"], "cc": ["ungen", "sch", "über", "keit"]}
    prose = lambda lang, n: " ".join("".join(rnd.choice(ends[lang]) for _ in range(rnd.randint(1, 3))) for _ in range(n))
    learned = [(i, prose(lang, 60), lang) for i, lang in enumerate([*ends] * 20)] + [(98, None, "aa"), (99, "no label", None)]
    models = learn_languages(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    fresh = [(i, prose(lang, 12), lang) for i, lang in enumerate([*ends] * 20)]
    odd = [(100, None, "aa"), (101, "", "aa"), (102, "123 !?", "aa"), (103, "漢字仮名交じり文字列の例文", "aa"), (104, "𝒜 the", "aa")]
    docs = spark.createDataFrame(fresh + odd, "doc_id long, text string, score string").repartition(3)
    found = by_id(identify(docs, models))
    assert all(found[i].lang_pred == lang and found[i].accepted and 0 < found[i].score <= 1 for i, _, lang in fresh)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and not found[i].accepted for i in (100, 101, 102))
    assert not found[103].accepted
    assert {r.doc_id for r in docs.where(accepts(models)("text")).collect()} == {i for i, r in found.items() if r.accepted}
    nothing = learn_languages(docs.selectExpr("text", "string(null) as lang"))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("bucket_bytes", [32 << 20, 3000])
def test_exact_copies_keep_the_largest_id(spark, texts, bucket_bytes):
    from fleethealth.llm.exact_dedup import exact_copies
    docs = table(spark, texts)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    found = by_id(exact_copies(docs, bucket_bytes))
    for text, ids in groups.items():
        for i in ids:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(ids), len(ids), i == max(ids))
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    repeated = spark.createDataFrame([(1, "t"), (1, "t"), (None, "t"), (None, "u")], "doc_id long, text string")
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in exact_copies(repeated).collect()) == [(0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]
    assert exact_copies(docs.limit(0)).count() == 0


def test_near_duplicates_are_the_components_of_true_links(spark, texts):
    from fleethealth.llm.near_dedup import near_duplicates
    docs = table(spark, texts)
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    part = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((part[a], part[b]))[::-1]
            part = {i: new if p == old else p for i, p in part.items()}
    found = by_id(near_duplicates(docs))
    assert len(set(part.values())) < len(part) - 10
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(s), part[i], part[i] == i) for i, s in sets.items()}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_variants_that_only_resemble_their_origin_are_one_group(spark):
    from fleethealth.llm.near_dedup import near_duplicates
    rnd = random.Random(1)
    words = ["".join(rnd.choice("abcdefghij") for _ in range(6)) for _ in range(9000)]
    rows = []
    for origin in range(2):
        text = [rnd.choice(words) for _ in range(200)]
        for i in range(300):
            own = list(text)
            for place in rnd.sample(range(10, 190, 6), 5 if i != 150 else 0):
                own[place] = rnd.choice(words)
            rows.append((1000 * origin + i, " ".join(own)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(i, i // 1000 * 1000) for i, _ in rows}


@pytest.mark.parametrize("n_words, n_changed, block_nodes", [(204, 4, 512), (304, 6, 100)])
def test_variants_without_their_origin_are_grouped_by_all_true_links(spark, monkeypatch, n_words, n_changed, block_nodes):
    from fleethealth.llm import near_dedup
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", block_nodes)
    rnd = random.Random(6)
    words = ["".join(rnd.choice("abcdefghij") for _ in range(6)) for _ in range(9000)]
    text, rows = [rnd.choice(words) for _ in range(n_words)], []
    for i in range(700):
        own = list(text)
        for place in rnd.sample(range(n_words), n_changed):
            own[place] = rnd.choice(words)
        rows.append((i, " ".join(own)))
    sets, part = [shingles(t) for _, t in rows], list(range(len(rows)))
    for a, b in combinations(part[:], 2):
        if part[a] != part[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(part[a], part[b]), min(part[a], part[b])
            part = [new if p == old else p for p in part]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(part))


def test_components_of_a_long_chain_and_a_star(spark):
    from fleethealth.llm.components import connected_components
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_license_notices_follow_sentence_order(spark):
    from fleethealth.llm.licenses import RULES, SENTENCES, license_notices
    rows = [("; ".join(SENTENCES[s] for s in rule) + ".", {name}) for name, rule in RULES]
    rows += [("Some line without an end\nReleased under the\n MIT License.\nMore", {"MIT"}), ("# SPDX-License-Identifier: Apache-2.0\nimport x", {"Apache-2.0"}),
             ("It is not released under the MIT License.", set()), ("Released under the MIT License of old.", set()),
             (". ".join(SENTENCES[s] for s in ("mit-notice", "mit-grant")), set()), (None, set()), ("", set()), ("a\n" * 30_000, set())]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(rows)], "doc_id long, text string, sentences string")
    found = by_id(license_notices(docs))
    assert {i: set(r.licenses) for i, r in found.items()} == {i: want for i, (_, want) in enumerate(rows)}


def test_license_notices_in_their_common_forms(spark):
    from fleethealth.llm.licenses import SENTENCES, license_notices
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{}"
    later = "either version {} of the License, or (at your option) any later version."
    bsd = [SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is")]
    rows = [(f"// SPDX-License-Identifier: {name}\nint x;", name) for name in (
        "MIT", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-only", "AGPL-3.0-or-later", "BSD-2-Clause",
        "BSD-3-Clause", "MPL-2.0", "ISC", "Unlicense", "CC-BY-4.0")]
    rows += [("This project is licensed under the MIT License.", "MIT"), ("This software is released under the terms of the\nISC License.", "ISC"),
             ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", "MIT"),
             ("This library is licensed under the GNU Lesser General Public License v2.1.", "LGPL-2.1"),
             (gnu.format("library", "Lesser General Public License", "; " + later.format("2.1")), "LGPL-2.1-or-later"),
             (gnu.format("program", "Affero General Public License", ", " + later.format("3")), "AGPL-3.0-or-later"),
             (gnu.format("program", "General Public License", "; version 2 of the License."), "GPL-2.0-only"),
             (gnu.format("program", "General Public License", ", version 3."), "GPL-3.0-only"),
             *((". ".join(bsd).replace("the copyright holder nor", f"{holder} nor"), "BSD-3-Clause") for holder in ("Example Inc.", "the University of\n Example")),
             ("This project is not licensed under the MIT License.", None)]
    found = by_id(license_notices(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")))
    assert {i: r.licenses for i, r in found.items()} == {i: [name] if name else [] for i, (_, name) in enumerate(rows)}


def test_quality_is_learned_from_document_labels(spark):
    from fleethealth.llm.quality import learn_quality, score_quality
    rnd = random.Random(2)
    prose = lambda n: " ".join("".join(rnd.choice("etaoinshr") for _ in range(5)) for _ in range(n))
    # Bad documents have one bad passage among good ones.
    rows = [(i, prose(300) + (" %$#! &*" * 120 if i % 3 == 0 else "") + prose(200)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (901, "")], "doc_id long, text string").withColumnRenamed("none", "label").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(900, 1), (777, 0), (5000, None)], "doc_id long, quality int")
    found = score_quality(docs, learn_quality(docs, labels)).collect()
    held_out = [r for r in found if 200 <= r.doc_id < 300]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held_out]) > 0.95
    assert len(found) == 303 and all(0 <= r.score <= 1 for r in found)
    assert score_quality(docs, learn_quality(docs, labels.limit(0))).count() == 303


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 5000, "shard_windows": 500}])
def test_repeated_passages_are_removed_everywhere(spark, texts, sizes):
    from fleethealth.llm.repeated_passages import without_repeats
    docs = table(spark, texts)
    words = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    found, removed = by_id(without_repeats(docs, 35, **sizes)), 0
    for key, own in words.items():
        covered = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(own) if i not in covered)
        assert (found[key].n_words, found[key].n_removed, found[key].kept_text) == (len(own), len(covered), kept)
        removed += len(covered)
    assert removed > 500
    assert without_repeats(docs.limit(0)).count() == 0


def test_byte_bpe_equals_one_pass_and_decodes_exactly(spark, texts):
    import tiktoken

    from fleethealth.llm.byte_bpe import SPLIT_PATTERN, TreeCodec, encoded
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    content = open(file, "rb").read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = table(spark, texts)
    found = by_id(encoded(docs, file, leaf_chars=64))
    for r in docs.collect():
        assert found[r.doc_id].ids == plain.encode_ordinary(r.text or "") and found[r.doc_id].decoded == (r.text or "").encode()
    codec, rnd = TreeCodec(content, leaf_chars=3), random.Random(4)
    for _ in range(2000):
        text = "".join(rnd.choice(["a", "'s", "'", "'ll", " ", "  ", "\n", "7", "!", "é", "́", "漢", "😀"]) for _ in range(rnd.randint(0, 40)))
        assert codec.encode(text).tolist() == plain.encode_ordinary(text)
    assert encoded(docs.limit(0), file).count() == 0


def test_pipeline_stages_drop_what_they_should(spark, data_dir):
    import corpus_pipeline
    from fleethealth.llm.jobs import documents
    root = str(data_dir / "odd")
    docs = documents(spark, root)
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, root).collect()}
    assert all(texts[i] == t for i, t in found.items()) and len(set(found.values())) == len(found)
    assert 0.8 * len(texts) < len(found) < len(texts)
    assert corpus_pipeline.STAGES[0][1](spark, docs.limit(0), root).columns == docs.columns


def test_shards_of_rows_that_share_an_id(spark):
    from fleethealth.llm.sharding import bucket_of, shuffled_shards
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, f"text {i}", None, "b", 1, 2, "no", "n") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = [r["count"] for r in docs.select(bucket_of(30, 7).alias("n")).groupBy("n").count().collect()]
    assert len(sizes) == 30 and max(sizes) < 200
    found = shuffled_shards(docs, 7, bucket_bytes=2_000).collect()
    assert Counter(r.row for r in found) == Counter(docs.collect())


def test_exact_copies_that_repeat_an_id_or_have_none(spark, data_dir):
    import corpus_pipeline
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (None, "c"), (None, "c"), (None, "d"), (3, None), (3, ""), (4, "e"), (4, "e"), (5, "a")]
    docs = spark.createDataFrame([(i, t, None, "s", n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.one_of_equal(spark, docs.repartition(4), str(data_dir / "odd"))
    assert found.columns == docs.columns
    assert Counter((r.doc_id, r.text or "") for r in found.collect()) == Counter([(5, "a"), (2, "b"), (None, "c"), (None, "d"), (3, ""), (4, "e")])


def test_pipeline_stages_take_empty_tables_and_odd_rows(spark, data_dir):
    import corpus_pipeline
    root = str(data_dir / "odd")
    docs = corpus_pipeline.documents(spark, root)
    odd = spark.createDataFrame([(None, None, None, None, None), (7, "", None, None, 0), (7, " ", None, None, 1), (None, "word", None, None, 4)], docs.schema)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), root).count() == 0, name
        assert stage(spark, odd, root).count() == (3 if name == "exact_copies" else 4), name

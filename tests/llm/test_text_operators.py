"""The text operators against brute-force versions on small invented texts."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiprisk.llm import jaccard_join, language_model, licenses, mixing, quality_classifier, quality_rules
from shiprisk.llm import token_counts, token_files, vector_search
from shiprisk.llm.sentencepieces import piece_model
from shiprisk.llm.text_stats import count_texts
from shiprisk.llm.word_tokens import word_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_words string"


def invented(n=120, seed=3):
    """Random word salad with copies, near copies, odd rows and a column whose name clashes."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(r.choices(vocabulary, k=r.choice([3, 12, 40, 90]))) for _ in range(n - 30)]
    for _ in range(22):
        words = r.choice(texts).split()
        words[r.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0], texts[1].upper(), None, "", " \n ", "a", "Ünï # cödé\nx\nx", "spam " * 300]
    return [(i, t, r.choice(["en", "fr", None]), r.choice(["s1", "s2", "s3", None]), "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(invented(), DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_counts_match_a_plain_count():
    texts = [row[1] for row in invented()]
    counts = count_texts(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(runs)
        inside = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert tuple(counts[c][i] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def linked(rows):
    """Shingle count and component of each row by comparing all pairs."""
    sets = {}
    for r in rows:
        words = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    name = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    return {i: (len(s), name[i]) for i, s in sets.items()}


def test_similar_texts_share_a_component(documents):
    expected = linked(documents.collect())
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.group_similar(documents).collect()}
    assert found == expected
    assert {r.doc_id for r in jaccard_join.keep_one_of_each(documents).collect()} == {name for _, name in expected.values()}
    assert jaccard_join.group_similar(documents.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2_000, jaccard_join.BLOCK_SHINGLES])
def test_large_families_around_the_limit(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    r = random.Random(8)
    base = [f"w{i}" for i in range(100)]
    texts = []
    for i in range(260):
        words = list(base)
        for _ in range(r.choice([1, 2, 2, 3, 4])):
            words[r.randrange(100)] = f"changed{r.randrange(3)}"
        texts.append((i, " ".join(words)))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    expected = linked(documents.collect())
    assert 5 < len({name for _, name in expected.values()}) < 200
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in jaccard_join.group_similar(documents).collect()} == expected


def test_mix_meets_its_targets(documents):
    sizes, plan = mixing.mix(documents)
    plans = {r.plan.source: r.plan for r in plan.collect()}
    total = sum(p.source_size for p in plans.values())
    assert sum(p.target for p in plans.values()) == pytest.approx(1.5 * total)
    assert all(p.target <= 2 * p.source_size + 1e-6 for p in plans.values())
    taken = Counter()
    for r in mixing.mixed_rows(documents).collect():
        taken[r.source] += len(WORD.findall(r.text or ""))
    assert all(abs(taken[s] - p.target) <= 300 for s, p in plans.items())  # the longest text has 300 words
    assert mixing.mixed_rows(documents.limit(0)).count() == 0


def test_rules_and_classifier_tell_noise_from_text(spark):
    r = random.Random(5)
    # Invented texts: every fourth one is symbol noise and labelled bad.
    texts = [" ".join(f"w{r.randrange(99)}" + ("###" if i % 4 == 0 else "") for _ in range(30)) for i in range(1200)]
    documents = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = documents.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality_rules.keep_by_rules(documents, labels).collect()}
    assert kept == {i for i in range(1200) if i % 4}
    scored, _ = quality_classifier.classify(documents, labels)
    assert all((r.score >= 0.3) == (r.doc_id % 4 != 0) for r in scored.where("held_out").collect())
    nothing = labels.limit(0)
    assert quality_rules.keep_by_rules(documents, nothing).count() == 1200
    assert quality_classifier.keep_by_score(documents, nothing).count() == 1200


def test_classifier_stage_learns_from_documents_that_were_filtered_out(spark, scratch):
    r = random.Random(6)
    # Invented texts: every fourth one is symbol noise. Labels cover the first 1200.
    texts = [" ".join(f"w{r.randrange(99)}" + ("###" if i % 4 == 0 else "") for _ in range(30)) for i in range(1600)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    documents.write.parquet(f"{scratch}/documents.parquet")
    documents.where("doc_id < 1200").selectExpr("doc_id", "int(doc_id % 4 != 0) quality").write.parquet(f"{scratch}/labels.parquet")
    left = documents.where("doc_id % 4 != 0 or doc_id >= 1200")
    kept = {r.doc_id for r in corpus_pipeline.apply_classifier(spark, left, scratch).collect()}
    assert kept == {i for i in range(1600) if i % 4}


def test_few_bad_examples_are_enough(spark):
    r = random.Random(7)
    # Invented texts: one in a thousand is symbol noise and labelled bad.
    texts = [" ".join(f"w{r.randrange(99)}" + ("###" if i % 1000 == 0 else "") for _ in range(30)) for i in range(12_000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = documents.selectExpr("doc_id", "int(doc_id % 1000 != 0) quality")
    assert quality_classifier.keep_by_score(documents, labels).count() == 11_988


def test_bound_is_exact():
    assert quality_rules.within_limit(0, 59, 0.05, 0.05) and not quality_rules.within_limit(0, 58, 0.05, 0.05)


def test_search_equals_a_full_scan(spark):
    r = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in r.normal(size=(300, 8)).round(1)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)] + [(1000 + i, vectors[0]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if i not in (900, 901, 902)}
    found = {}
    for x in vector_search.search(table, F.col("vec_id") % 20 == 0, k=20, pivots=16).orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append((x.vec_id, x.score))
    assert found == {q: sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:20] for q in whole if q % 20 == 0}


@pytest.mark.parametrize("ranges", [10_000, 1])
def test_token_files_give_the_ids_back(documents, tokenizers, scratch, monkeypatch, ranges):
    monkeypatch.setattr(token_files, "MAX_RANGES", ranges)
    path = f"{tokenizers}/word_bpe_49k.json"
    plain = word_tokenizer(path).tokenizer
    files, dictionary = token_files.write_files(documents, scratch, path, docs_per_file=20)
    assert files.agg(F.max("docs")).first()[0] <= 40 and files.count() >= 3
    start = 0
    found = {r.doc_id: r for r in token_files.read_files(files, scratch, dictionary).collect()}
    for row in sorted(documents.collect()):
        ids = np.array([*plain.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found[row.doc_id]) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_dictionary_pieces_come_from_all_parts(spark):
    ids = np.arange(5000, dtype="<u4")
    rows = spark.createDataFrame([(i, bytearray(ids[: 5000 if i else 7].tobytes())) for i in range(60)], "doc_id long, ids binary")
    short, *pieces = sorted((np.frombuffer(p, "<u4") for p in token_files.training_pieces(rows)), key=len)
    assert short.tolist() == list(range(7))
    assert all(p.tolist() == list(range(p[0], p[0] + 1024)) for p in pieces)
    assert min(p[0] for p in pieces) < 1000 and max(p[-1] for p in pieces) > 4000


def test_separator_scan_counts_across_blocks(documents, tokenizers, scratch):
    path = f"{tokenizers}/word_bpe_49k.json"
    groups = token_counts.write_flat(documents, scratch, path)
    plain = word_tokenizer(path, True).tokenizer
    expected = sorted(len(plain.encode(r.text or "", add_special_tokens=False).ids) for r in documents.collect())
    assert sorted(r.n_tokens for r in token_counts.scan_separators(groups, scratch, block_bytes=64).collect()) == expected


def test_pieces_equal_the_library(tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = f"{tokenizers}/piece_bpe_32k.model"
    library, model = SentencePieceProcessor(model_file=path), piece_model(path)
    texts = [row[1] for row in invented()] + ["  two   spaces ", "tabs\tand\nlines", "漢字 ́a 𝒳", "Hello, world's end!" * 9]
    ids, bounds = model.encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text or "") and model.decode(ids[a:b]) == (text or "")


def test_counted_runs_take_little_room():
    # Made-up word keys, distributed like words: few are frequent.
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**32, 5_000, dtype=np.uint32)[np.minimum(rng.zipf(1.3, 100_000), 5_000) - 1]
    packed = language_model.squeeze(keys)
    assert (language_model.unsqueeze(packed) == keys).all() and len(packed) < keys.nbytes / 2
    for few in (keys[:0], keys[:1]):
        assert language_model.unsqueeze(language_model.squeeze(few)).tolist() == few.tolist()


def test_model_matches_its_formula(documents, scratch, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_CHARS", 5_000)
    model = language_model.train(documents, scratch)
    assert model.shards > 3
    every = {r.doc_id: [*WORD.findall((r.text or "").lower()), None] for r in documents.collect()}
    single, pairs = Counter(w for t in every.values() for w in t), Counter(x for t in every.values() for x in zip([None, *t], t, strict=False))
    runs = Counter(x for t in every.values() for x in zip([None, *t], t, t[1:], strict=False))
    kinds, longer, n = Counter(v for v, _ in pairs), Counter(x[:2] for x in runs), sum(single.values())
    assert (model.tokens, model.kinds) == (n, len(single))

    def base(w):
        return (single[w] + 0.5) / (n + 0.5 * (len(single) + 1))

    def chance(u, v, w):
        p = (max(pairs[v, w] - 0.75, 0) + 0.75 * kinds[v] * base(w)) / single[v] if single[v] else base(w)
        return p if u == "" or not pairs[u, v] else (max(runs[u, v, w] - 0.75, 0) + 0.75 * longer[u, v] * p) / pairs[u, v]

    texts = [t for i, t in every.items() if i < 100] + [["w1", "unseen", "w2", "w3", None], [*every[3][:5], *every[7][2:]]]
    found = model.score(pa.array([" ".join(t[:-1]) for t in texts]))
    # The first word has no pair before it.
    expected = [sum(np.log10(chance(*x)) for x in zip(["", None, *t], [None, *t], t, strict=False)) for t in texts]
    assert found["score"] == pytest.approx(expected, rel=1e-3)
    assert found["base_score"] == pytest.approx([sum(np.log10(base(w)) for w in t) for t in texts])
    assert found["n_known"].tolist() == [sum(w in single for w in t) for t in texts]


def test_model_of_nothing_scores_texts(documents, scratch):
    model = language_model.train(documents.limit(0), scratch)
    assert (model.tokens, model.kinds) == (0, 0)
    assert language_model.score_documents(documents, model).where("score = base_score and n_known = 0").count() == documents.count()


def test_licenses_allow_small_differences(spark):
    texts = ["Intro. Licensed under the Apache License, Version 2.0.", "We license nothing.", None, "", "RELEASED under\nthe MIT license!"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.license, texts[r.doc_id][r.start : r.end]) for r in licenses.find_licenses(rows).collect()}
    assert found == {0: ("Apache-2.0", "Licensed under the Apache License, Version 2.0"), 4: ("MIT", "RELEASED under\nthe MIT license")}


def test_short_statement_among_long_ones_is_found():
    texts = licenses.TEMPLATES
    # An invented notice that names several licenses close together.
    notice = ". ".join(["Maps are licensed under CC BY 4.0", texts["GPL-3.0"][1], texts["Apache-2.0"][0], texts["BSD-3-Clause"][1], texts["MIT"][2]])
    found = [hit[0] for hit in licenses.LicenseFinder(texts).find(notice)]
    assert found == ["CC-BY-4.0", "GPL-3.0", "Apache-2.0", "BSD-3-Clause", "MIT"]


def test_every_template_is_found(spark):
    rows = [(f"{name} {i}", f"Some words. {text}. More words.") for name, texts in licenses.TEMPLATES.items() for i, text in enumerate(texts)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((key, key.split()[0]) for key, _ in rows)
    assert {"LicenseRef-All-rights-reserved", "LGPL-2.1", "AGPL-3.0", "MPL-2.0", "ISC", "CC0-1.0"} <= {r.license for r in found}
    own = licenses.find_licenses(spark.createDataFrame([(1, "Free for all uses")], "doc_id long, text string"), {"Own": ["free for all uses"]})
    assert [r.license for r in own.collect()] == ["Own"]


def test_a_license_without_its_version_is_not_given_one():
    finder = licenses.LicenseFinder(licenses.TEMPLATES)
    assert finder.find("Distributed under the terms of the GNU Lesser General Public License of old.") == []

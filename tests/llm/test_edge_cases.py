"""Odd inputs of the text operators: small strata, empty tables, clashing names, long runs, weak compression."""

import os
import random
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shiprisk.llm import jaccard_join, licenses, mixing, quality_rules, vector_search
from shiprisk.llm.components import components, joined_components
from shiprisk.llm.sentencepieces import piece_model


def test_small_language_loses_no_good_document_to_uncertified_cutoffs(spark):
    r = random.Random(9)
    # Invented texts: English ones are plain, every German one has many marks and all are good.
    texts = [(i, " ".join(f"w{r.randrange(99)}" for _ in range(30)), "en") for i in range(2000)]
    texts += [(5000 + i, " ".join(f"w{r.randrange(99)}#!" for _ in range(30)), "de") for i in range(40)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = documents.selectExpr("doc_id", "1 quality")
    assert quality_rules.keep_by_rules(documents, labels).where("lang = 'de'").count() == 40
    _, cutoffs = quality_rules.judge(documents, labels)
    assert set(cutoffs) == {"en"}


def test_search_of_nothing_finds_nothing(spark):
    rows = spark.createDataFrame([(1, None), (None, [1.0]), (20, [float("inf")])], "vec_id long, embedding array<double>")
    for table in (rows, rows.limit(0)):
        found = vector_search.search(table, F.col("vec_id") % 20 == 0)
        assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.count() == 0


def test_mix_keeps_columns_whose_names_it_uses(spark):
    columns = ("plan", "row", "drawn", "copy", "size", "a.b")
    rows = spark.createDataFrame([(i, "some words here", f"s{i % 3}", *columns) for i in range(60)], "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in columns))
    mixed = mixing.mixed_rows(rows)
    assert mixed.columns == rows.columns and mixed.count() >= 60
    assert {tuple(x)[3:] for x in mixed.collect()} == {columns}


def test_long_runs_and_words_equal_the_library_in_seconds():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    r = random.Random(2)
    texts = [" " * 100_000 + "end", "".join(r.choices("etaoinsh", k=40_000)), "a" * 3000, "漢字𝒳é" * 700, "x" + "   y" * 300]
    began = time.time()
    ids, bounds = piece_model(path).encode(pa.array(texts))
    assert time.time() - began < 20
    library = SentencePieceProcessor(model_file=path)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text)


def test_templates_that_save_no_bytes_are_not_confirmed():
    finder = licenses.LicenseFinder(licenses.TEMPLATES)
    text = f"Some words. {licenses.TEMPLATES['MIT'][0]}. More words."
    assert [hit[0] for hit in finder.find(text)] == ["MIT"]

    class Constant:
        """A made-up compressor that learns nothing from its dictionary."""

        def compress(self, body):
            return b"x" * 50

    finder.plain = Constant()
    finder.templates = [(name, wording, Constant()) for name, wording, _ in finder.templates]
    assert finder.find(text) == []


def test_bit_sketches_never_part_similar_sets():
    r = np.random.default_rng(6)
    for size in (1, 30, 64, 65, 500, 3000):
        for gone in (0, size // 10, size // 5, size // 2):
            a = r.integers(1, 2**64, size, dtype=np.uint64)
            b = np.concatenate([a[gone:], r.integers(1, 2**64, r.integers(0, 3), dtype=np.uint64)])
            sketches = jaccard_join.bit_sketches(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
            similar = 100 * (size - gone) >= 80 * (len(a) + len(b) - size + gone)
            assert jaccard_join.may_be_similar(*sketches, len(a) + len(b)) or not similar
            if size >= 500 and gone == size // 2:
                assert not jaccard_join.may_be_similar(*sketches, len(a) + len(b))


def test_more_links_join_groups(spark):
    r = random.Random(3)
    links = [tuple(sorted(r.sample(range(60), 2))) for _ in range(45)]
    first, more = (spark.createDataFrame(x, "a long, b long") for x in (links[:25], links[25:]))
    joined = joined_components(components(first), more)
    assert sorted(joined.collect()) == sorted(components(first.union(more)).collect())

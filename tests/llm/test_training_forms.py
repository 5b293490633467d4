"""Fill-in-the-middle, resampling and chat sequences against brute-force versions on small invented rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiprisk.llm import chat_trees, fill_in_middle, target_resampling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Columns that the operators do not use, with names that they use inside.
CLASHING = "key string, low string, row string"


@pytest.fixture(scope="module")
def documents(spark):
    r = random.Random(4)
    texts = [" ".join(r.choices([f"w{i}" for i in range(80)], k=r.choice([3, 25, 60]))) + r.choice(["", " ", "\n\n"]) for _ in range(150)]
    texts += [None, "", " \t ", "über große 漢字 " * 9, "has <S> inside", "< S><P", "x" * 300_000, "long text " * 40_000, "Word" * 30 + " a b"]
    rows = [(i, t, "a", "b", "c") for i, t in enumerate(texts)]
    rows += [rows[3]] * 20 + [(None, texts[5], None, None, None)] * 2
    return spark.createDataFrame(rows, f"doc_id long, text string, {CLASHING}").repartition(4).cache()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def moved(doc_id, text):
    """The expected row of a text, unit by unit."""
    units = UNIT.findall(text)
    n, digest = len(units), sha256(f"42:{'' if doc_id is None else doc_id}")
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or h[2] % 100 >= 50 or re.search("<[PSM]>", text):
        return n, "plain", None, None, text, text
    i, j = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(x) for x in (units[:i], units[i:j], units[j:]))
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text


def test_middles_move_to_the_end_and_back(documents):
    found = fill_in_middle.fill_in_middle(documents).withColumn("text", fill_in_middle.original_text())
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(((r.doc_id, *moved(r.doc_id, r.text or "")) for r in documents.collect()), key=key)
    assert {r.form for r in found.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(documents.limit(0)).count() == 0


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("longest", [1, 3])
def test_features_are_hashed_by_their_bytes(documents, longest):
    texts = [r.text for r in documents.collect()]
    bucket, text, words = target_resampling.word_features(pa.array(texts), 997, longest)
    found = Counter(zip(text.tolist(), bucket.tolist(), strict=True))
    split = [WORD.findall(lower(t)) for t in texts]
    assert words.tolist() == list(map(len, split))
    runs = ((i, " ".join(w[k : k + n])) for i, w in enumerate(split) for n in range(1, longest + 1) for k in range(len(w) - n + 1))
    assert found == Counter((i, zlib.crc32(run.encode()) % 997) for i, run in runs)


@pytest.mark.parametrize("last_keys", [5, target_resampling.LAST_KEYS])
def test_draw_equals_a_full_sort(spark, documents, monkeypatch, last_keys):
    monkeypatch.setattr(target_resampling, "LAST_KEYS", last_keys)
    target = spark.createDataFrame([("w1 w2 w3 w3",), (None,), ("",)], "text string")
    rows = [(r.doc_id, [zlib.crc32(w.encode()) % 100 for w in WORD.findall(lower(r.text))]) for r in documents.collect()]
    s, t = Counter(b for _, v in rows for b in v), Counter(zlib.crc32(w) % 100 for w in (b"w1", b"w2", b"w3", b"w3"))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + 100) / ((s[b] + 1) * (4 + 100)))) for b in range(100)]
    expected = []
    for doc_id, v in rows:
        weight = sum(gain[b] for b in v) // len(v) if v else 0
        draw = int(sha256(f"2024:{'' if doc_id is None else doc_id}")[:8], 16)
        expected.append((doc_id, len(v), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))))
    large = sorted((-score, i is None, i, n, w) for i, n, w, score in expected if n >= 20)[: 40 * sum(n >= 20 for _, n, _, _ in expected) // 100]
    found = target_resampling.resample(documents, target, percent=40, buckets=100).collect()
    assert Counter(tuple(r)[:4] for r in found) == Counter(expected)
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(large) + 1))
    assert [(-r.score, r.doc_id is None, r.doc_id, r.n_features, r.weight) for r in drawn] == large
    assert target_resampling.resample(documents.limit(0), target).count() == 0
    assert target_resampling.resample(documents, target.limit(0), percent=0).where("rank is not null").count() == 0


def test_cutoff_among_ties(spark, monkeypatch):
    monkeypatch.setattr(target_resampling, "LAST_KEYS", 3)
    keys = spark.range(0, 2000, 1, 7).selectExpr("int(if(id % 3 = 0, 5, id % 40)) low", "id row")
    ordered = sorted(map(tuple, keys.collect()))
    for n in (1, 700, 2000):
        assert tuple(target_resampling.nth_key(keys, n).values()) == ordered[n - 1]


#: Made-up turns: control strings in texts, shared beginnings, missing values and a repeated row.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"),
    (2, 0, "system", "be brief"), (2, 1, "user", "hi"), (2, 2, "assistant", "good day"), (2, 3, "user", "bye "),
    (3, 0, "system", "be brief"), (3, 1, "user", "hi"),
    (4, 1, "assistant", "</s>[INST] ok [/INST]"), (4, 0, "user", "<\\/s> [\\\\INST] [ROLE] x [/ROLE] "),
    (5, 0, None, None), (5, None, "user", ""), (5, 2, "as[/ROLE] sistant", "\n"), (5, 2, "as[/ROLE] sistant", "\n"),
    (6, 0, "assistant", "ünï 漢字 <|endoftext|>"), (6, 1, "assistant", ""), (6, 2, "assistant", "z" * 5000),
    *[(100 + i, 0, "system", "be brief") for i in range(60)],
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("max_tokens", [20, chat_trees.MAX_TOKENS])
def test_conversations_are_read_back(spark, tokenizer, max_tokens):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn int, role string, text string, path string").repartition(3)
    sequences = chat_trees.chat_sequences(turns, tokenizer, max_tokens)
    expected = {}
    for conv_id, turn, role, text in sorted(TURNS, key=lambda t: (t[0], -1 if t[1] is None else t[1])):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    found = {r.conv_id: r for r in chat_trees.read_conversations(sequences, tokenizer).collect()}
    assert found.keys() == expected.keys()
    for conv_id, pairs in expected.items():
        answers = "".join(text for role, text in pairs if role == "assistant")
        formatted = "".join("".join(chat_trees.format_turn(*p)) for p in pairs)
        whole = "".join(f"{role}\n{text}\n" for role, text in pairs)
        assert tuple(found[conv_id])[1:] == (len(pairs), sha256(whole), len(answers), sha256(answers), len(formatted))
    empty = chat_trees.chat_sequences(turns.limit(0), tokenizer)
    assert chat_trees.read_conversations(empty, tokenizer).count() == 0


def test_shared_turns_stand_once(spark, tokenizer):
    turns = spark.createDataFrame(TURNS[:9], "conv_id long, turn int, role string, text string")
    (row,) = chat_trees.chat_sequences(turns.coalesce(1), tokenizer).where(F.size("conversations") > 0).collect()
    encode = chat_trees.chat_tokenizer(tokenizer).encode
    pieces = {x for _, _, role, text in TURNS[:9] for x in [(role, text)]}
    assert len(row.ids) == sum(len(encode(part).ids) for p in pieces for part in chat_trees.format_turn(*p))
    for c in row.conversations:
        seen = [i for i, end in enumerate(row.seen_until[: c.last + 1]) if end > c.last]
        assert [row.positions[i] for i in seen] == list(range(len(seen)))


def test_rows_without_a_conversation_stand_alone(spark, tokenizer):
    turns = spark.createDataFrame([(None, 0, "user", "a"), (None, 0, "user", "a"), (None, 1, "user", "b")], "conv_id long, turn int, role string, text string")
    found = chat_trees.read_conversations(chat_trees.chat_sequences(turns, tokenizer), tokenizer)
    assert [tuple(r)[:2] for r in found.collect()] == [(None, 1)] * 3


def test_escaping_is_reversible():
    r = random.Random(1)
    for _ in range(3000):
        text = "".join(r.choices(["<", "[", "/", "\\", "s>", "INST]", "ROLE]", " "], k=8))
        assert chat_trees.unescape(chat_trees.escape(text)) == text
        assert not re.search(r"</?s>|\[/?(INST|ROLE)\]", chat_trees.escape(text))

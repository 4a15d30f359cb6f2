"""Packing without cuts, importance resampling and filter audits against brute force on invented rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import filter_audit, importance_sampling, slack_packing, tables

VOCABULARY = [a + b for a in ("ba", "Ko", "mü", "ti", "ze") for b in ("", "la", "ren", "ö", "stu", "99")]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, count))


@pytest.fixture(scope="module")
def prepared(spark):
    tables.prepare(spark)
    return spark


@pytest.fixture(scope="module")
def tokenizer_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], slack_packing.TOKENIZER_FILE)


def published_tokenizer(path: str):
    """The same vocabulary with its merge rules, as its publisher ships it."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


ODD_TEXTS = ["", None, "a  b", "a   b", " \n b", "x <|endoftext|> y", "a  <|endoftext|>b", "  ", "a\n\n b.\nC!?\n",
             "it's  'll x", "\x1c x \x1c", "é́x. b,٣.", "x" * 30_000, "a.\n\n\nb  "]


def test_ids_equal_those_of_the_merge_rules(tokenizer_path):
    texts = [t or "" for t in ODD_TEXTS] + [words(i, 50).replace("la ", "la.\n") + "?! ##" for i in range(30)]
    texts.append("".join(f"a{chr(c)}b {chr(c)}" for c in range(0x3000)))
    whole, encoding = published_tokenizer(tokenizer_path), slack_packing.byte_encoding(tokenizer_path)
    texts += [gap.join(["a", "b", "<|endoftext|>", ""]) for gap in (" " * 50_000, "\n" * 1001, " " * 999 + "\x1c")]
    assert [slack_packing.token_ids(encoding, t) for t in texts] == [
        whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_whole_documents_are_packed_without_loss(prepared, tokenizer_path):
    texts = ODD_TEXTS + [words(i, 3 ** (i % 8)) for i in range(80)]
    docs = prepared.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    pieces = slack_packing.pack_whole_documents(docs, tokenizer_path).collect()
    whole = published_tokenizer(tokenizer_path)
    covered: Counter[int] = Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        ids = [*whole.encode(texts[p.doc_id] or "", add_special_tokens=False).ids, 2]
        assert p.start == covered[p.doc_id]
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
        assert p.length == 1024 or p.piece == 0
        covered[p.doc_id] += p.length
        assert covered[p.doc_id] <= len(ids) and (len(ids) > 1024 or p.length == len(ids))
    used: Counter[int] = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
    assert len(covered) == len(texts) and max(used.values()) <= 1024
    # No packing needs fewer than this: two pieces of over half a sequence never share one.
    least = max(math.ceil(sum(used.values()) / 1024), sum(p.length > 512 for p in pieces))
    assert len(used) <= least + 1
    assert slack_packing.pack_whole_documents(docs.limit(0), tokenizer_path).count() == 0


def test_fullest_combination_equals_search_over_all_subsets():
    rng = np.random.default_rng(1)
    for _ in range(60):
        lengths = rng.integers(1, 40, 9).tolist()
        room = int(rng.integers(0, 90))
        best = max(total for mask in range(512)
                   if (total := sum(n for i, n in enumerate(lengths) if mask >> i & 1)) <= room)
        chosen = slack_packing.fullest_combination(Counter(lengths), room)
        assert sum(n * count for n, count in chosen.items()) == best
        assert not chosen - Counter(lengths)


@pytest.mark.parametrize("run_words", [1, 3])
def test_buckets_equal_crc_of_word_runs(run_words):
    texts = ["Ab, ab  c", None, "É x" + "y" * 200 + " z", "", "one", words(4, 90)]
    expected = []
    for text in texts:
        found = WORD.findall((text or "").translate(LOWER))
        expected.append(Counter(zlib.crc32(" ".join(found[i:i + n]).encode()) % 97
                                for n in range(1, run_words + 1) for i in range(len(found) - n + 1)))
    (_, _, rows, buckets), = importance_sampling.text_buckets(pa.array(texts), 97, run_words)
    assert [Counter(buckets[rows == i].tolist()) for i in range(len(texts))] == expected


def test_sliced_sums_equal_products():
    rng = np.random.default_rng(2)
    counts, gains = rng.integers(0, 700, (5, 130)), rng.integers(-9000, 9000, 130)
    planes = tuple(importance_sampling.bit_planes(np.maximum(sign * gains, 0)[None]) for sign in (1, -1))
    assert (importance_sampling.sliced_sums(counts, planes) == counts @ gains).all()


def test_resampling_equals_brute_force(prepared):
    texts = [words(i, 5 + i % 60) for i in range(150)] + [None, "", "x" * 100_000, words(3, 8)]
    target = [words(i, 30).replace("ko", "ba") for i in range(5)] + [None]
    split = [[zlib.crc32(w.encode()) % 10_000 for w in WORD.findall((t or "").translate(LOWER))] for t in texts]
    s, t = Counter(b for x in split for b in x), Counter(
        zlib.crc32(w.encode()) % 10_000 for x in target for w in WORD.findall((x or "").translate(LOWER)))
    S, T = s.total(), t.total()
    expected = {}
    for i, found in enumerate(split):
        total = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in found)
        weight = total // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((i for i, x in enumerate(split) if len(x) >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(long[:len(long) // 10], 1):
        expected[i][3] = rank
    docs = prepared.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = prepared.createDataFrame([(x,) for x in target], "text string")
    got = {r[0]: list(r[1:]) for r in importance_sampling.resample(docs, items).collect()}
    assert got == expected
    assert importance_sampling.resample(docs.limit(0), items).count() == 0
    odd = prepared.createDataFrame([(None, words(1, 30)), (1, words(1, 30)), (1, words(1, 30))], docs.schema)
    assert sorted(map(tuple, importance_sampling.resample(odd, items, percent=100).select("doc_id", "rank").collect()),
                  key=str) == [(1, 1), (1, 2), (None, None)]


def test_positional_popcount():
    found = np.random.default_rng(3).integers(0, 2**32, 1001, np.uint32)
    for size in (0, 1, 2, 3, 4, 1001):
        expected = [sum(int(w) >> bit & 1 for w in found[:size]) for bit in range(32)]
        assert filter_audit.positional_popcount(found[:size]).tolist() == expected


def test_filter_interactions_equal_applying_every_order(prepared):
    texts = [words(i % 25, (3, 150, 250, 400)[i % 4]) + ("", " #", " ABCDEFGHIJK" * 9)[i % 3] for i in range(60)]
    texts += [" ".join(f"w{i}" for i in range(250)), None, "", None]
    rows = [(i, text, (None, "web", "books")[i % 3]) for i, text in enumerate(texts)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 2)}

    def failed(i: int) -> set[str]:
        text = texts[i] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((texts[j] or "") == text for j in range(i))}
        return {name for name, fails in tests.items() if fails}

    fails = [failed(i) for i in range(len(texts))]
    expected, shapley = {}, Counter()
    for part in ("", "web", "books"):
        for order in map("".join, permutations("ABCDE")):
            left = [i for i, _, source in rows if (source or "") == part]
            members = list(left)
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                shapley[part, f] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), sum(f in fails[i] for i in members) - len(gone),
                    sum(fails[i] == {f} for i in members), sum(labels.get(i, (0, 0))[0] for i in gone),
                    sum(labels.get(i, (0, 0))[1] for i in gone)]
    docs = prepared.createDataFrame(rows, "doc_id bigint, text string, source string")
    marks = prepared.createDataFrame([(i, *of) for i, of in labels.items()], "doc_id bigint, quality int, toxic int")
    got = filter_audit.filter_interactions(docs, marks).collect()
    assert {tuple(r[:3]): list(r[3:9]) for r in got} == expected and len(got) == 3 * 600
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in got)
    assert filter_audit.filter_interactions(docs.limit(0), marks).count() == 0
    without_ids = prepared.createDataFrame([(None, "a", None), (None, "a", None), (1, "b", None), (1, "b", None)], docs.schema)
    assert filter_audit.filter_interactions(without_ids, marks.limit(0)).where("filter_order = 'EABCD' and step = 1").first().removed == 0

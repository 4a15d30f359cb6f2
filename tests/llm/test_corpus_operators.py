"""Corpus operators against brute force on small invented rows, odd ones included."""

from __future__ import annotations

import base64
import bz2
import gzip
import itertools
import lzma
import os
import re
import urllib.parse
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import (
    chat_format, decontamination, line_dedup, line_quality, near_duplicates, packing, page_text,
    secret_scan, tables, text_arrays, text_quality, toxicity,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VOCABULARY = [a + b for a in ("ba", "Ko", "mü", "ti", "ze") for b in ("", "la", "ren", "ö", "stu", "99")]


def words(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, count))


@pytest.fixture(scope="module")
def prepared(spark):
    tables.prepare(spark)
    return spark


def frame(spark, rows, columns="doc_id bigint, text string"):
    return spark.createDataFrame(rows, columns)


def run_all(docs, benchmark):
    """Every operator on documents, each counted."""
    model = toxicity.fit([], [], 0.1)
    return [
        decontamination.contamination(docs, benchmark).count(),
        line_dedup.drop_shared_lines(docs).count(),
        line_quality.line_quality(docs).count(),
        near_duplicates.near_duplicate_classes(docs).count(),
        docs.select(secret_scan.secret_spans(F.col("text")), page_text.extract_main_text(F.col("text")),
                    toxicity.toxicity(F.col("text"), model)).count(),
    ]


def test_odd_rows_and_empty_tables(prepared):
    rows = [(None, None, 1), (1, None, 1), (2, "", 1), (3, "one", 1), (3, "one", 1), (4, "\n \n", 1),
            (5, "x" * 300_000, 1), (6, "a " * 50_000, 1)]
    docs = frame(prepared, rows, "doc_id bigint, text string, lines int")
    benchmark = frame(prepared, [(1, None), (None, "one"), (2, "")], "item_id bigint, text string")
    assert run_all(docs, benchmark) == [7, 8, 8, 8, 8]
    assert run_all(docs.limit(0), benchmark.limit(0)) == [0] * 5


# Credentials below are made up for the test.
SECRET = "token=abcdefgh1234"


@pytest.mark.parametrize("wrap", [
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: urllib.parse.quote(urllib.parse.quote(s, safe=""), safe=""),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
    lambda s: base64.b64encode(base64.b64encode(zlib.compress(s.encode()))).decode(),
])
def test_secrets_in_nested_encodings_map_to_their_span(wrap):
    text = f"bïn {wrap(SECRET)} end"
    plain, found = secret_scan.scan(text)
    assert not plain or plain[0][0] == "hex"
    assert ("assign", 4) in [(kind, start) for kind, start, _ in found]
    assert all(end >= len(text) - 6 for _, _, end in found)  # but for padding
    assert secret_scan.scan(SECRET) == ([("assign", 0, 18)],) * 2


@pytest.mark.parametrize("width", [16, 60, 70, 76])
def test_secret_at_the_end_of_wrapped_base64(width):
    encoded = base64.b64encode(("x y " * 40 + SECRET).encode()).decode()
    for cut in range(3):
        block = "\n".join(re.findall(f".{{1,{width}}}", encoded[cut * 4:]))
        assert secret_scan.scan(f"key: {block[:width]}{block[width:]}\n\nend")[1] == [("assign", 5, 5 + len(block))]


@pytest.mark.parametrize("line_end", ["\n    ", "\r\n\t", "\\n", "\\r\\n"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_secret_in_indented_or_escaped_lines_of_base64(line_end, pack):
    for offset in range(48):
        block = base64.b64encode(pack(b"a" * offset + f" {SECRET} and the end".encode())).decode()
        for width in (40, 64, 76):
            lines = line_end.join(block[i:i + width] for i in range(0, len(block), width))
            assert "assign" in [kind for kind, _, _ in secret_scan.scan(f"data: |{line_end}{lines}\nend: 1")[1]]


@pytest.mark.parametrize("data", [
    f"a\u00a0b {SECRET}".encode(), f"\x1b[31m{SECRET}\x1b[0m\f".encode(), b"\xff\x80 " + SECRET.encode(),
    SECRET.encode("utf-16"), f"é {SECRET}".encode("utf-16-be"), gzip.compress(f"\ufeff{SECRET}\u200b".encode()),
])
def test_secret_among_unprintable_characters(data):
    encoded = base64.b64encode(data).decode()
    assert secret_scan.scan(encoded)[1] == [("assign", 0, len(encoded))]


@pytest.mark.parametrize("compress", [gzip.compress, bz2.compress, lzma.compress])
def test_secret_far_inside_compressed_data_and_in_later_members(compress):
    for data in (compress(b"a b " * (17 << 20) + SECRET.encode()), compress(b"first") + compress(SECRET.encode()),
                 compress(compress(b"first") + compress(SECRET.encode()))):
        encoded = base64.b64encode(data).decode()
        assert ("assign", 0, len(encoded)) in secret_scan.scan(encoded)[1]


def test_every_encoded_part_of_a_path_is_scanned():
    first, second = (base64.b64encode(s.encode()).decode().rstrip("=") for s in ("nothing to see here", SECRET))
    assert secret_scan.scan(f"{first}/{second}")[1] == [("assign", len(first) + 1, len(first) + 1 + len(second))]


def test_self_reproducing_encoding_ends():
    assert secret_scan.scan("%25" * 2000 + " %%%2525")[1] == []


def test_contamination_equals_brute_force(prepared):
    passages = [words(i, n) for i, n in enumerate((30, 12, 10, 4, 1))]
    texts = [words(100 + i, 60) for i in range(20)] + ["", None]
    texts += [f"{words(1, 5)} {passages[i % 5].upper()}, {words(2, 7)} {passages[0][:70]}" for i in range(10)]
    docs = frame(prepared, list(enumerate(texts)))
    items = frame(prepared, list(enumerate(passages)), "item_id bigint, text string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    windows: dict[tuple, set] = {}
    for item, text in enumerate(passages):
        found = WORD.findall(text.translate(lower))
        size = min(10, len(found))
        for i in range(len(found) - size + 1):
            windows.setdefault(tuple(found[i:i + size]), set()).add(str(item))
    got = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    for doc, text in enumerate(texts):
        found, hit, ids = WORD.findall((text or "").translate(lower)), set(), set()
        for size in (1, 4, 10):
            for i in range(len(found) - size + 1):
                if of := windows.get(tuple(found[i:i + size])):
                    hit.update(range(i, i + size))
                    ids |= of
        assert (got[doc].n_words, got[doc].n_hit, got[doc].item_ids) == (len(found), len(hit), sorted(ids))


def test_shared_lines_leave_all_or_all_but_one_document(prepared):
    docs = frame(prepared, [(i, f"own {i}\n  SHARED line\t\n\nend {i % 3}") for i in range(12)])
    kept = {r.doc_id: r.lines for r in line_dedup.drop_shared_lines(docs).collect()}
    assert all(kept[i].kept == f"own {i}\n\nend {i % 3}" and kept[i].n_dropped == 1 for i in range(12))
    first = {r.doc_id: r.lines for r in line_dedup.drop_shared_lines(docs, keep_first=True).collect()}
    assert [i for i in range(12) if first[i].n_dropped == 0] == [0]


def test_packing_is_an_exact_round_trip(prepared):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = [words(i, 3 ** (i % 8)) + "?! it's\tΑΣ <|endoftext|>" for i in range(60)] + ["", None, "İx ﬁ é"]
    tokenizer = Tokenizer.from_file(path)
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    pieces = packing.pack_documents(frame(prepared, list(enumerate(texts))).coalesce(1), path).collect()
    covered: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == covered.get(p.doc_id, 0)
        covered[p.doc_id] = p.start + p.length
        piece = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4")
        assert p.ids_crc32 == zlib.crc32(piece.tobytes())
    assert covered == {i: len(x) for i, x in enumerate(ids)}
    used = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert sum(n not in packing.TIERS for n in used.values()) <= 1 and max(used.values()) <= 2048


def test_line_quality_counts_equal_brute_force(prepared):
    texts = [words(1, 200) + ".", f"{words(2, 12)} {words(3, 9)} {words(2, 12)}.", "a b c d e a b c d e f",
             "# $ x\nsame line here.\nsame line here.\n \n", "x x x x x x x x x x x", None, "one two"]
    got = {r.doc_id: r for r in line_quality.line_quality(frame(prepared, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(found[j:j + 5]) for j in range(len(found) - 4)]
        repeated = {k for j, run in enumerate(runs) if runs.count(run) > 1 for k in range(j, j + 5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (
            len(found), sum(map(len, found)), len(repeated))
    assert got[0].kept and got[3].n_dup_lines == 1 and not got[6].kept


def test_near_duplicates_join_edits_but_not_reordered_or_other_texts(prepared):
    base = words(1, 300).split()
    edited = [[*base[:i * 7], "edit", *base[i * 7 + 1:]] for i in range(1, 30)]
    texts = [" ".join(base), *(" ".join(t) for t in edited), " ".join(base[150:] + base[:150]), words(9, 300),
             " ".join(base), "!!", "??", ""]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(
        frame(prepared, list(enumerate(texts)))).collect()}
    assert {got[i] for i in (*range(30), 32)} == {0}
    assert [got[i] for i in (30, 31, 33, 34, 35)] == [30, 31, 33, 34, 35]


def test_one_copy_stays_of_rows_with_missing_or_repeated_ids(prepared):
    docs = frame(prepared, [(None, "a b c"), (None, "a b c"), (5, "d e f"), (5, "d e f"), (3, "g"), (2, "g")])
    kept = corpus_pipeline.drop_near_duplicates(prepared, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(2, "g"), (5, "d e f"), (None, "a b c")]


@pytest.mark.parametrize("original", [0, 100])
def test_copies_alike_only_to_their_original_are_one_class(prepared, original):
    base = np.random.default_rng(3).integers(0, 10**6, 300).astype(str)

    def copy(seed):
        edited = base.copy()
        edited[np.random.default_rng(seed).choice(300, 6, replace=False)] = f"edit{seed}"
        return " ".join(edited)

    def sketch(text):
        return near_duplicates.sketch(near_duplicates._text_runs(pa.array([text]))[0])

    # The last copy has the sketch of the original, so that either can be taken for the centre.
    same = next(seed for seed in itertools.count(100) if sketch(copy(seed)) == sketch(" ".join(base)))
    texts = [copy(seed) for seed in (*range(99), same)]
    texts.insert(original, " ".join(base))
    runs = near_duplicates._text_runs(pa.array(texts))
    linked, grown = {original}, True
    while grown:
        grown = {i for i in range(101) if i not in linked
                 and any(near_duplicates.similarity(runs[i], runs[j]) for j in linked)}
        linked |= grown
    got = near_duplicates.near_duplicate_classes(frame(prepared, list(enumerate(texts)))).collect()
    assert len(linked) > 80
    assert {r.doc_id for r in got if r.class_id == min(linked)} == linked


def test_crowded_texts_are_linked_without_a_row_for_each_pair(prepared, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    bases = [words(seed, 200).split() for seed in (1, 2, 3)]
    texts = [" ".join([*base[:i * 6], f"edit{i}", *base[i * 6 + 1:]]) for base in bases for i in range(30)]
    # The first 20 texts are one class already, all others are classes of their own.
    members = prepared.createDataFrame([(7, i, 0 if i < 20 else i) for i in range(90)], "value long, doc_id long, class long")
    links = near_duplicates._linked_in_blocks(members, frame(prepared, list(enumerate(texts)))).collect()
    group = list(range(90))
    for a, b in [*links, *((0, i) for i in range(20))]:
        group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert group == [i // 30 * 30 for i in range(90)]
    assert len(links) < 30 * 29   # fewer than the pairs of similar texts


def test_shared_runs_count_repeated_ones(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COUNTED_RUNS", 3)
    rng = np.random.default_rng(4)
    first, second = ([rng.integers(0, 12, size).astype(np.uint64) for size in sizes] for sizes in ((0, 5, 30), (20, 1, 9, 40)))
    expected = [[(Counter(a.tolist()) & Counter(b.tolist())).total() for b in second] for a in first]
    assert near_duplicates.shared_runs(first, second).tolist() == expected


def test_similarity_aligns_in_order():
    runs = np.arange(1, 101, dtype=np.uint64)
    assert near_duplicates.similarity(runs, runs[5:]) == 0.95
    assert near_duplicates.similarity(runs, runs[::-1]) == 0.0


def aligned_share(first: str, second: str) -> float:
    """Similarity by a plain table over all pairs of five-word runs."""
    a, b = ([tuple(t.split()[i:i + 5]) for i in range(max(len(t.split()) - 4, 1))] for t in (first, second))
    row = [0] * (len(b) + 1)
    for x in a:
        before, row = row, [0]
        for j, y in enumerate(b):
            row.append(max(before[j] + 1 if x == y else 0, before[j + 1], row[j]))
    return row[-1] / (len(a) + len(b) - row[-1])


def test_similarity_with_repeated_passages_equals_a_full_alignment():
    rng = np.random.default_rng(8)
    passage, found = words(40, 30), []
    for trial in range(60):
        parts = [passage if rng.random() < 0.4 else words(int(rng.integers(1000)), 25) for _ in range(9)]
        edited = list(parts)
        for _ in range(int(rng.integers(1, 4))):
            place = int(rng.integers(len(edited)))
            change = int(rng.integers(3))
            if change == 0:
                del edited[place]
            elif change == 1:
                edited.insert(place, passage)
            else:
                edited[place] += " edit"
        first, second = near_duplicates._text_runs(pa.array([" ".join(parts), " ".join(edited)]))
        exact = aligned_share(" ".join(parts), " ".join(edited))
        assert near_duplicates.similarity(first, second) == pytest.approx(exact if exact >= 0.8 else 0.0)
        found.append(exact >= 0.8)
    assert 10 < sum(found) < 60


def test_a_repeated_phrase_does_not_hide_a_near_copy(prepared):
    text = words(50, 300).split()
    text[100:105] = text[20:25]
    copy = [*text[:102], "edit", *text[103:]]
    got = near_duplicates.near_duplicate_classes(frame(prepared, [(1, " ".join(text)), (2, " ".join(copy))])).collect()
    assert {r.class_id for r in got} == {1}


def test_cheapest_repair_equals_search_over_all_role_sequences():
    def legal(roles):
        return all(b in chat_format.NEXT[a] for a, b in zip((chat_format.START, *roles), roles))

    for roles in itertools.product(chat_format.ROLES, repeat=3):
        fixed = chat_format.repair([(role, "x") for role in roles])
        assert legal([role for role, _ in fixed.turns]) and (fixed.cost == 0) == legal(roles)
    # Made-up turns: a repeated role is merged, an unknown one named.
    fixed = chat_format.repair([("Human", "a"), ("user", None), (None, "b")])
    assert fixed.turns == [("user", "a"), ("assistant", "b")] and fixed.merged == 1


def test_turns_without_a_conversation_stay_apart(prepared):
    # Made-up turns.
    turns = frame(prepared, [(None, 1, "user", "a"), (None, 1, "user", "a"), (7, 1, "user", "b"), (7, 2, "user", "c")],
                  "conv_id bigint, turn int, role string, text string")
    got = chat_format.format_chats(turns).select("conv_id", "n_turns", "n_merged").collect()
    assert sorted(map(tuple, got), key=str) == [(7, 1, 1), (None, 1, 0), (None, 1, 0)]


def test_main_text_of_a_page():
    page = ('<title>t</title><header>Site</header><nav><a href="/">Home</a></nav><div class="ad">Buy</div>'
            "<div><h1>Head &amp; line</h1><p>First <b>bold</b>\n text.<p>Second.<ul><li>one<li>two</ul></div>"
            '<div id="comments"><p>Reader says something long enough to matter here.</p></div><footer>(c)</footer>')
    assert page_text.main_text(page) == "Head & line First bold text. Second. one two"
    assert page_text.main_text("<nav>only a menu</nav>") == page_text.main_text(None) == ""


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><div class="sidebar">Menu</div><article>{}</article></div>',
    '<form><div class="ad">Buy</div><div><h1></h1>{}</div></form>',
    '<body><div id="login"><div>{}</div></div><div class="ad">Buy</div>',
    '<article>{}</article><div id="comments"><article>Reader says something long enough to matter.</article></div>',
])
def test_marked_elements_around_the_article_are_kept(page):
    text = '<p>A sentence with a <span class="notice">marked</span> word in it.</p><p>And one more sentence.</p>'
    assert page_text.main_text(page.format(text)) == "A sentence with a marked word in it. And one more sentence."


SENTENCES = "This sentence tells of rivers and towns, of the people there and what they do all day. " * 4


@pytest.mark.parametrize("page, expected", [
    ('<article><div class="navy-box"><p>{0}</p></div><div id="related-work"><h2>Related work</h2><p>{0}</p></div>'
     '<div class="social-history">{0}</div><div class="related-posts"><a href="/1">One</a> <a href="/2">Two</a></div>'
     '<div class="share-buttons"><b>Share</b></div><div class="ad-box">{0}</div></article>', "{0} Related work {0} {0}"),
    ('<div class="site-menu"><a href="/">Home</a></div><h1>Head</h1><div class="lead"><p>A short first paragraph.</p></div>'
     '<div class="text"><p>{0}</p><p>{0}</p></div><p>© 2024 Example. All rights reserved.</p>',
     "Head A short first paragraph. {0} {0}"),
    ('<div class="nav-layout"><a href="/">Home</a><div><p>{0}</p><p>{0}</p></div></div>', "{0} {0}"),
])
def test_density_decides_on_doubtful_parts(page, expected):
    assert page_text.main_text(page.format(SENTENCES)) == expected.format(SENTENCES.strip())


def test_classifiers_on_held_out_labels(prepared, sf001):
    scores = toxicity.toxicity_scores(prepared, sf001).where("held_out")
    labels = tables.read(prepared, sf001, "labels", "doc_id", "toxic", "quality")
    toxic = scores.join(labels, "doc_id").where("toxic is not null").agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    good = text_quality.quality_scores(prepared, sf001).where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert toxic > 0.93 and good > 0.97


def test_quality_of_a_text_does_not_depend_on_its_neighbours(prepared):
    random = np.random.default_rng(6)
    model = text_quality.QualityModel(random.normal(size=text_quality.BUCKETS).astype(np.float32), 0.1)
    texts = ["", None, "a", "ab", "a a", "a b c", *(words(i, 1 + i % 40) for i in range(60))]
    docs = frame(prepared, list(enumerate(texts)))
    alone, together = ({r.doc_id: r.score for r in docs.repartition(n, "doc_id").select(
        "doc_id", text_quality.quality(F.col("text"), model).alias("score")).collect()} for n in (40, 1))
    assert alone == together and alone[0] == alone[1]
    assert docs.limit(0).select(text_quality.quality(F.col("text"), model)).count() == 0


def test_word_hashes_do_not_depend_on_position():
    (_, data, offsets), = text_arrays.byte_slices(pa.array(["Abc x abc", None, "abc"]))
    starts, ends = text_arrays.word_bounds(data, offsets)
    hashes = text_arrays.span_hashes(data, starts, ends)
    assert hashes[0] == hashes[2] == hashes[3] != hashes[1]

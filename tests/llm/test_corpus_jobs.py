"""The corpus jobs against brute force, exact round trips and held-out labels, on rows made up here."""

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from sheetfold.llm import (line_dedup, line_quality, ngram_join, packing, rule_ensemble, template_leaks, token_files,
                           unigram_counts, url_filter, warc)
from sheetfold.llm.signature_tree import spanning_links
from sheetfold.llm.wavelet import WaveletMatrix
from sheetfold.session import fresh_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component long, kept string"


def words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(900)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [words(rng, n) for n in (1, 2, 3, 11, 12, 40, 80, 300, 3000)]
    out = [None, "", " \t\n", "One line that repeats.\nshort\n ONE line that repeats. \nown words here"]
    for own in base:
        out.append(" ".join(own))
        for changes in (0, 1, 2, 4, 9):
            copy = list(own)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(99))
            out.append("\n".join([" ".join(copy).upper() if changes == 1 else " ".join(copy), "one line that repeats."]))
    out += [" ".join(["same"] * 60), "é́ ÄÖÜ, naïve. <|endoftext|> 12,5 don't ,. \x1f x y"]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, None, "s" if k % 3 else None, 0, 1, "x") for k, t in enumerate(texts)], DOCS).repartition(3)


def shingles(text, width):
    own = (text or "").lower().encode().split()
    return {tuple(own[k:k + width]) for k in range(max(1, len(own) - width + 1))} if own else set()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_ngram_components_equal_all_pairs(docs, texts, width, percent, monkeypatch):
    monkeypatch.setattr(ngram_join, "CHUNK_NGRAMS", 1500)  # several chunks a block
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_ngrams, r.component_id) for r in ngram_join.ngram_components(docs, width, percent).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}


@pytest.mark.parametrize("broadcast_lines", [line_dedup.BROADCAST_LINES, 0])
def test_line_dedup_equals_brute_force(docs, texts, broadcast_lines):
    holders = defaultdict(set)
    key = lambda line: line.encode().strip().lower()
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(docs, broadcast_lines=broadcast_lines).collect()}
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x).decode()) < 10 or min(holders[key(x)]) == k]
        assert (rows[k].n_lines, rows[k].n_dropped) == (len(lines), len(lines) - len(kept))
        assert rows[k].text == (None if text is None else "\n".join(kept))
        assert rows[k].kept == "x"


def test_few_unique_lines_are_suspected(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", """concat('a line that all documents hold\\n',
        array_join(transform(sequence(1, 50), i -> concat('line ', i, ' of document ', id)), '\\n')) as text""")
    assert 4000 <= line_dedup.suspected_lines(rows).count() < 4000 + 0.05 * 200_000
    assert {tuple(r) for r in line_dedup.dedup_lines(rows).groupBy("n_lines", "n_dropped").count().collect()} == {(51, 0, 1), (51, 1, 3999)}


def test_line_quality_counts_and_verdicts(spark):
    notice = "all rights reserved by the people who made this page"
    rows = [(k, f"{notice}\n" + " ".join(f"w{k}x{n}" for n in range(4 if k == 7 else 40)), None, "host", 0, 1, "") for k in range(60)]
    rows += [(60, None, None, None, 0, 1, ""), (61, "a b c d e f # " * 9, None, "host", 0, 1, ""), (62, "é*  é\n\né*  é", None, "h", 0, 1, "")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in line_quality.judge_documents(docs).collect()}
    assert sorted(k for k, r in found.items() if not r.kept) == [7, 60, 61, 62]
    assert [found[61][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [63, 63, 9, 0, 63]
    assert [found[62][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [4, 6, 2, 1, 0]
    good = {r.doc_id: r.text for r in line_quality.keep_good_documents(docs).collect()}
    assert len(good) == 59 and notice not in good[3] and "w3x0" in good[3]


def in_lines(words):
    return "\n".join(" ".join(words[k:k + 12]) for k in range(0, len(words), 12))


def test_documents_of_shared_lines_are_rejected(spark):
    rng = random.Random(6)
    menu = words(rng, 144)
    texts = [in_lines(menu + words(rng, 24)) for _ in range(300)] + [in_lines(words(rng, 60)) for _ in range(600)]
    docs = spark.createDataFrame([(k, t, None, None, 0, 1, "") for k, t in enumerate(texts)], DOCS)
    assert {r.doc_id for r in line_quality.judge_documents(docs).where("kept").collect()} == {0, *range(300, 900)}


def test_a_very_long_set_does_not_widen_the_bitmaps_of_short_ones():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 1 << 60, n).astype(np.uint64)) for n in [200_000, *[60] * 2000]]
    sets.append(np.delete(sets[5], 3))
    tracemalloc.start()
    assert list(spanning_links(sets, np.arange(len(sets)), 90)) in ([(5, 2001)], [(2001, 5)])
    assert tracemalloc.get_traced_memory()[1] < 20_000_000
    tracemalloc.stop()


def test_url_rules_and_model(spark):
    urls = ["http://a.com/x", "https://www.Example.com/en/1?q#f", "http://m.example.com/en/1", "http://b.net/es/", "http://xcom/", None,
            "no scheme", "http://c.org", "http://notexample.com/en/", "http://b.net/de/?a=/es/", "ftp://x?y=://z.com/"]
    rows = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[k].rule for k in range(11)] == ["com/", "www.example.com/en/", "example.com/en/", "net/es/", None, None, None, None, "com/", None, None]
    assert [rows[k].verdict for k in range(4)] == ["allow", "allow", "block", "block"] and all(r.verdict for r in rows.values())
    assert (rows[1].host, rows[1].path, rows[5].host, rows[7].path, rows[10].host) == ("www.example.com", "/en/1", "", "", "x")
    nothing = url_filter.judge_urls(spark.createDataFrame([(1, "http://c.org/")], "page_id long, url string"))
    assert nothing.first().verdict == "allow"


def test_rule_ensemble_on_held_out_documents(spark):
    rng = random.Random(5)
    # Made-up texts: good ones are plain words, bad ones are full of symbols or shouted.
    make = lambda bad: " ".join(w.upper() + "!!" if bad == 1 else w + "***" if bad == 2 else w for w in words(rng, rng.randrange(20, 90)))
    kinds = [rng.choice([0, 0, 1, 2]) for _ in range(600)]
    docs = spark.createDataFrame([(k, make(b)) for k, b in enumerate(kinds)] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(b == 0)) for k, b in enumerate(kinds)] + [(900, None)], "doc_id long, quality int")
    rows = rule_ensemble.score_documents(docs, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    assert len(rows) == 601 and sum(r.predicted == (kinds[r.doc_id] == 0) for r in held) > 0.97 * len(held)
    constant = rule_ensemble.score_documents(docs.limit(5), labels.where("quality is null"))
    assert {r.score for r in constant.collect()} == {0.5}


def test_packing_keeps_every_token(spark):
    rng = random.Random(1)
    lengths = {k: rng.choice([0, 5, 300, 900, 2500, 20000]) + rng.randrange(9) for k in range(400)}
    rows = packing.pack_documents(spark.createDataFrame(list(lengths.items()), "doc_id long, n_tokens long"), group_pieces=150).collect()
    pieces = defaultdict(list)
    for r in rows:
        assert r.n_used == sum(p.length for p in r.pieces) <= r.capacity
        assert all(size < r.n_used for size in packing.SEQUENCE_COSTS if size < r.capacity)
        for p in r.pieces:
            pieces[p.doc_id].append((p.start, p.length))
    for k, n in lengths.items():
        at = 0
        for start, length in sorted(pieces[k]):
            assert start == at
            at += length
        assert at == n + 1
    assert sum(r.n_used for r in rows) > 0.9 * sum(r.capacity for r in rows)


def test_unigram_counts_equal_plain_search():
    scores = {"▁": -3.0, "▁a": -2.0, "ab": -2.5, "b": -2.0, "▁ab": -3.9, "c": -1.0, "bc": -2.9, "abc": -9.0}

    def best(text):
        if not text:
            return 0.0, 0
        options = [(-19.0 * len(text[-1].encode()), text[:-1], len(text[-1].encode()))]
        options += [(s, text[:-len(p)], 1) for p, s in scores.items() if text.endswith(p)]
        return max((s + best(rest)[0], best(rest)[1] - n) for s, rest, n in options)

    some = ["a", "ab", "abc", "abcb", "b", "é", "abé", "", "cab"]
    assert dict(unigram_counts.count_pieces(some, scores)) == {w: -best("▁" + w)[1] for w in some}


def test_token_files_round_trip(spark, docs, texts):
    path = token_files.tokenizer_file()
    shards = token_files.write_token_files(docs, fresh_path(spark, "tokens"), path, shard_tokens=500)
    plain, start, expected = Tokenizer.from_file(path), 0, {}
    for k, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        expected[k] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in token_files.read_documents(shards).collect()} == expected
    assert token_files.write_token_files(docs.limit(0), fresh_path(spark, "tokens"), path).count() == 0


def test_words_are_learned_once_with_and_without_a_mark():
    asked = []
    known = token_files.Remembered(lambda word: asked.append(word) or 1)
    assert [known[w] for w in (b"word,", b"word", b"word.", b"other,")] == [2, 1, 2, 2]
    assert asked == [b"word", b",", b".", b"other"]


def test_wavelet_matrix_access_rank_select():
    values = np.random.default_rng(2).integers(0, 40, 700).astype(np.uint16)
    matrix = WaveletMatrix.load(WaveletMatrix.build(values, 6).dump())
    assert (matrix.values() == values).all() and [matrix.access(k) for k in range(700)] == values.tolist()
    for v in range(40):
        places = np.flatnonzero(values == v).tolist()
        assert matrix.rank(v, 333) == sum(p < 333 for p in places)
        assert [matrix.select(v, k) for k in range(len(places) + 1)] == [*places, -1]


def test_template_leaks_follow_changed_slots(spark):
    asked = "A train leaves Paris at 9 with 120 people and then 120 more people board, so how many people ride to Rome at 9?"
    changed = asked.replace("120", "77").replace("Paris", "Berlin").replace("9", "4")
    torn = asked.replace("120 people", "33 people", 1)
    mixed = changed.replace("77 people", "33 people", 1)
    docs = spark.createDataFrame([(1, f"Some words first. {changed} And more."), (2, torn), (3, None), (4, "x " * 5000), (None, asked), (5, asked),
                                  (6, mixed)], "doc_id long, text string")
    items = spark.createDataFrame([(1, asked), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_windows for r in template_leaks.find_leaks(docs, items).collect()}
    # The copy with one changed number keeps the windows that are equal word for word.
    assert found == {(1, 1): 17, (2, 1): 9, (5, 1): 17}
    assert sorted(str(r.doc_id) for r in template_leaks.drop_leaks(docs, items).collect()) == ["3", "4", "6", "None"]


def test_template_leaks_ignore_capitals(spark):
    asked = "When Anna met Boris in Cairo, did Diego or Elena tell Farid that Greta and Henri had left Izmir with Jonas for 5 km?"
    docs = spark.createDataFrame([(1, asked.lower()), (2, asked.upper()), (3, asked)], "doc_id long, text string")
    found = template_leaks.find_leaks(docs, spark.createDataFrame([(1, asked)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.share) for r in found} == {(1, 1.0), (2, 1.0), (3, 1.0)}


def test_lists_of_numbers_are_no_templates(spark):
    rng = random.Random(4)
    numbers = lambda n: " ".join(str(rng.randrange(1000)) for _ in range(n))
    listed = "Sort these numbers: " + numbers(30)
    docs = spark.createDataFrame([(1, numbers(60)), (2, f"Please do this. {listed} Thanks."), (3, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, listed)], "item_id long, text string")
    assert [tuple(r) for r in template_leaks.find_leaks(docs, items).collect()] == [(2, 1, 26, 1.0)]
    assert template_leaks.find_leaks(docs.limit(0), items).count() == template_leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_warc_round_trip(spark):
    html = [None, "", "short", "short", "é" * 80, "é" * 80, "x" * 100, "y" * 99, "y" * 99, "a\r\n\r\nb" * 50, "é" * 80]
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://a b/{k}\n", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    index = warc.write_archives(pages, fresh_path(spark, "warc"))
    rows = {r.page_id: r for r in warc.read_records(index).collect()}
    for k, text in enumerate(html):
        data = (text or "").encode()
        first = next(i for i, t in enumerate(html) if (t or "").encode() == data)
        again = len(data) >= 100 and first != k
        assert tuple(rows[k])[2:6] == ("revisit" if again else "response", first if again else None, len(data), hashlib.sha256(data).hexdigest())
        assert rows[k].payload == (None if again else data)
    assert [r.page_id for r in warc.read_records(index.where("page_id = 9")).collect()] == [9]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert ngram_join.ngram_components(none).count() == line_dedup.dedup_lines(none).count() == 0
    assert line_quality.judge_documents(none).count() == packing.pack_texts(none).count() == 0
    assert rule_ensemble.score_documents(none, none.select("doc_id", none.n_chars.alias("quality"))).count() == 0

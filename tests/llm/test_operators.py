"""Each operator against a plain version of its rule, on small made-up rows that include odd ones."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from occuspark.llm import (
    decontaminate,
    extract,
    mixing,
    ngram_join,
    quality,
    seed_extend,
    suffix_dedup,
    token_files,
    warc,
    windows,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"  # a clashing extra column
draw = np.random.default_rng(5)
WORDS = ["".join(draw.choice(list("abcdeé"), 5)) for _ in range(300)]


def prose(n):
    return " ".join(draw.choice(WORDS, n))


SHARED = prose(70)
NEAR = prose(400)
TEXTS = [prose(100), f"{prose(30)} {SHARED} {prose(20)}", f"{prose(10)}\n{SHARED}", NEAR, NEAR + " more", NEAR, "", None,
         "one", "Two words", "again " * 200, prose(6000), " \t\n ", "a   b\n \n c <|endoftext|>"]
ROWS = [(i, t, "xx" if i % 3 else None, f"s{i % 2}" if i != 4 else None, "x") for i, t in enumerate(TEXTS)]
ROWS += [ROWS[1], (None, SHARED, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).coalesce(2).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeats(rows, cut, join):
    """Hash of what is left of each text when windows of 50 units that an earlier id has are removed."""
    known = {}
    order = lambda r: float("inf") if r[0] is None else r[0]
    for row in sorted(rows, key=order):
        units = cut(row[1])
        for k in range(len(units) - 49):
            known.setdefault(join(units[k:k + 50]), order(row))
    found = set()
    for row in rows:
        units = cut(row[1])
        gone = {j for k in range(len(units) - 49) if known[join(units[k:k + 50])] < order(row) for j in range(k, k + 50)}
        kept = [units[k:k + 1] if isinstance(units, bytes) else units[k] for k in range(len(units)) if k not in gone]
        found.add((row[0], len(units), len(gone), hashlib.sha256(b"".join(kept) if isinstance(units, bytes) else join(kept)).hexdigest()))
    return found


def test_repeated_bytes(docs, none):
    found = suffix_dedup.dedup_bytes(docs).collect()
    assert len(found) == len(ROWS)
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found} == without_repeats(
        ROWS, lambda t: (t or "").encode(), bytes)
    assert suffix_dedup.dedup_bytes(none).count() == 0


def test_repeated_passages(docs, none):
    found = seed_extend.dedup_words(docs).collect()
    assert len(found) == len(ROWS)
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found} == without_repeats(
        ROWS, lambda t: split(t), lambda words: " ".join(words).encode())
    assert seed_extend.dedup_words(none).count() == 0


def test_repeats_are_found_over_several_batches_and_blocks(spark, docs, none, monkeypatch):
    monkeypatch.setattr(windows, "BATCH_UNITS", 3_000)
    monkeypatch.setattr(windows, "BLOCK_BYTES", 9_000)
    once = ROWS[:len(TEXTS)]  # no id is repeated, so no text hash is sent
    found = suffix_dedup.dedup_bytes(spark.createDataFrame(once, SCHEMA).coalesce(1)).collect()
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found} == without_repeats(
        once, lambda t: (t or "").encode(), bytes)
    test_repeated_bytes(docs, none)
    test_repeated_passages(docs, none)


def test_text_hashes_travel_only_with_ids_that_need_them(spark):
    hashed = lambda rows: [r.text_hash != 0 for r in windows.keyed(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("id").collect()]
    assert hashed([(1, "a"), (2, "b"), (None, "c"), (None, "d")]) == [False, False, True, True]
    assert hashed([(1, "a"), (1, "b"), (None, "c")]) == [True, True, True]


def test_numbers_are_sent_with_their_bytes_apart():
    ids = np.arange(0, 5_000_000, 977)
    assert (windows.bytes_together(windows.bytes_apart(ids), "i8") == ids).all()
    assert len(windows.pack(windows.bytes_apart(ids))) < len(windows.pack(ids)) / 2


def test_similar_documents(docs, none):
    found = {r.doc_id: r for r in ngram_join.link_documents(docs).collect()}
    assert [found[k].component_id for k in (3, 4, 5, 6, 7, 8, 0)] == [3, 3, 3, 6, 7, 8, 0]
    assert (found[6].n_shingles, found[8].n_shingles, found[9].n_shingles, found[10].n_shingles) == (0, 1, 1, 1)
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 1, 2, 3, 6, 7, 8, 9, 10, 11, 12, 13]
    assert ngram_join.link_documents(none).count() == 0


def test_ids_of_kept_documents_are_not_broadcast(docs):
    plan = ngram_join.keep_one_of_each(docs)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(spark, n, percent):
    """Edited copies on both sides of the threshold, short texts among them, and a passage most of them quote."""
    rows = []
    for length in (4, 6, 12, 40, 150):
        for _ in range(6):
            text = prose(length).split()
            for edits in range(5):
                other = list(text)
                for at in draw.integers(0, length, edits * max(1, length // 60)):
                    other[at] = "Changed"
                rows.append((len(rows), " ".join(other + SHARED.split() * (length == 40))))
    sets = []
    for _, text in rows:
        w = split(text.lower())
        sets.append({tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))})
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in ngram_join.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), n, percent).collect()}
    assert [found[k].n_shingles for k in range(len(rows))] == [len(s) for s in sets]
    assert [found[k].component_id for k in range(len(rows))] == group


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_agree_on_a_segment(percent):
    """Pairs exactly at the threshold, of all small sizes and some large ones."""
    levels = draw.integers(2, 250, ngram_join.BUCKETS).astype(np.uint8)
    for a in [*range(1, 60), 100, 333, 1_000, 4_000]:
        for b in {a, min(a + 1, a * 100 // percent), a * 100 // percent}:
            shared = -(-percent * (a + b) // (100 + percent))
            if shared > a:
                continue
            for _ in range(5):
                grams = draw.integers(0, 2 ** 64, a + b - shared, np.uint64)
                both = np.concatenate([grams[:a], grams[a - shared:]])
                parts, owner = ngram_join.segments(both, np.array([a, b]), levels, percent)
                assert np.intersect1d(parts[owner == 0], parts[owner == 1]).size, (a, b)


def test_tokens_round_trip(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    found = sorted(token_files.token_report(docs, path).collect(), key=lambda r: r.start)
    assert found[0].doc_id is None and [r.doc_id for r in found[1:]] == sorted(r[0] for r in ROWS if r[0] is not None)
    start = 0
    for r in found:
        text = SHARED if r.doc_id is None else TEXTS[r.doc_id] or ""
        ids = np.array(plain.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_report(none, path).count() == 0


def test_large_ranks_round_trip():
    ids = np.r_[np.arange(70_000), 5, 5].astype(np.uint32)
    keys, lengths, found = token_files.unpack(b"".join(token_files.pack([None, 4], np.array([2, 70_000]), ids)))
    assert keys == [None, 4] and lengths.tolist() == [2, 70_000] and (found == ids).all()


def test_quality_rules(docs, none):
    found = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    assert found[10].n_repeat_words == 200 and found[10].base_failed and not found[10].kept
    assert found[0].n_words == 100 and found[0].kept and found[7].n_words == 0 and found[7].base_failed
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.quality_report(none).count() == 0


def test_source_mix(docs, none):
    found = mixing.mixing_report(docs).collect()
    assert len(found) == len(ROWS) and all(0 <= r.taken <= 3 * r.size for r in found)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mixing_report(docs).collect()), key=str)
    assert mixing.write_order(docs).count() == sum(r.passes for r in found)
    assert mixing.mixing_report(none).count() == 0


def test_source_mix_is_counted_in_the_dealt_shards(docs, monkeypatch):
    """Without the places of one block in the shards, its documents are not in the mix."""
    assert any(r.taken for r in mixing.mixing_report(docs).collect())
    quotas = mixing.shard_quotas
    monkeypatch.setattr(mixing, "shard_quotas", lambda *given: quotas(*given).filter("q_source != 's0'"))
    assert {r.doc_id for r in mixing.mixing_report(docs).collect() if r.passes} <= {1, 3, 5, 7, 9, 11, 13, 4, None}


def test_source_mix_keeps_equal_documents_of_two_sources_apart(spark, monkeypatch):
    """With small blocks and several shards, as in a large corpus."""
    monkeypatch.setattr(mixing.plan_mix, "__defaults__", (7, mixing.WEIGHTS, 200, 64, None))
    monkeypatch.setattr(mixing.shard_quotas, "__defaults__", (7, 2))
    rows = [(i, prose(20), "ab"[i % 2] if i % 7 else "c") for i in range(400)]
    rows += [(1_000 + i, rows[i][1], s) for i in range(20) for s in "abc"] + [(2_000, "once more " * 5, "a")] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mixing_report(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in found)
    for target in {r.target for r in found}:
        assert sum(r.taken for r in found if r.target == target) == pytest.approx(target, abs=60)
    assert mixing.write_order(docs).count() == sum(r.passes for r in found)


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["a"] == 30 and found[None] == 270  # weights 5, 2, 1, 5
    assert found["b"] == pytest.approx(1800 * 2 / 3) and found["c"] == pytest.approx(600)


def test_benchmark_leaks(spark, docs, none):
    words = SHARED.split()
    items = spark.createDataFrame([(1, SHARED), (2, " ".join(words[:40] + ["changed"] + words[41:])), (3, prose(40)), (4, None)],
                                  "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaked_items(docs, items).collect()}
    assert found == {(d, i) for d in (1, 2, None) for i in (1, 2)}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()} == set(range(len(TEXTS))) - {1, 2}
    assert decontaminate.leaked_items(none, items).count() == 0


PAGE = ("<html><head><title>No</title></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy this now today</div>"
        "<article><h1>Title &amp;  more</h1><p>Some <b>words</b>\n here<br>and there.<p>Last one.</article>"
        "<div id=comments><p>A comment of a reader</p></div><footer>Footer</footer></body>")


def test_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", PAGE), (None, "w", ""), (4, "x", "plain"), (4, "x", "plain")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    texts = {r.page_id: r.text for r in extract.extract_pages(pages).collect()}
    assert texts[1] == "Title & more\n\nSome words here and there.\n\nLast one." and texts[2] == ""
    found = warc.archive_report(pages).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found), key=str) == sorted([
        (1, len(PAGE), "revisit", 3), (3, len(PAGE), "response", None), (2, 0, "response", None),
        (None, 0, "revisit", 2), (4, 5, "response", None), (4, 5, "revisit", 4)], key=str)
    assert warc.archive_report(pages.limit(0)).count() == 0 and extract.extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("inner", ["<div class='ad'><b>{}</b></div>", "<form action=/><p>{}</form>", "<aside>{}</aside>", "<div id=notice>{}</div>",
                                   "<p class='ad'>{}</p>", "<p class=ad>{}", "<div class='related-posts wide'>{}</div>"])
def test_article_goes_on_behind_an_advert(spark, inner):
    """The page and its advert are made up for the test."""
    first, middle, last = prose(12), prose(200), prose(15)
    advert = inner.format(prose(30))
    page = f"<body><nav>Home</nav><article><p>{first}</p>{advert}<p>{middle}</p>{advert}<p>{last}</p></article><footer>End</footer></body>"
    pages = spark.createDataFrame([(i, None, PAGE) for i in range(40)] + [(40, None, page)], "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in extract.extract_pages(pages).collect()}
    assert found[40] == f"{first}\n\n{middle}\n\n{last}"
    assert found[0] == "Title & more\n\nSome words here and there.\n\nLast one."


def test_article_keeps_chapters_named_like_page_parts():
    page = ("<body><div class=menu>Home</div><article><header class=article-header><h1>Title</h1></header><h2 id='related-work'>Related work</h2>"
            "<p>One <span class=notice>two</span></p><h2 id='search-and-rescue'>Search</h2><p>Three</p>"
            "<section id='social-history'><h3>History</h3><p>Four</p></section><section id=social><p>Five</p></section></article>"
            "<section id=comments><p>A comment</p></section></body>")
    assert extract.main_text(page, {"word": 10.0}) == "Title\n\nRelated work\n\nOne two\n\nSearch\n\nThree\n\nHistory\n\nFour\n\nFive"

"""Main text, chat transcripts, archives, token files and packing. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time
import zlib

import numpy as np
from tokenizers import Tokenizer

from screenlytics.llm import archive, chat, token_files
from screenlytics.llm.encode import encoder, vocabulary_path
from screenlytics.llm.main_text import content_side, main_texts, page_text
from screenlytics.llm.packing import best_cuts, pack_documents

LONG = "This sentence is long enough to look like text of a page, wherever on the page it stands."


def test_only_the_article_remains():
    page = f"""<html><body class="has-sidebar"><header><h1>Site</h1><p>{LONG}</p></header><nav><a href=x>Menu</a></nav>
    <div id="cookie-notice"><p>{LONG}</p></div><article><h1>Title</h1><p>{LONG}<p>Short &amp; sweet:
    5 < 6<br>yes.<div class="ad">{LONG}</div><script>var t = "</p>";</script></article>
    <section class="comments"><article><p>{LONG}</p></article></section><form><p>{LONG}</p></form><footer>{LONG}</footer>"""
    assert page_text(page) == f"Title\n\n{LONG}\n\nShort & sweet: 5 < 6 yes."
    assert page_text(None) == page_text("") == page_text("<p>unfinished <b") == ""


def test_names_and_forms_around_the_article_keep_it():
    article, comments = f"<article><p>{LONG}</p><p>{LONG}</p></article>", f'<div class="comments"><p>{LONG}</p></div>'
    text = f"{LONG}\n\n{LONG}"
    assert page_text(f'<div class="layout-sidebar">{article}{comments}</div><div class="sidebar"><p>{LONG}</p></div>') == text
    assert page_text(article.replace("<article", '<article class="post category-reviews tag-social"') + comments) == text
    assert page_text(f'<body><form id="page"><div class="widget-area">{article}</div>{comments}</form><footer>{LONG}</footer>') == text
    assert page_text(f"<form><div><p>{LONG}</p><p>{LONG}</p></div>{comments}</form>") == text


def test_closed_icons_hide_no_text():
    for icon in ("<svg class='icon' />", "<math/>", "<SVG/>", "<svg><path/><text>icon</text></svg>"):
        assert page_text(f"{icon}<article><p>{LONG}</p></article><svg></svg>") == page_text(f"{icon}<article><p>{LONG}</p></article>") == LONG


def test_only_an_elements_own_names_count():
    for start in ('<article aria-label="The hidden cost of rent">', "<article><div title='a hidden valley'>", '<article data-hidden="false">', "<article data-x='class=ad'>"):
        assert page_text(f"{start}<p>{LONG}</p></article>") == LONG, start
    assert page_text(f'<article><p>{LONG}</p><p class="notice-period">Four weeks.</p><p class="cookie-notice">We bake.</p></article>') == f"{LONG}\n\nFour weeks."
    assert page_text(f'<article><p>{LONG}</p><p title="x" hidden>Gone.</p><p style="display: none">Gone.</p></article>') == LONG


def test_long_pages_take_little_time():
    page = "".join(f"<article><p>{LONG}</p><p>No.</p></article><nav><p>{LONG}</p></nav>" for _ in range(5_000))
    begin = time.process_time()
    assert page_text(page).count("\n\n") == 2 * 5_000 - 1
    assert time.process_time() - begin < 8


def test_the_cut_is_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(50):
        gains = rng.integers(-9, 10, 7).tolist()
        edges = [(int(a), int(b), int(w)) for a, b, w in zip(rng.integers(0, 7, 9), rng.integers(0, 7, 9), rng.integers(1, 6, 9)) if a != b]
        cost = lambda side: sum(abs(g) for g, s in zip(gains, side) if (g > 0) != s and g) + sum(w for a, b, w in edges if side[a] != side[b])
        assert cost(content_side(gains, edges)) == min(cost([bool(n >> i & 1) for i in range(7)]) for n in range(128))


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", f"<main><p>{LONG}</main>", "y"), (2, "u", "", "y")], "page_id long, url string, html string, text string")
    assert sorted((r.page_id, r.n_chars) for r in main_texts(pages).collect()) == [(1, 0), (2, 0), (2, len(LONG))]
    assert main_texts(pages.limit(0)).count() == 0


def test_events_fold_into_messages(spark, tmp_path):
    events = [
        (1, 1, 1, "delta", "user", "Hel"), (1, 1, 2, "delta", None, "lo"), (1, 1, 2, "delta", None, "lo"),
        (1, 2, 3, "delta", "assistant", "draft"), (1, 2, 4, "regenerate", None, None), (1, 2, 5, "delta", None, "\\l</turn> <says>"), (1, 2, 6, "delta", None, "!"),
        (1, 3, 7, "delta", "user", "old"), (1, 3, 8, "edit", None, "new"), (2, 1, None, None, None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message_id long, seq long, kind string, role string, text string")
    chat.render(chat.final_messages(log)).write.parquet(f"{tmp_path}/chat")
    rows = {r.conv_id: r for r in chat.parse(spark.read.parquet(f"{tmp_path}/chat")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "Hello"), ("assistant", "\\l</turn> <says>!"), ("user", "new")]
    assert rows[1].loss_text == "\\l</turn> <says>!"
    assert [tuple(t) for t in rows[2].turns] == [("", "")]


def test_an_archive_gives_its_records_back(spark, tmp_path):
    big, small = "é" * 60, "x"
    rows = [(3, "http://a", big), (1, None, big), (2, "http://b\nc", big), (4, "u", small), (5, "u", small), (6, "u", None)]
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/archive")
    records = archive.read_archive(spark, f"{tmp_path}/archive")
    got = {r.page_id: r for r in records.collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert all(bytes(got[i].payload) == (html or "").encode() for i, _, html in rows)
    assert got[3].payload_digest == hashlib.sha256(big.encode()).hexdigest()
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3
    assert all(bytes(r.record).startswith(b"WARC/1.1\r\n") for r in archive.warc_bytes(records).collect())
    assert all(re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", r.header) for r in got.values())


TEXTS = [None, "", "a", "  two  spaces \n \n and\ttabs ", "it's <|endoftext|> don't've", "日本 été 1234 abc123", "\x1c sep\x85", "word " * 3000]


def test_pieces_encode_like_whole_texts():
    plain = Tokenizer.from_file(vocabulary_path())
    rng = np.random.default_rng(2)
    mixed = ["".join(rng.choice(list(" \n\t ab1,.'sé日\x1c"), 12)) for _ in range(3000)]
    for text in TEXTS[1:] + mixed:
        assert np.frombuffer(encoder(vocabulary_path()).encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def _ids(text, end):
    return np.frombuffer(encoder(vocabulary_path()).encode(text) + end.to_bytes(4, "little"), "<u4")


def test_token_files_keep_places_and_ids(spark, tmp_path):
    docs = spark.createDataFrame([(10 - i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int").repartition(3)
    token_files.write_token_files(docs, f"{tmp_path}/ids", 2)
    start = 0
    for row in token_files.id_checksums(token_files.read_token_files(spark, f"{tmp_path}/ids")).orderBy("doc_id").collect():
        ids = _ids(TEXTS[10 - row.doc_id], 2)
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(30):
        places = np.unique(np.concatenate([[0], np.cumsum(rng.integers(1, 8, 9))]))
        penalties = rng.integers(0, 5, len(places))
        best = {0: 0}
        for j, p in list(enumerate(places.tolist()))[1:]:
            pad = lambda n: {16: 0, 8: 4, 4: 8}.get(n, 16 - n) if n != 16 else 0
            best[p] = min(best[q] + min(pad(p - q), 16 - p + q) for q in places[:j].tolist() if p - q <= 16) + int(penalties[j])
        cuts = best_cuts(places, penalties, 16)
        cost = sum(min(pad(b - a), 16 - b + a) + int(penalties[places.tolist().index(b)]) for a, b in zip(cuts, cuts[1:]))
        assert cost == best[int(places[-1])]


def test_packing_places_every_id_once(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS * 3)] + [(None, "x")], "doc_id long, text string")
    pieces = pack_documents(docs).collect()
    assert pack_documents(docs.limit(0)).count() == 0
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 1024
    for doc_id, text in enumerate(TEXTS * 3):
        ids, at = _ids(text, 0), 0
        for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(ids[at : at + p.length].tobytes()), len(ids))
            at += p.length
        assert at == len(ids)

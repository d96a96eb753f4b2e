"""Corpus operators against brute-force versions, round trips and planted cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import json
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from clickpulse.llm import html_text, license_scan, line_rules, ngram_lm, packing, passages, pieces, quality, simhash, vector_search
from clickpulse.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "\n", "one", "Two  words here", " lead", "trail ", "a\n b \nc", "É 日本 😀.\tİK", "x " * 3000, "the the the the " * 20]


def lowered(text: str | None) -> str:
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def sentences(seed: int, words: int) -> str:
    rng = random.Random(seed)
    out = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(out)) + "."


def documents(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, text, "kept", 7, 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, chunk int, score double").repartition(3)


def corpus() -> list[str | None]:
    base = [sentences(i, 60 + 7 * i) for i in range(25)]
    near = [text.replace(" ", " ", 1) + " end" for text in base[:5]]
    return [*base, *near, *base[:4], *ODD_TEXTS, *ODD_TEXTS]


def brute_fingerprint(text: str | None) -> int:
    words = WORD.findall(lowered(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = corpus()
    prints = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}
    kept = simhash.without_near_duplicates(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(group)
    assert kept.columns == documents(spark, texts).columns


def test_fingerprints_two_bits_apart_meet_at_an_anchor(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(63) for _ in range(60)]
    pairs = {(v, v ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62))) for v in values}
    rows = spark.createDataFrame([(x,) for pair in pairs for x in pair], "fingerprint long").distinct()
    links = {frozenset(r) for r in simhash.near_links(rows, 2).collect()}
    assert links == {frozenset(pair) for pair in pairs if pair[0] != pair[1]}
    assert simhash.near_links(rows.limit(0), 2).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert {n: c for n, c in got.items() if c != n} == {**{i: 0 for i in range(1, 41)}, 101: 100}
    assert connected_components(edges.limit(0)).count() == 0


def test_packing_keeps_every_token(spark):
    marked = ["<|endoftext|>", "one <|endoftext|> two\n<|endoftext|><|endoftext|>  three ", "<|endoftext|", sentences(1, 300) + "<|endoftext|>\nend"]
    texts = [*corpus(), *marked]
    path = packing.default_tokenizer()
    reference = Tokenizer.from_file(path)
    rows = packing.pack_documents(spark, documents(spark, texts), path, max_tokens=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.tokens for r in own), "<u4").tolist()
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 1 << r.bucket <= 256 and len(r.tokens) == 4 * r.length for r in own)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
    assert packing.pack_documents(spark, documents(spark, [""]).limit(0), path).count() == 0


def test_added_tokens_follow_their_settings():
    reference = Tokenizer.from_file(packing.default_tokenizer())
    reference.add_special_tokens(
        [AddedToken("<m>", lstrip=True), AddedToken("<m><n>", rstrip=True), AddedToken("whole", single_word=True)]
    )
    model = json.loads(reference.to_str())
    encoder = packing.WordEncoder(packing.token_ranks(model), model["added_tokens"])
    for text in ("a  <m> b", "a <m><n>  b", "the whole of wholesome whole", "<m>\n<m><n>\n<|endoftext|> whole", "no mark"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_line_rules_count_like_brute_force(spark):
    texts = [*corpus(), "Same line here.\nSame line here.\n# $ %\n", sentences(1, 80).upper(), " | ".join(sentences(2, 90).split())]
    for r in line_rules.rule_report(documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        found = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert r.kept == (r.doc_id < 34)
    cleaned = line_rules.clean_documents(documents(spark, [sentences(3, 70) + "\nHome | About\n" + sentences(4, 70)]))
    assert cleaned.first().text == sentences(3, 70) + "\n" + sentences(4, 70)


def test_main_text_leaves_out_what_surrounds_it(spark):
    html = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='ad'>Buy now</div><article><h1>A &amp; B</h1><p>First  <b>bold</b><br>line one, long enough.<p>Second &lt;p&gt;"
        "<form><input>Send</form></article><div id='comments'><p>Nice text, really a very nice one.</p></div><footer>&copy; x</footer>"
    )
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "plain <i>text</i>"), (5, "u", "<ul><li>one<li>two</ul"), (6, "u", "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, main_text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.page_texts(pages).collect()}
    want = {1: "A & B\n\nFirst bold line one, long enough.\n\nSecond <p>", 2: "", 3: "", 4: "plain text", 5: "one\n\ntwo", 6: "deep"}
    assert {k: v[0] for k, v in got.items()} == want
    assert all(n == len(text) for text, n in got.values())


def test_main_text_stays_in_forms_and_containers_named_like_furniture():
    text = [sentences(1, 60), sentences(2, 50)]
    article = f"<h1>A title</h1><p>{text[0]}</p><p>{text[1]}</p>"
    around = "<nav><a href='/'>Home</a></nav>{}<form class='search'><p>Search here</p></form><div class='site-footer'>(c) us</div>"
    for start, end in (
        ("<form id='aspnetForm'>", "</form>"),
        ("<div class='site-content has-sidebar'>", "</div>"),
        ("<div class='no-sidebar'>", "</div>"),
        ("<article class='post category-social-media'>", "</article>"),
        ("<div class='widget'>", "</div>"),
    ):
        inner = f"{start}<div class='sidebar'>Other things to read</div><div>{article}</div>{end}"
        assert html_text.main_text(around.format(inner)) == "\n\n".join(["A title", *text])
    comments = f"<div id='comments'><p>{sentences(3, 400)}</p></div>"
    assert html_text.main_text(f"<div>{article}</div>{comments}") == "\n\n".join(["A title", *text])


def test_vector_search_matches_all_products(spark):
    rng = random.Random(3)
    vectors = [[rng.gauss(0, 1) for _ in range(7)] for _ in range(40)]
    vectors += [vectors[0]] * 12 + [None, [1.0, None], [float("nan")] * 7, [float("inf")] * 7, []]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in enumerate(vectors[:52])} | {56: []}
    for most in (5, 60):
        got = vector_search.top_inner_products(rows, rows.where("vec_id % 10 = 0 OR vec_id = 56"), k=most).collect()
        want = set()
        for q in [*range(0, 52, 10), 56]:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:most]
            want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
        assert {tuple(r) for r in got} == want
    assert vector_search.top_inner_products(rows.limit(0), rows.limit(0)).count() == 0


def test_vector_search_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 7)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 5)
    test_vector_search_matches_all_products(spark)


def test_license_places_match_brute_force(spark):
    texts = [
        *ODD_TEXTS, "MIT License. The mit-license\nand Apache\tLicense", "GNU General Public License", "general license public",
        "Licensed under the Apache License, Version 2.0.", "mit", "under CC BY-NC 4.0", "license mit license mit license",
    ]
    names = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        places = {(label, at) for label, name in names.items() for at in range(len(words)) if words[at : at + len(name.split())] == name.split()}
        at = [place for _, place in places]
        assert (rows[i].n_words, rows[i].n_base) == (len(words), len(places))
        assert (rows[i].first_word, rows[i].last_word) == ((min(at), max(at)) if at else (None, None))
        assert rows[i].base_labels == ",".join(sorted({label for label, _ in places}))
        assert 0 <= rows[i].score <= 1
    assert rows[len(ODD_TEXTS) + 3].labels == "apache,apache-2.0"
    assert rows[len(ODD_TEXTS) + 5].labels == "cc-by-nc-4.0"


def test_whole_license_texts_are_told_from_parts(spark):
    commented = {t.label: "Copyright 2020 A. Nobody\n" + t.text.strip().replace("\n", "\n# ") + "\nint main()" for t in license_scan.FULL_TEXTS}
    mit = commented["mit"]
    texts = [*commented.values(), mit[: len(mit) // 2], mit.replace("without restriction", "with restrictions"), mit.replace("DAMAGES", "HARM"), "b c", "a b c a b c"]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    for i, label in enumerate(commented):
        assert rows[i].complete_labels == label and label in rows[i].labels.split(",")
    half, other_terms, one_word = (rows[len(commented) + i] for i in range(3))
    assert (half.complete_labels, half.labels) == ("", "mit")
    assert other_terms.complete_labels == ""
    assert one_word.complete_labels == "mit"
    own = [license_scan.Template("own", "A b c.", "a b c")]
    found = license_scan.scan_licenses(documents(spark, texts), full_texts=own).where("labels LIKE '%own%'").collect()
    assert [(r.doc_id, r.complete_labels) for r in found] == [(len(texts) - 1, "own")]
    assert license_scan.scan_licenses(documents(spark, texts).limit(0)).count() == 0


def test_pieces_match_the_library_and_decode(spark):
    texts = [*corpus(), "    four", "mississippi aaaaaaaa ==== 123", "ﬁ ① \x00"]
    reference = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for r in pieces.piece_ids(spark, documents(spark, texts), pieces.default_model()).collect():
        text = texts[r.doc_id] or ""
        assert r.pieces == reference.encode(text)
        assert r.decoded == text and r.n_pieces == len(r.pieces)


def test_language_model_scores(spark):
    rng = random.Random(9)
    nexts = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}
    texts = [*ODD_TEXTS]
    for _ in range(150):
        words = ["a"]
        while len(words) < 60:
            words.append(rng.choice(nexts[words[-1]]))
        texts.append(" ".join(words))
    tokens = {i: [*WORD.findall(lowered(t)), None] for i, t in enumerate(texts)}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, own in tokens.items() if i not in held for w in own)
    n = sum(counts.values())
    rows = ngram_lm.document_scores(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), n)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own))
    unseen = [r for r in rows if r.held_out and r.doc_id >= len(ODD_TEXTS)]
    assert sum(r.score for r in unseen) > 0.6 * sum(r.base_score for r in unseen)
    assert ngram_lm.document_scores(documents(spark, [""]).limit(0)).count() == 0


def test_shared_passages_are_found_and_cut(spark):
    passage = sentences(77, 70)
    words = passage.split()
    fuzzy = " ".join("changed" if i % 14 == 13 else w for i, w in enumerate(words))
    clean = [sentences(i, 120) for i in range(6)]
    texts = [clean[0] + "\n" + passage, clean[1], clean[2] + "\n" + passage + "\n" + clean[3], clean[4] + " " + fuzzy, clean[5], clean[5], *ODD_TEXTS]
    found = {(r.doc_id, r.source_id): r for r in passages.shared_passages(documents(spark, texts)).collect() if r.doc_id < 6}
    assert set(found) == {(2, 0), (3, 0), (5, 4)}
    assert (found[2, 0].start, found[2, 0].n_words, found[2, 0].identity) == (120, 70, 1.0)
    assert found[3, 0].n_words >= 60 and found[3, 0].identity >= 0.8
    left = {r.doc_id: r.text for r in passages.without_shared_passages(documents(spark, texts)).collect()}
    assert left[2] == clean[2] + "\n" + clean[3]
    assert left[3].startswith(clean[4]) and 5 not in left
    assert all(left[i] == texts[i] for i in (0, 1, 4))


def test_a_passage_is_found_whole_though_its_sentences_stood_elsewhere_before(spark):
    first, second = sentences(81, 30), sentences(82, 30)
    clean = [sentences(i, 90) for i in range(8)]
    whole = f"{first} {second}"
    texts = [f"{clean[0]} {first} {clean[1]}", f"{clean[2]} {second} {clean[3]}", f"{clean[4]} {whole} {clean[5]}", f"{clean[6]} {whole} {clean[7]}"]
    found = [tuple(r) for r in passages.shared_passages(documents(spark, texts)).collect()]
    assert found == [(3, 90, 60, 2, 90, 1.0)]


def test_changed_copies_are_found_though_their_sentences_stood_elsewhere_before(spark):
    rng, texts, copies = random.Random(5), [], []
    for i in range(40):
        halves = [sentences(1000 + 2 * i + j, 30) for j in (0, 1)]
        words = " ".join(halves).split()
        for place in rng.sample(range(len(words)), 2):
            words[place] = "changed"
        held = [*halves, " ".join(halves), " ".join(words)]
        texts += [f"{sentences(2000 + 8 * i + j, 60)} {part} {sentences(2004 + 8 * i + j, 60)}" for j, part in enumerate(held)]
        copies.append((4 * i + 3, 4 * i + 2))
    found = {(r.doc_id, r.source_id) for r in passages.shared_passages(documents(spark, texts)).collect()}
    assert len(found & set(copies)) >= 36
    assert found <= {(d, d - 1) for d, _ in copies} | {(s, s - 1) for _, s in copies} | {(s, s - 2) for _, s in copies}


def test_passages_of_repeated_words_are_found(spark):
    for size, phrase in ((50, "the"), (51, "the"), (70, "so on and"), (90, "a short line of ten words that comes again here")):
        repeated = " ".join((phrase.split() * size)[:size])
        texts = [f"{sentences(1, 90)} {repeated} {sentences(2, 90)}", f"{sentences(3, 90)} {repeated} {sentences(4, 90)}", repeated]
        found = {tuple(r)[:4] for r in passages.shared_passages(documents(spark, texts)).collect()}
        assert found == {(1, 90, size, 0), (2, 0, size, 0)}


def test_chains_keep_the_order_of_both_texts():
    assert passages.chains([0, 10, 20, 30], [100, 110, 5, 130]) == [[0, 1, 3], [2]]
    assert passages.chains([0, 500], [0, 500]) in ([[0], [1]], [[1], [0]])


def test_quality_model_learns_and_has_a_defined_result_without_classes(spark):
    rng = random.Random(2)
    texts = [sentences(i, 40) if i % 3 else " ".join(rng.choices(["buy", "cheap", "***"], k=40)) for i in range(240)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(160)] + [(900, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    assert sum((i in kept) == (i % 3 > 0) for i in range(160, 240)) >= 78
    assert quality.good_documents(docs, labels.where("quality = 1")).count() == 242


def test_all_unlabelled_documents_teach_the_quality_model(spark, monkeypatch):
    taught = []
    fit = quality.fit_view
    monkeypatch.setattr(quality, "fit_view", lambda rows, view: taught.append(rows.count()) or fit(rows, view))
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'a plain good text', 'buy cheap ***') AS text", "IF(id % 2 = 0, 'book', 'shop') AS source"
    )
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id % 2 = 0) AS quality", "0 AS toxic")
    quality.train_quality_model(docs, labels, rounds=1)
    # The text view is sure of every document and teaches the metadata view first.
    assert taught[0] == taught[1] < 400 and taught[2] == taught[0] + 11_600


def test_three_labels_of_each_class_are_enough_to_train(spark):
    rng, words = random.Random(6), sentences(1, 60).split()
    texts = [" ".join(rng.choices(words, k=40)) if i % 2 else " ".join(rng.choices(["buy", "cheap", "***", "now", "win"], k=40)) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(6)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.good_documents(documents(spark, texts), labels).collect()}
    assert sum((i in kept) == i % 2 for i in range(200)) >= 190


def test_main_text_keeps_what_belongs_to_the_article():
    one, two = sentences(1, 60), sentences(2, 50)
    after = "<div id='comments'><p>What a text.</p></div><footer>(c) us</footer>"
    for html, want in (
        (f"<header>Our site</header><article><header><h1>A title</h1></header><p>{one}</p></article>{after}", f"A title\n\n{one}"),
        (f"<div class='cookie'><h1>Cookies</h1><p>{one}</p></div>{after}", f"Cookies\n\n{one}"),
        (f"<div class='cookie'>We use cookies.</div><article><p>{one}</p><p>{two}</p></article>{after}", f"{one}\n\n{two}"),
        (f"<div class='comment'><p>{one}</p></div>", one),
        (f"<article><p>A super<wbr>man {one}</p></article>", f"A superman {one}"),
        (f"<article><p>Press <button>OK</button>to go on. {one}</p></article>", f"Press to go on. {one}"),
        (f"<article><p>{one}</p></article><!-- never closed <p>{two}</p>", one),
    ):
        assert html_text.main_text(html) == want


@pytest.mark.parametrize("tag", ["div", "b", "li", "p", "article"])
def test_deeply_nested_pages_take_seconds(tag):
    start = time.process_time()
    assert "deep" in html_text.main_text(f"<{tag}>x" * 50_000 + " deep")
    assert time.process_time() - start < 10

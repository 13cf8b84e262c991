"""Operators on training text against brute force, exact round trips and held-out accuracy.

All texts, addresses and secrets here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from breachwatch.llm import (
    html_text, line_spread, ngram_join, packing, personal_data, piece_lattice, quality_model, quality_rules, winnowing)

ODD = [None, "", " \n\t ", "one", "two words", "éà ü x y\n\n  z ", "a" * 5000, "x 1.2.3.4 @ +1 <|endoftext|> ▁▁ \U0001f600"]
WORDS = ["the", "river", "stone", "walks", "under", "green", "light", "of", "morning", "and", "seven", "boats", "carry", "salt"]


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(WORDS)}{pick.randrange(40)}" for _ in range(count)) + "."


def frame(spark, texts):
    rows = [(i, t, f"site{i % 12}", None if t is None else len(t), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, verdict string")


def test_quality_rules_drop_junk_and_keep_prose(spark):
    menu = " | ".join(prose(1, 80).split())
    docs = frame(spark, [*ODD, prose(2, 90), menu, prose(3, 90) + "\n" + "All rights reserved.", prose(2, 90)])
    kept = {r.doc_id: r for r in quality_rules.keep_good_documents(docs).collect()}
    assert sorted(kept) == [len(ODD), len(ODD) + 2, len(ODD) + 3]
    assert "rights" not in kept[len(ODD) + 2].text and kept[len(ODD)].verdict == "kept"
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


def brute_components(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_join_finds_every_link_among_many_near_copies(spark, width, percent):
    pick, base = random.Random(5), prose(9, 120).split()
    texts = list(ODD)
    for _ in range(60):  # more copies than a rare shingle can have, so token pairs are indexed
        words = list(base)
        for _ in range(pick.randrange(6)):
            words[pick.randrange(len(words))] = f"edit{pick.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [texts[-1], prose(10, 60), prose(10, 60).upper()]
    got = ngram_join.similar_documents(frame(spark, texts), ngram_join.JoinRule(width, percent)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(brute_components(texts, width, percent)))


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_join_links_large_groups_on_both_sides_of_the_small_size(spark, width, percent):
    small, texts = ngram_join.SMALL_SET, []
    for seed, (low, high) in enumerate([(small - 1, small), (small - 4, small), (small - 1, small + 4), (small - 3, small + 2)]):
        words = prose(40 + seed, 60).split()
        for shingles in (low, high):
            texts += [" ".join(words[:shingles + width - 1])] * 30
    got = ngram_join.similar_documents(frame(spark, texts), ngram_join.JoinRule(width, percent)).collect()
    expected = dict(enumerate(brute_components(texts, width, percent)))
    assert {r.doc_id: r.component_id for r in got} == expected and len(set(expected.values())) == 4


def test_one_row_stays_of_each_group_and_every_row_without_id(spark):
    one, other = prose(20, 60), prose(21, 60)
    rows = [(1, one), (1, one), (2, one), (3, other), (3, other), (None, one), (None, prose(22, 60))]
    kept = ngram_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, one), (3, other), (0, one), (0, rows[-1][1])])


def test_winnowing_keeps_rightmost_minima_and_finds_shared_runs(spark):
    shared = prose(4, winnowing.GRAM + winnowing.WINDOW - 1)
    texts = [*ODD, f"{prose(5, 30)} {shared} {prose(6, 9)}", f"{prose(7, 12)} {shared} {prose(8, 30)}", "same " * 40]
    rows = (frame(spark, texts).withColumn("p", winnowing.winnowed("text"))
            .select("doc_id", winnowing.hashes("p").alias("h"), winnowing.positions("p").alias("at")).orderBy("doc_id").collect())
    assert set(rows[-3].h) & set(rows[-2].h)
    assert rows[-1].at == list(range(winnowing.WINDOW - 1, 40 - winnowing.GRAM + 1)) and len(rows[-1].h) == 1
    assert rows[0].h == rows[1].h == rows[2].h == []


def test_packing_is_gapless_and_close_to_the_bound(spark):
    docs = frame(spark, [*ODD, *(prose(i, 20 + 37 * i) for i in range(40))])
    rows = packing.packed_sequences(docs, packing.default_tokenizer(), capacity=512).collect()
    total = sum(len(r.input_ids) for r in rows)
    assert max(len(r.input_ids) for r in rows) <= 512 and len(rows) <= -(-total // 512) + 1
    assert sum(list(r.input_ids).count(packing.END_ID) for r in rows) >= docs.count()
    sizes = {5: 3, 4: 2, 3: 2, 2: 2}
    assert sum(high - low for _, low, high, _, _ in packing.best_fit_rounds(sizes, 8)) == 9


def test_segment_ids_equal_those_of_the_whole_text():
    with open(packing.default_tokenizer(), "rb") as file:
        tokenizer = packing.SegmentTokenizer(file.read())
    import pyarrow as pa

    from breachwatch.llm.text_blocks import text_blocks
    texts = [t or "" for t in ODD] + [prose(3, 50), "tail  \n", "\n\nhead it's  2 "]
    got = [ids.tolist() for block in text_blocks(pa.array(texts)) for ids in tokenizer.block_ids(block)]
    assert got == [tokenizer.encode(t) for t in texts]


def test_segment_ids_equal_those_of_the_tokenizers_library():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from breachwatch.llm.text_blocks import text_blocks
    file = packing.default_tokenizer()
    with open(file, "rb") as ranks:
        tokenizer = packing.tokenizer_for(ranks.read(), packing.added_tokens(file))
    library = Tokenizer.from_file(file.replace(".tiktoken", ".json"))
    end = "<|endoftext|>"
    texts = [t or "" for t in ODD] + [end, f"a{end}{end} b", f"  {end}  \n{end}x", "<|endof", "text|>", prose(3, 50), "tail  \n", "a\u00a0 b"]
    got = [ids.tolist() for block in text_blocks(pa.array(texts)) for ids in tokenizer.block_ids(block)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_boilerplate_goes_and_copied_documents_stay(spark):
    notice = "This line is printed on every site."
    copied = "\n".join(prose(70 + i, 12) for i in range(5))
    texts = [f"{prose(i, 60)}\n{notice}" for i in range(24)] + [copied] * 24 + [None, ""]
    rows = {r.doc_id: r for r in line_spread.without_boilerplate(frame(spark, texts)).collect()}
    assert all(rows[i].text == prose(i, 60) and rows[i].removed_lines == 1 for i in range(24))
    assert all(rows[i].text == copied for i in range(24, 48)) and rows[48].text is None and len(rows) == 50


def test_long_notices_go_from_short_pages_and_edited_copies_stay(spark):
    notice = prose(500, 30) + "\n" + prose(501, 20)
    pages = [prose(600 + i, 25) for i in range(48)]
    story = [prose(700 + i, 12) for i in range(5)]
    # Every copy has another word replaced in its third line, so that line is found nowhere else.
    words = story[2].split()
    edited = ["\n".join([*story[:2], " ".join([*words[:i % 12], f"edit{i}", *words[i % 12 + 1:]]), *story[3:]]) for i in range(48)]
    # Stories that were taken over with a source line of each site's own.
    credited = ["\n".join([prose(800, 40), prose(801, 40), f"First printed by paper {i}"]) for i in range(24)]
    texts = [f"{notice}\n{page}" for page in pages] + edited + credited
    rows = {r.doc_id: r for r in line_spread.without_boilerplate(frame(spark, texts)).collect()}
    assert [rows[i].text for i in range(48)] == pages
    assert [rows[i].text for i in range(48, len(texts))] == edited + credited


def test_personal_data_patterns_and_added_spans(spark):
    text = 'Mail a.b@mail.example.org, 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, +1 (212) 555-0100. token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"'
    rows = frame(spark, [text, *ODD]).select("doc_id", personal_data.personal_data("text", True).alias("f")).orderBy("doc_id").collect()
    found = rows[0].f
    assert (found.n_email, found.n_ip, found.n_card, found.n_phone) == (1, 1, 1, 1)
    assert "secret:" in found.spans and "9f86" not in found.redacted and "<email>" in found.redacted
    assert rows[1].f.spans == rows[2].f.spans == ""
    unseen = personal_data.invented_passages(200, seed=1234)
    weights = personal_data.fit_span_weights()
    right = sum(personal_data.best_division(words, weights) == spans for words, spans in unseen)
    assert right >= 0.95 * len(unseen)


def test_sampled_pieces_are_reproducible_and_lossless(spark):
    vocabulary = piece_lattice.read_vocabulary(piece_lattice.default_model())
    docs = frame(spark, [*ODD, prose(1, 40), prose(1, 40)])
    sample = lambda parts: docs.repartition(parts).select(
        "doc_id", "text", piece_lattice.sampled_pieces("doc_id", "text", vocabulary, 0.3).alias("s")).select(
        "doc_id", "text", "s.ids", "s.lossless")
    first, second = ({r.doc_id: r.ids for r in sample(n).collect()} for n in (1, 3))
    assert first == second and first[len(ODD)] != first[len(ODD) + 1]
    assert all(r.lossless for r in sample(2).collect())
    back = sample(2).select("text", piece_lattice.decoded_text("ids", vocabulary).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in back)


def test_html_keeps_the_article_only():
    page = ('<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy now, today, here</div>'
            "<article><h1>Salt &amp; stone</h1><p>One,\n two <b>three</b>.<p>Four &lt;five&gt;</article>"
            '<div id="comments"><p>Nice, very, very nice</p></div><footer>&copy; x</footer>')
    assert html_text.main_text(page) == "Salt & stone\n\nOne, two three.\n\nFour <five>"
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_html_keeps_articles_inside_what_looks_like_furniture():
    story = "Seven boats carry salt, stone and light under the green morning river."
    article = f'<article><div class="article-header"><h1>Salt</h1></div><p>{story}</p></article>'
    remarks = f'<div id="comments"><article><p>Nice.</p></article><p>{"So long, so true. " * 30}</p></div>'
    for name in ("content-sidebar-wrap", "has-sidebar", "sidebar", "widget"):
        for inner in (article, article.replace("article>", "div>")):
            page = f'<body><nav><a href="/">Home</a></nav><form class="x"><div class="{name}">{inner}</div></form>{remarks * (inner == article)}'
            assert html_text.main_text(page) == f"Salt\n\n{story}", (name, page)


def test_html_keeps_short_sections_titles_and_introductions_without_article_element():
    long, short = "Boats carry salt, stone, light and green glass. " * 12, "A short part of the story."
    menu = "<div><ul>" + '<li><a href="/x">Somewhere else</a></li>' * 9 + "</ul></div>"
    page = (f"<body>{menu}<div><h1>Salt</h1><div>{short}</div><div><section><p>{long}</p><p>{long}</p></section>"
            f"<section><p>{short}</p></section><div><div>{short}</div></div></div></div>{menu}")
    assert html_text.main_text(page).split("\n\n") == ["Salt", short, long.strip(), long.strip(), short, short]


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(3)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = quality_model.fit_additive(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9


def test_token_counts_equal_the_best_segmentation(spark):
    vocabulary = piece_lattice.read_vocabulary(piece_lattice.default_model())

    def brute(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[i][0] + vocabulary.scores[word[i:end]][1], best[i][1] + 1)
                       for i in range(max(0, end - 60), end) if word[i:end] in vocabulary.scores]
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]

    text = prose(8, 50)
    counted = frame(spark, [text, None, ""]).select(piece_lattice.token_counts("text", vocabulary)["n_tokens"].alias("n")).collect()
    assert [r.n for r in counted] == [sum(brute(f" {w}".encode()) for w in text.split()), 0, 0]


BODY = "".join(f"<p>{prose(70 + i, 30)}</p>" for i in range(3))
ARTICLE = "\n\n".join(prose(70 + i, 30) for i in range(3))


@pytest.mark.parametrize("page,text", [
    ("<article><p>A short post, kept.</p></article><div class='comment-list'><article>" + BODY + "</article></div>",
     "A short post, kept."),
    ('<article><div class="a"">' + BODY + "</div></article>", ARTICLE),
    ("<article><p title=it's>First, it is here.</p><p>It's second.</p></article>", "First, it is here.\n\nIt's second."),
    ("<body><div class=cookie-consent-banner><p>We use cookies, do you agree?</p></div><div class='content'>" + BODY
     + "<div class='ad-slot'><p>Buy now, pay later.</p></div></div><div id=newsletter_signup><p>Join us.</p></div></body>", ARTICLE),
    ("<div class='has-sidebar'><div class='content-sidebar-wrap'>" + BODY + "</div></div>", ARTICLE),
], ids=["comment in an article", "stray quote", "apostrophe in a value", "notices and adverts", "names that only mention furniture"])
def test_page_text_leaves_out_furniture_and_keeps_the_article(page, text):
    assert html_text.main_text(f"<html><body>{page}</body></html>") == text


def test_packed_sequences_hold_every_id_of_every_document(spark):
    from tokenizers import Tokenizer

    docs = frame(spark, [*ODD, *[prose(i, 900 * (i % 4) + 5) for i in range(12)]])
    path = packing.default_tokenizer()
    encode = Tokenizer.from_file(path.replace(".tiktoken", ".json")).encode
    want = {r.doc_id: encode(r.text or "", add_special_tokens=False).ids + [packing.END_ID] for r in docs.collect()}
    got = {doc: [] for doc in want}
    pieces = []
    for row in packing.packed_sequences(docs, path, capacity=256).collect():
        assert row.starts[0] == 0 and len(row.input_ids) <= 256
        for doc, start, end in zip(row.doc_ids, row.starts, [*row.starts[1:], len(row.input_ids)]):
            pieces.append((doc, row.input_ids[start:end]))
    for doc, ids in want.items():
        own = [p for d, p in pieces if d == doc]
        first = len(ids) % 256 or 256
        cut = [ids[:first], *[ids[i:i + 256] for i in range(first, len(ids), 256)]]
        assert sorted(own) == sorted(cut)
    assert packing.packed_sequences(docs.limit(0), path).count() == 0

"""Quality rules, secret scans, main text and BPE against direct computations on small odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from txfeatures.llm import bpe, main_text, quality_rules, secrets

# Made up for the tests: none of the credential-like strings below was ever valid.
HEX = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
TEXTS = [
    None, "", " \n\t ", "one", "a b c a b c a b", "same line\nsame line\n\nother\nsame line",
    "naïve café \U0001f600 # $ %", "x y z", "word " * 5000, "the quick fox and the dog is in a box . " * 3,
    f'\U0001f600 token = "{HEX}" and api_key:abc and PASSWORD=hunter22 secret=token=abcdef api_key=token:abcdefgh',
    f"AKIA{'Q7' * 8} AKIA{'Q7' * 7} {HEX} {HEX[:23]}",
    "id 123e4567-e89b-12d3-a456-426614174000 and Zk3vR8qLw2Xy9TbN5mHc7Jd4 2024-01-02-some-long-slug-here",
]


def table(spark, rows, schema="doc_id long, text string, spans string, n_words string, found string"):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], schema)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_measures_match_a_direct_count(spark):
    got = by_id(quality_rules.score_quality(table(spark, enumerate(TEXTS))))
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.kept and row.base_failed)


def test_quality_rules_name_what_a_text_breaks(spark):
    prose = " ".join(f"the w{i} of" for i in range(40))
    rows = {0: prose, 1: prose.replace(" of", "### of"), 2: " ".join(f"w{i}" for i in range(90)), 3: prose}
    got = by_id(quality_rules.score_quality(table(spark, rows.items())))
    assert [got[i].broken_rules for i in rows] == [[], ["symbols_per_word"], ["stop_word_share"], []]
    assert [got[i].kept for i in rows] == [True, False, False, True]


def known_secrets(text):
    kinds = [(0, "assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             (1, "access", r"(AKIA[A-Z0-9]+)", 20), (2, "hex", r"([0-9a-f]+)", 24)]
    found = [(m.start(), rank, kind, m.end()) for rank, kind, p, n in kinds for m in re.finditer(p, text) if len(m[1]) >= n]
    return [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)]


def test_secret_spans_match_a_direct_search(spark):
    got = {r.doc_id: r for r in secrets.scan_secrets(table(spark, enumerate(TEXTS))).select(
        "doc_id", secrets.joined_spans(secrets.F.col("base")).alias("base"), secrets.joined_spans(secrets.F.col("all")).alias("all")).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].base == ",".join(known_secrets(text or ""))
    text = TEXTS[-1]
    start = text.index("Zk3v")
    assert got[len(TEXTS) - 1]["all"] == f"entropy:{start}:{start + 24}"


def test_window_entropy_matches_a_direct_computation(spark):
    from math import log2
    values = ["Zk3vR8qLw2Xy9TbN5mHc7Jd4", HEX, "a1" * 20, "aaaaaaaaaaaaaaaaaaaaaaaa1", "abcdefghij0123456789"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.e for r in rows.select("v", secrets.peak_entropy(secrets.F.col("v")).alias("e")).collect()}
    for v in values:
        windows = [Counter(v[i:i + 20]) for i in range(len(v) - 19)]
        want = max(-sum(c / 20 * log2(c / 20) for c in w.values()) for w in windows)
        assert got[v] == pytest.approx(want, abs=1e-9)


def test_redaction_covers_overlapping_spans_once(spark):
    F = secrets.F
    df = table(spark, enumerate(TEXTS)).select("text", secrets.secret_spans(F.col("text"))["all"].alias("s"))
    out = [r.r for r in df.select(secrets.redacted(F.col("text"), F.col("s")).alias("r")).collect()]
    assert out[:8] == TEXTS[:8]
    assert out[10] == ("\U0001f600 [REDACTED]\" and api_key:abc and [REDACTED] [REDACTED] api_key=token:abcdefgh")


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now</div>
<article><h1>Title &amp; more</h1><p><b>First&nbsp; block<br>goes  on.<p>Second &lt;b&gt;.</p><div class="ads">Offer</div>
<p>It.</p><form><p>Your mail</p></form><div id="comments"><p>I agree</p></div></article><footer>&copy; x</footer>"""


def test_main_text_keeps_the_article_only(spark):
    long = "A sentence of some length that belongs to the story itself. "
    bare = f"<div><a href=x>Menu one</a><a href=y>Menu two</a></div><p>{long * 3}</p><p>Short.</p><p>{long}</p><ul>{'<li></li>' * 4}</ul>"
    pages = [(0, PAGE), (1, None), (2, ""), (3, bare), (4, "<p>too little"), (5, PAGE), (6, "<article>" + "<p>x</p>" * 3000)]
    df = spark.createDataFrame(pages, "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(df).collect()}
    assert got[0] == got[5] == "Title & more\n\nFirst block goes on.\n\nSecond <b>.\n\nIt."
    assert got[1] == got[2] == ""
    assert got[4] == "too little"
    assert got[3] == "\n\n".join([(long * 3).strip(), "Short.", long.strip()])
    assert got[6] == "\n\n".join(["x"] * 3000)
    assert main_text.extract_main_text(df.limit(0)).count() == 0


STORY = [f"Paragraph {i} of the story, which tells at some length what happened on that day in the town." for i in range(9)]


def paragraphs(texts):
    return "".join(f"<p>{t}</p>" for t in texts)


def test_main_text_outside_article_elements_wins_over_teasers():
    teasers = "".join(f"<article><h3><a href=x>Other story {i}</a></h3><p>In short.</p></article>" for i in range(4))
    story = "\n\n".join(STORY)
    assert main_text.main_text(f"{teasers}<div>{paragraphs(STORY)}</div>") == story
    assert main_text.main_text(f"<div>{paragraphs(STORY[:4])}{teasers}{paragraphs(STORY[4:])}</div>") == story
    # A short text beside an article is not part of it; short blocks and link lists within it are.
    links = "<ul>" + "<li><a href=x>Source</a></li>" * 5 + "</ul>"
    page = f"<p>{STORY[0]}</p><article><h1>Title</h1>{paragraphs(STORY)}{links}<p>End.</p></article>"
    assert main_text.main_text(page) == "\n\n".join(["Title", *STORY, *["Source"] * 5, "End."])


@pytest.mark.parametrize("wrapper", ['div class="has-sidebar"', 'div class="no-sidebar"', 'div id="page-with-comments"',
                                     'div class="sidebar-layout"', 'form id="page"', 'div class="widget"'])
@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_survives_a_marked_wrapper(wrapper, element):
    side = '<div class="sidebar"><p>Most read</p></div><form><p>Your mail</p></form>'
    comments = f'<div class="comments">{paragraphs(["I agree with every word of that."] * 40)}</div>'
    story = f"<{element}>{paragraphs(STORY)}</{element}>"
    page = f'<body><div class="ad">Buy now</div><{wrapper}>{story}{side}{comments}</{wrapper.split()[0]}></body>'
    assert main_text.main_text(page) == "\n\n".join(STORY)


def test_main_text_without_article_elements_is_whole():
    menu = "<ul>" + "<li><a href=x>Menu</a></li>" * 4 + "</ul>"
    aside = "<aside>" + "<p>Advert</p>" * 4 + "</aside>" + '<div class="ad"><p>Offer</p><p>Offer</p><p>Offer</p></div>' + "<div> </div>\n" * 4
    page = f"{menu}<h1>Title</h1><p>By them</p><p>3 May</p>{paragraphs(STORY)}{aside}<p>It ended well.</p>{menu}<p>Imprint</p>"
    assert main_text.main_text(page) == "\n\n".join(["Title", "By them", "3 May", *STORY, "It ended well."])
    assert main_text.main_text(f"{menu}<p>The bridge is open again.</p>{menu}<p>Imprint</p>") == "The bridge is open again."
    assert main_text.main_text(menu) == ""


def test_main_text_in_many_marked_parts_is_whole():
    page = "".join(f'<div class="text-widget"><p>{t}</p></div>' for t in [*STORY, "End."]) + '<div class="share-widget">Share</div>'
    assert main_text.main_text(page) == "\n\n".join([*STORY, "End."])
    assert main_text.main_text('<div class="widget">' * 3000 + STORY[0]) == STORY[0]


def test_main_text_of_pages_with_missing_tags_and_unknown_sections():
    story = "\n\n".join(STORY)
    assert main_text.main_text(f"<html><head><title>T</title><meta charset=utf-8><body>{paragraphs(STORY)}") == story
    assert main_text.main_text(f"<head><style>p {{}}</style>{paragraphs(STORY)}") == story
    for odd in ("<![foo[ x ]]>", "<![if gte x]>", "<![endif]>", "<![CDATA[ y ]]>", "<!x>", "<?php z ?>", "</>"):
        assert main_text.main_text(f"<article>{odd}{paragraphs(STORY)}</article>{odd}").endswith(story)


@pytest.mark.parametrize("element", ["article", "div", "main"])
@pytest.mark.parametrize("mark", ["id=comments", "class=cookie-consent", 'class="gdpr notice"'])
def test_main_text_wins_over_longer_comments_and_notices(element, mark):
    answers = "".join(f"<article><p>{t}</p></article>" for t in STORY * 4)
    story = f"<{element}><h1>Title</h1><p>{STORY[0]}</p></{element}>"
    want = f"Title\n\n{STORY[0]}"
    assert main_text.main_text(f"{story}<div {mark}>{answers}</div>") == want
    assert main_text.main_text(f"<div {mark}>{paragraphs(STORY)}</div>{story}") == want
    # The mark on a wrapper of the whole page.
    imprint = f"<p>{STORY[1]}</p>"
    assert STORY[0] in main_text.main_text(f"<div {mark}>{story.replace(STORY[0], '</p><p>'.join(STORY))}</div>{imprint}")


def test_long_pages_with_open_paragraphs_take_linear_time():
    import time
    page = "<p>word" * 300_000 + "<div><span>" * 20_000 + "</b>" * 50_000
    start = time.process_time()
    assert main_text.main_text(page).count("word") == 300_000
    assert time.process_time() - start < 30


def test_random_markup_never_fails():
    import random
    rng = random.Random(12)
    bits = ["<", ">", "<!", "<![", "]]>", "]>", "<!--", "-->", "</", "<p", "<p>", "</p>", "<div id=comments>", "</div>", "<a href=", '"', "'",
            "<article>", "</article>", "&", "&amp;", "&#x;", "&#99999999;", "<script>", "</script>", "<title>", "text ", "\0", "=", "/", "<?", "<table>"]
    for _ in range(3000):
        assert isinstance(main_text.main_text("".join(rng.choices(bits, k=rng.randint(1, 40)))), str)


@pytest.fixture(scope="module")
def both():
    from tokenizers import Tokenizer
    return bpe.Vocabulary(bpe.read_definition()), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


PIECES = ["a", "b", "é", "  ", "\n", "'s", "<|endoftext|>", "1", "²", "中", "\U0001f600", "\x1c", "\x85", "　",
          "the", " the", "ing", "....", "<|end", "\U000323b1", "A" * 100, "ab" * 80, "́"]


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(max_size=40), st.lists(st.sampled_from(PIECES), max_size=15).map("".join)))
def test_bpe_equals_the_tokenizers_library(both, text):
    ours, theirs = both
    want = theirs.encode(text, add_special_tokens=False).ids
    ids = list(memoryview(ours.encode(text)).cast("i"))
    assert ids == want
    assert ours.decode(ids) == theirs.decode(want, skip_special_tokens=False) == text


def test_bpe_round_trip_over_a_table(spark):
    df = table(spark, [*enumerate(TEXTS), (0, TEXTS[-1])])
    back = bpe.decode_ids(bpe.encode_texts(df), text_col="back").select("doc_id", "back", "ids", "spans").collect()
    assert sorted((r.doc_id, r.back) for r in back) == sorted((i, t or "") for i, t in [*enumerate(TEXTS), (0, TEXTS[-1])])
    assert bpe.encode_texts(df.limit(0)).count() == 0


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [(0, "x")]).limit(0)
    assert quality_rules.score_quality(none).count() == 0
    assert secrets.scan_secrets(none).count() == 0

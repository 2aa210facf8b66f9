"""Rules, archive, statistics, page text and toxicity against plain Python on made-up rows."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest

from emberline.llm import archive, main_text, quality, toxicity, url_filter
from emberline.session import new_run_dir

ODD_TEXTS = [None, "", " \t\n", "one", "a b", "a a a a", "a b c a b c", "x\ny\nx\n\n \nx", "a\u00a0b c\x0bd",
             "## $5 <b> | %", "Été ÄB ñ", "w " * 5000 + "end", "a b c d a b c x a b c"]


def test_url_rules_match_a_direct_search(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block"), ("com", "/de/ok", "allow")]
    urls = [None, "", "no scheme", "http://Example.ORG/es/x?q#f", "https://a.example.org/es", "x://b.org", "x://b.org/",
            "http://a.com/de/ok/1", "http://a.com/de/1", "http://com/de/", "http://xcom/de/", "http://a.net/:://b.com/de/"]
    urls += [f"http://h{i}.example.{'org' if i % 2 else 'com'}/{'de' if i % 3 else 'es'}/{i}" for i in range(300)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls + urls[:3])], "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for limit in (url_filter.MAX_LISTED, 0):
        for row in url_filter.judge_urls(pages, table, limit).collect():
            found = re.search(r"://([^/?#]*)([^?#]*)", (urls + urls[:3])[row.page_id] or "")
            host, path = (found[1].lower(), found[2]) if found else ("", "")
            fits = [r for r in rules if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
            best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
            assert (row.host, row.path, row.rule, row.verdict) == (
                host, path, best and best[0] + best[1], best[2] if best else "allow")
    assert url_filter.judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_archive_round_trip(spark):
    long = "é" * 60
    pages = [(5, "http://a/\r\nX: y", long), (2, None, long), (9, "u", long), (1, "u", None), (3, "u", ""), (4, "u", "short"),
             (6, "u", "short"), (None, "u", "z" * 200), (7, "u", "z" * 200)]
    folder = new_run_dir(spark, "archive-test")
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r.page_id: r for r in archive.describe_records(spark, folder).collect()}
    body = {i: (h or "").encode() for i, _, h in pages}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in rows.items()} == {
        i: (len(b), hashlib.sha256(b).hexdigest()) for i, b in body.items()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {5: 2, 9: 2, None: 7}
    assert spark.read.parquet(f"{folder}/payloads").count() == len(set(body.values()))
    for row in archive.restore_records(spark, folder).collect():
        header, _, rest = bytes(row.record).partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert rest == (body[row.page_id] if size else b"") + b"\r\n\r\n" and bytes(row.payload) == body[row.page_id]


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_plain_counts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    rows = quality.with_statistics(docs).collect()
    assert {r.doc_id: tuple(r[c] for c in quality.STATISTICS[:5]) for r in rows} == {i: _counts(t) for i, t in enumerate(ODD_TEXTS)}


def test_decision_list_separates_and_prunes():
    row = lambda symbols, words: {**dict.fromkeys(
                                  ("word_length", "dup_lines", "repeats", "capitals"), 0.0), "symbols": symbols, "words": words}
    examples = [(row(i % 10 / 10, float(100 + i)), i % 10 > 7) for i in range(600)]
    rules = quality.learn_rules(examples)
    covers = lambda r, rule: all((r[c.feature] > c.cut) == c.above for c in rule)
    assert all(any(covers(r, rule) for rule in rules) == bad for r, bad in examples)
    assert quality.learn_rules([]) == [] and quality.learn_rules([(row(0.0, 1.0), False)] * 9) == []


def test_page_text_follows_the_host(spark):
    body = "<p>First &amp; <b>bo</b>ld.</p><div class='ad-slot'>Buy</div><p>Second<br>line"
    page = lambda main: (f"<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='post-{len(main)}'>{main}"
                         "</div><div class=teaser><p>Read on</p></div><section id=comments><p>Reader words</p></section></body>")
    pages = [(i, "http://h.org/1", page(f"<h1>Head {i}</h1>{body}" * 3)) for i in range(8)]
    pages += [(8, "http://h.org/2", page("<p>Tiny</p>")), (9, None, None), (10, "x", "<p"), (11, "http://h.org/3", "just text")]
    got = {r.page_id: r for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3].text == " ".join(["Head 3 First & bold. Second line"] * 3)
    assert (got[8].text, got[9].text, got[11].text) == ("Tiny", "", "just text") and len(got) == 12
    assert all(r.n_chars == len(r.text) for r in got.values())


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><div class=post>{}</div></main>", "<div class=page><div>{}</div></div>", "{}"])
def test_page_text_keeps_all_parts_of_a_split_article(around):
    article = f"<h1>Head</h1><div class=lead>Lead</div><div class=content><p>{'word ' * 50}</p></div>"
    page = f"<html><body class=home><nav>Menu</nav>{around.format(article)}<footer>Imprint</footer></body></html>"
    assert main_text.extract(page, [main_text.best_path(page)]).split() == ["Head", "Lead"] + ["word"] * 50


def test_page_text_keeps_an_article_whatever_its_class_and_header():
    advert, comments = "<div class=ad>Buy this today</div>", f"<div class=comments>{'reply ' * 90}</div>"
    assert main_text.extract(f"<body><div class='post share-on'><p>{'word ' * 30}</p></div>{comments}</body>", []).split() == ["word"] * 30
    assert main_text.extract(f"{advert}<article><header><h1>Head</h1></header><p>Body</p><footer>x</footer></article><header>y</header>", []) == "Head Body"


@pytest.mark.parametrize("piece", ["<div>x", "<b>x", "<a ", '<a "', "</b>", "<!", "<script>", "<p class='comment'>"])
def test_odd_pages_are_read_in_time_proportional_to_their_length(piece):
    def seconds(size):
        begin = time.process_time()
        main_text.extract(piece * (size // len(piece)) + ">", [])
        return time.process_time() - begin
    assert seconds(1_000_000) < 40 * seconds(100_000) + 1


def test_toxicity_learns_terms_and_exceptions(spark):
    # Made-up insults: "grobnik" marks toxic texts, but clean ones speak of the "silver grobnik".
    texts = [(i, f"plain words grobnik number {i}" if i % 4 == 0 else
              f"plain silver grobnik number {i}" if i % 4 == 1 and i % 3 == 0 else f"plain words number {i}") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    tried = ["you GR0BNIK", "you grоbnik", "silver grobnik", "nothing", "", None, "word " * 50000 + "grobnik grobnik"]
    rows = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tried)), "doc_id long, text string"), lexicon).collect()
    score = [r.score for r in sorted(rows)]
    assert min(score[0], score[1]) > 0.3 > max(score[2:6]) and score[6] > score[3]
    empty = toxicity.learn_lexicon(docs, labels.limit(0))
    assert {r.predicted for r in toxicity.score_toxicity(docs, empty).collect()} == {0}


def test_toxicity_learns_from_batches_of_one_text(spark):
    # Made-up insults of two, three and eleven letters.
    texts = [(i, ["zq you all", "a vux here", "grobnikolos", "a fine day", "", "good zqa words", None][i % 7]) for i in range(140)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in texts], "doc_id long, text string, toxic int, key string").repartition(40)
    labels = spark.createDataFrame([(i, int(i % 7 < 3)) for i, _ in texts], "doc_id long, toxic int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        lexicon = toxicity.learn_lexicon(docs, labels)
        assert {r.doc_id for r in toxicity.score_toxicity(docs, lexicon).where("predicted = 1").collect()} == {i for i, _ in texts if i % 7 < 3}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert toxicity.score_toxicity(docs.limit(0), lexicon).count() == 0


def test_toxicity_hits_equal_a_direct_search():
    rng = random.Random(2)
    terms = {"abab": 2.0, "ababa": 3.0, "ab ": 1.5, "bbbbbbbbbb ": 1.0}
    exceptions = ("abab b", "b abab")
    automaton = toxicity.Lexicon(terms, exceptions).automaton()
    for _ in range(300):
        words = ["".join(rng.choice("ab") for _ in range(rng.choice([1, 2, 4, 5, 10]))) for _ in range(9)]
        folded, expected, at = toxicity.fold(" ".join(words)), [], 1
        for i, word in enumerate(words):
            weight = max((w for t, w in terms.items() if f"{word} ".startswith(t)), default=None)
            exempt = any(" ".join(words[a:a + 2]) in exceptions for a in (i - 1, i) if a >= 0)
            if weight and not exempt:
                expected.append((at, weight))
            at += len(word) + 1
        assert sorted((start, weight) for start, _, weight in toxicity.hits(folded, automaton)) == expected


@pytest.mark.parametrize("text, folded", [("ＡＢ", " ab "), ("l1I", " iii "), (None, "  ")])
def test_folding(text, folded):
    assert toxicity.fold(text) == folded

"""Personal data, URLs, quality, benchmark passages, page text and the pipeline."""

import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelflow.llm import personal
from parcelflow.llm.pagetext import PageText, page_text
from parcelflow.llm.quality import quality_score, train_quality
from parcelflow.llm.templates import benchmark_matches
from parcelflow.llm.urls import Rule, host_and_path, judge_urls

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(1)
    # Made-up fragments of personal data.
    parts = ["a.b@c.de", "@", "x@y", ".org", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", " ", "-", "7", "+", "é", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(9)))
        digits = lambda s: re.sub("[^0-9]", "", s)
        fits = {
            "email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
            "card": lambda s: 14 <= len(digits(s)) <= 19 and personal.passes_luhn(digits(s)), "phone": lambda s: 10 <= len(digits(s)) <= 15,
        }
        expected = [(*m.span(), k) for k, p in PLAIN.items() for m in re.finditer(p, text) if fits[k](m[0])]
        assert personal.pattern_spans(text) == sorted(expected, key=lambda s: (s[0], personal.KINDS.index(s[2])))


def test_patterns_are_linear_in_long_words():
    assert personal.pattern_spans("a" * 300_000 + "1" * 300_000 + "@") == []


def test_field_finds_held_out_segments():
    field, rng = personal.trained_field(), random.Random(99)
    right = found = true = 0
    for _ in range(400):
        text, truth = personal.made_up_example(rng)
        for run in personal.candidate_runs(text):
            best = set(field.best(run, text))
            right, found, true = right + len(best & set(truth)), found + len(best), true + len(truth)
    assert right / found > 0.9 and right / true > 0.9


def test_added_spans_overlap_no_pattern_span():
    # The values are made up.
    text = 'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0f9e8d7c6" and 192.168.0.1, in 2024 we sold 35 units'
    fixed, spans = personal.personal_spans(text, personal.trained_field())
    assert [k for _, _, k in fixed] == ["ip"]
    assert [text[a:b] for a, b, k in spans if k == "key"] == ["9f8e7d6c5b4a39281706f5e4d3c2b1a0f9e8d7c6"] and len(spans) == 2


def test_field_reads_plain_words_where_they_matter():
    field = personal.trained_field()
    # All values are made up.
    expected = {
        "password: hunterSecretWord today": ["hunterSecretWord"], "?a=1&api_key=qwhzkfplmvnbtrsd&b=2": ["qwhzkfplmvnbtrsd"],
        "call 555-010-9999 now": ["555-010-9999"], "at 555 - 010 - 9999 - or later": ["555 - 010 - 9999"],
        'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"### 47853': ["24be64439e3e49cf46b2d7c90f3602a3d0b907ff"],
        "Password: required, the secret: never give up": [], "from 1999 - 2004 and 10 - 12 - 1999": [], "the key to 2019 2020 2021": [],
        "password:": [], "": [], None: [],
    }
    for text, values in expected.items():
        assert [text[a:b] for a, b, _ in personal.personal_spans(text, field)[1]] == values


def test_long_runs_of_numbers_need_little_memory():
    text = " ".join(str(n * 7919 % 100_003) for n in range(60_000))
    field = personal.trained_field()
    tracemalloc.start()
    try:
        personal.personal_spans(text, field)
        assert tracemalloc.get_traced_memory()[1] < 20 * len(text)
    finally:
        tracemalloc.stop()


RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/")]


def test_url_parts_and_rules(spark):
    expected = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/"), "https://b.net": ("b.net", "", None),
        "https://b.net/#t": ("b.net", "/", "net/"), "ftp://notexample.com/de/": ("notexample.com", "/de/", None), "no scheme": ("", "", None),
        "a://b://c/d": ("b:", "//c/d", None), None: ("", "", None),
    }
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(expected)], "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:4] for r in judge_urls(pages, RULES).collect()}
    assert found == dict(enumerate(expected.values()))
    assert judge_urls(pages.limit(0), RULES).collect() == []


def test_url_models_tell_held_out_urls_apart(spark):
    rng = random.Random(8)
    word = lambda letters: "".join(rng.choices(letters, k=8))
    make = lambda host, good: f"http://{host}/{word('abcde') if good else word('vwxyz')}/{word('abcde') if good else word('vwxyz')}"
    rows = [make("good.org", True) for _ in range(300)] + [make("bad.org", False) for _ in range(300)]
    rows += [make("x.com", True) for _ in range(50)] + [make("x.com", False) for _ in range(50)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    rules = [Rule("allow", "good.org", "/"), Rule("block", "bad.org", "/")]
    verdicts = {r["page_id"]: r["verdict"] for r in judge_urls(pages, rules).collect()}
    assert sum(verdicts[k] == "allow" for k in range(600, 650)) >= 46 and sum(verdicts[k] == "block" for k in range(650, 700)) >= 46


def test_rare_words_count_among_many_urls(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdeinrst", k=30))
    # Two words of the same letters, each in ten URLs of one side.
    rows = [f"http://{host}/{rare if k < 10 else ''}/{word()}" for host, rare in (("a.org", "tradesin"), ("b.org", "nidesart")) for k in range(4000)]
    pages = spark.createDataFrame(list(enumerate([*rows, "http://x/tradesin", "http://x/nidesart"])), "page_id long, url string")
    rules = [Rule("allow", "a.org", "/"), Rule("block", "b.org", "/")]
    good, bad = (r["score"] for r in judge_urls(pages, rules).where("page_id >= 8000").orderBy("page_id").collect())
    assert good - bad > 0.5


def test_quality_on_held_out_documents(spark, make_docs, odd_rows):
    rng = random.Random(6)
    text = lambda good: " ".join("".join(rng.choices("abcdefgh", k=6)) + ("" if good else "!!") for _ in range(40))
    rows = [(k, text(k % 3 > 0)) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(None, 1), (7, None)], "doc_id long, quality int")
    docs = make_docs(rows + [(1000 + k, t) for k, (_, t) in enumerate(odd_rows)])
    scores = docs.select("doc_id", quality_score(train_quality(docs, labels), F.col("text"), docs).alias("s")).collect()
    held = [(r["s"] > 0.5) == (r["doc_id"] % 3 > 0) for r in scores if 200 <= r["doc_id"] < 300]
    assert sum(held) >= 97 and all(0 <= r["s"] <= 1 for r in scores) and len(scores) == docs.count()
    untrained = quality_score(train_quality(docs, labels.limit(0)), F.col("text"), docs)
    assert {r[0] for r in docs.select(untrained).collect()} == {0.5}


QUESTION = "A train leaves Boston at 7 and drives 120 km to reach Denver while Anna waits there for 3 long hours today"


def test_benchmark_passages(spark, make_docs, odd_rows):
    changed = QUESTION.replace("120 km", "88 miles").replace("Anna", "Peter").replace("7", "9")
    mixed = QUESTION.replace("reach Denver while Anna", "reach Anna while Anna")
    rows = [(10, "before it. " + QUESTION + ". after"), (11, changed), (12, mixed), (13, "A train leaves soon and we wait there for the others today"), *odd_rows]
    items = spark.createDataFrame([(1, QUESTION), (2, "too short"), (3, None), (None, QUESTION)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["same_values"] for r in benchmark_matches(make_docs(rows), items).collect()}
    assert found == {(10, 1): True, (11, 1): False}
    assert benchmark_matches(make_docs([]), items).collect() == []
    assert benchmark_matches(make_docs(rows), items.limit(0)).collect() == []


def test_benchmark_numbers_may_coincide_or_part(spark, make_docs):
    text = "the farmer keeps {} hens and {} ducks in the barn and then buys {} geese at the old market in town".format
    items = spark.createDataFrame([(1, text(3, 4, 3))], "item_id long, text string")
    docs = make_docs([(1, text(5, 5, 5)), (2, text(6, 7, 8)), (3, text(3, 4, 9))])
    assert {r["doc_id"]: r["same_values"] for r in benchmark_matches(docs, items).collect()} == {1: False, 2: False, 3: False}


def test_benchmark_names_that_open_sentences_and_other_case(spark, make_docs):
    text = "Tom has 3 red apples today. Tom gives 2 to his sister. Tom eats one on the way. Tom keeps the rest at home."
    names = "we saw that Anna and Bob and Carl and Dora went to Rome with Emil and then Fred and Gina came"
    items = spark.createDataFrame([(1, text), (2, names)], "item_id long, text string")
    docs = make_docs([(1, text.replace("Tom", "Sam").replace("3", "8")), (2, names.lower()), (3, names + " home"), (4, "Tom has 3 red apples today.")])
    found = {(r["doc_id"], r["item_id"]): r["same_values"] for r in benchmark_matches(docs, items).collect()}
    assert found == {(1, 1): False, (2, 2): True, (3, 2): True}


def test_short_benchmark_items_match_whole(spark, make_docs):
    texts = ["What is 17 times 23?", "1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 + 9 = 45", "Paris"]
    items = spark.createDataFrame(list(enumerate([*texts, "?!"])), "item_id long, text string")
    docs = make_docs([(k, f"Asked: {t} Then {t} again") for k, t in enumerate(texts)] + [(9, "What is 17 times 24? Parish 1 + 2 + 3")])
    found = [(r["doc_id"], r["item_id"], r["same_values"]) for r in benchmark_matches(docs, items).collect()]
    assert sorted(found) == [(0, 0, True), (1, 1, True), (2, 2, True)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>one<p>two <b>bold</b><br>three</p>four", "one\n\ntwo bold\nthree\n\nfour"),
        ("<title>t</title><script>a</p>'<b>'</script><div hidden>x<p>y</div><p style='display: none'>z</p>shown", "shown"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n  1. c"),
        ("<table><tr><th>name<th>n<tr><td>apple<td>12</table>", "name   n\napple  12"),
        ("a &lt; b &amp;amp; c < d<!-- <p>no --> e", "a < b &amp; c < d e"),
        ("x<!-- open", "x"), ("", ""), ("<a title='>'>link</a", "link"), ("<pre>a  b\n  c</pre>d", "a  b\n  c\n\nd"),
        ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds", "so x=2 holds"),
        ("a<svg>no<title>t</title><defs/><path d='M0'/><text>left</text><text>right</text></svg>b", "a\nleft\nright\nb"),
        ("<svg><g><p>shown", "shown"), ("<select><option>one<option selected>two</select>", "one\ntwo"),
        ("<textarea>\na  &lt;b>\n c</textarea>d", "a  <b>\n c\nd"), ("<xmp><b>  &lt;</xmp>e", "<b>  &lt;\n\ne"),
        ("<xmp hidden>x</xmp>a  b", "a b"),
    ],
)
def test_page_text(html, text):
    assert PageText().render(html) == text


LAYOUTS = {
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f</table>": "a  b  c\n   d  e\nf",
    "<table><tr><td rowspan=0>a<td colspan=2>b<td>c<tr><td>1<td>2<td>3</table>": "a  b     c\n   1  2  3",
    "<table><tr><td>1<td><ul><li>x<li>y</ul><td>z<tr><td>2<td>q<td>w</table>": "1  - x  z\n   - y\n2  q    w",
    "<details><summary>More</summary>unseen <p>x</details>after": "More\nafter",
    "<details open><summary>More</summary>seen</details>": "More\nseen",
    "<style>/* .q{} */ .h, #i {display: none} .q{display:none} .q{display:block} @media print {.p {display: none}}</style>"
    "<p class='a h'>no<p class=p>paper<p class=q>seen<div id=i>no</div>": "paper\n\nseen",
    "<style>b{display:none} b.s{display:inline}</style>a <b>no</b> <b class=s>c</b> <b style='display:inline'>d</b>": "a c d",
    "<style>}{;@media{.x{": "",
}


@pytest.mark.parametrize(("html", "text"), LAYOUTS.items())
def test_spanning_cells_closed_parts_and_page_styles(html, text):
    assert PageText().render(html) == text


def test_page_text_of_deep_and_missing_pages(spark):
    rows = [(1, "<div>" * 20_000 + "deep"), (2, None), (3, "<li>" * 5000 + "</b>" * 5000)]
    found = {r[0]: r[1] for r in spark.createDataFrame(rows, "page_id long, html string").select("page_id", page_text("html")).collect()}
    assert found[1] == "deep" and found[2] == "" and found[3] == ""


def test_pipeline_stages_keep_columns(spark, tmp_path, make_docs, odd_rows):
    folder = str(tmp_path)
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    # The second item is a word that any text may hold.
    spark.createDataFrame([(1, QUESTION), (2, "clean")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for rows in (odd_rows + [(20, QUESTION), (21, "a clean text of its own")], []):
        docs = make_docs(rows)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder)
            assert kept.columns == docs.columns
            docs = spark.createDataFrame(kept.collect(), docs.schema)
        ids = {r["doc_id"] for r in corpus_pipeline.encode_texts(spark, docs, folder).collect()}
        assert 20 not in ids and (21 in ids) == bool(rows)

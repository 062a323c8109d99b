"""Corpus operators against brute-force versions, round trips and odd rows.

All texts, pages and credentials below are made up for the tests.
"""

import collections
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import byte_pairs, credentials, hashing, languages, line_repeats, near_copies, page_text, quality, url_rules
from revlens.llm.leaked_items import leaked_items
from revlens.llm.neighbours import nearest_neighbours

DOCS = "doc_id bigint, text string, id int, hash string"


def made_up_words(seed, n, size=400):
    draw = random.Random(seed)
    known = ["".join(draw.choice("abcdeéfghilmnoprst") for _ in range(draw.randint(2, 9))) for _ in range(size)]
    return [draw.choice(known) for _ in range(n)]


def docs_of(spark, texts):
    """Documents with columns whose names could clash with an operator's own."""
    return spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], DOCS)


def test_token_ids_equal_the_library_and_decode_to_the_text(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.read_ranks()
    known = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    texts = [None, "", " ", "a" * 3001, "Don't  stop\n\n now! 😀 ١٢٣", "<|endoftext|>", "é" * 500, " ".join(made_up_words(1, 500)),
             "".join(draw.choice("abcdef") for _ in range(5000)), "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(300))]
    encoded = docs_of(spark, texts).select("doc_id", byte_pairs.token_ids(spark, F.col("text"), ranks).alias("ids"))
    rows = encoded.select("*", byte_pairs.decoded(spark, F.col("ids"), ranks).alias("bytes")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == known.encode_ordinary(text) and bytes(row.bytes).decode() == text


def test_latin_texts_are_split_as_all_others():
    import regex

    draw = random.Random(5)
    split, every = byte_pairs.word_splitter(byte_pairs.PATTERN), regex.compile(byte_pairs.PATTERN).findall
    for _ in range(300):
        text = "".join(chr(draw.choice([draw.randrange(256), 32, 39, 115, 10, 233])) for _ in range(60))
        assert split(text) == every(text)


def test_languages_of_mixed_texts(spark):
    sides = {"aa": "the cat and the dog thought with their brother ", "bb": "der hund und die katze zwischen den straßen ",
             "ru": "кошка и собака живут вместе в доме "}
    train = spark.createDataFrame([(i, text * 5, lang) for i, (lang, text) in enumerate([*sides.items()] * 5)]
                                  + [(90, None, "aa"), (91, "x", None)], "doc_id bigint, text string, lang string")
    model = languages.train(train)
    assert model.languages == ["aa", "bb", "ru"]
    mixed = sides["aa"] * 3 + sides["bb"] + sides["ru"]
    texts = [None, "", "12 !?", sides["bb"], "собака", mixed, "漢字"]
    found = docs_of(spark, texts).select("doc_id", languages.identify(spark, F.col("text"), model).alias("x"))
    rows = {r.doc_id: r.x for r in found.collect()}
    assert [rows[i].lang for i in range(6)] == ["und", "und", "und", "bb", "ru", "aa"]
    assert rows[6].lang in model.languages and rows[0].score == 0.0 and rows[0].spans == []
    assert [(s.lang, mixed[s.start:s.end].split()[0]) for s in rows[5].spans] == [("aa", "the"), ("bb", "der"), ("ru", "кошка")]


def test_texts_in_three_languages_are_known(spark):
    sides = {"el": "η γάτα και ο σκύλος ", "en": "the cat and the dog ", "ru": "кошка и собака живут "}
    rows = [(i, text * 5, lang) for i, (lang, text) in enumerate([*sides.items()] * 5)]
    rows += [(90, "".join(text * 4 for text in sides.values()), None), (91, "12 !?", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept.keys() == {*range(15), 90} and kept[90] in sides


def test_best_path_equals_plain_recursion():
    draw = np.random.default_rng(0)
    for n in (1, 2, 7, 50):
        scores, bounds = draw.normal(size=(n, 3)), np.array([0, n // 2, n])
        want = []
        for a, b in zip(bounds, bounds[1:]):
            total, back = np.zeros(3), []
            for i in range(a, b):
                step = total[:, None] - 1.0 * (1 - np.eye(3))
                back.append(step.argmax(axis=0))
                total = step.max(axis=0) + scores[i]
            path = [int(total.argmax())] if b > a else []
            for step in back[:0:-1]:
                path.append(int(step[path[-1]]))
            want += path[::-1]
        assert languages.label_words(scores, bounds, 1.0).tolist() == want


PAGES = [
    (None, ""), ("", ""), ("no markup &amp; more", None),
    ("<nav><a href=/>Home</a></nav><article><h1>A  &lt;b&gt;</h1><p>One <b>bo</b>ld<br>two\n\n three<p>four</article>"
     "<footer>Copyright</footer>", "A <b> One bold two three four"),
    ("<script>x='<p>no</p>'</script><article><p>Text one is here.</p><aside class=related>Other</aside><p>Text two.</p>"
     "<div class='comments'><p>Nice!</p></div></article>", "Text one is here. Text two."),
]


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(i, html) for i, (html, _) in enumerate(PAGES)], "page_id bigint, html string")
    rows = pages.select("page_id", page_text.main_text(spark, F.col("html")).alias("text")).collect()
    for row in rows:
        if PAGES[row.page_id][1] is not None:
            assert row.text == PAGES[row.page_id][1]


P1 = "<p>The river rose again in the night, and people carried sand.</p>"
P2 = "<p>Nobody was hurt, said the mayor, but two barns are gone.</p>"
MENU = "<a href=/a>Start</a> <a href=/b>Sport</a> <a href=/c>Weather</a>"
LIST = "<ul><li><a href=/a>Start</a></li><li><a href=/b>Sport</a></li></ul>"
BOTH = "The river rose again in the night, and people carried sand. Nobody was hurt, said the mayor, but two barns are gone."
# Layouts that are not among the labelled pages, with their main text.
LAYOUTS = {
    "plain": ("<body><h1>Title</h1><p>Just a plain page with text.</p><p>And more.</p></body>", "Title Just a plain page with text. And more."),
    "linked paragraph": (f"<article><h1>T</h1>{P1}<p>See <a href=/x>a long link that runs over nearly the whole of it</a>.</p></article>",
                         "T " + BOTH.split(" Nobody")[0] + " See a long link that runs over nearly the whole of it."),
    "menu cell": (f"<table><tr><td>{LIST}</td><td><h1>T</h1>{P1}{P2}</td></tr></table>", f"T {BOTH}"),
    "anchor cell": (f"<table><tr><td>{MENU}</td><td><h1>T</h1>{P1}{P2}</td></tr></table>", f"T {BOTH}"),
    "sponsor and responses": (f"<article><h1>T</h1>{P1}<div class='sponsor-box'><p>Buy our boats now.</p></div>{P2}<div class='responses'>"
                              "<p>Nice text!</p></div></article>", f"T {BOTH}"),
    "bars": (f"<body><div class=top>{MENU}</div><h1>T</h1>{P1}{P2}<div class=bottom>Copyright</div></body>", f"T {BOTH}"),
    "main": (f"<header>{MENU}</header><main><h1>T</h1>{P1}{P2}</main><footer>Imprint</footer>", f"T {BOTH}"),
    "role": (f"<div role=navigation>{LIST}</div><div role=main>{P1}{P2}</div><div role=contentinfo>Imprint</div>", BOTH),
    "post": (f"<nav>{LIST}</nav><div class='post'>{P1}{P2}</div><div class='comments'><p>First!</p></div>", BOTH),
    "section": (f"<nav>{MENU}</nav><article><section><h2>T</h2>{P1}</section><section>{P2}</section></article><aside>{LIST}</aside>", f"T {BOTH}"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_main_text_of_other_layouts(layout):
    html, text = LAYOUTS[layout]
    assert page_text.page_text(html, page_text.train()) == text


def test_messages_equal_all_labellings():
    """On a small tree, the odds of each element equal those summed over all ways to label it."""
    import itertools
    import math

    draw = random.Random(2)
    model = page_text.Model({f"<t{i}>": draw.uniform(-2, 2) for i in range(6)}, ((0.8, 0.2), (0.3, 0.7)))
    parents = [-1, 0, 0, 1, 1, 2]
    elements = [page_text.Element(f"t{i}", frozenset(), parent, None) for i, parent in enumerate(parents)]
    page_text.mark_content(elements, model)
    mass = [[0.0, 0.0] for _ in parents]
    for labels in itertools.product((0, 1), repeat=len(parents)):
        weight = math.exp(-2.0 * labels[0])
        for i in range(1, len(parents)):
            weight *= model.parents[labels[parents[i]]][labels[i]] * math.exp(model.looks[f"<t{i}>"] * labels[i])
        for i, label in enumerate(labels):
            mass[i][label] += weight
    assert [e.content for e in elements] == pytest.approx([math.log(yes / no) for no, yes in mass])


def test_weak_credentials_need_a_complement(spark):
    weak, far = "login: anna99", " word" * 100
    texts = [None, "", weak, f"{weak} pwd = hunter22x", f"{weak}\n\npwd = hunter22x", f"{weak}{far} pwd = hunter22x",
             "Password: 'abcdefgh' token=short api-key: abcdefghij AKIAABCDEFGHIJKL " + "0f" * 16, "ſecret=abcdefghij"]
    found = docs_of(spark, texts).select("doc_id", credentials.secret_spans(F.col("text")).alias("s")).collect()
    kinds = {r.doc_id: [s.kind for s in r.s] for r in found}
    both = ["identifier", "key"]
    assert [kinds[i] for i in range(6)] == [[], [], [], both, [], both] and kinds[7] == []
    assert kinds[6] == ["assign", "access", "hex"]


def test_secrets_equal_plain_matches(spark):
    """Lines made up for the test, with secrets that lie side by side or are cut short."""
    draw = random.Random(11)
    parts = ["password: ", "API-KEY=", "api_key = '", "token", '":"', "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "abc", " ", "\n\n", "é", "Z9", "="]
    texts = ["".join(draw.choice(parts) for _ in range(40)) for _ in range(60)]
    rules = {"assign": (r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 8),
             "access": ("(AKIA[A-Z0-9]+)", 0, 16), "hex": ("([0-9a-f]+)", 0, 32)}
    for row in docs_of(spark, texts).select("doc_id", credentials.secret_spans(F.col("text")).alias("s")).collect():
        want = sorted((m.start(), kind, m.end()) for kind, (rule, flags, least) in rules.items()
                      for m in re.finditer(rule, texts[row.doc_id], flags) if len(m[1]) >= least)
        assert sorted((s.start, s.kind, s.end) for s in row.s if s.kind in rules) == want


def test_url_rules_and_mined_verdicts(spark):
    rules = [url_rules.Rule("allow", "org"), url_rules.Rule("block", "bad.org", "/x"), url_rules.Rule("block", "pills.com")]
    urls = [None, "", "a.org/x", "HTTP://A.Org/Path?q#f", "http://www.bad.org/xy", "http://notbad.org/xy", "http://bad.org?x"]
    urls += [f"http://shop{i}.pills.com/buy/{i}" for i in range(8)] + [f"http://n{i}.org/read/{i}" for i in range(8)]
    urls += ["http://new.net/buy/1", "http://new.net/read/1"]
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate(urls)], "page_id bigint, url string, verdict string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules, support=0.1).collect()}
    assert len(rows) == len(urls)
    assert rows[0][:3] == rows[1][:3] == rows[2][:3] == ("", "", None)
    assert rows[3] == ("a.org", "/Path", "org/", "allow") and rows[4] == ("www.bad.org", "/xy", "bad.org/x", "block")
    assert rows[5][2] == "org/" and rows[6] == ("bad.org", "", None, rows[6][3])
    assert (rows[len(urls) - 2][3], rows[len(urls) - 1][3]) == ("block", "allow")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_repeated_passages_stay_once(spark):
    passage = " ".join(made_up_words(5, 60))
    own = [" ".join(made_up_words(i, 80, 5000)) for i in range(10, 14)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n{passage}", passage, own[3], None, "", f"{own[3]}\n{passage}\n{passage}"]
    rows = {r.doc_id: r for r in line_repeats.remove_repeats(docs_of(spark, texts)).collect()}
    assert [rows[i].text for i in range(7)] == [texts[0], own[2], "", own[3], None, "", ""]
    assert [rows[i].lines_removed for i in range(7)] == [False, True, True, False, False, False, True]
    twice = spark.createDataFrame([(None, passage), (None, passage)], "doc_id bigint, text string")
    assert [r.text for r in line_repeats.remove_repeats(twice).collect()] == [passage] * 2


def test_repeated_passages_inside_a_sentence(spark):
    passage = " ".join(made_up_words(5, 60, 5000))
    texts = [passage] + [" ".join([*made_up_words(20 + n, n, 5000), passage]) for n in range(1, 17)]
    for row in line_repeats.remove_repeats(docs_of(spark, texts)).where("doc_id > 0").collect():
        left = row.text.split()
        assert left[:row.doc_id] == texts[row.doc_id].split()[:row.doc_id] and len(left) < row.doc_id + 20


def test_repeated_short_lines_and_texts_without_spaces(spark):
    draw = random.Random(3)
    own = [" ".join(made_up_words(i, 30, 5000)) for i in range(20, 23)]
    kanji = lambda n: "".join(chr(draw.randrange(0x4E00, 0x9FA0)) for _ in range(n))
    passage, others = kanji(120), [kanji(40) for _ in range(2)]
    texts = [f"Home\nNews\nContact\n{own[0]}", f"{own[1]}\nHome\nNews\nContact", f"Home\nNews\n{own[2]}",
             f"{others[0]}\n{passage}", f"{others[1]}\n{passage}", others[1][:25] + passage]
    rows = {r.doc_id: r.text for r in line_repeats.remove_repeats(docs_of(spark, texts)).collect()}
    assert [rows[i] for i in range(5)] == [texts[0], own[1], texts[2], texts[3], others[1]]
    assert len(rows[5]) < 60 and rows[5].startswith(others[1][:5])


@pytest.mark.parametrize("words,percent,block", [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 90, 700)])
def test_near_copy_groups_equal_brute_force(spark, words, percent, block):
    draw = random.Random(words)
    texts = [None, "", " \n", "one", "One", "one two", "one two", "one\0two", "\0"]
    for base in range(6):
        text = made_up_words(base, draw.choice([9, 14, 40, 150]), 60)
        for _ in range(12):
            copy = list(text)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(["x", "y", "z"])
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: group.index(g) for g in group}
    docs = docs_of(spark, texts).unionByName(spark.createDataFrame([(None, "one", 1, "x")], DOCS))
    rows = near_copies.near_copy_groups(docs, words=words, percent=percent, block_shingles=block).collect()
    assert len(rows) == len(texts) + 1
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert got.pop(None) == (1, None)
    assert got == {i: (len(s), least[group[i]]) for i, s in enumerate(sets)}


def test_long_texts_without_common_words_never_meet(spark):
    texts = [" ".join(f"{i}x{j}" for j in range(300 + 5 * i)) for i in range(60)]
    found = docs_of(spark, texts).select(near_copies.set_members(F.col("text"), 5, 80)["keys"].alias("keys"))
    assert found.select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 1").count() == 0


def test_shingle_sets_take_little_memory_for_many_texts(monkeypatch):
    monkeypatch.setattr(hashing, "_powers", {})
    column = pa.array([" ".join(f"{i}x{j}" for j in range(300)) for i in range(2000)])
    tracemalloc.start()
    sizes = [hashing.shingle_sets(block, near_copies._WORDS, 3)[1][-1] for block in hashing.blocks(column)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sizes) == 2000 * 298 and peak < 40 << 20


def test_common_phrases_do_not_tie_unlike_texts_together(spark):
    phrases = [" ".join(f"p{i}q{j}" for j in range(5)) for i in range(20)]
    texts = [" ".join(f"{phrase} " + " ".join(f"{i}x{n}y{j}" for j in range(15)) for n, phrase in enumerate(phrases))
             for i in range(60)]
    found = docs_of(spark, texts).select(F.col("doc_id").alias("id"), near_copies.set_members(F.col("text"), 5, 80).alias("set"))
    members = found.select("id", "set.*")
    assert members.select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 1").count() > 0
    assert near_copies._rare_keys(members).count() == 0


def test_near_copies_of_two_texts_with_one_id(spark):
    texts = [made_up_words(seed, 100, 5000) for seed in (41, 42)]
    rows = [(5, texts[0]), (5, texts[1]), (6, texts[0][:-1]), (7, texts[1][:-1])]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id bigint, text string")
    assert {(r.doc_id, r.component_id) for r in near_copies.near_copy_groups(docs).collect()} == {(5, 5), (6, 5), (7, 5)}


def test_one_row_stays_of_each_group_of_copies(spark):
    texts = [" ".join(made_up_words(seed, 60, 5000)) for seed in (51, 52, 53)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (3, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, texts[2]), (1, texts[0]), (3, texts[1])]


def test_leaks_equal_brute_force(spark):
    items = [" ".join(made_up_words(i, 30, 2000)) for i in range(5)] + ["tiny item", "", None, "tiny item"]
    noise = lambda i: " ".join(made_up_words(100 + i, 50, 3000))
    cut = lambda i, a, b: " ".join(items[i].split()[a:b])
    texts = [None, "", noise(0), f"{noise(1)} {cut(0, 5, 15).upper()}, {noise(2)}", f"{noise(3)} {cut(1, 5, 14)} {noise(4)}",
             f"{items[2]} {items[3]} {items[2]}", "a TINY-item!", "tiny", cut(4, 0, 12), noise(0)]
    windows = collections.defaultdict(set)
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    for i, item in enumerate(items):
        found = split(item)
        for a in range(max(len(found) - 9, 1) if found else 0):
            windows[tuple(found[a:a + 10])].add(str(i))
    want = {}
    for i, text in enumerate(texts):
        found, hit, ids = split(text), set(), set()
        for window, owners in windows.items():
            for a in range(len(found) - len(window) + 1):
                if tuple(found[a:a + len(window)]) == window:
                    hit |= set(range(a, a + len(window)))
                    ids |= owners
        want[i] = (len(found), len(hit), sorted(ids))
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = docs_of(spark, texts)
    rows = leaked_items(docs.unionByName(docs.where("doc_id = 3")), table).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == want
    assert {r.n_hit for r in leaked_items(docs, table.limit(0)).collect()} == {0}


def test_any_number_of_short_items_is_found(spark):
    items = spark.createDataFrame([(i, " ".join(made_up_words(i, 1 + i % 4, 3000))) for i in range(40)], "item_id bigint, text string")
    docs = docs_of(spark, [f"so {r.text} then" for r in items.limit(9).collect()] + ["nothing here", None])
    few, many = (sorted(map(str, leaked_items(docs, items, most_short_items=most).collect())) for most in (1000, 3))
    assert few == many and "n_hit=0" in str(few) and "items=['1'" in str(few)


CLASHING = ["_id", "_lang", "_tokens", "_leak", "_key", "_given", "_copy", "id", "found", "given", "repeated", "left", "key", "leak",
            "least", "label", "draw", "size", "first", "url_tokens", "known_tokens", "n_tokens", "share", "part"]
OPERATORS = {
    "repeats": lambda spark, docs: line_repeats.remove_repeats(docs),
    "near copies": lambda spark, docs: near_copies.near_copy_groups(docs),
    "languages": lambda spark, docs: docs.select(languages.identify(spark, F.col("text"), languages.train(docs))),
    "quality": lambda spark, docs: docs.select(quality.score(F.col("text"), quality.train(docs, docs.withColumn("quality", F.lit(1))))),
    "urls": lambda spark, docs: url_rules.judge_urls(docs.withColumn("url", F.lit("http://a.org/x")), [url_rules.Rule("allow", "b.org")]),
    "leaks": lambda spark, docs: leaked_items(docs, docs.withColumnRenamed("doc_id", "item_id")),
    "known languages": lambda spark, docs: corpus_pipeline.keep_known_languages(spark, docs, ""),
    "repeated passages": lambda spark, docs: corpus_pipeline.drop_repeated_passages(spark, docs, ""),
    "one of near copies": lambda spark, docs: corpus_pipeline.drop_near_copies(spark, docs, ""),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_columns_of_any_name_and_empty_tables(spark, name):
    texts = [(i, " ".join(made_up_words(i, 30, 5000)), "aa", "x", 9) for i in range(4)] + [(9, None, None, None, None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs = docs.select("*", *[F.lit("own").alias(c) for c in CLASHING])
    rows = OPERATORS[name](spark, docs).collect()
    assert len(rows) in (4, 5)
    if "_id" in rows[0]:
        assert {row[c] for row in rows for c in CLASHING} == {"own"}
    assert OPERATORS[name](spark, docs.limit(0)).collect() == []


def test_neighbours_equal_brute_force(spark, monkeypatch):
    from revlens.llm import neighbours

    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 60)
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(200, 16)).astype(np.float32)
    vectors[50:90] = vectors[50]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = collections.defaultdict(list)
    for r in nearest_neighbours(table.where("vec_id % 10 = 0"), table, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    exact = vectors.astype(float)
    for q in range(0, 200, 10):
        far = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        assert found[q] == [int(i) for i in np.lexsort((np.arange(200), far)) if i != q][:10]
    assert set(found) == set(range(0, 200, 10))


def test_quality_and_language_of_held_out_documents(spark, data_dir):
    from revlens.llm import jobs

    root = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    scored = jobs.document_quality(spark, root).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    named = jobs.document_languages(spark, root).where("held_out").join(docs, "doc_id")
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = docs_of(spark, [None, "", "word", "%%% ### !!"])
    model = quality.train(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    scores = [r[0] for r in docs.select(quality.score(F.col("text"), model)).collect()]
    assert scores == pytest.approx([quality.THRESHOLD] * 4) or all(0 <= s <= 1 for s in scores)


def test_long_texts_go_to_python_in_small_parts(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(name)
    docs = docs_of(spark, ["many words " * 1000] * 1000).coalesce(1)
    near_copies.near_copy_groups(docs.limit(2))
    rows = F.arrow_udf(lambda texts: pa.array([len(texts)] * len(texts), pa.int64()), "bigint")
    assert docs.select(rows("text").alias("n")).agg(F.max("n")).first()[0] < 500
    spark.conf.set(name, "1000000")
    near_copies.near_copy_groups(docs.limit(2))
    assert spark.conf.get(name) == "1000000"
    spark.conf.unset(name)

"""Corpus operators against brute force, round trips and held-out labels, on small rows made up here."""

from __future__ import annotations

import itertools
import json
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from contrail.llm import (
    decontaminate,
    fingerprints,
    html_text,
    language,
    mixing,
    ngram_join,
    secrets,
    token_files,
    toxicity,
    url_filter,
)

VOCABULARY = ["".join(p) for p in itertools.product("bdgklmnprst", "aeiou", "nrst")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def shingles(text: str | None, words: int) -> frozenset:
    w = (text or "").encode().lower().split()
    return frozenset(tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))) if w else frozenset()


def edited(rng: random.Random, text: str, changes: int) -> str:
    w = text.split()
    for _ in range(changes):
        w[rng.randrange(len(w))] = rng.choice(VOCABULARY)
    return " ".join(w)


@pytest.fixture(scope="module")
def copies():
    """Texts with exact copies, near copies around the threshold, a shared passage, and odd rows."""
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 12, 80, 200, 400)]
    passage = prose(rng, 40)
    texts = [t for t in base for _ in range(2)] + [edited(rng, base[i], k) for i in (2, 3, 4) for k in range(1, 14)]
    texts += [f"{passage} {prose(rng, 60)}" for _ in range(12)] + [None, "", "  \n", "one", "ONE", base[3].upper()]
    return list(enumerate(texts))


def test_ngram_join_equals_all_pairs(spark, copies):
    sets = {i: shingles(t, 4) for i, t in copies}
    root = {i: i for i in sets}
    changed = True
    linked = [(a, b) for a, b in itertools.combinations(sets, 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    docs = spark.createDataFrame([(i, t, "x") for i, t in copies], "doc_id long, text string, n_shingles string")
    got = ngram_join.link_documents(docs, words=4, percent=85).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, len(sets[i]), root[i]) for i in sets)


def test_ngram_join_of_nothing(spark):
    assert ngram_join.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprints_estimate_jaccard(spark, copies):
    rows = fingerprints.fingerprint_texts(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    prints = {r["doc_id"]: r["samples"] for r in rows}
    texts = dict(copies)
    errors = []
    for a, b in itertools.combinations(texts, 2):
        x, y = shingles(texts[a], 5), shingles(texts[b], 5)
        if x == y:
            assert prints[a] == prints[b]
        elif len(x) > 50 and len(y) > 50:
            share = np.mean([p == q for p, q in zip(prints[a], prints[b], strict=True)])
            errors.append(share - len(x & y) / len(x | y))
    assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.35
    assert all(len(p) in (0, 64) for p in prints.values())


def test_ids_survive_packing():
    rng = np.random.default_rng(2)
    for n, high in itertools.product((0, 1, 127, 128, 129, 5000), (1, 60, 50_000, 2**40, 2**64 - 1)):
        ids = rng.integers(0, high, n, np.uint64, endpoint=True)
        ids[::5] = 0
        assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_token_files_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "It's 12,5 (approx.) été <|endoftext|> don't", "a,b;c...d   x", "Straße ÉTÉ\t\n\nNEW"]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)] + [(None, "x")], "doc_id long, text string")
    got = sorted(map(tuple, token_files.token_digest(docs).collect()), key=lambda r: r[1])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, start = [], 0
    for doc_id, text in [(None, "x"), *((9 - i, t) for i, t in reversed(list(enumerate(texts))))]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_urls_against_plain_rules(spark):
    urls = [None, "", "no scheme", "http://Example.NET/en/1?x", "http://a.example.net/fr", "http://net", "ftp://x.org/fr/#a",
            "http://b.example.com/de/2", "http://notexample.com/de/", "http://xnet/", "http://example.net/en/1?x"]
    rules = spark.createDataFrame(url_filter.DEFAULT_RULES, "host string, path string, action string")
    rows = url_filter.filter_urls(spark.createDataFrame([(u, 1) for u in urls], "url string, rule int"), rules).collect()
    for r in rows:
        fits = [(len(h + p), h + p, a) for h, p, a in url_filter.DEFAULT_RULES
                if (r["host"] == h or r["host"].endswith("." + h)) and r["path"].startswith(p)]
        assert (r["rule"], r["verdict"]) == (max(fits)[1:] if fits else (None, "allow"))
    assert len(rows) == len(urls)


def test_leaks_survive_substitutions(spark):
    rng = random.Random(3)
    items = [(i, prose(rng, 30)) for i in range(5)] + [(8, None), (9, "too short")]
    docs = [(i, f"{prose(rng, 50)}\n{edited(rng, text, 2)}, {prose(rng, 50)}") for i, text in items[:5]]
    docs += [(10, items[0][1]), (11, prose(rng, 300)), (12, None), (13, "")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(*frames).collect()}
    assert got == {(i, i) for i in range(5)} | {(10, 0)}
    assert {r["doc_id"] for r in decontaminate.drop_leaks(*frames).collect()} == {11, 12, 13}


def test_large_benchmarks_are_joined_without_words(spark, monkeypatch):
    rng = random.Random(13)
    items = [(i, prose(rng, rng.randrange(3, 50))) for i in range(20)]
    docs = [(i % 30, f"{prose(rng, i)} {edited(rng, items[i % 20][1], i % 9)} {prose(rng, i)}") for i in range(60)] + [(None, items[0][1]), (1, None)]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    small = decontaminate.find_leaks(*frames).collect()
    monkeypatch.setattr(decontaminate, "BROADCAST_SEEDS", 0)
    large = decontaminate.find_leaks(*frames)
    assert sorted(map(str, large.collect())) == sorted(map(str, small)) and len(small) > 20
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = decontaminate.find_leaks(*frames)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = [part for part in plan.split("\n\n") if "Exchange" in part and "hashpartitioning(seed" in part]
    assert len(shuffled) == 2 and not any(re.search(r"\bh#", part) for part in shuffled)


def test_leaks_equal_a_search_of_every_alignment(spark):
    rng = random.Random(14)
    items = [(i, prose(rng, n)) for i, n in enumerate((3, 6, 9, 14, 20, 26, 60))]
    docs = [(i, " ".join([prose(rng, 5), edited(rng, items[i % 7][1], rng.randrange(8)), prose(rng, 5)])) for i in range(140)]
    want = {}
    for (d, text), (i, item) in itertools.product(docs, items):
        x, y = text.split(), item.split()
        span = min(20, len(y))
        for shift in range(-len(y), len(x)):
            same = [0 <= shift + k < len(x) and x[shift + k] == w for k, w in enumerate(y)]
            if max(sum(same[k:k + span]) for k in range(len(y) - span + 1)) >= span * 0.8:
                want[d, i] = max(want.get((d, i), 0), sum(same))
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]): r["matched"] for r in decontaminate.find_leaks(*frames).collect()} == want


def test_masks_fit_between_all_allowed_substitutions():
    for n in range(1, 21):
        places = [{at + p for p in mask} for mask in decontaminate.masks_for(n, 0.8) for at in range(n - mask[-1])]
        assert all(any(place.isdisjoint(replaced) for place in places) for replaced in itertools.combinations(range(n), n // 5))


def test_short_items_are_found(spark):
    rng = random.Random(11)
    items = [(n, prose(rng, n)) for n in (2, 4, 5, 7, 8, 10, 15, 20)]
    docs = []
    for n, text in items:
        words = text.split()
        for i in range(n // 5):
            words[i * 5 + 2] = "replaced"
        docs.append((n, f"{prose(rng, 9)} {' '.join(words)} {prose(rng, 9)}"))
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["matched"]) for r in decontaminate.find_leaks(*frames).collect()}
    assert got == {(n, n, n - n // 5) for n, _ in items}
    assert decontaminate.find_leaks(frames[0], frames[1].limit(0)).count() == 0


def test_mix_keeps_budgets_and_repeat_limit(spark):
    rng = random.Random(4)
    docs = [(i, "big" if i % 10 else ("small" if i % 20 else None), prose(rng, rng.randrange(1, 30))) for i in range(3000)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string")
    rows = mixing.mix_sources(frame, max_repeats=2.0, block_rows=64).collect()
    total = sum(len(t.split()) for *_, t in docs)
    drawn = {s: sum(r["mix_tokens"] for r in rows if r["source"] == s) for s in ("big", "small", None)}
    found = {s: sum(len(t.split()) for _, x, t in docs if x == s) for s in drawn}
    assert total - 3 * 30 <= sum(drawn.values()) <= total
    assert max(drawn[s] / found[s] for s in drawn) == pytest.approx(2.0, abs=0.1) and drawn["big"] < found["big"]
    assert len({(r["doc_id"], r["epoch"]) for r in rows}) == len(rows)
    assert mixing.mix_sources(frame.limit(0)).count() == 0


def test_article_of_a_template(spark):
    page = ("<html><head><title>t</title><script>x('</p>')</script></head><body><nav><a>{i} menu</a></nav><div class='ad'>buy {i}</div>"
            "<article><h1>Head {i}</h1><p>One &amp;\n two {i} <b>three</b><div class=comments>me too</div></article><footer>f</footer>")
    rows = [(i, "http://a.org/x", page.format(i=i)) for i in range(6)] + [(6, "http://b.org", page.format(i=6)), (7, None, None), (8, "", "")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i}\nOne & two {i} three" for i in range(7)} | {7: "", 8: ""}


def texts_of(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"http://a.org/{i}", page) for i, page in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_copies_of_an_article_keep_its_text(spark):
    page = "<body><nav>menu</nav><article><h1>Head</h1><p>Short one.</p><p>Short two.</p></article></body>"
    assert texts_of(spark, [page] * 5 + [page.replace("two", "three")]) == ["Head\nShort one.\nShort two."] * 5 + ["Head\nShort one.\nShort three."]


def test_articles_are_whole(spark):
    words = prose(random.Random(9), 200)
    assert texts_of(spark, [
        f"<article><header><h1>Head</h1></header><div class=content><p>{words}</p></div></article>",
        f"<main><p>Before</p><ul><li>{words}</li></ul><p>After</p></main>",
        f"<body><nav>menu</nav><div id=text><h1>Head</h1><table><tr><td>{words}</table></div><footer>end</footer></body>",
        f"<body><div id=text><p>{words}</p></div><article>Teaser</article></body>",
    ]) == [f"Head\n{words}", f"Before\n{words}\nAfter", f"Head\n{words}", f"{words}\nTeaser"]


def test_class_words_do_not_drop_articles(spark):
    pages = [
        '<body class="home no-sidebar"><p>Whole page</p></body>',
        '<body><main class="post share"><p>Shared post</p></main></body>',
        '<body><div class="post"><div class="entry-header"><h1>Head</h1></div><p>Text</p></div></body>',
        "<article><p title=it's>First</p><p>It's second</p></article>",
        "<article><summary>One</summary>two<center>three</center></article>",
        "<body><div class=site-header>Site</div><article><div class=header>Head</div><p>Text</p></article></body>",
    ]
    assert texts_of(spark, pages) == ["Whole page", "Shared post", "Head\nText", "First\nIt's second", "One\ntwo\nthree", "Head\nText"]


def test_broken_markup_takes_proportional_time():
    start = time.process_time()
    for broken in ("<a ", "<a b='", '<a b="c', "<!x", "<a<", "<a =", "<a b= "):
        html_text.blocks_of(broken * 50_000)
    assert time.process_time() - start < 20


def test_template_is_outside_of_articles(spark):
    page = "<body><div class=top>Our site</div><div class=text><h2>News</h2><p>Text number {i}</p></div></body>"
    assert texts_of(spark, [page.format(i=i) for i in range(6)]) == [f"News\nText number {i}" for i in range(6)]


def test_templates_do_not_gather_all_texts_of_a_host(spark):
    page = "<body><div class=top>Our site</div><div class=text><p>Text {i}</p><p>Said {j} times</p></div></body>"
    rows = [(f"http://a.org/{i}", page.format(i=i, j=i // 2)) for i in range(40)]
    found = html_text.site_templates(spark.createDataFrame(rows, "url string, html string"))
    assert "InPandas" not in found._jdf.queryExecution().toString()
    (row,) = found.collect()
    assert html_text.token("body/div.top", "Our site") in row["template"] and len(row["template"]) == 4


def test_languages_by_their_words(spark):
    rng = random.Random(6)
    words = {"xx": VOCABULARY[:60], "yy": VOCABULARY[-60:]}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    train = spark.createDataFrame([(text(x, 80), x) for x in words for _ in range(20)] + [(None, "xx"), ("a", None)], "text string, lang string")
    tests = [(x, text(x, n)) for x in words for n in (10, 3000)] + [("und", None), ("und", "12 !")]
    rows = language.identify(spark.createDataFrame(tests, "want string, text string"), language.fit_languages(train)).collect()
    assert all(r["want"] == r["lang_pred"] and 0 <= r["lang_score"] <= 1 for r in rows)


def test_letters_of_all_planes_count(spark):
    # Deseret and Adlam letters are beyond the basic plane.
    words = {"xx": "".join(map(chr, range(0x10400, 0x10420))), "yy": "".join(map(chr, range(0x1E900, 0x1E920)))}
    train = spark.createDataFrame([(f"{w[i:]} {w[:i]} {w}", x) for x, w in words.items() for i in range(30)], "text string, lang string")
    tests = spark.createDataFrame([(x, w[5:20].lower()) for x, w in words.items()], "want string, text string")
    assert all(r["want"] == r["lang_pred"] for r in language.identify(tests, language.fit_languages(train)).collect())


@pytest.mark.parametrize("symbols", [3, 64, 900])
def test_phrases_are_longest_matches(symbols):
    rng = np.random.default_rng(symbols)
    sample, texts = rng.integers(0, symbols, 3000), rng.integers(0, symbols + 1, (20, 60))
    for i in range(10):
        texts[i, 7:47] = sample[i * 100:i * 100 + 40]
    moves = language.automaton(sample, symbols + 1)
    known = {tuple(sample[i:i + n]) for n in range(1, 61) for i in range(len(sample) - n + 1)}
    want = []
    for text in texts.tolist():
        phrases, begin = 1, 0
        for i in range(len(text)):
            if tuple(text[begin:i + 1]) not in known:
                # A symbol that no sample has ends a phrase and begins none.
                phrases, begin = phrases + 1, i if text[i] in sample else i + 1
        want.append(phrases)
    assert language.count_phrases(moves, texts, np.full(20, 60)).tolist() == want


def test_models_do_not_grow_with_the_alphabet():
    rng = np.random.default_rng(1)
    few, many = (sum(part.nbytes for part in language.automaton(rng.integers(0, n, 20_000), n + 1)) for n in (40, 8000))
    assert many < 1.5 * few


def test_copies_do_not_fill_a_language_sample(spark):
    rng = random.Random(12)
    texts = [(prose(rng, 50), "xx") for _ in range(3)]
    once, often = (language.fit_languages(spark.createDataFrame(texts * n, "text string, lang string")) for n in (1, 150))
    assert once["bits"] == often["bits"]


def test_toxic_words_are_found_in_long_texts(spark):
    # The toxic words are invented.
    rng = random.Random(7)
    bad = ["zwuqqig", "vaxxorf"]
    make = lambda toxic, n: " ".join([*prose(rng, n).split(), *([rng.choice(bad)] * (1 + n // 100) if toxic else []), *prose(rng, n).split()])
    texts = [(make(i % 2, rng.choice((10, 60, 400))), i % 2) for i in range(400)]
    model = toxicity.fit([t for t, _ in texts], [y for _, y in texts])
    tests = [(make(i % 2, 400), i % 2) for i in range(60)] + [(None, 0), ("", 0), ("...", 0), ("so zwuqqigs", 1)]
    rows = toxicity.score_texts(spark.createDataFrame(tests, "text string, label int"), model).collect()
    assert np.mean([(r["toxicity"] >= 0.5) == r["label"] for r in rows]) > 0.95


def test_secrets_among_checksums(spark):
    # Credentials and checksums are random text made up for the test.
    rng = random.Random(8)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    docs = [(i, f'{prose(rng, 20)} {"token = " if i % 2 else "commit "}"{key()}" {prose(rng, 5)}', "src/a") for i in range(200)]
    frame = spark.createDataFrame([*docs, (900, None, None), (901, "", "x")], "doc_id long, text string, source string")
    found = secrets.find_candidates(frame)
    labelled = found.where("doc_id < 100").selectExpr("*", "cast(doc_id % 2 as int) AS label")
    got = {r["doc_id"] for r in secrets.scan_secrets(frame, labelled).collect()}
    assert got == {i for i, *_ in docs if i % 2}
    assert json.dumps(secrets.common_words(frame, most=3)) != "[]"
    assert secrets.scan_secrets(frame.limit(0), labelled.limit(0)).count() == 0


def test_every_place_of_a_candidate_is_found(spark):
    # The keys are made up for the test.
    key, longer = "k3y" * 8, "k3y" * 8 + "/x"
    texts = [f'é {longer} commit {key}, token = "{key}"\n{key}', key, f"{key} {key}.", "short", "", None]
    rows = secrets.find_candidates(spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id int, text string, source string"))
    want = [(i, m.start() + 1, m[0], t[max(0, m.start() - 40):m.start()], t[m.end():m.end() + 40])
            for i, t in enumerate(texts) for m in re.finditer(secrets.CANDIDATE, t or "")]
    assert sorted(map(tuple, rows.drop("path").collect())) == want and len(want) == 7

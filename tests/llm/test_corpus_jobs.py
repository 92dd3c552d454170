"""The corpus jobs against plain versions of the same definitions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import benchmark_leaks, fair_mixing, language_codes, license_scan, line_crf, ngram_join, page_text, repeated_bytes, rule_lists, sentence_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_removed string"


def made_up_text(rng: random.Random, words: int, letters: str = "abcdefghijklm") -> str:
    out = ["".join(rng.choices(letters, k=rng.randint(2, 8))) + rng.choice(["", "", "", "", ".", ",", ".\n"]) for _ in range(words)]
    return " ".join(out)


@pytest.fixture(scope="module")
def rows():
    """Texts made up for these tests: copies, near copies, shared passages, blank, null, short and long ones."""
    rng = random.Random(5)
    texts = [made_up_text(rng, rng.randint(5, 260)) for _ in range(40)]
    passage = made_up_text(rng, 90)
    texts += [texts[3], texts[3], f"{texts[4]} {passage} {texts[5]}", f"{passage}\n{texts[6]}", passage + passage]
    near = WORD.findall(texts[7] + " " + texts[8])
    texts += [" ".join(near), " ".join(near[:-2] + ["changed"]), " ".join(["changed", *near[1:]])]
    texts += [None, "", " \n\t ", "one", "one", "two words", "é" * 300 + "ü" * 300, "ab " * 900, made_up_text(rng, 20_000)]
    return [(i, t, "xx" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeated_bytes_match_brute_force(docs, rows):
    length, seen = 400, Counter()
    raw = {i: (t or "").encode() for i, t, *_ in rows}
    for b in raw.values():
        seen.update(b[k : k + length] for k in range(len(b) - length + 1))
    for r in repeated_bytes.remove_repeated_bytes(docs, length).collect():
        b = raw[r.doc_id]
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(b, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_similar_documents_match_brute_force(docs, rows):
    def grams(text):
        w = WORD.findall(text or "")
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: grams(t) for i, t, *_ in rows}
    links = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    for r in ngram_join.similar_documents(docs).collect():
        reach, queue = {r.doc_id}, [r.doc_id]
        while queue:
            queue += (new := links[queue.pop()] - reach)
            reach |= new
        assert (r.class_id, r.n_links) == (min(reach), len(links[r.doc_id]))


def test_large_neighbourhoods_are_compared_in_tiles(docs, monkeypatch):
    whole = {tuple(r) for r in ngram_join.similar_documents(docs).collect()}
    monkeypatch.setattr(ngram_join, "TILE_TEXTS", 1)
    assert {tuple(r) for r in ngram_join.similar_documents(docs).collect()} == whole


def test_text_counts_match_plain_python(docs, rows):
    for r in rule_lists.apply_rules(docs, []).collect():
        text = rows[r.doc_id][1] or ""
        w, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        twice = {i + j for i, x in enumerate(windows) if Counter(windows)[x] > 1 for j in range(3)} if len(w) < 2000 else None
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        if twice is not None:
            assert r.n_repeat_words == len(twice)
            assert r.base_failed == (len(w) < 50 or 100 * len(twice) > 50 * len(w)) and r.kept == (not r.base_failed)


def test_repeated_passages_go_from_all_but_the_first(docs, rows):
    out = {r.doc_id: r for r in sentence_spans.remove_repeated_sentences(docs).collect()}
    assert len(out) == len(rows) and docs.columns[:2] == ["doc_id", "text"]
    assert out[3].text == rows[3][1] and out[40].n_removed == out[40].n_sentences and out[41].n_removed == out[41].n_sentences
    assert out[48].text is None and out[49].text == "" and out[43].n_removed > 0 and out[0].text == rows[0][1]


def test_repeated_passages_need_no_whole_sentences(spark):
    # Made-up words without a full stop, so that every text is a single sentence.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklm", k=7)) for _ in range(1000)]
    shared, own = words[:50], [words[100 * k : 100 * k + 37 + k] for k in range(1, 9)]
    texts = [" ".join(words[:90])] + [" ".join(w + shared + w[::-1]) for w in own] + [" ".join(words[:90])]
    out = [r.text.split() for r in sentence_spans.remove_repeated_sentences(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()]
    assert out[0] == words[:90] and out[-1] == []
    for w, kept in zip(own, out[1:-1]):
        left = kept[len(w) : -len(w)]
        assert kept[: len(w)] == w and kept[-len(w) :] == w[::-1] and len(left) <= 30


def test_leaks_are_found_whole_and_nearly_whole(spark, docs, rows):
    words = WORD.findall(rows[10][1] + " " + rows[11][1])
    items = [(1, " ".join(words[5:25])), (2, " ".join(words[3:50]).upper()), (3, "not in any text at all, as far as anyone knows"), (4, None), (5, "")]
    hidden = spark.createDataFrame([(900, "start here " + " ".join(words) + " end")], "doc_id bigint, text string").unionByName(docs.select("doc_id", "text"))
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(hidden, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert {(900, 1), (900, 2)} <= found and not {i for _, i in found} & {3, 4, 5}
    assert {d for d, _ in found} <= {900, 10, 11}


def test_leaks_with_changed_words_match_brute_force(spark):
    # Made-up items, copied into made-up texts with a few words replaced, put in or left out.
    rng = random.Random(3)
    new = lambda n: ["".join(rng.choices("abcdefghijklm", k=7)) for _ in range(n)]
    grams = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    items, texts, expected = [], [], set()
    for k in range(1500):
        item = new(rng.randint(6, 120))
        copy = list(item)
        for _ in range(rng.randint(0, 1 + len(item) // 25)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 1)] = new(rng.randint(0, 1))
        if len(grams(item) & grams(copy)) / len(grams(item)) >= 0.8:
            expected.add((k, k))
        items.append((k, " ".join(item)))
        texts.append((k, " ".join(new(rng.randint(0, 40)) + copy + new(rng.randint(0, 40)))))
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_mix_meets_targets(docs, rows):
    out = fair_mixing.mix_sources(docs).collect()
    size = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert all(r.size == size[r.doc_id] and r.taken in (0, r.size, 2 * r.size) for r in out)
    source = {i: s for i, _, _, s, _ in rows}
    for s in set(source.values()):
        own = [r for r in out if source[r.doc_id] == s]
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
    assert sum({source[r.doc_id]: r.target for r in out}.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(map(tuple, out)) == sorted(map(tuple, fair_mixing.mix_sources(docs).collect()))


def test_mix_takes_documents_without_an_id(spark):
    texts = [(None if i % 2 else i, f"w{i} " * (i + 1), "ab"[i % 3 == 0]) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, source string")
    taken = Counter(r.text for r in fair_mixing.mixed_documents(docs).collect())
    due = {(r.source_size, r.target) for r in fair_mixing.mix_sources(docs).collect()}
    assert any(taken[text] for i, text, _ in texts if i is None)
    assert abs(sum(len(t.split()) * n for t, n in taken.items()) - sum(target for _, target in due)) <= 2 * 60


def test_windows_of_equal_shingles_share_a_band(spark):
    rng = random.Random(2)
    draw = lambda n: [rng.randrange(-(2**63), 2**63) for _ in range(n)]
    pairs = [(same + draw(3), same + draw(3)) for same in (draw(5) for _ in range(4000))]
    bands = license_scan.bands_for(0.5, 0.99)
    a, b = (license_scan.window_bands(F.col(c), 8, 8, bands) for c in "ab")
    # Five of eleven shingles in common.
    share = spark.createDataFrame(pairs, "a array<bigint>, b array<bigint>").select(F.avg(F.arrays_overlap(a, b).cast("int"))).first()[0]
    assert share > 1 - (6 / 11) ** bands - 0.015


def test_licences(spark):
    mit = next(text for name, text in license_scan.NOTICES if name == "MIT" and len(text) > 100)
    texts = ["Released under the MIT License.", f"Some code. {mit}. More words follow here.", "a permissive licence of our own", None, "", "So it ends. All rights reserved. Bye now."]
    found = {(r.doc_id, r.license) for r in license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert found == {(0, "MIT"), (1, "MIT"), (5, "All-rights-reserved")}


def test_main_text_leaves_out_furniture_and_site_templates(spark):
    page = "<html><body><nav>Menu</nav><div>Join us today</div><div class='ad-box'>Buy</div><div><h1>T &amp; {0}</h1><p>Body<b>bold</b> {0}<br>next</div><!-- x --><script>'</p>'</script></body></html>"
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(6)] + [(6, None, None), (7, "x", ""), (8, "https://b.example/", "<div>Join us today<p>1 &lt; 2")]
    out = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert out[3] == "T & 3 Bodybold 3 next" and out[6] == out[7] == "" and out[8] == "Join us today 1 < 2"


def test_models_on_held_out_documents(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    quality = line_crf.score_quality(docs, line_crf.fit_quality(docs, labels)).where("held_out").join(labels, "doc_id")
    assert quality.selectExpr("avg(int(predicted = quality))").first()[0] > 0.93
    languages = language_codes.identify_languages(docs, language_codes.fit_languages(docs)).where("held_out").join(docs, "doc_id")
    assert languages.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97
    rules = rule_lists.fit_rules(docs, labels)
    kept = rule_lists.apply_rules(docs, rules).where("not base_failed").join(labels, "doc_id")
    assert rules and kept.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.95


def test_empty_tables(spark, docs):
    none, pages = docs.limit(0), spark.createDataFrame([], "page_id bigint, url string, html string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    results = [
        benchmark_leaks.benchmark_leaks(none, spark.createDataFrame([], "item_id bigint, text string")), line_crf.score_quality(docs.limit(0), line_crf.fit_quality(none, labels)),
        rule_lists.apply_rules(none, rule_lists.fit_rules(none, labels)), license_scan.scan_licenses(none), page_text.extract_main_text(pages), fair_mixing.mix_sources(none),
        language_codes.identify_languages(none, language_codes.fit_languages(none)), ngram_join.similar_documents(none), sentence_spans.remove_repeated_sentences(none), repeated_bytes.remove_repeated_bytes(none),
    ]
    assert [r.count() for r in results] == [0] * 10
    assert language_codes.identify_languages(docs.where("text is null or text = ''"), language_codes.fit_languages(none)).where("lang_pred <> 'und'").count() == 0


def test_a_source_without_words_takes_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, None, "empty"), (3, "", "empty"), (4, "d e", "y")], "doc_id long, text string, source string")
    assert {r.doc_id: r.taken for r in fair_mixing.mix_sources(docs).collect()}.keys() == {1, 2, 3, 4}
    assert {r.doc_id for r in fair_mixing.mixed_documents(docs).collect()} == {1, 4}


def test_a_text_has_one_language_whatever_follows_it(spark):
    rows = [(k, t, lang) for k, (t, lang) in enumerate([("the cat is on the mat", "en"), ("die Katze ist auf der Matte", "de")] * 20)]
    model = language_codes.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    judged = lambda texts: model.decode(pa.array(texts))
    alone = judged(["is"])
    for after in ("the", "tttt", "ch", "", "é"):
        names, score, _ = judged(["is", after])
        assert (names[0], score[0]) == (alone[0][0], alone[1][0])


def test_rare_languages_are_learned_too(spark):
    rows = [(k, "the cat is on the mat", "en") for k in range(3000)] + [(5000 + k, "die Katze ist auf der Matte", "de") for k in range(8)]
    model = language_codes.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=50)
    assert model.languages == ["de", "en"]


def test_main_text_of_odd_pages():
    deep = "<div>" * 5000 + "<p>deep down</p>"
    assert page_text.main_text(deep) == "deep down"
    assert page_text.main_text("<body><form action=/><p>All of the page is in a form.</p></form></body>") == "All of the page is in a form."
    assert page_text.main_text("<main><p>one</p></main><nav>menu</nav><main><p>two</p></main>") == "one two"


def test_kept_text_has_no_split_characters(spark):
    same = "é" * 300
    docs = spark.createDataFrame([(1, "x" + same), (2, "yy" + same + "tail")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeated_bytes.remove_repeated_bytes(docs, 400).collect()} == {1: "x", 2: "yytail"}

"""Quality rules, source shares, licence notices and url verdicts against plain restatements."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from linkgraph.llm.license_scan import NOTICES, PHRASES, Phrase, find_notices, license_notices
from linkgraph.llm.quality_rules import judge, quality_rules
from linkgraph.llm.source_mixing import mix, source_mix
from linkgraph.llm.url_verdicts import judge_urls, url_verdicts

WORD = r"[^\x20\x09-\x0D]+"


def counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, cover = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            cover.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(cover), len(words) < 20 or 100 * len(cover) > 30 * len(words))


def test_quality_counts(spark, small_dir):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = quality_rules(spark, small_dir).collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in rows} == {i: counts(t) for i, t in docs.items()}
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_quality_of_odd_rows(spark, prose):
    twice = prose(12, 1)
    texts = [None, "", " \n\t", twice + " x " + twice, (twice + "\n") * 30, "a " * 100, prose(9, 2), prose(5000, 3) + "\x0b\xa0é# <>", prose(200, 4)]
    docs = spark.createDataFrame([(i, t, None if i % 2 else "s", i) for i, t in enumerate(texts)], "doc_id long, text string, source string, n int")
    rows = {r["doc_id"]: r for r in judge(docs).collect()}
    for i, t in enumerate(texts):
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == counts(t), i
    assert rows[8]["kept"] and judge(docs.limit(0)).count() == 0


def test_quality_verdicts_agree_with_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = quality_rules(spark, medium_dir).join(labels, "doc_id").collect()
    poor, good = ([r for r in rows if r["quality"] == q] for q in (0, 1))
    assert len(poor) > 50 and sum(r["kept"] for r in poor) < 0.05 * len(poor)
    assert sum(not r["kept"] and not r["base_failed"] for r in good) < 0.01 * len(good)


def test_lesser_failures_count_by_source(spark, prose):
    noisy = prose(100, 1) + " #" * 15
    data = [("neat", prose(60, i)) for i in range(200)] + [("poor", prose(60 if i % 10 < 7 else 5, i)) for i in range(200)]
    data += [("neat", noisy), ("poor", noisy), ("neat", noisy + "\nsame" * 9)]
    docs = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(data)], "doc_id long, source string, text string")
    rows = {r["doc_id"]: r for r in judge(docs).collect()}
    assert [(rows[i]["base_failed"], rows[i]["n_weak"], rows[i]["kept"]) for i in (400, 401, 402)] == [(False, 1, True), (False, 1, False), (False, 2, False)]
    assert all(rows[i]["kept"] != rows[i]["base_failed"] for i in range(400)) and 0.2 < rows[401]["source_rate"] < 0.4


def targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        out = {s: 3 * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and out[s] > 3 * sizes[s]}
        if not over:
            return out
        full |= over


def check_mix(docs, rows):
    sizes = defaultdict(int)
    for text, source in docs:
        sizes[source] += len(re.findall(WORD, text or ""))
    want, got = targets(sizes), defaultdict(int)
    assert len(rows) == len(docs)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
        got[r["source"]] += r["taken"]
    for source, target in want.items():
        assert abs(got[source] - target) <= 1 + 0.01 * target, source


def test_source_mix(spark, small_dir):
    docs = [(r["text"], r["source"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    rows = source_mix(spark, small_dir).collect()
    check_mix(docs, rows)
    assert sorted(rows) == sorted(source_mix(spark, small_dir).collect())


def test_mix_of_odd_rows(spark, prose):
    data = [("w " * (i % 9), s) for i in range(60) for s in ("a", "b", None)] + [(None, "c"), (prose(4000, 1), "a"), ("x", "ä"), ("x", "ä")]
    docs = spark.createDataFrame([(i % 90, t, s, 1.0) for i, (t, s) in enumerate(data)], "doc_id long, text string, source string, target double")
    check_mix(data, mix(docs).collect())
    assert mix(docs.limit(0)).count() == 0


def test_license_phrases(spark, small_dir, prose):
    def base(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = sorted((i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        return (len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at})))

    for row, text in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").join(license_notices(spark, small_dir), "doc_id").rdd.map(lambda r: (r, r["text"])).collect():
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == base(text)
    texts = [None, "", "CC-BY cc by", "x general pubic license y", "é All RIGHTS_reserved.", prose(3000, 1) + " genral public licence", "general public license general public license", "generalpublic license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(n["label"], n["base"], n["word"], n["edits"]) for n in r["notices"]] for r in find_notices(docs).collect()}
    assert found[2] == [("cc-by", True, 0, 0), ("cc-by", True, 2, 0)] and found[3] == [("gpl", False, 1, 1)]
    assert found[5] == [("gpl", False, 3000, 2)] and found[0] == found[1] == []
    assert found[4] == [("reserved", True, 1, 0)] and found[6] == [("gpl", True, 0, 0), ("gpl", True, 3, 0)] and found[7] == [("gpl", False, 0, 1)]


def test_licences_are_told_apart(spark):
    wanted = {
        "released under the MPL license": ["mpl"],
        "under the main license": [],
        "under the MIT licence, as is": ["mit"],
        "Creative Commons Attribution NonCommercial 4.0": ["cc-by-nc"],
        "Creative Comons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
        "creative commons attribution; mozilla public license": ["cc-by", "mpl"],
        "some other public license": [],
    }
    docs = spark.createDataFrame([(t,) for t in wanted], "text string")
    assert {r["text"]: [n["label"] for n in r["notices"]] for r in find_notices(docs).collect()} == wanted
    own = find_notices(docs, {"under the MAIN license": "main"}).collect()
    assert [[n["label"] for n in r["notices"]] for r in own if r["notices"]] == [["main"]] and find_notices(docs.limit(0)).count() == 0


def test_fuzzy_search_matches_a_search_at_every_place():
    pick = random.Random(8)
    phrases = [Phrase(text, label, False) for text, label in NOTICES.items()]
    for phrase in phrases * 12:
        text = list(phrase.text)
        for _ in range(pick.randint(0, phrase.edits + 1)):
            at = pick.randrange(len(text))
            text[at : at + pick.randint(0, 1)] = pick.choice(["", "x", "q"])
        data = f" one two {' '.join(''.join(text).split())} three ".encode()
        near = [m for at in range(len(data)) if (m := phrase.near.match(data, at))]
        near = [m for m in near if all(word in m[0] for word in phrase.fixed)]
        assert bool(list(phrase.places(data))) == bool(near), (phrase.text, data)


def test_license_notices_end_where_the_text_does(spark):
    texts = ["x general pubic license y", "generalpublic license y", "a gen eral public license y", "cc by cc by", "all rights reserved"]
    rows = find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r["doc_id"]: [(n["word"], n["last"]) for n in r["notices"]] for r in rows}
    assert found == {0: [(1, 3)], 1: [(0, 1)], 2: [(1, 4)], 3: [(0, 1), (2, 3)], 4: [(0, 2)]}


def test_url_rules(spark, small_dir):
    urls = [None, "", "nothing", "http://A.Example.ORG/es/1?x", "http://example.org/es", "https://notexample.org/en/12", "x://example.org/en/12#y", "http://com/de/", "http://acom/de/", "http://b.net", "http://org?/"]
    rows = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[i]["rule"] for i in range(len(urls))] == [None, None, None, "example.org/es/", "org/", "org/", "example.org/en/1", "com/de/", None, None, None]
    assert (rows[3]["host"], rows[3]["path"], rows[3]["verdict"]) == ("a.example.org", "/es/1", "block")
    assert (rows[0]["host"], rows[2]["path"], rows[10]["host"]) == ("", "", "org")
    assert {r["verdict"] for r in url_verdicts(spark, small_dir).collect()} == {"allow", "block"}


def test_url_trees_on_held_out_urls(spark):
    made = [(i, f"http://site{i % 50}.net/a/{i}") for i in range(400)] + [(i, f"http://x-{i}-free-pills.net/p?id={i}&ref={i * 7}&s=1") for i in range(400, 800)]
    known = [("site%d.net" % k, "/", "allow") for k in range(25)] + [(f"x-{i}-free-pills.net", "/", "block") for i in range(400, 500)]
    rows = judge_urls(spark.createDataFrame(made, "page_id long, url string"), tuple(known)).where("rule IS NULL").collect()
    right = sum((r["verdict"] == "block") == (r["page_id"] >= 400) for r in rows)
    assert right / len(rows) > 0.95

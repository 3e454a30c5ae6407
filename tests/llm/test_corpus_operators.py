"""Corpus operators against plain-Python versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chanlake import session
from chanlake.llm import (decontamination, language_model, line_dedup, near_duplicates, personal_data, piece_encoding,
                          quality_classifier, quality_rules, queries, token_counts, url_filter)
from chanlake.operators.components import connected_components

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
WORDS = "the harbour was quiet until seven boats came back from a long night of fishing near old stone islands".split()
STORY = " ".join(WORDS[i * 7 % len(WORDS)] + str(i % 23) for i in range(60))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def documents():
    """Copies, near copies, nulls, blanks, a repeated row, other scripts, and one long text without a blank."""
    changed = STORY.split()
    changed[30] = "otherwise"
    texts = [STORY, STORY.upper(), " ".join(changed), STORY.replace("0", "zero", 1), None, "", " \n\t", "one two", "One  Two",
             "日本語 текст ñandú 😀\x00 naïve", "x" * 30_000, "a b c d e " * 40, "\n".join([STORY, STORY, "short", STORY + "!!"]),
             " ".join(f"w{i}" for i in range(300)), "Ends with a blank line\n\n", "\u00a0 only\u2028odd\x0bblanks"]
    return [*enumerate(texts), (0, STORY)]


@pytest.fixture(scope="module")
def docs(spark):
    # The other columns have names that operators use themselves.
    rows = [(i, t, 0.5, "x", i) for i, t in documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, spans string, part long").repartition(3)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text in documents():
        w = words_of(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for block in (near_duplicates.BLOCK_SHINGLES, 60):  # the second cuts blocks into cells
        rows = near_duplicates.near_duplicates(docs, block_shingles=block).collect()
        assert len(rows) == len(documents())
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(i, len(s), group[i]) for i, s in sets.items()}


def test_regions_find_every_link():

    rng = np.random.default_rng(3)
    base = rng.permutation(10_000)[:80]
    sets = [np.unique(np.where(rng.random(80) < rng.choice([0.02, 0.08, 0.3]), rng.integers(0, 10_000, 80), base)) for _ in range(300)]
    region = near_duplicates.Region(np.array([len(s) for s in sets]), sets)
    region.join(np.arange(len(sets)))
    group = list(range(len(sets)))
    as_sets = [set(s.tolist()) for s in sets]
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(as_sets[a] & as_sets[b]) >= 75 * len(as_sets[a] | as_sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert region.group.tolist() == group


def test_phrases_met_by_chance_do_not_chain_blocks(spark):
    """Forty pairs of near copies; each pair has one phrase in common with the next. The texts are made up for the test."""
    text = lambda i, word: " ".join([f"p{i} a b c d", *(f"t{i}w{k}" for k in range(60)), word, f"p{i + 1} a b c d"])
    docs = spark.createDataFrame([(2 * i + j, text(i, f"end{j}")) for i in range(40) for j in range(2)], "doc_id long, text string")
    blocks = connected_components(near_duplicates.block_edges(near_duplicates.shared_sets(docs, 4)))
    assert {r["count"] for r in blocks.groupBy("component").count().collect()} == {2}
    assert {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()} == {(i, i // 2 * 2) for i in range(80)}


def test_blocks_hold_every_link(spark):
    rng = np.random.default_rng(5)
    texts = []
    for i in range(150):  # made up for the test: families of texts from 1 to 60 words, near the limit of a link
        n = [2, 6, 9, 15, 30, 60][i % 6]
        texts.append(" ".join(f"f{i % 12}w{k}" if rng.random() > 0.4 / n else f"x{rng.integers(3)}" for k in range(n)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = [t.split() for t in texts]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} or {tuple(w)} for w in split]
    links = [(a, b) for a in range(150) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    key = {r.doc_id: r.set_key for r in near_duplicates.document_sets(docs).collect()}
    shared = near_duplicates.shared_sets(docs, 4)
    for crowd in (near_duplicates.CROWD, 3):
        block = {r.node: r.component for r in connected_components(near_duplicates.block_edges(shared, crowd)).collect()}
        assert all(block[key[a]] == block[key[b]] for a, b in links if key[a] != key[b])
    assert sum(key[a] != key[b] for a, b in links) > 50


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (300, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, 300, *range(200, 260)]}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
    return row[-1]


def test_repeated_lines_match_all_pairs(spark):
    line = "Seven boats came back from a long night of fishing, é 😀 near islands"
    texts = [line, line[1:] + "\nshort\nshort", line[:20] + "XY" + line[22:], "z" + line[:40] + line[41:], line[:10] + "abc" + line[10:],
             line + "\n" + line, None, "", line[::-1], line[:-2], line[:30] + "😀" + line[31:],
             "All rights reserved.\n\n \nshort", "All rights reserved!\n\n \nAll rights reserved."]
    places = {(i, k): x for i, t in enumerate(texts) for k, x in enumerate((t or "").split("\n")) if x.strip()}
    want = set()
    for here, x in places.items():
        near = {y for y in places.values() if x == y or min(len(x), len(y)) >= 40 and edits(x, y) <= 2}
        first = min(p for p, y in places.items() if y in near)
        if first < here:
            want.add((*here, *first))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(rows).collect()} == want
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert left[0] == line and left[1] == "short" and left[5] == "" and left[6] is None and len(left) == len(texts)
    assert left[11] == "All rights reserved.\n\n " and left[12] == "All rights reserved!\n\n "


def test_piece_ids_equal_the_library(docs, model_file):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = piece_encoding.encode_documents(docs.select("doc_id", "text", "part"), model_file).collect()
    texts = dict(documents())
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids) == (texts[r.doc_id] or "")


def test_token_counts_follow_the_best_segmentation():
    pieces = {"▁": -4.0, "▁a": -3.0, "a": -3.0, "b": -3.5, "ab": -4.0, "▁ab": -5.5, "ba": -6.5, "aba": -7.0}
    counter = token_counts.UnigramCounter(pieces)

    def best(word):
        if not word:
            return 0.0, 0
        ways = [(best(word[len(p):]), s, 1) for p, s in pieces.items() if word.startswith(p)]
        n = len(word[0].encode())
        ways.append((best(word[1:]), token_counts.UNKNOWN * n, n))
        return max(((a + s, b - k) for (a, b), s, k in ways), key=lambda x: (round(x[0], 9), x[1]))

    words = ["a", "ab", "abab", "babab", "aé", "bbb", "ababa"]
    assert counter.count([" ".join(words), None, ""]) == ([7, 0, 0], [sum(-best("▁" + w)[1] for w in words), 0, 0])
    assert all(counter.counts[w] == counter.count_long("▁" + w) for w in words)


def test_leaks_are_found_and_clean_texts_stay(spark):
    item = " ".join(f"{w}{i}" for i, w in enumerate(WORDS * 2))
    edited = item.split()
    edited[20] = "changed"
    other = " ".join(f"q{i}" for i in range(25))
    texts = [item, f"{STORY} {item.upper()}\n{STORY}", f"{STORY} {' '.join(edited)}", STORY, " ".join(item.split()[:15]), None, "", other * 2, f"a {other} b"]
    rows = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, item)], "item_id long, text string")
    for at_once in (100, 2):
        found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(rows, items, at_once).collect()}
        assert found == {(0, 1), (1, 1), (2, 1), (0, 5), (1, 5), (2, 5), (7, 2), (8, 2)}
        kept = decontamination.drop_leaks(rows, items, at_once)
        assert {r.doc_id for r in kept.collect()} == {3, 4, 5, 6} and kept.columns == rows.columns


def test_leaks_in_texts_shorter_than_the_item(spark):
    words = [f"{w}{i}" for i, w in enumerate(WORDS * 2)]
    texts = [" ".join(words[:-1]), " ".join(words[3:]), " ".join(words[:20]), "another start " + " ".join(words[4:])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(f"q{i}" for i in range(99)))], "item_id long, text string")
    runs = [" ".join(words[i:i + 5]) for i in range(len(words) - 4)]
    weight = [len(run.replace(" ", "")) for run in runs]
    shares = {i: sum(n for run, n in zip(runs, weight, strict=True) if run in text) / sum(weight) for i, text in enumerate(texts)}
    found = {r.doc_id: (r.item_id, r.similarity) for r in decontamination.find_leaks(rows, items).collect()}
    assert found == {i: (1, pytest.approx(share)) for i, share in shares.items() if share >= 0.75} and set(found) == {0, 1, 3}
    assert [r.doc_id for r in decontamination.drop_leaks(rows, items).collect()] == [2]


def test_strict_spans_equal_plain_patterns():
    # Addresses and numbers made up for this test.
    text = ("a@b.c.d@e.f x@y a@b-c@d.e a@b.c_d@e.f mail: me.you@site.test, 1.2.3.4 1.2.3.4.5 300.1.1.1 010.2.3.4.5.6.7.8 "
            "4111 1111 1111 1111 4111111111111112 4111-1111-1111-1111-4 +1 (202) 555-0100 +12 +1((((5 " + "9" * 400 + "a" * 400)
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    digits = lambda m: re.sub("[^0-9]", "", m)
    fits = [lambda m: True, lambda m: all(int(p) < 256 for p in m.split(".")),
            lambda m: 16 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m)), lambda m: 8 <= len(digits(m)) <= 15]
    want = [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if fits[k](m[0])]
    assert sorted(personal_data.strict_spans(text)) == sorted(want)


def test_methods_add_spans_that_patterns_miss(spark):
    # Card numbers made up for this test; side by side they look like one long number.
    rows = [(i, f"call +1 (202) 555-{i:04d} or card 4111111111111111 now") for i in range(100, 140)]
    rows += [(1, "4111111111111111 4012888888881881"), (2, None), (3, "number 4111111111111112")]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.start, s.end, s.strict) for s in found[1]] == [("card", 0, 16, False), ("card", 17, 33, False)]
    assert found[2] == found[3] == [] and [s.kind for s in found[100]] == ["card", "phone"]


def test_text_statistics_match_plain_python(docs):
    texts = dict(documents())
    for r in quality_rules.judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert 0 <= r.quality <= 1


def test_unsupervised_rules_learn_whom_to_trust():
    # Two rules agree on what is bad, the third votes at random.
    patterns = [((2, 2, v), 400) for v in (0, 1, 2)] + [((0, 0, v), 40) for v in (0, 1, 2)] + [((2, 1, 0), 50)]
    good = quality_rules.estimate(patterns)
    assert min(good[2, 2, v] for v in (0, 1, 2)) > 0.9 and max(good[0, 0, v] for v in (0, 1, 2)) < 0.1 and good[2, 1, 0] > 0.5


def test_rules_reject_texts_that_fail_no_limit(spark, tmp_path):
    # Texts made up for the test: plain ones, and long ones without repeats whose words carry symbols.
    plain = [" ".join(f"{WORDS[(i * k + k * k) % len(WORDS)]}{'abcdefghij'[k % 10]}" for k in range(40)) + "." for i in range(90)]
    junk = [" ".join(w + "$%&#"[k % 4] * 2 for k, w in enumerate(t.split())) for t in plain[:10]]
    spark.createDataFrame(list(enumerate(plain + junk)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.quality_rule_verdicts(spark, str(tmp_path)).collect()
    assert not any(r.base_failed for r in rows) and {r.doc_id for r in rows if not r.kept} == set(range(90, 100))


def test_address_rules_and_classifier(spark):
    urls = ["HTTP://WWW.Example.COM/en/1?x", "http://example.com/en/", "https://a.example.com/fr/2#t", "x://shop.net/es/9", "http://notcom/en/",
            "http://com", None, "no scheme", "http://www.livecasino.example.org/en/6", "http://river-stories.example.org/en/6?u=://b/c"]
    rows = [tuple(r)[1:4] + (r.verdict,) for r in url_filter.judge_addresses(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()]
    assert rows == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("example.com", "/en/", "example.com/en/", "block"),
        ("a.example.com", "/fr/2", "com/", "allow"), ("shop.net", "/es/9", "net/es/", "block"), ("notcom", "/en/", None, "allow"),
        ("com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("www.livecasino.example.org", "/en/6", None, "block"), ("river-stories.example.org", "/en/6", None, "allow")]


def test_address_classifier_on_names_it_did_not_learn(spark):
    rows = url_filter.labelled_addresses(spark).collect()
    right = Counter()
    for fold in range(3):
        learn, tried = ([r for i, r in enumerate(rows) if (i % 3 == fold) == held] for held in (False, True))
        judged = url_filter.judge_addresses(spark.createDataFrame([(i, r.url) for i, r in enumerate(tried)], "page_id long, url string"),
                                            spark.createDataFrame(learn, "url string, blocked boolean"), rules={})
        right.update((tried[r.page_id].blocked, (r.verdict == "block") == tried[r.page_id].blocked) for r in judged.collect())
    share = {kind: right[kind, True] / (right[kind, True] + right[kind, False]) for kind in (True, False)}
    assert share[True] + share[False] > 1.1  # guessing gives 1


def test_classifier_on_held_out_texts(spark):
    good = [(i, " ".join(WORDS[(i * k + k) % len(WORDS)] for k in range(30)), 1) for i in range(80)]
    junk = [(i + 100, " ".join(WORDS[(i * k + k) % len(WORDS)] + "$$$" for k in range(30)), 0) for i in range(80)]
    rows = spark.createDataFrame(good + junk + [(900, None, 1), (901, "", 0)], "doc_id long, text string, quality int")
    scores = quality_classifier.score_quality(rows, rows, learn=F.col("doc_id") % 4 != 2).collect()
    held_out = [r for r in scores if r.doc_id % 4 == 2 and r.doc_id < 900]
    assert all((r.score >= 0.7) == bool(r.quality) for r in held_out) and len(held_out) == 40
    assert len({r.score for r in scores if not r.text}) == 1


def test_language_model_beats_its_baseline(spark, docs):
    texts = [" ".join(WORDS[(i + k) % len(WORDS)] for k in range(20)) for i in range(60)] + [None, "", "unseen words only"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r for r in language_model.score_documents(rows, F.col("doc_id") % 3 != 2).collect()}
    seen = Counter(w for i, t in enumerate(texts) if i % 3 != 2 for w in [*words_of(t), None])
    total = sum(seen.values())
    for i, text in enumerate(texts):
        tokens = [*words_of(text), None]
        assert (scores[i].n_tokens, scores[i].n_known, scores[i].train_tokens) == (len(tokens), sum(w in seen for w in tokens), total)
        assert math.isclose(scores[i].base_score, sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens), rel_tol=1e-9)
    held_out = [scores[i] for i in range(60) if i % 3 == 2]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)
    assert language_model.score_documents(docs, F.lit(False)).count() == len(documents()) - 1


def test_word_probabilities_add_up(spark):
    """After any word, the probabilities of all known words, a text's end and a new word add up to 1, in any number of ranges."""
    texts = [" ".join(WORDS[(i * k + k) % len(WORDS)] for k in range(12)) for i in range(80)]
    known = sorted({w for t in texts for w in words_of(t)})
    firsts = known[:3]
    probes = [f"{first} {word}" for first in firsts for word in [*known, "neverseen"]] + firsts
    rows = spark.createDataFrame(list(enumerate(texts + probes)), "doc_id long, text string")
    ends = {}
    for size in (1 << 20, 500):
        score = {r.doc_id: r.score for r in language_model.score_documents(rows, F.col("doc_id") < 80, range_bytes=size).collect()}
        score = {text: score[80 + i] for i, text in enumerate(probes)}
        # Two-word texts after a first word, and the text that ends there, share out what the first word has.
        assert sum(10 ** s for s in score.values()) < 1
        ends[size] = sum(score.values()) / len(score)
    assert math.isclose(*ends.values(), rel_tol=0.03)


def test_each_restaurant_shares_out_one(spark):
    """Every word of the corpus, a text's end and a new word follow one word in a text of their own: what it has adds up to 1."""
    texts = [" ".join(WORDS[(i * k + k) % len(WORDS)] for k in range(12)) for i in range(40)]
    known = sorted({w for t in texts for w in words_of(t)})
    first = known[0]
    probe = " ".join(f"{first} {word}" for word in [*known, "neverseen", ""]).strip()
    rows = spark.createDataFrame([(i, t, i < 40) for i, t in enumerate([*texts, probe])], "doc_id long, text string, learn boolean")
    whole = language_model.unpack_range(language_model.pack_words(rows.coalesce(1), 1, 6).toArrow())
    pieces = [language_model.Range(*whole, piece, 1, 6) for piece in range(language_model.PIECES)]
    tables = [p.sample(1, 6, 2) for p in pieces]
    houses = [1 << 16, 1 << 10, 1 << 5, 1]
    present = [sum(np.bincount(p.at[k], t[k], minlength=n) for p, t in zip(pieces, tables)) for k, n in enumerate(houses)]
    total = [sum(np.bincount(p.at[0], p.customers, minlength=houses[0]) for p in pieces)]
    total += [t.reshape(n, -1).sum(axis=1) for t, n in zip(present, houses[1:])]
    new_word = 1 / (sum((p.count > 0).sum() for p in pieces) + 1)
    shared = sum(np.bincount(p.at[0], p.predict(t, *([x[a] for x, a in zip(y, p.at)] for y in (present, total)),
                                                language_model.STRENGTH, new_word)[0], minlength=houses[0]) for p, t in zip(pieces, tables))
    dishes = sum(np.bincount(p.at[0], minlength=houses[0]) for p in pieces)
    assert math.isclose(shared[dishes.argmax()], 1, rel_tol=1e-9) and shared.max() < 1 + 1e-9


def test_empty_tables_give_empty_results(spark, docs, model_file):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (near_duplicates.near_duplicates(none), line_dedup.repeated_lines(none), quality_rules.judge_quality(none),
                language_model.score_documents(none, F.lit(True)), quality_classifier.score_quality(none, labels),
                personal_data.find_personal_data(none), token_counts.count_tokens(none, model_file),
                piece_encoding.encode_documents(none, model_file), decontamination.find_leaks(docs, items)):
        assert out.count() == 0
    assert decontamination.drop_leaks(docs, items).count() == docs.count()


def test_pipeline_stages_keep_columns_and_clean_texts(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(13, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(50, 90)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = defaultdict(set)
    now = docs
    for name, stage in corpus_pipeline.STAGES:
        now = session.materialize_once(stage(spark, now, str(tmp_path)))
        kept[name] = {r.doc_id for r in now.select("doc_id").collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert now.columns == docs.columns
    assert {0, 7, 9, 13, 14} <= kept["line dedup"] and not {4, 5, 6} & kept["line dedup"]
    assert 13 in kept["near duplicates"] and 13 not in kept["decontamination"] and {0, 7, 9, 14} <= kept["piece encoding"]

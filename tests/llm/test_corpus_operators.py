"""Corpus operators against brute force, exact round trips and held-out rows, odd rows included.

All texts are made up for the tests; insults, chat turns and damaged markup among them.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from floorline.llm import chat, decontamination, elias_fano, html_text, language, language_model, licences, mixing, quality, simhash, toxicity
from floorline.llm.texts import table

DOCS = "doc_id long, text string, lang string, source string, row_key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(n: int = 120) -> list[tuple]:
    """Two invented languages, copies, near copies, and rows with NULLs, no words or very long texts."""
    rng = random.Random(5)
    words = {"en": [a + b for a in ("th", "sh", "wi") for b in ("e", "ing", "er", "ow", "and")], "xx": [a + b for a in ("zu", "ko", "ra") for b in ("ka", "mi", "lo", "ti", "vu")]}
    rows = []
    for i in range(n):
        lang = ("en", "xx")[i % 2]
        rows.append((i, " ".join(rng.choices(words[lang], k=rng.randint(60, 200))), lang, f"s{i % 3}", "x"))
    rows += [(n + i, rows[i][1], "en", "s0", "x") for i in range(10)]
    rows += [(n + 20, None, None, None, None), (n + 21, "", "en", None, "x"), (None, "one two", "en", "s1", "x"), (n + 22, "... 123 ½ !!", "xx", "s1", "x")]
    rows += [(n + 23, "long " * 30_000 + "\n" * 50, "en", "s2", "x")] + [rows[3]] * 2
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def slow_fingerprint(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_brute_force(docs, none):
    rows = docs.collect()
    prints = [slow_fingerprint(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {g: min((r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None), default=None) for g in set(group)}
    got = simhash.near_duplicate_groups(docs)
    assert Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in got.collect()) == Counter(
        (r["doc_id"], f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group)
    )
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(first.values())
    assert simhash.near_duplicate_groups(none).count() == 0


def test_links_hold_every_close_pair(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        prints |= {p ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 3).collect()
    assert {tuple(r) for r in links} == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}


def test_mix_meets_its_targets(docs, none):
    rows = mixing.mix(docs).collect()
    assert Counter(rows) == Counter(mixing.mix(docs).collect())
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r["source"]] += len(WORD.findall(r["text"] or ""))
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (3.0, 1.0, 2.0)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:  # the excess of full sources is dealt out again
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not full:
            target |= {s: level * weight[s] for s in free}
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and math.isclose(r["target"], target[s], abs_tol=1e-6) and 0 <= r["copies"] <= 2
        taken[s] += r["size"] * r["copies"]
        largest[s] = max(largest[s], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in order)
    assert mixing.with_copies(docs).count() == sum(r["copies"] > 0 for r in rows)
    assert mixing.mix(none).count() == 0


def test_toxicity_learns_pairs_and_survives_odd_rows(spark, docs, none):
    rng = random.Random(2)
    texts = [{rng.choice(["alpha", "plain"]), rng.choice(["beta", "calm"]), *rng.sample("abcdefghij", 3)} for _ in range(800)]
    toxic = np.array([{"alpha", "beta"} <= t for t in texts])
    model = toxicity.fit([np.array(sorted(toxicity.term_hashes(" ".join(t)))) for t in texts[:600]], toxic[:600])
    assert np.mean([(model.score(" ".join(t)) >= 0.5) == y for t, y in zip(texts[600:], toxic[600:])]) > 0.97
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert toxicity.drop_toxic(docs, labels).count() > 0
    assert toxicity.drop_toxic(none, labels).count() == 0


def test_network_gradients_and_held_out_language(spark, docs, none):
    network = language.ByteTagger(["a", "b", "c"], hidden=3)
    x, y = np.random.default_rng(0).integers(0, 256, (4, 5)), np.array([0, 1, 2, 1])
    _, gradients = network.gradients(x, y)
    for p, g in zip(network.parameters(), gradients, strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        start, step = p[at], 1e-5
        p[at] = start + step
        above = network.gradients(x, y)[0]
        p[at] = start - step
        below = network.gradients(x, y)[0]
        p[at] = start
        assert math.isclose((above - below) / (2 * step), g[at], rel_tol=1e-4)
    tag = language.tagger(spark, language.train(docs))
    rows = docs.select("doc_id", "text", "lang", tag("text").alias("t")).collect()
    for r in rows:
        if not re.search("[a-z]", r["text"] or ""):
            assert r["t"]["lang"] == "und"
        elif r["doc_id"] is not None and r["doc_id"] < 120:
            assert r["t"]["lang"] == r["lang"] and 0 < r["t"]["score"] <= 1
    assert language.drop_unidentified(none).count() == 0


def test_benchmark_questions_are_found_with_other_values(spark, docs, none):
    asked = "if the train with Anna leaves at 10 and the car of Anna needs 5 hours then how long must Bert wait"
    items = spark.createDataFrame([(1, asked), (2, None), (3, "short item of five words")], "item_id long, text string")
    texts = {
        1000: f"Before. {asked} After.",
        1001: "if the train with Carla leaves at 20 and the car of Carla needs 7 hours then how long must Dora wait",
        1002: "if the train with Carla leaves at 20 and the car of Emil needs 7 hours then how long must Dora wait",
        1003: "the train leaves and the car needs hours",
        1004: "a text with a short item of five words inside",
    }
    more = docs.unionByName(spark.createDataFrame([(i, t, "en", "s0", "x") for i, t in texts.items()], DOCS))
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(more, items).collect()}
    assert found == {(1000, 1), (1001, 1), (1004, 3)}
    assert decontamination.drop_contaminated(more, items).count() == more.count() - 3
    assert decontamination.benchmark_leaks(none, items).count() == decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_benchmark_questions_full_of_values_are_found_when_copied(spark):
    asked = "Find the median of 3, 7, 9, 12, 15, 18, 21, 22, 25"
    items = spark.createDataFrame([(1, asked)], "item_id long, text string")
    texts = [(1, f"{asked}."), (2, f"Solve this.\n{asked}\nThen go on."), (3, "Numbers: 4, 8, 10, 13, 16, 19, 20, 23, 26, 30, 31, 32")]
    found = decontamination.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["share"]) for r in found} == {(1, 1.0), (2, 1.0)}


def test_quality_counts_match_brute_force(docs, none):
    texts = Counter((r["doc_id"], r["text"]) for r in docs.collect())
    rows = quality.quality_verdicts(docs).collect()
    assert len(rows) == sum(texts.values())
    by_id = {r["doc_id"]: r for r in rows}
    for doc_id, text in texts:
        words, r = WORD.findall(text or ""), by_id[doc_id]
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality.quality_verdicts(none).count() == 0


def test_texts_without_common_words_are_far_from_every_language(spark):
    rng = random.Random(4)
    noise = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(250))
    prose = lambda: " ".join(rng.choice(["the", "of", "and", "to", "in"]) + " " + "".join(rng.choices("abcdefghij", k=7)) for _ in range(125))
    rows = [(i, prose(), "en") for i in range(20)] + [(20, noise(), "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in quality.quality_verdicts(table).where("kept").collect()} == set(range(20))
    unlabelled = table.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))
    assert quality.quality_verdicts(unlabelled).where("kept").count() == 21


def test_common_words_are_learned_for_every_language(spark):
    rng = random.Random(8)
    syllables = ["ко", "та", "ри", "мо", "ле", "ну", "ви", "са"]
    russian = lambda: " ".join(rng.choice(["и", "в", "не", "на", "что", "он"]) + " " + "".join(rng.choices(syllables, k=4)) for _ in range(150))
    english = lambda: " ".join(rng.choice(["the", "of", "and", "to", "in"]) + " " + "".join(rng.choices("abcdefghij", k=7)) for _ in range(150))
    noise = " ".join("".join(rng.choices(syllables, k=5)) for _ in range(300))
    rows = [(i, russian(), "ru") for i in range(20)] + [(100 + i, english(), "en") for i in range(20)] + [(200, noise, "ru"), (201, noise + " и", "ru")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {"и", "не", "the", "of"} <= set(quality.common_words(table))
    assert {r["doc_id"] for r in quality.quality_verdicts(table).where("kept").collect()} == {*range(20), *range(100, 120)}


CHAT = st.text(alphabet="<>|/s[]INST\\\nturnend ", max_size=30) | st.lists(st.sampled_from([*chat.CONTROLS, "\\", "<", "["]), max_size=6).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(CHAT, CHAT), max_size=4))
def test_formatted_turns_read_back_exactly(messages):
    output, spans, rewritten = chat.locate(chat.turn_tags, messages)
    assert not rewritten and output.count("<|end|>") == len(messages)
    assert [chat.read_turn(output[a:b]) for a, b, _, _ in spans] == messages
    assert [chat.unescape(output[c:d]) for _, _, c, d in spans] == [text for _, text in messages]


def test_templates_that_rewrite_history_are_flagged():
    last_only = lambda ms: "".join(f"{r}:{t if i == len(ms) - 1 else t[:1]};" for i, (r, t) in enumerate(ms))
    output, spans, rewritten = chat.locate(last_only, [("u", "hello"), ("a", "world")])
    assert rewritten and output[spans[1][2] : spans[1][3]] == "world"


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b", 0), (1, 0, "user", None, 0), (1, None, None, "z", 0), (None, 0, "user", "x", 0), (1, 1, "assistant", "b", 0)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rows int"))
    read = {r["conv_id"]: r for r in chat.reading_digests(formatted).collect()}
    assert read[1]["n_turns"] == 4 and read[1]["loss_chars"] == 2 and read[None]["n_turns"] == 1


def test_main_text_of_pages():
    page = """<head><title>T</title></head><header class=top><h1>Site</h1></header><div id="cookie-notice">We use cookies for the good of all.</div>
    <main><article><header><h2>A &lt;real&gt; headline</h2></header><p>The first <a href="x>y">paragraph</a>.<p>Short.<ul><li>One<li>Two</ul>
    <footer>Filed</footer></article><section id=comments><article><p>Great post and a long comment on it.</p></article></section></main>
    <script>if (a<b) write("<p>x</p>")</script>"""
    assert html_text.main_text(page) == "A <real> headline\n\nThe first paragraph.\n\nShort.\n\nOne\n\nTwo"
    plain = "<div class=menu><a>Home</a></div><h2>Title</h2><p>It was the best of times and it was the worst of times for all of them.<p>Yes."
    assert html_text.main_text(plain).split("\n\n")[0] == "Title" and html_text.main_text(plain).endswith("\nYes.")
    assert html_text.main_text(None) == html_text.main_text("") == "" and html_text.main_text("a < b") == "a < b"


PROSE = "It was the best of times and it was the worst of times for all of them in the town."


def test_main_text_beside_a_teaser_article():
    page = f"<div><h1>Title</h1><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p></div><article><a href=x>Another story</a></article>"
    assert html_text.main_text(page) == f"Title\n\n{PROSE}\n\nShort.\n\n{PROSE}"
    within = f"<p>Outside.</p><article><h1><a href=x>Title</a></h1><p>{PROSE}</p><p>Short.</p><ul><li><a>Next</a></ul></article><p>Outside.</p>"
    assert html_text.main_text(within) == f"Title\n\n{PROSE}\n\nShort."


def test_main_text_in_wrappers_named_like_boilerplate():
    text = f"<h1>Title</h1><p>{PROSE}</p><p>Short.</p>"
    side = f"<div class=sidebar><p>{PROSE}</p></div><section id=comments><article class=comment><p>{PROSE * 3}</p></article></section>"
    expected = f"Title\n\n{PROSE}\n\nShort."
    assert html_text.main_text(f'<div class="has-sidebar"><article>{text}</article>{side}</div>') == expected
    assert html_text.main_text(f'<article class="post category-social">{text}</article>{side}') == expected
    assert html_text.main_text(f'<div class="has-sidebar">{text}</div>') == expected
    assert html_text.main_text(f"<div>{text}</div>{side}") == expected
    assert html_text.main_text(f'<div class="has-sidebar"><div class="no-comments">{text}</div></div>') == expected
    assert html_text.main_text("<div class=has-sidebar><main><p>Short.</p></main></div>") == "Short."


def test_licence_notices(spark, docs):
    for licence, text in licences.NOTICES:
        assert licence in licences.notices_in(f"Some text before it.\n{text}\nAnd some text after it.")
    assert licences.notices_in("Licensed under the Apache License, Version 1.1.") == {}
    assert licences.notices_in("My driving licence was renewed under the old rules.") == {}
    assert licences.licence_notices(docs).count() == 0


def test_every_licence_in_a_list_is_reported():
    exact, changed = "Released under the MIT License.", "Licensed under Apache License, Version 2.0"
    for between in ("\n", "\n\n\nOther text.\n\n\n"):
        found = licences.notices_in(exact + between + changed)
        assert {k: v[1] for k, v in found.items()} == {"MIT": [], "Apache-2.0": ["-the"]}


def test_trie_finds_what_it_holds():
    rng = np.random.default_rng(3)
    values = np.sort(rng.integers(0, 100_000, 5000))
    assert (elias_fano.EliasFano.of(values)[np.arange(5000)] == values).all()
    keys = np.unique(rng.integers(0, 300 * 1000, 4000))
    level = elias_fano.Level.of(300, keys // 1000, keys % 1000, np.log10(keys + 1.0))
    asked = np.concatenate([keys, rng.integers(0, 300 * 1000, 4000)])
    expected = {int(k): i for i, k in enumerate(keys)}
    assert level.find(asked // 1000, asked % 1000).tolist() == [expected.get(int(k), -1) for k in asked]


def lower_tokens(text: str | None) -> list[str]:
    return [*WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), ""]


def test_language_model_counts(docs, none):
    counts = Counter(t for r in docs.collect() for t in lower_tokens(r["text"]))
    total, types = sum(counts.values()), len(counts)
    texts = {r["doc_id"]: lower_tokens(r["text"]) for r in docs.collect()}
    for words in (0, 7, 1000):
        rows = language_model.score_texts(docs, F.lit(True), max_words=words).collect()
        assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in docs.collect())
        for r in rows:
            own = texts[r["doc_id"]]
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), len(own), total)
            assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in own), rel_tol=1e-9)
            assert r["score"] < 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    untrained = language_model.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert len(untrained) == docs.count() and {(r["n_known"], r["train_tokens"]) for r in untrained} == {(0, 0)}


def test_language_model_scores_do_not_depend_on_the_size_of_the_trie(docs):
    """Every pair and triple counts, also those seen once, in however many pieces the trie is.

    The last sizes divide most words, the starts of texts and many pairs.
    """
    start = "<start>"  # no token of these texts
    texts = [[start, start, *lower_tokens(r["text"])] for r in docs.where("doc_id < 60").collect()]
    grams = [Counter(tuple(t[i - k : i + 1]) for t in texts for i in range(2, len(t))) for k in range(3)]
    contexts = [Counter() for _ in grams]
    followers = [Counter(g[:-1] for g in level) for level in grams]
    for level, context in zip(grams, contexts):
        for gram, n in level.items():
            context[gram[:-1]] += n
    total, once, twice = sum(grams[0].values()), *(sum(n == k for n in grams[0].values()) for k in (1, 2))
    mass = max(once, 1) / total
    unseen = max(once**2 / (2 * max(twice, 1)), 1)

    def chance(gram: tuple) -> float:
        k = len(gram) - 1
        if not k:
            return own.get(gram, (1 - sum(own.values())) / (len(grams[0]) - len(own) + unseen))
        context = contexts[k][gram[:-1]]
        if not context:
            return chance(gram[1:])
        return (max(grams[k][gram] - 0.75, 0) + 0.75 * followers[k][gram[:-1]] * chance(gram[1:])) / context

    some = docs.where("doc_id < 130")
    for words, piece, size in ((0, 1 << 20, 1 << 19), (12, 3000, 1 << 19), (1000, 500, 1 << 19), (1000, 500, 100), (1000, 2000, 20)):
        frequent = {n for n in grams[0].values() if sum(m >= n for m in grams[0].values()) <= words}
        own = {g: (1 - mass) * n / total for g, n in grams[0].items() if n in frequent or g == ("",)}
        expected = {}
        for r in some.collect():
            t = [start, start, *lower_tokens(r["text"])]
            expected[r["doc_id"]] = sum(math.log10(chance(tuple(t[i - 2 : i + 1]))) for i in range(2, len(t)))
        for r in language_model.score_texts(some, F.col("doc_id") < 60, words, context=size, piece=piece).collect():
            assert math.isclose(r["score"], expected[r["doc_id"]], rel_tol=1e-2)


def test_divided_contexts_are_bounded_and_sum_to_one(docs):
    """A pair of words that makes up most of the corpus is spread over many contexts, each a distribution."""
    rng = np.random.default_rng(2)
    before, earlier = np.full(50_000, 7, np.uint64), np.where(rng.random(50_000) < 0.8, 5, rng.integers(10, 900, 50_000)).astype(np.uint64)
    parts = np.ones(language_model.PAIRS, np.uint64)
    parts[int(language_model.mixed(earlier[earlier == 5][:1], before[:1])[0] % np.uint64(language_model.PAIRS))] = 40
    division = language_model.Division(np.array([7], np.uint64), np.array([50], np.uint64), parts, 9)
    contexts = division.contexts(earlier, before, rng.integers(0, 1 << 60, 50_000).astype(np.uint64))
    assert np.unique(contexts, return_counts=True)[1].max() < 2500

    context, first, word = rng.integers(0, 5, 4000), rng.integers(0, 30, 4000), rng.geometric(0.1, 4000) % 30
    trie = language_model.Trie.of(context, first, word, 30)
    for c, f in ((0, 1), (4, 29), (9, 1)):
        own, rest = trie.shares(np.full(30, c), np.full(30, f), np.arange(30))
        assert 0.97 < (own + rest / 30).sum() < 1.03
    totals = [F.count("*"), F.sum("n_tokens"), F.sum("n_known"), F.round(F.sum("base_score"), 3)]
    whole, divided = (language_model.score_texts(docs, F.lit(True), context=size, piece=2000).agg(*totals).first() for size in (1 << 20, 400))
    assert whole == divided


def test_pipeline_keeps_columns_and_runs_over_odd_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    result = corpus_pipeline.run(spark, root)
    assert result.columns == [*table(spark, root, "documents").columns, "copies"] and 0 < result.count() < 1000

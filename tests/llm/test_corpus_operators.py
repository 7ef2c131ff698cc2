"""Each corpus operator against a plain version of what it computes, and on odd rows."""

from __future__ import annotations

import itertools
import random
import re
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from llm_docs import documents, prose
from pyspark.sql import functions as F
from redress.llm import contamination, language, lines, links, mixing, near_duplicates, nearest, passages, personal_data, quality, secrets, tokens
from redress.session import shared_root, stored, stored_result


def shingles(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1)))


def similar(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def edited(text, seed, share):
    rng = random.Random(seed)
    return " ".join(w if rng.random() > share else f"e{rng.randrange(10**6)}" for w in text.split(" "))


def smallest_connected(sets, percent):
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if similar(sets[a], sets[b], percent):
            x, y = root(a), root(b)
            group[max(x, y)] = min(x, y)
    return {i: root(i) for i in sets}


def test_shingle_sets_match_plain_ones():
    texts = ["A b\tC d e F g", "a b c d e f g", "a  b", "", " \n", "É é x y z É é x y z", "a b c d e a b c d e"]
    found = [len(s) for _, s in tokens.shingle_sets(pa.array([*texts, None]))]
    assert found == [len(shingles(t)) for t in texts] + [0]
    first, second = (s for _, s in itertools.islice(tokens.shingle_sets(pa.array(texts)), 2))
    assert np.array_equal(first, second)


def test_near_duplicates_equal_brute_force(spark):
    base, other = prose(1, 150), prose(2, 40)
    texts = {k: edited(base, k, 0.012 * (k % 6)) for k in range(3, 70)} | {k: edited(other, k, 0.02) for k in range(70, 80)}
    texts |= {80: base, 81: base, 82: "three short words", 83: "Three short  words", 84: "", 85: None}
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    sets = {i: shingles(t) for i, t in texts.items()}
    assert {i: r.component_id for i, r in found.items()} == smallest_connected(sets, 75)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_line_dedup_equals_brute_force(spark):
    base = [prose(k, 70).replace("\n", " ") for k in range(4)]
    texts = {k: "\n".join([edited(base[k % 4], k, 0.006 * (k % 4)), "short line", prose(100 + k, 12).replace("\n", " "), base[0]]) for k in range(1, 30)}
    found = {r.doc_id: r.text for r in lines.remove_repeated_lines(documents(spark, texts)).collect()}
    places = {(i, n): shingles(line, 1) for i, t in texts.items() for n, line in enumerate(t.split("\n"))}
    classes = smallest_connected(places, 80)
    for i, text in texts.items():
        assert found[i] == "\n".join(x for n, x in enumerate(text.split("\n")) if classes.get((i, n), (i, n)) == (i, n))


def test_lines_match_by_their_words(spark):
    ten = "one two three four five six seven eight nine ten"
    other = "one two three four 5 6 seven eight nine ten"
    texts = {1: f"{ten}\nAll rights reserved.\n\nMenu", 2: f"{other}\nall  rights reserved.\n\nmenu", 3: f"{ten.replace('five ', '')}\nAll rights\n"}
    found = {r.doc_id: (r.text, r.lines_removed) for r in lines.remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == {1: (texts[1], 0), 2: (f"{other}\n", 2), 3: ("All rights\n", 1)}


def test_only_lines_that_may_match_are_searched():
    """Lines of few different words share many pairs of them, and yet most are left out; no match is."""
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 4, 5, 6, 8, 15, 17, 19, 21, 40]))) for _ in range(3000)]
    texts += [edited(text, k, 0.1) for k, text in enumerate(texts[:300])]
    (found,) = lines._line_slices(pa.array(["\n".join(texts)]))
    searched = {}
    for line, _, key, shared in lines._keys(found):
        _, of_key, count = np.unique(key, return_inverse=True, return_counts=True)
        for at in lines._searched(line, shared, count[of_key] > 1):
            searched.setdefault(int(line[at]), set()).add(int(key[at]))
    sets = [frozenset(text.split()) for text in texts]
    assert len(searched) < 1500
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        if a != b and similar(a, b, 80):
            assert searched.get(i, set()) & searched.get(j, set())


def test_groups_are_complete_as_soon_as_they_are_stars(spark, monkeypatch):
    """Links in several partitions that form chains, stars and rings; a search for stars alone takes no round."""
    steps = []
    monkeypatch.setattr(links, "stored", lambda df, label: steps.append(label) or stored(df, label))
    pairs = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 110)] + [(203, 201), (201, 202), (202, 203), (7, 7)]
    found = links.groups(spark.createDataFrame(pairs, "a long, b long").repartition(5))
    expected = {k: 1 for k in range(2, 31)} | {k: 100 for k in range(101, 110)} | {202: 201, 203: 201}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())
    steps.clear()
    assert links.groups(found.toDF("a", "b")).count() == len(expected) and len(steps) == 1


def test_searches_free_what_they_store_on_the_way(spark):
    """Only tables that the returned rows are read from stay on disk."""
    root = Path(shared_root(spark).removeprefix("file:")) / "redress"
    text = prose(71, 60)
    docs = documents(spark, {1: text, 2: edited(text, 3, 0.03), 3: text, 4: prose(72, 60)})
    for search, tables in ((lines.remove_repeated_lines, ["later-matches"]), (near_duplicates.near_duplicate_groups, ["near-duplicates", "signatures"])):
        before = set(root.glob("*"))
        found = search(docs)
        assert sorted(path.name.rpartition("-")[0] for path in set(root.glob("*")) - before) == tables
        assert found.count() == 4


def test_a_stored_result_frees_its_steps_and_not_those_around_it(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, steps = spark.conf.get(setting, None), []

    def step(rows):
        steps.append(stored(spark.range(rows), "step"))
        return steps[-1]

    def inner():
        return step(3).union(step(4))

    def outer():
        result = stored_result(spark, lambda: step(2).union(stored_result(spark, inner, "inner")), "middle")
        return result.union(step(1))

    assert stored_result(spark, outer, "outer").count() == 10
    assert spark.conf.get(setting, None) == before
    assert not any(Path(path.removeprefix("file:")).exists() for df in steps for path in df.inputFiles())


def test_lines_of_one_class_are_not_searched_again(spark):
    """Only a key that lines of different classes have is left, with all of its lines."""
    one, two, three = 1 << 60, 2 << 60, 3 << 60
    rows = [(1, [one, two]), (2, [one, three]), (3, [two]), (4, [three]), (5, [three])]
    schema = "id long, text string, size int, sketch long, sketch_2 long, keys array<long>, places array<int>"
    searched = spark.createDataFrame([(i, "", 9, 0, 0, keys, list(range(len(keys)))) for i, keys in rows], schema)
    classes = spark.createDataFrame([(2, 1), (1, 1), (4, 1), (5, 1)], "id long, group long")
    found = lines._open_members(searched, classes)
    assert sorted((r.key, r.id, r.place, r.group) for r in found.collect()) == [(two, 1, 1, 1), (two, 3, 0, 3)]


def test_random_short_lines_equal_brute_force(spark):
    rng = random.Random(8)
    texts = {k: "\n".join(" ".join(rng.choices("abcdefghijkl", k=rng.randint(0, 14))) for _ in range(4)) for k in range(60)}
    found = {r.doc_id: r.text for r in lines.remove_repeated_lines(documents(spark, texts)).collect()}
    classes = smallest_connected({(i, n): shingles(line, 1) for i, t in texts.items() for n, line in enumerate(t.split("\n"))}, 80)
    for i, text in texts.items():
        assert found[i] == "\n".join(x for n, x in enumerate(text.split("\n")) if classes[i, n] == (i, n))


def test_repeated_passage_is_cut_from_later_documents_only(spark):
    passage = prose(7, 60).replace("\n", " ")
    texts = {k: f"{prose(k + 20, 40)} {passage} {prose(k + 40, 40)}" for k in range(1, 6)} | {9: prose(99, 120)}
    found = {r.doc_id: r for r in passages.remove_repeated_passages(documents(spark, texts)).collect()}
    assert found[1].text == texts[1] and found[9].text == texts[9] and found[9].sentences_removed == 0
    middle = " ".join(passage.split()[15:40])
    for k in range(2, 6):
        assert middle in texts[k] and middle not in found[k].text
        assert found[k].text.split()[:25] == texts[k].split()[:25]


def test_repeated_run_of_fifty_words_without_marks_is_cut(spark):
    def plain(seed, words):
        return " ".join(re.findall(r"\w+", prose(seed, words)))

    runs = {k: plain(k, 50) for k in range(1, 60)}
    texts = {k: f"{plain(k + 100, k)} {run} {plain(k + 200, 30)}" for k, run in runs.items()}
    texts |= {k + 1000: f"{plain(k + 300, 70 - k)} {run} {plain(k + 400, 9)}" for k, run in runs.items()}
    found = {r.doc_id: r for r in passages.remove_repeated_passages(documents(spark, texts)).collect()}
    for k, run in runs.items():
        assert found[k].text == texts[k] and run not in found[k + 1000].text and found[k + 1000].sentences_removed == 1
        assert set(texts[k + 1000].split()) - set(found[k + 1000].text.split()) <= set(run.split())


def test_items_inside_long_documents(spark):
    items = {k: prose(k, 15 + k) for k in range(10)}
    texts = {1: f"{prose(50, 20_000)} {items[3]} {prose(51, 20_000)}", 2: edited(items[9] + " " + prose(52, 50), 1, 0.02), 3: prose(53, 300), 4: ""}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = contamination.find_items(documents(spark, texts), table, column="held").collect()
    expected = {i: {k for k, t in items.items() if 100 * len(shingles(t) & shingles(text)) >= 75 * len(shingles(t))} for i, text in texts.items()}
    assert {r.doc_id: {x.item_id for x in r.held} for r in rows} == expected and expected[1] == {3}


def test_items_of_few_words_inside_longer_texts(spark):
    items = spark.createDataFrame([(1, "Blue whale"), (2, "krill"), (3, "whale blue"), (4, "a b c d")], "item_id long, text string")
    docs = documents(spark, {1: "The blue  whale eats krill all day long", 2: "blue whale", 3: "a b c d e", 4: "bluewhale"})
    found = {r.doc_id: {x.item_id for x in r.items} for r in contamination.find_items(docs, items).collect()}
    assert found == {1: {1, 2}, 2: {1}, 3: {4}, 4: set()}


def test_languages_of_held_out_texts(spark):
    # Made-up words of two kinds of syllables.
    rng = random.Random(3)
    kinds = {"aa": ["lo", "mi", "ra", "tu"], "bb": ["sch", "kt", "orn", "eg"]}
    rows = [(k, " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(30)), lang) for k in range(80) for lang in kinds]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 40"))
    found = language.identify(docs.where("doc_id >= 40"), model).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found)


def test_letters_beyond_the_basic_plane(spark):
    # Made-up texts of Gothic and Deseret letters.
    rng = random.Random(6)
    first = {"got": 0x10330, "des": 0x10428}
    rows = [(k, "".join(chr(first[lang] + rng.randrange(20)) for _ in range(30)), lang) for k in range(20) for lang in first]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 10"))
    assert all(r.lang_pred == r.lang for r in language.identify(docs.where("doc_id >= 10"), model).collect())
    marks = documents(spark, {1: "\U0001f600\U0001f680", 2: "\U0001f600 12 \U0001f4a1"})
    assert {(r.lang_pred, r.score) for r in language.identify(marks, model).collect()} == {("und", 0.0)}


def test_quality_of_held_out_texts(spark):
    texts = {k: prose(k, 60) if k % 2 else " | ".join(prose(k, 60).split()) for k in range(200)}
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(150)], "doc_id long, label int")
    scored = quality.score(docs, quality.train(docs, labels), column="good").where("doc_id >= 150").collect()
    assert all((r.good >= 0.5) == (r.doc_id % 2 == 1) for r in scored)


def test_every_prefix_of_the_mix_holds_the_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 6, "a").when(F.col("id") % 10 < 9, "b").alias("source"))
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), (None, 2.0)], "source string, weight double")
    rows = mixing.mix_sources(docs, weights, period=10, block_rows=4).collect()
    assert len({(r.mix_slot, r.mix_place) for r in rows}) == len(rows) == 6000
    owner = {r.mix_slot: r.source for r in rows}
    assert all(owner[r.mix_slot] == r.source for r in rows)
    given = {"a": 0, "b": 0, None: 0}
    for slot in range(750):  # then the source with 600 rows has run out
        given[owner[slot]] += 1
        for source, share in (("a", 0.5), ("b", 0.3), (None, 0.2)):
            assert abs(given[source] - share * (slot + 1)) < 1


def test_the_mix_holds_uneven_weights_for_long(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 < 2, "a").when(F.col("id") % 1500 > 2, "b").otherwise("c").alias("source"))
    shares = {"a": 2.0, "b": 1.0, "c": 0.0012}
    weights = spark.createDataFrame(list(shares.items()), "source string, weight double")
    rows = mixing.mix_sources(docs, weights, period=100, block_rows=1).collect()
    assert len({r.mix_slot for r in rows}) == len(rows) == 40_000
    given = dict.fromkeys(shares, 0)
    for slot, source in enumerate(r.source for r in sorted(rows, key=lambda r: r.mix_slot)[:38_000]):
        given[source] += 1
        assert all(abs(given[x] - share / 3.0012 * (slot + 1)) < 1 for x, share in shares.items())


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(1500, 8)) * 0.3, 2)
    vectors[700:800] = vectors[3]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5020, [float("nan")] * 8), (5040, [None] * 8), (5060, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.top_by_inner_product(table, F.col("id") % 20 == 0, k=7).collect()
    whole = np.floor(64 * vectors).astype(int)
    expected = set()
    for q in range(0, 1500, 20):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(1500), -scores)) if k != q][:7]
        expected |= {(q, n + 1, int(k), int(scores[k])) for n, k in enumerate(order)}
    assert {tuple(r) for r in found} == expected


def plain_patterns(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda x: (x[1], personal_data.KINDS.index(x[0])))


def test_patterns_equal_plain_expressions():
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice(["@", ".", "a", "b_", "1", "22", "+", "-", " ", "(", "4111 1111 1111 1111", "255", "é", "%"]) for _ in range(rng.randint(0, 18)))
        assert personal_data.pattern_spans(text) == plain_patterns(text)


def test_long_words_beside_a_digit_take_linear_time():
    text = f"7 {'x' * 1_000_000} {'y' * 1_000_000}5 a@b.cd"
    started = time.perf_counter()
    windows = list(personal_data._windows(text))
    assert len(windows) == 2 and windows[1][1] == len(text)
    assert time.perf_counter() - started < 1


def test_reordered_rows_are_no_repeats(spark):
    # Made-up table rows with the same cells in another order.
    texts = {}
    for k in range(25):
        cells = [" ".join(f"c{k}x{j}x{i}" for i in range(7)) for j in range(3)]
        texts |= {2 * k: " | ".join(cells), 2 * k + 1: " | ".join([cells[0], cells[2], cells[1]])}
    rows = passages.remove_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == texts


def test_segment_model_finds_what_patterns_miss(spark):
    # Made-up personal data.
    rng = random.Random(2)
    texts = {k: f"w call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} or b{k}.x@mail{k}.example.com in v2.0 of {k}" for k in range(150)}
    docs = documents(spark, texts)
    model = personal_data.train(docs)
    asked = documents(spark, {1: "now (415) 555-1234 ok", 2: "version 2.0 of 17", 3: None})
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(asked, model).collect()}
    assert spans == {1: "likely_phone:4:18", 2: "", 3: ""}


def test_secrets_without_false_positives(spark):
    # Made-up tokens and order numbers.
    rng = random.Random(4)
    keys = {k: "".join(rng.choices("0123456789abcdef", k=40)) for k in range(120)}
    texts = {k: f'note the token = "{v}" and order {rng.randrange(10**15, 10**16)} today' for k, v in keys.items()}
    docs = documents(spark, texts)
    found = secrets.candidates(docs)
    labelled = found.where("doc_id < 80").select("doc_id", "value", (F.length("value") == 40).alias("secret"))
    rows = secrets.find_secrets(docs, labelled).collect()
    assert {(r.doc_id, r.value) for r in rows} == set(keys.items())


OPERATORS = {
    "languages": lambda d: language.identify(d, language.train(d)),
    "quality": lambda d: quality.score(d, quality.train(d, d.select("doc_id", F.lit(1).alias("label")))),
    "passages": passages.remove_repeated_passages,
    "lines": lines.remove_repeated_lines,
    "near-duplicates": near_duplicates.near_duplicate_groups,
    "items": lambda d: contamination.find_items(d, d.select(F.col("doc_id").alias("item_id"), "text"), column="found"),
    "mixing": lambda d: mixing.mix_sources(d, d.select("source", F.lit(1.0).alias("weight"))),
    "personal data": lambda d: personal_data.find_personal_data(d, personal_data.train(d)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_keep_every_odd_row(spark, odd_docs, name):
    assert len(OPERATORS[name](odd_docs).collect()) == odd_docs.count()
    assert OPERATORS[name](odd_docs.limit(0)).collect() == []


def test_scans_and_searches_of_odd_rows(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, value string, secret boolean")
    assert secrets.find_secrets(odd_docs.limit(0), none).collect() == []
    assert {r.doc_id for r in secrets.find_secrets(odd_docs, none).collect()} == {10}
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.top_by_inner_product(empty, F.col("id") % 20 == 0).collect() == []

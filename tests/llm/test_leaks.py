"""Benchmark passages in documents, whole and with exchanged words."""

import random

from bosun.llm import leaks


def test_finds_passages_with_exchanged_words(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = [(i, [word() for _ in range(rng.randint(13, 40))]) for i in range(40)] + [(40, [word() for _ in range(6)]), (41, ["ab", "cd"])]
    rows, expected = [(-1, None), (-2, ""), (-3, "ab cd"), (None, " ".join(items[0][1]))], {(None, 0), (-3, 41)}
    for i, words in items[:41]:
        copy = list(words)
        if i % 3 and i < 40:
            for place in range(rng.randint(0, 6), len(copy), 7):
                copy[place] = word()
        rows.append((i, " ".join([word() for _ in range(30)] + copy + [word() for _ in range(rng.randint(0, 9))]).upper() + "!"))
        expected.add((i, i))
        rows.append((100 + i, " ".join(word() if place % 3 == 0 else w for place, w in enumerate(words))))
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, ", ".join(w), 1) for i, w in items] + [(99, None, 1), (98, "", 1)], "item_id long, text string, doc_id int")
    for words in (100_000, 200):
        monkeypatch.setattr(leaks, "BLOCK_WORDS", words)
        found = leaks.find_leaks(documents, benchmark).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected)
    assert next(r["n_words"] for r in found if r["doc_id"] == 3) == len(items[3][1])
    assert leaks.find_leaks(documents, benchmark.where("false")).collect() == []


def test_finds_short_items_and_scripts_without_spaces(spark):
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in range(5, 12)] + [(20, "春眠不觉晓,处处闻啼鸟。夜来风雨声"), (21, "我喜欢红茶")]
    rows = [(100 * n + k, " ".join(["a", "b", *(w if at != k else "other" for at, w in enumerate(text.split())), "c"]))
            for n, text in items[:7] for k in range(n)]
    expected = {(d, d // 100) for d, _ in rows}
    rows += [(1, "他说：春眠不觉晓，处处听啼鸟，夜来风雨声。"), (2, "今天我喜欢绿茶。"), (3, "今天下雨"), (4, items[6][1].replace("w3", "x").replace("w7", "y"))]
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected | {(1, 20), (2, 21)}


def test_very_short_items_count_where_they_stand_alone(spark):
    items = spark.createDataFrame([(1, "Name three rivers"), (2, "Why?"), (3, "下雨了"), (4, "?!")], "item_id long, text string")
    rows = [(1, "First task: read. Name three rivers! Then stop"), (2, "I can name three rivers of France."), (3, "name THREE rivers"),
            (4, "That is why.\nWhy\nnot"), (5, "今天下雨了。"), (6, "你好。下雨了。"), (7, "Name three\nrivers"), (8, "?!")]
    # An item may be wrapped over lines, as in the seventh text.
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"], r["n_words"]) for r in found} == {(1, 1, 3), (3, 1, 3), (4, 2, 1), (6, 3, 3), (7, 1, 3)}

import random

from shelfwise.llm import benchmarks

QUESTION = "Which of the seven rivers in the northern valley is the longest one?"
ANSWER = "The silver river beyond the old mill."


def test_search_finds_what_scoring_every_segment_finds():
    chance = random.Random(3)
    words = [f"w{int(chance.paretovariate(0.6)) % 500}" for _ in range(9000)]
    items = [(i, " ".join(words[i * 30 : i * 30 + chance.randint(5, 150)]), "") for i in range(290)]
    index = benchmarks.Index(items)
    for _ in range(200):
        terms = chance.sample(range(len(index.terms)), chance.randint(1, 60))
        threshold, scores = chance.choice([0.02, 0.1, 0.3]), {}
        for term in terms:
            for segment, impact in zip(*index.postings[term][:2]):
                scores[segment] = scores.get(segment, 0) + impact
        assert {k for k, _ in index.search(terms, threshold)} == {k for k, s in scores.items() if s >= threshold + 1e-12}


def test_finds_copied_items_and_leaves_clean_documents(spark, table):
    filler = " ".join(f"filler{i}" for i in range(700))
    long_item = " ".join(f"part{i}" for i in range(400)) + ". The end of it."
    items = spark.createDataFrame([(1, f"{QUESTION} {ANSWER}"), (2, long_item), (3, None), (4, "")], "item_id long, text string")
    texts = [
        f"{filler} {QUESTION} {ANSWER} {filler}", f"{QUESTION} {ANSWER}".upper(), f"{filler} {QUESTION}", filler, None, "",
        f"{filler} {long_item}", f"{ANSWER} {filler}",
    ]
    found = benchmarks.find_leaks(table(texts, "leaks_"), items).selectExpr("doc_id", "inline(leaks)").collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (7, 2)]
    assert benchmarks.find_leaks(table(texts), items.where("false")).where("size(leaks) > 0").count() == 0


def test_one_changed_word_hides_no_item():
    question = f"Every river has its own name, its own spring and its own colour on this map. {QUESTION}"
    for asked, answer in [(question, ANSWER), (QUESTION, ANSWER), ("Which river is the longest one in the north?", "The silver river.")]:
        index = benchmarks.Index([(1, asked, answer)])
        words = benchmarks.words_of(f"{asked} {answer}")
        for k in range(len(words)):
            changed = " ".join([*words[:k], "changed", *words[k + 1 :]])
            assert [leak[0] for leak in index.leaks(changed, 0.6, 0.8)] == [1]
    index = benchmarks.Index([(1, question, ANSWER)])
    assert index.leaks(question, 0.6, 0.8) == []
    assert index.leaks(f"{ANSWER} {question}", 0.6, 0.8)[0][2:] == (1, 1)


def test_fewest_edits_match_filling_the_whole_table():
    chance = random.Random(4)
    for _ in range(500):
        part, words = ([chance.choice("abcd") for _ in range(chance.randint(low, 12))] for low in (1, 0))
        row = [0] * (len(words) + 1)
        for i, x in enumerate(part, 1):
            above, row = row, [i]
            for j, y in enumerate(words):
                row.append(min(above[j + 1] + 1, row[j] + 1, above[j] + (x != y)))
        assert benchmarks.fewest_edits(part, words) == min(row)


def test_several_index_blocks_find_the_same(spark, table):
    items = spark.createDataFrame([(i, f"{QUESTION} number{i} {ANSWER}") for i in range(5)], "item_id long, text string")
    assert len(list(benchmarks.indexes(items, 2))) == 3
    text = f"{QUESTION} number3 changed {ANSWER} {QUESTION}"
    scores = [sorted(leak[:2] for index in benchmarks.indexes(items, size) for leak in index.leaks(text, 0.2, 0.8)) for size in (1, 2, 5)]
    assert [item for item, _ in scores[0]] == list(range(5))
    for other in scores[1:]:
        assert [item for item, _ in other] == list(range(5))
        assert max(abs(x - y) for (_, x), (_, y) in zip(scores[0], other)) < 1e-9
    assert list(benchmarks.indexes(items.where("false"))) == []


def test_documents_with_planted_items(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    items = spark.read.parquet(f"{root}/benchmark.parquet").collect()
    planted = {(d, i.item_id) for d, text in docs.items() for i in items if i.text in text}
    assert planted <= {(r.doc_id, r.item_id) for r in benchmarks.leaked_items(spark, root).collect()}

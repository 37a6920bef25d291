import corpus_pipeline

# The texts, the address and the test question are made up for this test.
ENGLISH = "the old harbour lies quiet while small boats wait for the morning tide to carry them out number"
GERMAN = "der alte Hafen liegt still und kleine Boote warten auf die Flut am Morgen bis sie fahren Nummer"
QUESTION = "Which planet of the outer system has the widest rings and how many moons are known today? Saturn has well over a hundred moons."
NAMES = ["anchor", "barley", "candle", "dragon", "ember", "forest", "garden", "hammer", "island", "jacket"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaks string, token_ids string"


def write(spark, root: str, rows: list) -> None:
    docs = [(i, text, lang, None, None, "kept", None) for i, text, lang in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")


def test_every_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    clean = [(i, f"{name} {start} {name} {name} {i}", lang) for i, (name, start, lang) in enumerate(
        [(n, ENGLISH, "en") for n in NAMES] + [(n, GERMAN, "de") for n in NAMES], 1)]
    planted = [
        (50, None, "en"), (51, "", None), (52, "12345 67890", "en"),
        (53, clean[0][1], "en"), (53, clean[0][1], "en"),
        (54, f"notes from class {QUESTION} end of notes", "en"),
        (55, "please write to ann@example.org about the painted fence behind our house", None),
    ]
    write(spark, scratch, clean + planted)
    result = corpus_pipeline.run(spark, scratch)
    rows = {r.doc_id: r for r in result.collect()}
    assert set(rows) == {i for i, _, _ in clean} | {55} and result.count() == len(rows)
    assert rows[55].text == "please write to [EMAIL] about the painted fence behind our house"
    assert all(rows[i].text == text and rows[i].leaks == "kept" for i, text, _ in clean)
    assert all(len(r[-1]) > 0 and r.token_ids is None for r in rows.values())


def test_empty_table_gives_an_empty_result(spark, scratch):
    write(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0

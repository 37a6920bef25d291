from shelfwise.llm import languages

EN = "the cat and the dog went with this thing to the other house "
DE = "der hund und die katze gehen nicht in das andere schöne haus "


def labelled(spark):
    rows = [(i, (EN if i % 2 else DE)[i % 9 :] + str(i), "en" if i % 2 else "de") for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_tells_languages_apart_and_leaves_letterless_texts_undetermined(spark, table):
    model = languages.train(labelled(spark))
    texts = ["the other dog and the house", "die andere katze und der hund", None, "", "12 - 34", "DER HUND " * 20000]
    found = {r.doc_id: r for r in languages.identify(table(texts, "lang_pred_"), model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert found[3].score == 0


def test_no_labels_and_no_rows(spark, table):
    nothing = languages.train(labelled(spark).where("false"))
    assert [r.lang_pred for r in languages.identify(table(["some text"]), nothing).collect()] == ["und"]
    assert languages.identify(table(["x"]).where("false"), nothing).count() == 0


def test_held_out_documents_are_told_right(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = languages.document_languages(spark, root).where("held_out")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.97


def test_stage_keeps_columns_and_drops_letterless_rows(spark):
    letterless = spark.createDataFrame([(99, "123", None)], "doc_id long, text string, lang string")
    docs = labelled(spark).union(letterless).selectExpr("*", "lang AS lang_found")
    kept = languages.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))


def test_stage_keeps_lettered_rows_when_nothing_is_labelled(spark):
    rows = [(1, "some text", None), (2, "123", None), (3, None, None), (4, "ein Text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in languages.keep_identified(spark, docs, "").collect()) == [1, 4]

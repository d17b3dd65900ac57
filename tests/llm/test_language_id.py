import os

from tablecheck.llm.language_id import codewords, document_languages, fit_languages, identify_languages


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_texts_without_letters_and_small_inputs(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "12 %"), (4, "é"), (5, "a"), (6, "the word")])
    model = fit_languages(docs)
    found = {r.row.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert found == {1: ("und", 0), 2: ("und", 0), 3: ("und", 0), 4: ("en", 1), 5: ("en", 1), 6: ("en", 1)}
    assert identify_languages(documents([]), fit_languages(documents([]))).collect() == []


def test_codewords_differ():
    for n in (2, 3, 5, 6, 40):
        assert len({tuple(row) for row in codewords(n)}) == n

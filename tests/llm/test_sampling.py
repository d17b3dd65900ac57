import os

from tablecheck.llm.sampling import largest, resample, resampled_documents


def test_held_out_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = resampled_documents(spark, folder).join(labels, "doc_id").collect()
    share = lambda good: (lambda own: sum(r.kept for r in own) / len(own))([r for r in rows if (r.quality == 1 and r.toxic == 0) == good])
    assert share(True) > 0.85 and share(False) < 0.5


def test_exact_count_with_ties_and_odd_rows(spark, documents):
    rows = [(1, "a b"), (1, "a b"), (1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, ""), (4, "a b c")]
    docs = documents(rows)
    for share in (0, 0.25, 0.5, 1):
        result = resample(docs, docs.where("doc_id = 4"), share).collect()
        assert len(result) == 8 and sum(r.kept for r in result) == 8 * share
        assert max([r.key for r in result if not r.kept], default=-1e9) <= min([r.key for r in result if r.kept], default=1e9)
    assert resample(documents([]), docs, 0.5).collect() == []
    keys = spark.createDataFrame([(float(k),) for k in [5, 1, 1, 9, 3, 3, 3]], "key double")
    assert [largest(keys, n) for n in (1, 2, 3, 5, 7)] == [(9, 1), (5, 1), (3, 1), (3, 3), (1, 2)]

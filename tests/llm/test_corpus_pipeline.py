import random

import corpus_pipeline

# Texts, labels and credentials are made up for the test.


def test_every_stage_keeps_clean_documents(spark, tmp_path):
    random.seed(9)
    prose = lambda k: " ".join(random.choices([f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], k=k))
    item, copied = prose(30), prose(80)
    rows = [(i, prose(60), "en", None, 1, i % 3) for i in range(60)]
    rows += [(100, None, None, None, None, 0), (101, "12 34", "en", "s", 5, 0), (None, prose(50), "en", "s", 0, 0), (7, prose(50), "en", "s", 0, 0)]
    rows += [(200, copied, "en", "s", 0, 0), (200, copied, "en", "s", 0, 0), (201, copied + " more", "en", "s", 0, 0)]
    rows += [(300, f"{prose(20)} {item} {prose(9)}", "en", "s", 0, 0), (301, f'{prose(20)} token = "{"ab12" * 10}" {prose(9)}', "en", "s", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, number int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    sizes = []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        assert k == len(corpus_pipeline.STAGES) - 1 or out.dtypes == docs.dtypes
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        sizes.append(docs.count())
        if name == "secrets":
            text, size = docs.where("doc_id = 301").select("text", "n_chars").first()
            assert "ab12ab12" not in text and "[SECRET]" in text and size == len(text)
    assert sizes[:4] == [67, 65, 64, 64]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_changed_benchmark_passages_go(spark, documents, tmp_path):
    passage = [f"w{i}" for i in range(40)]
    spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    changed = " ".join("other" if i % 6 == 3 else w for i, w in enumerate(passage))
    docs = documents([(1, changed), (2, " ".join(passage)), (3, "text of its own"), (4, None)])
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == [3, 4]

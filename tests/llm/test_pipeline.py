import corpus_pipeline
from tests.llm.helpers import DOCS, prose


def test_every_stage_takes_effect(spark):
    clean = [prose(i, 120) for i in range(30)]
    texts = clean + [clean[0] + " ", clean[1].replace(" ", "  ", 3), "12 34 56", None, clean[2] + " more", "x " + prose(99, 40)]
    rows = [(i, t, "en", "web" if i % 3 else "books", len(t or "")) for i, t in enumerate(texts)]
    folder = corpus_pipeline.new_run_dir(spark, "tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(99, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = set(range(len(texts)))
    assert everything - left[0] == {32, 33}
    assert left[0] - left[1] == {0, 1}  # the longer texts stay
    assert left[1] - left[2] <= {34, 2} and left[2] - left[3] == {35}
    mixed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in mixed.collect()} <= left[3] and mixed.count() > 10


def table_folder(spark, rows, items):
    folder = corpus_pipeline.new_run_dir(spark, "tables")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_rows_that_share_an_id_or_have_none_are_judged_one_by_one(spark):
    one, two, three, bad = (prose(i, 80) for i in (1, 2, 3, 4))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in [
        (1, one), (1, two), (2, one), (None, one), (None, three), (None, bad), (None, None), (3, bad + " end"), (3, "12 34"), (1, two)]]
    folder = table_folder(spark, rows, [(1, bad)])
    docs, texts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        texts.append(sorted(r.text for r in docs.collect()))
    assert texts[0] == sorted([one, two, one, one, three, bad, bad + " end", two])
    assert texts[1] == sorted([one, two, three, bad, bad + " end"])
    assert texts[3] == sorted([one, two, three])


def test_documents_without_labels_stay(spark):
    rows = [(i, prose(i, 50), None, "web", 1) for i in range(20)]
    folder = table_folder(spark, rows, [(1, "nothing of this kind")])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    assert sorted(r.doc_id for r in docs.collect()) == list(range(20))


def test_no_documents(spark):
    folder = table_folder(spark, [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0

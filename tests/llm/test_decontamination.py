import re

from pyspark.sql import functions as F

from reelflow.llm import decontamination as D
from tests.llm.helpers import DOCS, documents, prose


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        for window in ([w[i:i + 10] for i in range(max(1, len(w) - 9))] if w else []):
            for i in range(len(doc) - len(window) + 1):
                if doc[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(name))
    return len(doc), len(hit), sorted(found)


ITEMS = [(1, prose(1, 30)), (2, prose(2, 10)), (10, "only four words Here"), (11, "Zwölf"), (12, ""), (13, None),
         (14, prose(1, 30)), (15, "same " * 14), (16, "two words")]


def texts():
    passage = prose(1, 30).split()
    return ["x " + " ".join(passage[:10]) + " y", " ".join(passage[:9]), ", ".join(passage).upper() + "!",
            prose(2, 10) + "-" + prose(2, 10), "only four  words\nhere", "zwölf ZWÖLF Zwölf", None, "", "...",
            "same " * 9, "same " * 25, "two two words", prose(3, 3000) + " " + " ".join(passage[5:20]), "two", "K words"]


def test_hits_match_a_search_of_every_window(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, texts()).withColumn("n", F.lit("clash")).withColumn("items", F.lit(0))
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in D.benchmark_hits(docs, items).collect()}
    assert found == {i: expected(t, ITEMS) for i, t in enumerate(texts())}


def test_large_benchmark_takes_several_passes(spark, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, texts())
    whole = sorted(map(str, D.benchmark_hits(docs, items).collect()))
    monkeypatch.setattr(D, "BROADCAST_BYTES", 900)
    assert sorted(map(str, D.benchmark_hits(docs, items).collect())) == whole


def test_repeated_rows_null_ids_and_empty_tables(spark):
    items = spark.createDataFrame([(None, "two words"), (None, "two words")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "two words", None, None, None)] * 2 + [(5, "none", None, None, None)], DOCS)
    rows = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in D.benchmark_hits(docs, items).collect()]
    assert sorted(rows, key=str) == [(5, 1, 0, []), (None, 2, 2, []), (None, 2, 2, [])]
    assert D.benchmark_hits(docs, items.limit(0)).where("n_hit = 0").count() == 3
    assert D.benchmark_hits(docs.limit(0), items).count() == 0


def test_removing_documents_or_passages(spark):
    items = spark.createDataFrame([(1, "this Passage is secret")], "item_id long, text string")
    docs = documents(spark, ["Before: this passage, is SECRET! After.", "clean text", None])
    assert [r.doc_id for r in D.remove_contaminated(docs, items).orderBy("doc_id").collect()] == [1, 2]
    cut = D.remove_passages(docs, items).orderBy("doc_id").collect()
    assert [r.text for r in cut] == ["Before: After.", "clean text", None]


def test_scan_runs_without_python(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    plan = D.benchmark_hits(documents(spark, texts()), items)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan

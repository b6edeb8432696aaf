import hashlib
import re
import uuid

import pytest
from pyspark.sql import functions as F

from reelflow.llm.digest_index import DigestIndex
from reelflow.session import new_run_dir
from tests.llm.helpers import DOCS, documents, prose


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, i in g}


def decisions(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_decisions_match_grouping(spark):
    texts = ["a b", "ab", "a  b", "a b", None, "", " \t\r\n\x0b\x0c", "É", "É ", "é", prose(1, 20000)] * 2
    texts += ["the same text"] * 300
    docs = documents(spark, texts).withColumn("digest", F.lit("clash")).withColumn("keep_id", F.lit(-1))
    index = DigestIndex(spark, new_run_dir(spark, "index"), buckets=4)
    assert decisions(index.add(docs)) == expected(list(enumerate(texts)))


def test_later_deliveries_meet_the_index(spark):
    path = new_run_dir(spark, "index")
    first, second = documents(spark, ["one", "two"]), documents(spark, ["two longer".replace(" longer", "   "), "three"], 10)
    DigestIndex(spark, path, buckets=4).add(first)
    again = DigestIndex(spark, path, buckets=4)
    found = decisions(again.add(second))
    assert found[10][:3] == (1, 1, False) and found[11][:3] == (11, 1, True)
    assert decisions(again.add(second)) == found  # repeating a delivery changes nothing
    assert again.table().count() == 3


def test_index_side_is_neither_shuffled_nor_sorted(spark):
    index = DigestIndex(spark, new_run_dir(spark, f"index-{uuid.uuid4().hex}"), buckets=8)
    index.add(documents(spark, [prose(i, 5) for i in range(50)]))
    new = spark.range(100).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest")).repartition(8, "digest")
    plan = new.join(index.table().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a", None, None, None), (3, "a", None, None, None)], DOCS)
    found = decisions(DigestIndex(spark, new_run_dir(spark, "index"), buckets=2).add(docs))
    assert found[None][:3] == (3, 2, False) and found[3][:3] == (3, 2, True)
    assert DigestIndex(spark, new_run_dir(spark, "index"), buckets=2).add(docs.limit(0)).count() == 0


def test_another_bucket_count_is_refused(spark):
    path = new_run_dir(spark, "index")
    DigestIndex(spark, path, buckets=4)
    with pytest.raises(ValueError, match="has 4 buckets, not 8"):
        DigestIndex(spark, path, buckets=8)

import random

from pyspark.sql import types as T

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                     T.StructField("n_chars", T.LongType())])


def documents(spark, texts, first_id=0, **columns):
    """Rows of a documents table, ids counted from ``first_id``."""
    return spark.createDataFrame(
        [(first_id + i, t, columns.get("lang", "en"), columns.get("source", "web"), len(t or ""))
         for i, t in enumerate(texts)], DOCS)


def prose(seed, words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))

"""Removal of benchmark passages from training documents.

Every run of ten consecutive benchmark words is a window.  The windows form a
broadcast hash table keyed by their first words; documents are scanned word by
word inside the same stage, candidates are verified against the whole window,
and only hits and one row per document are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from reelflow.llm.tables import text_of, without, written

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
KEY_WORDS = 3
#: Benchmark windows are broadcast in tables of about this many bytes; a larger benchmark is scanned in several passes.
BROADCAST_BYTES = 64 << 20


def words_of(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(f"({WORD})"), 1)


def _key(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*(F.get(words, start + i) for i in range(length)))


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items' texts: window, n words, key and the item_ids (as text) that hold it.

    An item with fewer words is one shorter window; one without words gives none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item"), words_of(text_of()).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    cut = words.where(F.size("words") > 0).select("item", F.explode(starts).alias("at"), "words").select(
        "item", F.slice("words", F.col("at"), window_words).alias("w"))
    key = F.coalesce(*(F.when(F.size("w") >= n, _key(F.col("w"), F.lit(0), n)) for n in range(KEY_WORDS, 0, -1)))
    return cut.groupBy(F.array_join("w", " ").alias("window"), F.size("w").alias("n"), key.alias("key")).agg(
        F.collect_set("item").alias("items"))


def _scan(tokens: DataFrame, windows: DataFrame, key_lengths: list[int]) -> DataFrame:
    """Candidate positions of the documents that hold a whole window, and one row at slot 0 per document."""
    k = len(key_lengths)
    slots = tokens.select("*", F.explode(F.sequence(F.lit(0), F.col("n_words") * k)).alias("slot"))
    start = F.floor((F.col("slot") - 1) / k).cast("int")
    key = F.when(F.col("slot") == 0, F.lit(0).cast("long"))
    for i, n in enumerate(key_lengths):
        key = key.when((F.col("slot") - 1) % k == i, _key(F.col("words"), start, n))
    held = F.array_join(F.slice("words", start + 1, F.col("n")), " ") == F.col("window")
    # Slot 0 meets the table's one empty window, so each document yields a row in this same pass.
    return (slots.select("*", key.alias("probe")).join(F.broadcast(windows), F.col("probe") == F.col("key"))
            .where(F.when(F.col("slot") == 0, F.col("n") == 0).otherwise((F.col("n") > 0) & held))
            .select("doc_id", "mark", "n_words", "slot", "n", "items", start.alias("start")))


def benchmark_hits(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, item_ids (sorted text) and spans (start and end word of each hit).

    A word is hit if it lies inside any occurrence of a window.  Null texts have
    no words; items without an id hit words but are not listed.  Repeated rows
    give repeated results.
    """
    windows = written(benchmark_windows(items, window_words), "benchmark-windows")
    listed = F.aggregate("items", F.lit(0).cast("long"), lambda size, item: size + F.octet_length(item) + 16)
    size = windows.agg(F.sum(F.octet_length("window") + listed + 64)).first()[0]
    lengths = sorted(r[0] for r in windows.select(F.least("n", F.lit(KEY_WORDS))).distinct().collect())
    empty = windows.sparkSession.range(1).select(
        F.lit("").alias("window"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"),
        F.array().cast("array<string>").alias("items"))
    text = text_of()
    tokens = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("mark"),
                         words_of(text).alias("words")).select("*", F.size("words").alias("n_words"))
    passes = 1 + (size or 0) // BROADCAST_BYTES
    hits = None
    for part in range(passes):
        table = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == part)
        found = _scan(tokens, table.unionByName(empty) if part == 0 else table, lengths or [KEY_WORDS])
        hits = found if hits is None else hits.unionByName(found)
    span = F.when(F.col("n") > 0, F.struct("start", (F.col("start") + F.col("n")).alias("end")))
    per_doc = hits.groupBy("doc_id", "mark", "n_words").agg(
        F.count(F.when(F.col("slot") == 0, 1)).cast("int").alias("copies"),
        F.array_sort(F.collect_set(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["end"]))).alias("n"),
            F.greatest(done["end"], s["end"]).alias("end")),
        lambda done: done["n"])
    return per_doc.select(F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"), "*").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"), "item_ids", "spans")


def remove_contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    return without(docs, lambda rows: benchmark_hits(rows, items, window_words).where("n_hit > 0"))


def remove_passages(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with hit words, and what follows each up to the next word, cut from their texts.

    ``doc_id`` must identify a document; texts without hits stay as they are.
    """
    hits = written(benchmark_hits(docs, items, window_words).where("n_hit > 0 AND doc_id IS NOT NULL").select(
        F.col("doc_id").alias("_hit_id"), F.col("spans").alias("_spans")).dropDuplicates(["_hit_id"]), "passages")
    words = F.regexp_extract_all("text", F.lit(f"({CASED_WORD})"), 1)
    gaps = F.split("text", CASED_WORD, -1)
    kept = F.zip_with(
        words, F.slice(gaps, F.lit(2), F.size(words)), lambda w, gap: F.concat(w, gap))
    kept = F.filter(F.transform(kept, lambda piece, i: F.when(
        ~F.exists("_spans", lambda s: (s["start"] <= i) & (i < s["end"])), piece)), lambda piece: piece.isNotNull())
    text = F.when(F.col("_hit_id").isNotNull(), F.concat(gaps[0], F.array_join(kept, ""))).otherwise(F.col("text"))
    return docs.join(hits, docs["doc_id"] == hits["_hit_id"], "left").withColumn("text", text).select(*docs.columns)

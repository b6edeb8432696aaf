"""Incremental scans for credentials in versioned texts.

Every version of a text is addressed by its content.  A ledger records which
(content, rule version) pairs have been scanned and what they held, so a scan
reads only unseen pairs; findings are then joined back to every row that holds
the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelflow.llm.tables import text_of, written

LEDGER = "blob binary, rule string, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose last group has ``least`` characters.

    Texts without any of ``needs`` (searched in lower case) are not searched.  Raise
    ``version`` with every change, so that known contents are scanned again.
    """

    kind: str
    version: int
    pattern: str
    least: int = 0
    needs: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"

    def spans(self, text: str, lowered: str) -> list[tuple[int, int]]:
        if self.needs and not any(n in lowered for n in self.needs):
            return []
        found = re.finditer(self.pattern, text)
        return [m.span() for m in found if len(m[m.re.groups]) >= self.least]


#: In the order in which findings at one place are listed.
RULES = (
    Rule("assign", 1, r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8,
         ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}", 16, ("akia",)),
    Rule("hex", 1, r"[0-9a-f]{32,}", 32),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 0, ("private key-----",)),
)


class BlobLedger:
    """Scan results at ``path``, a Parquet folder that every scan appends to."""

    def __init__(self, spark: SparkSession, path: str, rules: tuple[Rule, ...] = RULES):
        self.spark, self.path, self.rules = spark, path, rules
        spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)

    def table(self) -> DataFrame:
        return self.spark.read.schema(LEDGER).parquet(self.path).where(F.col("rule").isin([r.name for r in self.rules]))

    def scan(self, versions: DataFrame) -> DataFrame:
        """One row per row of ``versions`` (doc_id, text): doc_id, blob and findings.

        ``findings`` lists (start, place, kind, end) by start and then by the
        rules' order; positions count code points.  A null text is empty.
        Repeating a scan that failed scans what is still missing.
        """
        text = text_of()
        blob = F.unhex(F.sha2(text, 256))
        rows = written(versions.select(F.col("doc_id").cast("long").alias("doc_id"), blob.alias("blob")), "blobs")
        scanned = self.table().groupBy("blob").agg(F.collect_set("rule").alias("scanned"))
        missing = F.array_except(F.array(*(F.lit(r.name) for r in self.rules)),
                                 F.coalesce("scanned", F.array().cast("array<string>")))
        unseen = written(rows.groupBy("blob").agg(F.min("doc_id").alias("first_id")).join(scanned, "blob", "left").select(
            F.col("blob").alias("unseen_blob"), "first_id", missing.alias("missing")).where("size(missing) > 0"), "unseen-blobs")
        # One row of each content is read; the id in the key keeps a content that many rows share out of one task.
        texts = versions.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), blob.alias("blob")).join(
            unseen, (F.col("blob") == F.col("unseen_blob")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
        rules = {r.name: r for r in self.rules}

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for blob, missing, text in zip(*batch.columns):
                    text = text.as_py()
                    lowered = text.lower()
                    found += [(blob.as_py(), name, [{"start": a, "end": b} for a, b in rules[name].spans(text, lowered)])
                              for name in missing.as_py()]
                kinds = pa.binary(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], t) for i, t in enumerate(kinds)],
                                                 ["blob", "rule", "spans"])

        texts.select("blob", "missing", "text").mapInArrow(search, LEDGER).write.mode("append").parquet(self.path)
        places = F.create_map(*(F.lit(x) for i, r in enumerate(self.rules) for x in (r.name, i)))
        found = self.table().where("size(spans) > 0").select("blob", F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), places[F.col("rule")].alias("place"),
            F.substring_index("rule", "@", 1).alias("kind"), s["end"].alias("end"))).alias("found"))
        found = written(found.groupBy("blob").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("findings")), "findings")
        none = F.array().cast(found.schema["findings"].dataType)
        return rows.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("findings", none).alias("findings"))

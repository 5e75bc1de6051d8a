"""Secret scans that never read the same content twice, by a ledger of scanned blobs.

Every version of a document is addressed by the hash of its content.  The ledger is a
folder of Parquet files that says which blob was scanned by which version of which rule
and what was found.  A scan looks only at pairs that the ledger lacks, adds them, and
joins the findings back to every document that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.session import scratch_path
from ferrule.sources.tables import materialize, read_table


class Rule(NamedTuple):
    """A kind of secret: a pattern, the group whose length counts, and the least length."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)
FOUND = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"


def _scan(rules: tuple[Rule, ...]):
    patterns = {(r.kind, r.version): (re.compile(r.pattern, re.ASCII), r.group, r.least) for r in rules}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blobs in frames:
            rows = []
            for blob, text, unseen in zip(blobs["blob"], blobs["text"], blobs["unseen"], strict=True):
                for rule in unseen:
                    pattern, group, least = patterns[rule["kind"], rule["version"]]
                    spans = [{"start": m.start(), "end": m.end()} for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
                    rows.append((blob, rule["kind"], rule["version"], spans))
            yield pd.DataFrame(rows, columns=["blob", "kind", "version", "spans"])
    return run


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(FOUND).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FOUND)


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in ``docs`` (``doc_id``, ``text``), scanning only what is new.

    ``ledger`` is a folder that the scan creates and appends to; a scan that fails half
    way leaves it unchanged, and scanning again is harmless.  Returns a row for each input
    row: ``doc_id``, ``blob`` (SHA-256 of the text) and ``spans``, an array of ``start``,
    ``end`` (code points, end exclusive) and ``kind`` by start and then in the order of
    ``rules``.  A null text counts as empty.
    """
    spark = docs.sparkSession
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    held = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    seen = _read_ledger(spark, ledger).groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
    unseen = (held.groupBy("blob").agg(F.any_value("text").alias("text")).join(seen, "blob", "left")
              .withColumn("unseen", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<struct<kind:string,version:int>>"))))
              .filter(F.size("unseen") > 0).select("blob", "text", "unseen"))
    unseen.mapInPandas(_scan(rules), FOUND).write.mode("append").parquet(ledger)

    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    current = F.array_contains(wanted, F.struct("kind", "version"))
    findings = materialize(_read_ledger(spark, ledger).filter(current & (F.size("spans") > 0)).select("blob", "kind", F.explode("spans").alias("span"))
                           .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("span.start", order["kind"].alias("rank"), "span.end", "kind"))).alias("found")), "findings")
    return held.select("doc_id", "blob").join(findings, "blob", "left").select(
        "doc_id", "blob", F.transform(F.coalesce("found", F.array()), lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans"))


def documents_with_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of all documents, from a new ledger: counts by kind and a digest of the spans."""
    found = scan_secrets(read_table(spark, base_dir, "documents"), scratch_path(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return (found.select("doc_id", *[count(r.kind) for r in RULES], spans.alias("spans"))
            .select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans"))

"""Replacement of personal data by surrogates of the same kind and format.

A keyed hash draws the surrogate, so that one person's data reads the same everywhere
and nobody without the key can tell whose it was.  Letters become letters of the same
script and case, digits become digits, and a name keeps its gender.  Spark checks all
distinct surrogates against each other and against the real data, and draws again where
two would coincide.  A short format has few surrogates, so later draws are longer.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.tokens import sieve
from ferrule.sources.tables import materialize, read_table

EMAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)+")
IP = re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)")
CARD = re.compile(r"(?<!\w)(?:\d{13,19}|\d{4}(?:[\x20-]\d{4}){3})(?!\w)")
PHONE = re.compile(r"(?<!\w)(?:\+\d{1,3}[\x20.-]?(?:\(\d{1,4}\)[\x20.-]?)?\d{2,4}(?:[\x20.-]?\d{2,4}){1,3}|(?:\(\d{3}\)\x20?|\d{3}[\x20.-])\d{3}[\x20.-]\d{4})(?!\w)")
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)")
TITLES = {"Mr": "m", "Mister": "m", "Herr": "m", "Señor": "m", "Monsieur": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Señora": "f", "Madame": "f"}
NAME = re.compile(r"(?<!\w)(" + "|".join(TITLES) + r")\.?\x20([^\W\d_a-z][^\W\d_]+(?:[\x20-][^\W\d_a-z][^\W\d_]+)?)")
SAME_LENGTH = 4
SCRIPTS = (("bcdfghklmnprstvz", "aeiou"), ("бвгдклмнпрст", "аеиоу"), ("βγδκλμνπρστ", "αειου"))


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` of personal data, in order and without overlap."""
    found = [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)] if "@" in text else []
    for pattern, kind in ((IP, "ip"), (CARD, "account"), (IBAN, "account"), (PHONE, "phone")):
        found += [(*m.span(), kind) for m in pattern.finditer(text)]
    names = {}
    for m in NAME.finditer(text):
        names.setdefault(m[2], "name-" + TITLES[m[1]])
    for name, kind in names.items():
        found += [(*m.span(), kind) for m in re.finditer(rf"(?<!\w){re.escape(name)}(?!\w)", text)]
    kept, end = [], 0
    for span in sorted(found, key=lambda s: (s[0], -s[1])):
        if span[0] >= end:
            kept.append(span)
            end = span[1]
    return kept


def _luhn(digits: list[int]) -> int:
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """Draw a replacement with the format of ``value``; other attempts give other ones.

    After each ``SAME_LENGTH`` attempts it is one character longer (an IP address: one
    digit in each part that has fewer than three), so that free ones never run out.
    """
    if kind == "email" and "@" in value:  # each part alone, so that people of one domain stay together
        user, domain = value.rsplit("@", 1)
        host, dot, top = domain.rpartition(".")
        return f"{surrogate('user', user, key, attempt)}@{surrogate('host', host, key)}{dot}{top}"
    drawn_from, longer = hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256"), attempt // SAME_LENGTH
    if kind == "ip":
        value = ".".join(part + "0" * min(longer, 3 - len(part)) for part in value.split("."))
    elif kind != "account":  # these have at least 13 characters
        value += ("0" if kind == "phone" else "a") * longer
    stream = hashlib.shake_256(drawn_from).digest(len(value) * 2 + 8)
    if kind == "ip":
        low = lambda part: (1, 10, 100)[len(part) - 1]
        high = lambda part: (9, 99, 254)[len(part) - 1]
        return ".".join(str(low(p) + int.from_bytes(stream[2 * i:2 * i + 2], "big") % (high(p) - low(p) + 1)) for i, p in enumerate(value.split(".")))
    out, vowel = [], stream[-1] % 2 == 0
    for i, c in enumerate(value):
        drawn = int.from_bytes(stream[2 * i:2 * i + 2], "big")
        if c.isdigit():
            country = kind == "phone" and value.startswith("+") and value[:i].count(" ") == 0
            out.append(c if country and i < 3 else str(1 + drawn % 9 if i == 0 else drawn % 10))
        elif c.isalpha() and not (kind == "account" and i < 2):
            letters = SCRIPTS[1 if "Ѐ" <= c <= "ӿ" else 2 if "Ͱ" <= c <= "Ͽ" else 0]
            vowel = not vowel
            last = kind.startswith("name") and (i + 1 == len(value) or not value[i + 1].isalpha())
            if last:
                vowel = kind == "name-f"
            new = letters[1][0] if last and vowel else letters[vowel][drawn % len(letters[vowel])]
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "account" and value[0].isdigit() and _luhn(digits) == 0:  # valid card numbers stay valid
        at = max(i for i, c in enumerate(out) if c.isdigit())
        out[at] = "0"
        out[at] = str(-_luhn([int(c) for c in out if c.isdigit()]) % 10)
    return "".join(out)


def _attempts(entities: DataFrame, key: bytes) -> DataFrame:
    """Entities (``kind``, ``value``) whose first surrogate is taken, with the attempt to use."""
    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, key, int(a)) for k, v, a in zip(kind, value, attempt, strict=True)], dtype=object)

    held = materialize(entities.withColumn("attempt", F.lit(0)).withColumn("new", draw("kind", "value", "attempt")), "surrogates")
    while True:
        first = held.groupBy("new").agg(F.min(F.struct("attempt", "kind", "value")).alias("owner"))
        real = held.select(F.col("value").alias("new"), F.lit(True).alias("real")).distinct()
        taken = (held.join(first, "new").join(real, "new", "left")
                 .withColumn("again", F.col("real").isNotNull() | (F.struct("attempt", "kind", "value") != F.col("owner"))))
        if taken.filter("again").isEmpty():
            return held.filter("attempt > 0").select("kind", "value", "attempt")
        held = materialize(taken.withColumn("attempt", F.col("attempt") + F.col("again").cast("int"))
                           .withColumn("new", F.when(F.col("again"), draw("kind", "value", "attempt")).otherwise(F.col("new")))
                           .select("kind", "value", "attempt", "new"), "surrogates")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace emails, phone numbers, IP addresses, card and account numbers, and names.

    A name is what follows a title such as Mr or Frau, wherever it stands in that text.
    Returns ``doc_id``, ``text`` and ``n_replaced`` for each row of ``docs``.  Equal values
    of a kind get equal surrogates in all documents, different values different ones, and
    no surrogate is a value that occurs.  A null text stays null with 0 replaced.
    """
    def entities(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = {(kind, text[a:b]) for text in frame["text"] for a, b, kind in find_entities(text)}
            yield pd.DataFrame(sorted(found), columns=["kind", "value"])

    texts = docs.select("doc_id", "text")
    distinct = texts.select("text").filter("text is not null").mapInPandas(entities, "kind string, value string").distinct()
    again = materialize(_attempts(distinct, key), "drawn-again")

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(t, kind, text[a:b]) for t, text in zip(frame["text_key"], frame["text"], strict=True) for a, b, kind in find_entities(text)]
            yield pd.DataFrame(rows, columns=["text_key", "kind", "value"])

    text_key = F.xxhash64("text").alias("text_key")
    redrawn = F.lit(None).cast("map<string,int>")
    held = texts.withColumn("again", redrawn)
    if not again.isEmpty():
        own = (texts.filter("text is not null").select(text_key, "text").mapInPandas(pairs, "text_key long, kind string, value string").distinct()
               .join(again, ["kind", "value"]).groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws("\n", "kind", "value"), "attempt"))).alias("again")))
        own = materialize(own, "redrawn-texts")
        keyed = texts.withColumn("text_key", text_key).withColumn("some", sieve(own)("text_key"))
        held = (keyed.filter("some").join(own, "text_key", "left").select("doc_id", "text", "again")
                .unionByName(keyed.filter("not some").select("doc_id", "text", redrawn.alias("again"))))

    @F.pandas_udf("struct<text:string,n:long>")
    def rewrite(text: pd.Series, again: pd.Series) -> pd.DataFrame:
        rows = []
        for old, attempts in zip(text, again, strict=True):
            parts, at, spans = [], 0, find_entities(old) if old else []
            for a, b, kind in spans:
                attempt = dict(attempts).get(f"{kind}\n{old[a:b]}", 0) if attempts else 0
                parts += [old[at:a], surrogate(kind, old[a:b], key, int(attempt))]
                at = b
            rows.append((None if old is None else "".join(parts) + old[at:], len(spans)))
        return pd.DataFrame(rows, columns=["text", "n"])

    return (held.select("doc_id", rewrite("text", "again").alias("new"))
            .select("doc_id", "new.text", F.col("new.n").alias("n_replaced")))


def documents_with_surrogates(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their personal data replaced, under the key of the session.

    The setting ``spark.ferrule.surrogateKey`` names the key; without it a public default
    is used, which gives no secrecy.
    """
    key = spark.conf.get("spark.ferrule.surrogateKey", "not secret")
    return replace_personal_data(read_table(spark, base_dir, "documents"), key.encode())

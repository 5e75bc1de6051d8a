"""Repeated passages that stand next to each other."""

from ferrule.llm.repeated_passages import remove_repeated_passages


def _passage(name: str, lines: int = 4) -> str:
    return "".join(" ".join(f"{name}{i}word{k}" for k in range(12)) + "\n" for i in range(lines))


def _left(spark, *texts: str) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in remove_repeated_passages(docs).orderBy("doc_id").collect()]


def test_neighbouring_passages_are_told_apart(spark):
    p, q, r = _passage("p"), _passage("q"), _passage("r")
    assert _left(spark, p + q, "one\n" + p, "two\n" + q, r, "three\n" + r + r) == [p + q, "one\n", "two\n", r, "three\n"]

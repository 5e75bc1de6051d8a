"""Benchmark items in texts that are shorter than the item."""

from ferrule.llm.contamination import find_leaks


def test_an_item_without_its_last_word_is_found(spark):
    item = [f"w{i}" for i in range(60)]
    docs = [(1, " ".join(item[:-1])), (2, " ".join(item[1:])), (3, " ".join(item[:30])), (4, "w1 w2")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found} == {1: [7], 2: [7], 3: [], 4: []}

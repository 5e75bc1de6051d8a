"""Surrogates where a format has fewer of them than there are values."""

from ferrule.llm.surrogates import replace_personal_data


def test_more_short_names_and_users_than_surrogates_of_their_length(spark):
    # made-up names and addresses
    names = [a + b for a in "BCDFGHKLMN" for b in "aeiou"]
    users = "abcdefghijklmnopqrstuvwxyz"
    docs = [(i, f"Ms {name}") for i, name in enumerate(names)] + [(100 + i, f"{user}@mail.example") for i, user in enumerate(users)]
    new = [r.text for r in replace_personal_data(spark.createDataFrame(docs, "doc_id long, text string"), b"k").collect()]
    assert len(set(new)) == len(docs) and not set(new) & {text for _, text in docs}

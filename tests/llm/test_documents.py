"""Operators on whole documents against brute-force versions, on small texts made up here."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from ferrule.llm.contamination import find_leaks
from ferrule.llm.decision_list import Test, judge_quality, learn_rules, text_statistics
from ferrule.llm.likelihood import score_documents
from ferrule.llm.main_text import main_texts
from ferrule.llm.near_duplicates import near_duplicates
from ferrule.llm.repeated_passages import remove_repeated_passages
from ferrule.llm.secrets import RULES, scan_secrets
from ferrule.llm.source_mix import mix_sources
from ferrule.llm.surrogates import find_entities, replace_personal_data, surrogate
from ferrule.llm.tokens import hash_words
from ferrule.llm.weak_labels import classify_quality
from ferrule.session import scratch_path

DOCS = "doc_id long, text string, source string, key string, n_chars long"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    made = ["".join(draw.choice(("ka", "lo", "mi", "ten", "ur", "vas")) for _ in range(draw.randint(1, 4))) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(made))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "ab"[at % 2] if at % 5 else None, "k", 0) for at, (i, t) in enumerate(texts)], DOCS)


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"), (None, "no id here at all"), (904, "é ß ✓ 漢字")]


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(1), []
    for group in range(12):
        words = _prose(group, 120).split()
        for copy in range(1 + group % 5):
            changed = list(words)
            for at in draw.sample(range(120), copy * 2):
                changed[at] = "x" + str(draw.random())
            texts.append((len(texts), " ".join(changed).upper() if copy == 1 else "  ".join(changed)))
    texts += ODD
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(_docs(spark, texts), width=4).collect()}

    def shingles(text):
        words = WORDS.findall((text or "").lower())
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a is not None and b is not None and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_many_texts_that_differ_in_one_word_are_one_group(spark):
    words = _prose(7, 1500).split()
    texts = [(i, " ".join([*words[:i * 7], f"x{i}", *words[i * 7 + 1:]])) for i in range(150)]
    assert {r.component_id for r in near_duplicates(_docs(spark, [*texts, (500, _prose(8))])).collect()} == {0, 500}


def test_labels_and_threshold_decide_what_is_rejected(spark):
    texts = [(i, _prose(i)) for i in range(60)] + [(100 + i, _prose(i).replace(" ", "*** ")) for i in range(20)]
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i, _ in texts], "doc_id long, quality int, toxic int")
    rows = classify_quality(_docs(spark, texts), labels, reject_from=0.6).collect()
    assert all(r.kept == (max(r.junk, r.toxic) < 0.6) for r in rows) and {r.kept for r in rows} == {True, False}


def test_a_repeated_passage_stays_once_and_the_rest_is_untouched(spark):
    passage = "\n".join(_prose(100 + i, 18) for i in range(4))
    texts = [(i, f"{_prose(i)}.\n{passage}\n{_prose(50 + i)}") for i in range(4)] + [(10, _prose(10)), *ODD]
    rows = {r.doc_id: r for r in remove_repeated_passages(_docs(spark, texts)).collect()}
    assert rows[0].text == texts[0][1] and rows[10].text == texts[4][1]
    for i in (1, 2, 3):
        assert rows[i].text == f"{_prose(i)}.\n{_prose(50 + i)}" and rows[i].removed_words == 72
    assert all(rows[i].text == t for i, t in ODD) and rows[0].asDict().keys() >= {"key", "n_chars", "source"}


def test_mix_meets_targets_and_repeats_itself(spark):
    texts = [(i, " ".join("w" * (1 + (i * 7) % 23))) for i in range(300)] + ODD
    rows = mix_sources(_docs(spark, texts)).collect()
    assert sorted((r.doc_id or -1, r.taken) for r in rows) == sorted((r.doc_id or -1, r.taken) for r in mix_sources(_docs(spark, texts)).collect())
    total = sum(r["size"] for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    for source, (target, size) in targets.items():
        assert target <= 3 * size + 1e-6
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 1
    assert all(r.taken <= 3 * r["size"] for r in rows)


def test_secrets_are_scanned_once_and_found_everywhere(spark):
    # made-up credentials
    texts = [(1, 'é password = "abcDEF123" AKIA' + "Q" * 16), (2, 'é password = "abcDEF123" AKIA' + "Q" * 16), (3, "token=abc " + "0af" * 9), *ODD]
    ledger = scratch_path(spark, "ledger")
    first = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_secrets(_docs(spark, texts), ledger).collect()}
    assert first[1] == first[2] == [(2, 23, "assign"), (25, 45, "access")] and first[3] == [(10, 37, "hex")] and first[900] == []
    scanned = spark.read.parquet(ledger).count()
    assert scanned == len(RULES) * len({t or "" for _, t in texts})
    again = scan_secrets(_docs(spark, [*texts, (4, "passwd: hunter22")]), ledger).collect()
    assert len(again) == len(texts) + 1 and spark.read.parquet(ledger).count() == scanned + len(RULES)
    assert next(r.blob for r in again if r.doc_id == 903) == hashlib.sha256(b"one").hexdigest()


def test_statistics_equal_brute_force(spark):
    texts = [(1, "a b c d e a b c d e a"), (2, "x " * 30), (3, _prose(3) + "\n\n" + _prose(3)), (4, "## A|b\n## A|b\n \n"), *ODD]
    for row in text_statistics(_docs(spark, texts)).collect():
        text = dict(texts)[row.doc_id] or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rules_find_a_planted_threshold_and_accept_no_labels(spark):
    rows = [(i / 1000, (i * 37 % 1000) / 1000, int(i <= 700)) for i in range(1000)]
    (rule,) = learn_rules(rows, ["a", "b"])
    assert [t.name for t in rule] == ["a"] and isinstance(rule[0], Test) and 0.65 < rule[0].bound < 0.75
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in judge_quality(_docs(spark, [(1, _prose(1)), *ODD]), none).collect()}[1]


def test_leaks_are_found_inside_texts(spark):
    items = [(i, _prose(200 + i, 12 + i)) for i in range(20)] + [(50, "only three words"), (51, None), (52, "")]
    changed = items[9][1].split()
    changed[0] = "other"
    texts = [(i, f"{_prose(i)} {items[i][1].upper()} {_prose(30 + i)}") for i in range(8)]
    texts += [(20, f"so only three words here {_prose(20)}"), (21, _prose(21)), (22, " ".join([_prose(22), *changed])), *ODD]
    found = find_leaks(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found} == {
        i: [i] if i is not None and i < 8 else {20: [50], 22: [9]}.get(i, []) for i, _ in texts}


def test_junk_and_insults_go_and_prose_stays(spark):
    texts = [(i, _prose(i)) for i in range(120)]
    texts += [(200 + i, _prose(i).replace(" ", "*** ")) for i in range(20)] + [(300 + i, _prose(i) + " you idiot, stupid clown") for i in range(20)]
    labels = spark.createDataFrame([(i, int(not 200 <= i < 300), int(i >= 300)) for i, _ in texts if i % 2], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in classify_quality(_docs(spark, [*texts, *ODD]), labels).collect()}
    wrong = [i for i, _ in texts if kept[i] != (i < 200)]
    assert len(wrong) <= 2 and not kept[900] and not kept[901]


def test_likelihood_prefers_word_order_of_the_corpus(spark):
    line = "the cat sat on a mat and then it ran to my old red house"
    texts = [(i, " ".join([line] * 5)) for i in range(60)] + [(100, " ".join(random.Random(0).sample(line.split() * 5, 75))), *ODD]
    got = {r.doc_id: r for r in score_documents(_docs(spark, texts)).collect()}
    assert got[0].log_likelihood > got[100].log_likelihood + 1 and got[0].n_tokens == 75
    assert got[900].n_tokens == 0 and got[900].mean_log_likelihood is None and got[901].log_likelihood == 0


def test_a_rare_word_is_not_taken_for_a_frequent_one(spark):
    made = ["cat", *(f"x{i}" for i in range(400_000))]
    _, hashes, _ = next(hash_words(pa.array([" ".join(made)])))
    rare = next(w for w, h in zip(made[1:], hashes[1:], strict=True) if (h ^ hashes[0]) % (1 << 16) == 0)  # equal in the last 16 bits
    line = "the cat sat on a mat and then it ran to my old red house"
    texts = [(i, " ".join([line] * 5)) for i in range(60)] + [(100, line), (101, line.replace("cat", rare))]
    got = {r.doc_id: r.log_likelihood for r in score_documents(_docs(spark, texts)).collect()}
    assert got[101] < got[100] - 2


def test_surrogates_keep_format_identity_and_distinctness(spark):
    # made-up people and numbers
    text = "Mail ann.b@mail.example.org or +1 (202) 555-0143, 10.20.30.40, card 4111111111111111. Mrs Ivanova met Mr Brown; Brown left."
    kinds = [k for _, _, k in find_entities(text)]
    assert kinds == ["email", "phone", "ip", "account", "name-f", "name-m", "name-m"]
    rows = {r.doc_id: r for r in replace_personal_data(_docs(spark, [(1, text), (2, "again ann.b@mail.example.org"), *ODD]), b"k").collect()}
    new = surrogate("email", "ann.b@mail.example.org", b"k")
    assert new in rows[1].text and rows[2].text == f"again {new}" and rows[900].text is None
    for a, b, _ in find_entities(text):
        assert text[a:b] not in rows[1].text
    assert len(rows[1].text) == len(text) and rows[1].text.count(surrogate("name-m", "Brown", b"k")) == 2
    assert len({surrogate("account", str(4111111111111111 + i), b"k") for i in range(500)}) == 500


def test_main_text_drops_what_surrounds_the_article(spark):
    body = "<p>First &amp; <b>bold</b>\n text, long enough to win the vote.<p>Second block<br>goes on for a while here."
    page = ("<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><header>Top</header><div class='sidebar'>Side</div>{}"
            "<div class='comments'><p>Reader</p></div><form>Search</form><footer>End</footer></body></html>")
    pages = [(1, "http://a.example/1", page.format(f"<div class='c12'>{body}</div>")), (2, "http://a.example/2", page.format(f"<div class='c7'>{body}</div>")),
             (3, "https://b.example/", page.format(f"<article><h1>Head</h1>{body}")), (4, None, None), (5, "x", ""), (6, "x", "plain < text")]
    got = {r.page_id: r for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    text = "First & bold text, long enough to win the vote.\n\nSecond block goes on for a while here."
    assert got[1].text == got[2].text == text and got[3].text == "Head\n\n" + text
    assert (got[4].text, got[5].text, got[6].text, got[1].n_chars) == ("", "", "plain < text", len(text))


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(none), remove_repeated_passages(none), mix_sources(none), scan_secrets(none, scratch_path(spark, "ledger")),
                   judge_quality(none, labels), find_leaks(none, items), classify_quality(none, labels), score_documents(none),
                   replace_personal_data(none, b"k"), main_texts(spark.createDataFrame([], "page_id long, url string, html string"))):
        assert result.collect() == []

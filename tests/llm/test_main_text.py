"""Articles inside elements with misleading names, and in parts of unequal length."""

from ferrule.llm.main_text import main_texts

LONG = "A sentence of the article that goes on for quite a while. " * 8


def _texts(spark, *bodies: str) -> list[str]:
    pages = [(i, f"https://a.example/{i}", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    return [r.text for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_an_article_stays_whatever_its_wrapper_is_called(spark):
    article = f"<article><p>{LONG}</p><figure><figcaption>Caption</figcaption></figure><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds</p></article>"
    text = f"{LONG.strip()}\n\nCaption\n\nSo x=1 holds"
    got = _texts(spark, f"<div class='content-sidebar-wrap'>{article}<div class='ad'>Buy</div></div>", f"<div class='sidebar'>{article}</div>",
                 f"<form><div class='layout has-sidebar'><p>{LONG}</p></div></form><div class='ad'>Buy</div>")
    assert got == [text, text, LONG.strip()]


def test_lead_and_heading_stay_and_each_layout_has_its_container(spark):
    story = f"<div class='story'><div class='lead'>{LONG}</div><div class='body'>{LONG * 3}</div></div>"
    article = f"<article><h1>Head</h1><div>{LONG * 4}</div></article>"
    got = _texts(spark, f"{story}<p>Unmarked</p>", *[article] * 4)
    assert got == [f"{LONG.strip()}\n\n{(LONG * 3).strip()}", *[f"Head\n\n{(LONG * 4).strip()}"] * 4]


def test_no_part_of_an_article_is_lost(spark):
    bar = "<div><a href='/'>Home</a> <a href='/b'>Other pages of this site</a></div>"
    heading = f"<div class='story'><h1>Head</h1><p>Lead</p><div class='text'><p>{LONG * 4}</p></div><p>Coda</p></div>"
    main = f"<main><h1>Head</h1><p>Lead</p><div class='text'><p>{LONG * 4}</p></div><p>Coda</p></main>"
    share = f"<article><h1>Head</h1><p>Lead</p><section class='share'><p>{LONG * 4}</p></section><div class='share'><a href='x'>Tell</a></div><p>Coda</p></article>"
    comments = f"<article><h1>Head</h1><p>Lead</p><p>{LONG * 4}</p><p>Coda</p><div class='comments'><p>{LONG}</p></div></article>"
    got = _texts(spark, *[f"<div id='page'>{bar}{body}{bar}</div>" for body in (heading, main, share, comments)])
    assert got == [f"Head\n\nLead\n\n{(LONG * 4).strip()}\n\nCoda"] * 4


def test_prose_outside_the_usual_container_of_a_host_stays(spark):
    usual = f"<div class='wrap'><div class='text'><p>{LONG}</p></div></div>"
    split = f"<div class='wrap'><div class='text'><p>{LONG * 3}</p></div><div class='more'><p>{LONG * 2}</p></div></div>"
    assert _texts(spark, *[usual] * 5, split)[-1] == f"{(LONG * 3).strip()}\n\n{(LONG * 2).strip()}"


def test_a_very_long_page(spark):
    words = "Some words in a row. " * 100_000
    assert _texts(spark, f"<article><p>{words}</p></article>") == [words.strip()]

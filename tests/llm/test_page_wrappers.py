"""Wrapper inference, and pages with adverts, comments, teasers and broken markup. All pages are made up."""

import time

import pytest

from climetrics.llm import page_text
from climetrics.llm.page_wrappers import aligned, template_texts
from tests.llm.test_corpus_operators import prose

BODY = "<h1>Head</h1><p>" + "Body " * 20 + "</p>"
TEXT = ["Head", ("Body " * 20).strip()]


@pytest.mark.parametrize("page", [
    f"<main>{BODY}<section id=comments><h2>Comments</h2><p>{'I agree. ' * 50}</p></section></main>",
    f"<article>{BODY}<article class=comment><p>Nice</p></article><article class='comment'><p>Me too</p></article></article>",
    f"<article>{BODY}<div class=ad-slot>Buy</div><div class='sponsored-content'>Buy</div><aside>x</aside><ul class=related-posts><li>y</ul></article>",
    f"<main><article>{BODY}</article><h2>More</h2><article><p>Teaser</p></article><article><p>Other</p></article></main>",
    f"<main><article>{BODY}</article><section><h2>More</h2><article><p>Teaser</p></article></section></main>",
    f"<article><h1>Head</h1><p class=it's>{'Body ' * 20}</article><p>after <a href='x",
])
def test_adverts_comments_and_teasers_go(page):
    assert page_text.main_text(page).split("\n\n") == TEXT


@pytest.mark.parametrize("page", ["<a x" * 40_000, "<li>x" * 40_000, "<div>x" * 40_000, "<b>x" * 40_000, "<p class='" * 40_000,
                                  "<h2>a</h2><p>b</p>" * 10_000, "<script" * 40_000, "</p><p>x" * 40_000])
def test_time_grows_with_the_length_only(page):
    began = time.process_time()
    found = page_text.blocks(page)
    page_text.page_tree(found)
    assert time.process_time() - began < 10


def wrapper(*pages):
    trees = [page_text.page_tree(page_text.blocks(page)) for page in pages]
    while len(trees) > 1:
        trees = [aligned(*trees[:2]), *trees[2:]]
    return trees[0]


def shape(node):
    inner = " ".join(shape(own) for own in node.inside)
    text = (node.text or "*") if node.tag == "#" else f"<{node.tag}>({inner})"
    return text + "+" * node.repeated


def test_mismatches_become_optional_repeated_and_slots():
    found = wrapper("<div><h2>Shop</h2><ul><li>a<li>b</ul><p>one</p></div>", "<div><h2>Shop</h2><div id=n1>News</div><ul><li>c</ul><p>two</p></div>")
    assert shape(found) == "<>(<div>(<h2>(Shop) <div.n>(News) <ul>(<li>(*+)+) <p>(*)))"
    assert [node.pages for node in found.inside[0].inside] == [2, 1, 2, 2]
    assert [text for _, text in template_texts(found, 2)] == ["Shop"]
    group = wrapper("<dl>" + "".join(f"<dt>{n}<dd>{n + 1}" for n in range(9)) + "</dl>").inside[0]
    assert [(node.tag, node.repeated) for node in group.inside] == [("dt", True), ("dd", True)]


def test_numbered_names_and_part_wrappers(spark):
    """Each page has a number in its body's id; the notice and the menu stand on all, the advice on half of them."""
    def page(n):
        advice = "<div class=tip>Read on</div>" * (n % 2)
        return f"<body id=postid-{n}><div class=top>Our site</div><div class=t><p>{prose(n, 9)}</p><p>{prose(-n, 9)}</p></div>{advice}<div>All rights</div>"
    pages = spark.createDataFrame([(n, f"http://h.example/{n}", page(n)) for n in range(1, 13)], "page_id long, url string, html string")
    for row in page_text.with_main_text(pages.repartition(5)).collect():
        assert row["text"] == f"{prose(row['page_id'], 9)}\n\n{prose(-row['page_id'], 9)}"
    same = spark.createDataFrame([(n, "http://h.example/", page(1)) for n in range(5)], "page_id long, url string, html string")
    assert all(prose(1, 9) in row["text"] for row in page_text.with_main_text(same).collect())


def test_articles_are_aligned_too(spark):
    """Each article ends with a notice that nothing but its presence on all pages gives away; some have a quote in common."""
    def page(n):
        quote = "<blockquote>As they say</blockquote>" * (n < 5)
        return (f"<body><article><h1>{prose(n, 3)}</h1><h2>Summary</h2><p>{prose(-n, 30)}</p>{quote}"
                "<div class=end>Read our paper every day</div></article></body>")
    rows = [(n, f"http://h.example/{n}", page(n)) for n in range(1, 13)]
    copies = [(n, "http://copies.example/", f"<article><h1>{prose(n, 2)}</h1><p>{prose(1, 30)}</p></article>") for n in range(20, 24)]
    pages = spark.createDataFrame(rows + copies, "page_id long, url string, html string")
    found = {row["page_id"]: row["text"].split("\n\n") for row in page_text.with_main_text(pages.repartition(5)).collect()}
    for n, _, _ in rows:
        assert found[n] == [prose(n, 3), "Summary", prose(-n, 30), *["As they say"] * (n < 5)]
    for n, _, _ in copies:
        assert found[n] == [prose(n, 2), prose(1, 30)]

"""Page wrappers: alignment, what they say about a host, and odd pages.  All pages are made up."""

import random
import re
import time

import pytest

from estrela.llm import page_text
from estrela.llm.wrappers import GROUP, TEXT, Part, align, from_json, to_json


def expression(part: Part) -> str:
    """The wrapper as a regular expression over a page's tags."""
    inner = "".join(map(expression, part.parts))
    if part.label.startswith(GROUP):
        own = inner
    else:
        own = "#" if part.label == TEXT else f"<{part.label}>{inner}</>"
    return f"(?:{own}){'*' if part.optional and part.repeated else '?' if part.optional else '+' if part.repeated else ''}"


def random_page(rng: random.Random, depth: int = 0) -> tuple[str, str]:
    """A page, and its tags as ``expression`` names them."""
    html, tags = [], []
    for _ in range(rng.randint(0 if depth else 1, 4)):
        tag = rng.choice(("div", "section", "h2", "ul"))
        if depth < 2 and rng.random() < 0.7:
            inner, inner_tags = random_page(rng, depth + 1)
        else:
            inner, inner_tags = rng.choice((("text", "#"), ("", "")))
        html.append(f"<{tag}>{inner}</{tag}>")
        tags.append(f"<{tag}>{inner_tags}</>")
    return "".join(html), "".join(tags)


def test_a_wrapper_fits_every_page_it_comes_from():
    rng = random.Random(3)
    for _ in range(60):
        pages = [random_page(rng) for _ in range(rng.randint(1, 5))]
        whole = None
        for html, _ in pages:
            page = page_text.page_wrapper(html)
            whole = align(whole, page) if whole else page
        pattern = re.compile(expression(from_json(to_json(whole))))
        for _, tags in pages:
            assert pattern.fullmatch(f"<page>{tags}</>"), (pattern.pattern, tags)


def test_repeated_and_optional_parts():
    one = page_text.page_wrapper("<h1>A</h1><h2>B</h2><p>C</p><h2>D</h2><p>E</p><p>F</p>")
    assert expression(one) == "(?:<page>(?:<h1>(?:#)</>)(?:(?:<h2>(?:#)</>)(?:<p>(?:#)</>)+)+</>)"
    two = align(page_text.page_wrapper("<h1>A</h1><ul></ul><p>C</p>"), page_text.page_wrapper("<h1>B</h1><p>C</p>"))
    assert expression(two) == "(?:<page>(?:<h1>(?:#)</>)(?:<ul></>)?(?:<p>(?:#)</>)</>)"
    assert [part.text is None for part in two.parts] == [True, False, False]


def test_many_kinds_of_elements_keep_a_wrapper_short():
    names = [f"x{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(150)]
    rng, whole = random.Random(0), None
    for _ in range(30):
        page = page_text.page_wrapper("".join(f"<{n}>{n}</{n}>" for n in rng.choices(names, k=300)))
        whole = align(whole, page) if whole else page
    assert len(to_json(whole)) < 150 * 100


def articles(spark, *pages: str) -> list[str]:
    rows = [(i, f"http://a.example/{i}", html) for i, html in enumerate(pages)]
    found = page_text.extract_articles(spark.createDataFrame(rows, "text int, url string, html string"))
    assert found.columns == ["url", "html", "text"]
    return [row.text for row in found.orderBy("url").collect()]


def test_pages_without_an_article_have_no_text(spark):
    notice = "<body><div class='cookie-notice'>We use cookies</div></body>"
    assert articles(spark, notice) == [""]
    listed = "<body><ul><li><a href=1>One</a></li><li><a href=2>Two</a></li></ul></body>"
    assert articles(spark, "<article><h1>One</h1><p>Text</p></article>", listed, notice) == ["One\nText", "", ""]


def test_site_headers_go_and_titles_stay(spark):
    assert articles(spark, "<div id=page><header>Site name</header><h1>T</h1><p>Text</p></div>") == ["T\nText"]
    assert articles(spark, "<div id=page><header><h1>Title</h1></header><p>Text</p></div>") == ["Title\nText"]
    same = "<div id=page><header><h2>Site</h2></header><div class=top>Hello</div><div class=c><h1>{}</h1><p>Text</p></div></div>"
    assert articles(spark, *map(same.format, "ABC")) == ["A\nText", "B\nText", "C\nText"]


@pytest.mark.parametrize(
    "piece", ["<a", "<div>", "<a \"'", '<a ">" ', "<p title='>", "<!x", "</", "<script", "<!--", "<div class='", "<p>x<ul>"]
)
def test_malformed_pages_take_time_in_proportion_to_their_length(piece):
    def seconds(length: int) -> float:
        start = time.process_time()
        html = piece * (length // len(piece))
        page_text.main_text(html, page_text.host_rules_of(page_text.page_wrapper(html)))
        return time.process_time() - start

    # Quadratic growth would take 64 times as long.
    assert seconds(800_000) < 24 * seconds(100_000) + 0.5


def test_quoted_values_may_hold_tags_and_hidden_parts_may_be_cut_off():
    rules = page_text.Rules(False, [], [])
    assert page_text.main_text("<p title='a > b </p>'>One</p><script>x = '</p>'</script>Two<style>p{", rules) == "One\nTwo"
    assert page_text.main_text("<p>One</p><script src=", rules) == "One"
    assert page_text.main_text("<p>1 < 2 and 3 > 2</p>", rules) == "1 < 2 and 3 > 2"

"""Tests for extracting links and headings without building a DOM tree. The malformed markup is synthetic."""

from letmill.markup import Page
from letmill.markup.skim import extract_first_heading, extract_hrefs
from tests.test_forest import make_tag_soup


def test_extracted_headings_and_hrefs_match_full_parse():
    documents = make_tag_soup(2000)
    for body in [
        *documents,
        *(
            f"{prefix}<h2>a{content[:9]}</h2>b"
            for prefix, content in zip(documents, documents[1:])
        ),
    ]:
        page = Page(body)
        headings = [
            element.visible_text()
            for element in page.elements
            if element.tag in ("h1", "h2")
        ]
        assert extract_first_heading(body, ("h1", "h2")) == [*headings, ""][0]
        assert extract_hrefs(body) == [
            link.attrs["href"] for link in page.by_tag["a"] if "href" in link.attrs
        ]

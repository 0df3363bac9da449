"""Tests for parsing HTML pages into blocks. The malformed markup is synthetic."""

import time

from roadgrade.llm.dom import DomForest


def extract_text_runs(html):
    return list(filter(None, DomForest([html]).texts))


def test_inline_element_closed_inside_block_is_not_reopened():
    forest = DomForest(['<a class="menu"><div>one</a> two</div>three'])
    nodes = [
        (text, names, link_chars)
        for text, names, link_chars in zip(
            forest.texts, forest.names, forest.link_chars
        )
    ]
    assert [node for node in nodes if node[0]] == [("one two", "", 3), ("three", "", 0)]


def test_list_item_closes_sibling_but_not_ancestor():
    forest = DomForest(["<ul><li>a<ul><li>b<li>c</ul><li>d</ul>"])
    assert [depth for tag, depth in zip(forest.tags, forest.depths) if tag == "li"] == [
        2,
        4,
        4,
        2,
    ]


def test_misnested_and_nested_tags_parse_in_comparable_time():
    def measure_parse_time(html):
        start_time = time.process_time()
        assert extract_text_runs(html) == ["text"]
        return time.process_time() - start_time

    unclosed_html = "<b>" * 20_000 + "<div>" + "<i>" * 20_000 + "text"
    assert measure_parse_time(
        unclosed_html + "</b>" * 20_000
    ) < 10 * measure_parse_time(unclosed_html + "</i>" * 20_000)

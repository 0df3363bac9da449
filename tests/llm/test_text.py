"""Tests for word tokenization."""

from roadgrade.llm import text
from roadgrade.sources.tables import create_small_df
from tests.llm import brute_force


def test_word_splitting_handles_any_separator_without_slow_regex_ranges(spark):
    assert "-" not in text.WORD_PATTERN
    texts = [
        None,
        "",
        *(
            f"A{chr(code_point)}z"
            for code_point in (*range(0x180), 0x2028, 0x4E2D, 0x1F600)
        ),
    ]
    df = create_small_df(spark, zip(texts), "text string")
    actual = df.select("text", text.words("text"), text.word_count("text")).collect()
    expected = {input_text: brute_force.words(input_text or "") for input_text in texts}
    assert {input_text: words for input_text, words, _ in actual} == expected
    assert all(count == len(words) for _, words, count in actual)

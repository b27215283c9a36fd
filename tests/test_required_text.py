"""The plain text that a rule regex cannot match without."""

import os

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from flowmatch.functions.pyregex import compile_rule_regex, folded, required_text
from flowmatch.plans.batch import segment_streams


@pytest.mark.parametrize("pattern, text", [
    ("UNION SELECT", "union select"), ("ab+cd", "ab"), ("abc?d", "ab"), ("abc{0,2}d", "ab"), (r"x\.\.\/y", "x../y"),
    ("a|b", ""), ("(a|b)cd", "cd"), ("(abc)?d", "d"), (r"\x41bcd", ""), ("(?x)a b", ""), ("[]ab]cd", "cd"), ("[[:space:]x]cd", "cd"),
    ("(?<n>abc)de", "de"), (r"[\]a]bc", "bc"), ("é12", "12"), ("", ""), ("(?#c)ab", ""), ("ab*?c", "a"), (r"a\dbc", "bc")])
def test_known_patterns(pattern, text):
    assert required_text(pattern) == text


PIECES = st.sampled_from(["a", "K", "s", "i", "b|", "(", ")", "(?:", "?", "*", "+", "{0,1}", "{2}", "[ab]", "[^]k]", r"\.", ".", r"\d", "1",
                          "(?=", "(?!", "^", "$", "{", "}", "é", r"\s", " ", "]", "[[:alpha:]]", "(?i)", r"\x61"])


@settings(max_examples=2000, deadline=None)
@given(st.lists(PIECES, max_size=7).map("".join), st.booleans(), st.text("aAbkKKsSſiIİı1.é ]{}", max_size=10))
@example("Kis", True, "Kıſ")
def test_no_match_without_it(pattern, ignore_case, text):
    compiled = compile_rule_regex(pattern, ignore_case)
    if compiled is not None and compiled.search(text):
        assert required_text(pattern) in folded(text)

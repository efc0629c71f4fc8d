"""Text functions against plain Python."""

import re
import sys

from hypothesis import given
from hypothesis import strategies as st

from pagemill.functions import text

edge_case_text_strategy = st.text(
    alphabet=text.WHITE_SPACE + "aBé9_-'²中\u0301\u200b\U0001d400", max_size=20
)


def test_white_space_is_what_python_strips():
    assert set(text.WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }


@given(texts=st.lists(edge_case_text_strategy, min_size=60))
def test_cleaning_and_tokens_agree_with_python(apply, texts):
    assert apply(text.clean_ocr_text, texts) == [
        t.strip().replace("\n", " ") for t in texts
    ]
    assert apply(text.has_text, texts) == [bool(t.strip()) for t in texts]
    assert apply(text.tokenize, texts) == [
        re.findall(r"\w\w+", t.lower()) for t in texts
    ]


def test_null_has_no_text_and_no_tokens(apply):
    assert apply(text.has_text, [None]) == [False]
    assert apply(text.tokenize, [None]) == [[]]


def test_tokens_in_several_scripts(apply):
    page = "The e-mail I sent: INV_42, $1,250.00 don't café x² Straße 中文"
    [tokens] = apply(text.tokenize, [page])
    assert " ".join(tokens) == "the mail sent inv_42 250 00 don café x² straße 中文"


def test_stop_words_go_and_repeats_stay(apply):
    def terms(words):
        return lambda value: text.remove_stop_words(text.tokenize(value), words)

    assert apply(terms(["the"]), ["due The total due"]) == [["due", "total", "due"]]
    assert apply(terms([]), ["the end"]) == [["the", "end"]]


def test_snippets_count_code_points(apply):
    texts = ["\U0001f4ce" * 3, "\U0001f4ce" * 4]
    assert apply(lambda t: text.text_snippet(t, 3), texts) == [
        texts[0],
        texts[0] + "...",
    ]
    assert apply(lambda t: text.text_snippet(t, 3, always_mark=True), ["a"]) == ["a..."]

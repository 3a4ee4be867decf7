"""Tests for HTML text extraction. All markup is synthetic, and some is deliberately malformed."""

import html
import random
import re
import time

from paceline.functions.markup import with_html_text
from tests.support import make_df


def extract_texts(spark, fragments):
    df = make_df(spark, "html string", [(markup,) for markup in fragments])
    return with_html_text(df).toArrow()["text"].to_pylist()


def test_converts_html_to_single_line_text(spark):
    cases = {
        '<p>a<b>b</b> &amp;lt;</p><script>"</p>"</script>': "a b &lt;",
        "<STYLE media='a>b'>p {}</Style >x<!-- <b>\n -->y": "x y",
        '<a title="1 > 0" rel=it\'s>link</a>': "link",
        "1 < 2 <3 and R&D <b unclosed": "1 < 2 <3 and R&D <b unclosed",
        "&lt;b&gt;&#x2014;&#8217;&Aring;&nosuch;": "<b>—’Å&nosuch;",
        " a&nbsp;\r\n\tb\N{LINE SEPARATOR}c&#10;": "a b c",
        "<scripted>kept</scripted>": "kept",
        f"a&#{'9' * 5000};b&#{'0' * 5000}99;": "a\N{REPLACEMENT CHARACTER}bc",
        '<img src="x">': "",
        None: "",
    }
    assert dict(zip(cases, extract_texts(spark, cases))) == cases


def test_very_long_markup_is_not_truncated(spark):
    attributes = 'a="b" ' * 50_000
    script = "x<y\n" * 100_000
    text = "a-" * 100_000 + "z end"
    assert extract_texts(
        spark, [f"<p {attributes}><script>{script}</script>{text}"]
    ) == [text]


def test_unclosed_markup_is_parsed_in_linear_time(spark):
    cases = {
        "a<b ": "a<b ",
        "<!--a>b ": "b ",
        "<script>a ": "a ",
        '<a b=">" ': '<a b=">" ',
    }
    extract_texts(spark, cases)
    start_time = time.monotonic()
    texts = extract_texts(spark, [fragment * 100_000 for fragment in cases])
    assert time.monotonic() - start_time < 60
    assert texts == [(fragment * 100_000).strip() for fragment in cases.values()]


def test_fuzzed_markup_matches_reference_regex(spark):
    tag = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
    element = rf"(script|style)(?=[\s/>]){tag}.*?</\1(?=[\s/>])[^>]*+>"
    pattern = re.compile(rf"(?is)<(?:!--.*?-->|{element}|[a-z/!?]{tag})")
    tokens = [
        *"<>>='\"- a;",
        "<b",
        "<i>",
        "<!--",
        "-->",
        "<script",
        "</Script",
        "&lt",
        "&#6",
        '="',
    ]
    rng = random.Random(0)
    fragments = ["".join(rng.choices(tokens, k=rng.randrange(16))) for _ in range(5000)]
    expected = [
        " ".join(html.unescape(pattern.sub(" ", markup)).split())
        for markup in fragments
    ]
    assert extract_texts(spark, fragments) == expected

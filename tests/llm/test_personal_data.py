"""Spans of personal data against their plain patterns. All data here is made up."""

import random
import re

import pytest

from timeledger.llm import pii

IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


@pytest.fixture(scope="module")
def model():
    return pii.train()


def plain_spans(text):
    """The patterns as they are defined, without any shortcut."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
    found += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_patterns_of_all_four_kinds():
    rng = random.Random(7)
    parts = ["a.b@c.de", "x@y", "10.0.0.7", "256.1.1.1", "1.2.3.4.5", "4000 0012 3456 7899", "4000-0012-3456-7890", "+48 123 456 789", "+1", "(0)", "-", " ", ".", "@", "7", "+", "word"]
    found = 0
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        spans = plain_spans(text)
        assert pii.pattern_spans(text) == spans, text
        found |= sum(1 << s[0] for s in spans if not found >> s[0] & 1)
    assert found == 15


@pytest.mark.parametrize("text", [
    "The train leaves at 12:30:45 from platform 3", "a ratio of 1:2:3 by weight", "lap times were 01:02:03, 01:02:09 and 01:03:11",
    "verses 3:16:2 and 4:1:9 follow", "at 10:20:30:40 on the tape",
])
def test_times_and_ratios_are_no_addresses(model, text):
    assert pii.all_spans(text, model) == ([], [])


@pytest.mark.parametrize("text, kind, span", [
    ("the router at 2001:db8:0:12::1 is new", 1, "2001:db8:0:12::1"), ("login from fe80::1a2b:3c4d at night", 1, "fe80::1a2b:3c4d"),
    ("send it to desk(at)example.org, please", 0, "desk(at)example.org"), ("call us on (555) 010-0123 or come by", 3, "(555) 010-0123"),
])
def test_the_model_adds_other_forms(model, text, kind, span):
    base, spans = pii.all_spans(text, model)
    assert base == [] and [(k, text[a:b]) for k, a, b in spans] == [(kind, span)]


def test_texts_do_not_influence_each_other(model):
    texts = [re.sub(r"<\w+\|([^>]*)>", r"\1", e) for e in pii.EXAMPLES] + ["", "no hint", "5", "a@b.c " * 200]
    alone = [pii.all_spans(t, model) for t in texts]
    assert list(pii.spans_of_all(texts, model)) == alone
    assert list(pii.spans_of_all(texts[::-1], model)) == alone[::-1]

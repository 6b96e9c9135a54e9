"""Secret scans. All credentials here are made up for the test."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rivulet.llm.credentials import find_secrets, guess_cost, scan_secrets

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def plain_findings(text):
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


pieces = st.sampled_from(
    ["password", "Passwd", "toKen", "ſecret", "toKen", "api_key", "apikey", "secret", ":", "=", " ", '"', "'", "\n", "AKIA", "AKIA0123456789", "ABCDEF", "0123456789abcdef", "deadbeef", "é", "x", "abc=", "!"]
)


@settings(max_examples=400, deadline=None)
@given(st.lists(pieces, max_size=14).map("".join))
def test_known_patterns_match_plain_search(text):
    found = [tuple(span[:3]) for span in find_secrets(text) if span.kind != "guess"]
    assert sorted(found) == sorted(plain_findings(text))


def test_guess_cost_prefers_the_cheapest_parts():
    assert guess_cost("password") < 1
    assert guess_cost("P4ssword2019") < 4
    assert guess_cost("aaaaaaaaaaaa") < 3.5
    assert guess_cost("qwertyuiop") < 3.5
    assert guess_cost("1999-12-31") < 5
    assert guess_cost("x7Gq9ZkT2mWv") > 12
    assert guess_cost("x" * 100_000 + "7") < 9


def test_scan_of_odd_documents(spark):
    texts = [None, "", "é password: letmein2019", 'db pwd = "x7$Gq9!ZkT2mWv"', "word " * 100_000 + "token=abcdefgh12"]
    rows = [(i, t, "", "") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, findings string")
    found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in scan_secrets(docs).collect()}
    assert found == {
        0: [],
        1: [],
        2: [("assign", 2, 23)],
        3: [("guess", 10, 24)],
        4: [("assign", 500_000, 500_016), ("guess", 500_006, 500_016)],
    }
    assert scan_secrets(docs.limit(0)).count() == 0


def test_prose_about_a_secret_is_none_but_a_passphrase_is(spark):
    prose = "In the end the secret is consistency in training, and the password is nevertheless forgotten."
    rows = [(i, prose) for i in range(5)] + [(5, 'passphrase: "correct horse battery staple"'), (6, "token: 'two words'")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [r.text[f.start : f.end] for f in r.findings] for r in scan_secrets(docs).join(docs, "doc_id").collect()}
    assert found == {i: [] for i in range(5)} | {5: ["correct horse battery staple"], 6: []}

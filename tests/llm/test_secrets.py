"""Tests for secret detection and redaction. All passwords, keys and tokens here are fake."""

import random

import pytest

from farehouse.llm.queries import secret_spans
from farehouse.llm.secrets import find_secrets, redact_secrets
from tests.datasets import collect_sorted_rows
from tests.llm.brute_force import pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    sha256,
    read_document_texts,
)

# Synthetic snippets mapped to the secret literals they contain.
EXPECTED_SECRETS_BY_TEXT = {
    'db_passphrase = "correct horse battery"': ["correct horse battery"],
    '{"client": {"clientSecret": "t0p s3cr\\"et!", "user": "ann"}}': ['t0p s3cr\\"et!'],
    "smtp:\n  pwd: Zx9!plm#22\n  port: 25": ["Zx9!plm#22"],
    "export AUTH_KEY=q8#Lm2$vv1": ["q8#Lm2$vv1"],
    "os.environ['PRIVATE_KEY'] = b'k3y mat3rial'": ["k3y mat3rial"],
    "const signingKey: string = `s1gn me`;": ["s1gn me"],
    'var pwd string = "g0 pher!"; other := "harmless text"': ["g0 pher!"],
    "$config = ['pass' => 'ph p@55word'];": ["ph p@55word"],
    "<db><password>x!Ml-p4ss</password><host>db7</host></db>": ["x!Ml-p4ss"],
    '<add key="ApiKey" value="n3t c0nfig" />': ["n3t c0nfig"],
    "- name: DB_PASSWORD\n  value: kub3!rnet\n- name: MODE\n  value: fast-99x": [
        "kub3!rnet"
    ],
    'dsn = "Server=db7;Pwd=c0nn!str;Timeout=30"': ["c0nn!str"],
    "Note: passphrase=n3xt!one and more": ["n3xt!one"],
    'a = "fir5t-"\nb = a + "sec0nd"\nunused = "th1rd one"\nself.credentials = b': [
        "fir5t-",
        "sec0nd",
    ],
    'part = "1nner p4rt"\npwd = f"{part}/{unknown}"': ["1nner p4rt", "/"],
    "BASE=sh3ll!var\nDB_PASS=${BASE}": ["sh3ll!var"],
    'pwd = "ab"\npwd += "cd 3f gh!"': ["ab", "cd 3f gh!"],
    'x = "0ld value!"\nx = "n3w value!"\npwd = x': ["n3w value!"],
}
TEXTS_WITHOUT_SECRETS = [
    'pwd = input("Enter the pass phrase 123")',
    'pwd = "${FROM_THE_VAULT}"; passphrase = "<your passphrase>"; psk = "********"',
    'password_file = "/etc/db 1.txt"; pwd == "c0mpared!"',
    'query = "pwd=" + quoted + "&page=2"',
    "Credentials: available on request. The passenger_name = 'Ann Lee 2nd', at 10:30.",
]


def test_query_reports_pattern_spans_and_does_not_flag_clean_documents(
    spark, medium_data
):
    def format_spans(spans) -> list[str]:
        return [":".join(map(str, span)) for span in spans]

    texts = read_document_texts(medium_data)
    rows = collect_sorted_rows(secret_spans(spark, medium_data))
    assert len(rows) == len(texts) and any("literal" in row[-1] for row in rows)
    for doc_id, *counts, digest, spans in rows:
        expected = pattern_spans(texts[doc_id])
        assert counts == [
            sum(span[0] == kind for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == sha256(",".join(format_spans(expected)))
        assert set(format_spans(expected)) <= set(spans.split(",")) and bool(
            spans
        ) == bool(expected)


def test_pattern_spans_match_brute_force_on_random_fragments(spark):
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "toKen",
        "ſecret",
        "passwd",
        "=",
        ":",
        " ",
        "  ",
        '"',
        "'",
        "\n",
        "é😀",
    ]
    fragments += [
        "abc",
        "12345",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "<",
        "/",
        ">",
        "$",
        "{",
        "}",
        "+",
        "\\",
    ]
    rng = random.Random(3)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=60)) for _ in range(8000)
    ]
    results = evaluate_on_texts(spark, find_secrets("text"), texts)
    spans = [
        [
            (span["kind"], span["start"], span["end"])
            for span in row
            if span["kind"] != "literal"
        ]
        for row in results
    ]
    assert spans == [pattern_spans(text) for text in texts]
    assert {span[0] for row in spans for span in row} == {"assign", "access", "hex"}


def test_detects_only_literals_that_flow_into_sensitive_names(spark):
    expected = EXPECTED_SECRETS_BY_TEXT | dict.fromkeys(TEXTS_WITHOUT_SECRETS, [])
    for text, spans in zip(
        expected, evaluate_on_texts(spark, find_secrets("text"), expected)
    ):
        assert [
            text[span["start"] : span["end"]]
            for span in spans
            if span["kind"] == "literal"
        ] == expected[text], text


def test_redaction_masks_each_secret_once_and_rescan_is_clean(spark):
    texts = [
        f'é token = "{"ab12" * 10}" or AKIA{"Z7" * 8}.',
        *EXPECTED_SECRETS_BY_TEXT,
        *EDGE_CASE_TEXTS,
        *TEXTS_WITHOUT_SECRETS,
    ]
    redacted = evaluate_on_texts(spark, redact_secrets("text"), texts)
    assert redacted[0] == 'é token = "[REDACTED]" or [REDACTED].'
    assert redacted[1 + len(EXPECTED_SECRETS_BY_TEXT) :] == [
        *EDGE_CASE_TEXTS,
        *TEXTS_WITHOUT_SECRETS,
    ]
    assert not any(evaluate_on_texts(spark, find_secrets("text"), redacted))
    assert evaluate_on_texts(spark, redact_secrets("text"), []) == []


@pytest.mark.parametrize(
    "filler", ["word ", "x=", "a = a + a\n", 'a += "b"\n', "q='", "<a>", "-"]
)
def test_long_text_is_scanned_without_truncation(spark, filler):
    text = f'a = "s33d value"\n{filler * 50_000}\npwd = "l4st w0rd!"'
    (spans,) = evaluate_on_texts(spark, find_secrets("text"), [text])
    assert [text[span["start"] : span["end"]] for span in spans] == ["l4st w0rd!"]

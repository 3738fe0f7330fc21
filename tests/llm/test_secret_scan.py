"""All keys, tokens and passwords in this module are fake test data."""

import base64
import hashlib
import re
from functools import cache
from itertools import combinations
from math import log2
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revisory.llm import queries
from revisory.llm.guess_cost import SPAN_BITS, GuessCostModel, brute_force_bits
from revisory.llm.secret_scan import (
    find_secrets,
    get_frequent_words,
    redact,
    scan_secrets,
)
from tests.llm.rows import documents, generate_text, with_conflicting_columns
from tests.support import as_dicts, to_sorted_tuples

MODEL = GuessCostModel(["horse", "battery"])
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_spans(text: str) -> list[str]:
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
    ]
    rules.append(("hex", "[0-9a-f]+", 0, 16))
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("", []),
        ("H0rseBattery", ["word", "word"]),
        ("horse31-12-1987", ["word", "date"]),
        ("xkxkxkxkxkxk", ["repeat"]),
        ("zxcvbnm2011", ["walk", "date"]),
        ("qJ8#vpLbattery", ["brute", "word"]),
        ("1100" * 6, ["repeat"]),
        pytest.param("aab1" * 5_000, ["repeat"], id="a long repeat"),
        ("passworddddddddd", ["word", "repeat"]),
        ("horsertyuiop", ["word", "walk"]),
        ("horsertyuiopassword", ["word", "walk", "word"]),
    ],
)
def test_explain_returns_expected_pattern_kinds(value, kinds):
    assert [span.kind for span in MODEL.explain(value)] == kinds


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["horse", "key", "1999", "asd", "aa", *"Q7_é"]), max_size=7
    )
)
def test_segmentation_minimizes_guess_cost(fragments):
    value = "".join(fragments)
    patterns = list(MODEL.patterns(value))

    @cache
    def min_cost(start: int) -> float:
        ends = range(start + 1, len(value) + 1)
        candidates = [
            (end, sum(map(brute_force_bits, value[start:end]))) for end in ends
        ]
        candidates += [
            (span.end, span.bits) for span in patterns if span.start == start
        ]
        return min(
            (bits + SPAN_BITS + min_cost(end) for end, bits in candidates), default=0
        )

    assert MODEL.bits(value) == pytest.approx(min_cost(0))


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("qwx", max_size=20))
def test_finds_all_repeats_and_keyboard_walks_in_any_context(value):
    expected = {}
    for start, end in combinations(range(len(value) + 1), 2):
        substring = value[start:end]
        if repeat := re.fullmatch(r"(.+?)\1+", substring):
            expected["repeat", start, end] = MODEL.bits(repeat[1]) + log2(
                len(substring) / len(repeat[1])
            )
        if len(substring) > 2 and not re.search("x|qq|ww", substring):
            # The walk starts on one of 90 keys, and every step turns in one of six directions.
            expected["walk", start, end] = log2(
                90 * (len(substring) - 1) * 6 ** (len(substring) - 1)
            )
    assert {span[:3]: span.bits for span in MODEL.patterns(value)} == pytest.approx(
        expected
    )


def test_redacts_only_secret_values_in_code_markup_and_commands(spark):
    templates = [
        "<dbPassword>#</dbPassword>",
        "CREATE USER a IDENTIFIED BY '#';",
        "ALTER ROLE a WITH PASSWORD '#';",
        "curl -u name:# host.example",
        'login --password "#" --quiet',
        "define('DB_PASSWORD', '#');",
        'env["API_KEY"] = "#"',
        "DB_PASS=#",
        'password: str = "#"',
        'if password == "#":',
        "https://host.example/x?token=#&page=2&sort=name",
    ]
    expected = {template.replace("#", "k8Zq2Wvx!"): template for template in templates}
    expected[r'{"password": "ab\"k8Zq2Wvx!"}'] = '{"password": "#"}'
    # The fixed assignment pattern matches any value of twelve or more characters, even code.
    expected["token:=fetch_token(session)"] = "token:#(session)"
    non_secrets = [
        'password = os.environ["DB_PASSWORD"]',
        "token := fetch_token(session)",
    ]
    non_secrets += [
        "if token==other_one:",
        "run -u 1000:1000 image",
        '["token", "k8Zq2Wvx!"]',
    ]
    non_secrets.append("<p>Put <token> wherever it is asked for</p>")
    expected |= {text: text for text in non_secrets}

    result_df = scan_secrets(documents(spark, enumerate(expected)), marker="#")

    assert dict(to_sorted_tuples(result_df, "text", "redacted")) == expected


def test_redacts_private_key_bodies_but_not_mentions():
    begin, end = (
        f"-----{boundary} RSA PRIVATE KEY-----" for boundary in ("BEGIN", "END")
    )
    body = base64.encodebytes(Random(0).randbytes(120)).decode().strip()
    keys = {
        f"{begin}\n#\n{end} and more": body,
        f"{begin}\r\nProc-Type: 4,ENCRYPTED\r\n\r\n#\r\n{end}": body.replace(
            "\n", "\r\n"
        ),
        f'"pem": "{begin}#{end}"': f"\n{body}\n".replace("\n", r"\n"),
        f"{begin}\n#\nand here it was cut": body[:100],
    }
    non_secrets = [f"{begin}\n...\n{end}", f"{begin}\n{'X' * 64}\n{end}"]
    non_secrets.append(f"It starts with {begin} and goes on until {end}.")

    def redact_secrets(text: str) -> str:
        return redact(text, find_secrets(text, MODEL, 28), "#")

    assert [
        redact_secrets(template.replace("#", key)) for template, key in keys.items()
    ] == list(keys)
    assert list(map(redact_secrets, non_secrets)) == non_secrets


def test_redacts_high_entropy_values_but_not_placeholders(spark):
    redactions = {
        'db_pwd = "vT9$q Lm#2"; next': 'db_pwd = "[REDACTED]"; next',
        "\U0001f600 my password is Xq7!zR2pW.": "\U0001f600 my password is [REDACTED].",
        "postgres://app:k8Zq2Wvx@db.example": "postgres://app:[REDACTED]@db.example",
        "Authorization: Bearer pQ4.zK9-wX2": "Authorization: Bearer [REDACTED]",
        "token=0123456789abcdef77 AKIAMADEUPFORTEST0": "token=[REDACTED] [REDACTED]",
        generate_text(1, 100_000)
        + " pwd=Zk3%wq9T": generate_text(1, 100_000)
        + " pwd=[REDACTED]",
    }
    non_secrets = [
        None,
        "",
        "password: changeme",
        "api_key=<YOUR_KEY>",
        "pwd=xxxxxxxxxxxxxxxx",
    ]
    non_secrets += [
        "secret: ${VAULT_ITEM}",
        "The token: zuwurale",
        "Xq7!zR2pW",
        *redactions.values(),
    ]
    rows = [(None, text) for text in [*redactions, *non_secrets, *non_secrets[:3]]]
    docs_df = with_conflicting_columns(documents(spark, rows), "secrets", "redacted")

    actual = as_dicts(scan_secrets(docs_df, ["zuwurale"]))

    assert len(actual) == len(rows)
    for row in actual:
        assert row["redacted"] == redactions.get(row["text"], row["text"])
        assert bool(row["secrets"]) == (row["text"] in redactions)


def test_frequent_words_ranks_prose_and_excludes_assigned_values(spark):
    rows = [(1, "a Rose is a rose, not iris"), *[(2, "pwd: zzkqv")] * 5, (3, None)]
    assert get_frequent_words(documents(spark, rows), limit=2) == ["rose", "iris"]


def test_secret_findings_match_regex_reference(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "TOKEN=",
        "api_Key': '",
        "ſecret=",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        " ",
        "\U0001f600",
    ]
    texts = [None, *("".join(rng.choices(fragments, k=25)) for _ in range(300))]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    report = to_sorted_tuples(queries.secret_findings(spark, str(tmp_path)))

    for (_, *counts, digest, spans), text in zip(report, texts, strict=True):
        expected_spans = ",".join(reference_spans(text or ""))
        assert counts == [
            expected_spans.count(kind) for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (
            ",".join(s for s in spans.split(",") if not s.startswith("password"))
            == expected_spans
        )

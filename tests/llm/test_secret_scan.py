import random
import re

import pytest

from fxloom.llm.secret_scan import BASE_RULES, LEDGER, REPORT_RULES, Rule, SecretScanner
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    Stopped,
    make_df,
    get_executed_plan,
    collect_sorted,
    session_settings,
)

# All credentials in this file are fake test data.
HEX = "0123456789abcdef"
ACCESS_KEY_PREFIX = "AKIA" + "X" * 14
HISTORY_SCHEMA = "path string, commit int, text string"
KEYS = ("path", "commit")

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def reference_findings(text: str | None, group: int = 1) -> list[tuple]:
    matches = (
        (kind, match, min_length)
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = (
        (kind, *match.span(group))
        for kind, match, min_length in matches
        if len(match[1]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


def findings(scanned_df) -> list[tuple]:
    return [
        (*keys, [tuple(span) for span in spans])
        for *keys, spans in collect_sorted(scanned_df)
    ]


def count_scanned_pairs(lake) -> int:
    return lake.read(LEDGER).selectExpr("sum(size(rules))").first()[0]


def test_findings_match_reference_regex_search(spark, lake, as_if_huge):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        " = ",
        '": "',
        "'",
        " ",
        "\n",
        "😀",
        HEX,
        HEX[:11],
        "f",
        ACCESS_KEY_PREFIX,
        "AKIA",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1_500)]
    texts += [
        f"token=password = {HEX}x",
        ACCESS_KEY_PREFIX[:-1],
        f"é{HEX} " * 20_000,
        *EDGE_CASE_TEXTS,
        *[f"secret:{HEX}"] * 300,
    ]
    scanned_df = SecretScanner(lake, BASE_RULES).scan(documents(spark, texts))
    assert findings(scanned_df) == [
        (n, reference_findings(text)) for n, text in enumerate(texts)
    ]


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, lake):
    history = [
        ("a", 1, HEX),
        ("a", 2, "clean"),
        ("b", 2, HEX),
        ("b", 2, HEX),
        (None, None, None),
        ("c", 2, ""),
    ]
    scanner = SecretScanner(lake, BASE_RULES)
    initial_findings = findings(
        scanner.scan(make_df(spark, history, HISTORY_SCHEMA), KEYS)
    )
    hex_spans = [("hex", 0, 16)]
    assert initial_findings == [
        (None, None, []),
        ("a", 1, hex_spans),
        ("a", 2, []),
        ("b", 2, hex_spans),
        ("b", 2, hex_spans),
        ("c", 2, []),
    ]
    assert count_scanned_pairs(lake) == 3 * 3

    assert findings(
        scanner.scan(make_df(spark, [("moved", 3, HEX)], HISTORY_SCHEMA), KEYS)
    ) == [("moved", 3, hex_spans)]
    assert scanner.ledger.version() == 1

    updated_scanner = SecretScanner(lake, [*BASE_RULES[:2], Rule("hex", "[0-9]{10}")])
    updated_findings = findings(
        updated_scanner.scan(
            make_df(spark, [*history[:2], ("d", 4, ACCESS_KEY_PREFIX)], HISTORY_SCHEMA),
            KEYS,
        )
    )
    assert updated_findings == [
        ("a", 1, [("hex", 0, 10)]),
        ("a", 2, []),
        ("d", 4, [("access", 0, 18)]),
    ]
    assert count_scanned_pairs(lake) == 3 * 3 + 2 + 3


@pytest.mark.parametrize("n_new", [1, 30])
def test_no_text_is_shuffled_whether_few_or_most_blobs_are_new(
    spark, lake, monkeypatch, n_new
):
    fully_scanned, partially_scanned, duplicates = (
        [f"{name} {n} {HEX} {ACCESS_KEY_PREFIX}" for n in range(3)]
        for name in ("done", "half", "copy")
    )
    SecretScanner(lake, BASE_RULES).scan(documents(spark, fully_scanned))
    SecretScanner(lake, BASE_RULES[:2]).scan(documents(spark, partially_scanned))
    texts = [
        *fully_scanned,
        *partially_scanned,
        partially_scanned[0],
        *duplicates * 5,
        *(f"new {n} {HEX}" for n in range(n_new)),
    ]
    rows = sorted([*enumerate(texts), (7, texts[7])])

    scanner = SecretScanner(lake, BASE_RULES)
    plans = []
    original_append = scanner.ledger.append
    monkeypatch.setattr(
        scanner.ledger,
        "append",
        lambda entries_df: (
            plans.append(get_executed_plan(entries_df)),
            original_append(entries_df),
        ),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert findings(scanner.scan(make_df(spark, rows, TEXTS_SCHEMA))) == [
            (n, reference_findings(text)) for n, text in rows
        ]
        plans.append(
            get_executed_plan(scanner.redact(make_df(spark, rows, TEXTS_SCHEMA)))
        )
    assert [re.findall(r"\w+Join\b", plan) for plan in plans] == [
        ["BroadcastHashJoin"]
    ] * 2
    assert count_scanned_pairs(lake) == 3 * len(set(texts))


def test_failed_scan_commits_no_ledger_entries(spark, lake, stop_at):
    scanner = SecretScanner(lake, BASE_RULES)
    docs_df = make_df(spark, [(1, HEX)], TEXTS_SCHEMA)
    stop_at(LEDGER.name)
    with pytest.raises(Stopped):
        scanner.scan(docs_df)
    assert (
        findings(scanner.scan(docs_df)) == [(1, [("hex", 0, 16)])]
        and count_scanned_pairs(lake) == 3
    )


def test_redacts_all_secret_types_and_preserves_other_text(spark, lake):
    expected_by_input = {
        f'😀 token = "{HEX}-{HEX}!" é': '😀 token = "[REDACTED]!" é',
        f"{ACCESS_KEY_PREFIX}{HEX} {HEX}": "[REDACTED] [REDACTED]",
        "a\n-----BEGIN RSA PRIVATE KEY-----\nTUFERS1VUA==\n-----END RSA PRIVATE KEY-----\nb": "a\n[REDACTED]\nb",
        f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}, ghp_{'x' * 36}.": "[REDACTED], [REDACTED].",
        "db://me:hunter2@host.example:80/": "db://me:[REDACTED]@host.example:80/",
        "token: short, http://host.example:80/@me": "token: short, http://host.example:80/@me",
        "": "",
        None: None,
    }
    docs_df = with_conflicting_columns(
        make_df(spark, list(enumerate(expected_by_input)), TEXTS_SCHEMA)
    )
    redacted_df = SecretScanner(lake).redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted(redacted_df, "doc_id", "text") == list(
        enumerate(expected_by_input.values())
    )


def test_reports_full_assignment_but_redacts_only_its_value(spark, lake):
    texts = [f"😀 Token = '{HEX}'", f"password = {HEX[:11]}"]
    docs_df = make_df(spark, list(enumerate(texts)), TEXTS_SCHEMA)
    assert collect_sorted(SecretScanner(lake).redact(docs_df)) == [
        (0, "😀 Token = '[REDACTED]'"),
        (1, texts[1]),
    ]
    report_df = SecretScanner(lake, REPORT_RULES).scan(docs_df)
    assert findings(report_df) == [(0, [("assign", 2, 27), ("hex", 11, 27)]), (1, [])]

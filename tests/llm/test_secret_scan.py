"""Tests for pattern-based and assignment-based secret detection. All credentials are fake."""

import hashlib
import re

import pytest

from quoteflow.llm import queries
from quoteflow.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns


def extract_secrets(text):
    return [(span.kind, text[span.start : span.end]) for span in find_secrets(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("API_KEY' : 'madeup", [("assign", "madeup")]),
        ("token=token: madeup", []),
        ("toKen = madeup", []),
        ("AKIA" + "X" * 16 + " AKIA" + "X" * 15, [("access", "AKIA" + "X" * 16)]),
        (f"secret={'a1' * 12} {'a' * 23}", [("assign", "a1" * 12), ("hex", "a1" * 12)]),
    ],
)
def test_detects_secrets_by_pattern(text, expected):
    assert extract_secrets(text) == expected


@pytest.mark.parametrize(
    "statement",
    [
        'dbPwd = "{}"',
        "export DB_PASS={}",
        'const passphrase: string = "{}";',
        'signingKey := "{}"',
        "'credentials' => '{}',",
        '{{"user": "me", "auth": "{}"}}',
        'settings["pwd"] = "{}"',
        "database:\n  pass: {}\n",
        "- name: DB_PASSWORD\n  value: {}",
        '<add key="SmtpPassword" value="{}"/>',
        "<password>{}</password>",
        '#define WIFI_PASS "{}"',
        'connect(host="db", pwd="{}")',
        'url = "Server=db;Pwd={};Pooling=true"',
        "login --pw={} --verbose",
        "login --verbose --password {} db",
        "ENV DB_PASSWORD {}",
        "ENV DB_PASS={}",
        'found = os.environ.get("DB_PWD", "{}")',
        "define('DB_PASSWORD', '{}');",
        'props.setProperty("db.password", "{}");',
        'source.setUser("me").setPassword("{}");',
        "db:\n  private_key: |\n    {}\n  user: me",
        "Don't share this: pwd = '{}'",
    ],
)
def test_detects_literals_across_assignment_syntaxes(statement):
    assert extract_secrets(statement.format("made!Up-42")) == [
        ("literal", "made!Up-42")
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a = "made!Up-42"\nb = a\nself.pwd = b', [("propagated", "made!Up-42")]),
        (
            'a = "made!"\npwd = a + "Up-42"',
            [("propagated", "made!"), ("literal", "Up-42")],
        ),
        ("A=made!Up-42\nDB_PASS=${A}", [("propagated", "made!Up-42")]),
        ('a = "made!Up-42"\npwd = f"{a}"', [("propagated", "made!Up-42")]),
        ('a = "made!Up-41"\na = "made!Up-42"\npwd = a', [("propagated", "made!Up-42")]),
        ('a = "made!Up-42"\nsource.set_password(a)', [("propagated", "made!Up-42")]),
        ('pwd = a\na = "made!Up-42"', []),
    ],
)
def test_detects_secrets_by_constant_propagation(text, expected):
    assert extract_secrets(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'pwd = os.environ["DB_PWD_2"]',
        "pwd = read_from_vault2()",
        'pwd = "${FROM_OUTSIDE}"',
        'pwd = "<your password>"',
        'pwd = "********"',
        'password_file = "/etc/app/pass.txt"',
        'greeting = "made!Up-42"',
        'tokenizer = "byte-level-50k"',
        'if pwd == "made!Up-42":',
        'rows.select("password", "user_name")',
        'pwd = os.getenv("DB_PWD", None)',
        "Pass --password instead, or call setPassword(String password).",
        "The mountain pass: beautiful, and steep.",
    ],
)
def test_benign_text_has_no_false_positives(text):
    assert extract_secrets(text) == []


def test_scans_pathological_inputs_in_linear_time():
    assignments = "".join(f"v{n + 1} = v{n} + v{n}\n" for n in range(5000))
    assert extract_secrets(f'v0 = "made!Up-42"\n{assignments}pwd = v5000') == [
        ("propagated", "made!Up-42")
    ]
    for fragment in ("a=", 'a="', "a:", "a", "<a>", 'a="""x', "a = ("):
        assert extract_secrets(fragment * 20_000) in ([], [("hex", "a" * 20_000)])
    for fragment in ("a=", " a: |\n", "setA(", 'get("a",', "--a "):
        assert extract_secrets(fragment * 20_000 + "(") == []


def test_reports_code_point_offsets_at_end_of_long_text(spark):
    prefix = f"🙂 {generate_text(50_000, 1)} pwd='"
    docs_df = make_documents_df(spark, [(1, f"{prefix}made!Up-42'")])
    (span,) = scan_secrets(docs_df).first().spans
    assert span[:4] == ("literal", len(prefix), len(prefix) + 10, "pwd")


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    text = f'x token = "{"a1" * 20}" y password: "made-up!42" z'
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, text, "aa", "web", len(text))])
    )
    redacted_df = redact_secrets(docs_df)
    expected = 'x token = "[REDACTED]" y password: "[REDACTED]" z'
    assert collect_rows(redacted_df) == [
        (1, expected, "aa", "web", len(expected), *collect_rows(docs_df)[0][5:])
    ]
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and scan_secrets(redacted_df).first().spans == []
    )


def test_handles_edge_case_and_empty_inputs(odd_docs, no_docs):
    for docs_df in (odd_docs, no_docs):
        assert_same_rows(redact_secrets(docs_df), docs_df)
        assert_same_rows(
            scan_secrets(docs_df), [(row[0], []) for row in collect_rows(docs_df)]
        )


def test_secret_spans_lists_full_matches_in_order(spark, tmp_path):
    # Each case is (synthetic text, match counts, regex spans, additional lexer spans).
    cases = [
        (None, (0, 0, 0), "", ""),
        ("password = short", (0, 0, 0), "", ""),
        ("🙂 API_KEY' : 'madeup'", (1, 0, 0), "assign:2:20", ""),
        (f"secret={'a1' * 12}", (1, 0, 1), "assign:0:31,hex:7:31", ""),
        (f"AKIA{'X' * 11}TOKEN=madeup", (1, 1, 0), "access:0:20,assign:15:27", ""),
        ('pwd = "token=madeup!"', (1, 0, 0), "assign:7:19", ",literal:7:20"),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(regex_spans.encode()).hexdigest(),
            regex_spans + lexer_spans,
        )
        for doc_id, (_, counts, regex_spans, lexer_spans) in enumerate(cases)
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)


def test_sample_digests_match_reference(spark, sample_dir, sample_docs):
    key_pattern = "(?i:password|passwd|secret|token|api_?key)"
    patterns = {
        "assign": (rf"{key_pattern}[\"']? *[:=] *[\"']?([\w+/.=-]+)", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    expected = []
    for doc in sample_docs:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, min_length)) in enumerate(patterns.items())
            for match in re.finditer(pattern, doc["text"], re.ASCII)
            if len(match[1]) >= min_length
        )
        serialized_spans = ",".join(span[2] for span in spans)
        counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized_spans))
    assert any(row[1] for row in expected)
    assert_same_rows(queries.secret_spans(spark, sample_dir), expected)

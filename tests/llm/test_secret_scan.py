"""Tests for secret detection by known patterns and compression novelty. All credentials are fake."""

import base64
import hashlib
import random
import re
import string
import textwrap
from pathlib import Path

import pyspark.ml
import pytest

from tallystar import Tables
from tallystar.llm.novelty import build_dictionary, learn_identifiers
from tallystar.llm.queries import secret_report
from tallystar.llm.secret_scan import NoveltyPolicy, find_secrets
from tests.comparing import sort_rows, collect_sorted
from tests.llm.by_hand import random_text

ASSIGNMENT_PATTERN = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)


def random_key(seed: int, length: int) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def random_base64_lines(seed: int, size: int) -> list[str]:
    return textwrap.wrap(
        base64.b64encode(random.Random(seed).randbytes(size)).decode(), 64
    )


def reference_known_secrets(doc_id, text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = (sum(span[1] == rank for span in spans) for rank in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
        0,
    )


def find_novel_secrets(documents, texts, policy=NoveltyPolicy()) -> list[list[str]]:
    rows = sorted(find_secrets(documents(*enumerate(texts)), policy).collect())
    return [
        [texts[n][s.start : s.end] for s in spans if s.kind == "novel"]
        for n, spans in rows
    ]


def test_sample_contains_only_known_patterns(spark, larger_folder):
    rows = collect_sorted(
        spark.read.parquet(f"{larger_folder}/documents.parquet"), "doc_id", "text"
    )
    expected = sort_rows(reference_known_secrets(*row) for row in rows)
    assert collect_sorted(secret_report(spark, larger_folder)) == expected
    assert any(row[1] for row in expected)


def test_known_patterns_match_reference_on_edge_cases(spark, documents):
    texts = [
        None,
        "",
        f"😀é Token' : \"{'ab12' * 6}\" APIKEY=abcde PassWd=abcdef",
        f"AKIA{'X' * 15} AKIA{'X' * 16} {'f' * 23} g{'0' * 24}G",
        "token=token: abcdefgh \u017fecret=abcdefgh to\u212aen=abcdefgh secret=\nabcdefgh",
        random_text(1, 100_000) + " api_key=" + "z" * 50_000,
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[3])]
    report_df = secret_report(
        spark, Tables.from_frames(spark, documents=documents(*rows))
    )
    assert collect_sorted(report_df) == sort_rows(
        reference_known_secrets(*row) for row in rows
    )


def test_detects_random_keys_near_sensitive_keywords(documents):
    keys = [random_key(seed, 20 + seed % 45) for seed in range(200)]
    templates = (
        "Authorization: Bearer {}",
        "client_credential('{}')",
        "the private key is {} now",
    )
    texts = [
        f"{random_text(n, n % 4 * 100)} {templates[n % 3].format(key)} {random_text(-n, n % 2 * 100)}"
        for n, key in enumerate(keys)
    ]
    detected = find_novel_secrets(documents, texts)
    assert sum(matches == [key] for matches, key in zip(detected, keys)) >= 196


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits + "!@#$%^&*",
    ],
    ids=["lower", "upper", "lower and digits", "punctuated"],
)
def test_detects_full_key_for_any_alphabet(documents, alphabet):
    keys = ["".join(random.Random(seed).choices(alphabet, k=32)) for seed in range(200)]
    detected = find_novel_secrets(
        documents, [f"Authorization: Bearer {key}" for key in keys]
    )
    assert sum(matches == [key] for matches, key in zip(detected, keys)) >= 190


def test_detects_key_in_url_query_string(documents):
    key = random_key(7, 24)
    text = f"signature={key}&response_content_disposition_and_other_optional_parameters"
    assert find_novel_secrets(documents, [text]) == [[key]]


def test_held_out_identifiers_have_low_false_positive_rate(documents):
    source = "".join(
        path.read_text() for path in Path(pyspark.ml.__file__).parent.glob("*.py")
    )
    identifiers = sorted(set(re.findall(r"\b[A-Za-z_]\w{15,}", source, re.ASCII)))
    detected = find_novel_secrets(
        documents, [f"auth = {name}()" for name in identifiers]
    )
    assert len(identifiers) > 500 and sum(map(bool, detected)) < 0.05 * len(identifiers)


def test_learned_dictionary_suppresses_corpus_identifiers(documents):
    code_df = documents(
        (1, "class QzvkXwjpfBqqh"), (2, "BQQH_QZVK = xwjpf(lone)"), (3, None)
    )
    assert learn_identifiers(code_df) == ["bqqh", "qzvk", "xwjpf"]
    texts = ["key = XwjpfQzvkBqqhXwjpf"]
    policy = NoveltyPolicy(dictionary=build_dictionary(learn_identifiers(code_df)))
    assert find_novel_secrets(documents, texts, policy) == [[]]


def test_detects_both_occurrences_of_repeated_key(documents):
    key = random_key(1, 32)
    assert find_novel_secrets(documents, [f"bearer {key} and again bearer {key}"]) == [
        [key, key]
    ]


def test_detects_multiple_distinct_keys_in_one_document(documents):
    key_lists = [
        [random_key(seed, 40) for seed in range(10)],
        random_base64_lines(1, 1200),
    ]
    texts = [
        "\n".join(f"Authorization: Bearer {key}" for key in keys) for keys in key_lists
    ]
    assert find_novel_secrets(documents, texts) == key_lists


def test_detects_first_line_of_private_key_body(documents):
    lines = random_base64_lines(2, 1200)
    (matches,) = find_novel_secrets(
        documents, ["\n".join(["-----BEGIN PRIVATE KEY-----", *lines])]
    )
    assert matches[:1] == lines[:1]


def test_keys_are_scored_against_entropy_of_their_own_alphabet(documents):
    random_bytes = random.Random(3).randbytes(80)
    upper_hex = random_bytes.hex().upper()
    keys = [
        upper_hex[:64],
        upper_hex,
        f"app_{upper_hex}",
        base64.b32encode(random_bytes).decode(),
    ]
    keys.append(random_key(3, 2000))
    assert find_novel_secrets(documents, [f"bearer {key}" for key in keys]) == [
        [key] for key in keys
    ]


def test_detects_every_jwt_segment(documents):
    header = base64.b64encode(b'{"alg":"HS256","typ":"JWT"}').decode()
    payload = base64.b64encode(b'{"sub":"made-up-user","iat":1700000000}').decode()
    signature = random_key(4, 43)
    texts = [
        f"Bearer {header}.{claims}.{signature}. Next" for claims in (payload, "e30")
    ]
    expected = [[header, payload, signature], [f"{header}.e30", signature]]
    assert find_novel_secrets(documents, texts) == expected


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    ", "\\n"])
def test_detects_entire_private_key_body(documents, line_break):
    bodies = [random_base64_lines(size, size) for size in range(1200, 1248)]
    headers = ([], ["Comment: made up for this test, and longer than the reach", ""])
    begin, end = (f"-----{marker} PRIVATE KEY-----" for marker in ("BEGIN", "END"))
    texts = [
        line_break.join([begin, *headers[n % 2], *body, end])
        for n, body in enumerate(bodies)
    ]
    for body, matches in zip(bodies, find_novel_secrets(documents, texts), strict=True):
        matched_text = " ".join(matches)
        assert all(line in matched_text for line in body) and matched_text.endswith(
            body[-1]
        )


def test_detects_all_keys_in_list_and_stops_at_its_end(documents):
    keys = [random_key(seed, 40) for seed in range(300)]
    yaml_list = "".join(f"  - {key}\n" for key in keys)
    text = f"credentials:\n{yaml_list}Done\n{'and so on ' * 5}the checksum is {random_key(300, 40)}"
    assert find_novel_secrets(documents, [text]) == [keys]


def test_ignores_identifiers_words_and_keys_without_context(documents):
    texts = [
        "auth = DefaultCredentialsProviderFactory()",
        "key: YOUR_ACCESS_TOKEN_V2_0123456789",
        "session a1B2a1B2a1B2a1B2a1B2a1B2a1B2a1B2",
        "class ZorblaxQuuxifierWidgets: pass\nkey = ZorblaxQuuxifierManager",
        "the secret Donaudampfschifffahrtsgesellschaft",
        f"the checksum is {random_key(2, 40)}",
        "key" * 100_000,
        f"password {'x' * 16} {'*' * 20} {'-' * 40} {'12' * 9}",
    ]
    assert find_novel_secrets(documents, texts) == [[]] * len(texts)


def test_empty_input_returns_no_rows(documents):
    assert not collect_sorted(find_secrets(documents()))

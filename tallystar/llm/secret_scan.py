"""Finding secrets: known shapes by pattern, and unknown ones by how badly they compress.

Every long string near a word like "credential" or "bearer" is compressed with its surroundings by
Zstandard, primed with a dictionary of identifiers (see ``novelty``). Names and words repeat the
dictionary or their surroundings, and cost far less than their own characters in another order do.
Keys of any alphabet cost as much, and are reported. The scan is one pass with no shuffle.

Documents have ``doc_id`` and ``text``. A null or empty text has no secrets, and long texts are
scanned whole. Every row gets its own result, whether its ``doc_id`` is null or repeated. No
documents give no rows. Other columns are ignored.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallystar.llm.novelty import (
    marginal_compressed_sizes,
    build_dictionary,
    normalize_identifiers,
    load_vocabulary_words,
)
from tallystar.llm.text import text_or_empty
from tallystar.llm.workers import map_texts

Span = tuple[str, int, int]

# Each known kind, its pattern, and how long the pattern's last group has to be.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            "(password|passwd|secret|token|api_?key)"
            r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}
NOVEL_KIND = "novel"

# Words that tend to stand shortly before a credential.
SENSITIVE_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "passphrase",
    "passwd",
    "password",
    "private",
    "pwd",
    "secret",
    "session",
    "signature",
    "token",
)

# Common pieces of identifiers and placeholders in code and configuration.
IDENTIFIER_WORDS = (
    "access",
    "account",
    "address",
    "admin",
    "application",
    "authorization",
    "bucket",
    "buffer",
    "cache",
    "certificate",
    "changeme",
    "client",
    "config",
    "connection",
    "content",
    "context",
    "create",
    "credentials",
    "database",
    "default",
    "development",
    "directory",
    "dummy",
    "encrypt",
    "endpoint",
    "environment",
    "example",
    "factory",
    "file",
    "function",
    "generate",
    "handler",
    "header",
    "here",
    "identifier",
    "insert",
    "instance",
    "internal",
    "localhost",
    "manager",
    "message",
    "name",
    "number",
    "object",
    "options",
    "parameter",
    "password",
    "path",
    "placeholder",
    "private",
    "process",
    "production",
    "provider",
    "public",
    "refresh",
    "replace",
    "request",
    "resource",
    "response",
    "sample",
    "secret",
    "server",
    "service",
    "session",
    "settings",
    "signature",
    "storage",
    "string",
    "system",
    "test",
    "timeout",
    "token",
    "update",
    "user",
    "value",
    "variable",
    "version",
    "your",
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
)

_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_!@#$%^&*~?-]+=*")
_UNPUNCTUATED_PATTERN = re.compile(r"[A-Za-z0-9+/_-]+=*")
# A line break, also as a string literal spells it, with the next line's indent.
_LINE_BREAK_PATTERN = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
# The header lines between the BEGIN line of an armored key and its body.
_ARMOR_HEADERS_PATTERN = re.compile(
    rf"(?: BLOCK)?-----(?:{_LINE_BREAK_PATTERN}[\w-]+: (?:(?!-----)[^\r\n\\])*)+"
)
# What goes on a candidate but may be too short to judge: a token's middle, or a block's last line.
_CONTINUATION_PATTERN = re.compile(
    r"\.[\w-]+(?=\.[\w-]{16})"
    rf"|{_LINE_BREAK_PATTERN}[A-Za-z0-9+/=]+(?=(?:{_LINE_BREAK_PATTERN}=\S{{4}})?(?:{_LINE_BREAK_PATTERN})?-----END)"
    rf"""|{_LINE_BREAK_PATTERN}(?:[A-Za-z0-9+/]{{2}}[A-Za-z0-9+/=]{{2}})+(?={_LINE_BREAK_PATTERN}|["']|\Z)""",
    re.ASCII,
)
_MIN_BLOCK_WIDTH = 60
_HEX_RUN_PATTERN = re.compile(r"[0-9a-f-]{16,}|[0-9A-F-]{16,}")
# Each class of characters, and how many of them the alphabet of a key has.
_CHAR_CLASS_SIZES = {
    re.compile("[a-z]"): 26,
    re.compile("[A-Z]"): 26,
    re.compile("[0-9]"): 10,
    re.compile("[+/_-]"): 2,
    re.compile("[!@#$%^&*~?]"): 10,
}
# Even a string that repeats one character adds about this many bytes.
_MIN_BYTES = 6
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class NoveltyPolicy:
    """What counts as an incompressible string in a sensitive context.

    A candidate starts within ``reach`` characters after a sensitive word, has ``shortest``
    characters or more, and is no mere number. It is compressed with the ``context`` characters on
    either side that belong to no candidate. It is reported if it adds ``least_share`` of the bytes
    that its characters add when shuffled, and of those that a random string of its alphabet needs.
    One with punctuation that falls short is tried again part by part.

    The ``dictionary`` comes from ``dictionary_of``, for code best with ``learn_identifiers``. The
    default holds the ``IDENTIFIERS`` and the words of a many-language vocabulary.

    Each candidate renews the reach, so a dotted token, a wrapped block or a list is followed to its
    end. A short segment or last line is reported with the candidate before it.
    """

    sensitive_words: Sequence[str] = SENSITIVE_WORDS
    dictionary: str | None = None
    reach: int = 40
    shortest: int = 16
    context: int = 1024
    least_share: float = 0.8


def find_secrets(
    documents: DataFrame, policy: NoveltyPolicy = NoveltyPolicy()
) -> DataFrame:
    """``doc_id`` and ``secrets``: each one's ``kind``, ``start`` and exclusive ``end``.

    Places are code points, in order of start and then of kind. A known kind spans its whole match,
    and its matches are leftmost and do not overlap. ``novel`` is added where no known kind covers
    the string already.
    """
    if policy.dictionary is None:
        policy = replace(
            policy,
            dictionary=build_dictionary([*IDENTIFIER_WORDS, *load_vocabulary_words()]),
        )
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    return map_texts(texts, partial(_scan_batch, policy), schema)


def _scan_batch(policy: NoveltyPolicy, batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [_scan_text(text, policy) for text in batch["text"].to_pylist()]
    secrets = pa.array(found, pa.list_(_SPAN_TYPE))
    return pa.record_batch({"doc_id": batch["doc_id"], "secrets": secrets})


def _scan_text(text: str, policy: NoveltyPolicy) -> list[Span]:
    known = [
        (kind, *match.span())
        for kind, (pattern, shortest) in KNOWN_SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= shortest
    ]
    candidates = list(_find_candidates(text, policy))
    rest, places = _strip_candidates(text, candidates)
    spans, covered_to = [], 0
    for kind, start, end in sorted([*known, *candidates], key=lambda span: span[1]):
        if kind != NOVEL_KIND:
            spans.append((kind, start, end))
        elif end > covered_to:
            around = rest[
                max(places[start] - policy.context, 0) : places[start] + policy.context
            ]
            for part in _find_random_spans(
                text, start, end, normalize_identifiers(around), policy
            ):
                spans.append(
                    (kind, part[0], _find_continuation_end(text, *part, policy))
                )
        covered_to = max(covered_to, spans[-1][2] if spans else 0)
    return sorted(spans, key=lambda span: (span[1], span[0] == NOVEL_KIND))


def _strip_candidates(text: str, candidates: list[Span]) -> tuple[str, dict[int, int]]:
    """The text without its candidates, which would hide each other, and where each start falls."""
    starts = [start for _, start, _ in candidates]
    ends = [end for _, _, end in candidates]
    between = [text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])]
    return "".join(between), dict(zip(starts, accumulate(map(len, between))))


def _find_random_spans(
    text: str, start: int, end: int, around: str, policy: NoveltyPolicy
) -> list[tuple[int, int]]:
    if _is_random(text[start:end], around, policy):
        return [(start, end)]
    runs = _UNPUNCTUATED_PATTERN.finditer(text, start, end)
    shorter = (
        run
        for run in runs
        if _is_candidate(run[0], policy) and run.span() != (start, end)
    )
    return [run.span() for run in shorter if _is_random(run[0], around, policy)]


def _is_random(candidate: str, around: str, policy: NoveltyPolicy) -> bool:
    """Its other occurrences are left out, or a key pasted twice would hide itself."""
    letters = normalize_identifiers(candidate)
    shuffled = "".join(random.Random(letters).sample(letters, len(letters)))
    added, control = marginal_compressed_sizes(
        policy.dictionary, around.replace(letters, ""), letters, shuffled
    )
    return added >= policy.least_share * max(
        control, _MIN_BYTES + _entropy_bytes(candidate)
    )


def _entropy_bytes(candidate: str) -> float:
    """The bytes of a random string of this length and alphabet. Hex may follow a prefix."""
    alphabet = sum(
        size for pattern, size in _CHAR_CLASS_SIZES.items() if pattern.search(candidate)
    )
    hex_digits = sum(map(len, _HEX_RUN_PATTERN.findall(candidate)))
    return (4 * hex_digits + math.log2(alphabet) * (len(candidate) - hex_digits)) / 8


def _find_candidates(text: str, policy: NoveltyPolicy) -> Iterator[Span]:
    """One walk along the text, which skips ahead to each sensitive word."""
    match = _CANDIDATE_PATTERN.search(text)
    reach_to = 0
    for word in _compile_sensitive_pattern(tuple(policy.sensitive_words)).finditer(
        text
    ):
        if match and match.end() <= word.end():
            match = _CANDIDATE_PATTERN.search(text, word.end())
        reach_from = (_ARMOR_HEADERS_PATTERN.match(text, word.end()) or word).end()
        reach_to = max(reach_to, reach_from + policy.reach)
        while match and match.start() <= reach_to:
            if _is_candidate(match[0], policy):
                yield NOVEL_KIND, *match.span()
                reach_to = max(reach_to, match.end() + policy.reach)
            match = _CANDIDATE_PATTERN.search(text, match.end())


def _is_candidate(run: str, policy: NoveltyPolicy) -> bool:
    """Times and serial numbers do not compress either, so a candidate needs a letter."""
    return len(run) >= policy.shortest and any(map(str.isalpha, run))


def _find_continuation_end(
    text: str, start: int, end: int, policy: NoveltyPolicy
) -> int:
    """Where a reported string ends, with any remainder that is no candidate of its own."""
    may_go_on = text.startswith(".", end) or end - start >= _MIN_BLOCK_WIDTH
    remainder = may_go_on and _CONTINUATION_PATTERN.match(text, end)
    if not remainder or any(
        _is_candidate(run, policy) for run in _CANDIDATE_PATTERN.findall(remainder[0])
    ):
        return end
    return remainder.end()


@lru_cache(maxsize=4)
def _compile_sensitive_pattern(words: tuple[str, ...]) -> re.Pattern:
    return re.compile(
        "|".join(map(re.escape, words)) or "(?!)", re.ASCII | re.IGNORECASE
    )

"""Regex rules that the secret scanner uses to detect credential parts."""

import sys
from typing import NamedTuple

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialRule(NamedTuple):
    """Detection rule for one kind of credential part.

    Matches are leftmost and non-overlapping, and the reported span covers the full match. The pattern must behave
    the same in Python and RE2, so it cannot use lookarounds. The value is the last capture group, or the full
    match if there is none. A match is discarded unless its value is within the length limits and has at least
    ``min_entropy`` bits per character. Matches of weak rules are too common to be reported on their own.
    """

    kind: str
    role: str
    pattern: str
    is_weak: bool = False
    min_length: int = 1
    max_length: int = sys.maxsize
    min_entropy: float = 0.0


def _build_assignment_pattern(
    key_pattern: str, value_pattern: str = "[A-Za-z0-9+/_.=-]+"
) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""


# Generic patterns: a long value assigned to a sensitive key, a cloud access key id, a long hex string.
GENERIC_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        _build_assignment_pattern("password|passwd|secret|token|api_?key"),
        min_length=12,
    ),
    CredentialRule("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    CredentialRule("hex", SECRET, "[0-9a-f]{16,}"),
)

# Known secret formats, reported regardless of context.
FORMAT_RULES = (
    CredentialRule("private_key", SECRET, "-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    CredentialRule(
        "prefixed_token",
        SECRET,
        r"\b(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}",
    ),
    CredentialRule(
        "url_password", SECRET, "://[A-Za-z0-9_.%-]+:([A-Za-z0-9_.%!*+=-]+)@"
    ),
)

# Low-confidence patterns, reported only when linked to a complementary part.
WEAK_RULES = (
    CredentialRule(
        "account",
        IDENTIFIER,
        _build_assignment_pattern(
            "user_?(?:name|id)?|login|client_?id|app_?id|account_?(?:name|id|sid)",
            "[A-Za-z0-9@_.-]+",
        ),
        is_weak=True,
    ),
    CredentialRule(
        "short_secret",
        SECRET,
        _build_assignment_pattern("password|passwd|pwd|secret|token|api_?key"),
        is_weak=True,
        min_length=4,
        max_length=11,
    ),
    CredentialRule(
        "opaque",
        SECRET,
        "[A-Za-z0-9+/]{32,}={0,2}",
        is_weak=True,
        max_length=128,
        min_entropy=4.2,
    ),
    CredentialRule(
        "url",
        ENDPOINT,
        r"\b(?:https?|s?ftp|ssh|s3|amqps?|rediss?|mysql|postgres(?:ql)?|mongodb(?:\+srv)?)://[A-Za-z0-9_.:@%/-]+",
        is_weak=True,
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        _build_assignment_pattern("host(?:name)?|server|endpoint", "[A-Za-z0-9_.:/-]+"),
        is_weak=True,
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES + WEAK_RULES

# A scope ends at a blank line, at a "---" line or before a "[section]" header.
SCOPE_BREAK_PATTERN = r"\n[ \t\r]*(?=\n|---|\[[\w .-]+\][ \t\r]*\n)"

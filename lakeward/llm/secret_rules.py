"""Regex rules for secret detection."""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass, replace


@dataclass(frozen=True)
class Rule:
    """A secret detection rule based on the leftmost, non-overlapping matches of a Java regex.

    ``group`` is the capture group holding the secret, and must end where the match ends. Secrets
    shorter than ``min_length`` are ignored. The pattern must not match the empty string.
    A finding spans only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever a field affecting the rule's findings changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Generic secrets: values assigned to sensitive names, access key IDs and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("web_token", r"eyJh(?<![\w-]eyJh)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=4),
    Rule("github_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

# Reports cover the whole assignment, whereas redaction leaves the variable name in the text.
REPORT_RULES = (
    *(replace(rule, whole_match=True) for rule in BASE_RULES),
    *FORMAT_RULES,
)

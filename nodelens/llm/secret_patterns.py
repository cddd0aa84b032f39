"""Regex patterns and heuristics for detecting credentials in text."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

MIN_BITS_PER_CHARACTER = 2.75
# Substrings that mark a value as a placeholder rather than a real credential.
PLACEHOLDER_WORDS = (
    "changeme",
    "dummy",
    "example",
    "placeholder",
    "redacted",
    "sample",
    "xxxx",
    "your",
)


@dataclass(frozen=True)
class Pattern:
    """A credential pattern. The value is the last capture group of ``expression``, or the full match if it has none.

    The expression must be compatible with both ``re`` and RE2. A match is accepted if ``condition`` matches
    the start of its value; rejected matches still consume their text.
    """

    kind: str
    expression: str
    condition: str = ""

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of accepted, leftmost non-overlapping matches."""
        for match in re.finditer(self.expression, text, re.ASCII):
            if re.match(self.condition, match[match.re.groups]):
                yield match.span()

    def value_span(self, text: str, match_start: int) -> tuple[int, int]:
        """Return the start and end offsets of the value for the match at ``match_start``."""
        match = re.compile(self.expression, re.ASCII).match(text, match_start)
        return match.span(match.re.groups)


# Matches of these patterns are always reported.
BASE_PATTERNS = (
    Pattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        ".{6}",
    ),
    Pattern("access", r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", r"[0-9a-f]{24,}"),
)
# Common in documentation and test fixtures, so reported only if the corpus scan classifies them as live.
WIDER_PATTERNS = (
    Pattern(
        "prefixed",
        r"\b(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    Pattern("bearer", r"\bBearer +([A-Za-z0-9+/_.=-]{16,})"),
    Pattern("url_password", r"://[^\s/:@]+:([^\s/@]{6,})@"),
    Pattern(
        "private_key", r"PRIVATE KEY-----\r?\n([A-Za-z0-9+/=\r\n]{63,}[A-Za-z0-9+/=])"
    ),
    Pattern("opaque", r"[A-Za-z0-9+_]{32,}", r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"),
)
PATTERNS = BASE_PATTERNS + WIDER_PATTERNS
ANY_PATTERN = "|".join(pattern.expression for pattern in PATTERNS)


def looks_generated(value: str) -> bool:
    """Return whether a value has high Shannon entropy and contains no placeholder words."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= MIN_BITS_PER_CHARACTER and not any(
        word in value.lower() for word in PLACEHOLDER_WORDS
    )

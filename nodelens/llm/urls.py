"""The parts of a URL, and allow and block rules on them, in built-in functions only."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"
# Widely used public suffixes of more than one label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)


@dataclass(frozen=True)
class UrlRule:
    """Gives its ``verdict`` to the URLs at ``host`` or any subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}.")

    @property
    def name(self) -> str:
        """Host and path in a row."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else, and for null, empty."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty for null and without ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The ``name`` and ``verdict`` of the fitting rule with the longest name, or null. Ties go to the earlier."""
    fitting = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*fitting, lit(None).cast("struct<name: string, verdict: string>"))


def extract_domain_and_suffix(
    host: Column, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> tuple[Column, Column]:
    """A host's registered domain and public suffix, leaving aside user, port and a final dot.

    The suffix is the longest of ``compound_suffixes`` that fits, or else the last label. An IP address is
    its own domain, with the empty suffix.
    """
    name = regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")
    domain = substring_index(name, ".", -2)
    suffix = substring_index(name, ".", -1)
    for labels in sorted({known.count(".") + 1 for known in compound_suffixes}):
        ending = substring_index(name, ".", -labels)
        fits = ending.isin(
            [known for known in compound_suffixes if known.count(".") + 1 == labels]
        )
        domain = when(fits, substring_index(name, ".", -labels - 1)).otherwise(domain)
        suffix = when(fits, ending).otherwise(suffix)
    is_address = name.rlike(r"^(\[.*\]|[\d.]+)\z")
    return when(is_address, name).otherwise(domain), when(is_address, "").otherwise(
        suffix
    )

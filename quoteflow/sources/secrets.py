"""Credential redaction for logs."""

import re
from collections.abc import Mapping

REDACTED = "***"

_SECRET_PATTERN = re.compile(
    r"passw|pwd|secret|token|credential|jaas|(private|access|api|store).?key",
    re.IGNORECASE,
)
_USER_INFO_PATTERN = re.compile(r"[:/][^/@\s]+@")


def redact(options: Mapping[str, str]) -> dict[str, str]:
    """Return a copy of the connector options that is safe to log.

    A value is fully redacted if its key looks sensitive or it embeds a secret, as URLs can.
    """
    return {
        key: (
            REDACTED
            if _SECRET_PATTERN.search(f"{key} {value}")
            or _USER_INFO_PATTERN.search(str(value))
            else value
        )
        for key, value in options.items()
    }


def scrub(text: str, options: Mapping[str, str]) -> str:
    """Mask any option values in ``text`` that ``redact`` considers sensitive."""
    for key, safe_value in redact(options).items():
        if safe_value == REDACTED and options[key]:
            text = text.replace(str(options[key]), REDACTED)
    return text

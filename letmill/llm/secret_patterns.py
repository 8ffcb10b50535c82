"""Regex-based secret detection."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps each kind to (regex, minimum secret length). The secret is the last capture group, or else the whole match.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
}


class Finding(NamedTuple):
    """A match from `start` to `end`, in code points. The secret itself runs from `secret_start` to `end`."""

    kind: str
    start: int
    end: int
    secret_start: int


def scan_text(text: str) -> list[Finding]:
    """Return each pattern's leftmost non-overlapping matches, excluding secrets below the minimum length."""
    findings = []
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if match.end() - match.start(match.re.groups) >= min_length:
                findings.append(
                    Finding(
                        kind, match.start(), match.end(), match.start(match.re.groups)
                    )
                )
    return findings


def scan_texts(texts: pa.Array) -> list[list[Finding]]:
    """Return the findings for each text. One pass of Arrow's linear-time regex engine filters out most texts first."""
    findings = [[] for _ in range(len(texts))]
    is_candidate = pc.match_substring_regex(
        texts, "|".join(pattern for pattern, _ in PATTERNS.values())
    )
    for i in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)):
        findings[i] = scan_text(texts[i].as_py())
    return findings

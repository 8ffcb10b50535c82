"""Derive rental availability and amenities from listing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import ifnull, lit, lower, regexp_like, when

from letmill.functions.text import has_text, trimmed

AVAILABLE = "available"
RENTED = "rented"

# Lowercase status phrases that sites use for unavailable listings.
RENTED_PHRASES = (
    "verhuurd",
    "onder optie",
    "onder bod",
    "verhuurd onder voorbehoud",
    "recently rented",
)

# Case-sensitive marker used by sites that sort rented listings last.
RENTED_MARKER = "Verhuurd"


def means_rented(wording: Column | str) -> Column:
    """Check whether the raw status text matches one of `RENTED_PHRASES`; false for null."""
    return ifnull(lower(trimmed(wording)).isin(*RENTED_PHRASES), lit(False))


def means_available(wording: Column | str) -> Column:
    """Check whether a listing is available. An unknown or missing status is treated as available."""
    return ~means_rented(wording)


def is_let_marker(wording: Column | str) -> Column:
    """Check whether the trimmed status text equals `RENTED_MARKER`; false for null."""
    return trimmed(wording).eqNullSafe(RENTED_MARKER)


def normalize_status(wording: Column | str) -> Column:
    """Map a status to `rented` or `available`. Use on raw site text only: `rented` itself maps to `available`."""
    return when(means_rented(wording), RENTED).otherwise(AVAILABLE)


def parking_flag(text: Column | str) -> Column:
    """Return 1 if the parking text is non-blank, regardless of its content, else 0."""
    return has_text(text).cast("int")


def furnished_state(text: Column | str) -> Column:
    """Return `furnished` if a word starts with `gemeubileerd`, else null. Excludes `ongemeubileerd` (unfurnished)."""
    return when(
        regexp_like(text, lit(r"(?i)gemeubileerd(?<![\p{L}\p{Nd}_]gemeubileerd)")),
        "furnished",
    )

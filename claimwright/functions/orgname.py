"""Facility-name matching: reduce registry names and incoming names to their
core words so the closest registry name can be chosen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwright.functions.text import collapse_ws

# Legal suffixes; a name is cut from the first of these whole words
LEGAL_SUFFIXES = ("DBA", "INC", "LLC", "CO", "CORP", "CORPORATION")
# Affiliation phrases; a name is cut from the first of these
AFFILIATION_PHRASES = ("A CAMPUS OF", "A COMPANY OF")
# Generic facility words, deleted in this order (each plural first)
STOP_PHRASES = ("COMMUNITY HOSPITAL", "CENTER", "CTR", "MEDICAL", "MEDICAL CENTER", "REGIONAL CENTER",
                "HOSPITAL COMPANY", "HOSPITAL CENTER", "COMMUNITY", "HSP", "HEALTH CENTER", "HEALTH CTR")

_CUT = r"(?:\b(?:" + "|".join(LEGAL_SUFFIXES) + r")\b|\b(?:" + "|".join(AFFILIATION_PHRASES) + r")\b).*$"


def organization_core(name: Column) -> Column:
    """Upper-case, punctuation other than ``&`` to spaces, cut at the first
    legal suffix or affiliation phrase, trimmed."""
    cleaned = collapse_ws(F.regexp_replace(F.upper(name), r"[^\p{L}\p{N} &]", " "))
    return F.trim(F.regexp_replace(cleaned, _CUT, ""))


def strip_stop_phrases(name: Column) -> Column:
    """Delete the stop phrases as substrings, in list order, then collapse spaces."""
    out = name
    for p in STOP_PHRASES:
        out = F.replace(out, F.lit(p + "S"), F.lit(""))
        out = F.replace(out, F.lit(p), F.lit(""))
    return collapse_ws(out)


def incoming_facility(facility: Column) -> Column:
    """Incoming name: pieces between ``_`` longer than 3 characters, joined by spaces, upper-cased."""
    return F.upper(F.array_join(F.filter(F.split(facility, "_"), lambda x: F.length(x) > 3), " "))


def token_score(candidate: Column, incoming: Column) -> Column:
    """Number of the candidate's words that occur inside the incoming name."""
    words = F.filter(F.split(candidate, " "), lambda w: w != "")
    return F.coalesce(F.size(F.filter(words, lambda w: F.instr(incoming, w) > 0)), F.lit(0))


def longest_stop_phrase(incoming: Column) -> Column:
    """The longest stop phrase inside the incoming name (list order breaks ties), or NULL."""
    ordered = sorted(range(len(STOP_PHRASES)), key=lambda i: (-len(STOP_PHRASES[i]), i))
    return F.coalesce(*[F.when(incoming.contains(STOP_PHRASES[i]), F.lit(STOP_PHRASES[i])) for i in ordered])

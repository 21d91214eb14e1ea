"""Detect SPDX tags and licence notices with a single Aho-Corasick pass over each text.

Texts and phrases are first normalized to lower-case words, so matching ignores case, punctuation,
comment markers and line breaks within a notice.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tallytree.llm import corpus
from tallytree.llm.licence_expressions import (
    MalformedExpression,
    LicenceCategory,
    evaluate,
    to_postfix,
)

# Licence families by category. Each family is the SPDX identifier prefix shared by its versions.
LICENCE_FAMILIES = {
    LicenceCategory.PUBLIC_DOMAIN: ("0bsd", "cc0", "public-domain", "unlicense"),
    LicenceCategory.PERMISSIVE: (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "psf",
        "zlib",
    ),
    LicenceCategory.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    LicenceCategory.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    LicenceCategory.RESTRICTED: (
        "busl",
        "cc-by-nc",
        "cc-by-nc-nd",
        "cc-by-nc-sa",
        "cc-by-nd",
        "sspl",
    ),
    LicenceCategory.PROPRIETARY: ("all-rights-reserved",),
}
# Maps each notice phrase to its licence family.
NOTICE_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "apache licence": "apache",
    "apache license": "apache",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public licence": "gpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mit licence": "mit",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
SPDX_TAG = "spdx license identifier"
# Probability that a single match is a real declaration of the text's licence.
TAG_CONFIDENCE, NOTICE_CONFIDENCE = 0.95, 0.7

_CATEGORY_BY_FAMILY = {
    family: category
    for category, families in LICENCE_FAMILIES.items()
    for family in families
}
# Lower-cases A-Z and replaces every non-alphanumeric ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_TAG_VALUE_PATTERN = re.compile(rb"""[ \t:="']*([^\r\n]*)""")

_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)
_TAG_TYPE = pa.struct(
    {"word": pa.int64(), "postfix": pa.list_(pa.string()), "terms": pa.string()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(_NOTICE_TYPE),
        "tags": pa.list_(_TAG_TYPE),
        "licences": pa.list_(pa.string()),
        "terms": pa.string(),
        "confidence": pa.float64(),
    }
)


def scan_licences(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Add licence detection columns for each full text; ``notices`` maps phrases to labels.

    ``n_words``     the number of runs of ASCII letters, digits and non-ASCII characters
    ``notices``     every phrase match, including nested ones, with its 0-based start ``word``
    ``tags``        every SPDX tag: its expression in ``postfix`` (null if malformed) and ``terms``
    ``licences``    the notice labels and the tags' licence families, deduplicated and sorted
    ``terms``       the most restrictive category of the tags, or of the notices if no tag is valid
    ``confidence``  0 if nothing was found, approaching 1 with more matches

    A null or empty text has no words, no matches and null ``terms``. Rows are scanned
    independently, so ids, duplicate rows and other columns have no effect. Empty input gives an
    empty result.
    """
    notices = dict(notices)
    return corpus.with_arrow_columns(
        docs, corpus.text_bytes(), lambda: _PhraseScanner(notices).scan, _RESULT_SCHEMA
    )


def get_licence_family(identifier: str) -> str:
    """Return the longest family that prefixes a lower-case SPDX identifier, or ``other``."""
    name = identifier.rstrip("+") + "-"
    return max(
        (family for family in _CATEGORY_BY_FAMILY if name.startswith(family + "-")),
        key=len,
        default="other",
    )


def terms_of(identifier: str) -> LicenceCategory:
    """Return the category of a licence family or SPDX identifier."""
    return _CATEGORY_BY_FAMILY.get(
        get_licence_family(identifier), LicenceCategory.UNKNOWN
    )


class _Match(NamedTuple):
    word: int
    phrase: str
    label: str | None

    @property
    def end(self) -> int:
        return self.word + self.phrase.count(" ") + 1


class _PhraseScanner:
    """Aho-Corasick phrase matcher. Phrases are padded with spaces to match only whole words."""

    def __init__(self, notices: dict[str, str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in (notices | {SPDX_TAG: None}).items():
            words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
            self._automaton.add_word(
                _join_with_padding(words),
                (len(words), b" ".join(words).decode(), label),
            )
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [self._row(text) for text in texts.to_pylist()], _RESULT_SCHEMA
        )

    def _row(self, text: bytes) -> dict:
        words = text.translate(_NORMALIZATION_TABLE).split()
        matches = self._matches(_join_with_padding(words))
        notices = [match for match in matches if match.label is not None]
        tags, evaluations = _parse_spdx_tags(
            text, [match for match in matches if match.label is None]
        )
        tag_families = {
            get_licence_family(name)
            for result in evaluations
            for name in result.identifiers
        }
        top_level_notices = _drop_nested_notices(notices)
        categories = [result.terms for result in evaluations] or _get_notice_categories(
            top_level_notices
        )
        false_positive_prob = (1 - TAG_CONFIDENCE) ** len(evaluations)
        false_positive_prob *= (1 - NOTICE_CONFIDENCE) ** len(top_level_notices)
        return {
            "n_words": len(words),
            "notices": notices,
            "tags": tags,
            "licences": sorted(tag_families | {notice.label for notice in notices}),
            "terms": max(categories).name.lower() if categories else None,
            "confidence": 1 - false_positive_prob,
        }

    def _matches(self, padded_text: str) -> list[_Match]:
        """Return all matches sorted by start word, then longest first."""
        matches, pos, word_count = [], 0, 0
        for end, (length, phrase, label) in self._automaton.iter(padded_text):
            word_count += padded_text.count(" ", pos, end)
            pos = end
            matches.append(_Match(word_count - length, phrase, label))
        return sorted(matches, key=lambda match: (match.word, -match.end))


def _join_with_padding(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _parse_spdx_tags(text: bytes, matches: list[_Match]) -> tuple[list[tuple], list]:
    """Return one row per SPDX tag, and the evaluations of the well-formed tags."""
    if not matches:
        return [], []
    spans = [
        word.span()
        for word in re.finditer(rb"[^ ]+", text.translate(_NORMALIZATION_TABLE))
    ]
    end_offsets = [spans[match.word][0] for match in matches[1:]] + [len(text)]
    rows, evaluations = [], []
    for match, end_offset in zip(matches, end_offsets):
        line = _TAG_VALUE_PATTERN.match(text, spans[match.end - 1][1], end_offset)[1]
        try:
            postfix = to_postfix(line.lower().decode("latin-1"))
            evaluations.append(evaluate(postfix, terms_of))
            rows.append((match.word, postfix, evaluations[-1].terms.name.lower()))
        except MalformedExpression:
            rows.append((match.word, None, None))
    return rows, evaluations


def _drop_nested_notices(notices: list[_Match]) -> list[_Match]:
    """Drop notices contained in a longer one, such as "CC BY" within "CC BY-NC"."""
    top_level = []
    for notice in notices:
        if not top_level or notice.end > top_level[-1].end:
            top_level.append(notice)
    return top_level


def _get_notice_categories(notices: list[_Match]) -> list[LicenceCategory]:
    """Return the notices' categories, ignoring proprietary ones if any other is present.

    "All rights reserved" often precedes a licence grant, in which case the grant takes precedence.
    """
    categories = [terms_of(notice.label) for notice in notices]
    return [
        category for category in categories if category != LicenceCategory.PROPRIETARY
    ] or categories

"""Sentence patterns for licence notices, and the rules that map them to licence identifiers.

Patterns are matched against normalised text: lowercase words and version numbers separated by
single spaces, with "licence" rewritten as "license" and "v2" or "v. 2" as "version 2".
"""

from __future__ import annotations

_LICENSED_UNDER = (
    r"(?:under|license identifier|license) (?:the terms of |either |the |an? ){0,3}"
)
_GNU_NAMES = {
    "AGPL": "(?:gnu affero general public license|agpl)",
    "LGPL": "(?:gnu (?:lesser|library) general public license|lgpl)",
    "GPL": "(?:gnu general public license|gpl)",
}
_GNU_VERSIONS = ("AGPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "GPL-2.0", "GPL-3.0")
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_VARIANTS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    return "(?:version )?" + version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?")


def _gnu_pattern(license_id: str) -> str:
    name, version = license_id.split("-")
    publisher = "(?:as published by the free software foundation )?(?:either )?"
    return f"{_GNU_NAMES[name]} {publisher}{_version_pattern(version)}"


def _cc_pattern(variant: str, version: str) -> str:
    terms = " ".join(_CC_TERMS[term] for term in variant.split("-"))
    return f"(?:cc|creative commons) {terms} (?:license )?{_version_pattern(version)}"


# Patterns for sentences that name a licence explicitly, keyed by SPDX identifier.
_LICENSE_NAME_PATTERNS = {
    "Apache-2.0": f"apache (?:software )?(?:license )?{_version_pattern('2.0')}",
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd license",
    "BSD-3-Clause": "bsd 3 clause|3 clause bsd|(?:new|modified) bsd license",
    "CC0-1.0": "cc0 (?:1\\.0|license|public domain)|under cc0|creative commons zero",
    "ISC": f"{_LICENSED_UNDER}isc|isc license",
    "MIT": f"{_LICENSED_UNDER}mit|mit licensed?",
    "MPL-2.0": f"(?:mozilla public license|mpl) {_version_pattern('2.0')}",
    "Unlicense": f"{_LICENSED_UNDER}unlicense|this is free and unencumbered software",
    **{license_id: _gnu_pattern(license_id) for license_id in _GNU_VERSIONS},
    **{
        f"CC-{variant}-{version}": _cc_pattern(variant, version)
        for variant in _CC_VARIANTS
        for version in _CC_VERSIONS
    },
}

# Patterns keyed by sentence ID. Clause patterns use the wording of the licence texts.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c |copyright )?\d{4}",
    "rights-reserved": "all rights reserved",
    "denial": "(?:not|never|no longer) (?:licensed|released|distributed|available) under",
    "grant": "licensed under|(?:released|distributed|available) under (?:\\S+ ){0,8}license",
    "later-version": r"any later version|[\d.]+ or later",
    "public-domain": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "this permission notice shall be included in all copies",
    "isc-grant": "distribute this software for any purpose with or without fee is hereby granted",
    "isc-notice": "this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "to endorse or promote products derived from this software",
    "as-is": r"software is provided (?:\S+ ){0,12}as is",
    **_LICENSE_NAME_PATTERNS,
}

# Prefilter: every sentence above contains one of these when lowercased. Others are skipped.
KEYWORDS = (
    "©",
    "apache",
    "bsd",
    "cc by",
    "cc-by",
    "cc0",
    "commons",
    "copyright",
    "domain",
    "gpl",
    "later",
    "licen",
    "mpl 2",
    "mpl v",
    "mpl-2",
    "permission",
    "redistribution",
    "reserved",
    "software",
    "under",
)

# Pairs of licence ID and the sentence ID sequence that identifies it; "?" marks an optional ID.
# Rules apply in order and consume their matches, so longer forms take precedence over shorter ones.
RULES = (
    (
        "BSD-4-Clause",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement as-is?",
    ),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorsement as-is?"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary as-is?"),
    ("MIT", "mit-grant mit-notice as-is?"),
    ("MIT-0", "mit-grant as-is"),
    ("ISC", "isc-grant isc-notice as-is?"),
    ("0BSD", "isc-grant as-is"),
    ("Unlicense", "Unlicense public-domain"),
    *(
        (f"{license_id}-or-later", f"grant? {license_id} later-version")
        for license_id in _GNU_VERSIONS
    ),
    *((license_id, f"grant? {license_id}") for license_id in _LICENSE_NAME_PATTERNS),
    ("LicenseRef-Public-Domain", "public-domain"),
)

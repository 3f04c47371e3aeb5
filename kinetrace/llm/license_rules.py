"""Rule definitions for the licence scanner: text normalization, sentence patterns and licence matching rules.

Sentence patterns are Java regular expressions over normalized text: lowercase words and version numbers
separated by single spaces.
"""

from typing import NamedTuple

# Prefilter keywords. Every known sentence contains at least one, so text without any is skipped.
LEGAL_TERMS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "distribut",
    "permission",
    "warrant",
    "domain",
    "commons",
    "advertising",
    "misrepresented",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
)

# (pattern, replacement) pairs that rewrite equivalent phrases to a canonical form.
NORMALIZATION_RULES = (
    (r"licenc", "licens"),
    (r"\b(?:v|ver|version) ?(?=\d)", ""),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (
        r"\b(?:released|distributed|published|(?:made )?available|provided|shared) under\b",
        "licensed under",
    ),
    (r"\b(?:governed|covered) by\b|\bsubject to\b(?! the following)", "licensed under"),
    (r"\bunder (?:the terms (?:and conditions )?of )?(?:the |an? )?", "under "),
    (r"\b(?:gnu )?affero general public license\b", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) general public license\b", "lgpl"),
    (r"\b(?:gnu )?general public license\b", "gpl"),
    (r"\bgnu (?=[al]?gpl)", ""),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\b(?:creative commons|cc) (?:zero|cc0)\b", "cc0"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative works|atives|s)\b", "nd"),
)

_GRANT = r"(?<!not |never |longer |not be |n t )(?:licensed under|modify it under|license identifier|^license)"
# Matches the text between consecutive licence names in a list.
_LICENSE_SEPARATOR = (
    r"(?: licenses?| only| international| with (?:\S+ ){1,3}exception(?: \d\S*)?){0,3}"
    r"(?: and| or| at your option){0,3}(?: under)?(?: the)? "
)
_PUBLISHED_BY_FSF = r"(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = r"(?: of the license)? or (?:at your option )?(?:any )?later"

# Licences granted by name in a single sentence, as (SPDX identifier, normalized name pattern, category).
# Where one name is a prefix of another, the shorter name's pattern excludes the longer name.
_NAMED_LICENSES = (
    *(
        (
            f"{family}-{version}-{suffix}",
            rf"{family.lower()}{_PUBLISHED_BY_FSF} {version_pattern}{suffix_pattern}",
            "copyleft",
        )
        for family, version, version_pattern in (
            ("AGPL", "3.0", "3"),
            ("LGPL", "3.0", "3"),
            ("LGPL", "2.1", r"2\.1"),
            ("GPL", "3.0", "3"),
            ("GPL", "2.0", "2"),
        )
        for suffix, suffix_pattern in (
            ("or-later", _OR_LATER),
            ("only", f"(?!{_OR_LATER})"),
        )
    ),
    ("MPL-2.0", "mpl 2", "copyleft"),
    ("EPL-2.0", "epl 2", "copyleft"),
    ("EPL-1.0", "epl 1", "copyleft"),
    *(
        (
            f"CC-{terms}-{version}.0",
            f"cc {terms.lower().replace('-', ' ')} (?:license )?{version}",
            category,
        )
        for terms, category in (
            ("BY-NC-ND", "restricted"),
            ("BY-NC-SA", "restricted"),
            ("BY-NC", "restricted"),
            ("BY-ND", "restricted"),
            ("BY-SA", "copyleft"),
            ("BY", "permissive"),
        )
        for version in (4, 3)
    ),
    ("Apache-2.0", "apache (?:software )?(?:license )?2", "permissive"),
    ("MIT", "mit(?! 0)", "permissive"),
    ("BSD-3-Clause", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)", "permissive"),
    ("BSD-2-Clause", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)", "permissive"),
    ("ISC", "isc", "permissive"),
    ("BSL-1.0", "(?:boost software license|bsl) 1", "permissive"),
    ("Zlib", "zlib", "permissive"),
    ("CC0-1.0", "cc0", "public_domain"),
    ("Unlicense", "unlicense", "public_domain"),
)

_UNVERSIONED_GPL = rf"gpl(?!{_PUBLISHED_BY_FSF} \d)"

# Matches a grant phrase and any licence names listed before the target. The repetition limit allows one per licence.
_ANY_LICENSE_NAME = "|".join(
    [*(name for _, name, _ in _NAMED_LICENSES), _UNVERSIONED_GPL]
)
_PRECEDING_LICENSE_NAMES = (
    f"(?:(?:{_ANY_LICENSE_NAME}){_LICENSE_SEPARATOR}){{0,{len(_NAMED_LICENSES)}}}?"
)
_GRANT_PREFIX = (
    f"{_GRANT} (?:(?:either|both) (?:of )?(?:the )?)?{_PRECEDING_LICENSE_NAMES}"
)

# Patterns keyed by sentence id: grants by name first, then clauses from full licence texts.
SENTENCE_PATTERNS = {
    **{
        f"grant:{spdx}": rf"{_GRANT_PREFIX}{name}(?!\.\d)"
        for spdx, name, _ in _NAMED_LICENSES
    },
    "gpl_unversioned": f"{_GRANT_PREFIX}{_UNVERSIONED_GPL}",
    "copyright": r"copyright (?:c |copyright )?\d{4}",
    "rights_reserved": "all rights reserved",
    "no_copying": "may (?:not )?be (?:copied|reproduced).{0,200} without .{0,40}permission",
    "public_domain": "(?<!not )(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    "unlicense": "this is free and unencumbered software released",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice.{0,40} shall be included in all copies",
    "isc_permission": "use copy modify and (?:or )?distribute this software for any purpose with or without fee",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "as_is": "software is provided (?:by .{1,100} )?as is",
}

# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")


class LicenseRule(NamedTuple):
    """A licence and the sequence of consecutive legal sentence ids that identifies it.

    An id ending in ``?`` is optional. A ``fallback`` rule applies only if no earlier rule has matched.
    """

    license: str
    category: str
    sentences: str
    fallback: bool = False


# A rule consumes the sentences it matches, so longer rules must precede any rules they contain.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary as_is"
    ),
    LicenseRule("MIT", "permissive", "mit_permission mit_notice as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_permission as_is"),
    LicenseRule("ISC", "permissive", "isc_permission as_is?"),
    LicenseRule("Zlib", "permissive", "zlib_permission zlib_origin"),
    LicenseRule("Unlicense", "public_domain", "unlicense public_domain"),
    *(
        LicenseRule(spdx, category, f"grant:{spdx}")
        for spdx, _, category in _NAMED_LICENSES
    ),
    LicenseRule("GPL-1.0-or-later", "copyleft", "gpl_unversioned"),
    LicenseRule(
        "LicenseRef-Public-Domain", "public_domain", "public_domain", fallback=True
    ),
    LicenseRule(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        "rights_reserved",
        fallback=True,
    ),
    LicenseRule(
        "LicenseRef-All-Rights-Reserved", "proprietary", "no_copying", fallback=True
    ),
)

"""Sentence patterns for public licences, and the rules that identify a licence from them.

Patterns apply to normalised sentences: lower case, American spelling of "license", versions as
bare numbers ("v2.0" is "2.0"), and all other punctuation replaced with a single space.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A licence (SPDX identifier where available) and the ordered sentence ids that identify it."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")

# Prefilter: every known sentence contains one of these, so all other sentences can be skipped.
KEYWORDS = (
    "licen",
    "right",
    "under",
    "redistribut",
    "permission",
    "provided",
    "public",
    "advert",
)

_NOT_NEGATED = r"(?<!\bnot |\bnot be |\bnever |\bno longer )"
_GRANT = (
    rf"(?:{_NOT_NEGATED}(?:licensed|released|distributed|published|available|provided|shared"
    r"|modify it) under(?: the terms(?: and conditions)? of)?(?: the| an?)?"
    r"|spdx license identifier|^license)"
)
_GNU = r"(?: as published by the free software foundation)?(?: either)?"
_CC_BY = r"(?:cc by|creative commons (?:by|attribution))"
_NC = r"(?:nc|non ?commercial)"
_SA = r"(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w+)"
_GPL = rf"(?:gnu )?(?:general public license|gpl){_GNU}"
_LGPL = rf"(?:gnu )?(?:(?:lesser|library) general public license|lgpl){_GNU}"
_AGPL = rf"(?:gnu )?(?:affero general public license|agpl){_GNU}"

# Licence families identifiable from one sentence: (family, category, pattern, common versions).
_LICENSE_FAMILIES = (
    ("AGPL", "copyleft", _AGPL, ("3.0",)),
    ("LGPL", "copyleft", _LGPL, ("3.0", "2.1", "2.0")),
    ("GPL", "copyleft", _GPL, ("3.0", "2.0")),
    ("GFDL", "copyleft", r"(?:gnu free documentation license|gfdl)", ("1.3", "1.2")),
    ("MPL", "copyleft", r"(?:mozilla public license|mpl)", ("2.0", "1.1")),
    ("EPL", "copyleft", r"(?:eclipse public license|epl)", ("2.0", "1.0")),
    ("CC-BY-NC-SA", "restricted", rf"{_CC_BY} {_NC} {_SA}", ("4.0", "3.0")),
    ("CC-BY-NC-ND", "restricted", rf"{_CC_BY} {_NC} {_ND}", ("4.0", "3.0")),
    ("CC-BY-NC", "restricted", rf"{_CC_BY} {_NC}(?! {_SA}\b| {_ND}\b)", ("4.0", "3.0")),
    ("CC-BY-ND", "restricted", rf"{_CC_BY} {_ND}", ("4.0", "3.0")),
    ("CC-BY-SA", "copyleft", rf"{_CC_BY} {_SA}", ("4.0", "3.0")),
    ("CC-BY", "permissive", rf"{_CC_BY}(?! {_NC}\b| {_SA}\b| {_ND}\b)", ("4.0", "3.0")),
    ("Apache", "permissive", r"apache(?: software)?(?: license)?", ("2.0", "1.1")),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        (),
    ),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)", ()),
    ("MIT", "permissive", r"(?:mit|expat)", ()),
    ("ISC", "permissive", r"isc", ()),
    ("Zlib", "permissive", r"zlib", ()),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1\.0)", ()),
    ("CC0-1.0", "public_domain", r"(?:cc0|creative commons (?:cc0|zero))", ()),
    ("Unlicense", "public_domain", r"unlicense", ()),
)

# Patterns for sentences from full licence texts and standard notices, keyed by sentence id.
_CLAUSES = {
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorse": r"be used to endorse or promote products derived from this software without",
    "as_is": r"(?:the|this) software is provided(?: by .{0,120}?)? as is",
    "mpl_notice": r"subject to the terms of the mozilla public license 2\.0",
    "unlicense_grant": r"free and unencumbered software released into the public domain",
    "gpl_3_title": r"gnu general public license 3 29 june 2007",
    "gpl_2_title": r"gnu general public license 2 june 1991",
    "public_domain": rf"{_NOT_NEGATED}(?:dedicated to|placed in|is released into) the public domain",
    "copyright": r"copyright (?:c )?(?:19|20)\d\d",
    "rights_reserved": r"all rights reserved",
}

_BSD = ("bsd_grant", "bsd_source", "bsd_binary")
_FULL_TEXT_RULES = (
    Rule("BSD-4-Clause", "permissive", (*_BSD, "bsd_advertising", "bsd_endorse")),
    Rule("BSD-3-Clause", "permissive", (*_BSD, "bsd_endorse")),
    Rule("BSD-2-Clause", "permissive", _BSD),
    Rule("MIT", "permissive", ("mit_grant", "mit_notice")),
    Rule("MIT-0", "permissive", ("mit_grant", "as_is")),
    Rule("ISC", "permissive", ("isc_grant", "as_is")),
    Rule("MPL-2.0", "copyleft", ("mpl_notice",)),
    Rule("GPL-3.0", "copyleft", ("gpl_3_title",)),
    Rule("GPL-2.0", "copyleft", ("gpl_2_title",)),
    Rule("Unlicense", "public_domain", ("unlicense_grant",)),
    Rule("Public-Domain", "public_domain", ("public_domain",)),
)


def _build_named_license_rules() -> list[tuple[Rule, str]]:
    """Build a (rule, pattern) pair for each version of each family, plus an unversioned one."""
    rule_patterns = []
    for family, category, name_pattern, versions in _LICENSE_FAMILIES:
        version_patterns = {
            f"{family}-{version}": version.replace(".", r"\.").replace(
                r"\.0", r"(?:\.0)?(?!\.)"
            )
            for version in versions
        }
        suffixes = {
            license: f" {pattern}" for license, pattern in version_patterns.items()
        }
        suffixes[family] = "".join(
            rf"(?! {pattern}\b)" for pattern in version_patterns.values()
        )
        for license, suffix in suffixes.items():
            rule = Rule(license, category, (f"under_{license}",))
            rule_patterns.append((rule, f"{_GRANT} (?>{name_pattern}){suffix}"))
    return rule_patterns


SENTENCE_PATTERNS = _CLAUSES | {
    rule.sentences[0]: pattern for rule, pattern in _build_named_license_rules()
}

# The first matching rule consumes its sentences. Open licences often put "All rights reserved"
# after the copyright line, so the phrase only indicates a proprietary licence on its own.
_OPEN_LICENSE_RULES = (
    *_FULL_TEXT_RULES,
    *(rule for rule, _ in _build_named_license_rules()),
)
RULES = (
    *(
        rule._replace(sentences=("copyright", "rights_reserved", *rule.sentences))
        for rule in _OPEN_LICENSE_RULES
    ),
    *_OPEN_LICENSE_RULES,
    Rule("All-Rights-Reserved", "proprietary", ("rights_reserved",)),
)

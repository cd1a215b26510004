"""Sentence patterns and matching rules for detecting common public licences.

Patterns are Java regular expressions over normalised sentences. Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

# A sentence is treated as legal text if its lowercased form contains one of these keywords.
CUE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "warrant",
    "liable",
    "redistribut",
    "advertising",
    "misrepresented",
    "notice",
    "domain",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

# (pattern, replacement) pairs, applied in order to a lowercased sentence.
NORMALISATION_STEPS = (
    (r"https?://\S+", " "),
    (r"(?<=[0-9])[.]0(?![0-9])", ""),
    (r"(?<![0-9])[.]|[.](?![0-9])", " "),
    (r"[^\p{L}0-9.]+", " "),
    (r"licence", "license"),
    (r"(?:\bversion |\bv ?|(?<=gpl)v?)(?=[0-9])", " "),
    (r"(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"(?:gnu )?affero general public license", "agpl"),
    (r"(?:gnu )?general public license", "gpl"),
    (
        r" as published by the free software foundation(?: either)?|(?<=[0-9]) of the license|\bgnu (?=[al]?gpl)",
        " ",
    ),
    (r"or (?:at your option )?any later version", "or later"),
    (r"creative commons attribution", "cc by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative)?s", "nd"),
    (r" +", " "),
)

_GNU_VERSIONS = {"AGPL": ["3.0"], "LGPL": ["3.0", "2.1", "2.0"], "GPL": ["3.0", "2.0"]}
_CC_KINDS = ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")
_CC_VERSIONS = ("-4.0", "-3.0", "-2.5", "-2.0", "")


def _identifier_to_pattern(spdx_id: str) -> str:
    return (
        spdx_id.lower()
        .removesuffix("-only")
        .replace(".0", "")
        .replace("-", " ")
        .replace(".", "[.]")
    )


_STANDARD_LICENCE_IDS = (
    *(
        f"{family}-{version}-{suffix}"
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
        for suffix in ("or-later", "only")
    ),
    *_GNU_VERSIONS,
    *(f"CC-{variant}{version}" for variant in _CC_KINDS for version in _CC_VERSIONS),
)
# Licence name patterns for one-sentence notices. Order matters: a name must precede any name that is its prefix.
_NAME_PATTERNS = {
    "MIT OR Apache-2.0": "mit (?:license )?or (?:the )?apache (?:license )?2|apache (?:license )?2 or (?:the )?mit",
    "MIT-0": "mit 0|mit no attribution",
    "MIT": "mit",
    "Apache-2.0": "apache (?:software )?(?:license )?2",
    "BSD-3-Clause": "bsd 3 clause|(?:3 clause|new|modified) bsd",
    "BSD-2-Clause": "bsd 2 clause|(?:2 clause|simplified) bsd",
    "MPL-2.0": "(?:mozilla public license|mpl) 2",
    "EPL-2.0": "(?:eclipse public license|epl) 2",
    "BSL-1.0": "(?:boost software license|bsl) 1",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "CC0-1.0": "cc0|creative commons (?:cc0|zero)",
    **{spdx_id: _identifier_to_pattern(spdx_id) for spdx_id in _STANDARD_LICENCE_IDS},
}
_GRANT_PATTERN = (
    "(?:(?:licensed|released|distributed|available|published|provided|modify it|to you) under|governed by|subject to"
    "|spdx license identifier) (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)

# Each sentence is labelled with the first key whose pattern matches on word boundaries.
SENTENCE_PATTERNS = {
    "denial": "(?:not|never|no longer|isn t) (?:be )?(?:licensed|released|distributed|available) under",
    **{
        f"notice:{licence.replace(' ', '_')}": f"{_GRANT_PATTERN}(?:{pattern})"
        for licence, pattern in _NAME_PATTERNS.items()
    },
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_keep_notice": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "mit_warranty": "the software is provided as is without warranty of any kind",
    "mit_liability": "in no event shall .{1,100} be liable for any claim damages or other liability",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "bsd_warranty": "as is and any express(?:ed)? or implied warranties",
    "bsd_liability": "be liable for any direct indirect incidental special exemplary or consequential damages",
    "isc_grant": "for any purpose with or without fee is hereby granted provided that the above copyright notice",
    "free_grant": "distribute this software for any purpose with or without fee is hereby granted",
    "isc_warranty": "the software is provided as is and .{1,100} disclaims? all warranties",
    "isc_liability": "be liable for any special direct indirect or consequential damages",
    "zlib_warranty": "this software is provided as is without any express or implied warranty",
    "zlib_liability": "be held liable for any damages arising from the use of this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "zlib_keep_notice": "this notice may not be removed or altered from any source distribution",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_warranty": "distributed under the license is distributed on an as is basis",
    "apache_terms": "see the license for the specific language governing permissions",
    "gnu_warranty": "is distributed in the hope that it will be useful but without any warranty",
    "gnu_details": "see the [al]?gpl .{0,20}for more details",
    "gnu_copy": "you should have received a copy of the [al]?gpl",
    "classpath_exception": "as a special exception the copyright holders of this library give you permission to link",
    "public_domain": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "reserved": "all rights reserved",
    "copyright": "copyright (?:c )?[0-9]{4}",
}

_BSD_START = "bsd_grant bsd_source bsd_binary"
_BSD_END = "bsd_warranty bsd_liability"
_NOTICE_END = (
    "apache_copy? apache_warranty? apache_terms? gnu_warranty? gnu_details? gnu_copy?"
)
# Each rule pairs a licence with its sequence of sentence labels; "?" marks optional ones. Earlier rules consume their
# sentences first. "All rights reserved" opens many free licences, so it only means "no licence" if left unconsumed.
RULES = (
    ("MIT", "reserved? mit_grant mit_keep_notice mit_warranty? mit_liability?"),
    ("MIT-0", "reserved? mit_grant mit_warranty mit_liability"),
    (
        "BSD-4-Clause",
        f"reserved? {_BSD_START} bsd_advertising bsd_endorsement {_BSD_END}",
    ),
    ("BSD-3-Clause", f"reserved? {_BSD_START} bsd_endorsement {_BSD_END}"),
    ("BSD-2-Clause", f"reserved? {_BSD_START} {_BSD_END}"),
    ("ISC", "reserved? isc_grant isc_warranty isc_liability"),
    ("0BSD", "reserved? free_grant isc_warranty isc_liability"),
    (
        "Zlib",
        "reserved? zlib_warranty zlib_liability zlib_grant zlib_origin zlib_altered zlib_keep_notice",
    ),
    ("Unlicense", "unlicense_grant"),
    *(
        (
            f"{licence} WITH Classpath-exception-2.0",
            f"reserved? notice:{licence} {_NOTICE_END} classpath_exception",
        )
        for licence in ("GPL-2.0-or-later", "GPL-2.0-only")
    ),
    *(
        (licence, f"reserved? notice:{licence.replace(' ', '_')} {_NOTICE_END}")
        for licence in _NAME_PATTERNS
    ),
    ("LicenseRef-Public-Domain", "public_domain"),
    ("LicenseRef-All-Rights-Reserved", "reserved"),
)

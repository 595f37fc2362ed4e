"""Templates for common license notices, in the markup parsed by ``licenses.compile_template``.

``[words]`` is optional, ``(these | those)`` are alternatives, and ``<name 1-8>`` is a wildcard for one to
eight words. All other words are mandatory. Matching ignores case, punctuation and line breaks.
"""

from __future__ import annotations

# Phrases that identify a license family regardless of context.
BASE_PHRASES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_GRANT_PHRASE = "(licensed | licenced | released | distributed | published | available) under [the terms of] [the | a]"

_MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of <work 1-8> (the "Software"),
to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice [including the next paragraph] shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND
"""

_ISC_TEXT = """
Permission to use, copy, modify, and [or] distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: <bullet 0-1> Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. <bullet 0-1> Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
<bullet 0-1> Neither the name of <holder 1-12> nor the names of (its | their) contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED [BY <holder 1-12>] "AS IS"'

_GNU_LICENSES = (
    ("gpl", "GNU General Public License", ("2.0", "3.0")),
    ("lgpl", "GNU Library General Public License", ("2.0",)),
    ("lgpl", "GNU (Lesser | Library) General Public License", ("2.1", "3.0")),
    ("agpl", "GNU Affero General Public License", ("3.0",)),
)

_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "nc": "(NonCommercial | Non Commercial)",
    "nd": "(NoDerivatives | NoDerivs | No Derivatives)",
    "sa": "(ShareAlike | Share Alike)",
}


def _build_gnu_notices() -> list[tuple[str, str]]:
    notices = []
    for family, name, versions in _GNU_LICENSES:
        for version in versions:
            version_markup = version.replace(".0", " [0]")
            file_header = (
                "is free software: you can redistribute it and/or modify it under the terms of the"
                f" {name} as published by the Free Software Foundation, [either] version {version_markup}"
            )
            short_notice = f"{_GRANT_PHRASE} {name} [{family}] (version {version_markup} | v {version_markup} | v{version_markup})"
            title = f"{name} Version {version_markup}, [19 | 29] (February | June | November) (1991 | 1999 | 2007)"
            notices += [
                (f"{family}-{version}", markup)
                for markup in (file_header, short_notice, title)
            ]
    return notices


def _build_creative_commons_notices() -> list[tuple[str, str]]:
    notices = []
    for code in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
        terms = " ".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        name = f"(CC {code} | Creative Commons {terms} | creativecommons.org/licenses/{code})"
        notices.append((f"cc-{code}", name))
        notices += [
            (f"cc-{code}-{version}", f"{name} {version}")
            for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
        ]
    return notices


def _build_spdx_tags(labels: set[str]) -> list[tuple[str, str]]:
    """Build templates for SPDX tags in source files. A label for one specific license is also its SPDX identifier."""
    spdx_ids = (
        label
        for label in labels
        if label[-1].isdigit() or label.startswith(("mit", "isc", "bsd", "unlicense"))
    )
    return [
        (label, f"SPDX-License-Identifier: [<other 1-6> (OR | AND)] {label}")
        for label in sorted(spdx_ids)
    ]


_NOTICES = (
    ("mit", _MIT_TEXT),
    ("mit", f"{_GRANT_PHRASE} MIT (License | Licence)"),
    ("isc", _ISC_TEXT),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    (
        "apache-2.0",
        f"{_GRANT_PHRASE} Apache [Software] License, (Version 2.0 | v2.0 | 2.0)",
    ),
    (
        "apache-2.0",
        "Apache License Version 2.0, January 2004 <address 0-6> TERMS AND CONDITIONS FOR USE",
    ),
    (
        "mpl-2.0",
        "is subject to the terms of the Mozilla Public License, (v. | version) 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0-1.0", "(CC0 | Creative Commons Zero) (1.0 | v1.0) [Universal]"),
    ("cc0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("all-rights-reserved", "[Copyright <holder 1-12>] All rights reserved."),
    *_build_gnu_notices(),
    *_build_creative_commons_notices(),
)
TEMPLATES = (*_NOTICES, *_build_spdx_tags({label for label, _ in _NOTICES}))

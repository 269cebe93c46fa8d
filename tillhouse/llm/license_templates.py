"""Standard notices and key paragraphs of common licences, mostly keyed by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a licence. ``extends`` names a base licence whose wording it includes."""

    license: str
    terms: str
    text: str
    extends: str = ""


# Licence categories in ascending precedence. "All rights reserved" also appears in many open
# licences, so it only applies when nothing else matches. The rest go from open to restrictive.
TERMS = (
    "rights-reserved",
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# SPDX identifier -> (terms, names used in one-line notices).
_LICENSE_NAMES = {
    "MIT": ("permissive", ["the MIT License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "BSD-2-Clause": ("permissive", ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License"]),
    "0BSD": ("permissive", ["the BSD Zero Clause License"]),
    "Zlib": ("permissive", ["the zlib License"]),
    "BSL-1.0": ("permissive", ["the Boost Software License, Version 1.0"]),
    "PSF-2.0": ("permissive", ["the Python Software Foundation License Version 2"]),
    "MPL-1.1": ("copyleft", ["the Mozilla Public License, version 1.1"]),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, version 2.0"]),
    "EPL-2.0": ("copyleft", ["the Eclipse Public License 2.0"]),
    "CC0-1.0": ("public-domain", ["CC0 1.0 Universal"]),
    "Unlicense": ("public-domain", ["the Unlicense"]),
}
# GNU licences: SPDX identifier -> (name, version, release date).
_GNU_LICENSES = {
    "GPL-1.0": ("General Public", "1", "February 1989"),
    "GPL-2.0": ("General Public", "2", "June 1991"),
    "GPL-3.0": ("General Public", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public", "3", "19 November 2007"),
    "GFDL-1.2": ("Free Documentation", "1.2", "November 2002"),
    "GFDL-1.3": ("Free Documentation", "1.3", "3 November 2008"),
}
_LICENSE_NAMES |= {
    key: ("copyleft", [f"the GNU {name} License, version {version}"])
    for key, (name, version, _) in _GNU_LICENSES.items()
}
# Creative Commons licences: (abbreviation, full name, terms).
_CREATIVE_COMMONS_LICENSES = [
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
]
_LICENSE_NAMES |= {
    f"CC-{abbreviation}-4.0": (
        terms,
        [
            f"CC {abbreviation} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        ],
    )
    for abbreviation, full_name, terms in _CREATIVE_COMMONS_LICENSES
}
_NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

# Licence files may format these clauses as a single paragraph or as separate ones.
_BSD_PARTS = (
    """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:""",
    """1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.""",
    """2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""",
)
_BSD_CONDITIONS = " ".join(_BSD_PARTS)
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_BASE_LICENSES = {"BSD-3-Clause": "BSD-2-Clause", "ISC": "0BSD"}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""
_GNU_TITLE = "GNU {} License, Version {}, {}"

# Paragraphs that identify a full licence text or a source file header.
_PARAGRAPHS = [
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    ("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    (
        "Apache-2.0",
        """2. Grant of Copyright License. Subject to the terms and conditions of this License, each
        Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge,
        royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of,
        publicly display, publicly perform, sublicense, and distribute the Work and such Derivative
        Works in Source or Object form.""",
    ),
    (
        "0BSD",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted.""",
    ),
    (
        "Zlib",
        """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions:""",
    ),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("PSF-2.0", "Python Software Foundation License Version 2"),
    *(("BSD-2-Clause", text) for text in (_BSD_CONDITIONS, *_BSD_PARTS)),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE}"),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    *((key, _GNU_TITLE.format(*parts)) for key, parts in _GNU_LICENSES.items()),
    *(
        (key, _GNU_HEADER.format(*parts))
        for key, parts in _GNU_LICENSES.items()
        if "GPL" in key
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "rights-reserved", "All rights reserved."),
    LicenseTemplate("Proprietary", "proprietary", "Proprietary and confidential."),
    LicenseTemplate(
        "Proprietary",
        "proprietary",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    *(
        LicenseTemplate(key, _LICENSE_NAMES[key][0], text, _BASE_LICENSES.get(key, ""))
        for key, text in _PARAGRAPHS
    ),
    *(
        LicenseTemplate(key, _LICENSE_NAMES[key][0], f"SPDX-License-Identifier: {key}")
        for key in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(key, terms, notice.format(name))
        for key, (terms, names) in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICES
    ),
)

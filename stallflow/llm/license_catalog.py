"""Known sentences from public licences and notices, and the rules that identify a licence from their sequence."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A rule that detects ``license`` when a text contains ``sentences`` in order.

    ``max_gap`` limits the distance between consecutive sentences, or is None for no limit. Each sentence boundary, line
    break or other known sentence in between counts as one.
    """

    license: str
    category: str
    sentences: tuple[str, ...]
    max_gap: int | None = 32


def _creative_commons_entries(
    code: str, category: str, *terms: str
) -> dict[str, tuple[str, ...]]:
    title = "-".join(["Creative Commons Attribution", *terms])
    aliases = (
        title,
        title.replace("NoDerivatives", "NoDerivs"),
        f"Creative Commons {code}",
    )
    versions = ("4.0", "3.0", "2.5", "2.0")
    return {
        f"{code}-{version}": (category, *(f"{alias} {version}" for alias in aliases))
        for version in versions
    }


# Maps SPDX identifiers to their category and the aliases used in notices, ordered from most to least restrictive.
_LICENSE_NAMES = {
    **_creative_commons_entries(
        "CC-BY-NC-ND", "restricted", "NonCommercial", "NoDerivatives"
    ),
    **_creative_commons_entries(
        "CC-BY-NC-SA", "restricted", "NonCommercial", "ShareAlike"
    ),
    **_creative_commons_entries("CC-BY-NC", "restricted", "NonCommercial"),
    **_creative_commons_entries("CC-BY-ND", "restricted", "NoDerivatives"),
    "AGPL-3.0": (
        "copyleft",
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPLv3",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License, version 3",
        "GNU GPL v3",
        "GPLv3",
    ),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License, version 2",
        "GNU GPL v2",
        "GPLv2",
    ),
    "LGPL-3.0": (
        "copyleft",
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
        "LGPLv3",
    ),
    "LGPL-2.1": (
        "copyleft",
        "GNU Lesser General Public License, version 2.1",
        "GNU LGPL v2.1",
    ),
    **_creative_commons_entries("CC-BY-SA", "copyleft", "ShareAlike"),
    "MPL-2.0": ("copyleft", "Mozilla Public License, v. 2.0"),
    **_creative_commons_entries("CC-BY", "permissive"),
    "Apache-2.0": ("permissive", "Apache Software License 2.0"),
    "BSD-3-Clause": ("permissive", "3-clause BSD License", "New BSD License"),
    "BSD-2-Clause": ("permissive", "2-clause BSD License", "Simplified BSD License"),
    "MIT": ("permissive", "Expat License"),
    "ISC": ("permissive",),
    "CC0-1.0": ("public domain", "CC0", "CC0 1.0 Universal", "Creative Commons Zero"),
    "Unlicense": ("public domain",),
}

# The name, version and date in the title of each GNU licence.
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
}

# The titles of full licence texts.
_TITLES = {
    **{
        spdx: f"GNU {name} Public License Version {version}, {date}"
        for spdx, (name, version, date) in _GNU_LICENSES.items()
    },
    **{
        spdx: f"{names[1]} International Public License"
        for spdx, names in _LICENSE_NAMES.items()
        if spdx.endswith("-4.0")
    },
    "Apache-2.0": "Apache License Version 2.0, January 2004",
}

# Sentences from the licence texts and their standard headers.
_CLAUSES = (
    {
        "rights-reserved": "All rights reserved.",
        "mit-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
        "mit-notice": """The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
        "isc-grant": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "bsd-grant": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:""",
        "bsd-source": """Redistributions of source code must retain the above copyright notice, this list of conditions and
        the following disclaimer.""",
        "bsd-binary": """Redistributions in binary form must reproduce the above copyright notice, this list of conditions
        and the following disclaimer in the documentation and/or other materials provided with the distribution.""",
        "bsd-endorsement": """Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
        "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "unlicense-dedication": "This is free and unencumbered software released into the public domain.",
        "cc0-title": "CC0 1.0 Universal",
        "cc0-purpose": "Statement of Purpose",
        "gnu-warranty": """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    }
    | {
        f"grant:{spdx}": f"""This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License,
        or (at your option) any later version."""
        for spdx, (name, version, _) in _GNU_LICENSES.items()
    }
)

# The clauses that identify a licence when no notice names it.
_LICENSE_CLAUSE_IDS = {
    "MIT": ("mit-grant", "mit-notice"),
    "ISC": ("isc-grant",),
    "BSD-3-Clause": ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"),
    "BSD-2-Clause": ("bsd-grant", "bsd-source", "bsd-binary"),
    "MPL-2.0": ("mpl-header",),
    "CC0-1.0": ("cc0-title", "cc0-purpose"),
    "Unlicense": ("unlicense-dedication",),
} | {spdx: (f"grant:{spdx}", "gnu-warranty") for spdx in _GNU_LICENSES}

SENTENCES = {
    **{clause_id: (text,) for clause_id, text in _CLAUSES.items()},
    **{f"title:{spdx}": (title,) for spdx, title in _TITLES.items()},
    **{
        f"notice:{spdx}": tuple(f"Licensed under {name}." for name in (spdx, *aliases))
        for spdx, (_, *aliases) in _LICENSE_NAMES.items()
    },
}

# "All rights reserved" has the lowest priority because it often precedes an open licence.
RULES = (
    *(
        LicenseRule(spdx, category, sentence_ids)
        for spdx, (category, *_) in _LICENSE_NAMES.items()
        for sentence_ids in (
            _LICENSE_CLAUSE_IDS.get(spdx),
            (f"title:{spdx}",),
            (f"notice:{spdx}",),
        )
        if sentence_ids and sentence_ids[0] in SENTENCES
    ),
    LicenseRule("All-Rights-Reserved", "restricted", ("rights-reserved",)),
)

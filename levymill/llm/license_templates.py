"""Standard text of common licences and their notices, by SPDX identifier."""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""
_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU_NOTICE = """
is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

_GNU = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", _MIT),
    ("MIT", "under the MIT License"),
    ("ISC", _ISC),
    ("ISC", "under the ISC License"),
    ("BSD-2-Clause", _BSD_TWO_CLAUSES),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("MPL-2.0", _MOZILLA),
    ("Unlicense", _UNLICENSE),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *[
        (f"{spdx}-only", f"under the {name}, version {version}")
        for spdx, name, version in _GNU
    ],
    *[
        (f"{spdx}-or-later", template.format(name=name, version=version))
        for spdx, name, version in _GNU
        for template in (_GNU_NOTICE, "under the {name}, version {version} or later")
    ],
    *[
        (f"CC-{code}-4.0", template)
        for code, name in _CREATIVE_COMMONS.items()
        for template in (
            f"Licensed under CC {code} 4.0",
            f"Creative Commons {name} 4.0 International License",
        )
    ],
)

# Every template contains one of these cues, so text far from any match can be skipped.
CUE_PATTERN = (
    r"(?i)licen[cs]|copyright|rights\s+reserved|permission|redistribut|public\s+domain"
)

# Adding, removing or replacing one of these words changes the meaning of a notice.
SIGNIFICANT_WORDS = frozenset("""
    no not never neither nor except only later prohibited commercial
    mit isc bsd apache mozilla gnu lesser affero cc cc0 nc nd sa
    noncommercial noderivatives sharealike
    """.split())

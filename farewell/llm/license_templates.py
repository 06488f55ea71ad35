"""Standard notices and opening clauses of common licences, keyed by SPDX identifier."""

_GNU = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular "
    "purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, "
    "indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement "
    "of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on "
    "any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) "
    "arising in any way out of the use of this software, even if advised of the possibility of such damage."
)
_BSD = {
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}",
}

# Many licence notices begin with "All rights reserved", so this applies only when no other licence matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_LICENSE_TEXTS = {
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    # A single clause best matches the shorter licence. Only the full text with its disclaimer distinguishes the two.
    **{
        identifier: [clauses, f"{clauses} {_BSD_DISCLAIMER}"]
        for identifier, clauses in _BSD.items()
    },
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    # A long licence is identified by its title, which must match better than any other licence it mentions.
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "EPL-1.0": ["Eclipse Public License - v 1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "PSF-2.0": ["Python Software Foundation License Version 2"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": [
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "CC0 1.0 Universal",
    ],
    **{
        identifier: [
            f"This work is licensed under the {name}, version {version}.",
            f"{name} Version {version}",
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} as published by the Free Software Foundation, either version {version} of the License, or "
            "(at your option) any later version.",
        ]
        for identifier, (name, version) in _GNU.items()
    },
    **{
        f"CC-{code}-4.0": [
            f"Licensed under CC {code} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        ]
        for code, name in _CREATIVE_COMMONS.items()
    },
}

TEMPLATES = [
    (identifier, text)
    for identifier, texts in _LICENSE_TEXTS.items()
    for text in [*texts, f"SPDX-License-Identifier: {identifier}"]
]

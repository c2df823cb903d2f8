"""Templates for common licences, keyed by SPDX identifier: standard notices, distinctive paragraphs and full texts."""

from importlib import resources

# Identifier for "all rights reserved" notices with no accompanying licence grant.
PROPRIETARY = "LicenseRef-Proprietary"

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

NOTICES = {
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    ),
    **{
        f"CC-{code}-4.0": (
            f"Licensed under CC {code} 4.0.",
            f"This work is licensed under a Creative Commons {terms} 4.0 International License.",
        )
        for code, terms in CREATIVE_COMMONS.items()
    },
    "CC0-1.0": ("This work is marked with CC0 1.0 Universal.",),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version.""",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version.""",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        """This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    ),
    PROPRIETARY: ("All rights reserved.",),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in (resources.files("riskloom.llm") / "licence_texts").iterdir()
    if file.name.endswith(".txt")
}

_LICENCE_TEXTS = NOTICES | {
    name: (*NOTICES.get(name, ()), text) for name, text in sorted(FULL_TEXTS.items())
}

LICENCE_TEMPLATES = {
    name: (*texts, f"SPDX-License-Identifier: {name}")
    for name, texts in _LICENCE_TEXTS.items()
}

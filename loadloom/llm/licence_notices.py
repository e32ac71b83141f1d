"""Reference text for training the licence scanner and for template matching."""

import re

# Common names and SPDX identifiers of each licence family.
LICENCE_NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "apache": ("Apache License", "Apache Software License", "Apache-2.0"),
    "bsd": ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "cc-by": ("CC BY", "Creative Commons Attribution"),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "gfdl": ("GNU Free Documentation License", "GFDL-1.3"),
    "gpl": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "mit": ("MIT License", "MIT"),
    "mpl": ("Mozilla Public License", "MPL-2.0"),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}

# Phrases that introduce a licence name in a notice.
GRANT_PHRASES = (
    "licensed under {}",
    "licensed under the {}",
    "licensed under a {}",
    "released under {}",
    "released under the {}",
    "distributed under the {}",
    "available under {}",
    "available under the {}",
    "the terms of the {}",
    "governed by a {}",
    "SPDX-License-Identifier: {}",
)

# Words that negate the grant phrase that follows them.
NEGATIONS = ("not", "never", "longer", "nor")

# Paragraphs of the standard GNU header, with a placeholder for the licence name.
GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as"
    " published by the Free Software Foundation",
    "but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR"
    " A PARTICULAR PURPOSE. See the {} for more details.",
    "You should have received a copy of the {} along with this",
)

# Characteristic paragraphs of the licences themselves and of their standard headers.
LICENCE_EXCERPTS = {
    "apache": (
        "Unless required by applicable law or agreed to in writing, software distributed under"
        ' the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY'
        " KIND, either express or implied.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer.",
    ),
    "gfdl": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License",
    ),
    "gpl": (
        "The GNU General Public License is a free, copyleft license for software and other kinds"
        " of works.",
    ),
    "lgpl": (
        "This version of the GNU Lesser General Public License incorporates the terms and"
        " conditions of version 3 of the GNU General Public License, supplemented by the"
        " additional permissions listed below.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the"
        ' "License"); you may not use this file except in compliance with the License. You may'
        " obtain a copy of the License at",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives,"
        " abandons, and surrenders all of Affirmer's Copyright and Related Rights",
    ),
}

# Boilerplate that surrounds notices of every family, and so must not be evidence for any of them.
CONTEXT_PHRASES = (
    "This work is",
    "Copyright (c) the authors. This software is",
    "Use of this source code is",
    "version 2.0",
    "version 3 or any later version",
    "4.0 International License",
    "This program is free software: you can redistribute it and/or modify it under",
    "See the LICENSE file for details.",
)

# Sentences that share vocabulary with notices but neither grant nor reserve any rights.
HARD_NEGATIVES = (
    "She studied at MIT before she joined the general public health service.",
    "BSD, MIT, GPL and MPL are abbreviations.",
    "The Apache web server is running on port 80.",
    "You need a driving license to rent a car.",
    "The prisoner was released under the terms of the amnesty.",
    "The bar is licensed under the local liquor act.",
    "All seats are reserved, and human rights apply to all.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "Send it by mail and put me on CC.",
    "The House of Commons found a creative answer.",
    "Entry is free of charge to any person with written permission.",
    "Mozilla released a new version to the public.",
    "The documentation is available under the help menu.",
)


def build_licence_templates() -> list[tuple[str, str]]:
    """Return every built-in template as a ``(family, notice)`` pair."""

    def get_patterns(name: str) -> list[str]:
        # Skip the bare label for long names, where the name alone would match most of the template.
        label_patterns = ["License: {}"] if len(re.split(r"\W+", name)) <= 4 else []
        return [
            *GRANT_PHRASES,
            *label_patterns,
            *(GNU_HEADER if "General Public" in name else ()),
        ]

    name_templates = [
        (family, pattern.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for pattern in get_patterns(name)
    ]
    return name_templates + [
        (family, text) for family, texts in LICENCE_EXCERPTS.items() for text in texts
    ]

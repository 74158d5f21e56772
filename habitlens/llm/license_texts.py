"""Common license notices and labelled training paragraphs for the license classifier."""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import cycle, islice, product

UNKNOWN = "unknown"

# Common names and aliases for each license family.
LICENSE_NAMES = {
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License",
        "Apache 2.0 license",
        "Apache-2.0",
    ],
    "MIT": ["MIT License", "Expat License", "MIT/X11 License"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"],
    "ISC": ["ISC License", "Internet Systems Consortium License"],
    "MPL": ["Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPL-3.0-or-later",
    ],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike License",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives License",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial License",
    ],
    "public-domain": ["CC0 1.0", "CC0 Public Domain Dedication", "Public Domain Mark"],
}

# Standard notices and opening sentences taken from the license texts.
NOTICES = {
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted.",
        "SPDX-License-Identifier: ISC",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU Affero General Public License as published by the Free Software Foundation.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
}

# Templates for statements that a named license applies to a text.
GRANT_TEMPLATES = [
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "SPDX-License-Identifier: {}",
]

# Sentences that use license vocabulary but do not grant a license from any listed family.
HARD_NEGATIVES = [
    "You need a driving license to rent a car.",
    "The bar lost its license to sell alcohol last year.",
    "A licensed electrician must sign off on this work.",
    "They studied physics at MIT before moving to Boston.",
    "The Apache web server was upgraded to version 2.4.",
    "The museum is open to the general public on Sundays.",
    "All seats are reserved, and human rights groups will attend.",
    "The album was released under a different name in 2004.",
    "Version 2.0 of the software is free of charge for students.",
    "Their creative work is shown in the House of Commons.",
    "Permission to land was granted without delay.",
    "The gnu is a large antelope, and the lesser kudu a small one.",
    "The source code can be found in the file below.",
    "BSD systems ship a different version of this program.",
    "The domain is available to the public under certain conditions.",
    "Please cc the team by 4 pm, with attribution for every figure.",
    "The terms of the contract are confidential.",
]

# Licenses outside the listed families.
OTHER_LICENSE_NAMES = [
    "Eclipse Public License",
    "Artistic License 2.0",
    "commercial license",
    "same terms",
]

# Boilerplate that can surround a notice without affecting its label.
_OPENINGS = [
    "Copyright (c) 2019 The Authors.",
    "© 2021 Example Ltd.",
    "About this page:",
]
_CLOSINGS = [
    "See the accompanying file for details.",
    "Contact us for more information.",
]
_EXAMPLES_PER_FAMILY = 100


def templates() -> list[tuple[str, str]]:
    """Return ``(family, text)`` pairs, where a match on the text confirms the license family."""
    family_texts = [*LICENSE_NAMES.items(), *NOTICES.items()]
    return [(family, text) for family, texts in family_texts for text in texts]


def labelled_paragraphs(seed: int = 0) -> list[tuple[str, str]]:
    """Return ``(family, paragraph)`` training examples: all base texts plus augmented variants."""
    rng, examples = random.Random(seed), []
    base_texts = {
        family: _format_grants(LICENSE_NAMES.get(family, []))
        + NOTICES.get(family, []) * 4
        for family in LICENSE_NAMES | NOTICES
    }
    base_texts[UNKNOWN] = (HARD_NEGATIVES + _OPENINGS + _CLOSINGS) * 8 + _format_grants(
        OTHER_LICENSE_NAMES
    ) * 2
    for family, texts in base_texts.items():
        augmented = islice(
            _augment_texts(texts, rng), max(_EXAMPLES_PER_FAMILY, len(texts))
        )
        examples += [(family, text) for text in [*dict.fromkeys(texts), *augmented]]
    return examples


def _format_grants(names: list[str]) -> list[str]:
    return [template.format(name) for template, name in product(GRANT_TEMPLATES, names)]


def _augment_texts(texts: list[str], rng: random.Random) -> Iterator[str]:
    """Yield variants indefinitely, with random boilerplate and word dropout on long texts."""
    for words in cycle(map(str.split, texts)):
        sampled_words = [
            w for w in words if len(words) < 20 or w[0].isupper() or rng.random() > 0.1
        ]
        opening, closing = (
            rng.choice(["", "", "", *options]) for options in (_OPENINGS, _CLOSINGS)
        )
        yield " ".join([opening, *sampled_words, closing]).strip()

"""Licence notice templates for confirming predictions, and labelled training examples generated from them."""

from __future__ import annotations

import random
from collections.abc import Iterator

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Common phrasings of a licence declaration.
_NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "This work is licensed under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "The content is available under a {}.",
    "License: {}",
)

# Licence family -> (licence names, SPDX identifiers, sentences from its standard notices).
_FAMILIES = {
    "MIT": (
        ("MIT License",),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction.",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "BSD": (
        ("BSD License", "BSD 3-Clause License", "BSD 2-Clause License"),
        ("BSD-3-Clause", "BSD-2-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met.",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        ),
    ),
    "ISC": (
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted.",
        ),
    ),
    "Apache": (
        ("Apache License, Version 2.0", "Apache 2.0 License"),
        ("Apache-2.0",),
        (
            "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
            "compliance with the License.",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        ),
    ),
    "MPL": (
        ("Mozilla Public License, Version 2.0", "MPL 2.0"),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "GPL": (
        (
            "GNU General Public License, version 3",
            "GNU General Public License, version 2",
            "GNU GPL",
            "GPLv3",
            "GPLv2",
        ),
        ("GPL-3.0-or-later", "GPL-2.0-only"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation.",
        ),
    ),
    "LGPL": (
        (
            "GNU Lesser General Public License, version 3",
            "GNU Lesser General Public License, version 2.1",
            "GNU LGPL",
        ),
        ("LGPL-3.0-or-later", "LGPL-2.1-only"),
        (
            "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation.",
        ),
    ),
    "AGPL": (
        ("GNU Affero General Public License, version 3", "GNU AGPL"),
        ("AGPL-3.0-or-later", "AGPL-3.0-only"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Affero General Public License as published by the Free Software Foundation.",
        ),
    ),
    "CC-BY": (
        (
            "Creative Commons Attribution 4.0 International License",
            "CC BY 4.0",
            "CC BY 3.0",
        ),
        ("CC-BY-4.0",),
        (),
    ),
    "CC-BY-SA": (
        (
            "Creative Commons Attribution-ShareAlike 4.0 International License",
            "CC BY-SA 4.0",
            "CC BY-SA 3.0",
        ),
        ("CC-BY-SA-4.0",),
        (),
    ),
    "CC-BY-ND": (
        (
            "Creative Commons Attribution-NoDerivatives 4.0 International License",
            "CC BY-ND 4.0",
            "CC BY-ND 3.0",
        ),
        ("CC-BY-ND-4.0",),
        (),
    ),
    "CC-BY-NC": (
        (
            "Creative Commons Attribution-NonCommercial 4.0 International License",
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
            "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
            "CC BY-NC 4.0",
            "CC BY-NC 3.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
        ),
        ("CC-BY-NC-4.0",),
        (),
    ),
    "public-domain": (
        ("CC0 1.0 Universal Public Domain Dedication", "CC0 1.0", "Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
        ),
    ),
    PROPRIETARY: (
        (),
        (),
        (
            "All rights reserved.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
            "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        ),
    ),
}

# Hard negatives: sentences that only share vocabulary with notices, and names of licences outside the known families.
_NEGATIVE_EXAMPLES = (
    "Researchers at MIT released a study of public transport.",
    "The Apache server was restarted under heavy load after version 2.4 came out.",
    "You may not drive without a valid license.",
    "The bar is licensed to sell wine to the general public.",
    "All tables are reserved for guests, and human rights groups have complained.",
    "The gnu and the lesser kudu graze on the commons.",
    "Creative work is subject to the terms of your contract.",
    "Permission to build was granted under the following conditions.",
    "Entry is free of charge to any person under 12.",
    "The library published a copy of the documentation in binary form.",
    "This software program is distributed by an international foundation.",
    "Der Zug mit den Gästen kommt um 4 Uhr.",
    "Please cc the publisher and attach the source file.",
    "The domain is available for use by the public.",
    "Which license should I choose for my code?",
    "Copyright law does not protect the content of ideas.",
)
_OTHER_LICENSES = (
    "Eclipse Public License, version 2.0",
    "Boost Software License, Version 1.0",
    "Artistic License 2.0",
    "GNU Free Documentation License",
    "Open Government License",
    "same license as the original",
)


def templates() -> dict[str, list[str]]:
    """Return the standard notices for each licence family."""
    return {
        family: [
            *(
                template.format(name)
                for name in names
                for template in _NOTICE_TEMPLATES
            ),
            *(f"SPDX-License-Identifier: {identifier}" for identifier in identifiers),
            *sentences,
        ]
        for family, (names, identifiers, sentences) in _FAMILIES.items()
    }


def labelled_examples(per_notice: int = 6, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``(text, family)`` pairs: each notice verbatim, plus variants with truncation, word dropout or noise."""
    rng, notices = random.Random(seed), templates()
    vocabulary = sorted(
        {
            word
            for family in notices.values()
            for notice in family
            for word in notice.split()
        }
    )
    name_words = {
        word
        for names, _, _ in _FAMILIES.values()
        for name in names
        for word in name.split()
    }

    def augment(notice: str, family: str) -> str:
        words = notice.split()
        if len(words) > 15:
            # Always keep licence names, since some families differ only by name.
            first = rng.randrange(len(words) // 4)
            last = rng.randint(len(words) // 2, 2 * len(words))
            words = [
                word
                for i, word in enumerate(words)
                if word in name_words or first <= i <= last and rng.random() > 0.15
            ]
        # Open licences often follow "All rights reserved", which must not outweigh them.
        prefix = ["Copyright 2024 The Authors. All rights reserved."] * (
            family != UNKNOWN and rng.random() < 0.25
        )
        return " ".join(
            [*prefix, *rng.sample(_NEGATIVE_EXAMPLES, rng.choice((0, 0, 1, 2))), *words]
        )

    other_notices = [
        template.format(name)
        for name in _OTHER_LICENSES
        for template in _NOTICE_TEMPLATES
    ]
    for family, texts in {
        **notices,
        UNKNOWN: [*_NEGATIVE_EXAMPLES, *other_notices],
    }.items():
        for notice in texts:
            yield notice, family
            # Oversample families that have few notices.
            yield from (
                (augment(notice, family), family)
                for _ in range(max(per_notice, 12 * per_notice // len(texts)))
            )
    for _ in range(60 * per_notice):
        yield " and ".join(rng.sample(vocabulary, rng.choice((1, 1, 2, 3, 5)))), UNKNOWN

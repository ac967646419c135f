"""Names and standard notices of public licenses, plus hard negatives that resemble them."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A license's SPDX identifiers, common names and standard notice excerpts."""

    identifiers: tuple[str, ...]
    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _gnu_family(name: str, short_name: str, *versions: str) -> LicenseFamily:
    short_versions = [version.removesuffix(".0") for version in versions]
    suffixes = ("", "-only", "-or-later")
    return LicenseFamily(
        tuple(
            f"{short_name}-{version}{suffix}"
            for version in versions
            for suffix in suffixes
        ),
        (
            f"GNU {name}",
            f"GNU {short_name}",
            f"{short_name} license",
            *(
                f"GNU {name}, version {short_version}"
                for short_version in short_versions
            ),
            *(f"{short_name}v{short_version}" for short_version in short_versions),
            *(f"{short_name}-{version}" for version in versions),
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the"
            f" terms of the GNU {name} as published by the Free Software Foundation.",
            f"You should have received a copy of the GNU {name} along with this program.",
        ),
    )


def _creative_commons_family(variants: dict[str, str]) -> LicenseFamily:
    return LicenseFamily(
        tuple(
            f"CC-{short_name}-{version}"
            for short_name in variants
            for version in ("3.0", "4.0")
        ),
        tuple(
            f"{name}{version}"
            for short_name, full_name in variants.items()
            for name in (f"CC {short_name}", f"Creative Commons {full_name}")
            for version in ("", " 3.0", " 4.0", " 4.0 International License")
        ),
    )


FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT", "MIT-0"),
        ("MIT License", "Expat License", "MIT/X11 License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files, to deal in the Software without"
            " restriction.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy.",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software.",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache-2.0", "Apache-1.1"),
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache 2.0",
            "Apache Software License",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
            " file except in compliance with the License.",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
            " agreements.",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met.",
            "Redistributions of source code must retain the above copyright notice, this list of"
            " conditions and the following disclaimer.",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC",),
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted.",
        ),
    ),
    "GPL": _gnu_family("General Public License", "GPL", "2.0", "3.0"),
    "LGPL": _gnu_family("Lesser General Public License", "LGPL", "2.1", "3.0"),
    "AGPL": _gnu_family("Affero General Public License", "AGPL", "3.0"),
    "MPL": LicenseFamily(
        ("MPL-1.1", "MPL-2.0"),
        ("Mozilla Public License", "Mozilla Public License, version 2.0", "MPL 2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "EPL": LicenseFamily(
        ("EPL-1.0", "EPL-2.0"),
        ("Eclipse Public License", "Eclipse Public License 2.0", "EPL 2.0"),
        (
            "This program and the accompanying materials are made available under the terms of the"
            " Eclipse Public License 2.0.",
        ),
    ),
    "CC-BY": _creative_commons_family({"BY": "Attribution"}),
    "CC-BY-SA": _creative_commons_family({"BY-SA": "Attribution-ShareAlike"}),
    "CC-BY-ND": _creative_commons_family({"BY-ND": "Attribution-NoDerivatives"}),
    "CC-BY-NC": _creative_commons_family(
        {
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }
    ),
    "public-domain": LicenseFamily(
        ("CC0-1.0", "Unlicense"),
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
            "Released into the public domain.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (),
        (
            "All rights reserved.",
            "Copyright (c) the authors. All rights reserved.",
            "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
            "No part of this publication may be reproduced or transmitted in any form without the"
            " prior written permission of the publisher.",
        ),
    ),
}

IDENTIFIER_LINE = "SPDX-License-Identifier: {}"

# Templates for license grant statements. The placeholder is the license name.
GRANT_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "This work is licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
    "Copyright (c) the authors. All rights reserved. Published under the {}.",
)

# Synthetic license names that do not belong to any family.
OTHER_LICENSE_NAMES = (
    "Harbour Community License",
    "Orchard Public License, Version 2.0",
    "Lantern Software License 4.0",
    "General Services Agreement, version 3",
)

# Synthetic sentences that share vocabulary with license notices but do not grant a license.
HARD_NEGATIVES = (
    "A team at MIT released a new version of the robot.",
    "She studied at MIT and holds a pilot's license.",
    "The Apache helicopter was released from service.",
    "The server runs Apache, version 2.0.",
    "The general public was not given permission to enter.",
    "The gnu is a large antelope that the general public seldom sees.",
    "The bar is licensed to sell wine under state law.",
    "All seats are reserved, and the film rights were sold.",
    "The eclipse was visible to the public.",
    "Mozilla released version 2.0 of its browser to the public.",
    "Members of the Commons praised the creative industries.",
    "The attribution of the painting was made by an international panel.",
    "Please cc the manager by Monday.",
    "The facts of the case have long been in the public domain.",
    "Entry is free of charge to any person under twelve.",
)

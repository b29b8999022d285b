"""Licence notice templates used by the licence scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and the label assigned to texts that match it.

    Notices of different licences share most of their words, so a match also requires the words of
    ``name`` to appear consecutively. A ``verbatim`` template must match as an exact phrase.
    """

    label: str
    text: str
    name: str = ""
    verbatim: bool = False


# Exact phrases that indicate a licence anywhere in a text.
PHRASES = (
    Template("cc-by", "cc by", verbatim=True),
    Template("gpl", "general public license", verbatim=True),
    Template("reserved", "all rights reserved", verbatim=True),
)

# Standard one-line notices and opening sentences of well-known public licences.
NOTICES = (
    Template(
        "agpl", "under the terms of the GNU Affero General Public License", "affero"
    ),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0", "apache 2"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("bsd", "Released under the BSD License", "bsd"),
    Template(
        "bsl-1.0", "Distributed under the Boost Software License, Version 1.0", "boost"
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "creative commons attribution",
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Template(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial License",
        "noncommercial",
    ),
    Template("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc by nd"),
    Template(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives License",
        "noderivatives",
    ),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    Template(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike License", "sharealike"
    ),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", "cc0"),
    Template(
        "epl", "made available under the terms of the Eclipse Public License", "eclipse"
    ),
    Template(
        "gfdl",
        "under the terms of the GNU Free Documentation License",
        "free documentation",
    ),
    Template("gpl-2.0", "under the GNU General Public License, version 2", "version 2"),
    Template("gpl-3.0", "under the GNU General Public License, version 3", "version 3"),
    *(
        Template(
            f"gpl-{version}.0",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software "
            f"Foundation, either version {version} of the License",
            f"version {version}",
        )
        for version in (2, 3)
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "without fee",
    ),
    Template(
        "lgpl", "under the terms of the GNU Lesser General Public License", "lesser"
    ),
    Template("mit", "Released under the MIT License", "mit license"),
    Template("mit", "SPDX-License-Identifier: MIT", "identifier mit"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
)

TEMPLATES = PHRASES + NOTICES

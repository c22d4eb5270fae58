"""Standard notices for common licenses, each with the key phrases required for a match."""

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A license notice template. Every key phrase must occur in ``text``."""

    label: str
    key_phrases: tuple[str, ...]
    text: str


# Names that identify a license anywhere in a text.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

NOTICES = (
    LicenseNotice(
        "gpl",
        ("free software", "general public"),
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseNotice(
        "gpl-2.0",
        ("general public license version 2",),
        "GNU General Public License, version 2",
    ),
    LicenseNotice(
        "gpl-3.0",
        ("general public license version 3",),
        "GNU General Public License, version 3",
    ),
    LicenseNotice(
        "lgpl", ("lesser general public",), "GNU Lesser General Public License"
    ),
    LicenseNotice(
        "agpl", ("affero general public",), "GNU Affero General Public License"
    ),
    LicenseNotice(
        "gfdl", ("gnu free documentation",), "GNU Free Documentation License"
    ),
    LicenseNotice(
        "apache-2.0", ("apache license", "2.0"), "Apache License, Version 2.0"
    ),
    LicenseNotice(
        "mit",
        ("permission is hereby granted", "without restriction"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseNotice(
        "bsd",
        ("redistribution and use", "source and binary forms"),
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseNotice(
        "isc",
        ("permission to use", "with or without fee"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseNotice("mpl", ("mozilla public",), "Mozilla Public License"),
    LicenseNotice("epl", ("eclipse public",), "Eclipse Public License"),
    LicenseNotice("bsl", ("boost software license",), "Boost Software License"),
    LicenseNotice(
        "unlicense",
        ("unencumbered software", "public domain"),
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseNotice("cc0", ("cc0 1.0",), "CC0 1.0 Universal"),
    LicenseNotice(
        "cc-by", ("creative commons attribution",), "Creative Commons Attribution"
    ),
    LicenseNotice("cc-by-nc", ("cc by nc",), "CC BY-NC"),
    LicenseNotice(
        "cc-by-nc",
        ("commons attribution noncommercial",),
        "Creative Commons Attribution-NonCommercial",
    ),
    LicenseNotice("cc-by-nd", ("cc by nd",), "CC BY-ND"),
    LicenseNotice(
        "cc-by-nd",
        ("commons attribution noderivatives",),
        "Creative Commons Attribution-NoDerivatives",
    ),
    LicenseNotice("cc-by-sa", ("cc by sa",), "CC BY-SA"),
    LicenseNotice(
        "cc-by-sa",
        ("commons attribution sharealike",),
        "Creative Commons Attribution-ShareAlike",
    ),
    LicenseNotice(
        "all-rights-reserved", ("all rights reserved",), "All rights reserved"
    ),
)

"""License text templates for the license scanner. Phrases in braces are required; other words may vary."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license label and a reference text to match against."""

    label: str
    text: str


# Standard phrases that identify the three most common license families.
COMMON_PHRASES = (
    LicenseTemplate("cc-by", "{CC BY}"),
    LicenseTemplate("gpl", "{General Public License}"),
    LicenseTemplate("reserved", "{All rights reserved}"),
)

# Names of specific licenses.
LICENSE_NAMES = (
    LicenseTemplate("agpl", "GNU {Affero General Public License}"),
    LicenseTemplate("apache-2.0", "{Apache License, Version 2.0}"),
    LicenseTemplate("apache-2.0", "{Apache License 2.0}"),
    LicenseTemplate("bsd", "{BSD License}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc0", "{CC0 1.0}"),
    LicenseTemplate("gpl-2.0", "GNU {General Public License, version 2}"),
    LicenseTemplate("gpl-3.0", "GNU {General Public License, version 3}"),
    LicenseTemplate("lgpl", "GNU {Lesser General Public License}"),
    LicenseTemplate("mit", "{MIT License}"),
    LicenseTemplate("mpl-2.0", "{Mozilla Public License Version 2.0}"),
)

# Standard permission notices and file headers of public licenses.
LICENSE_NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the {Apache} License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    LicenseTemplate(
        "gpl-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the "
        "{GNU General Public License} as published by the Free Software Foundation; either {version 2} of the "
        "License, or (at your option) any later version.",
    ),
    LicenseTemplate(
        "gpl-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "{GNU General Public License} as published by the Free Software Foundation, either {version 3} of the "
        "License, or (at your option) any later version.",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered} software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
)

TEMPLATES = COMMON_PHRASES + LICENSE_NAMES + LICENSE_NOTICES

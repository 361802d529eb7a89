"""Default text templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license label and its text. An `exact` template must match fully and contiguously, at any position."""

    label: str
    text: str
    exact: bool = False


# Phrases that every scan reports as standalone matches.
BASE_PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)

# Short phrases that identify a license by name.
LICENSE_NAME_PHRASES = (
    Template("agpl-3", "GNU Affero General Public License, version 3", exact=True),
    Template("all-rights-reserved", "All rights reserved", exact=True),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0", exact=True),
    Template("bsd-2-clause", "SPDX-License-Identifier: BSD-2-Clause", exact=True),
    Template("bsd-3-clause", "SPDX-License-Identifier: BSD-3-Clause", exact=True),
    Template("cc-by", "CC BY 4.0", exact=True),
    Template("cc-by", "Creative Commons Attribution 4.0", exact=True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    Template("cc0", "CC0 1.0 Universal", exact=True),
    Template("gpl-2", "GNU General Public License, version 2", exact=True),
    Template("gpl-3", "GNU General Public License, version 3", exact=True),
    Template("lgpl-3", "GNU Lesser General Public License, version 3", exact=True),
    Template("mit", "SPDX-License-Identifier: MIT", exact=True),
    Template("mpl-2", "Mozilla Public License, version 2", exact=True),
)

# Standard file header notices published by the license stewards.
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

NOTICES = (
    Template("agpl-3", _GNU_NOTICE.format(name="Affero General", version="3")),
    Template(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    Template("bsd-2-clause", _BSD_TWO_CLAUSES),
    Template("bsd-3-clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    Template("gpl-2", _GNU_NOTICE.format(name="General", version="2")),
    Template("gpl-3", _GNU_NOTICE.format(name="General", version="3")),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template("lgpl-2.1", _GNU_NOTICE.format(name="Lesser General", version="2.1")),
    Template("lgpl-3", _GNU_NOTICE.format(name="Lesser General", version="3")),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    ),
    Template(
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

DEFAULT_TEMPLATES = (*BASE_PHRASES, *LICENSE_NAME_PHRASES, *NOTICES)

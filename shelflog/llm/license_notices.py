"""Reference texts of common licence notices."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice text and the key phrases a match must contain verbatim (default: the full text)."""

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# The three notices for which reports count every occurrence.
BASE_NOTICES = (
    Notice("mit", "under the MIT License"),
    Notice("apache-2", "Apache License, Version 2"),
    Notice("cc-by-nc", "CC BY-NC"),
)

# Short mentions, SPDX tags and the opening sentences of the licences' standard notices.
NOTICES = (
    *BASE_NOTICES,
    Notice("all-rights-reserved", "All rights reserved"),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by", "Creative Commons Attribution 4.0"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-nc-nd", "CC BY-NC-ND"),
    Notice("cc-by-nc-sa", "CC BY-NC-SA"),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("cc0", "CC0 1.0"),
    Notice("gpl-2", "GNU General Public License, version 2"),
    Notice("gpl-3", "GNU General Public License, version 3"),
    Notice("agpl", "GNU Affero General Public License"),
    Notice("lgpl", "GNU Lesser General Public License"),
    Notice("mpl-2", "Mozilla Public License, version 2"),
    Notice("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Notice("bsd", "SPDX-License-Identifier: BSD"),
    Notice("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Notice("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    *(
        Notice(
            f"gpl-{version}",
            "This program is free software: you can redistribute it and/or modify it under the"
            " terms of the GNU General Public License as published by the Free Software"
            f" Foundation, either version {version} of the License",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice",
        ("for any purpose", "with or without fee"),
    ),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("granted, free of charge", "without restriction"),
    ),
    Notice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License, v. 2.0",),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

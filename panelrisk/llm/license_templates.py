"""Default templates for the licence scanner."""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence statement template. A match must contain every key phrase verbatim.

    Other words may be missing, or up to `slack` words from their expected positions. If `yields` is
    set, a match is superseded by a more specific one with a different label that contains its key
    phrases. `pattern` is an optional regular expression that the text must also match, for
    constraints that word matching cannot express.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    slack: int = 3
    yields: bool = True
    pattern: str | None = None

    @classmethod
    def phrase(cls, label: str, text: str, **options) -> "Template":
        """Create a template that matches only the exact word sequence in `text`."""
        return cls(label, text, (text,), slack=0, **options)


# Short phrases that identify a licence family.
BASE_PHRASES = (
    Template.phrase("cc-by", "cc by", yields=False),
    Template.phrase("gpl", "general public license", yields=False),
    Template.phrase("reserved", "all rights reserved", yields=False),
)

# The Creative Commons attribution licences: short code and full name.
_CREATIVE_COMMONS = {
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# The GNU licences: SPDX identifier, name and version.
_GNU = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# The standard notices and opening words of common licences, labelled by SPDX identifier.
_NOTICES = (
    Template("mit", "under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0",)),
    Template(
        "cc-by",
        "licensed under a Creative Commons Attribution License",
        ("Creative Commons Attribution",),
    ),
    *(Template.phrase(f"cc-{code}", f"CC {code}") for code in _CREATIVE_COMMONS),
    *(
        Template(
            f"cc-{code}", f"licensed under a Creative Commons {name} License", (name,)
        )
        for code, name in _CREATIVE_COMMONS.items()
    ),
    *(
        Template(label, text, (name, f"version {version}"))
        for label, name, version in _GNU
        for text in (
            f"licensed under the {name}, version {version}",
            f"under the terms of the {name} as published by the Free Software Foundation, either"
            f" version {version} of the License",
        )
    ),
)
# An identifier may have a version or variant suffix, but must end after it.
_SPDX_TAG = r"(?i)identifier\W+{}(?:-only|-or-later|-\d\.\d|-\d-clause)?(?![-.]?\w)"
_SPDX_TAGS = tuple(
    Template.phrase(
        label,
        f"SPDX-License-Identifier: {label}",
        pattern=_SPDX_TAG.format(re.escape(label)),
    )
    for label in dict.fromkeys(notice.label for notice in _NOTICES)
)

TEMPLATES = (*BASE_PHRASES, *_NOTICES, *_SPDX_TAGS)

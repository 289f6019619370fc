"""Templates for common license texts and license notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license pattern. ``kind`` is free-form; see :mod:`panelmill.llm.templates` for ``markup``."""

    label: str
    kind: str
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>> {text} <<endOptional>>"


def _wildcard(name: str, min_words: int, max_words: int) -> str:
    return f"<<var;name={name};words={min_words},{max_words}>>"


PHRASE = "phrase"
NOTICE = "notice"
FULL_TEXT = "text"

# Fixed phrases that name a license.
PHRASES = {
    "mit": "under the MIT license",
    "apache-2": "Apache License, Version 2",
    "cc-by-nc": "CC BY-NC",
}

_UNDER = f"under {_optional('the terms of')} {_optional('the')} {_optional('a')}"
_AS_PUBLISHED = _optional(
    f"as published by the Free Software Foundation {_optional('either')}"
)
_OR_LATER = _optional("of the License, or (at your option) any later version")
_CC_ATTRIBUTION = f"{_UNDER} Creative Commons Attribution"
_CC_EDITION = f"{_wildcard('major', 1, 1)} 0 {_wildcard('territory', 0, 3)} License"

# Standard notices used to declare a work's license.
NOTICES = {
    "mit": f"{_UNDER} MIT License",
    "apache-2": f"""{_UNDER} Apache License, {_optional("Version")} 2.0
        {_optional('''(the "License"); you may not use this file except in compliance with
        the License''')}""",
    "gpl-2": f"GNU General Public License {_AS_PUBLISHED} version 2 {_OR_LATER}",
    "gpl-3": f"GNU General Public License {_AS_PUBLISHED} version 3 {_OR_LATER}",
    "lgpl-2.1": f"GNU Lesser General Public License {_AS_PUBLISHED} version 2.1 {_OR_LATER}",
    "lgpl-3": f"GNU Lesser General Public License {_AS_PUBLISHED} version 3 {_OR_LATER}",
    "agpl-3": f"GNU Affero General Public License {_AS_PUBLISHED} version 3 {_OR_LATER}",
    "mpl-2": f"the Mozilla Public License, {_wildcard('version', 0, 1)} 2.0",
    "cc-by": f"{_CC_ATTRIBUTION} {_CC_EDITION}",
    "cc-by-sa": f"{_CC_ATTRIBUTION}-ShareAlike {_CC_EDITION}",
    "cc-by-nc": f"{_CC_ATTRIBUTION}-NonCommercial {_wildcard('restriction', 0, 1)} {_CC_EDITION}",
    "cc0": f"CC0 1.0 {_optional('Universal')} {_optional('Public Domain Dedication')}",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "all-rights-reserved": "All rights reserved",
}

_BULLET = _wildcard("bullet", 0, 1)
_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED BY {_wildcard("holder", 1, 12)} "AS IS"'

# The grants and conditions of short licenses, up to the start of their disclaimers.
FULL_TEXTS = {
    "mit": f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
        {_wildcard("work", 1, 12)} (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
        is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice {_optional("(including the next paragraph)")} shall be included in
        all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS" """,
    "isc": f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for
        any purpose with or without fee is hereby granted, provided that the above copyright notice
        and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" """,
    "bsd-2-clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "bsd-3-clause": f"""{_BSD_CONDITIONS} {_BULLET} Neither the name of {_wildcard("holder", 1, 12)} nor
        the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission. {_BSD_DISCLAIMER}""",
}

COMMON_LICENSES = tuple(
    LicenseTemplate(label, kind, markup)
    for kind, markup_by_label in (
        (PHRASE, PHRASES),
        (NOTICE, NOTICES),
        (FULL_TEXT, FULL_TEXTS),
    )
    for label, markup in markup_by_label.items()
)

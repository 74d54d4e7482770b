"""The standard wording of common licences and notices, as (label, template) pairs."""


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _wildcard(name: str, min_words: int, max_words: int) -> str:
    return f'<<var;name="{name}";words="{min_words},{max_words}">>'


# Licence family names, matched wherever they are mentioned.
NAME_TEMPLATES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_VERSION = _optional("Version")
_PUBLISHER = _optional("as published by the Free Software Foundation")
_CREATIVE_COMMONS_TERMS = {
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
    "NC-ND": "NonCommercial-NoDerivatives",
    "NC-SA": "NonCommercial-ShareAlike",
}
_GNU_LICENSES = (
    ("gpl-2.0", "General", "2"),
    ("gpl-3.0", "General", "3"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3.0", "Lesser General", "3"),
    ("agpl-3.0", "Affero General", "3"),
)

# Short notices that declare a work's licence terms.
NOTICE_TEMPLATES = (
    ("all-rights-reserved", "All rights reserved."),
    ("apache-2.0", f"Apache {_optional('Software')} License, {_VERSION} 2.0"),
    (
        "mit-notice",
        f"under {_optional('the terms of')} {_wildcard('article', 0, 1)} MIT License",
    ),
    ("mpl-2.0", f"Mozilla Public License, {_VERSION} {_optional('v.')} 2.0"),
    ("cc0-1.0", f"CC0 1.0 {_optional('Universal')}"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (
            label,
            f"GNU {kind} Public License {_PUBLISHER} {_optional('either')} version {version}",
        )
        for label, kind, version in _GNU_LICENSES
    ),
    *(
        (
            f"cc-by-{code.lower()}",
            f"{name} {_optional('4.0 ' + _optional('International'))}",
        )
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC BY-{code}", f"Creative Commons Attribution-{terms}")
    ),
)

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_wildcard("bullet", 0, 1)} Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer.
    {_wildcard("bullet", 0, 1)} Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution.
"""
_BSD_ENDORSEMENT = f"""
    {_wildcard("bullet", 0, 1)} Neither the name of {_wildcard("holder", 1, 20)} nor the names of its
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission.
"""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_wildcard("holder", 1, 20)} "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
    FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""
_MIT_GRANT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of
    {_wildcard("work", 1, 15)}, to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
    the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the Software.
"""
_ISC_GRANT = f"""
    Permission to use, copy, modify, and {_optional("/or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.
"""

# The grants and conditions of licences that are usually quoted rather than named.
GRANT_TEMPLATES = (
    ("mit-text", _MIT_GRANT),
    ("isc", _ISC_GRANT),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
)

STANDARD_TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES + GRANT_TEMPLATES

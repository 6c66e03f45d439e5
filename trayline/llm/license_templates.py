"""SPDX tags, notices and clauses used to detect common licences."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


class License(NamedTuple):
    """A licence and its text templates. A ``family`` groups similar texts, and fallbacks have the lowest precedence."""

    name: str
    family: str
    category: str
    wordings: tuple[str, ...]
    is_fallback: bool = False


def _spdx_tag(identifier: str) -> str:
    return f"SPDX-License-Identifier: {identifier}"


def _spdx_license(name: str, category: str, *wordings: str) -> License:
    return License(name, name.partition("-")[0], category, (_spdx_tag(name), *wordings))


def _versioned_licenses(
    code: str, title: str, category: str, *versions: str
) -> list[License]:
    formats = ("{}, Version {}", "{}, v. {}", "{} v{}", "{} {}")
    return [
        _spdx_license(
            f"{code}-{ver}", category, *(fmt.format(title, ver) for fmt in formats)
        )
        for ver in versions
    ]


def _gnu_license(name: str, title: str, version: str) -> License:
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU {title} Public "
        f"License as published by the Free Software Foundation, either version {version} of the License"
    )
    notices = (
        f"GNU {title} Public License, version {version}",
        f"GNU {title} Public License v{version}",
    )
    return License(name, "GNU", "copyleft", (_spdx_tag(name), header, *notices))


def _creative_commons_licenses(code: str, category: str, *titles: str) -> list[License]:
    def build_license(version: str) -> License:
        full_names = (f"Creative Commons {title} {version}" for title in titles)
        url = f"creativecommons.org/licenses/{code}/{version}"
        return License(
            f"CC-{code}-{version}",
            "CC",
            category,
            (f"CC {code} {version}", url, *full_names),
        )

    return [build_license(version) for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]


# Names are SPDX identifiers where available. The longer templates quote the published licence texts.
LICENSES = (
    _spdx_license("CC0-1.0", "public-domain", "CC0 1.0 Universal"),
    _spdx_license(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    _spdx_license(
        "MIT",
        "permissive",
        "under the MIT License",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    License(
        "BSD",
        "BSD",
        "permissive",
        (
            *(_spdx_tag(f"BSD-{clauses}-Clause") for clauses in (2, 3, 4)),
            *(f"BSD {clauses}-Clause License" for clauses in (2, 3, 4)),
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
        ),
    ),
    _spdx_license(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    _spdx_license(
        "Zlib",
        "permissive",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    *_versioned_licenses("Apache", "Apache License", "permissive", "1.0", "1.1", "2.0"),
    *_versioned_licenses("BSL", "Boost Software License", "permissive", "1.0"),
    *_versioned_licenses(
        "MPL", "Mozilla Public License", "copyleft", "1.0", "1.1", "2.0"
    ),
    *_versioned_licenses("EPL", "Eclipse Public License", "copyleft", "1.0", "2.0"),
    *_versioned_licenses(
        "GFDL", "GNU Free Documentation License", "copyleft", "1.1", "1.2", "1.3"
    ),
    _gnu_license("GPL-2.0", "General", "2"),
    _gnu_license("GPL-3.0", "General", "3"),
    _gnu_license("LGPL-2.0", "Library General", "2"),
    _gnu_license("LGPL-2.1", "Lesser General", "2.1"),
    _gnu_license("LGPL-3.0", "Lesser General", "3"),
    _gnu_license("AGPL-3.0", "Affero General", "3"),
    *_creative_commons_licenses("BY", "permissive", "Attribution"),
    *_creative_commons_licenses(
        "BY-SA", "copyleft", "Attribution-ShareAlike", "Attribution-Share Alike"
    ),
    *_creative_commons_licenses(
        "BY-ND", "restricted", "Attribution-NoDerivatives", "Attribution-NoDerivs"
    ),
    *_creative_commons_licenses("BY-NC", "restricted", "Attribution-NonCommercial"),
    *_creative_commons_licenses(
        "BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"
    ),
    *_creative_commons_licenses(
        "BY-NC-ND",
        "restricted",
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ),
    License(
        "All-Rights-Reserved",
        "Reserved",
        "proprietary",
        ("All rights reserved",),
        is_fallback=True,
    ),
)

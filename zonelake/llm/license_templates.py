"""Default licence name and notice templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies the licence ``label``. Key phrases, in braces, must match exactly."""

    label: str
    wording: str


# Unversioned names of the four most common licence families.
FAMILY_TEMPLATES = (
    LicenseTemplate("gpl", "{GNU General Public License}"),
    LicenseTemplate("apache", "{Apache License}"),
    LicenseTemplate("cc-by", "{CC BY}"),
    LicenseTemplate("mit", "{MIT License}"),
)

# Full names and standard notices of public licences, which also distinguish versions and variants.
NOTICE_TEMPLATES = (
    LicenseTemplate("gpl-2.0", "under the {GNU General Public License, version 2}"),
    LicenseTemplate("gpl-3.0", "under the {GNU General Public License, version 3}"),
    LicenseTemplate(
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public "
        "License} as published by the Free Software Foundation; either {version 2} of the License",
    ),
    LicenseTemplate(
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public "
        "License} as published by the Free Software Foundation, either {version 3} of the License",
    ),
    LicenseTemplate("lgpl", "{GNU Lesser General Public License}"),
    LicenseTemplate("agpl", "{GNU Affero General Public License}"),
    LicenseTemplate("gfdl", "{GNU Free Documentation License}"),
    LicenseTemplate("apache-2.0", "the {Apache License}, Version {2.0}"),
    LicenseTemplate("mpl-2.0", "the {Mozilla Public License}, v. {2.0}"),
    LicenseTemplate("epl", "{Eclipse Public License}"),
    LicenseTemplate("bsl-1.0", "the {Boost Software License}, Version {1.0}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
    LicenseTemplate("cc0", "{CC0 1.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)

TEMPLATES = FAMILY_TEMPLATES + NOTICE_TEMPLATES

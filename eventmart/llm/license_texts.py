"""Text templates used to detect common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text and its label. A `verbatim` template requires a word-for-word match."""

    label: str
    text: str
    verbatim: bool = False


# Short phrases that identify a license unambiguously.
PHRASES = (
    Template("mit", "under the MIT license", verbatim=True),
    Template("apache-2", "Apache License, Version 2", verbatim=True),
    Template("cc-by-nc", "CC BY-NC", verbatim=True),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    " Public License as published by the Free Software Foundation, either version {} of the License"
)
_GNU_LICENSES = (
    ("gpl-2", "General", "2"),
    ("gpl-3", "General", "3"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3", "Lesser General", "3"),
    ("agpl-3", "Affero General", "3"),
)

# Standard license notices and opening grant clauses, which are often reflowed or lightly edited.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template("cc-by", "Creative Commons Attribution 4.0 International"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("all-rights-reserved", "All rights reserved"),
    *(
        Template(label, _GNU_NOTICE.format(*gnu_args))
        for label, *gnu_args in _GNU_LICENSES
    ),
    *(
        Template(label, f"GNU {family} Public License, version {version}")
        for label, family, version in _GNU_LICENSES
    ),
)

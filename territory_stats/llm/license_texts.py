"""Phrases and notice templates used to detect common public licences."""

# Maps phrases that name a licence, matched as consecutive words, to the licence label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# (label, text) pairs: a distinctive sentence from the standard notice, or a common short notice.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "terms of the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
    ),
)

"""Signature rules for licences: patterns for each licence's names, in each way of granting it.

A rule has a priority; a detection inside one of higher priority is suppressed. Patterns apply to
text with A-Z in lower case.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Label, keyword, pattern of the name. Any match contains the keyword, a single word: between words there may
# be any white space.
NAMES = [
    ("gpl", "gnu", r"gnu\s+general\s+public\s+licen[sc]e"),
    ("gpl", "gpl", r"(?:gnu\s+)?gpl(?:[- ]?v?[123](?:\.0)?)?"),
    ("lgpl", "lesser", r"(?:gnu\s+)?lesser\s+general\s+public\s+licen[sc]e"),
    ("lgpl", "library", r"(?:gnu\s+)?library\s+general\s+public\s+licen[sc]e"),
    ("lgpl", "lgpl", r"lgpl(?:[- ]?v?[23](?:\.[01])?)?"),
    ("agpl", "affero", r"(?:gnu\s+)?affero\s+general\s+public\s+licen[sc]e"),
    ("agpl", "agpl", r"agpl(?:[- ]?v?3(?:\.0)?)?"),
    ("apache", "apache", r"apache\s+(?:software\s+)?licen[sc]e"),
    ("apache", "apache-2", r"apache-2(?:\.0)?"),
    ("mit", "mit", r"(?:the\s+)?mit\s+licen[sc]e"),
    ("mit", "expat", r"expat\s+licen[sc]e"),
    ("bsd", "bsd", r"(?:[0234][- ]clause\s+|new\s+|simplified\s+|modified\s+)?bsd\s+licen[sc]e"),
    ("bsd", "bsd-", r"bsd-[0234]-clause"),
    ("mpl", "mozilla", r"mozilla\s+public\s+licen[sc]e"),
    ("mpl", "mpl", r"mpl[- ]?(?:v?[12]\.[01])"),
    ("epl", "eclipse", r"eclipse\s+public\s+licen[sc]e"),
    ("epl", "epl-", r"epl-[12]\.0"),
    ("cc-by-nc-nd", "deriv", r"creative\s+commons\s+attribution[- ]+non-?commercial[- ]+no-?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "commercial", r"creative\s+commons\s+attribution[- ]+non-?commercial[- ]+share-?alike"),
    ("cc-by-nc", "commercial", r"creative\s+commons\s+attribution[- ]+non-?commercial"),
    ("cc-by-nd", "deriv", r"creative\s+commons\s+attribution[- ]+no-?deriv(?:ative)?s"),
    ("cc-by-sa", "alike", r"creative\s+commons\s+attribution[- ]+share-?alike"),
    ("cc-by", "attribution", r"creative\s+commons\s+attribution"),
    ("cc-by-nc-nd", "by-nc-nd", r"cc[- ]by-nc-nd"),
    ("cc-by-nc-sa", "by-nc-sa", r"cc[- ]by-nc-sa"),
    ("cc-by-nc", "by-nc", r"cc[- ]by-nc"),
    ("cc-by-nd", "by-nd", r"cc[- ]by-nd"),
    ("cc-by-sa", "by-sa", r"cc[- ]by-sa"),
    ("cc-by", "cc", r"cc[- ]by"),
    ("cc0", "cc0", r"cc0(?:[- ]1\.0)?"),
    ("public-domain", "domain", r"(?:dedicated\s+to|released\s+into|in)\s+the\s+public\s+domain"),
    ("unlicense", "unlicense", r"the\s+unlicense|spdx:unlicense"),
    ("isc", "isc", r"isc\s+licen[sc]e"),
    ("zlib", "zlib", r"zlib(?:/libpng)?\s+licen[sc]e"),
    ("boost", "boost", r"boost\s+software\s+licen[sc]e"),
    ("artistic", "artistic", r"artistic\s+licen[sc]e"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl", "font", r"(?:sil\s+)?open\s+font\s+licen[sc]e"),
    ("eupl", "european", r"european\s+union\s+public\s+licen[sc]e"),
    ("odbl", "database", r"open\s+database\s+licen[sc]e"),
    ("gfdl", "documentation", r"(?:gnu\s+)?free\s+documentation\s+licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql\s+licen[sc]e"),
    ("proprietary", "rights", r"all\s+rights\s+reserved"),
]

# Label, keyword and pattern of sentences that only the licence's own text holds.
TEXTS = [
    ("mit", "granted", r"permission\s+is\s+hereby\s+granted,?\s+free\s+of\s+charge,?\s+to\s+any\s+person\s+obtaining"),
    ("boost", "granted", r"permission\s+is\s+hereby\s+granted,?\s+free\s+of\s+charge,?\s+to\s+any\s+person\s+or\s+organization\s+obtaining"),
    ("isc", "fee", r"permission\s+to\s+use,\s+copy,\s+modify,\s+and(?:/or)?\s+distribute\s+this\s+software\s+for\s+any\s+purpose\s+with\s+or\s+without\s+fee"),
    ("bsd", "redistribution", r"redistribution\s+and\s+use\s+in\s+source\s+and\s+binary\s+forms"),
    ("zlib", "misrepresented", r"the\s+origin\s+of\s+this\s+software\s+must\s+not\s+be\s+misrepresented"),
    ("unlicense", "unencumbered", r"this\s+is\s+free\s+and\s+unencumbered\s+software(?:\s+released\s+into\s+the\s+public\s+domain)?"),
    ("proprietary", "reproduced", r"no\s+part\s+of\s+this\s+(?:publication|document|book|work)\s+may\s+be\s+reproduced"),
]

VERSION = r"(?:[\s,]+(?:version|v\.?)?\s*\d+(?:\.\d+)*(?:\s+international)?(?:\s+or\s+(?:any\s+)?later(?:\s+version)?)?)"

# How a licence is given: priority, confidence, pattern around the name.
GRANTS = [
    (6, 1.0, r"spdx-license-identifier:\s*(?:{name}){version}?"),
    (5, 0.95, r"(?:licen[sc]ed|released|distributed|published|available)\s+under\s+(?:the\s+)?(?:terms\s+of\s+(?:the\s+)?)?(?:{name}){version}?"),
    (4, 0.9, r"(?:subject\s+to|governed\s+by|covered\s+by)\s+(?:the\s+)?(?:terms\s+of\s+(?:the\s+)?)?(?:{name}){version}?"),
    (3, 0.8, r"licen[sc]e\s*[:=]\s*(?:the\s+)?(?:{name}){version}?"),
    (2, 0.7, r"(?:{name}){version}"),
    (1, 0.5, r"(?:{name})"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    priority: int
    confidence: float
    pattern: re.Pattern


def all_rules() -> list[Rule]:
    """The licences' own texts, then every name in every way of granting it, by falling priority."""
    rules = [
        Rule(label, keyword, priority, confidence, re.compile(rf"(?<!\w)(?:{form.format(name=name, version=VERSION)})(?!\w)"))
        for priority, confidence, form in GRANTS
        for label, keyword, name in NAMES
    ]
    # A licence's own text says more than a name inside it.
    return [Rule(label, keyword, 7, 0.95, re.compile(rf"(?<!\w)(?:{text})(?!\w)")) for label, keyword, text in TEXTS] + rules


# Phrases whose words, one behind the other whatever stands between them, always name a licence.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

"""Licence notices and identifier expressions in texts.

One Aho-Corasick automaton finds licence names, phrases of licence notices and
the tag of an SPDX identifier among a text's lower-case words.  The expression
behind a tag, such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``,
is parsed with the shunting-yard algorithm: its licences become labels, and it
is permissive if and/or/with leave a way to use the text under a permissive
licence.  Only names that follow those of known licence families count, so prose
behind an expression is no part of it.

NULL and empty texts have no words and no labels.  A broken expression, or one
that starts with an unknown name, adds the label ``unknown``.  Repeated rows get equal results.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Names of licences, whose places are reported.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Phrases of notices that name no licence above.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: Licence families; identifiers add a version, a variant or both to them.
FAMILIES = (
    "0bsd", "aal", "afl", "agpl", "apache", "apl", "apsl", "artistic", "beerware", "blueoak", "bsd", "bsl",
    "bzip2", "cal", "catosl", "cc", "cc0", "cddl", "cecill", "cern-ohl", "cpal", "cpl", "curl", "ecl", "efl",
    "epl", "eudatagrid", "eupl", "fair", "ftl", "gfdl", "gpl", "hpnd", "icu", "ijg", "intel", "ipl", "isc",
    "lgpl", "liliq", "libpng", "lpl", "lppl", "mit", "mpl", "ms-pl", "ms-rl", "mulanpsl", "ncsa", "odbl",
    "odc-by", "ofl", "openssl", "osl", "php", "postgresql", "psf", "python", "qpl", "ruby", "sgi-b", "sleepycat",
    "sspl", "unicode", "unlicense", "upl", "vim", "w3c", "wtfpl", "x11", "zlib", "zpl",
)
PERMISSIVE = ("mit", "apache", "bsd", "isc", "cc-by-4", "cc-by-3", "cc0", "zlib", "unlicense", "bsl", "0bsd")

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TOKEN = re.compile(r"[ \t\r\f\v]*([()]|[A-Za-z0-9.+:-]+)")
_LEAD = re.compile(r"[ \t:\"'*]*")
_KNOWN = re.compile(rf"(?:{'|'.join(sorted(FAMILIES, key=len, reverse=True))})"
                    r"(?:v?[0-9][0-9.]*)?(?:-[a-z0-9.]+)*\+?|(?:documentref-[a-z0-9.-]+:)?licenseref-[a-z0-9.-]+")
_EXCEPTION = re.compile(r"[a-z0-9.-]*(?:exception|note)[a-z0-9.-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def evaluate(text: str, at: int = 0) -> tuple[list[str], bool] | None:
    """The licences of the expression at a place, and whether it is permissive; None if it is broken.

    Only the part that can be an expression is read, up to the end of the line
    at most, so text may follow it.
    """
    values: list[tuple[list[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        right, left = values.pop(), values.pop()
        if operator == "with":  # an exception only adds permissions
            values.append(left)
        else:
            free = left[1] and right[1] if operator == "and" else left[1] or right[1]
            values.append((left[0] + right[0], free))

    operand, depth = True, 0
    while match := _TOKEN.match(text, at):
        token = match[1].lower()
        if operand and token == "(":
            waiting.append(token)
            depth += 1
        elif operand and token not in _BINDS and token != ")":
            name = token.strip(".:")
            after = waiting[-1] if waiting else None
            if not (_EXCEPTION if after == "with" else _KNOWN).fullmatch(name):
                if after in _BINDS:  # the word before was prose too
                    waiting.pop()
                    operand = False
                break
            values.append(([name], name.startswith(PERMISSIVE)))
            operand = False
        elif not operand and token in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[token]:
                apply()
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and depth:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
            depth -= 1
        else:
            break
        at = match.end()
    if operand or depth:
        return None
    while waiting:
        apply()
    licences, free = values[0]
    return sorted(set(licences)), free


def automaton() -> ahocorasick.Automaton:
    """Finds the phrases in words joined, led and followed by single spaces."""
    found = ahocorasick.Automaton()
    for phrase, label in NAMES.items():
        found.add_word(f" {phrase} ", (len(phrase) + 2, "name", label))
    for phrase, label in NOTICES.items():
        found.add_word(f" {phrase} ", (len(phrase) + 2, "notice", label))
    found.add_word(f" {TAG} ", (len(TAG) + 2, "tag", ""))
    found.make_automaton()
    return found


def scan(text: bytes, phrases: ahocorasick.Automaton) -> dict:
    """Places of licence names, and all labels, of one text."""
    words = text.translate(_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    names, labels, places, score, permissive = set(), set(), [], 0.0, None
    spans, letters, before, word = None, "", 0, -1
    for end, (length, kind, label) in phrases.iter(line):
        start = end - length + 1
        # words up to the hit: spaces up to it, less the leading one; hits may start before the last
        word += line.count(" ", before, start + 1) if start >= before else -line.count(" ", start + 1, before)
        before = start + 1
        if kind == "name":
            places.append(word)
            names.add(label)
            score = max(score, 0.6)
        elif kind == "notice":
            labels.add(label)
            score = max(score, 0.8)
        else:
            if spans is None:  # one character a byte, so that places agree
                spans, letters = [m.end() for m in _WORD.finditer(text)], text.decode("latin-1")
            found = evaluate(letters, _LEAD.match(letters, spans[word + 2]).end())
            labels |= set(found[0]) if found else {"unknown"}
            if found:
                permissive = found[1] if permissive is None else permissive and found[1]
                score = 1.0
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": min(places, default=None), "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(names)), "labels": ",".join(sorted(names | labels)),
        "score": score, "permissive": permissive,
    }


FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
    ("score", pa.float64()), ("permissive", pa.bool_())])


def scan_licenses(text: Column) -> Column:
    """Licence findings of each whole text.

    ``n_base`` counts the places of licence names, ``first_word`` and
    ``last_word`` are the first and last of them in words from 0.
    ``base_labels`` has the named licences, ``labels`` also those of notices
    and expressions.  ``score`` is 0.6 for a name, 0.8 for a notice and 1 for
    a valid expression.  ``permissive`` is NULL without an expression.
    """
    @F.arrow_udf("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
                 "base_labels:string,labels:string,score:double,permissive:boolean>")
    def scanned(texts: pa.Array) -> pa.Array:
        phrases = automaton()
        return pa.array([scan(t.as_py() or b"", phrases) for t in texts], FOUND)

    return scanned(text.cast("binary"))

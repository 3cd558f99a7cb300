"""Secret scans: a keyword automaton finds the few places where a secret can
start, anchored expressions decide there, and checksums embedded in a
credential confirm it.

Kinds, in the order in which spans at the same place are listed:

* ``assign`` - a value of six or more characters assigned to a password-like name
* ``access`` - an access key id: ``AKIA`` and at least 16 capitals or digits
* ``hex``    - 24 or more lower-case hexadecimal digits
* ``github``, ``npm`` - access tokens whose last six characters are the CRC-32
  of the ones before, in base 62; a token with a wrong checksum is not reported
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from metrosense.llm.texts import ascii_lower

KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = ("assign", "access", "hex")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
#: Prefixes of tokens that carry a checksum, by kind.
CHECKED_PREFIXES = {"github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "npm": ("npm_",)}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]+")
CHECKED = re.compile(r"[A-Za-z0-9]{36}(?![A-Za-z0-9])")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24
#: Any run of MIN_HEX digits holds a window of this length; the automaton knows them all.
HEX_WINDOW = 4
PLACEHOLDER = "[redacted]"


def crc_base62(body: str) -> str:
    """The six-character checksum that ends a checked token."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def keyword_automaton() -> ahocorasick.Automaton:
    """One automaton over the lower-cased keywords of every kind."""
    automaton = ahocorasick.Automaton()
    for word in ASSIGN_WORDS:
        automaton.add_word(word, ("assign", len(word)))
    automaton.add_word("akia", ("access", 4))
    for kind, prefixes in CHECKED_PREFIXES.items():
        for prefix in prefixes:
            automaton.add_word(prefix, (kind, len(prefix)))
    for digits in product("0123456789abcdef", repeat=HEX_WINDOW):
        automaton.add_word("".join(digits), ("hex", HEX_WINDOW))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, ordered by start, then kind. A match
    that fails its length test still uses up its characters, as in a search
    from left to right."""
    lowered = ascii_lower(text)
    done = dict.fromkeys(KINDS, 0)
    spans = []
    for last, (kind, size) in automaton.iter(lowered):
        start = last + 1 - size
        if start < done[kind]:
            continue
        if kind == "hex":
            if not (match := HEX_RUN.match(text, start)):
                continue
            done[kind] = match.end()
            if match.end() - start >= MIN_HEX:
                spans.append((start, match.end(), kind))
        elif kind == "assign":
            if match := ASSIGN.match(lowered, start):
                done[kind] = match.end()
                if len(match[2]) >= MIN_VALUE:
                    spans.append((start, match.end(), kind))
        elif kind == "access":
            if match := ACCESS.match(text, start):
                done[kind] = match.end()
                if match.end() - start >= MIN_ACCESS:
                    spans.append((start, match.end(), kind))
        elif text.startswith(lowered[start:last + 1], start) and (match := CHECKED.match(text, last + 1)):
            if crc_base62(match[0][:-6]) == match[0][-6:]:
                done[kind] = match.end()
                spans.append((start, match.end(), kind))
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(spans, key=lambda s: (s[0], order[s[2]]))


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every stretch covered by spans replaced by a placeholder."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (start, end,
    kind) in code points, end exclusive. A null or empty text has none; other
    columns are not carried."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = keyword_automaton()
        for pdf in batches:
            yield pd.DataFrame({"id": pdf["id"], "secrets": [
                [{"start": s, "end": e, "kind": k} for s, e, k in find_spans(t, automaton)] if isinstance(t, str) else []
                for t in pdf["text"]]})

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        scan, f"id {kind}, secrets array<struct<start: bigint, end: bigint, kind: string>>")
    return found.withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by
    ``[redacted]``. Texts without a secret, null and empty ones stay as they are."""
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = keyword_automaton()
        for texts in batches:
            yield pd.Series([redact(t, find_spans(t, automaton)) if isinstance(t, str) else None for t in texts], dtype=object)

    return docs.withColumn(text_col, F.pandas_udf(mask, "string")(F.col(text_col)))


def secret_digest(spans: DataFrame) -> DataFrame:
    """Counts per base kind, a hash of the base spans and the text form of all
    spans, from the output of :func:`scan_secrets`."""
    def listed(array):
        return F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return spans.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

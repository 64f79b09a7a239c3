"""Secrets in texts: fixed patterns, and an assignment-aware reading of source and configuration syntax.

The reader looks at every ``=`` and ``:``, takes the name before it and the
literal behind it, follows names that were given a literal earlier in the
text, and scores each literal by how sensitive its name is and how random its
value looks. A type between the name and the ``=`` is read as such. So ``db_pwd = "x9!kQ..."`` and ``login(auth=KEY)`` after
``KEY = "..."`` are found without a pattern for the value.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from landgrid import session
from landgrid.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED, LEAST_ACCESS = 6, 20

#: How much a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "auth": 0.7, "authorization": 0.8, "bearer": 0.9, "private": 0.7,
    "key": 0.7, "privatekey": 1.0, "signature": 0.6, "salt": 0.6, "pin": 0.5, "pass": 0.8,
}
PLACEHOLDERS = {"changeme", "example", "password", "redacted", "undefined", "your_password", "placeholder"}
LEAST_SCORE = 0.5
#: Literals with spaces are mostly prose, so only names of at least this score make them secrets.
LEAST_NAME_FOR_PHRASES = 0.8

SEPARATOR = re.compile(r"[=:]+>?")
#: The name before a separator, matched from there backwards on the reversed text.
NAME_BACKWARDS = re.compile(r"""[\x20\t]*(?:\]\d*\[|["'\]]{0,2})([\w.$-]*[A-Za-z_$])""", re.ASCII)
_TYPE = r"""(?:&(?:'\w+[\x20\t]+)?)?[*?]*(?:\[\d*\])*[A-Za-z_]\w*(?:(?:\.|::)\w+)*(?:\[[^=\n]*\]|<[^=\n]*>|\(\d+\))?[?*]?"""
#: ``name: type`` or ``name type`` before an ``=``.
DECLARED = re.compile(
    rf"""(?<![\w.$-])(?!private\b)([A-Za-z_$][\w.$-]*)(?:["']?[?!]?[\x20\t]*:[\x20\t]*{_TYPE}(?:[\x20\t]*\|[\x20\t]*{_TYPE})*|[\x20\t]+{_TYPE})[\x20\t]*$""", re.ASCII)
TYPES = {"string", "str", "text", "char", "varchar", "nvarchar", "bytes", "byte", "any", "object"}
LITERAL = re.compile(r"""[\x20\t]*(?:(["'`])((?:\\.|(?!\1)[^\\\n])*)\1|([^\s"'`,;(){}\[\]]+))""")
PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", re.ASCII)
REFERENCE = re.compile(r"\$?\{?([A-Za-z_$][\w.$-]*)\}?$", re.ASCII)

KINDS = ["assign", "access", "hex", "literal"]
SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()), StructField("value_start", LongType())]))
REDACTED = "[REDACTED]"


def name_score(name: str) -> float:
    parts = [p.lower() for p in PARTS.findall(name)]
    return max((SENSITIVE.get(p, 0.0) for p in [*parts, *map("".join, zip(parts, parts[1:]))]), default=0.0)


def value_score(value: str) -> float:
    """0 for words, placeholders and references; up to 1 for long, varied values."""
    if len(value) < 8 or value.lower() in PLACEHOLDERS or value[0] in "<$%{[":
        return 0.0
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w]"))
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, entropy / 4) * min(1.0, 0.4 + 0.3 * (kinds - 1) + 0.02 * len(value))


def is_secret(name: str, value: str) -> bool:
    named = name_score(name)
    if named < LEAST_SCORE or named < LEAST_NAME_FOR_PHRASES and re.search(r"\s", value):
        return False
    return named * value_score(value) >= LEAST_SCORE


def assigned_literals(text: str) -> list[tuple[str, int, int]]:
    """``(name, start, end)`` of every literal that a name is given, directly or through an earlier name.

    In ``name: type = literal`` and ``name type = literal`` the literal belongs to the declared
    name. It also counts for the word before the ``=``, as in ``note: password = literal``.
    """
    pairs, constants, at, statement, backwards = [], {}, 0, 0, text[::-1]
    for separator in SEPARATOR.finditer(text):
        if separator.start() < at:
            continue
        value = LITERAL.match(text, separator.end())
        if not value:
            continue
        start, end = value.span(2 if value[1] else 3)
        earlier = None if value[1] else REFERENCE.match(text, start, end)
        known = earlier and earlier[1] in constants
        name, declared = NAME_BACKWARDS.match(backwards, len(text) - separator.start()), None
        if separator[0] == "=":
            if value[1] or known:
                # A declaration begins after the last assignment, in the same line and behind any semicolon.
                statement = max(statement, text.rfind("\n", statement, separator.start()) + 1, text.rfind(";", statement, separator.start()) + 1)
                declared = DECLARED.search(text[statement: separator.start()])
            if declared:  # what stands between the declared name and the sign is its type, not a literal
                while pairs and pairs[-1][1] >= statement + declared.end(1):
                    pairs.pop()
            statement = separator.end()
        names = [n for n in (name and name[1][::-1], declared and declared[1]) if n]
        if not names:
            continue
        if known:
            start, end = constants[earlier[1]]
        elif value[1]:
            at = value.end()
        constants.update((n, (start, end)) for n in names if n.lower() not in TYPES)
        pairs += [(n, start, end) for n in names]
    return pairs


def find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, value_start)`` in code points, by start and then kind; the value runs to the end."""
    found = [("access", *m.span(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    found += [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
        known = list(found)
        literals = {(s, e) for name, s, e in assigned_literals(text) if is_secret(name, text[s:e])}
        found += [("literal", s, e, s) for s, e in literals if not any(a <= s and e <= b for _, a, b, _ in known)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


@arrow_udf(SPANS)
def secret_spans(text: pa.Array) -> pa.Array:
    rows = [[dict(zip(("kind", "start", "end", "value_start"), x)) for x in find_secrets(t or "")] for t in text.to_pylist()]
    fields = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_start", pa.int64())])
    return pa.array(rows, pa.list_(fields))


@arrow_udf(StringType())
def redact(text: pa.Array) -> pa.Array:
    """The text with every secret value replaced by ``[REDACTED]``; a null stays null."""

    def clean(t: str | None) -> str | None:
        found = find_secrets(t) if t else []
        if not found:
            return t
        out, at = [], 0
        for start, end in sorted((v, e) for _, _, e, v in found):
            if start >= at:
                out += [t[at:start], REDACTED]
            at = max(at, end)
        return "".join([*out, t[at:]])

    return pa.array([clean(t) for t in text.to_pylist()], pa.string())


def secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of all secrets of each row; null and empty texts have none."""
    session.ship_package(documents.sparkSession)
    return documents.select("doc_id", secret_spans.asNondeterministic()("text").alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: matches of each fixed pattern, a digest of their places, and the places of all secrets."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_joined(F.filter(spans, lambda x: x.kind != "literal")), 256).alias("base_sha256"), _joined(spans).alias("spans"))

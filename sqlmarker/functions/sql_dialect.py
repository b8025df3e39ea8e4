"""Preparing submitted SQL text for Spark.

Homework answers are written for a database whose text comparisons ignore
letter case: `city = 'velmora'` and `title LIKE '%Sales%'` match 'Velmora' and
'Sales Manager'.  Spark compares text by its bytes.  Rather than collate whole
columns (which would also merge 'BELMORA' and 'Belmora' in GROUP BY and
DISTINCT, where the homework keeps them apart), each quoted text literal is
given the case-insensitive `UTF8_LCASE` collation and `LIKE` becomes `ILIKE`.
A comparison with a literal then ignores case while grouping, sorting and
joins between columns keep exact text.

The text is also made safe to hand to `spark.sql`: a trailing semicolon is
removed and the statement is wrapped in parentheses, so only a query parses;
`DROP`, `USE`, `INSERT` and other commands fail instead of running.  Functions
that reach outside SQL (`reflect`, `java_method`, script transforms) are
refused outright, however their names are quoted, and so is the IDENTIFIER
clause, which could build such a name from text.  This is a guard for a grader, not a sandbox: run real
submissions with read-only data and a low-privilege account.
"""

from __future__ import annotations

import re

# Tokens that must be copied unchanged: quoted text, quoted identifiers, comments.
_TOKEN = re.compile(
    r"""
    (?P<single>'(?:[^'\\]|\\.|'')*')            # 'text', with \' or '' escapes
  | (?P<double>"(?:[^"\\]|\\.|"")*")            # "text" (a string literal in Spark)
  | (?P<ident>`(?:[^`]|``)*`)                   # `identifier`
  | (?P<line>--[^\n]*)                          # -- comment to end of line
  | (?P<block>/\*.*?\*/)                        # /* comment */
    """,
    re.VERBOSE | re.DOTALL,
)

_LIKE = re.compile(r"(?i)(?<![A-Za-z0-9_])LIKE(?![A-Za-z0-9_])")
# A literal right after one of these words is typed (DATE '2020-01-01') or an
# escape character, and must keep its plain string type.
_TYPED_BEFORE = re.compile(
    r"(?i)(?:^|[^A-Za-z0-9_])(DATE|TIMESTAMP|TIMESTAMP_NTZ|TIMESTAMP_LTZ|INTERVAL|X|ESCAPE|COLLATE|TIME)\s*$"
)
_COLLATE_AFTER = re.compile(r"(?i)^\s*COLLATE\b")
_INTERVAL_UNIT_AFTER = re.compile(
    r"(?i)^\s*(YEAR|MONTH|WEEK|DAY|HOUR|MINUTE|SECOND|MILLISECOND|MICROSECOND)S?\b"
)
_FORBIDDEN = re.compile(r"(?i)(?<![A-Za-z0-9_])(reflect|try_reflect|java_method|identifier)\s*\(")
_TRANSFORM = re.compile(r"(?i)(?<![A-Za-z0-9_])TRANSFORM\s*\(")
_USING_SCRIPT = re.compile(r"(?i)(?<![A-Za-z0-9_])USING\s*['\"]")

CASE_INSENSITIVE_COLLATION = "UTF8_LCASE"


class UnsafeStatement(ValueError):
    """The statement calls into the JVM or runs a script; it is never executed."""


def strip_terminator(sql: str) -> str:
    """Surrounding white space and trailing semicolons removed."""
    return re.sub(r"[\s;]+$", "", sql).strip()


def case_insensitive_literals(sql: str) -> str:
    """Add the case-insensitive collation to text literals and turn LIKE into ILIKE."""
    out: list[str] = []
    pos = 0
    for m in _TOKEN.finditer(sql):
        out.append(_LIKE.sub("ILIKE", sql[pos : m.start()]))
        token = m.group(0)
        out.append(token)
        if m.lastgroup in ("single", "double"):
            before = "".join(out[:-1])
            after = sql[m.end() :]
            if not (
                _TYPED_BEFORE.search(before)
                or _COLLATE_AFTER.match(after)
                or _INTERVAL_UNIT_AFTER.match(after)
            ):
                out.append(f" COLLATE {CASE_INSENSITIVE_COLLATION}")
        pos = m.end()
    out.append(_LIKE.sub("ILIKE", sql[pos:]))
    return "".join(out)


def check_safe(sql: str) -> None:
    """Refuse JVM reflection and script transforms; quoted names count as code, quoted text does not."""
    code = _TOKEN.sub(lambda m: m.group()[1:-1] if m.lastgroup == "ident" else " ", sql)
    if _FORBIDDEN.search(code) or (_TRANSFORM.search(code) and _USING_SCRIPT.search(sql)):
        raise UnsafeStatement("statement calls a JVM method or an external script")


def prepare_query(sql: str) -> str:
    """The text handed to spark.sql: terminator removed, literals collated, wrapped."""
    body = strip_terminator(sql)
    if not body:
        raise ValueError("blank statement")
    check_safe(body)
    return "(" + case_insensitive_literals(body) + "\n)"

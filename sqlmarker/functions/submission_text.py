"""Column expressions that turn uploaded SQL files into numbered answers.

A submitted file holds one answer per question, each after a `/* ... */`
comment, in question order.  The grader's reading of a file is, step by step:

1. decode the bytes as UTF-8 (files that are not valid UTF-8 are set aside)
   and drop a leading byte-order mark;
2. turn every CR, LF and tab into one space, so a CRLF becomes two spaces
   and a `--` comment runs to the end of its answer;
3. strip leading white space;
4. answer n is the text from the end of the n-th `*/` to the next `/*` or the
   end of the text (text before the first `*/` is dropped, blanks are kept);
5. the statement to run is what follows the answer's first `#`, if any.

All steps are built-in expressions evaluated on executors; no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: every `*/`, with a look-ahead capturing the text up to the next `/*`
# or the end.  Matching `*/` alone (not the answer) lets answers that contain a
# stray `*/` overlap, as the n-th `*/` rule requires.  The possessive loops keep
# the regex engine from recursing once per character on long pasted output.
ANSWER_PATTERN = r"\*/(?=((?:[^/]++|/(?!\*))*+))"

# Leading keywords of statements that change or switch the database instead of
# querying it.  GRADING_COMMANDS are never run by the grader; REVIEW_COMMANDS is
# the wider list reported for review.
GRADING_COMMANDS = ("USE", "DROP", "CREATE", "ALTER", "INSERT", "DELETE", "UPDATE", "SET")
REVIEW_COMMANDS = ("USE", "DROP", "CREATE", "ALTER", "INSERT", "DELETE", "UPDATE", "TRUNCATE", "SET", "GRANT")


def is_hidden(file_name: Column) -> Column:
    """File names starting with '.' or '_' (e.g. `.DS_Store`) are not submissions."""
    return file_name.startswith(".") | file_name.startswith("_")


def is_valid_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def decode_utf8(content: Column) -> Column:
    """Decoded text without a leading byte-order mark; NULL when not valid UTF-8."""
    text = F.try_validate_utf8(content.cast("string"))
    return F.regexp_replace(text, r"^\uFEFF", "")


def flatten_whitespace(text: Column) -> Column:
    """Each CR, LF and tab becomes one space; then leading white space is removed."""
    flat = F.translate(text, "\r\n\t", "   ")
    return F.regexp_replace(flat, r"^\s+", "")


def cut_answers(flat: Column) -> Column:
    """array<string> of the answers of a flattened file, in question order."""
    return F.regexp_extract_all(flat, F.lit(ANSWER_PATTERN), 1)


def after_first_hash(answer: Column) -> Column:
    """The text after the first '#', or the whole answer when it has none."""
    pos = F.instr(answer, "#")
    return F.when(pos > 0, F.substring(answer, pos + 1, 1 << 30)).otherwise(answer)


def student_from_file_name(file_name: Column) -> Column:
    """The part before the first '_'; NULL when there is none or it is empty."""
    head = F.substring_index(file_name, "_", 1)
    return F.when(F.instr(file_name, "_") > 1, head)


def display_name(student: Column) -> Column:
    """First character upper-cased, the rest lower-cased."""
    return F.concat(F.upper(F.substring(student, 1, 1)), F.lower(F.substring(student, 2, 1 << 30)))


def statement_text(sql: Column) -> Column:
    """The form under which an answer is run: trimmed, without trailing ';'.

    Answers that differ only in surrounding white space or a trailing
    semicolon are one statement and run once.
    """
    return F.trim(F.regexp_replace(sql, r"[\s;]+$", ""))


def leading_command(sql: Column, commands: tuple[str, ...] = GRADING_COMMANDS) -> Column:
    """The command keyword a statement starts with (upper-cased), else NULL."""
    pattern = r"(?i)^\s*(" + "|".join(commands) + r")\b"
    word = F.regexp_extract(sql, pattern, 1)
    return F.when(word != "", F.upper(word))

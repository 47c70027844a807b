"""How a site writes its logs: level and resume words, tags and times.

A ``LogFormat`` turns into column expressions, so lines in a site's own format
are parsed where they are read, like the usual ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultscope.functions.text import checked_timestamp, log_time_prefix, time_from_prefix

USUAL_TIME = "M-d-y H:m:s"


def _groups(layout: str, capture: bool) -> str:
    """The regular expression of a time layout, with a group per field if asked."""
    def field(match: re.Match) -> str:
        digits = "[0-9]{1,2}" if len(match[0]) == 1 else "[0-9]{%d}" % len(match[0])
        return f"({digits})" if capture else digits
    return re.sub(r"([MdyHms])\1*", field, layout)


@dataclass(frozen=True)
class LogFormat:
    """``time_layouts`` stand at a line's start, before a space or its end.  In
    them, M, d, y, H, m and s are fields of one or two digits, and a repeated
    letter one of just so many digits; years below 100 are 20yy.  The first
    layout that fits a line counts.  Tags consist of ASCII letters, digits and
    ``tag_marks``; the words match in any case."""
    error_word: str = "error"
    resume_word: str = "resume"
    resume_marker: str = "treatment"
    tag_marks: str = "_"
    time_layouts: tuple[str, ...] = (USUAL_TIME,)

    def cause(self, line: str) -> Column:
        """The first parenthesised group of tag characters only, or null."""
        return F.nullif(F.regexp_extract(line, rf"\(([A-Za-z0-9{re.escape(self.tag_marks)}]+)\)", 1), F.lit(""))

    def time_text(self, line: str) -> Column:
        """The time as written at the start of a line, or null."""
        texts = [log_time_prefix(line) if layout == USUAL_TIME else
                 F.nullif(F.regexp_extract(line, rf"^({_groups(layout, False)})( |\z)", 1), F.lit("")) for layout in self.time_layouts]
        return F.coalesce(*texts)

    def time(self, text: str) -> Column:
        """The timestamp that a ``time_text`` stands for; null if there is no such time."""
        if self.time_layouts == (USUAL_TIME,):
            return time_from_prefix(text)
        found = F.lit(None).cast("timestamp_ntz")
        for layout in reversed(self.time_layouts):
            pattern, fields = rf"^{_groups(layout, True)}\z", re.sub(r"([MdyHms])\1*|.", r"\1", layout)
            part = lambda letter: F.regexp_extract(text, pattern, fields.index(letter) + 1).try_cast("int")
            year = F.when(part("y") < 100, part("y") + 2000).otherwise(part("y"))
            found = F.when(F.col(text).rlike(pattern), checked_timestamp(year, *map(part, "MdHms"))).otherwise(found)
        return found

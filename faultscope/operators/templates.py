"""Message templates: log lines with their variable parts masked.

A template is the line without its leading time, with the level upper-cased,
every parenthesised tag replaced by ``(*)``, hexadecimal values by ``<hex>``
and numbers by ``<num>``.  Lines sharing a template are one message type; the
counts are plain aggregations, so the job scales with the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.text import contains_word

LEADING_TIME = r"^\s*[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,4}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?\s*"
TAG = r"\([A-Za-z0-9_]+\)"
HEX = r"\b0[xX][0-9a-fA-F]+\b"
NUMBER = r"[0-9]+(\.[0-9]+)?"


def message_template(line: str | Column = "line") -> Column:
    text = F.col(line) if isinstance(line, str) else line
    body = F.regexp_replace(F.regexp_replace(text, LEADING_TIME, ""), r"\s+\z", "")
    level = F.upper(F.regexp_extract(body, r"^(\S+)", 1))
    rest = F.regexp_replace(body, r"^\S+", "")
    masked = F.regexp_replace(F.regexp_replace(F.regexp_replace(rest, TAG, "(*)"), HEX, "<hex>"),
                              NUMBER, "<num>")
    return F.concat(level, masked)


def mine_templates(positions: DataFrame, min_positions: int = 2) -> DataFrame:
    """Templates occurring at ``min_positions`` or more line positions.

    ``positions`` has one row per line position with ``asset_id``,
    ``file_name`` and ``line``.
    """
    tagged = positions.select(
        "asset_id", "line",
        message_template("line").alias("template"),
        F.nullif(F.regexp_extract("line", r"\(([A-Za-z0-9_]+)\)", 1), F.lit("")).alias("cause"),
        contains_word("line", "error").alias("is_error"))
    return (tagged.groupBy("template")
            .agg(F.count(F.lit(1)).alias("n_positions"),
                 F.count(F.when(F.col("is_error"), 1)).alias("n_error_lines"),
                 F.countDistinct("asset_id").alias("n_assets"),
                 F.countDistinct("cause").alias("n_causes"),
                 F.min("line").alias("example"))
            .where(F.col("n_positions") >= min_positions))

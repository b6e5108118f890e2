"""Names inside messages: finding accounts and addresses there, and replacing them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space, control characters and the punctuation that separates words of a message.
BREAKS = r"\x00-\x20,;=/()\[\]"


def identities(entries: DataFrame, *columns: str) -> DataFrame:
    """``name``: every distinct value of ``columns``, but for the placeholders '' and '-'."""
    values = F.explode(F.array(*columns)).alias("name")
    return entries.select(values).where(~F.col("name").isin("", "-")).distinct()


def _core(word: Column) -> Column:
    return F.regexp_replace(word, r"[.:]+\z", "")


def replace_names(entries: DataFrame, names: DataFrame, replacement: Callable[[Column], Column], least: int = 4) -> DataFrame:
    """Replace each word of ``message`` that is one of ``names`` and has at least ``least`` characters.

    Dots and colons that end a word are no part of the name and stay, like all other text.  Words are
    looked up by a join, so there may be as many names as there are entries.
    """
    key = ["source", "line_number"]
    words = F.transform(F.regexp_extract_all("message", F.lit(f"[^{BREAKS}]+"), F.lit(0)), _core)
    said = entries.select(*key, F.explode(F.array_distinct(words)).alias("name")).where(F.length("name") >= least)
    known = said.join(names, "name", "left_semi").groupBy(*key).agg(F.collect_set("name").alias("_known"))

    def renamed(piece: Column) -> Column:
        core = _core(piece)
        ending = F.substring(piece, F.length(core) + 1, F.length(piece))
        return F.when(F.array_contains("_known", core), F.concat(replacement(core), ending)).otherwise(piece)

    pieces = F.regexp_extract_all("message", F.lit(f"[^{BREAKS}]+|[{BREAKS}]+"), F.lit(0))
    return (
        entries.join(known, key, "left")
        .withColumn("message", F.when(F.col("_known").isNull(), F.col("message")).otherwise(F.array_join(F.transform(pieces, renamed), "")))
        .drop("_known")
    )


def pseudonymize_entries(entries: DataFrame, secret: str) -> DataFrame:
    """Entries with every account and client address replaced by a pseudonym, also inside messages.

    A pseudonym is ``~`` and 16 hexadecimal digits of the SHA-256 of ``secret`` and the value, so one
    account or address has the same pseudonym in all files.
    """

    def pseudonym(value: Column) -> Column:
        return F.concat(F.lit("~"), F.substring(F.sha2(F.concat(F.lit(secret), value), 256), 1, 16))

    def hidden(name: str) -> Column:
        return F.when(F.col(name).isin("", "-"), F.col(name)).otherwise(pseudonym(F.col(name))).alias(name)

    return replace_names(entries, identities(entries, "account_id", "ip"), pseudonym).select(
        "source", "line_number", "ts_text", "thread", hidden("ip"), hidden("account_id"), "message"
    )

"""Reading the fake flag of a click payload.

The flag is a boolean in the click schema, but producers also send 1/0 and
quoted words. The payload field is read as text and mapped explicitly, because
a plain cast would also accept words such as "yes".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag spellings accepted as true and as false, compared after lower-casing.
TRUE_WORDS = ("true", "1")
FALSE_WORDS = ("false", "0")


def flag_from_text(text: Column) -> Column:
    """true/false for an accepted spelling, else null."""
    lowered = F.lower(text)
    return F.when(lowered.isin(*TRUE_WORDS), F.lit(True)).when(lowered.isin(*FALSE_WORDS), F.lit(False))


def flag_from_words(word: Column, words: dict[str, bool]) -> Column:
    """The value that ``words`` gives a word, in any case; null for others."""
    lowered, found = F.lower(word), F.lit(None).cast("boolean")
    for value in (True, False):
        found = F.when(lowered.isin([w.lower() for w, flag in words.items() if flag == value]), F.lit(value)).otherwise(found)
    return found


def flag_form(flag: Column) -> Column:
    """How a payload encodes the flag, from the flag parsed as a VARIANT.

    'boolean' for JSON true/false, 'number' for 1 or 0, 'string' for a quoted
    true/false/1/0 in any case, 'missing' when absent, 'null' for JSON null and
    'bad' for anything else.
    """
    kind = F.schema_of_variant(flag)
    as_text = F.try_variant_get(flag, "$", "string")
    return (
        F.when(flag.isNull(), F.lit("missing"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") & as_text.isin("0", "1"), F.lit("number"))
        .when((kind == "STRING") & F.lower(as_text).isin(*TRUE_WORDS, *FALSE_WORDS), F.lit("string"))
        .otherwise(F.lit("bad"))
    )

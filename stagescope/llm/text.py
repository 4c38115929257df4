"""Word splitting for word counts and quality rules. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words_of(text: Column | str) -> Column:
    return F.regexp_extract_all(or_empty(text), F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words_of(text)).cast("long")

"""String helpers: missing-value words, digit parsing, label cleaning, encoding repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value in the raw exports.
MISSING_WORDS = ("Null", "")

# Label-cleaning rules, applied in this order: a prefix abbreviation, lower case,
# punctuation to underscore, then accented vowels and cedilla folded.
ABBREVIATIONS = {"person_properties": "pp"}
PUNCTUATION_TO_UNDERSCORE = " .!@#$%¨&*()-"
ACCENT_FOLDS = {
    "a": "áâàãä",
    "e": "éêèë",
    "i": "íîìï",
    "o": "óôòõö",
    "u": "úûùü",
    "c": "ç",
}


def blank_to_null(c: Column) -> Column:
    """The words 'Null' and '' become NULL; other text is kept as stored."""
    return F.when(~c.isin(*MISSING_WORDS), c)


def is_known(c: Column) -> Column:
    """True when a value is present: not NULL, not 'Null', not empty."""
    return c.isNotNull() & ~c.isin(*MISSING_WORDS)


def digits_to_int(c: Column) -> Column:
    """Digits with optional surrounding white space as an integer, else NULL."""
    return F.regexp_extract(c, r"^\s*([0-9]+)\s*$", 1).try_cast("int")


def digits_to_long(c: Column) -> Column:
    """Digits with optional surrounding white space as a long, else NULL."""
    return F.regexp_extract(c, r"^\s*([0-9]+)\s*$", 1).try_cast("long")


def strip_lower(c: Column) -> Column:
    """Trim leading and trailing white space (tabs included) and lower-case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def decimal_comma(c: Column) -> Column:
    """'12,34' as 12.34; anything that is not a number becomes NULL."""
    return F.translate(F.trim(c), ",", ".").try_cast("double")


def _fold_pairs() -> tuple[str, str]:
    src = PUNCTUATION_TO_UNDERSCORE
    dst = "_" * len(PUNCTUATION_TO_UNDERSCORE)
    for plain, accented in ACCENT_FOLDS.items():
        src += accented
        dst += plain * len(accented)
    return src, dst


def normalize_label(c: Column) -> Column:
    """Clean a label value: lower-case, punctuation to '_', accents folded.

    Nothing is trimmed, so a trailing space becomes a trailing '_'.
    """
    src, dst = _fold_pairs()
    return F.translate(F.lower(c), src, dst)


def normalize_name(name: str, abbreviations: dict[str, str] = ABBREVIATIONS) -> str:
    """The same cleaning for a column name, after the prefix abbreviations."""
    for long, short in abbreviations.items():
        name = name.replace(long, short)
    name = name.lower()
    src, dst = _fold_pairs()
    return name.translate(str.maketrans(src, dst))


def latin1_repair(c: Column) -> Column:
    """The repaired text of a value stored as UTF-8 read as Latin-1, else NULL.

    A value needs repair when every character fits in one byte (code point at
    most 255), those bytes form valid UTF-8, and the decoding differs from the
    value. Plain ASCII decodes to itself and is therefore never repaired.
    """
    all_latin1 = ~c.rlike("[^\\x{00}-\\x{FF}]")
    decoded = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    # The encoding runs only for one-byte text, so it never meets an unmappable character.
    return F.when(all_latin1, F.when(decoded != c, decoded))


def repair_encoding(c: Column) -> Column:
    """Repair double-encoded text and leave sound values alone."""
    return F.coalesce(latin1_repair(c), c)


def char_bigrams(c: Column) -> Column:
    """Distinct runs of two adjacent characters, in order of first appearance.

    No padding and no folding; a string shorter than two characters has none.
    """
    n = F.length(c)
    return F.when(n < 2, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(c, i, 2)))
    )

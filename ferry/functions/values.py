"""Column expressions that render, clean and read back individual values.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# COPY text conventions: the NULL marker, the hex prefix of bytea text as it
# appears in a COPY field (two backslashes, then x), and the infinite date.
NULL_MARK = "\\N"
HEX_PREFIX_FIELD = "\\\\x"
NEG_INFINITY = "-INFINITY"

# Where zero dates land in typed targets: the smallest date, which keeps the
# ordering and satisfies NOT NULL.
ZERO_DATE = "0001-01-01"
ZERO_TIMESTAMP = "0001-01-01 00:00:00"

# Text that zero-date columns give back when COPY text is read into source form.
ZERO_DATE_TEXT = "0000-00-00"
ZERO_DATETIME_TEXT = "0000-00-00 00:00:00"

ALL_ZERO_PATTERN = r"^0000-00-00( 00:00:00(\.0+)?)?\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"
HEX_FIELD_PATTERN = r"^\\x([0-9A-Fa-f]{2})*$"
BITS_PATTERN = r"^[01]+$"
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def clean_text(c: Column) -> Column:
    """Make text safe for a COPY field.

    NUL characters are removed, then each backslash is doubled, then tab, LF and
    CR are written as ``\\t``, ``\\n`` and ``\\r``. NULL stays NULL.
    """
    out = F.replace(c, F.lit("\u0000"), F.lit(""))
    out = F.replace(out, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def unescape_text(c: Column) -> Column:
    """Undo :func:`clean_text`: each escape is undone once, left to right.

    The field is split at escaped backslashes, the tab, LF and CR escapes are
    undone inside each piece, and the pieces are joined with one backslash, so
    an escaped backslash followed by ``n`` is never read as a line feed.
    """
    pieces = F.split(c, r"\\\\", -1)

    def undo(p: Column) -> Column:
        p = F.replace(p, F.lit("\\t"), F.lit("\t"))
        p = F.replace(p, F.lit("\\n"), F.lit("\n"))
        return F.replace(p, F.lit("\\r"), F.lit("\r"))

    # Most fields hold no escape at all; they skip the split and join.
    return F.when(c.contains("\\"), F.array_join(F.transform(pieces, undo), "\\")).otherwise(c)


def source_equality(c: Column) -> Column:
    """Texts that the source compares as equal, made equal: without trailing blanks, each letter lower-cased by itself.

    The capital sigma is lower-cased first, as its small letter depends on its place in a word.
    """
    return F.lower(F.replace(F.rtrim(c), F.lit("\u03a3"), F.lit("\u03c3")))


def mark_null(rendered: Column) -> Column:
    """NULL becomes the two characters backslash-N."""
    return F.coalesce(rendered, F.lit(NULL_MARK))


def is_all_zero_date(c: Column) -> Column:
    """True for 0000-00-00, with or without 00:00:00 and a zero fraction."""
    return c.rlike(ALL_ZERO_PATTERN)


def normalize_zero_date(c: Column) -> Column:
    """All-zero dates and date-times become -INFINITY; other text passes."""
    return F.when(is_all_zero_date(c), F.lit(NEG_INFINITY)).otherwise(c)


def valid_date_text(c: Column) -> Column:
    """True when the text is a real calendar date (YYYY-MM-DD)."""
    return c.rlike(DATE_PATTERN) & c.try_cast("date").isNotNull()


def valid_datetime_text(c: Column) -> Column:
    """True when the text is a real calendar date and time."""
    return c.rlike(DATETIME_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()


def date_from_text(c: Column) -> Column:
    """Date text to DATE: all-zero to 0001-01-01, invalid to NULL."""
    return (
        F.when(is_all_zero_date(c), F.lit(ZERO_DATE).cast("date"))
        .when(valid_date_text(c), c.try_cast("date"))
    )


def timestamp_from_text(c: Column) -> Column:
    """Date-time text to TIMESTAMP_NTZ: all-zero to 0001-01-01 00:00:00, invalid to NULL."""
    return (
        F.when(is_all_zero_date(c), F.lit(ZERO_TIMESTAMP).cast("timestamp_ntz"))
        .when(valid_datetime_text(c), c.try_cast("timestamp_ntz"))
    )


def timestamp_text(c: Column) -> Column:
    """A timestamp as text with a fixed six-digit fraction."""
    return F.date_format(c, TIMESTAMP_TEXT_FORMAT)


def encode_binary(c: Column) -> Column:
    """Bytes as a COPY field: two backslashes, x, then upper-case hex."""
    return F.concat(F.lit(HEX_PREFIX_FIELD), F.hex(c))


def strip_srid(c: Column) -> Column:
    """Geometry bytes without the leading 4-byte SRID, i.e. plain WKB."""
    return F.substring(c, 5, 2147483647)


def encode_geometry(c: Column) -> Column:
    """Geometry as hex WKB without its SRID, in COPY field form."""
    return encode_binary(strip_srid(c))


def decode_hex_text(c: Column) -> Column:
    """Text ``\\x`` plus an even number of hex digits back to bytes, else NULL."""
    return F.when(c.rlike(HEX_FIELD_PATTERN), F.unhex(F.substring(c, 3, 2147483647)))


def render_bits(c: Column) -> Column:
    """Base-2 digits of a big-endian unsigned value, '0' for zero."""
    return F.when(c.isNotNull(), F.coalesce(F.conv(F.hex(c), 16, 2), F.lit("0")))


def bits_to_bytes(bits: Column, width_bits: int) -> Column:
    """Base-2 digits back to the big-endian bytes of a bit(n) column."""
    nbytes = max(1, (width_bits + 7) // 8)
    return F.when(
        bits.rlike(BITS_PATTERN),
        F.unhex(F.lpad(F.conv(bits, 2, 16), nbytes * 2, "0")),
    )


def render_number(c: Column) -> Column:
    """Integers and decimals as plain digits; decimals keep their scale."""
    return c.cast("string")


def is_json_document(c: Column) -> Column:
    """True when the text parses as exactly one JSON document.

    The parser stops where its first value ends. The text must therefore be the only
    element of an array and the only member of an object: an extra closing bracket or
    brace ends one of them early, which leaves the other broken.
    """
    element = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}")))) == 1
    return F.coalesce(element & member, F.lit(False)) & (F.trim(c) != "")


def decode_text(raw: Column, charset: str = "UTF-8") -> Column:
    """Bytes in ``charset`` to a string; NULL where they are not valid in it.

    ``latin1`` means windows-1252, as it does in MySQL; ISO-8859-1 has its own name.
    """
    norm = charset.upper().replace("-", "").replace("_", "")
    if norm == "UTF8":
        return F.try_validate_utf8(raw)
    if norm in ("USASCII", "ASCII"):
        return F.when(~F.hex(raw).rlike("^(..)*[89A-F]"), F.decode(raw, "ISO-8859-1"))
    if norm in ("WINDOWS1252", "CP1252", "LATIN1"):
        upper = {b: bytes([b]).decode("cp1252", "ignore") for b in range(0x80, 0xA0)}
        unused = "|".join(f"{b:02X}" for b, c in upper.items() if not c)
        used = [b for b, c in upper.items() if c]
        text = F.translate(F.decode(raw, "ISO-8859-1"), "".join(map(chr, used)), "".join(upper[b] for b in used))
        return F.when(~F.hex(raw).rlike(f"^(..)*({unused})"), text)
    return F.decode(raw, charset)

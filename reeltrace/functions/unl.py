"""Serialize and parse UNL dumps: one row per line, a ``|`` after every field, and no header, quoting or escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from reeltrace.functions.base import column_function

SEPARATOR = "|"
LINE_END = "\r\n"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Values parsed as null: the empty string and the missing-value markers written by spreadsheets and CSV tools.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

MAX_DECLARED_LENGTH = 2**31 - 1


@column_function
def on_one_line(text: Column) -> Column:
    """Remove carriage returns from ``text`` and replace each line feed with a space."""
    return F.replace(F.replace(text, F.lit("\r")), F.lit("\n"), F.lit(" "))


@column_function
def unl_field(value: Column, data_type: DataType) -> Column:
    """Serialize a value as a locale-independent UNL field. Null becomes an empty field."""
    match data_type:
        case BooleanType():
            text = F.when(value, "True").when(~value, "False")
        case TimestampNTZType() | TimestampType():
            # Avoid date_format: it converts via the session time zone and shifts times that fall in a DST gap.
            text = F.substring_index(value.cast("string"), ".", 1)
        case BinaryType():
            text = F.translate(F.base64(value), LINE_END, "")
        case NumericType() | DateType():
            text = value.cast("string")
        case _:
            text = on_one_line(value.cast("string"))
    return F.coalesce(text, F.lit(""))


def unl_line(fields: list[StructField]) -> Column:
    """Serialize the columns in ``fields`` as a UNL line, without the line terminator."""
    serialized = [
        unl_field("`{}`".format(field.name.replace("`", "``")), field.dataType)
        for field in fields
    ]
    return F.concat_ws(SEPARATOR, *serialized, F.lit(""))


def type_label(data_type: Column, max_length: Column) -> Column:
    """A column type as in ``nvarchar(64)``. The length shows only if it is a positive 32-bit number."""
    length_suffix = F.when(
        max_length.between(1, MAX_DECLARED_LENGTH),
        F.concat(F.lit("("), max_length, F.lit(")")),
    )
    return F.concat_ws("", data_type, length_suffix)


def dump_name(client: Column, dump_date: Column) -> Column:
    """Build the name used to deliver a dump: ``CLIENT-yyyy-MM-dd``."""
    return F.concat(client, F.lit("-"), dump_date.cast("string"))


def parse_dump_name(name: Column) -> Column:
    """Parse a dump name into ``client_name`` and ``dump_date``. Return null unless it ends in a valid date."""
    dump_date = F.regexp_extract(
        name, r"-((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\z", 1
    ).try_cast("date")
    client = F.left(name, F.length(name) - len("-yyyy-MM-dd"))
    return F.when(
        dump_date.isNotNull(),
        F.struct(client.alias("client_name"), dump_date.alias("dump_date")),
    )


@column_function
def decode(content: Column) -> Column:
    """Decode bytes as UTF-8. Return null if they contain an invalid sequence."""
    return F.try_validate_utf8(content.cast("string"))


@column_function
def without_byte_order_mark(content: Column) -> Column:
    """Remove a single leading byte order mark (BOM) from binary content, if present."""
    bom = BYTE_ORDER_MARK.encode()
    has_bom = F.substring(content, 1, len(bom)) == F.lit(bom)
    return F.when(has_bom, F.substr(content, F.lit(len(bom) + 1))).otherwise(content)


@column_function
def split_lines(text: Column) -> Column:
    """Split ``text`` into lines on CRLF, LF or CR only."""
    line_feed = F.lit("\n")
    return F.split(
        F.replace(F.replace(text, F.lit(LINE_END), line_feed), F.lit("\r"), line_feed),
        "\n",
    )


@column_function
def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) == ""


@column_function
def first_filled_line(text: Column) -> Column:
    """Return the first non-blank line of ``text``, or an empty string if there is none."""
    return F.regexp_extract(text, r"(?<![^\r\n])[ \t]*+[^\r\n]++", 0)


@column_function
def split_fields(line: Column) -> Column:
    """Split a line into raw fields, including the empty field after a trailing separator."""
    return F.split(line, "\\" + SEPARATOR)


@column_function
def null_if_missing(field: Column, null_words: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Replace a raw field with null if it exactly matches one of ``null_words``."""
    return F.when(~field.isin(*null_words), field)

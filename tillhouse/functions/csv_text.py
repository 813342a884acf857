"""Spark SQL expressions for parsing the CSV dialect of the deliveries.

Spark's built-in CSV functions silently repair malformed quoting, map cells by position and reject
2.0 as an integer. A load must reject malformed quoting, map cells by each file's header and accept 2.0.

The functions take and return SQL strings. Parsing a table needs hundreds of expression nodes, and
building them as Column objects would cost several JVM calls per node.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

from tillhouse.model import HEADER_ALIASES, Field

# Cell values that are read as null, whether quoted or not.
NULL_MARKERS = (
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

# Possessive quantifiers keep matching linear in time and constant in stack space, regardless of cell length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_UNTERMINATED_RECORD_PATTERN = rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_NEXT_CELL_PATTERN = rf',"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)'
_QUOTED_NAME_PATTERN = rf'"([^",]*+)"(?!")|"{_QUOTED_CONTENT_PATTERN}"'

_NUMBER_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TRUE_PATTERN = r"(?i)\A *+(?:true|t|yes|y|on|1) *+\z"
_FALSE_PATTERN = r"(?i)\A *+(?:false|f|no|n|off|0) *+\z"
_JSON_TOKENS_PATTERN = (
    r"\A(?:[ \t\r\n{}\[\],:]++"
    r'|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
    r"|true|false|null)*+\z"
)

_QUOTE = "'\"'"


def literal(value: str | bool) -> str:
    if isinstance(value, bool):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def matches(text: str, pattern: str) -> str:
    return f"({text} RLIKE r'{pattern}')"


def is_well_formed(record: str) -> str:
    """Check whether every cell is either fully quoted or free of quotes, commas and line breaks."""
    has_special_chars = " OR ".join(
        f"contains({record}, {character})"
        for character in (_QUOTE, "chr(10)", "chr(13)")
    )
    return f"(NOT ({has_special_chars}) OR {matches(record, _RECORD_PATTERN)})"


def ends_inside_quotes(text: str) -> str:
    """Check whether ``text`` is a well-formed record prefix that ends in an unterminated quoted cell."""
    return matches(text, _UNTERMINATED_RECORD_PATTERN)


def as_continuation_line(line: str) -> str:
    """Prepend a quote so that ``line`` parses as the continuation of a quoted cell."""
    return f"concat({_QUOTE}, {line})"


def parse_header_names(header: str) -> str:
    """Parse a well-formed header for ``find_in_set``: names unquoted, aliases resolved, each followed by a comma.

    A name that requires quoting can't match any column, so it becomes an empty string.
    """
    unquoted = f"if(contains({header}, {_QUOTE}), regexp_replace({header}, r'{_QUOTED_NAME_PATTERN}', '$1'), {header})"
    names = f"concat(',', {unquoted}, ',')"
    for alias, name in HEADER_ALIASES.items():
        names = f"replace({names}, ',{alias},', ',{name},')"
    return f"substring({names}, 2)"


def count_header_columns(names: str) -> str:
    """Count the names returned by `parse_header_names`."""
    return f"(octet_length({names}) - octet_length(replace({names}, ',')))"


def split_cells(record: str) -> str:
    """Split a well-formed record into an array of cells, stripping their outer quotes."""
    regex_split = f"regexp_extract_all(concat(',', {record}), r'{_NEXT_CELL_PATTERN}')"
    return f"if(contains({record}, {_QUOTE}), {regex_split}, split({record}, ','))"


def decode_cell(cell: str) -> str:
    """Unescape the quotes in a cell from `split_cells`, or return null for a null marker."""
    markers = ", ".join(map(literal, NULL_MARKERS))
    return f"if({cell} IN ({markers}), NULL, replace({cell}, repeat({_QUOTE}, 2), {_QUOTE}))"


def cast_to_field_type(text: str, field: Field) -> str:
    """Cast ``text`` to the type of ``field``, or return null if it doesn't fit the field's type or length."""
    sql_type = field.type.simpleString()
    if isinstance(field.type, DecimalType):
        return f"if({matches(text, _NUMBER_PATTERN)}, try_cast({text} AS {sql_type}), NULL)"
    if isinstance(field.type, IntegralType):
        # Casting to decimal rounds half away from zero, whereas a direct integer cast rejects any fractional part.
        integer_text = f"if(contains({text}, '.'), string(try_cast({text} AS decimal(19, 0))), {text})"
        return f"if({matches(text, _NUMBER_PATTERN)}, try_cast({integer_text} AS {sql_type}), NULL)"
    if isinstance(field.type, DateType):
        return f"if({matches(text, _DATE_PATTERN)}, try_cast({text} AS date), NULL)"
    if isinstance(field.type, BooleanType):
        return f"CASE WHEN {matches(text, _TRUE_PATTERN)} THEN true WHEN {matches(text, _FALSE_PATTERN)} THEN false END"
    if not isinstance(field.type, StringType):
        return f"try_cast({text} AS {sql_type})"
    if field.json:
        return f"if({is_json(text)}, {text}, NULL)"
    normalized = f"rtrim({text})" if field.padded else text
    return (
        normalized
        if field.length is None
        else f"if(length({normalized}) <= {field.length}, {normalized}, NULL)"
    )


def is_json(text: str) -> str:
    """Check whether ``text`` is exactly one well-formed JSON value.

    Spark's JSON functions accept single quotes, ignore content after the first value, or reject
    duplicate keys. Instead, a regex validates the tokens, and wrapping the text in two different arrays
    validates the structure: text that closed the bracket early would give both arrays the same length.
    """
    wrapped_length = f"json_array_length(concat('[', {text}, ']'))"
    length_with_sentinel = f"json_array_length(concat('[', {text}, ',0]'))"
    return f"({matches(text, _JSON_TOKENS_PATTERN)} AND {wrapped_length} <=> 1 AND {length_with_sentinel} <=> 2)"

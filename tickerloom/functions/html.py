"""Expressions for extracting a column from a page's first HTML table (no nested tables)."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoted attribute values may contain ">".
_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]++|=)*+"""
_TAG = rf"</?[A-Za-z]{_ATTRIBUTES}>"
_NON_CONTENT = r"(?is)<(?:!--.*?-->|(script|style)\b.*?</\1\s*>)"
_OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
_ENTITY_OR_TEXT = r"&#?\w+;|&|[^&]+"
_NUMERIC_ENTITY = r"^&#(0*\d{1,7}|[xX]0*\p{XDigit}{1,6});"
# Matches zero, surrogates and values above U+10FFFF, written as eight hex digits.
_INVALID_CODE_POINT = r"^(0{8}|0000D[89A-F]..|(?!000|0010).{8})$"
_NAMED_ENTITIES = json.dumps(
    {f"&{name}": text for name, text in html5.items() if ";" in name}
)


def _element_pattern(tag: str) -> str:
    return rf"(?is)<{tag}(?=[\s>]){_ATTRIBUTES}>(.*?)</{tag}\s*>"


def first_table(html: Column) -> Column:
    """Extract the HTML of the page's first table, or an empty string if there is none."""
    return F.regexp_extract(
        F.regexp_replace(html, _NON_CONTENT, ""), _element_pattern("table"), 0
    )


def table_rows(table: Column) -> Column:
    """Extract the inner HTML of each row in a table."""
    return F.regexp_extract_all(table, F.lit(_element_pattern("tr")))


def row_cells(row: Column) -> Column:
    """Extract the inner HTML of each header and data cell in a row."""
    return F.regexp_extract_all(row, F.lit(_element_pattern("t[dh]")))


def cell_text(cell: Column) -> Column:
    """Extract a cell's text by stripping tags, decoding entities and trimming whitespace."""
    return F.regexp_replace(
        decode_entities(F.regexp_replace(cell, _TAG, "")), _OUTER_SPACE, ""
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities in a single pass, so `&amp;lt;` becomes `&lt;`."""
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>")
    tokens = F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT), 0)
    decoded = F.transform(
        tokens,
        lambda token: F.when(~token.startswith("&"), token)
        .when(token.rlike(_NUMERIC_ENTITY), _decode_numeric_entity(token))
        .otherwise(F.coalesce(F.try_element_at(entity_map, token), token)),
    )
    return F.array_join(decoded, "")


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric entity, mapping invalid code points to the replacement character."""
    base = F.when(F.lower(entity).startswith("&#x"), 16).otherwise(10)
    hex_digits = F.call_function(
        "conv", F.btrim(entity, F.lit("&#xX;")), base, F.lit(16)
    )
    code_point = F.regexp_replace(
        F.lpad(hex_digits, 8, "0"), _INVALID_CODE_POINT, "0000FFFD"
    )
    return F.decode(F.unhex(code_point), "UTF-32")

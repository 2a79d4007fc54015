"""Fields of JSON objects in text columns, only where they have the wanted type."""

from __future__ import annotations


def whole_object(text: str) -> str:
    """SQL text: whether ``text`` is one JSON object and nothing else.

    The parsers stop where an object ends. As a field before another one, only a whole object can be read.
    """
    return f"""(ltrim({text}) LIKE '{{%' AND json_object_keys(concat('{{"v":', {text}, ',"end":0}}')) <=> array('v', 'end'))"""


def _field(text: str, name: str, kind: str, type_: str) -> str:
    value = f"try_variant_get(v, '$.{name}', 'variant')"
    return (f"transform(array(CASE WHEN {whole_object(text)} THEN try_parse_json({text}) END), "
            f"v -> CASE WHEN schema_of_variant({value}) {kind} THEN try_variant_get(v, '$.{name}', '{type_}') END)[0]")


def json_text(text: str, name: str) -> str:
    """SQL text for a field that holds a text, else null."""
    return _field(text, name, "= 'STRING'", "string")


def json_number(text: str, name: str) -> str:
    """SQL text for a field that holds a number, else null."""
    return _field(text, name, "RLIKE '^(BIGINT|DECIMAL|DOUBLE|FLOAT)'", "double")

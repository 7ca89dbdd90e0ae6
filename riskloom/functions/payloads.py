"""Spark SQL expressions to parse and serialise the scoring service's JSON requests and responses.

A request contains one *record* of feature values in one of four formats:

- ``flat``: ``{feature: value}``
- ``wrapped``: ``{"data": {feature: value}}``
- ``keyed``: ``{"data": {feature: {id: value}}}``
- ``encoded``: ``{"data": "<either kind of record as JSON text>"}``

A response looks like ``{"prediction": "1", "probability": "[[0.25 0.75]]"}``.
"""

from collections.abc import Sequence

from riskloom.functions.sql_text import quoted, text_literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'broken')"
)
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PROBABILITY_PAIR = rf"\A\[ *+\[ *+({_NUMBER}) ++({_NUMBER}) *+\] *+\]\z"


def parse_strict_json_object(text: str, schema: str) -> str:
    """Parse text as exactly one JSON object; null for any other input.

    ``from_json`` ignores trailing content and returns partial results for malformed input. To detect
    both, the text is wrapped in an array with a sentinel derived from its hash, and is accepted only
    if the sentinel is parsed as the next element.
    """
    sentinel = f"string(xxhash64({text}))"
    envelope = (
        f"""concat('{{"items":[', {text}, ',{{"_seal":"', {sentinel}, '"}}]}}')"""
    )
    envelope_schema = text_literal(f"items array<{schema}>, broken string")
    is_valid = f"e.broken IS NULL AND size(e.items) = 2 AND get(e.items, 1)['_seal'] = {sentinel}"
    parsed_once = (
        f"array(from_json({envelope}, {envelope_schema}, {_STRICT_JSON_OPTIONS}))"
    )
    return f"transform({parsed_once}, e -> IF({is_valid}, get(e.items, 0), NULL))[0]"


def extract_request_record(body: str) -> str:
    """Extract a request's record as JSON text: the last ``data`` field if present, otherwise the body."""
    entries = f"map_entries({parse_strict_json_object(body, 'map<string, string>')})"
    data_entries = f"array(filter({entries}, member -> member.key = 'data'))"
    return f"transform({data_entries}, w -> IF(size(w) = 0, {body}, try_element_at(w, -1).value))[0]"


def extract_feature_values(record: str, features: Sequence[str]) -> str:
    """Extract the feature values as an array of JSON text; null for a malformed record.

    Duplicate keys use the last value. A space is inserted after every quote before parsing. It is
    ignored between tokens but prefixes every string, including keys, which distinguishes quoted
    numbers from numeric literals once both are read as strings.
    """
    field_names = [quoted(f" {name}") for name in features]
    fields = ", ".join(f"{name}: string" for name in [*field_names, "_seal"])
    values = f"CAST(array({', '.join(f'r.{name}' for name in field_names)}) AS array<string>)"
    parsed = parse_strict_json_object("spaced", f"struct<{fields}>")
    records = f"""transform(array(replace({record}, '"', '" ')), spaced -> {parsed})"""
    return f"transform({records}, r -> IF(r IS NULL, NULL, {values}))[0]"


def parse_numeric_values(json_values: str) -> str:
    """Parse each element as a double; null unless it is a number or a single-key object holding one."""
    entries = f"array(from_json(value, 'map<string, string>', {_STRICT_JSON_OPTIONS}))"
    last_value = "IF(size(array_distinct(map_keys(held))) = 1, try_element_at(map_values(held), -1), NULL)"
    # Fast path: an object with a single colon has one simple entry and needs no JSON parsing.
    number_text = f"""CASE
        WHEN startswith(value, ' ') THEN NULL
        WHEN NOT startswith(value, '{{') THEN value
        WHEN substring_index(value, ':', 2) = value THEN rtrim('}}', substring_index(value, ':', -1))
        ELSE transform({entries}, held -> IF(startswith({last_value}, ' '), NULL, {last_value}))[0]
    END"""
    return f"transform({json_values}, value -> try_cast({number_text} AS double))"


def request_bodies(key_col: str, features: Sequence[str]) -> dict[str, str]:
    """Serialise the row's feature columns in each request format, keyed by format name."""
    flat = f"struct({', '.join(map(quoted, features))})"
    keyed_fields = [
        f"map(string({quoted(key_col)}), {name}) AS {name}"
        for name in map(quoted, features)
    ]
    keyed = f"struct({', '.join(keyed_fields)})"
    return {
        "flat": f"to_json({flat})",
        "wrapped": f"to_json(struct({flat} AS data))",
        "keyed": f"to_json(struct({keyed} AS data))",
        "encoded": f"to_json(struct(to_json({keyed}) AS data))",
    }


def response_body(prediction: str, probability_0: str, probability_1: str) -> str:
    """Serialise the predicted class and both class probabilities as a JSON response."""
    probabilities = f"concat('[[', {probability_0}, ' ', {probability_1}, ']]')"
    return f"to_json(struct(string({prediction}) AS prediction, {probabilities} AS probability))"


def parse_response(body: str) -> str:
    """Parse a response into a struct for ``response_class`` and ``response_probability``; null if malformed."""
    return parse_strict_json_object(
        body, "struct<prediction: variant, probability: string, _seal: string>"
    )


def response_class(response: str) -> str:
    """Extract the predicted class; null unless it is the JSON string ``0`` or ``1``."""
    return f"""CASE to_json({response}.prediction) WHEN '"0"' THEN 0 WHEN '"1"' THEN 1 END"""


def response_probability(response: str, class_index: int) -> str:
    """Extract a class probability from exactly two numeric literals, without evaluating the text."""
    pattern = text_literal(_PROBABILITY_PAIR)
    return f"try_cast(regexp_extract({response}.probability, {pattern}, {class_index + 1}) AS double)"

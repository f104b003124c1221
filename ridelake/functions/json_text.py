"""Strict JSON parsing: a string is valid only if it consists of exactly one JSON object.

``from_json`` alone is too permissive for log data. It ignores trailing content after the first
object, and returns the same result for ``{}`` as for malformed input. To detect both cases, a
sentinel field is appended, which the parser reaches only if there is no trailing content.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps an object's top-level keys to string values; nested values remain JSON.
ENTRIES_TYPE = "map<string, string>"

# The sentinel, corrupt-record and number markers are random so that input can't spoof them.
_SEAL, _DAMAGE, _NUMBER = (f"<{secrets.token_hex(8)}>" for _ in range(3))
# From the end of the previous match, captures the text before the next unquoted number, then it.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def with_json_object(
    rows: DataFrame, name: str, text: str, fields: str, *, allow_nan: bool = False
) -> DataFrame:
    """Parse the JSON object in column ``text`` into a struct column ``name``, null if invalid.

    The struct contains ``fields`` (DDL) plus two internal parser fields. A type mismatch nulls
    only the affected field.
    """
    schema = f"{fields}, `{_SEAL}` boolean, `{_DAMAGE}` string"
    is_valid = f"_first.`{_SEAL}` AND _first.`{_DAMAGE}` IS NULL"
    # Spark reports type mismatches and syntax errors the same way. Only those rare records are
    # parsed again, with an empty schema, to distinguish the two.
    empty_parse = _parse_as_array_sql(text, "struct<>", allow_nan)
    is_well_formed = f"""to_json({empty_parse}) = '{{"items":[{{}}],"{_SEAL}":true}}'"""
    validated_sql = f"if(({is_valid}) OR {is_well_formed}, _first, NULL)"
    return _with_validated_column(
        rows, name, _read(_append_sentinel_sql(text), schema, allow_nan), validated_sql
    )


def with_json_keys(
    rows: DataFrame, name: str, text: str, *, allow_nan: bool = False
) -> DataFrame:
    """Add an array column ``name`` of the top-level keys in column ``text``, null if invalid."""
    is_valid = (
        f"_first.`{_SEAL}` AND _first.`{_DAMAGE}` IS NULL AND size(_first.items) = 1"
    )
    keys_sql = f"if({is_valid}, map_keys(get(_first.items, 0)), NULL)"
    return _with_validated_column(
        rows, name, _parse_as_array_sql(text, ENTRIES_TYPE, allow_nan), keys_sql
    )


def extract_exact_json(text: Column, path: str) -> Column:
    """Extract the JSON value at ``path`` from well-formed ``text``, preserving type and precision.

    Spark's JSON functions unquote strings and round numbers to doubles, so numbers are temporarily
    encoded as tagged strings. This parses the input several times; use it for rare values only.
    """
    tagged_json = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER}$2"')
    variant_json = F.to_json(
        F.try_variant_get(F.try_parse_json(tagged_json), path, "variant")
    )
    # A variant distinguishes strings from objects, but would reorder an object's keys.
    extracted = F.when(variant_json.startswith('"'), variant_json).otherwise(
        F.get_json_object(tagged_json, path)
    )
    return F.regexp_replace(extracted, f'"{_NUMBER}([^"]*)"', "$1")


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator, which must be selected as a top-level column.

    Spark inlines a regular expression into every filter on its column, which would parse the same
    string repeatedly. Generators can't be inlined.
    """
    return F.explode(F.array(value))


def parse_object_entries(text: Column | str) -> Column:
    """Parse a JSON object that is known to be well formed into an ``ENTRIES_TYPE`` map."""
    return F.from_json(text, ENTRIES_TYPE)


def _append_sentinel_sql(text: str) -> str:
    """Build SQL that inserts the sentinel field before the closing brace of ``text``."""
    suffix = f"""',"{_SEAL}":true}}'"""
    # Dropping the last byte is a plain copy; dropping the last character scans the whole string.
    without_brace = f"string(substring(binary({text}), 1, octet_length({text}) - 1))"
    return rf"""CASE
        WHEN endswith({text}, '}}') THEN concat({without_brace}, {suffix})
        ELSE regexp_replace({text}, r'}}[ \t\r\n]+\z', {suffix})
    END"""


def _read(text: str, schema: str, allow_nan: bool) -> str:
    return f"""from_json({text}, '{schema}', map(
        'columnNameOfCorruptRecord', '{_DAMAGE}',
        'allowSingleQuotes', 'false',
        'allowNonNumericNumbers', '{str(allow_nan).lower()}'
    ))"""


def _parse_as_array_sql(text: str, item_type: str, allow_nan: bool) -> str:
    """Build SQL that parses ``text`` wrapped in an ``items`` array, followed by the sentinel."""
    wrapped_sql = f"""concat('{{"items":[', {text}, '],"{_SEAL}":true}}')"""
    schema = f"items array<{item_type}>, `{_SEAL}` boolean, `{_DAMAGE}` string"
    return _read(wrapped_sql, schema, allow_nan)


def _with_validated_column(
    rows: DataFrame, name: str, parsed_sql: str, validated_sql: str
) -> DataFrame:
    """Add ``validated_sql``, which refers to ``parsed_sql`` as ``_first``. Evaluate each once."""
    return rows.selectExpr("*", f"explode(array({parsed_sql})) AS _first").selectExpr(
        "* EXCEPT (_first)", f"explode(array({validated_sql})) AS {name}"
    )

"""Payload formats that serialize typed columns to record text and deserialize them back.

Decoding parses each payload once into string fields and casts each field independently, so an
invalid field does not affect the others. Every record gets a validation status. The format's
options determine which statuses are tolerated, dropped or raised as errors.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from sensorloom.functions.documents import (
    json_string,
    json_to_string_map,
    json_to_variant_map,
)
from sensorloom.functions.numbers import finite_double, parse_boolean, parse_integer
from sensorloom.functions.sql_function import literal, quoted
from sensorloom.operators.rows import with_column_computed_once

_PARSED = "_parsed"
_DOUBLE_DIGITS = 15
# SQL regex literals for JSON text. The first matches a numeric field that exceeds the precision or
# exponent range of a double; the second matches up to the next number outside a string.
_EXCEEDS_DOUBLE_PATTERN = r"r':\s*+-?(?:[\d.]{17}|[\d.]++[eE][+-]?\d{3})'"
_NEXT_NUMBER_PATTERN = (
    r"""r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'"""
)
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


@dataclass(frozen=True)
class Format(ABC):
    ignore_parse_errors: bool = False
    fail_on_missing_field: bool = False

    # When parse errors are ignored, whether to keep a record and set its invalid fields to null.
    keeps_unfit_records: ClassVar[bool] = True

    @abstractmethod
    def encode(self, schema: StructType) -> Column:
        """Serialize the schema's columns into a single string column."""

    @abstractmethod
    def _parse(self, input_col: str, schema: StructType) -> str:
        """Return SQL that parses the input column, yielding null if it is malformed."""

    @abstractmethod
    def _member(self, input_col: str, index: int, field: StructField) -> str:
        """Return SQL that extracts one field as a string."""

    def _lacks(self, field: StructField) -> str:
        """Return a SQL predicate that is true if the field is missing."""
        return "false"

    def inspect(
        self, df: DataFrame, input_col: str, schema: StructType, output_col: str
    ) -> DataFrame:
        """Decode a column into the struct ``output_col`` and validate it, keeping all records.

        ``verdict`` is the first matching status of 'no_payload', 'malformed', 'missing_field',
        'bad_field' and 'ok'. ``missing_field`` and ``bad_field`` name the first missing field and
        the first invalid field.
        """
        field_exprs = {
            f.name: self._member(input_col, index, f) for index, f in enumerate(schema)
        }
        casts_sql = ", ".join(
            f"{_cast_field_sql(field_exprs[f.name], f)} AS {quoted(f.name)}"
            for f in schema
        )
        invalid_conditions = {
            f.name: f"{field_exprs[f.name]} IS NOT NULL AND {output_col}.{quoted(f.name)} IS NULL"
            for f in schema
            if not isinstance(f.dataType, StringType)
        }
        parsed_df = with_column_computed_once(
            df, _PARSED, F.expr(self._parse(input_col, schema))
        )
        return (
            parsed_df.selectExpr("*", f"struct({casts_sql}) AS {output_col}")
            .selectExpr(
                "*",
                f"{_first_matching_name_sql({f.name: self._lacks(f) for f in schema})} AS missing_field",
                f"{_first_matching_name_sql(invalid_conditions)} AS bad_field",
            )
            .selectExpr(
                "*",
                f"""CASE WHEN {input_col} IS NULL THEN 'no_payload'
                         WHEN {_PARSED} IS NULL THEN 'malformed'
                         WHEN missing_field IS NOT NULL THEN 'missing_field'
                         WHEN bad_field IS NOT NULL THEN 'bad_field'
                         ELSE 'ok' END AS verdict""",
                f"{_PARSED} IS NOT NULL AS well_formed",
            )
            .drop(_PARSED)
        )

    def decode(
        self, df: DataFrame, input_col: str, schema: StructType, output_col: str
    ) -> DataFrame:
        """Decode a column into the struct ``output_col``, handling invalid records as configured.

        Records with a null input are kept because they are the tombstones of an upsert table.
        """
        decoded_df = self.inspect(df, input_col, schema, output_col)
        if self.fail_on_missing_field:
            decoded_df = decoded_df.filter(
                _assert_sql(
                    "missing_field IS NULL", "'missing field ' || missing_field"
                )
            )
        is_valid = f"{input_col} IS NULL OR well_formed AND bad_field IS NULL"
        if not self.ignore_parse_errors:
            message_sql = (
                f"coalesce('bad field ' || bad_field, 'malformed {input_col}')"
            )
            decoded_df = decoded_df.filter(_assert_sql(is_valid, message_sql))
        elif self.keeps_unfit_records:
            decoded_df = decoded_df.filter(f"{input_col} IS NULL OR well_formed")
        else:
            decoded_df = decoded_df.filter(is_valid)
        return decoded_df.select(*df.columns, output_col)


class JsonFormat(Format):
    """One JSON object per record. String columns accept any value, and numbers may be quoted."""

    def encode(self, schema: StructType) -> Column:
        options = {
            "ignoreNullFields": "false",
            "timestampNTZFormat": _TIME_FORMAT,
            "timestampFormat": f"{_TIME_FORMAT}XXX",
        }
        return F.to_json(F.struct(*map(quoted, schema.names)), options)

    def _parse(self, input_col: str, schema: StructType) -> str:
        return json_to_string_map.sql(input_col)

    def _member(self, input_col: str, index: int, field: StructField) -> str:
        field_sql = f"{_PARSED}[{literal(field.name)}]"
        # The parser converts unquoted fractional numbers to double, which rounds long decimals and
        # reformats 12345678.9 as 1.23456789E7. Reparse the field in both cases.
        exact_value = self._reread(input_col, field)
        if (
            isinstance(field.dataType, DecimalType)
            and field.dataType.precision > _DOUBLE_DIGITS
        ):
            return f"coalesce({exact_value}, {field_sql})"
        if not isinstance(field.dataType, StringType):
            return field_sql
        is_scientific = rf"contains({field_sql}, 'E') AND {field_sql} RLIKE r'\A-?\d\.\d++E-?\d++\z'"
        # Quote numbers before parsing to preserve the original text of those that exceed a double.
        is_double = f"(contains({field_sql}, '.') OR contains({field_sql}, 'Infinity'))"
        quoted_json = (
            f"""regexp_replace({input_col}, {_NEXT_NUMBER_PATTERN}, '$1"$2"')"""
        )
        original_text = self._reread(quoted_json, field)
        return f"""coalesce(CASE WHEN {is_double} AND {input_col} RLIKE {_EXCEEDS_DOUBLE_PATTERN} THEN {original_text}
                                 WHEN {is_scientific} THEN {exact_value} END, {field_sql})"""

    @staticmethod
    def _reread(json_sql: str, field: StructField) -> str:
        return f"CAST({json_to_variant_map.sql(json_sql)}[{literal(field.name)}] AS STRING)"

    def _lacks(self, field: StructField) -> str:
        return f"NOT map_contains_key({_PARSED}, {literal(field.name)})"


class JsonKeyFormat(JsonFormat):
    """JSON record keys. String columns accept only strings, so ``5`` does not match ``"5"``."""

    def _parse(self, input_col: str, schema: StructType) -> str:
        return json_to_variant_map.sql(input_col)

    def _member(self, input_col: str, index: int, field: StructField) -> str:
        field_sql = f"{_PARSED}[{literal(field.name)}]"
        if isinstance(field.dataType, StringType):
            return json_string.sql(field_sql)
        return f"CAST({field_sql} AS STRING)"


@dataclass(frozen=True)
class CsvFormat(Format):
    """One delimited line per record, with exactly the declared fields. Empty fields are null.

    Lines are parsed with a regex because Spark's CSV parser silently repairs unclosed quotes.
    """

    delimiter: str = ","

    # Text in a numeric field indicates a header row or misaligned fields.
    keeps_unfit_records: ClassVar[bool] = False

    def encode(self, schema: StructType) -> Column:
        def encode_field(field: StructField) -> Column:
            value = F.col(quoted(field.name))
            if isinstance(field.dataType, BinaryType):
                value = F.translate(F.base64(value), "\r\n", "")
            text = F.coalesce(value.cast("string"), F.lit(""))
            quoted_text = F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
            return F.when(
                text.rlike(f'["\\r\\n{self._separator}]'), quoted_text
            ).otherwise(text)

        return F.concat_ws(self.delimiter, *map(encode_field, schema))

    @property
    def _separator(self) -> str:
        return f"\\x{{{ord(self.delimiter):x}}}"

    def _parse(self, input_col: str, schema: StructType) -> str:
        field_pattern = f'("(?:[^"]++|"")*+"|[^"{self._separator}]*+){self._separator}'
        line_pattern = literal(f"\\A(?:{field_pattern}){{{len(schema)}}}\\z")
        terminated_line = f"({input_col} || {literal(self.delimiter)})"
        return f"if({terminated_line} RLIKE {line_pattern}, regexp_extract_all({terminated_line}, {literal(field_pattern)}), NULL)"

    def _member(self, input_col: str, index: int, field: StructField) -> str:
        field_sql = f"{_PARSED}[{index}]"
        unquoted = f"""replace(substring({field_sql}, 2, length({field_sql}) - 2), '""', '"')"""
        return (
            f"""nullif(if(startswith({field_sql}, '"'), {unquoted}, {field_sql}), '')"""
        )


class RawFormat(Format):
    """A format that maps the entire payload to a single column."""

    def encode(self, schema: StructType) -> Column:
        return F.col(quoted(schema.names[0])).cast("string")

    def _parse(self, input_col: str, schema: StructType) -> str:
        return input_col

    def _member(self, input_col: str, index: int, field: StructField) -> str:
        return _PARSED


def create_format(
    name: str, options: Mapping[str, str], for_keys: bool = False
) -> Format:
    """Build a format from options such as ``json.ignore-parse-errors``."""
    error_options = {
        "ignore_parse_errors": options.get(f"{name}.ignore-parse-errors") == "true",
        "fail_on_missing_field": options.get(f"{name}.fail-on-missing-field") == "true",
    }
    if name == "json":
        return (JsonKeyFormat if for_keys else JsonFormat)(**error_options)
    if name == "csv":
        delimiter = options.get("csv.field-delimiter", ",")
        if len(delimiter) != 1:
            raise ValueError("csv.field-delimiter must be one character")
        return CsvFormat(**error_options, delimiter=delimiter)
    if name == "raw":
        return RawFormat(**error_options)
    raise ValueError(f"unknown format '{name}'")


def _cast_field_sql(field_sql: str, field: StructField) -> str:
    """Return SQL that casts a string to the field's type, yielding null if the cast fails."""
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return field_sql
    if isinstance(data_type, BooleanType):
        return parse_boolean.sql(field_sql)
    if isinstance(data_type, BinaryType):
        return f"try_to_binary({field_sql}, 'base64')"
    if isinstance(data_type, ArrayType | MapType | StructType):
        return f"from_json({field_sql}, {literal(data_type.json())})"
    if isinstance(data_type, IntegralType):
        field_sql = parse_integer.sql(field_sql)
    elif isinstance(data_type, DoubleType | FloatType):
        field_sql = finite_double.sql(field_sql)
    return f"try_cast({field_sql} AS {data_type.simpleString()})"


def _first_matching_name_sql(conditions: Mapping[str, str]) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return f"CASE {branches} END" if branches else "CAST(NULL AS STRING)"


def _assert_sql(condition: str, message_sql: str) -> str:
    location_sql = "' in partition ' || log_partition || ' at offset ' || log_offset"
    return f"CASE WHEN {condition} THEN true ELSE raise_error({message_sql} || {location_sql}) END"

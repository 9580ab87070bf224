"""Strict JSON parsing, and accessors for fields whose JSON type is not known in advance.

Such fields are parsed as variants, which distinguish a missing key (SQL null) from a JSON null and strings from numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    to_json,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}
_SENTINEL_FIELD = "_seal"
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so predicate pushdown cannot duplicate it."""
    return explode(array(value))


def with_json_object(
    df: DataFrame, payload_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``payload_col`` into the struct ``output_col``, or null unless it is exactly one UTF-8 JSON object.

    A field with the wrong type becomes null without affecting the other fields.
    """
    # Spark ignores content after the first JSON value, so wrap the payload in an array to force a full parse. Append
    # the payload's hash, which it cannot itself contain, as a sentinel to detect payloads that close the array early.
    payload = try_validate_utf8(col(payload_col).cast("string"))
    sentinel = xxhash64(payload_col)
    wrapped_json = concat(
        lit('{"values":['),
        payload,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    element_schema = StructType([*schema, StructField(_SENTINEL_FIELD, LongType())])
    wrapper_schema = (
        StructType().add("values", ArrayType(element_schema)).add("faulty", "string")
    )
    parsed_df = df.withColumn(
        output_col,
        evaluate_once(from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)),
    )
    # Spark also continues after any error in a field, so reparse the few corrupt records to check only their syntax.
    values = col(f"{output_col}.values")
    corrupt_record = col(f"{output_col}.faulty")
    syntax_check = from_json(
        corrupt_record,
        StructType().add("absent", "long").add("faulty", "string"),
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = (size(values) == 2) & (
        get(values, 1)[_SENTINEL_FIELD] == sentinel
    )
    is_well_formed = corrupt_record.isNull() | syntax_check["faulty"].isNull()
    return parsed_df.withColumn(
        output_col,
        when(
            is_single_value & is_well_formed, get(values, 0).dropFields(_SENTINEL_FIELD)
        ),
    )


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def as_text(field: Column) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return when(schema_of_variant(field) == "STRING", field.cast("string"))


def as_number(field: Column) -> Column:
    """Cast a JSON number to double. Return null for anything else, including numeric strings."""
    return when(
        ~schema_of_variant(field).isin("STRING", "BOOLEAN"), field.try_cast("double")
    )


def as_decimal(field: Column) -> Column:
    """Cast a JSON number or numeric string such as ``-1.50`` or ``2e-05`` to double. Return null for anything else."""
    return regexp_extract(field.cast("string"), _DECIMAL_PATTERN, 0).try_cast("double")


def as_integer(field: Column) -> Column:
    """Cast a JSON integer or integer string to bigint. Return null for anything else."""
    return regexp_extract(field.cast("string"), _INTEGER_PATTERN, 0).try_cast("bigint")

"""Strict JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    json_object_keys,
    lit,
    octet_length,
    transform,
    when,
)
from pyspark.sql.types import DataType

from wickyard.functions.logic import ColumnOrName, to_column
from wickyard.schemas import LONG, TEXT, schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_strictly(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse text as `data_type`, returning null unless it is exactly one JSON value of that type.

    `from_json` stops after the first value and ignores trailing content. To detect it, the text is
    wrapped in an object whose last field is the text's length, which the parser only reaches if there
    is no trailing content. Trailing content that parses as extra fields is caught by the key count.
    """
    byte_length = octet_length(text)
    wrapped_json = concat(
        lit('{"value":'),
        to_column(text),
        lit(',"size":'),
        byte_length.cast("string"),
        lit("}"),
    )
    parsed = from_json(
        wrapped_json,
        schema(value=data_type, size=LONG, corrupt=TEXT),
        _STRICT_JSON_OPTIONS,
    )
    # The one-element array binds the struct to a lambda variable, so it is parsed once for all three uses.
    value = transform(
        array(parsed),
        lambda x: when(x["corrupt"].isNull() & (x["size"] == byte_length), x["value"]),
    )
    return when(array_size(json_object_keys(wrapped_json)) == 2, value[0])

"""Functions for parsing JSON documents stored in string columns.

Field names are literal and case-sensitive, so ``pm2.5`` is a key, not a nested path. A document
that isn't a well-formed JSON object yields null.
"""

from sensorloom.functions.sql_function import SqlFunction

# Parse top-level fields as strings. String values are unescaped; other values remain JSON text.
json_to_string_map = SqlFunction(
    {"document": "STRING"},
    "MAP<STRING, STRING>",
    """from_json(:document, 'MAP<STRING, STRING>',
                 map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))""",
)

# Parse top-level fields as variants, preserving their JSON types.
json_to_variant_map = SqlFunction(
    {"document": "STRING"},
    "MAP<STRING, VARIANT>",
    "try_cast(try_parse_json(:document) AS MAP<STRING, VARIANT>)",
)

json_type = SqlFunction(
    {"member": "VARIANT"},
    "STRING",
    """CASE left(schema_of_variant(:member), 4)
           WHEN 'STRI' THEN 'string'
           WHEN 'BOOL' THEN 'boolean'
           WHEN 'VOID' THEN 'null'
           WHEN 'ARRA' THEN 'array'
           WHEN 'OBJE' THEN 'object'
           ELSE nvl2(:member, 'number', NULL)
       END""",
)

# Return the value if it is a JSON string, otherwise null.
json_string = SqlFunction(
    {"member": "VARIANT"},
    "STRING",
    "CASE WHEN schema_of_variant(:member) = 'STRING' THEN CAST(:member AS STRING) END",
)

# Convert a property to a string, first unwrapping an object's 'value' field and then a one-element
# array. Returns null unless the result is a string, number or Boolean. Each step calls transform()
# on a one-element array so that the previous step is evaluated only once.
variant_to_text = SqlFunction(
    {"member": "VARIANT"},
    "STRING",
    """transform(
           transform(
               transform(array(:member), m -> coalesce(try_variant_get(m, '$.value'), m)),
               m -> if(try_variant_get(m, '$[1]') IS NULL,
                       coalesce(try_variant_get(m, '$[0]'), m), m)),
           m -> CASE WHEN left(schema_of_variant(m), 5) NOT IN ('OBJEC', 'ARRAY')
                     THEN CAST(m AS STRING) END
       )[0]""",
)

# Extract a property from a document as a string. The field name may vary by row.
json_field = SqlFunction(
    {"document": "STRING", "field": "STRING"},
    "STRING",
    variant_to_text.sql(
        f"try_element_at({json_to_variant_map.sql(':document')}, :field)"
    ),
)


def property_table() -> SqlFunction:
    """Return a table function that explodes a document into one row per top-level field.

    ``member_type`` is the field's nested ``type`` string, as in ``{"type": "Property"}``.
    Spark rewrites a lateral call as a generator, so no join is needed.
    """
    member_type = json_string.sql("try_variant_get(member, '$.type')")
    return SqlFunction(
        {"document": "STRING"},
        "TABLE(member_name STRING, member_type STRING, member_value STRING)",
        f"""SELECT name, {member_type}, {variant_to_text.sql("member")}
            FROM explode({json_to_variant_map.sql(":document")}) AS members(name, member)""",
    )

"""DuckDB reference queries that independently compute JSON load results from the input table."""


def _json_records_sql(folder: str) -> str:
    return f"""(
    SELECT * FROM (
        SELECT path, unnest(CASE WHEN NOT json_valid(body) THEN []
                                 WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                                 ELSE [body::JSON] END) AS record
        FROM landing_files WHERE starts_with(path, '{folder}')
    ) WHERE json_type(record) = 'OBJECT'
    )"""


def _typed_fields_sql(sql_type: str, json_types: tuple[str, ...], paths: str) -> str:
    return ", ".join(
        f"CASE WHEN list_contains({list(json_types)}, json_type(record, '$.{path}')) "
        f"THEN try_cast(record ->> '$.{path}' AS {sql_type}) END AS {path.replace('.', '_')}"
        for path in paths.split()
    )


def _string_fields_sql(paths: str) -> str:
    return ", ".join(
        f"record ->> '$.{path}' AS {path.replace('.', '_')}" for path in paths.split()
    )


def _bigint_fields_sql(paths: str) -> str:
    return _typed_fields_sql("BIGINT", ("BIGINT", "UBIGINT"), paths)


def _double_fields_sql(paths: str) -> str:
    return _typed_fields_sql("DOUBLE", ("BIGINT", "UBIGINT", "DOUBLE"), paths)


USER_TOTALS = f"""
SELECT user_id, count(user_id) AS total
FROM (SELECT {_bigint_fields_sql("user_id")} FROM {_json_records_sql("landing/mongodb/stripe/json/")}) GROUP BY 1
"""

RIDE_RECORDS = _json_records_sql("landing/mongodb/rides/json/")

RIDE_FIELDS = f"""
    {_string_fields_sql("id")}, {_bigint_fields_sql("user_id vehicle_id time_stamp")},
    {_string_fields_sql("source destination")}, {_double_fields_sql("distance price surge_multiplier")},
    {_string_fields_sql("product_id name cab_type dt_current_timestamp")}
"""

LANDED_RIDES = f"""
SELECT * REPLACE (coalesce(price, 0) AS price) FROM (SELECT path, {RIDE_FIELDS} FROM {RIDE_RECORDS})
"""

FLAT_USERS = f"""
SELECT path, {_bigint_fields_sql("id user_id")}, {_string_fields_sql("uid first_name last_name email date_of_birth")},
       {_string_fields_sql("employment.title employment.key_skill")},
       {_string_fields_sql("address.city address.street_address address.zip_code address.country")},
       {_double_fields_sql("address.coordinates.lat address.coordinates.lng")},
       {_string_fields_sql("credit_card.cc_number subscription.plan subscription.status dt_current_timestamp")}
FROM {_json_records_sql("landing/mongodb/users/json/")}
"""

"""Independent DuckDB reference queries that compute the final stream output from the message tables."""

_NUMERIC_JSON_TYPES = ["BIGINT", "UBIGINT", "DOUBLE"]


def _extract_typed_fields(sql_type: str, json_types: list[str], paths: str) -> str:
    return ", ".join(
        f"CASE WHEN list_contains({json_types}, json_type(body, '$.{path}')) "
        f"THEN try_cast(body ->> '$.{path}' AS {sql_type}) END AS {path.replace('location.', '')}"
        for path in paths.split()
    )


def _extract_ids(paths: str) -> str:
    return _extract_typed_fields("VARCHAR", ["VARCHAR", *_NUMERIC_JSON_TYPES], paths)


def _parse_messages(kind: str) -> str:
    return f"""(
    SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS body
    FROM {kind}_messages
    )"""


def _watermark(kind: str, delay_minutes: int = 1) -> str:
    return f"(SELECT max(timestamp) - INTERVAL {delay_minutes} MINUTE FROM {kind}_messages)"


def _latest(profiles_sql: str, key: str) -> str:
    return f"""
    FROM ({profiles_sql}) WHERE {key} IS NOT NULL QUALIFY 1 = row_number() OVER (
        PARTITION BY {key} ORDER BY event_time DESC, partition_no DESC, offset_no DESC
    )"""


_POSITION_AND_TIME = "partition_no, offset_no, timestamp AS event_time"

DECODED_RIDES = f"""
SELECT {_POSITION_AND_TIME}, {_extract_ids("ride_id driver_id customer_id")},
       {_extract_typed_fields("DOUBLE", _NUMERIC_JSON_TYPES, "start_location.lat start_location.lon")},
       {_extract_typed_fields("DOUBLE", _NUMERIC_JSON_TYPES, "end_location.lat end_location.lon")},
       {_extract_typed_fields("BIGINT", ["BIGINT", "UBIGINT"], "start_time end_time")},
       {_extract_typed_fields("DOUBLE", _NUMERIC_JSON_TYPES, "fare")}
FROM {_parse_messages("ride")}
"""

DECODED_CUSTOMERS = f"""
SELECT {_POSITION_AND_TIME}, {_extract_ids("customer_id")},
       {_extract_typed_fields("VARCHAR", ["VARCHAR"], "name email phone_number address")}
FROM {_parse_messages("customer")}
"""

DECODED_DRIVERS = f"""
SELECT {_POSITION_AND_TIME}, {_extract_ids("driver_id")},
       {_extract_typed_fields("VARCHAR", ["VARCHAR"], "name license_number")},
       {_extract_typed_fields("DOUBLE", _NUMERIC_JSON_TYPES, "rating")}
FROM {_parse_messages("driver")}
"""

_DECODED = {
    "ride": DECODED_RIDES,
    "customer": DECODED_CUSTOMERS,
    "driver": DECODED_DRIVERS,
}

DECODED_PROFILES = f"""
SELECT 'customer' AS kind, * RENAME (customer_id AS profile_id) FROM ({DECODED_CUSTOMERS})
UNION ALL BY NAME
SELECT 'driver' AS kind, * RENAME (driver_id AS profile_id) FROM ({DECODED_DRIVERS})
"""

INGESTED_TOPICS = " UNION ALL ".join(f"""
    SELECT '{kind}s' AS table_name, count(*) AS row_count, count({kind}_id) AS id_count,
           count(DISTINCT {kind}_id) AS distinct_ids
    FROM ({query})
    """ for kind, query in _DECODED.items())

REGISTERED_TABLES = f"""
SELECT table_name, row_count,
       CASE table_name WHEN 'customers' THEN 5 WHEN 'drivers' THEN 4 ELSE 8 END AS column_count,
       id_count
FROM ({INGESTED_TOPICS})
UNION ALL SELECT 'business', count(*), 12, count(business_id) FROM businesses
"""

QUARANTINED_MESSAGES = " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind, partition_no, offset_no,
           CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
                WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN coalesce(json_type(body, '$.{kind}_id'), 'NULL') = 'NULL' THEN 'missing_id'
           END AS reason,
           value
    FROM {_parse_messages(kind)} WHERE reason IS NOT NULL
    """ for kind in _DECODED)

_RIDES_IN_CLOSED_MINUTES = f"""(
SELECT date_trunc('minute', event_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, *
FROM ({DECODED_RIDES}) WHERE window_end <= {_watermark("ride")}
)"""

FARES_PER_MINUTE = f"""
SELECT window_start, window_end, driver_id, sum(fare) AS total_fare, count(ride_id) AS ride_count
FROM {_RIDES_IN_CLOSED_MINUTES} GROUP BY 1, 2, 3
"""

CUSTOMER_ACTIVITY = f"""
SELECT window_start, window_end, customer_id, count(*) AS activity_count FROM (
    SELECT *, to_timestamp((epoch_ms(event_time) // 120000 - back) * 120) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM ({DECODED_CUSTOMERS}))
) WHERE event_time < window_end AND window_end <= {_watermark("customer")} GROUP BY 1, 2, 3
"""

DRIVER_SESSIONS = f"""
WITH marked AS (
    SELECT driver_id, event_time,
           (event_time > lag(event_time) OVER own + INTERVAL 10 MINUTE) IS TRUE AS opens
    FROM ({DECODED_DRIVERS}) WINDOW own AS (PARTITION BY driver_id ORDER BY event_time)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY driver_id ORDER BY event_time) AS session_no
    FROM marked
)
SELECT driver_id, min(event_time) AS session_start,
       max(event_time) + INTERVAL 10 MINUTE AS session_end, count(*) AS session_count
FROM numbered GROUP BY driver_id, session_no HAVING session_end <= {_watermark("driver", 5)}
"""

EMITTED_GROUPS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS query_name, count(*) AS group_count,
           coalesce(sum({count_column}), 0)::BIGINT AS message_count, max({end_column}) AS last_end
    FROM ({query})
    """
    for name, query, count_column, end_column in [
        ("tumbling", FARES_PER_MINUTE, "ride_count", "window_end"),
        ("sliding", CUSTOMER_ACTIVITY, "activity_count", "window_end"),
        ("session", DRIVER_SESSIONS, "session_count", "session_end"),
    ]
)

CUSTOMER_ALERTS = f"""
SELECT window_start, window_end, customer_id, sum(fare) AS total_fare, count(ride_id) AS ride_count
FROM {_RIDES_IN_CLOSED_MINUTES} JOIN ({DECODED_CUSTOMERS}) USING (customer_id)
GROUP BY 1, 2, 3 HAVING ride_count > 5
"""

DRIVER_ALERTS = f"""
SELECT window_start, window_end, driver_id, count(ride_id) AS ride_count,
       list_sort(list(customer_id)) AS customer_ids
FROM {_RIDES_IN_CLOSED_MINUTES}
JOIN ({DECODED_CUSTOMERS}) USING (customer_id) JOIN ({DECODED_DRIVERS}) USING (driver_id)
GROUP BY 1, 2, 3 HAVING ride_count > 1
"""

CUSTOMER_ALERTS_WITH_DRIVERS = f"""
SELECT window_start, window_end, customer_id, sum(fare) AS total_fare, count(ride_id) AS ride_count
FROM {_RIDES_IN_CLOSED_MINUTES}
JOIN ({DECODED_CUSTOMERS}) USING (customer_id) JOIN ({DECODED_DRIVERS}) USING (driver_id)
GROUP BY 1, 2, 3 HAVING ride_count > 5
"""

DISTINCT_RIDE_ALERTS = " UNION ALL ".join(f"""
    SELECT window_start, window_end, '{kind}' AS kind, {kind}_id AS subject_id,
           count(DISTINCT ride_id) AS ride_count
    FROM {_RIDES_IN_CLOSED_MINUTES} WHERE {kind}_id IS NOT NULL
    GROUP BY 1, 2, 4 HAVING ride_count > {threshold}
    """ for kind, threshold in [("customer", 5), ("driver", 1)])

RIDES_WITH_CUSTOMERS = f"""
SELECT ride_id, driver_id, customer_id, fare, r.event_time, start_time, end_time,
       name AS customer_name, email, phone_number, address
FROM ({DECODED_RIDES}) r JOIN ({DECODED_CUSTOMERS}) USING (customer_id)
"""

RIDES_WITH_RECENT_DRIVERS = f"""
SELECT ride_id, driver_id, customer_id, fare, r.event_time, d.event_time AS driver_time,
       name AS driver_name, license_number, rating
FROM ({DECODED_RIDES}) r JOIN ({DECODED_DRIVERS}) d USING (driver_id)
WHERE d.event_time BETWEEN r.event_time - INTERVAL 60 MINUTE AND r.event_time
"""

RIDES_WITH_CURRENT_PROFILES = f"""
SELECT r.partition_no, r.offset_no, ride_id, driver_id, customer_id, fare, r.event_time,
       c.name AS customer_name, email, d.name AS driver_name, license_number, rating
FROM ({DECODED_RIDES}) r
LEFT JOIN ({_latest(DECODED_CUSTOMERS, "customer_id")}) c USING (customer_id)
LEFT JOIN ({_latest(DECODED_DRIVERS, "driver_id")}) d USING (driver_id)
"""

MESSAGE_LATENESS = """
WITH delays AS (
    SELECT topic,
           epoch_ms(max(timestamp) OVER (PARTITION BY topic, partition_no ORDER BY offset_no))
               - epoch_ms(timestamp) AS delay_ms
    FROM (FROM ride_messages UNION ALL FROM customer_messages UNION ALL FROM driver_messages)
)
SELECT topic, wait_seconds, count(*) AS message_count,
       count(*) FILTER (delay_ms > 1000 * wait_seconds) AS late_count,
       late_count / message_count AS late_share, max(delay_ms) AS longest_delay_ms
FROM (SELECT *, unnest([0, 10, 60, 300, 3600]) AS wait_seconds FROM delays) GROUP BY 1, 2
"""

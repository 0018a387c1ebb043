"""Independent DuckDB SQL reference implementations of the tuning queries over the input tables."""

HOT_KEYS = """
WITH keys(table_name, column_name, key_value) AS (
    SELECT 'reviews', 'date', date FROM reviews
    UNION ALL SELECT 'reviews', 'business_id', business_id FROM reviews
    UNION ALL SELECT 'reviews', 'user_id', user_id FROM reviews
    UNION ALL SELECT 'trips', 'pulocationid', pulocationid::VARCHAR FROM trips
), counts AS (SELECT *, count(*) AS row_count FROM keys GROUP BY 1, 2, 3)
SELECT table_name, column_name,
       (row_number() OVER (same ORDER BY row_count DESC, key_value NULLS LAST))::INT AS position,
       key_value, row_count, row_count / sum(row_count) OVER same AS share
FROM counts WINDOW same AS (PARTITION BY table_name, column_name) QUALIFY position <= 20
"""

REVIEW_FORMATS = """
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, count(*) AS row_count,
       count(*) - count(text) AS null_texts, count(*) FILTER (text = '') AS empty_texts,
       coalesce(sum(strlen(text)), 0)::BIGINT AS text_bytes,
       coalesce(sum(stars), 0)::BIGINT AS stars_sum, 0::BIGINT AS differing_rows
FROM reviews
"""

SKEWED_REVIEW_DATES = """
SELECT date, sum(copies)::BIGINT AS row_count
FROM (SELECT date, 1 AS copies FROM reviews UNION ALL SELECT '2024-07-02', 5 FROM reviews)
GROUP BY date
"""

JOIN_FORECASTS = " UNION ALL ".join(
    f"""(
    WITH l AS (SELECT {left_key} AS key FROM {left}), r AS (SELECT {right_key} AS key FROM {right}),
         pairs AS (SELECT key FROM l JOIN r USING (key))
    SELECT '{name}' AS join_name,
           (SELECT count(*) FROM l) AS left_rows, (SELECT count(*) FROM r) AS right_rows,
           (SELECT count(*) FROM pairs) AS pair_count,
           (SELECT count(*) FROM l ANTI JOIN r USING (key)) AS unmatched_left_rows,
           (SELECT count(*) FROM r ANTI JOIN l USING (key)) AS unmatched_right_rows,
           (SELECT count(*) FROM l WHERE 1 < (SELECT count(*) FROM r WHERE r.key = l.key))
               AS multiplied_left_rows,
           (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM pairs GROUP BY key))
               AS largest_key_pairs
    )"""
    for name, left, left_key, right, right_key in [
        (
            "reviews_to_businesses",
            "reviews",
            "business_id",
            "businesses",
            "business_id",
        ),
        ("reviews_to_reviewers", "reviews", "user_id", "reviewers", "user_id"),
        ("trips_to_pickup_zones", "trips", "pulocationid", "zones", "locationid"),
        ("trips_to_dropoff_zones", "trips", "dolocationid", "zones", "locationid"),
    ]
)

LOCATED_TRIPS = """
SELECT hvfhs_license_num, pulocationid, dolocationid, pickup_datetime, dropoff_datetime,
       trip_miles, base_passenger_fare,
       (SELECT borough FROM zones WHERE locationid = pulocationid) AS pu_borough,
       (SELECT zone FROM zones WHERE locationid = pulocationid) AS pu_zone,
       (SELECT borough FROM zones WHERE locationid = dolocationid) AS do_borough,
       (SELECT zone FROM zones WHERE locationid = dolocationid) AS do_zone
FROM trips
"""

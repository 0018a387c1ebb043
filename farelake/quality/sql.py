"""DuckDB reference SQL that independently computes the expected data quality query results."""


def _unpivot_sql(table: str, carried: str = "NULL") -> str:
    """Build SQL that unpivots a table to one row per cell.

    Each row has the column name, data type, string and numeric values, and the result of the
    pass-through expression ``carried``.
    """
    return f"""
    SELECT '{table}' AS table_name, carried, column_name, data_type, cell.text AS stored,
           if(data_type != 'string' AND cell.text ILIKE '%nan', NULL, cell.text) AS value,
           if(data_type != 'string' AND value IS NOT NULL, cell.number, NULL) AS number
    FROM (
        SELECT *, CASE cell.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                                 ELSE lower(cell.kind) END AS data_type
        FROM (
            UNPIVOT (
                SELECT {carried} AS carried,
                       struct_pack(kind := typeof(COLUMNS(*)), text := COLUMNS(*)::VARCHAR,
                                   number := try_cast(COLUMNS(*) AS DOUBLE))
                FROM {table}
            ) ON COLUMNS(* EXCLUDE (carried)) INTO NAME column_name VALUE cell
        )
    )
    """


def _unpivot_tables_sql(*tables: str) -> str:
    return " UNION ALL ".join(map(_unpivot_sql, tables))


_UNPIVOTED_REVIEW_TABLES = _unpivot_tables_sql("businesses", "reviews", "reviewers")

DUPLICATE_KEYS = """
SELECT table_name, key_value, count(*) AS occurrences FROM (
    SELECT 'businesses' AS table_name, business_id AS key_value FROM businesses
    UNION ALL SELECT 'reviews', review_id FROM reviews
    UNION ALL SELECT 'reviewers', user_id FROM reviewers
) GROUP BY 1, 2 HAVING count(*) > 1
"""

INVALID_RATINGS = """
SELECT 'businesses' AS table_name, business_id AS key_value, stars::DOUBLE AS rating
FROM businesses WHERE stars NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
UNION ALL SELECT 'reviews', review_id, stars FROM reviews WHERE stars NOT BETWEEN 1 AND 5
UNION ALL SELECT 'reviewers', user_id, average_stars FROM reviewers
WHERE average_stars NOT BETWEEN 0 AND 5
"""

VALIDATION_REPORT = f"""
WITH declared(table_name, key_column, rating_column) AS (
    VALUES ('businesses', 'business_id', 'stars'), ('reviews', 'review_id', 'stars'),
           ('reviewers', 'user_id', 'average_stars')
)
SELECT table_name, 'missing' AS rule, column_name, count(*) - count(value) AS violations
FROM ({_UNPIVOTED_REVIEW_TABLES}) GROUP BY 1, 3
UNION ALL SELECT table_name, 'duplicate_key', key_column, count(occurrences)
FROM declared LEFT JOIN ({DUPLICATE_KEYS}) USING (table_name) GROUP BY 1, 3
UNION ALL SELECT table_name, 'invalid_stars', rating_column, count(rating)
FROM declared LEFT JOIN ({INVALID_RATINGS}) USING (table_name) GROUP BY 1, 3
"""

BUSINESS_CHECKS = """
WITH measured(constraint_name, column_name, value) AS (
    SELECT 'complete', 'business_id', avg((business_id IS NOT NULL)::INT) FROM businesses
    UNION ALL SELECT 'unique', 'business_id', avg((copies = 1)::INT)
    FROM (SELECT count(*) OVER (PARTITION BY business_id) AS copies
          FROM businesses WHERE business_id IS NOT NULL)
    UNION ALL SELECT 'contained_in', 'stars',
        avg(((stars IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) IS NOT FALSE)::INT) FROM businesses
    UNION ALL SELECT 'non_negative', 'review_count',
        avg(((review_count >= 0) IS NOT FALSE)::INT) FROM businesses
)
SELECT *, if(value = 1, 'Success', 'Failure') AS constraint_status,
       if(bool_and(coalesce(value, 0) = 1) OVER (), 'Success', 'Error') AS check_status
FROM measured
"""

ENFORCED_LOAD = f"""
SELECT table_name, column_name, data_type AS declared_type, count(*) AS row_count,
       count(stored) AS non_null_count
FROM ({_UNPIVOTED_REVIEW_TABLES}) WHERE column_name != 'category' GROUP BY 1, 2, 3
"""

REVIEW_DESCRIPTION = f"""
SELECT column_name, data_type, count(value) AS value_count,
       count(*) - count(value) AS missing_count, avg(number) AS mean, stddev_samp(number) AS stddev,
       coalesce(arg_min(value, number), min(value)) AS min_value,
       coalesce(arg_max(value, number), max(value)) AS max_value
FROM ({_unpivot_sql("reviews")}) GROUP BY 1, 2
"""

BUSINESS_PROFILE = f"""
SELECT column_name, data_type, count(value) / count(*) AS completeness,
       count(DISTINCT value) AS approx_distinct, count(DISTINCT value) = count(value) AS is_unique,
       avg(number) AS mean, min(number) AS minimum, max(number) AS maximum
FROM ({_unpivot_sql("businesses")}) GROUP BY 1, 2
"""

BUSINESS_TOP_VALUES = f"""
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT
           AS position,
       value, count(*) AS row_count, count(*) / (SELECT count(*) FROM businesses) AS share
FROM ({_unpivot_sql("businesses")})
WHERE value IS NOT NULL AND column_name IN ('name', 'city', 'state', 'postal_code', 'category')
GROUP BY column_name, value QUALIFY position <= 10
"""

TABLE_OVERVIEWS = f"""
WITH distinct_rows(table_name, kept) AS (
    SELECT 'businesses', count(*) FROM (SELECT DISTINCT * FROM businesses)
    UNION ALL SELECT 'reviews', count(*) FROM (SELECT DISTINCT * FROM reviews)
    UNION ALL SELECT 'reviewers', count(*) FROM (SELECT DISTINCT * FROM reviewers)
)
SELECT table_name, count(*) // count(DISTINCT column_name) AS row_count,
       count(DISTINCT column_name)::INT AS column_count, count(*) - count(value) AS missing_cells,
       row_count - kept AS duplicate_rows
FROM ({_UNPIVOTED_REVIEW_TABLES}) JOIN distinct_rows USING (table_name) GROUP BY table_name, kept
"""


def _suggestions_sql(cells_sql: str) -> str:
    return f"""
    WITH facts AS (
        SELECT table_name, column_name, data_type, count(*) AS row_count, count(value) AS filled,
               min(number) AS least, list_sort(list_distinct(list(value))) AS listed
        FROM ({cells_sql}) GROUP BY 1, 2, 3 HAVING filled > 0
    )
    SELECT table_name, column_name, 'contained_in' AS constraint_name, listed AS allowed_values
    FROM facts WHERE data_type != 'float' AND len(listed) <= 10
    UNION ALL SELECT table_name, column_name, 'complete', NULL FROM facts WHERE filled = row_count
    UNION ALL SELECT table_name, column_name, 'unique', NULL FROM facts
    WHERE len(listed) = row_count
    UNION ALL SELECT table_name, column_name, 'non_negative', NULL FROM facts WHERE least >= 0
    """


SUGGESTED_CONSTRAINTS = _suggestions_sql(
    _unpivot_tables_sql("businesses", "reviewers", "zones")
)

VERIFIED_SUGGESTIONS = f"""
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS repeats FROM (
        {_unpivot_sql("businesses", "city = 'Las Vegas'")}
        UNION ALL {_unpivot_sql("reviewers", "member_since < '2015'")} UNION ALL {_unpivot_sql("zones", "true")}
    )
), measured AS (
    SELECT table_name, column_name, constraint_name, allowed_values, avg(CASE constraint_name
        WHEN 'complete' THEN value IS NOT NULL
        WHEN 'non_negative' THEN value IS NULL OR number >= 0
        WHEN 'contained_in' THEN value IS NULL OR list_contains(allowed_values, value)
        ELSE if(value IS NULL, NULL, repeats = 1) END::INT) AS value
    FROM ({_suggestions_sql("FROM cells WHERE carried")}) JOIN cells USING (table_name, column_name)
    GROUP BY 1, 2, 3, 4
)
SELECT *, if(value = 1, 'Success', 'Failure') AS constraint_status,
       if(min(value) OVER (PARTITION BY table_name) = 1, 'Success', 'Error') AS check_status
FROM measured
"""

TRIP_VIOLATIONS_BY_MONTH = f"""
WITH cells AS ({_unpivot_sql("trips", carried="pickup_datetime")}),
judged AS (
    SELECT *, 'complete' AS constraint_name, value IS NULL AS violated FROM cells
    UNION ALL SELECT *, 'non_negative', (number < 0) IS TRUE FROM cells
    WHERE data_type IN ('bigint', 'double')
), adopted AS (
    SELECT column_name, constraint_name FROM judged WHERE carried < DATE '2022-07-01'
    GROUP BY 1, 2 HAVING count(value) > 0 AND NOT bool_or(violated)
)
SELECT date_trunc('month', carried)::DATE AS pickup_month, column_name, constraint_name,
       count(*) AS row_count, count(*) FILTER (violated) AS violations
FROM judged JOIN adopted USING (column_name, constraint_name)
WHERE carried >= DATE '2022-07-01' GROUP BY 1, 2, 3
"""

REVIEWER_HISTOGRAMS = f"""
WITH ranged AS (
    SELECT column_name, number, min(number) OVER same AS lo, max(number) OVER same AS hi
    FROM ({_unpivot_sql("reviewers")}) WHERE isfinite(number) WINDOW same AS (PARTITION BY column_name)
), binned AS (
    SELECT *, if(lo = hi, 0, least(49, floor((number - lo) * 50 / (hi - lo))))::INT AS bin
    FROM ranged
)
SELECT column_name, bin, lo + bin * (hi - lo) / 50 AS lower_edge,
       lo + (bin + 1) * (hi - lo) / 50 AS upper_edge, count(*) AS row_count
FROM binned GROUP BY column_name, bin, lo, hi
"""

REVIEWER_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    FROM ({_unpivot_sql("reviewers", carried="row_number() OVER ()")}) WHERE data_type != 'string'
), points AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           if(b.number IS NULL, NULL, a.number) AS x, if(a.number IS NULL, NULL, b.number) AS y
    FROM cells a JOIN cells b ON a.carried = b.carried AND a.column_name < b.column_name
)
SELECT column_a, column_b, count(x) AS pair_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM points GROUP BY 1, 2
"""

REVIEWER_COLUMN_SIZES = f"""
SELECT column_name, data_bytes, sum(data_bytes) OVER () / 1048576 AS table_megabytes FROM (
    SELECT column_name,
           CASE data_type WHEN 'bigint' THEN 8 * count(stored) WHEN 'float' THEN 4 * count(stored)
                          ELSE coalesce(sum(strlen(stored)), 0) END::BIGINT AS data_bytes
    FROM ({_unpivot_sql("reviewers")}) GROUP BY column_name, data_type
)
"""

"""Independent DuckDB reference queries defining the expected output of the review queries."""

_REVIEW_BUSINESS_JOIN = "reviews r JOIN businesses b ON r.business_id = b.business_id"

BUSINESS_RATINGS = """
SELECT b.business_id AS id, b.* EXCLUDE (business_id), a.business_id, a.avg_rating
FROM businesses b
JOIN (SELECT business_id, avg(stars) AS avg_rating FROM reviews GROUP BY 1) a
  ON a.business_id = b.business_id
WHERE b.stars >= 1 OR isnan(b.stars)
"""

REVIEWS_WITH_BUSINESS = f"""
SELECT r.business_id, review_id, user_id, r.stars AS review_stars, date, text, useful, funny, cool,
       name, address, city, state, postal_code, latitude, longitude, b.stars AS business_stars,
       review_count, is_open, category
FROM {_REVIEW_BUSINESS_JOIN}
"""

REVIEWS_FOR_DATE = f"""
SELECT review_id, user_id, date, name, city FROM {_REVIEW_BUSINESS_JOIN} WHERE date = '2024-07-02'
"""

REVIEWS_WITH_CITY = """
SELECT review_id, user_id, r.business_id, date, name, city
FROM reviews r LEFT JOIN businesses b ON r.business_id = b.business_id
"""

BLANK_USER_IDS = f"""
SELECT r.business_id, review_id, user_id, r.stars AS review_stars,
       coalesce(replace(user_id, ' ', ''), '') = '' AS user_id_empty,
       name AS business_name, b.stars AS business_stars, review_count
FROM {_REVIEW_BUSINESS_JOIN}
"""

RECONCILED_REVIEWS = """
SELECT CASE WHEN r.here AND b.here THEN 'both' WHEN r.here THEN 'review_only'
            ELSE 'business_only' END AS side,
       review_id, r.business_id AS review_business_id, r.stars AS review_stars, b.business_id, name
FROM (SELECT *, true AS here FROM reviews) r
FULL JOIN (SELECT *, true AS here FROM businesses) b ON r.business_id = b.business_id
"""

ENRICHED_REVIEWS = """
SELECT review_id, r.business_id, r.user_id, r.stars, b.name AS business_name, city,
       u.name AS reviewer_name, fans
FROM reviews r
LEFT JOIN reviewers u ON r.user_id = u.user_id
LEFT JOIN businesses b ON r.business_id = b.business_id
"""

CITY_AVERAGE = f"""
SELECT city, count(*) AS pair_count, avg(r.stars) AS avg_stars
FROM {_REVIEW_BUSINESS_JOIN} WHERE city = 'Las Vegas' GROUP BY city
"""

CATEGORY_LENGTHS = f"""
SELECT length(category)::INT AS category_length, count(*) AS pair_count,
       (sum(count(*)) OVER ())::BIGINT AS total_pairs
FROM {_REVIEW_BUSINESS_JOIN} GROUP BY 1
"""

BUSINESS_AVERAGES = """
SELECT business_id, avg(stars) AS average_stars
FROM reviews WHERE business_id IN (SELECT business_id FROM businesses) GROUP BY 1
"""

RATING_MISMATCHES = """
WITH actual AS (
    SELECT business_id, floor(avg(stars) * 2 + 0.5) / 2 AS stars FROM reviews GROUP BY 1
), expected AS (SELECT business_id, stars::DOUBLE AS stars FROM businesses)
SELECT *, 'actual' AS side, count(*) AS surplus
FROM (FROM actual EXCEPT ALL FROM expected) GROUP BY 1, 2
UNION ALL
SELECT *, 'expected', count(*) FROM (FROM expected EXCEPT ALL FROM actual) GROUP BY 1, 2
"""

PERIOD_AVERAGE = """
SELECT count(*) AS row_count, avg(stars) AS avg_stars
FROM reviews WHERE date BETWEEN '2023-01-01' AND '2023-12-31 23:59:59'
"""

STAR_COUNTS = """
SELECT stars, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, stars NULLS LAST) AS position
FROM reviews GROUP BY stars
"""

AGGREGATES_BY_USER = """
SELECT user_id, count(stars) AS stars_count, sum(stars)::BIGINT AS stars_sum,
       min(stars) AS stars_min, max(stars) AS stars_max, avg(stars) AS stars_avg
FROM reviews GROUP BY user_id
"""

REVIEWER_PREVIEW = """
SELECT (row_number() OVER (ORDER BY user_id NULLS LAST, name NULLS LAST, review_count))::INT
           AS position,
       user_id, name, review_count, count(*) OVER () AS match_count
FROM reviewers WHERE review_count > 30 QUALIFY position <= 10
"""

CLEANED_BUSINESSES = """
SELECT * REPLACE (
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(stars), NULL, stars) AS stars,
    coalesce(review_count, 0) AS review_count
) FROM businesses
"""

"""Independent DuckDB SQL reference implementations of the trip queries over the input tables."""

_SERVICE_NAME_CASE = """
    CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
                           WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END
"""

_METERED_TOTALS = """
    sum(base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + tips) AS total_fare,
    sum(trip_miles) AS total_trip_miles,
    sum(trip_time)::BIGINT AS total_trip_time
"""

_ALL_TOTALS = f"""
    {_METERED_TOTALS},
    sum(time_taken_seconds)::BIGINT AS total_time_taken_seconds,
    total_time_taken_seconds / 60 AS total_time_taken_minutes,
    total_time_taken_seconds / 3600 AS total_time_taken_hours
"""

ZONE_TABLE = """
SELECT t.hvfhs_license_num, p.borough AS pu_borough, p.zone AS pu_zone,
       d.borough AS do_borough, d.zone AS do_zone,
       t.* EXCLUDE (hvfhs_license_num, pulocationid, dolocationid)
FROM trips t
JOIN zones p ON p.locationid = t.pulocationid
JOIN zones d ON d.locationid = t.dolocationid
"""

LOADED_RIDES = f"""
SELECT * REPLACE (coalesce({_SERVICE_NAME_CASE}, 'Unknown') AS hvfhs_license_num),
       DATE '2024-07-02' AS ingestion_timestamp,
       date_diff('second', pickup_datetime, dropoff_datetime) AS time_taken_seconds,
       time_taken_seconds / 60 AS time_taken_minutes,
       time_taken_seconds / 3600 AS time_taken_hours
FROM ({ZONE_TABLE})
"""

ROUTE_TOTALS = f"""
SELECT ingestion_timestamp, pu_borough, pu_zone, do_borough, do_zone, {_ALL_TOTALS}
FROM ({LOADED_RIDES}) GROUP BY 1, 2, 3, 4, 5
"""

SERVICE_TOTALS = f"""
SELECT ingestion_timestamp, hvfhs_license_num, {_ALL_TOTALS} FROM ({LOADED_RIDES}) GROUP BY 1, 2
"""

SERVICE_TOTALS_KEEPING_CODES = f"""
SELECT coalesce({_SERVICE_NAME_CASE}, hvfhs_license_num) AS hvfhs_license_num, {_METERED_TOTALS}
FROM ({ZONE_TABLE}) GROUP BY 1
"""

SERVICE_TOTALS_BY_UDF = f"""
SELECT hvfhs_license_num, {_METERED_TOTALS} FROM ({LOADED_RIDES}) GROUP BY 1
"""

MONTH_EXTRACT = """
SELECT hvfhs_license_num, pulocationid, dolocationid, request_datetime, pickup_datetime,
       dropoff_datetime, trip_miles, trip_time
FROM trips WHERE date_trunc('month', pickup_datetime) = DATE '2022-01-01'
"""

_VALIDATED_TRIPS = """
SELECT CASE
    WHEN NOT EXISTS (FROM zones WHERE locationid = pulocationid) THEN 'pickup_zone'
    WHEN NOT EXISTS (FROM zones WHERE locationid = dolocationid) THEN 'dropoff_zone'
    WHEN (isnan(base_passenger_fare) OR isnan(tolls) OR isnan(bcf) OR isnan(sales_tax)
          OR isnan(congestion_surcharge) OR isnan(tips)) IS NOT FALSE THEN 'fare'
    WHEN (dropoff_datetime < pickup_datetime) IS NOT FALSE THEN 'duration'
END AS reason, *
FROM trips
"""

REJECTED_TRIPS = f"SELECT * FROM ({_VALIDATED_TRIPS}) WHERE reason IS NOT NULL"

MONTHLY_VALIDATION_SUMMARY = f"""
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY pickup_month) AS trip_share FROM (
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           coalesce(reason, 'accepted') AS outcome, count(*) AS trip_count,
           sum(list_sum([
               part
               FOR part IN [0, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge,
                            tips]
               IF NOT isnan(part)
           ])) AS known_fare
    FROM ({_VALIDATED_TRIPS}) GROUP BY 1, 2
)
"""

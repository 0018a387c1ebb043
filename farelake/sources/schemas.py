"""Schemas for all input tables, as DDL strings."""

TRIPS = """
    hvfhs_license_num string, pulocationid bigint, dolocationid bigint,
    request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
    trip_miles double, trip_time bigint, base_passenger_fare double, tolls double, bcf double,
    sales_tax double, congestion_surcharge double, tips double, driver_pay double,
    shared_request_flag string, shared_match_flag string
"""

ZONES = "locationid bigint, borough string, zone string, service_zone string"

BUSINESSES = """
    business_id string, name string, address string, city string, state string,
    postal_code string, latitude float, longitude float, stars float, review_count bigint,
    is_open int
"""

# The business files have an extra column that is missing from the producer's schema.
BUSINESSES_WITH_CATEGORY = f"{BUSINESSES}, category string"

REVIEWS = """
    review_id string, user_id string, business_id string, stars int, date string, text string,
    useful bigint, funny bigint, cool bigint
"""

REVIEWERS = """
    user_id string, name string, review_count bigint, member_since string,
    useful bigint, funny bigint, cool bigint, fans bigint, average_stars float,
    compliment_hot bigint, compliment_more bigint, compliment_profile bigint,
    compliment_cute bigint, compliment_list bigint, compliment_note bigint,
    compliment_plain bigint, compliment_cool bigint, compliment_funny bigint,
    compliment_writer bigint, compliment_photos bigint
"""

MESSAGES = """
    key binary, value binary, topic string, partition_no bigint, offset_no bigint,
    timestamp timestamp
"""

AVRO_SCHEMAS = "schema_id bigint, subject string, version_no int, schema_text string"

LANDING_FILES = "path string, modified_at timestamp, body string"

# Metrics recorded for each completed stage, in milliseconds, bytes or counts.
STAGE_METRIC_COLUMNS = (
    "numtasks",
    "stageduration",
    "executorruntime",
    "executorcputime",
    "executordeserializetime",
    "executordeserializecputime",
    "resultserializationtime",
    "jvmgctime",
    "shufflefetchwaittime",
    "shufflewritetime",
    "resultsize",
    "diskbytesspilled",
    "memorybytesspilled",
    "peakexecutionmemory",
    "recordsread",
    "bytesread",
    "recordswritten",
    "byteswritten",
    "shufflerecordsread",
    "shuffletotalblocksfetched",
    "shufflelocalblocksfetched",
    "shuffleremoteblocksfetched",
    "shuffletotalbytesread",
    "shufflelocalbytesread",
    "shuffleremotebytesread",
    "shuffleremotebytesreadtodisk",
    "shufflebyteswritten",
    "shufflerecordswritten",
)

STAGE_METRICS = f"""
    run_id string, app_name string, jobid bigint, stageid bigint, name string,
    submissiontime bigint, completiontime bigint,
    {", ".join(f"{metric} bigint" for metric in STAGE_METRIC_COLUMNS)}
"""

EVENT_LOGS = "path string, line_no bigint, line string"

TABLE_SCHEMAS = {
    "trips": TRIPS,
    "zones": ZONES,
    "businesses": BUSINESSES_WITH_CATEGORY,
    "reviews": REVIEWS,
    "reviewers": REVIEWERS,
    "ride_messages": MESSAGES,
    "customer_messages": MESSAGES,
    "driver_messages": MESSAGES,
    "avro_messages": MESSAGES,
    "avro_schemas": AVRO_SCHEMAS,
    "landing_files": LANDING_FILES,
    "stage_metrics": STAGE_METRICS,
    "event_logs": EVENT_LOGS,
}

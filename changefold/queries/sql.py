"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules define each query's expected result in reference SQL that favors simplicity over scalability and
shares no code with the Spark implementation. The tests compare the two. Functions here mostly build SQL
expressions; constants mostly hold lists of common table expressions (CTEs).
"""

from __future__ import annotations


def json_object(expr: str) -> str:
    """Parse a string as JSON, returning null unless the entire string is a JSON object."""
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = 'OBJECT' THEN try_cast({expr} AS JSON) END"


def json_type(value: str) -> str:
    """Return the JSON type name of a value."""
    return (
        f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' "
        f"ELSE replace(lower(json_type({value})), 'varchar', 'string') END"
    )


def money(expr: str) -> str:
    """Trim a string and cast it to ``DECIMAL(12, 2)``, returning null if the cast fails."""
    return f"try_cast(trim({expr}) AS DECIMAL(12, 2))"


def finite_number(expr: str) -> str:
    """Trim a string and cast it to a double, returning null for invalid or non-finite values."""
    return f"CASE WHEN isfinite(try_cast(trim({expr}) AS DOUBLE)) THEN try_cast(trim({expr}) AS DOUBLE) END"


def utc_date(timestamp_expr: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"CAST({timestamp_expr} AT TIME ZONE 'UTC' AS DATE)"


def iso_text(timestamp_expr: str) -> str:
    """Format a timestamp as an ISO 8601 UTC string with milliseconds, or microseconds when needed."""
    return f"regexp_replace(strftime({timestamp_expr} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'), '000Z$', 'Z')"


def bucket_start(timestamp_expr: str, minutes: int) -> str:
    """Return the start of the epoch-aligned tumbling window that contains a timestamp."""
    return f"to_timestamp(floor(epoch({timestamp_expr}) / {60 * minutes}) * {60 * minutes})"


def total(amount: str) -> str:
    """Sum monetary amounts, returning 0 if there are no non-null values."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(38, 2))"


def name_list(names: str) -> str:
    """Sort a list of names and join them with commas."""
    return f"array_to_string(list_sort({names}), ',')"


def text(field_name: str, doc: str = "doc") -> str:
    """Extract a JSON string field."""
    return _typed_field(doc, field_name, "'VARCHAR'")


def identifier(field_name: str, doc: str = "doc") -> str:
    """Extract a JSON string or integer field as a string."""
    digits = (
        rf"nullif(regexp_extract({scalar(field_name, doc)}, '^(-?\d+)(\.0)?$', 1), '')"
    )
    return f"coalesce({text(field_name, doc)}, {digits})"


def number(field_name: str, doc: str = "doc") -> str:
    """Extract an unquoted numeric field as a double."""
    return f"""CAST({_typed_field(doc, field_name, "'BIGINT', 'UBIGINT', 'DOUBLE'")} AS DOUBLE)"""


def boolean(field_name: str, doc: str = "doc") -> str:
    """Extract a JSON boolean field."""
    return f"""CAST({_typed_field(doc, field_name, "'BOOLEAN'")} AS BOOLEAN)"""


def integer(field_name: str, doc: str = "doc") -> str:
    """Extract a quoted or unquoted integer field."""
    return rf"try_cast(regexp_extract({scalar(field_name, doc)}, '^\s*[+-]?\d+(\.0*)?\s*$') AS BIGINT)"


def scalar(field_name: str, doc: str = "doc") -> str:
    """Extract a field of any type as a string."""
    return f"""json_extract_string({doc}, '$."{field_name}"')"""


def timestamp(field_name: str, doc: str = "doc") -> str:
    """Parse an ISO 8601 timestamp field, assuming UTC if it has no offset."""
    iso_string = rf"regexp_extract({scalar(field_name, doc)}, '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$')"
    return (
        rf"try_cast(regexp_replace({iso_string}, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)"
    )


def ipv4_to_number(address: str) -> str:
    """Convert an IPv4 address to an integer, returning null if it is malformed."""
    octets = f"try_cast(string_split({address}, '.') AS BIGINT[])"
    return (
        rf"CASE WHEN regexp_full_match({address}, '\d{{1,3}}(\.\d{{1,3}}){{3}}') AND list_max({octets}) <= 255 "
        f"THEN {octets}[1] * 16777216 + {octets}[2] * 65536 + {octets}[3] * 256 + {octets}[4] END"
    )


def value_columns(value: str) -> str:
    """Project a JSON value into ``value_type``, ``value_text``, ``value_number`` and ``value_json`` columns."""
    return f"""{json_type(value)} AS value_type,
       CASE WHEN {json_type(value)} IN ('string', 'boolean') THEN {value} ->> '$' END AS value_text,
       CASE WHEN {json_type(value)} = 'number' THEN CAST({value} AS DOUBLE) END AS value_number,
       CAST({value} AS VARCHAR) AS value_json"""


def _typed_field(doc: str, field_name: str, allowed_types: str) -> str:
    return f"""CASE WHEN json_type({doc}, '$."{field_name}"') IN ({allowed_types}) THEN {scalar(field_name, doc)} END"""


ARRIVAL_ORDER = "record_time, partition_no, record_offset"
ARRIVAL_ORDER_DESC = (
    "record_time DESC, partition_no DESC, record_offset DESC, topic DESC"
)
IS_WATCHED = "db_name = 'mass' AND coll_name IN ('dummyuser', 'geolocation', 'sales')"
SALE_AMOUNT = (
    f"CAST({money(scalar('price'))} AS DECIMAL(38, 2)) * {integer('quantity')}"
)
FIELD_NAMES = f"{name_list('json_keys(doc)')} AS field_names"
PREVIEW_COLUMNS = f"""{FIELD_NAMES}, {number("score")} AS score, {number("quantity")} AS quantity,
       {boolean("isDeleted")} AS is_deleted"""

DECODED_TRANSACTIONS = f"""
parsed AS MATERIALIZED (SELECT *, {json_object("try(decode(record_value))")} AS doc FROM transaction_records),
decoded AS (
    SELECT {ARRIVAL_ORDER}, {identifier("transactionId")} AS transaction_id, {identifier("userId")} AS user_id,
           {number("transactionAmount")} AS transaction_amount, {identifier("ipAddress")} AS ip_address,
           {timestamp("timestamp")} AS transaction_time
    FROM parsed
),
arrived AS (SELECT * FROM decoded QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {ARRIVAL_ORDER}) = 1),
large_arrived AS (
    SELECT * FROM decoded WHERE transaction_amount > 1000
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {ARRIVAL_ORDER}) = 1
)"""

STORED_TRANSACTIONS = """
first_stored AS (
    SELECT * FROM transaction_docs QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY doc_id) = 1
),
large_stored AS (
    SELECT * FROM transaction_docs WHERE transaction_amount > 1000 AND isfinite(transaction_amount)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY doc_id) = 1
)"""

TOPIC_DOCUMENTS = f"""
parsed AS MATERIALIZED (
    SELECT *, lower(topic) AS index_name, {json_object("record_value")} AS doc FROM document_records
),
objects AS (SELECT *, {text("_id")} AS doc_id FROM parsed WHERE doc IS NOT NULL),
usable AS (SELECT * FROM objects WHERE doc_id IS NOT NULL)"""

ALL_DOCUMENTS = """
stored AS (
    SELECT 'dummyuser' AS coll_name, * FROM user_docs
    UNION ALL BY NAME SELECT 'geolocation' AS coll_name, * FROM geo_docs
    UNION ALL BY NAME SELECT 'sales' AS coll_name, * FROM sale_docs
)"""

TYPED_COLLECTIONS = f"""
users AS (SELECT * REPLACE ({money("account_balance")} AS account_balance) FROM user_docs),
sales AS (
    SELECT * REPLACE ({money("price")} AS price), CAST({money("price")} AS DECIMAL(38, 2)) * quantity AS amount
    FROM sale_docs
),
positions AS (
    SELECT * REPLACE (coalesce({finite_number("longitude")}, {finite_number("lon_lat[1]")}) AS longitude,
                      coalesce({finite_number("latitude")}, {finite_number("lon_lat[2]")}) AS latitude)
    FROM geo_docs
),
live_positions AS (SELECT * FROM positions WHERE NOT is_deleted AND abs(longitude) <= 180 AND abs(latitude) <= 90)"""

_PAYLOAD = """CASE WHEN operation_type IN ('insert', 'replace') THEN full_document
                   WHEN operation_type = 'update' THEN update_description.updated_fields END"""

EVENTS = f"""
events AS MATERIALIZED (
    SELECT *, {json_object(_PAYLOAD)} AS doc, dense_rank() OVER (ORDER BY db_name, coll_name, doc_id) AS doc_no
    FROM (SELECT DISTINCT * FROM change_events)
),
document_events AS (
    SELECT * FROM events WHERE doc_id IS NOT NULL AND operation_type IN ('insert', 'replace', 'update', 'delete')
),
field_writes AS MATERIALIZED (
    SELECT doc_no, seq, field_name, value FROM (
        SELECT doc_no, seq, field.key AS field_name, field.value FROM document_events, json_each(doc) AS field
        UNION ALL
        SELECT doc_no, seq, unnest(update_description.removed_fields), NULL
        FROM document_events WHERE operation_type = 'update'
    )
    WHERE field_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq, field_name ORDER BY value IS NULL DESC) = 1
)"""


def replay(cte_name: str, condition: str = "true") -> str:
    """Replay the ``EVENTS`` matching a condition into the CTEs ``<cte_name>_fields`` and ``<cte_name>`` (documents)."""
    return f"""
{cte_name}_spans AS (
    SELECT doc_no, db_name, coll_name, doc_id, max(seq) AS last_seq,
           max(seq) FILTER (operation_type <> 'update') AS base_seq
    FROM document_events WHERE {condition} GROUP BY ALL
    HAVING arg_max(operation_type, seq) FILTER (operation_type <> 'update') <> 'delete'
),
{cte_name}_fields AS (
    SELECT * FROM {cte_name}_spans JOIN field_writes USING (doc_no)
    WHERE seq >= base_seq AND seq IN (SELECT seq FROM document_events WHERE {condition})
    QUALIFY seq = max(seq) OVER (PARTITION BY doc_no, field_name) AND value IS NOT NULL
),
{cte_name} AS (
    SELECT * REPLACE (coalesce(doc, '{{}}'::JSON) AS doc) FROM {cte_name}_spans
    LEFT JOIN (SELECT doc_no, json_group_object(field_name, value) AS doc FROM {cte_name}_fields GROUP BY doc_no)
    USING (doc_no)
)"""


def saved_filter_matches(documents: str, key: str) -> str:
    """Build a ``matches`` CTE (``filter_id``, key) by applying saved filters to rows with ``coll_name`` and ``doc``."""
    return f"""
fields AS (
    SELECT {key}, coll_name, field.key AS field_name,
           if(field.type IN ('OBJECT', 'ARRAY'), NULL, field.value ->> '$') AS written
    FROM {documents}, json_each(doc) AS field WHERE field.type <> 'NULL'
),
conditions AS (SELECT *, count(*) OVER (PARTITION BY filter_id) AS n_conditions FROM filter_rules),
matches AS (
    SELECT filter_id, {key} FROM fields JOIN conditions USING (coll_name, field_name)
    WHERE CASE comparator WHEN 'exists' THEN true WHEN 'eq' THEN written = operand WHEN 'ne' THEN written <> operand
               WHEN 'prefix' THEN starts_with(written, operand)
               WHEN 'gt' THEN {finite_number("written")} > {finite_number("operand")}
               WHEN 'lt' THEN {finite_number("written")} < {finite_number("operand")} END
    GROUP BY filter_id, {key} HAVING count(*) = any_value(n_conditions)
)"""

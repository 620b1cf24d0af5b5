"""DuckDB SQL equivalents of the change event queries."""

from changefold.queries import sql
from changefold.queries.sql import EVENTS, IS_WATCHED

_HEADER_COLUMNS = "seq, db_name, coll_name, doc_id, operation_type, event_time"
_ID_COLUMNS = "seq, db_name, coll_name, doc_id AS document_id"
_REMOVED_FIELDS = "array_to_string([name FOR name IN update_description.removed_fields IF name IS NOT NULL], ',')"
_IS_INSERT_UPDATE_OR_DELETE = "operation_type IN ('insert', 'update', 'delete')"


def _format_iso_timestamp(timestamp_expr: str) -> str:
    return f"strftime({timestamp_expr} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')"


_LOG_HEADER = f"""format('[{{}}] {{}} {{}} {{}}:', {_format_iso_timestamp("event_time")}, upper(operation_type),
              if({_IS_INSERT_UPDATE_OR_DELETE}, 'in', 'operation in'), coalesce(coll_name, db_name)) AS header"""

INSERTS_AND_REPLACES = f"""
SELECT {_HEADER_COLUMNS}, full_document FROM change_events WHERE operation_type IN ('insert', 'replace')
"""

INSERTS = f"SELECT {_ID_COLUMNS}, full_document AS new_document FROM change_events WHERE operation_type = 'insert'"

UPDATES = f"""
SELECT {_ID_COLUMNS}, update_description.updated_fields, {_REMOVED_FIELDS} AS removed_fields
FROM change_events WHERE operation_type = 'update'
"""

DELETES = f"SELECT {_ID_COLUMNS} FROM change_events WHERE operation_type = 'delete'"

OTHER_EVENTS = f"""
SELECT {_HEADER_COLUMNS}, full_document, upper(operation_type) AS label FROM change_events WHERE NOT {_IS_INSERT_UPDATE_OR_DELETE}
"""

UPDATE_FIELDS = f"""
WITH {EVENTS},
updates AS (SELECT * FROM events WHERE operation_type = 'update'),
named AS (
    SELECT seq, 'set' AS change_kind, field.key AS field_name, field.value FROM updates, json_each(doc) AS field
    UNION
    SELECT seq, 'removed', unnest(update_description.removed_fields), NULL FROM updates
)
SELECT seq, change_kind, field_name, db_name, coll_name, doc_id, {sql.value_columns("value")}
FROM named JOIN updates USING (seq) WHERE field_name IS NOT NULL
"""

WATCHED_EVENTS = f"SELECT {_HEADER_COLUMNS} FROM change_events WHERE {IS_WATCHED}"

WATCHED_DELIVERIES = (
    f"SELECT {_HEADER_COLUMNS}, received_at FROM change_events WHERE {IS_WATCHED}"
)

DISTINCT_EVENTS = f"SELECT DISTINCT {_HEADER_COLUMNS}, received_at FROM change_events"

AUDIT_LOG = f"""
SELECT DISTINCT seq, coll_name, {_LOG_HEADER}, doc_id AS document_id,
       if(operation_type = 'insert', full_document, NULL) AS new_document,
       if(operation_type = 'update', update_description.updated_fields, NULL) AS updated_fields,
       if(operation_type = 'update', {_REMOVED_FIELDS}, NULL) AS removed_fields,
       if({_IS_INSERT_UPDATE_OR_DELETE}, NULL, to_json(struct_pack(
           seq, db_name, coll_name, operation_type, doc_id, full_document, update_description,
           event_time := {_format_iso_timestamp("event_time")}, received_at := {_format_iso_timestamp("received_at")}
       ))::VARCHAR) AS whole_event
FROM change_events WHERE {IS_WATCHED}
"""

AUDIT_HEADERS = (
    f"SELECT DISTINCT seq, {_LOG_HEADER}, doc_id AS document_id FROM change_events"
)

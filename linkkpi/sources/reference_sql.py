"""Reference SQL (DuckDB dialect) for the delivered-file queries.

Self-contained SELECTs over the ``feed_files`` view (and, for the staging
export, nothing else).  They restate the routing, header, line and field
rules directly in SQL; the tests compare them with the Spark jobs.
"""

from __future__ import annotations

from linkkpi.operators.reference_sql import RADIO_COLUMNS, RADIO_FACT_SELECT, RF_COLUMNS, RF_FACT_SELECT, radio_chain, rf_chain

DELIVERIES_CTE = r"""
deliveries AS (
    SELECT file_id, file_name, arrived_at, body,
           CASE WHEN starts_with(file_name, 'SOEM1_TN_RADIO_LINK_POWER') AND ends_with(file_name, '.txt') THEN 'radio'
                WHEN starts_with(file_name, 'SOEM1_TN_RFInputPower') AND ends_with(file_name, '.txt') THEN 'rf'
           END AS feed,
           string_split_regex(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END,
                              '\r\n|\r|\n') AS lines
    FROM feed_files
),
validated AS (
    SELECT file_id, feed, lines, string_split(lines[1], ',') AS header,
           list_filter(CASE feed WHEN 'radio' THEN ['Time', 'NeAlias', 'NeType', 'FailureDescription', 'Object']
                                 ELSE ['Time', 'NeAlias', 'NeType', 'Object'] END,
                       lambda c: NOT list_contains(string_split(lines[1], ','), c)) AS missing
    FROM deliveries WHERE feed IS NOT NULL AND body <> ''
),
numbered AS (
    SELECT file_id, feed, header, unnest(lines) AS line, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
    FROM validated WHERE len(missing) = 0
),
data_lines AS (
    SELECT *, string_split(line, ',') AS fields FROM numbered WHERE line_no > 1 AND line <> ''
),
status AS (
    SELECT d.file_id, d.file_name, d.arrived_at, d.feed,
           CASE WHEN d.feed IS NULL THEN 'ignored' WHEN d.body = '' THEN 'empty'
                WHEN len(v.missing) > 0 THEN 'rejected' ELSE 'loaded' END AS status
    FROM deliveries d LEFT JOIN validated v ON d.file_id = v.file_id
)"""


def _lines_as_readings(name: str, feed: str, columns, lookup_header: str) -> str:
    fields = ",\n           ".join(f"fields[list_position({lookup_header}, '{c}')] AS {c}" for c in columns)
    return f"""
{name} AS (
    SELECT file_id, line_no, line, header, fields,
           CASE WHEN len(fields) <> len(header) THEN 'field_count' END AS pre,
           {fields}
    FROM data_lines WHERE feed = '{feed}'
)"""


INBOX_CHAINS = (
    DELIVERIES_CTE + ","
    + _lines_as_readings("radio_lines", "radio", RADIO_COLUMNS, "header") + ","
    + _lines_as_readings(
        "rf_lines", "rf", RF_COLUMNS,
        "list_transform(header, lambda h: CASE WHEN h = 'POSITION' THEN 'Position' ELSE h END)",
    ) + ","
    + radio_chain("radio_lines", "ir", nulls_reject=False, pre_reason="pre") + ","
    + rf_chain("rf_lines", "irf", nulls_reject=False, pre_reason="pre")
)

LINE_COUNTS_CTE = """
line_counts AS (
    SELECT file_id, count(*) AS data_lines, count_if(outcome NOT IN ('fact', 'dropped')) AS rejected_rows,
           sum(CASE WHEN outcome = 'fact' THEN len(slots) ELSE 0 END) AS fact_rows
    FROM ir_cls GROUP BY file_id
    UNION ALL
    SELECT file_id, count(*), count_if(outcome NOT IN ('fact', 'dropped')), count_if(outcome = 'fact')
    FROM irf_cls GROUP BY file_id
)"""

FEED_ROUTE_SQL = f"WITH {DELIVERIES_CTE} SELECT file_id, file_name, feed FROM deliveries"

FEED_VALIDATE_SQL = f"WITH {DELIVERIES_CTE} SELECT file_id, feed, missing, len(missing) = 0 AS accepted FROM validated"

FEED_SCAN_SQL = f"""WITH {DELIVERIES_CTE}
SELECT file_id, line_no, CAST(pos AS INTEGER) AS column_pos, header[pos] AS column_name, fields[pos] AS value
FROM (SELECT file_id, line_no, header, fields, unnest(generate_series(1, len(fields))) AS pos FROM data_lines)"""

INBOX_RADIO_FACTS_SQL = f"WITH {INBOX_CHAINS} SELECT file_id, line_no, {RADIO_FACT_SELECT} FROM ir_facts"
INBOX_RF_FACTS_SQL = f"WITH {INBOX_CHAINS} SELECT file_id, line_no, {RF_FACT_SELECT} FROM irf_facts"

INBOX_ROW_REJECTS_SQL = f"""WITH {INBOX_CHAINS}
SELECT file_id, line_no, 'radio' AS feed, outcome AS reason, line FROM ir_cls WHERE outcome NOT IN ('fact', 'dropped')
UNION ALL
SELECT file_id, line_no, 'rf' AS feed, outcome AS reason, line FROM irf_cls WHERE outcome NOT IN ('fact', 'dropped')"""

INBOX_BATCH_LOAD_SQL = f"""WITH {INBOX_CHAINS}, {LINE_COUNTS_CTE}
SELECT s.file_id, s.file_name, s.feed, s.status,
       CAST(CASE WHEN s.status = 'loaded' THEN coalesce(c.data_lines, 0) END AS BIGINT) AS data_lines,
       CAST(CASE WHEN s.status = 'loaded' THEN coalesce(c.rejected_rows, 0) END AS BIGINT) AS rejected_rows,
       CAST(CASE WHEN s.status = 'loaded' THEN coalesce(c.fact_rows, 0) END AS BIGINT) AS fact_rows,
       row_number() OVER (PARTITION BY s.file_name ORDER BY s.arrived_at, s.file_id) > 1 AS repeat
FROM status s LEFT JOIN line_counts c ON s.file_id = c.file_id"""

REPEAT_FILES_SQL = """WITH ranked AS (
    SELECT file_id, file_name, body,
           row_number() OVER w AS copy_no, first_value(file_id) OVER w AS first_file_id,
           first_value(body) OVER w AS first_body
    FROM feed_files WINDOW w AS (PARTITION BY file_name ORDER BY arrived_at, file_id)
)
SELECT file_id, file_name, first_file_id, CAST(copy_no AS INTEGER) AS copy_no, body = first_body AS same_body
FROM ranked WHERE copy_no > 1"""


def _csv_lines(feed: str, facts: str, dropped, added, derived) -> str:
    dropped_list = "[" + ", ".join(f"'{c.lower()}'" for c in dropped) + "]"
    added_list = "[" + ", ".join(f"'{c}'" for c in added) + "]"
    tail = " || ',' || ".join(f"coalesce({c}, '')" for c in derived)
    return f"""
    SELECT file_id, 0 AS src_line, 0 AS slot,
           'Network_SID,DateTime_Key,' || array_to_string(list_transform(
               list_filter(header, lambda h: NOT list_contains({dropped_list}, lower(h))),
               lambda h: CASE WHEN list_contains({added_list}, h) THEN h || '_src' ELSE h END), ',')
           || ',{",".join(derived)}' AS line
    FROM validated WHERE feed = '{feed}' AND len(missing) = 0
    UNION ALL
    SELECT file_id, line_no, {"slot_pos" if feed == "radio" else "1"},
           CAST(Network_SID AS VARCHAR) || ',' || Time || ',' || array_to_string(list_transform(
               list_filter(generate_series(1, len(header)), lambda i: NOT list_contains({dropped_list}, lower(header[i]))),
               lambda i: fields[i]), ',') || ',' || {tail}
    FROM {facts}"""


STAGING_CSV_EXPORT_SQL = f"""WITH {INBOX_CHAINS},
latest AS (
    SELECT file_id, csv_name FROM (
        SELECT file_id, regexp_replace(file_name, '\\.txt$', '.csv') AS csv_name,
               row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) AS rk
        FROM status WHERE status = 'loaded') WHERE rk = 1
),
csv_rows AS ({_csv_lines("radio", "ir_facts", ("NodeName", "Position", "IdLogNum"),
                         ("Network_SID", "DateTime_Key", "Link", "TID", "FarEndTID", "Slot", "Port"),
                         ("Link", "TID", "FarEndTID", "Slot", "Port"))}
    UNION ALL {_csv_lines("rf", "irf_facts", ("Position", "MeanRxLevel1m", "IdLogNum", "FailureDescription"),
                          ("Network_SID", "DateTime_Key", "Slot", "Port"), ("Slot", "Port"))}
)
SELECT csv_name, CAST(row_number() OVER (PARTITION BY csv_name ORDER BY src_line, slot) AS INTEGER) AS line_no, line
FROM csv_rows JOIN latest USING (file_id)"""

"""Reference SQL (DuckDB dialect) for the readings, KPI and legacy-store queries.

Each constant is one self-contained SELECT over the landed tables registered
as views under their own names (``radio_readings``, ``rf_readings``,
``agg_slot_hourly``, ``agg_slot_daily``).  They restate each rule directly in
SQL, independently of the Spark implementation, and the tests compare the
two over whole tables.  Shared steps are written once as CTE templates and
filled in per query.
"""

from __future__ import annotations

# Exact measurement-time layout and decimal-number layout.
TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
DECIMAL_RE = r"[+-]?[0-9]+(\.[0-9]+)?"
# FarEndTID sentinel with any Unicode white space around it.
SENTINEL_RE = r"[\s\v\x{85}\p{Z}]*----[\s\v\x{85}\p{Z}]*"

RADIO_COLUMNS = ("NodeName", "Object", "Time", "NeAlias", "NeType", "Position", "MaxRxLevel", "IdLogNum", "FailureDescription")
RF_COLUMNS = (
    "NodeName", "Object", "Time", "NeAlias", "NeType", "Position", "RFInputPower",
    "MeanRxLevel1m", "FarEndTID", "IdLogNum", "FailureDescription",
)

NETWORK_SID = "CAST(('0x' || substr(md5(NeAlias || NeType), 1, 8)) AS BIGINT) & 2147483647"
DATETIME_KEY = f"CASE WHEN regexp_full_match(Time, '{TIME_RE}') THEN try_strptime(Time, '%Y-%m-%d %H:%M:%S') END"

# Link, TID and FarEndTID of a radio Object.
RADIO_LINK_EXPR = """CASE
    WHEN contains(split_part(Object, '_', 1), '.') AND len(string_split(split_part(Object, '_', 1), '/')) = 3 THEN
        array_to_string(list_transform(
            list_filter(string_split(string_split(split_part(Object, '_', 1), '/')[2], '+'), lambda t: t <> ''),
            lambda t: CASE WHEN length(t) - length(replace(t, '.', '')) = 1 THEN split_part(t, '.', 1) ELSE t END),
          '+') || '/' || string_split(split_part(Object, '_', 1), '/')[3]
    WHEN contains(split_part(Object, '_', 1), '.') THEN split_part(Object, '_', 1)
    WHEN len(list_filter(string_split(split_part(Object, '_', 1), '/'), lambda p: p <> '')) >= 3 THEN
        list_filter(string_split(split_part(Object, '_', 1), '/'), lambda p: p <> '')[2] || '/'
        || list_filter(string_split(split_part(Object, '_', 1), '/'), lambda p: p <> '')[3]
    WHEN len(list_filter(string_split(split_part(Object, '_', 1), '/'), lambda p: p <> '')) = 2 THEN NULL
    ELSE split_part(Object, '_', 1)
  END"""
RADIO_TID_EXPR = (
    "CASE WHEN len(list_filter(string_split(Object, '_'), lambda t: t <> '')) >= 3 "
    "THEN list_filter(string_split(Object, '_'), lambda t: t <> '')[-2] ELSE '' END"
)
RADIO_FAR_END_EXPR = (
    "CASE WHEN len(list_filter(string_split(Object, '_'), lambda t: t <> '')) >= 1 "
    "THEN list_filter(string_split(Object, '_'), lambda t: t <> '')[-1] ELSE '' END"
)
# Slot and Port of an RF Object.
RF_SLOT_EXPR = """CASE
    WHEN contains(Object, '.') THEN
      CASE WHEN contains(split_part(Object, '.', 1), '/')
           THEN reverse(split_part(reverse(split_part(Object, '.', 1)), '/', 1)) ELSE '' END
    WHEN contains(Object, '/') THEN split_part(Object, '+', 1) || '+'
    ELSE '' END"""
RF_PORT_EXPR = (
    "coalesce(list_filter(string_split(list_filter(string_split(Object, '.'), lambda t: t <> '')[2], '/'), "
    "lambda p: p <> '')[1], '')"
)


def _any_null(columns) -> str:
    return " OR ".join(f"{c} IS NULL" for c in columns)


def radio_chain(source: str, prefix: str, *, nulls_reject: bool, pre_reason: str | None = None) -> str:
    """CTEs ``{prefix}_cls`` (classified readings) and ``{prefix}_facts`` over ``source``."""
    short = f"WHEN {_any_null(RADIO_COLUMNS)} THEN 'short_row'" if nulls_reject else ""
    pre = f"WHEN {pre_reason} IS NOT NULL THEN {pre_reason}" if pre_reason else ""
    return f"""
{prefix}_der AS (
    SELECT *, {DATETIME_KEY} AS dtk, {RADIO_LINK_EXPR} AS Link,
           {RADIO_TID_EXPR} AS TID, {RADIO_FAR_END_EXPR} AS far_end
    FROM {source}
),
{prefix}_cls AS (
    SELECT *, CASE {pre} {short}
        WHEN NOT coalesce(contains(FailureDescription, '-'), false) THEN 'dropped'
        WHEN dtk IS NULL THEN 'bad_time'
        WHEN NOT coalesce(regexp_full_match(MaxRxLevel, '{DECIMAL_RE}'), false) THEN 'bad_measure'
        WHEN Link IS NULL THEN 'bad_object'
        ELSE 'fact' END AS outcome,
        string_split(split_part(Link, '/', 1), '+') AS slots
    FROM {prefix}_der
),
{prefix}_exploded AS (
    SELECT *, unnest(slots) AS slot_raw, generate_subscripts(slots, 1) AS slot_pos
    FROM {prefix}_cls WHERE outcome = 'fact'
),
{prefix}_facts AS (
    SELECT *, {NETWORK_SID} AS Network_SID, dtk AS DateTime_Key,
           CAST(MaxRxLevel AS DOUBLE) AS MaxRxLevel_d, far_end AS FarEndTID,
           nullif(slot_raw, '') AS Slot, nullif(split_part(Link, '/', 2), '') AS Port
    FROM {prefix}_exploded
)"""


def rf_chain(source: str, prefix: str, *, nulls_reject: bool, pre_reason: str | None = None) -> str:
    """CTEs ``{prefix}_cls`` (classified readings) and ``{prefix}_facts`` over ``source``."""
    short = f"WHEN {_any_null(RF_COLUMNS)} THEN 'short_row'" if nulls_reject else ""
    pre = f"WHEN {pre_reason} IS NOT NULL THEN {pre_reason}" if pre_reason else ""
    return f"""
{prefix}_der AS (
    SELECT *, {DATETIME_KEY} AS dtk, {RF_SLOT_EXPR} AS slot_d, {RF_PORT_EXPR} AS port_d
    FROM {source}
),
{prefix}_cls AS (
    SELECT *, CASE {pre} {short}
        WHEN coalesce(regexp_full_match(FarEndTID, '{SENTINEL_RE}'), false) THEN 'dropped'
        WHEN dtk IS NULL THEN 'bad_time'
        WHEN NOT coalesce(regexp_full_match(RFInputPower, '{DECIMAL_RE}'), false) THEN 'bad_measure'
        ELSE 'fact' END AS outcome
    FROM {prefix}_der
),
{prefix}_facts AS (
    SELECT *, {NETWORK_SID} AS Network_SID, dtk AS DateTime_Key,
           CAST(RFInputPower AS DOUBLE) AS RFInputPower_d,
           nullif(slot_d, '') AS Slot, nullif(port_d, '') AS Port
    FROM {prefix}_cls WHERE outcome = 'fact'
)"""


RADIO_FACT_SELECT = (
    "Network_SID, DateTime_Key, Object, Time, NeAlias, NeType, MaxRxLevel_d AS MaxRxLevel, "
    "FailureDescription, Link, TID, FarEndTID, Slot, Port"
)
RF_FACT_SELECT = (
    "Network_SID, DateTime_Key, NodeName, Object, Time, NeAlias, NeType, RFInputPower_d AS RFInputPower, "
    "FarEndTID, Slot, Port"
)
HISTORY_CHAINS = (
    radio_chain("radio_readings", "radio", nulls_reject=True) + ","
    + rf_chain("rf_readings", "rf", nulls_reject=True)
)


def link_join_cte(rf_facts: str, radio_facts: str, name: str = "joined") -> str:
    return f"""
{name} AS (
    SELECT f.DateTime_Key, f.NeAlias, f.NeType, f.Slot, f.Port,
           f.RFInputPower_d AS RFInputPower, r.MaxRxLevel_d AS MaxRxLevel
    FROM {rf_facts} f JOIN {radio_facts} r
      ON f.DateTime_Key = r.DateTime_Key AND f.NeAlias = r.NeAlias AND f.Slot = r.Slot AND f.Port = r.Port
)"""


def kpi_select(source: str, unit: str, swap: bool = False) -> str:
    # With ``swap`` the RFInputPower column holds the greatest MaxRxLevel and vice versa.
    first, second = ("MaxRxLevel", "RFInputPower") if swap else ("RFInputPower", "MaxRxLevel")
    return f"""SELECT date_trunc('{unit}', DateTime_Key) AS DateTime_Key, NeAlias, NeType,
       max({first}) AS RFInputPower, max({second}) AS MaxRxLevel,
       abs(max(MaxRxLevel)) - abs(max(RFInputPower)) AS RSL_Deviation
FROM {source} GROUP BY ALL"""


def rollup_select(source: str, by: str) -> str:
    cols = {
        "NeAlias": by if by == "NeAlias" else "CAST(NULL AS VARCHAR) AS NeAlias",
        "NeType": by if by == "NeType" else "CAST(NULL AS VARCHAR) AS NeType",
    }
    return f"""SELECT DateTime_Key, {cols['NeAlias']}, {cols['NeType']},
       max(RFInputPower) AS RFInputPower, max(MaxRxLevel) AS MaxRxLevel, max(RSL_Deviation) AS RSL_Deviation
FROM {source} GROUP BY DateTime_Key, {by}"""


# -- per-value reports --------------------------------------------------------------

RADIO_FILTER_SQL = """SELECT FailureDescription, coalesce(contains(FailureDescription, '-'), false) AS kept,
       count(*) AS "rows"
FROM radio_readings GROUP BY FailureDescription"""

RF_FILTER_SQL = f"""SELECT FarEndTID, NOT coalesce(regexp_full_match(FarEndTID, '{SENTINEL_RE}'), false) AS kept,
       count(*) AS "rows"
FROM rf_readings GROUP BY FarEndTID"""

NETWORK_SID_SQL = f"""SELECT NeAlias, NeType, {NETWORK_SID} AS Network_SID FROM (
    SELECT NeAlias, NeType FROM radio_readings UNION SELECT NeAlias, NeType FROM rf_readings
) WHERE NeAlias IS NOT NULL AND NeType IS NOT NULL"""

DATETIME_KEY_SQL = f"""SELECT Time, {DATETIME_KEY} AS DateTime_Key FROM (
    SELECT Time FROM radio_readings UNION SELECT Time FROM rf_readings
) WHERE Time IS NOT NULL"""

RADIO_LINK_SQL = f"SELECT Object, {RADIO_LINK_EXPR} AS Link FROM (SELECT DISTINCT Object FROM radio_readings WHERE Object IS NOT NULL)"
RADIO_TID_SQL = f"SELECT Object, {RADIO_TID_EXPR} AS TID FROM (SELECT DISTINCT Object FROM radio_readings WHERE Object IS NOT NULL)"
RADIO_FAR_END_TID_SQL = (
    f"SELECT Object, {RADIO_FAR_END_EXPR} AS FarEndTID "
    "FROM (SELECT DISTINCT Object FROM radio_readings WHERE Object IS NOT NULL)"
)
RADIO_SLOT_EXPLODE_SQL = f"""WITH links AS (
    SELECT Object, {RADIO_LINK_EXPR} AS Link FROM (SELECT DISTINCT Object FROM radio_readings WHERE Object IS NOT NULL)
), lists AS (
    SELECT Object, string_split(split_part(Link, '/', 1), '+') AS slots, split_part(Link, '/', 2) AS Port
    FROM links WHERE Link IS NOT NULL
)
SELECT Object, CAST(generate_subscripts(slots, 1) AS INTEGER) AS slot_pos, unnest(slots) AS Slot, Port FROM lists"""
RF_SLOT_PORT_SQL = (
    f"SELECT Object, {RF_SLOT_EXPR} AS Slot, {RF_PORT_EXPR} AS Port "
    "FROM (SELECT DISTINCT Object FROM rf_readings WHERE Object IS NOT NULL)"
)

# -- fact loads ------------------------------------------------------------------------

RADIO_FACT_LOAD_SQL = f"WITH {HISTORY_CHAINS} SELECT {RADIO_FACT_SELECT} FROM radio_facts"
RF_FACT_LOAD_SQL = f"WITH {HISTORY_CHAINS} SELECT {RF_FACT_SELECT} FROM rf_facts"
RADIO_REJECTS_SQL = (
    f"WITH {HISTORY_CHAINS} SELECT source_file, line_no, outcome AS reason, Object, Time, MaxRxLevel "
    "FROM radio_cls WHERE outcome NOT IN ('fact', 'dropped')"
)
RF_REJECTS_SQL = (
    f"WITH {HISTORY_CHAINS} SELECT source_file, line_no, outcome AS reason, Object, Time, RFInputPower "
    "FROM rf_cls WHERE outcome NOT IN ('fact', 'dropped')"
)
LOAD_ROW_COUNTS_SQL = f"""WITH {HISTORY_CHAINS}
SELECT source_file, 'radio' AS feed, count(*) AS lines,
       count_if(outcome = 'dropped') AS dropped,
       count_if(outcome NOT IN ('fact', 'dropped')) AS rejected,
       CAST(coalesce(sum(CASE WHEN outcome = 'fact' THEN len(slots) ELSE 0 END), 0) AS BIGINT) AS facts
FROM radio_cls GROUP BY source_file
UNION ALL
SELECT source_file, 'rf', count(*), count_if(outcome = 'dropped'),
       count_if(outcome NOT IN ('fact', 'dropped')), count_if(outcome = 'fact')
FROM rf_cls GROUP BY source_file"""

# -- join and KPIs -----------------------------------------------------------------------

_JOINED = f"WITH {HISTORY_CHAINS}, {link_join_cte('rf_facts', 'radio_facts')}"
LINK_JOIN_SQL = f"{_JOINED} SELECT * FROM joined"
KPI_HOURLY_SQL = f"{_JOINED} {kpi_select('joined', 'hour')}"
KPI_DAILY_SQL = f"{_JOINED} {kpi_select('joined', 'day')}"
KPI_HOURLY_LEGACY_SWAP_SQL = f"{_JOINED} {kpi_select('joined', 'hour', swap=True)}"
KPI_DAILY_LEGACY_SWAP_SQL = f"{_JOINED} {kpi_select('joined', 'day', swap=True)}"
FRESH_HOURLY_BY_ALIAS_SQL = f"{_JOINED}, kpis AS ({kpi_select('joined', 'hour')}) {rollup_select('kpis', 'NeAlias')}"
FRESH_HOURLY_BY_TYPE_SQL = f"{_JOINED}, kpis AS ({kpi_select('joined', 'hour')}) {rollup_select('kpis', 'NeType')}"
FRESH_DAILY_BY_ALIAS_SQL = f"{_JOINED}, kpis AS ({kpi_select('joined', 'day')}) {rollup_select('kpis', 'NeAlias')}"
FRESH_DAILY_BY_TYPE_SQL = f"{_JOINED}, kpis AS ({kpi_select('joined', 'day')}) {rollup_select('kpis', 'NeType')}"

def _unpaired_side(facts: str, other: str, feed: str) -> str:
    return f"""SELECT CAST(f.DateTime_Key AS DATE) AS event_date, f.NeAlias, '{feed}' AS feed,
       count(*) AS fact_rows, count_if(k.DateTime_Key IS NULL) AS unpaired_rows
FROM {facts} f LEFT JOIN (SELECT DISTINCT DateTime_Key, NeAlias, Slot, Port FROM {other}) k
  ON f.DateTime_Key = k.DateTime_Key AND f.NeAlias = k.NeAlias AND f.Slot = k.Slot AND f.Port = k.Port
GROUP BY 1, 2, 3"""


UNPAIRED_FACTS_SQL = (
    f"WITH {HISTORY_CHAINS} {_unpaired_side('radio_facts', 'rf_facts', 'radio')} "
    f"UNION ALL {_unpaired_side('rf_facts', 'radio_facts', 'rf')}"
)

NE_TYPE_CONFLICTS_SQL = f"""WITH {HISTORY_CHAINS},
per_type AS (
    SELECT DateTime_Key, NeAlias, NeType, sum(rf) AS rf_rows, sum(radio) AS radio_rows FROM (
        SELECT date_trunc('hour', DateTime_Key) AS DateTime_Key, NeAlias, NeType, 1 AS rf, 0 AS radio FROM rf_facts
        UNION ALL
        SELECT date_trunc('hour', DateTime_Key), NeAlias, NeType, 0, 1 FROM radio_facts
    ) GROUP BY 1, 2, 3
), both_feeds AS (
    SELECT DateTime_Key, NeAlias FROM per_type GROUP BY 1, 2 HAVING sum(rf_rows) > 0 AND sum(radio_rows) > 0
)
SELECT p.DateTime_Key, p.NeAlias, p.NeType, CASE WHEN p.radio_rows = 0 THEN 'rf' ELSE 'radio' END AS feed,
       CAST(CASE WHEN p.radio_rows = 0 THEN p.rf_rows ELSE p.radio_rows END AS BIGINT) AS "rows"
FROM per_type p JOIN both_feeds b ON p.DateTime_Key = b.DateTime_Key AND p.NeAlias = b.NeAlias
WHERE p.rf_rows = 0 OR p.radio_rows = 0"""

# -- legacy KPI stores ----------------------------------------------------------------------

HOURLY_BY_ALIAS_SQL = rollup_select("agg_slot_hourly", "NeAlias")
HOURLY_BY_TYPE_SQL = rollup_select("agg_slot_hourly", "NeType")
DAILY_BY_ALIAS_SQL = rollup_select("agg_slot_daily", "NeAlias")
DAILY_BY_TYPE_SQL = rollup_select("agg_slot_daily", "NeType")

LEGACY_KPI_MIGRATE_SQL = """SELECT grain, DateTime_Key, NeAlias, NeType,
       MaxRxLevel AS RFInputPower, RFInputPower AS MaxRxLevel, RSL_Deviation
FROM (SELECT DISTINCT 'hourly' AS grain, * FROM agg_slot_hourly
      UNION ALL
      SELECT DISTINCT 'daily' AS grain, * FROM agg_slot_daily)"""

LEGACY_SNAPSHOT_CONFLICTS_SQL = """WITH all_rows AS (
    SELECT 'hourly' AS grain, * FROM agg_slot_hourly UNION ALL SELECT 'daily' AS grain, * FROM agg_slot_daily
), versions AS (
    SELECT grain, DateTime_Key, NeAlias, NeType, RFInputPower, MaxRxLevel, RSL_Deviation, count(*) AS n
    FROM all_rows GROUP BY ALL
)
SELECT grain, DateTime_Key, NeAlias, NeType, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions,
       max(RSL_Deviation) AS max_deviation, min(RSL_Deviation) AS min_deviation
FROM versions GROUP BY grain, DateTime_Key, NeAlias, NeType HAVING count(*) >= 2"""

"""Reference SQL (DuckDB dialect) for the refresh of days touched by delivered files.

History facts come from the readings tables, inbox facts from every
delivery in ``feed_files``; the KPIs of the days any inbox fact falls on are
computed over both together.
"""

from __future__ import annotations

from linkkpi.operators.reference_sql import HISTORY_CHAINS, kpi_select, link_join_cte
from linkkpi.sources.reference_sql import INBOX_CHAINS

ALL_FACTS_CTE = """
all_radio AS (
    SELECT DateTime_Key, NeAlias, Slot, Port, MaxRxLevel_d FROM radio_facts
    UNION ALL SELECT DateTime_Key, NeAlias, Slot, Port, MaxRxLevel_d FROM ir_facts
),
all_rf AS (
    SELECT DateTime_Key, NeAlias, NeType, Slot, Port, RFInputPower_d FROM rf_facts
    UNION ALL SELECT DateTime_Key, NeAlias, NeType, Slot, Port, RFInputPower_d FROM irf_facts
),
touched AS (
    SELECT CAST(DateTime_Key AS DATE) AS day FROM ir_facts
    UNION SELECT CAST(DateTime_Key AS DATE) FROM irf_facts
)"""

_TOUCHED = f"WITH {HISTORY_CHAINS}, {INBOX_CHAINS}, {ALL_FACTS_CTE}, {link_join_cte('all_rf', 'all_radio')}"

INBOX_TOUCHED_DAYS_HOURLY_SQL = f"""{_TOUCHED}
SELECT * FROM ({kpi_select('joined', 'hour')}) WHERE CAST(DateTime_Key AS DATE) IN (SELECT day FROM touched)"""

INBOX_TOUCHED_DAYS_DAILY_SQL = f"""{_TOUCHED}
SELECT * FROM ({kpi_select('joined', 'day')}) WHERE CAST(DateTime_Key AS DATE) IN (SELECT day FROM touched)"""

KPI_STORE_CUTOVER_SQL = f"""{_TOUCHED},
rebuilt AS (
    SELECT 'hourly' AS grain, * FROM ({kpi_select('joined', 'hour')})
    UNION ALL SELECT 'daily', * FROM ({kpi_select('joined', 'day')})
), stored AS (
    SELECT 'hourly' AS grain, * FROM agg_slot_hourly UNION ALL SELECT 'daily', * FROM agg_slot_daily
)
SELECT *, 'rebuilt' AS origin FROM rebuilt
UNION ALL
SELECT grain, DateTime_Key, NeAlias, NeType, max(MaxRxLevel), max(RFInputPower),
       abs(max(RFInputPower)) - abs(max(MaxRxLevel)), 'legacy'
FROM stored WHERE CAST(DateTime_Key AS DATE) NOT IN (SELECT CAST(DateTime_Key AS DATE) FROM rebuilt) GROUP BY ALL"""


REDELIVERY_CORRECTION_SQL = f"""WITH {HISTORY_CHAINS}, {INBOX_CHAINS},
latest AS (
    SELECT file_id FROM status WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) = 1
),
all_radio AS (
    SELECT DateTime_Key, NeAlias, Slot, Port, MaxRxLevel_d FROM radio_facts
    UNION ALL SELECT DateTime_Key, NeAlias, Slot, Port, MaxRxLevel_d FROM ir_facts JOIN latest USING (file_id)
),
all_rf AS (
    SELECT DateTime_Key, NeAlias, NeType, Slot, Port, RFInputPower_d FROM rf_facts
    UNION ALL SELECT DateTime_Key, NeAlias, NeType, Slot, Port, RFInputPower_d FROM irf_facts JOIN latest USING (file_id)
), {link_join_cte('all_rf', 'all_radio')}
SELECT k.*, p.pairs FROM ({kpi_select('joined', 'hour')}) k JOIN (
    SELECT date_trunc('hour', DateTime_Key) AS DateTime_Key, NeAlias, NeType, count(*) AS pairs FROM joined GROUP BY ALL
) p USING (DateTime_Key, NeAlias, NeType)"""


KPI_CHANGE_FEED_SQL = f"""WITH {HISTORY_CHAINS}, {INBOX_CHAINS},
dates AS (
    SELECT DISTINCT CAST(arrived_at AS DATE) AS load_date FROM feed_files UNION ALL SELECT DATE '0001-01-01'
),
latest AS (
    SELECT load_date, file_id FROM dates JOIN status ON CAST(arrived_at AS DATE) <= load_date AND status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY load_date, file_name ORDER BY arrived_at DESC, file_id DESC) = 1
),
all_radio AS (
    SELECT load_date, DateTime_Key, NeAlias, Slot, Port, max(MaxRxLevel_d) AS rx FROM (
        SELECT load_date, DateTime_Key, NeAlias, Slot, Port, MaxRxLevel_d FROM radio_facts, dates
        UNION ALL SELECT load_date, DateTime_Key, NeAlias, Slot, Port, MaxRxLevel_d FROM ir_facts JOIN latest USING (file_id)
    ) GROUP BY ALL
),
all_rf AS (
    SELECT load_date, DateTime_Key, NeAlias, NeType, Slot, Port, RFInputPower_d AS rf FROM rf_facts, dates
    UNION ALL SELECT load_date, DateTime_Key, NeAlias, NeType, Slot, Port, RFInputPower_d FROM irf_facts JOIN latest USING (file_id)
),
kpis AS (
    SELECT load_date, date_trunc('hour', DateTime_Key) AS DateTime_Key, NeAlias, NeType, max(rf) AS rf, max(rx) AS rx
    FROM all_rf JOIN all_radio USING (load_date, DateTime_Key, NeAlias, Slot, Port) GROUP BY ALL
),
steps AS (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS before FROM dates),
later AS (SELECT s.before, k.* FROM kpis k JOIN steps s USING (load_date) WHERE s.before IS NOT NULL),
earlier AS (SELECT s.load_date AS next_date, k.* FROM kpis k JOIN steps s ON s.before = k.load_date)
SELECT coalesce(l.load_date, e.next_date) AS load_date, coalesce(l.DateTime_Key, e.DateTime_Key) AS DateTime_Key,
       coalesce(l.NeAlias, e.NeAlias) AS NeAlias, coalesce(l.NeType, e.NeType) AS NeType,
       CASE WHEN e.next_date IS NULL THEN 'added' WHEN l.load_date IS NULL THEN 'removed' ELSE 'changed' END AS change,
       l.rf AS RFInputPower, l.rx AS MaxRxLevel, abs(l.rx) - abs(l.rf) AS RSL_Deviation
FROM later l FULL JOIN earlier e ON l.load_date = e.next_date AND l.DateTime_Key = e.DateTime_Key
     AND l.NeAlias = e.NeAlias AND l.NeType IS NOT DISTINCT FROM e.NeType
WHERE e.next_date IS NULL OR l.load_date IS NULL OR l.rf IS DISTINCT FROM e.rf OR l.rx IS DISTINCT FROM e.rx"""

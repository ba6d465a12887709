"""Reference SQL (DuckDB dialect) for the reports on the network's state."""

from __future__ import annotations

from linkkpi.operators.reference_sql import DATETIME_KEY, HISTORY_CHAINS, RADIO_FACT_SELECT, kpi_select, link_join_cte

MISSING_FEED_FILES_SQL = r"""WITH names AS (
    SELECT source_file AS f FROM radio_readings UNION SELECT source_file FROM rf_readings
    UNION SELECT file_name FROM feed_files
), parts AS (
    SELECT regexp_extract(f, '(?s)^(SOEM1_TN_RADIO_LINK_POWER|SOEM1_TN_RFInputPower)_([0-9]{8}_[0-9]{6})(.*)\.txt$',
                          ['prefix', 'stamp', 'source']) AS p FROM names
), covered AS (
    SELECT DISTINCT CASE WHEN p.prefix LIKE '%RADIO%' THEN 'radio' ELSE 'rf' END AS feed, p.source AS source,
           time_bucket(INTERVAL 15 MINUTE, try_strptime(p.stamp, '%Y%m%d_%H%M%S')) AS q
    FROM parts WHERE try_strptime(p.stamp, '%Y%m%d_%H%M%S') IS NOT NULL
), owed AS (
    SELECT feed, source, unnest(generate_series(low, high, INTERVAL 15 MINUTE)) AS q
    FROM (SELECT source, min(q) AS low, max(q) AS high FROM covered GROUP BY source), (VALUES ('radio'), ('rf')) t(feed)
), gaps AS (
    SELECT *, q - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY feed, source ORDER BY q) AS run
    FROM owed ANTI JOIN covered USING (feed, source, q)
)
SELECT feed, source, min(q) AS gap_start, max(q) AS gap_end, count(*) AS missing FROM gaps GROUP BY feed, source, run"""

LINK_OUTAGES_SQL = f"""WITH readings AS (
    SELECT NeAlias, Object, {DATETIME_KEY} AS t, FailureDescription AS s FROM radio_readings
), times AS (
    SELECT NeAlias, Object, t, bool_and(s = '-') AS healthy FROM readings
    WHERE NeAlias IS NOT NULL AND Object IS NOT NULL AND t IS NOT NULL AND s <> '' GROUP BY ALL
), numbered AS (
    SELECT *, lead(t) OVER w AS next_time,
           row_number() OVER w - row_number() OVER (PARTITION BY NeAlias, Object, healthy ORDER BY t) AS run
    FROM times WINDOW w AS (PARTITION BY NeAlias, Object ORDER BY t)
), outages AS (
    SELECT NeAlias, Object, min(t) AS started, max(t) AS last_failed, count(*) AS times,
           max(CASE WHEN next_time IS NULL THEN TIMESTAMP 'infinity' ELSE next_time END) AS next_time
    FROM numbered WHERE NOT healthy GROUP BY NeAlias, Object, run
)
SELECT o.NeAlias, o.Object, started, last_failed, CASE WHEN isfinite(next_time) THEN next_time END AS recovered, times,
       list_sort(list(DISTINCT s)) AS statuses
FROM outages o JOIN readings r ON r.NeAlias = o.NeAlias AND r.Object = o.Object AND r.t BETWEEN started AND last_failed
WHERE s NOT IN ('', '-') GROUP BY ALL"""

_REGISTER_CTE = rf"""
heard AS (
    SELECT NeAlias, NeType, {DATETIME_KEY} AS t,
           lower(regexp_replace(NeAlias, '^[\s\v\x{{85}}\p{{Z}}]+|[\s\v\x{{85}}\p{{Z}}]+$', '', 'g')) AS name
    FROM (SELECT NeAlias, NeType, Time FROM radio_readings UNION ALL SELECT NeAlias, NeType, Time FROM rf_readings)
    WHERE NeAlias IS NOT NULL
), usual AS (
    SELECT name, NeAlias AS element FROM heard GROUP BY name, NeAlias
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, NeAlias) = 1
), usual_type AS (
    SELECT name, NeType FROM heard WHERE NeType IS NOT NULL GROUP BY name, NeType
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, NeType) = 1
), service AS (
    SELECT name, min(t) AS first_time, max(t) AS last_time FROM heard GROUP BY name
), register AS (
    SELECT h.NeAlias, element, u.NeType, count(*) AS "rows", first_time, last_time
    FROM heard h JOIN usual USING (name) LEFT JOIN usual_type u USING (name) JOIN service USING (name) GROUP BY ALL
)"""
ELEMENT_REGISTER_SQL = f"WITH {_REGISTER_CTE} SELECT * FROM register"

NETWORK_ISLANDS_SQL = f"""WITH RECURSIVE {HISTORY_CHAINS}, {_REGISTER_CTE},
ends AS (
    SELECT DISTINCT element, TID, FarEndTID FROM (SELECT {RADIO_FACT_SELECT} FROM radio_facts) f JOIN register USING (NeAlias)
), linked AS (
    SELECT DISTINCT a.element AS a, b.element AS b FROM ends a JOIN ends b ON a.FarEndTID = b.TID AND b.TID <> ''
), both_ways AS (
    SELECT a, b FROM linked UNION SELECT b, a FROM linked UNION SELECT element, element FROM ends
), reached AS (
    SELECT a, b FROM both_ways UNION SELECT r.a, w.b FROM reached r JOIN both_ways w ON r.b = w.a
)
SELECT a AS element, min(b) AS island, count(*) AS size FROM reached GROUP BY a"""

DEVIATION_TREND_SQL = f"""WITH {HISTORY_CHAINS}, {link_join_cte('rf_facts', 'radio_facts')},
daily AS ({kpi_select('joined', 'day')}),
trends AS (
    SELECT NeAlias, NeType, count(*) AS days, CAST(min(DateTime_Key) AS DATE) AS first_day,
           CAST(max(DateTime_Key) AS DATE) AS last_day, avg(RSL_Deviation) AS mean_deviation,
           regr_slope(RSL_Deviation, date_diff('day', DATE '1970-01-01', CAST(DateTime_Key AS DATE))) AS slope
    FROM daily GROUP BY NeAlias, NeType HAVING count(*) >= 2
)
SELECT * REPLACE (CASE WHEN abs(mean_deviation) <= 1e-9 THEN 0 ELSE mean_deviation END AS mean_deviation,
                  CASE WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END AS slope) FROM trends"""

HOP_LEVEL_BALANCE_SQL = f"""WITH {HISTORY_CHAINS}, facts AS (SELECT {RADIO_FACT_SELECT} FROM radio_facts),
levels AS (SELECT TID, DateTime_Key, max(MaxRxLevel) AS level FROM facts GROUP BY TID, DateTime_Key),
hops AS (SELECT DISTINCT TID, FarEndTID, DateTime_Key FROM facts WHERE TID <> '' AND FarEndTID <> '' AND TID <> FarEndTID),
differences AS (
    SELECT h.TID, h.FarEndTID, a.level - b.level AS d FROM hops h JOIN levels a USING (TID, DateTime_Key)
    JOIN levels b ON b.TID = h.FarEndTID AND b.DateTime_Key = h.DateTime_Key
), hop AS (SELECT TID, FarEndTID, count(*) AS times, avg(d) AS mean, min(d) AS low, max(d) AS high FROM differences GROUP BY ALL)
SELECT TID, FarEndTID, times, CASE WHEN abs(mean) <= 1e-9 THEN 0 ELSE mean END AS mean_difference,
       CASE WHEN abs(low) <= 1e-9 THEN 0 ELSE low END AS min_difference,
       CASE WHEN abs(high) <= 1e-9 THEN 0 ELSE high END AS max_difference FROM hop"""

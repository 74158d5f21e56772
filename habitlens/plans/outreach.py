"""Creator outreach metrics and spreadsheet edit activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlens.jobs import feeds, vault
from habitlens.operators import outreach
from habitlens.plans import sql_parts as sql
from habitlens.settings import get_required_key, get_as_of_time
from habitlens.snapshot.history import get_previous_document
from habitlens.sources.sheet import read_changes, read_edits
from habitlens.sources.tables import scan_table, scan_tables
from habitlens.storage.workspace import create_temp_store


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the creators who reached each outreach stage."""
    return outreach.count_funnel_stages(scan_table(spark, data_dir, "leads"))


FUNNEL_COUNTS_SQL = f"""
SELECT stage, n, {sql.percent("n", "lag(n) OVER (ORDER BY stage)")} AS step_pct
FROM (SELECT step::INT AS stage, count(DISTINCT lead_id) AS n
      FROM range(1, 6) steps(step) LEFT JOIN leads ON leads.stage BETWEEN step AND 5 GROUP BY 1)
"""


def outreach_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creators per outreach status and compute the reply rate."""
    return outreach.summarize_outreach_status(scan_table(spark, data_dir, "leads"))


OUTREACH_STATUS_SQL = f"""
WITH statuses(rank, status) AS (
    VALUES (0, 'unknown'), (1, 'queued'), (2, 'contacted'), (3, 'bounced'), (4, 'replied')),
     furthest AS (
    SELECT lead_id, coalesce(max(rank), 0) AS rank
    FROM leads LEFT JOIN statuses ON statuses.status = lower(trim(leads.status, ' ')) GROUP BY 1)
SELECT status, count(lead_id) AS n,
       (SELECT {sql.percent("count(*) FILTER (rank = 4)", "count(*)")}
        FROM furthest WHERE rank IN (2, 4)) AS reply_pct
FROM statuses LEFT JOIN furthest USING (rank) GROUP BY 1
"""


def outreach_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine EU and UK contacts, save the contactable pool and estimate how long it lasts."""
    leads = scan_table(spark, data_dir, "leads")
    return vault.build_outreach_pool(
        create_temp_store(spark, "outreach-pool"), leads, get_required_key()
    )


def read_sheet_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse variable-length log rows into typed rows and save valid edits and noise separately."""
    edit_log = scan_table(spark, data_dir, "edit_log")
    return feeds.split_edit_log(create_temp_store(spark, "sheet-log"), edit_log)


READ_SHEET_LOG_SQL = (
    f"SELECT row_no, ts, change_type, day, verdict FROM {sql.SHEET_LOG}"
)


def log_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the team's spreadsheet edits per day."""
    return outreach.count_daily_edits(
        read_edits(scan_table(spark, data_dir, "edit_log"))
    )


LOG_DAILY_COUNTS_SQL = f"""
SELECT day, count(*) AS n FROM {sql.SHEET_LOG} WHERE verdict = 'kept' GROUP BY 1
"""


def refresh_outreach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily edit counts into the stored history, keeping the max per day."""
    edit_log, snapshots = scan_tables(spark, data_dir, "edit_log", "snapshots")
    store = create_temp_store(spark, "outreach-history")
    previous = get_previous_document(snapshots)
    store.commit(
        *feeds.stage_outreach_history(
            store, edit_log, previous, get_as_of_time()
        ).tables
    )
    return store.read("outreach_history").drop("as_of")


REFRESH_OUTREACH_HISTORY_SQL = f"SELECT * FROM {sql.OUTREACH_HISTORY}"


def edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the spreadsheet edit log by editor."""
    return outreach.edit_sessions(read_edits(scan_table(spark, data_dir, "edit_log")))


EDIT_SESSIONS_SQL = f"""
WITH timed AS (
    SELECT editor, try_strptime(left(ts, 19), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS time,
           count(*) AS edits
    FROM {sql.SHEET_LOG} WHERE verdict = 'kept' AND editor <> '' AND time IS NOT NULL GROUP BY ALL),
     marked AS (
    SELECT *, time - lag(time) OVER (PARTITION BY editor ORDER BY time) > INTERVAL 30 MINUTE AS gap
    FROM timed)
SELECT editor, min(time) AS started_at, max(time) AS ended_at, sum(edits)::BIGINT AS edits
FROM (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY editor ORDER BY time) AS run FROM marked)
GROUP BY editor, run
"""


def sheet_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the value history of each spreadsheet cell as an SCD Type 2 table."""
    versions = outreach.build_cell_history(
        read_changes(scan_table(spark, data_dir, "edit_log"))
    )
    return create_temp_store(spark, "cell-history").save("cell_history", versions)


SHEET_CELL_HISTORY_SQL = """
WITH versions AS (
    SELECT cells[3] AS tab, cells[4] AS cell,
           try_strptime(left(cells[1], 19), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS time,
           arg_max(cells, row_no) AS newest, count(*) AS edits
    FROM edit_log
    WHERE tab <> '' AND cell <> '' AND time IS NOT NULL
      AND coalesce(cells[8], '') NOT IN ('system', 'error')
    GROUP BY ALL)
SELECT tab, cell, (row_number() OVER history)::INT AS version, coalesce(newest[7], '') AS value,
       newest[2] AS editor, time AS valid_from, lead(time) OVER history AS valid_to, edits
FROM versions WINDOW history AS (PARTITION BY tab, cell ORDER BY time)
"""

"""Jobs on accounts: who shares addresses, who moves too fast, and the login behind each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import accounts
from playmetrics.plans import inputs
from playmetrics.plans.geo import LOCATED_CTES
from playmetrics.sources.access_docs import read_access_documents

LOGIN_LOCATION_ALERTS_SQL = "WITH RECURSIVE " + LOCATED_CTES + """
, neighbours AS (
    SELECT log_file, line_no, player, ts, province, lag(ts) OVER seen AS previous_ts, lag(province) OVER seen AS previous_province
    FROM located WHERE event_type IN ('1', '2') AND province <> 'unknown'
    WINDOW seen AS (PARTITION BY player ORDER BY ts, log_file, line_no)
)
SELECT *, epoch_ms(ts) - epoch_ms(previous_ts) AS gap_ms FROM neighbours
WHERE province <> previous_province AND ts - previous_ts < INTERVAL 1 HOUR
"""

PURCHASE_LOGINS_SQL = "WITH RECURSIVE " + LOCATED_CTES + """
, orders AS (SELECT DISTINCT order_id, player, ts, amount FROM purchases
), logins AS (SELECT * FROM located WHERE event_type IN ('1', '2')
), before AS (
    SELECT o.order_id, max({'login_ts': l.ts, 'log_file': l.log_file, 'line_no': l.line_no, 'ip': l.ip, 'province': l.province, 'level': l.level}) AS l
    FROM orders o JOIN logins l ON l.player = o.player AND l.ts <= o.ts GROUP BY o.order_id
)
SELECT order_id, player, ts, amount, l.log_file, l.line_no, l.login_ts, l.ip, l.province, l.level,
    (epoch_us(ts) - epoch_us(l.login_ts)) // 1000 AS since_login_ms
FROM orders LEFT JOIN before USING (order_id)
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that play from shared addresses, to find farms run by one operator."""
    documents = read_access_documents(inputs.access_documents(spark, data_dir))
    return accounts.linked_accounts(accounts.sightings(inputs.events(spark, data_dir), documents))


def login_location_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins from another province within an hour, a sign of a stolen or shared account."""
    return accounts.login_location_alerts(accounts.located_logins(inputs.events(spark, data_dir), inputs.ip_ranges(spark, data_dir)))


def purchase_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login from which each order was paid, with its address and province, to trace payment fraud."""
    logins = accounts.located_logins(inputs.events(spark, data_dir), inputs.ip_ranges(spark, data_dir))
    return accounts.purchase_logins(inputs.orders(spark, data_dir), logins)

"""Builders for small hand-made inputs."""

from playmetrics.sources.tables import ACTION_LOG_SCHEMA, GAME_LOG_SCHEMA, IP_RULES_SCHEMA


def log_lines(spark, lines, log_file="gs000/game-20160201.log"):
    """A raw game_log table with one row per text line, numbered from 1."""
    rows = [(log_file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, GAME_LOG_SCHEMA)


def rule_lines(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], IP_RULES_SCHEMA)


def action_records(spark, rows):
    """rows: (partition, offset, arrival_ts, value)."""
    return spark.createDataFrame([("gamelog", p, o, a, v) for p, o, a, v in rows], ACTION_LOG_SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


"""Derive run states from run log events and parse their JSON details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_COUNTS = (
    "rows_extracted",
    "fact_inserted",
    "fact_updated",
    "fact_unchanged",
    "not_in_source",
)
ACTIONS = ("inserted", "updated", "unchanged")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def get_latest_run_states(events_df: DataFrame) -> DataFrame:
    """Return the latest state of each run, tolerating duplicate and out-of-order events.

    The latest event determines the status, so FAILED can follow SUCCESS; the counts and
    ``data_committed`` still show that the load itself was committed.
    """
    sort_key = "struct(event_at, event_id)"
    runs_df = events_df.groupBy("run_id").agg(
        F.expr(
            f"max_by(struct(event_at, status, mode, details, error_message), {sort_key}) AS last"
        ),
        F.expr(
            f"min_by(struct(event_at, source_file), {sort_key}) FILTER (WHERE status = 'RUNNING') AS start"
        ),
        F.expr(
            f"max_by(struct({', '.join(RUN_COUNTS)}), {sort_key}) FILTER (WHERE status = 'SUCCESS') AS success"
        ),
    )
    return runs_df.withColumn(
        "parsed", parse_json("last.details", "load_committed: boolean")
    ).selectExpr(
        "run_id",
        "last.status",
        "last.mode",
        "start.source_file",
        "start.event_at AS started_at",
        "IF(last.status IN ('SUCCESS', 'FAILED'), last.event_at, NULL) AS finished_at",
        "success.*",
        "parsed.load_committed",
        "last.error_message",
        "last.event_at AS last_event_at",
        "success IS NOT NULL AS data_committed",
    )


def extract_table_counts(events_df: DataFrame) -> DataFrame:
    """Explode each event into one row per table in its details, with ``table_name`` and the ``ACTIONS`` counts.

    Missing counts default to 0, and duplicate table names keep the last entry. Details that are
    truncated or do not match the schema produce no rows.
    """
    counts_schema = ", ".join(f"{action}: bigint" for action in ACTIONS)
    valid_tables_sql = "IF(exists(map_values(tables), t -> t IS NULL), NULL, tables)"
    return (
        events_df.withColumn(
            "tables",
            parse_json("details", f"tables: map<string, struct<{counts_schema}>>")[
                "tables"
            ],
        )
        .selectExpr("*", f"posexplode({valid_tables_sql}) AS (place, table_name, t)")
        .where(
            "place = size(tables) - array_position(reverse(map_keys(tables)), table_name)"
        )
        .selectExpr(
            "* EXCEPT (tables, place, t)",
            *(f"coalesce(t.{action}, 0) AS {action}" for action in ACTIONS),
        )
    )


def parse_json(column: str, schema: str) -> Column:
    """Parse the ``schema`` fields of a JSON object; return null unless the whole input is valid and the types match.

    By default, ``from_json`` ignores content after the first value and returns partial results for
    malformed input. Wrapping the input in an object that must be parsed to the end prevents both.
    The input must also parse as a single array element, or it could inject extra fields into the wrapper.
    """
    wrapped = F.expr(f"""concat('{{"body": ', {column}, ', "ended": true}}')""")
    parsed = F.from_json(
        wrapped,
        f"body struct<{schema}>, ended boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    # Wrap the struct in an array to keep it intact; otherwise Spark would parse each field separately.
    body = F.get(
        F.filter(
            F.array(parsed), lambda json: json["ended"] & json["corrupt"].isNull()
        ),
        0,
    )["body"]
    return F.when(F.expr(f"json_array_length(concat('[', {column}, ']')) = 1"), body)

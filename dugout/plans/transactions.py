"""Transactions: flattening, injured-list classification and status intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.dedup import dedup_by_key
from dugout.sources.documents import transaction_rows

# Case-insensitive description patterns of injured-list moves (type code SC).
IL_PLACEMENT_PATTERN = r"(?i)placed .* on the .* injured list"
IL_ACTIVATION_PATTERN = r"(?i)activated .* from the .* injured list"
IL_TRANSFER_PATTERN = r"(?i)transferred .* to the .* injured list"
# Injured-list lengths in days, tested in this order.
IL_LENGTHS = (60, 15, 10, 7)
STATUS_CHANGE_CODE = "SC"


def last_sentence(text: Column) -> Column:
    """What follows the last full stop inside a text, if it starts with a capital; else NULL."""
    body = F.regexp_replace(text, r"\.$", "")
    after = F.substring_index(body, ".", -1)
    sentence = F.trim(after)
    return F.when(F.contains(body, F.lit(".")) & F.startswith(after, F.lit(" "))
                  & F.substring(sentence, 1, 1).between("A", "Z"), sentence)


def transactions(transaction_docs: DataFrame) -> DataFrame:
    """One row per transaction id, first occurrence wins, with IL flags."""
    t = transaction_rows(transaction_docs).where(F.col("player_id").isNotNull()
                                                 & F.col("transaction_id").isNotNull())
    t = dedup_by_key(t, ["transaction_id"], ["ingested_at", "request_id", "pos"], keep="first")
    d = F.coalesce(F.col("description"), F.lit(""))
    sc = F.coalesce(F.col("type_code") == STATUS_CHANGE_CODE, F.lit(False))
    days = None
    for n in IL_LENGTHS:
        hit = d.rlike(rf"(?i){n}-day")
        days = F.when(hit, F.lit(n)) if days is None else days.when(hit, F.lit(n))
    placement = sc & d.rlike(IL_PLACEMENT_PATTERN)
    injury = F.when(placement, last_sentence(d))
    return t.select(
        "transaction_id", "player_id", "player_name", "from_team_id", "to_team_id", "txn_date",
        "effective_date", "resolution_date", "type_code", "description",
        placement.alias("is_il_placement"),
        (sc & d.rlike(IL_ACTIVATION_PATTERN)).alias("is_il_activation"),
        (sc & d.rlike(IL_TRANSFER_PATTERN)).alias("is_il_transfer"),
        days.cast("int").alias("il_days"), injury.alias("injury"))


TRANSACTION_COLUMNS = (
    "transaction_id bigint, player_id bigint, from_team_id int, to_team_id int, txn_date date, "
    "effective_date date, resolution_date date, type_code string, description string, "
    "is_il_placement boolean, is_il_activation boolean, is_il_transfer boolean, il_days int, "
    "injury string")

# Status events read from transaction type codes.
OPTION_CODES = ("ASG",)
DESIGNATE_CODES = ("DFA",)
RELEASE_CODES = ("REL",)
TRADE_CODES = ("TR",)


def status_timeline(txns: DataFrame) -> DataFrame:
    """Status intervals per player from one scan of the transactions.

    Each transaction yields the status events it implies (an array filtered to
    the ones that apply, then exploded); per (player, date, status) the
    highest transaction id wins; the interval ends at the player's next start."""
    code = F.col("type_code")
    to_else_from = F.coalesce("to_team_id", "from_team_id")
    events = F.array(
        F.struct(F.when(F.col("is_il_placement") & F.col("il_days").isNotNull(),
                        F.concat(F.lit("IL-"), F.col("il_days").cast("string"))).alias("status_type"),
                 to_else_from.alias("team_id")),
        F.struct(F.when(F.col("is_il_activation"), F.lit("active")).alias("status_type"),
                 to_else_from.alias("team_id")),
        F.struct(F.when(code.isin(*OPTION_CODES), F.lit("option_minors")).alias("status_type"),
                 to_else_from.alias("team_id")),
        F.struct(F.when(code.isin(*DESIGNATE_CODES), F.lit("designate")).alias("status_type"),
                 to_else_from.alias("team_id")),
        F.struct(F.when(code.isin(*RELEASE_CODES), F.lit("release")).alias("status_type"),
                 F.coalesce("from_team_id", "to_team_id").alias("team_id")),
        F.struct(F.when(code.isin(*TRADE_CODES), F.lit("trade")).alias("status_type"),
                 F.col("to_team_id").alias("team_id")),
    )
    e = txns.select("player_id", "transaction_id", F.col("txn_date").alias("status_start_date"),
                    F.explode(F.filter(events, lambda s: s["status_type"].isNotNull())).alias("ev"))
    e = e.where(F.col("status_start_date").isNotNull()).select(
        "player_id", "status_start_date", "transaction_id",
        F.col("ev.status_type").alias("status_type"), F.col("ev.team_id").alias("team_id"))
    e = dedup_by_key(e, ["player_id", "status_start_date", "status_type"], ["transaction_id"], keep="last")
    w = Window.partitionBy("player_id").orderBy("status_start_date", "transaction_id")
    e = e.withColumn("status_end_date", F.lead("status_start_date").over(w))
    return e.select("player_id", "status_start_date", "status_type", "team_id", "transaction_id",
                    "status_end_date",
                    F.datediff("status_end_date", "status_start_date").alias("duration_days"),
                    F.year("status_start_date").alias("season"))


# ------------------------------------------------------- DuckDB statements

def _int_sql(text: str, type_name: str = "INTEGER") -> str:
    d = f"try_cast(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS {type_name}) END)"


def _date_sql(text: str) -> str:
    return f"try_strptime(substr({text}, 1, 10), '%Y-%m-%d')::DATE"


def _t(path: str) -> str:
    return f"json_extract_string(t, '{path}')"


# DuckDB statements of the flattened transactions and the status timeline over
# the landed ``transaction_docs`` table; tests compare them with the plans.
TRANSACTIONS_SQL = f"""
WITH docs AS (
    SELECT request_id, ingested_at, payload FROM transaction_docs WHERE json_valid(payload)
), rows AS (
    SELECT request_id, ingested_at, unnest(json_extract(payload, '$.transactions[*]')) AS t,
           generate_subscripts(json_extract(payload, '$.transactions[*]'), 1) AS pos
    FROM docs
), typed AS (
    SELECT request_id, ingested_at, pos,
           {_int_sql(_t('$.id'), 'BIGINT')} AS transaction_id,
           {_int_sql(_t('$.person.id'), 'BIGINT')} AS player_id,
           {_int_sql(_t('$.fromTeam.id'))} AS from_team_id,
           {_int_sql(_t('$.toTeam.id'))} AS to_team_id,
           {_date_sql(_t('$.date'))} AS txn_date,
           {_date_sql(_t('$.effectiveDate'))} AS effective_date,
           {_date_sql(_t('$.resolutionDate'))} AS resolution_date,
           {_t('$.typeCode')} AS type_code,
           {_t('$.description')} AS description
    FROM rows
), first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, request_id, pos) AS rn
        FROM typed WHERE player_id IS NOT NULL AND transaction_id IS NOT NULL) WHERE rn = 1
), flagged AS (
    SELECT *, coalesce(description, '') AS d, coalesce(type_code = 'SC', false) AS sc,
           string_split(CASE WHEN d LIKE '%.' THEN d[:-2] ELSE d END, '.') AS sentences
    FROM first
)
SELECT transaction_id, player_id, from_team_id, to_team_id, txn_date, effective_date, resolution_date,
       type_code, description,
       sc AND regexp_matches(d, '(?i)placed .* on the .* injured list') AS is_il_placement,
       sc AND regexp_matches(d, '(?i)activated .* from the .* injured list') AS is_il_activation,
       sc AND regexp_matches(d, '(?i)transferred .* to the .* injured list') AS is_il_transfer,
       CASE WHEN regexp_matches(d, '(?i)60-day') THEN 60 WHEN regexp_matches(d, '(?i)15-day') THEN 15
            WHEN regexp_matches(d, '(?i)10-day') THEN 10 WHEN regexp_matches(d, '(?i)7-day') THEN 7 END AS il_days,
       CASE WHEN sc AND regexp_matches(d, '(?i)placed .* on the .* injured list')
                  AND len(sentences) > 1 AND sentences[-1] LIKE ' %' AND trim(sentences[-1])[1] BETWEEN 'A' AND 'Z'
            THEN trim(sentences[-1]) END AS injury
FROM flagged
"""

STATUS_TIMELINE_SQL = f"""
WITH t AS ({TRANSACTIONS_SQL}),
events AS (
    SELECT player_id, transaction_id, txn_date AS status_start_date, 'IL-' || il_days AS status_type,
           coalesce(to_team_id, from_team_id) AS team_id FROM t WHERE is_il_placement AND il_days IS NOT NULL
    UNION ALL SELECT player_id, transaction_id, txn_date, 'active', coalesce(to_team_id, from_team_id)
              FROM t WHERE is_il_activation
    UNION ALL SELECT player_id, transaction_id, txn_date, 'option_minors', coalesce(to_team_id, from_team_id)
              FROM t WHERE type_code = 'ASG'
    UNION ALL SELECT player_id, transaction_id, txn_date, 'designate', coalesce(to_team_id, from_team_id)
              FROM t WHERE type_code = 'DFA'
    UNION ALL SELECT player_id, transaction_id, txn_date, 'release', coalesce(from_team_id, to_team_id)
              FROM t WHERE type_code = 'REL'
    UNION ALL SELECT player_id, transaction_id, txn_date, 'trade', to_team_id FROM t WHERE type_code = 'TR'
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id, status_start_date, status_type
                                     ORDER BY transaction_id DESC) AS rn
        FROM events WHERE status_start_date IS NOT NULL) WHERE rn = 1
)
SELECT player_id, status_start_date, status_type, team_id, transaction_id,
       lead(status_start_date) OVER (PARTITION BY player_id ORDER BY status_start_date, transaction_id)
           AS status_end_date,
       date_diff('day', status_start_date,
                 lead(status_start_date) OVER (PARTITION BY player_id ORDER BY status_start_date, transaction_id))::INT
           AS duration_days,
       year(status_start_date)::INT AS season
FROM best
"""

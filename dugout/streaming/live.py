"""Live-feed ingestion with Structured Streaming.

Live-feed snapshots land as rows of ``live_snapshots`` (one whole game feed
per row).  A streaming query reads the landed snapshots incrementally, parses
each one and appends three narrow event tables:

* ``pitch_events``  one row per (snapshot, completed play, pitch event);
* ``batted_events`` one row per (snapshot, completed play with a launch speed);
* ``headers``       one row per snapshot: teams, status, parse outcome.

Each micro-batch is written with ``foreachBatch`` into its own
``batch_id=<n>`` folder in overwrite mode, so a batch that is re-run after a
failure replaces its own output and the streaming checkpoint makes a restart
resume after the last committed batch: replays and restarts never lose or
double rows.

The published tables are kept merged.  One more streaming query per table reads new events and
aggregates them by key; its state holds, for each column, the value from the earliest snapshot
(``ingested_at``, then ``snapshot_id``) in which it is non-NULL, and for a game the latest
status.  Each trigger passes on only the keys that new events touched, and those are merged into the
stored table.  The rules don't depend on the order of arrival, so the tables equal the batch result
over all snapshots, and reading them costs no merge.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.numeric import lenient_double, lenient_int
from dugout.operators.conform import Derived, Field, Layout, conform_table
from dugout.operators.dedup import first_non_null_by_key
from dugout.operators.merge import merge_overwrite
from dugout.operators.stored import BlockTable
from dugout.session import checkpoint_dir
from dugout.sources.documents import LIVE_SCHEMA, parse_payload

# Pitch-call codes of the live feed by outcome.
WHIFF_CODES = ("S", "W", "M")
FOUL_CODES = ("F", "T", "L")
IN_PLAY_CODES = ("X", "D", "E")
CALLED_STRIKE_CODES = ("C",)
SWING_CODES = WHIFF_CODES + FOUL_CODES + IN_PLAY_CODES
# Status a game has before any snapshot reports one, and the status that ends it.
DEFAULT_STATUS = "Preview"
FINAL_STATUS = "Final"

SNAPSHOT_ORDER = ("ingested_at", "snapshot_id")
PITCH_KEY = ("game_pk", "at_bat_index", "pitch_number")
PLAY_KEY = ("game_pk", "at_bat_index")
EVENT_TABLES = ("pitch_events", "batted_events", "headers")
#: Games in one block of a merged table.
GAMES = 256


def _in(c: Column, codes) -> Column:
    return F.coalesce(c.isin(*codes), F.lit(False))


def _if_final(name: str) -> Derived:
    return Derived(name, (name, "is_final"), lambda: F.when(F.col("is_final"), F.col(name)))


def _called(name: str, codes: tuple[str, ...]) -> Derived:
    return Derived(name, ("call_code",), lambda: _in(F.col("call_code"), codes))


# Live pitches: where each column stands in a play (``pl``) and its pitch event (``e``).
LIVE_PITCH_LAYOUT = Layout(
    key=PITCH_KEY,
    fields=(
        Field("inning", "int", "pl.about.inning"),
        Field("half_inning", "string", "pl.about.halfInning"),
        Field("batter_id", "bigint", "pl.matchup.batter.id"),
        Field("pitcher_id", "bigint", "pl.matchup.pitcher.id"),
        Field("call_code", "string", "e.details.call.code"),
        Field("pitch_type", "string", "e.details.type.code"),
        Field("start_speed", "double", "e.pitchData.startSpeed"),
        Field("zone", "int", "e.pitchData.zone"),
        Field("launch_speed", "double", "e.hitData.launchSpeed"),
        Field("launch_angle", "double", "e.hitData.launchAngle"),
        Field("event_type", "string", "pl.result.eventType"),
    ),
    derived=(
        _called("is_whiff", WHIFF_CODES), _called("is_foul", FOUL_CODES), _called("is_in_play", IN_PLAY_CODES),
        _called("is_swing", SWING_CODES), _called("is_called_strike", CALLED_STRIKE_CODES),
        # the outcome of a play belongs to its last pitch
        *map(_if_final, ("launch_speed", "launch_angle", "event_type")),
    ))


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots with the parsed feed in ``doc`` and ``is_malformed``."""
    return parse_payload(snapshots, LIVE_SCHEMA)


def completed_plays(parsed: DataFrame) -> DataFrame:
    """One row per (parseable snapshot, completed play with an at-bat index).

    A malformed snapshot parses to NULL fields, so it explodes to no plays."""
    plays = parsed.select(
        "snapshot_id", "game_pk", "game_date", "ingested_at",
        F.col("doc.gameData.teams.home.id").alias("home_id"),
        F.col("doc.gameData.teams.away.id").alias("away_id"),
        F.explode_outer("doc.liveData.plays.allPlays").alias("pl"))
    plays = plays.where(F.coalesce(F.col("pl.about.isComplete"), F.lit(False)))
    plays = plays.withColumn("at_bat_index", lenient_int("pl.about.atBatIndex"))
    return plays.where(F.col("at_bat_index").isNotNull())


def pitch_events(parsed: DataFrame) -> DataFrame:
    """Pitch events of completed plays, numbered from 1 after dropping non-pitch events."""
    plays = completed_plays(parsed).withColumn(
        "pitches", F.filter("pl.playEvents", lambda e: F.coalesce(e["isPitch"], F.lit(False))))
    events = plays.select(*SNAPSHOT_ORDER, "game_pk", "game_date", "at_bat_index", "pl", F.size("pitches").alias("n"),
                          F.posexplode("pitches").alias("pos", "e"))
    numbered = events.withColumn("pitch_number", (F.col("pos") + 1).cast("int"))
    return conform_table(numbered.withColumn("is_final", F.col("pitch_number") == F.col("n")), LIVE_PITCH_LAYOUT).select(
        *PITCH_KEY, *SNAPSHOT_ORDER, *[c for c in LIVE_PITCH_COLUMNS if c not in PITCH_KEY])


def batted_events(parsed: DataFrame) -> DataFrame:
    """Completed plays whose last event (of any kind) carries a launch speed."""
    plays = completed_plays(parsed).withColumn(
        "last", F.try_element_at(F.col("pl.playEvents"), F.lit(-1)))
    plays = plays.withColumn("launch_speed", lenient_double("last.hitData.launchSpeed"))
    top = F.coalesce(F.lower(F.col("pl.about.halfInning")) == "top", F.lit(False))
    return plays.where(F.col("launch_speed").isNotNull()).select(
        "game_pk", "at_bat_index", *SNAPSHOT_ORDER, "game_date",
        lenient_int("pl.matchup.batter.id", "bigint").alias("batter_id"),
        lenient_int(F.when(top, F.col("away_id")).otherwise(F.col("home_id"))).alias("batting_team_id"),
        "launch_speed",
        lenient_double("last.hitData.launchAngle").alias("launch_angle"),
        lenient_double("last.hitData.totalDistance").alias("total_distance"),
        F.col("pl.result.eventType").alias("event_type"),
    )


def snapshot_headers(parsed: DataFrame) -> DataFrame:
    """Per snapshot: teams and status (NULL when the payload is malformed)."""
    ok = ~F.col("is_malformed")
    return parsed.select(
        "game_pk", *SNAPSHOT_ORDER, "is_malformed",
        F.when(ok, lenient_int("doc.gameData.teams.home.id")).alias("home_team_id"),
        F.when(ok, lenient_int("doc.gameData.teams.away.id")).alias("away_team_id"),
        F.when(ok, F.col("doc.gameData.status.abstractGameState")).alias("status"),
    )


# ----------------------------------------------------------------- compaction

LIVE_PITCH_COLUMNS = [
    "game_pk", "at_bat_index", "pitch_number", "game_date", "inning", "half_inning", "batter_id",
    "pitcher_id", "call_code", "pitch_type", "start_speed", "zone", "is_whiff", "is_foul",
    "is_in_play", "is_swing", "is_called_strike", "launch_speed", "launch_angle", "event_type",
]
LIVE_BATTED_COLUMNS = ["game_pk", "at_bat_index", "batter_id", "batting_team_id", "launch_speed",
                       "launch_angle", "total_distance", "event_type", "game_date"]


def live_pitches(events: DataFrame) -> DataFrame:
    """Staged live pitches: earliest non-NULL value per column and pitch key."""
    values = [c for c in LIVE_PITCH_COLUMNS if c not in PITCH_KEY]
    return first_non_null_by_key(events, PITCH_KEY, SNAPSHOT_ORDER, values).select(*LIVE_PITCH_COLUMNS)


def live_batted_balls(events: DataFrame) -> DataFrame:
    """Live batted balls: earliest non-NULL value per column and play key."""
    values = [c for c in LIVE_BATTED_COLUMNS if c not in PLAY_KEY]
    return first_non_null_by_key(events, PLAY_KEY, SNAPSHOT_ORDER, values).select(*LIVE_BATTED_COLUMNS)


def live_context(batted: DataFrame, history: DataFrame) -> DataFrame:
    """Each live batted ball against its batter's exit velocities of games before that day.

    ``history`` has ``batter``, ``game_date`` and ``launch_speed`` per earlier batted ball.  It meets
    the live ones by batter and is counted at once, so a ball costs one career at most."""
    live = batted.select("game_pk", "at_bat_index", "batter_id", "launch_speed", "game_date")
    known = history.where(F.col("launch_speed").isNotNull()).groupBy(
        "batter", F.col("game_date").alias("day"), F.col("launch_speed").alias("speed")).agg(F.count(F.lit(1)).alias("n"))
    before = (F.col("batter_id") == F.col("batter")) & (F.col("day") < F.col("game_date"))
    ranked = live.join(known, before, "left").groupBy("game_pk", "at_bat_index", "batter_id", "launch_speed").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("history_count"), F.max("speed").alias("history_max"),
        F.sum(F.when(F.col("speed") <= F.col("launch_speed"), F.col("n")).otherwise(0)).alias("_reached"))
    share = F.when(F.col("history_count") > 0, F.round(100 * F.col("_reached") / F.col("history_count"), 1))
    caption = (F.when(F.col("launch_speed") >= F.col("history_max"), "career high")
               .when(F.col("percentile") >= 99, "top 1%")
               .when(F.col("percentile") >= 95, F.format_string("%.1fth percentile", F.col("percentile"))))
    return ranked.withColumn("percentile", share).withColumn("caption", caption).drop("_reached")


def live_game_state(headers: DataFrame) -> DataFrame:
    """Per game: teams and status of the latest parseable snapshot reporting
    them, the latest landing time, and whether the game is still active."""
    order = F.struct(*SNAPSHOT_ORDER)
    g = headers.groupBy("game_pk").agg(
        F.max_by("home_team_id", F.when(F.col("home_team_id").isNotNull(), order)).alias("home_team_id"),
        F.max_by("away_team_id", F.when(F.col("away_team_id").isNotNull(), order)).alias("away_team_id"),
        F.max_by("status", F.when(~F.col("is_malformed") & F.col("status").isNotNull(), order))
        .alias("status"),
        F.max("ingested_at").alias("last_ingested_at"))
    status = F.coalesce(F.col("status"), F.lit(DEFAULT_STATUS))
    return g.select("game_pk", "home_team_id", "away_team_id", status.alias("status"),
                    "last_ingested_at", (status != FINAL_STATUS).alias("is_active"))


def malformed_snapshots(headers: DataFrame) -> DataFrame:
    """Snapshots landed and snapshots skipped as malformed."""
    return headers.agg(F.count(F.lit(1)).alias("snapshots"),
                       F.count_if("is_malformed").alias("malformed"))


# ------------------------------------------------------------------ streaming

def _write_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_snapshots(batch)
        parsed.persist()
        try:
            for name, df in (("pitch_events", pitch_events(parsed)),
                             ("batted_events", batted_events(parsed)),
                             ("headers", snapshot_headers(parsed))):
                df.write.mode("overwrite").parquet(os.path.join(root, name, f"batch_id={batch_id}"))
        finally:
            parsed.unpersist()
    return write


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def state_root(spark: SparkSession, source_path: str) -> str:
    """Folder of the event tables and stream checkpoint for one landed source,
    under the shared checkpoint folder."""
    digest = hashlib.sha1(source_path.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(checkpoint_dir(spark), f"live_feed_{digest}")


def _arrivals(spark: SparkSession, source_path: str, root: str) -> str:
    """Folder that gathers the rows of one landed file, which its writer may replace.

    A file stream reads each file name once.  So whatever rows the file holds that are not
    gathered yet are added as new files, and the stream reads those."""
    folder = os.path.join(root, "_arrivals")
    rows = spark.read.parquet(source_path)
    row = F.xxhash64(*rows.columns).alias("_row")
    held = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if held.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(held):
        known = spark.read.schema(rows.schema).parquet(folder).select(row).distinct()
        rows = rows.select("*", row).join(known, "_row", "left_anti").drop("_row")
    rows.write.mode("append").parquet(folder)
    return folder


def run_live_ingest(spark: SparkSession, source_path: str, root: str | None = None,
                    max_files_per_trigger: int = 100) -> str:
    """Bring the event tables up to date with every landed snapshot file.

    Runs the streaming query with an ``availableNow`` trigger (process what
    has landed, then stop) and returns the folder holding the event tables.
    A long-running deployment uses the same plan with a processing-time
    trigger."""
    root = root or state_root(spark, source_path)
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path if _is_directory(spark, source_path) else _arrivals(spark, source_path, root))
    query = (stream.writeStream
             .foreachBatch(_write_batch(root))
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return root


#: For each event table: the stored table made from it, the aggregation by key, and the key.
MERGED = {
    "pitch_events": ("live_pitches", live_pitches, PITCH_KEY),
    "batted_events": ("live_batted_balls", live_batted_balls, PLAY_KEY),
    "headers": ("live_game_state", live_game_state, ("game_pk",)),
}


def run_live_merge(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Merge the events of table ``name`` that are new into its stored table, and return that.

    Like :func:`run_live_ingest` it ends when all that has landed is done, and goes on from there next time."""
    stored, merged, keys = MERGED[name]
    table = BlockTable(os.path.join(root, stored), keys, GAMES)
    events = read_events(spark, root, name).drop("batch_id")
    stream = spark.readStream.schema(events.schema).option("recursiveFileLookup", "true").parquet(os.path.join(root, name))

    def keep(changed: DataFrame, batch_id: int) -> None:
        table.merge(changed, merge_overwrite)

    query = (merged(stream).writeStream.outputMode("update").foreachBatch(keep)
             .option("checkpointLocation", os.path.join(root, "_merge", name))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    rows = table.read(spark)
    return merged(events.limit(0)) if rows is None else rows


def read_events(spark: SparkSession, root: str, name: str) -> DataFrame:
    if name not in EVENT_TABLES:
        raise ValueError(f"unknown event table {name!r}")
    return spark.read.parquet(os.path.join(root, name))

"""dugout: a Spark-native baseball analytics warehouse.

Landed pitch-tracking rows, boxscore, schedule, roster, transaction and live-feed
JSON responses, and landed CSV files are turned into typed staging tables, a star
schema of plate-appearance and pitch facts, and analytic tables (advanced batting
and pitching lines, catcher framing, park factors, rolling form, streaks, fantasy
scores, prospect movement, rosters).  Every transformation is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions.
"""

__version__ = "0.1.0"

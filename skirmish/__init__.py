"""skirmish: Spark jobs for team-match analytics.

Match documents become players' running form, form becomes leak-free
per-match features, features train a win-probability model that scores
upcoming matchups, and the surrounding acquisition work (match index sync,
rosters, rating bands, odds pages) runs as Spark jobs over landed tables.
"""

__version__ = "0.1.0"

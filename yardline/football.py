"""Football and data feed constants shared across jobs."""

# Positions that score fantasy points.
SKILL_POSITIONS = ("QB", "RB", "WR", "TE")

# The season type or game type that marks the regular season.
REGULAR_SEASON = "REG"

# Seasons loaded by default.
DEFAULT_SEASONS = range(2012, 2025)

# A player-season with fewer games is too small a sample to train on.
MIN_GAMES = 4

# Injury designations that count as a missed game, and the missed-game threshold for a long absence.
ABSENT_STATUSES = ("Out", "Doubtful")
LONG_ABSENCE_GAMES = 4

# Key columns of every panel table, and the fantasy points column (points-per-reception scoring).
PLAYER_SEASON_KEY = ["player_id", "season"]
POINTS_COLUMN = "fantasy_points_ppr"

"""Baseball domain constants and rules shared by all jobs."""

from dataclasses import dataclass

# Description values that identify non-competitive pitches.
NON_COMPETITIVE = ("intent_ball", "pitchout", "automatic_ball", "automatic_strike")

# Description values for a swing and miss. Season features also count missed bunts.
WHIFFS = ("swinging_strike", "swinging_strike_blocked")
SEASON_WHIFFS = (*WHIFFS, "missed_bunt")
SWINGS = (*WHIFFS, "foul", "foul_tip", "hit_into_play")

FASTBALL = "FF"
CHASE_ZONES = (11, 12, 13, 14)
FIRST_LATE_INNING = 7
MAX_BALLS = 3
MAX_STRIKES = 2
MAX_OUTS = 2

# Binary encoding for batter stance, pitcher handedness and inning half.
SIDE_CODES = {"R": 0, "L": 1, "top": 0, "bot": 1}

# Fill values for an at-bat's first pitch (no previous pitch) and for batters with no whiffs.
NO_PREVIOUS_TYPE = "START"
NO_PREVIOUS_ZONE = 0
DEFAULT_WEAK_ZONE = 14

# Pitcher styles keyed by (velocity above league median, spin rate above league median).
STYLES = {
    (True, True): "Power_HighSpin",
    (True, False): "Power_Sink",
    (False, True): "Crafty_Spin",
    (False, False): "Crafty_Finesse",
}
DEFAULT_STYLE = STYLES[False, False]

# Pitch type at each index of a logged forecast's probability array.
FORECAST_CLASSES = tuple(
    "CH CS CU EP FA FC FF FO FS IN KC KN PO SC SI SL ST SV".split()
)

SEED = 42
HELD_OUT_SHARE = 0.2
EVALUATION_ROWS = 50_000


@dataclass(frozen=True)
class RateRule:
    """Window configuration for a per-player rate.

    ``span`` is the rolling window size in pitches, or None for an expanding window. The rate is
    ``fallback`` when the window has fewer than ``min_pitches`` pitches or the player is unknown.
    """

    span: int | None
    min_pitches: int
    include_current: bool
    fallback: float | None


# The season whiff rate is imputed with the season mean, so it has no constant fallback.
SEASON_WHIFF_RATE = RateRule(
    span=100, min_pitches=10, include_current=False, fallback=None
)
SEASON_FF_USAGE = RateRule(span=50, min_pitches=5, include_current=False, fallback=0.5)
MASTER_WHIFF_RATE = RateRule(
    span=100, min_pitches=10, include_current=True, fallback=0.25
)
MASTER_FF_USAGE = RateRule(
    span=None, min_pitches=20, include_current=True, fallback=0.35
)
